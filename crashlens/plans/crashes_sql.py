"""DuckDB statements of what the analyses in ``crashes`` return."""

from __future__ import annotations

from crashlens.plans.reports_sql import LINKS_CTE
from crashlens.plans.sql_rules import REPORTS_CTE, rate_sql, with_sql

CRASH_REGISTER_SQL = with_sql(
    REPORTS_CTE,
    LINKS_CTE,
    "m AS (SELECT coalesce(l.kept_report_id, d.report_id) AS crash_id, d.source, d.received_at FROM d LEFT JOIN links l USING (report_id))",
    "c AS (SELECT crash_id, count(*) AS reports, list_sort(list(DISTINCT source)) AS sources, "
    "min(received_at) AS first_received_at, max(received_at) AS last_received_at FROM m GROUP BY 1)",
) + (
    "SELECT crash_id, district, year, vehicle_info, intensity, is_motorcycle, is_death, reports, sources, "
    "first_received_at, last_received_at FROM c JOIN d ON report_id = crash_id"
)

DEATH_RATE_DECOMPOSITION_SQL = with_sql(
    REPORTS_CTE,
    "k AS (SELECT lower(vehicle_info) AS collision_type, year, is_death FROM mreports WHERE year IS NOT NULL AND intensity IS NOT NULL)",
    "t AS (SELECT collision_type, count_if(year = a) AS first_crashes, count_if(year = b) AS last_crashes, "
    f"{rate_sql('count_if(year = a AND is_death)', 'count_if(year = a)')} AS first_death_rate, "
    f"{rate_sql('count_if(year = b AND is_death)', 'count_if(year = b)')} AS last_death_rate "
    "FROM k, (SELECT min(year) AS a, max(year) AS b FROM k) WHERE year IN (a, b) GROUP BY collision_type)",
    "s AS (SELECT *, first_crashes / sum(first_crashes) OVER () AS s1, last_crashes / sum(last_crashes) OVER () AS s2, "
    "coalesce(first_death_rate, last_death_rate) AS r1, coalesce(last_death_rate, first_death_rate) AS r2 FROM t)",
) + (
    "SELECT collision_type, first_crashes, last_crashes, first_death_rate, last_death_rate, "
    "(s2 - s1) * (r1 + r2) / 2 AS mix_effect, (r2 - r1) * (s1 + s2) / 2 AS rate_effect FROM s"
)

_KNOWN_CTE = (
    "once AS (SELECT * FROM d WHERE report_id NOT IN (SELECT report_id FROM links) "
    "AND is_motorcycle AND district IS NOT NULL AND intensity IS NOT NULL)"
)

DISTRICT_EXCESS_DEATHS_SQL = with_sql(
    REPORTS_CTE,
    LINKS_CTE,
    _KNOWN_CTE,
    "e AS (SELECT district, is_death, avg(CAST(is_death AS INTEGER)) OVER (PARTITION BY lower(vehicle_info), year) AS expected "
    "FROM once WHERE year IS NOT NULL)",
    "g AS (SELECT district, count(*) AS crashes, count_if(is_death) AS deaths, sum(expected) AS expected_deaths FROM e GROUP BY 1)",
) + (
    "SELECT district, crashes, deaths, expected_deaths, CASE WHEN expected_deaths > 0 THEN deaths / expected_deaths END AS ratio, "
    "CASE WHEN expected_deaths > 0 THEN CASE WHEN deaths = 0 THEN 0 ELSE "
    "deaths * (1 - 1 / (9 * deaths) - 1.96 / (3 * sqrt(deaths))) ** 3 / expected_deaths END END AS ci_low, "
    "CASE WHEN expected_deaths > 0 THEN "
    "(deaths + 1) * (1 - 1 / (9 * (deaths + 1)) + 1.96 / (3 * sqrt(deaths + 1))) ** 3 / expected_deaths END AS ci_high FROM g"
)

DEADLIEST_ROAD_STRETCHES_SQL = with_sql(
    REPORTS_CTE,
    LINKS_CTE,
    _KNOWN_CTE,
    r"p AS (SELECT district, is_death, CAST(nullif(regexp_extract(narrative, '\(km ([0-9]{1,4})\)', 1), '') AS INTEGER) AS km FROM once)",
    "s AS (SELECT a.district, a.km AS start_km, count(*) AS crashes, count_if(b.is_death) AS deaths "
    "FROM (SELECT DISTINCT district, km FROM p WHERE km IS NOT NULL) a "
    "JOIN p b ON b.district = a.district AND b.km BETWEEN a.km AND a.km + 4 GROUP BY ALL)",
    "n AS (SELECT district, count_if(is_death) AS all_deaths FROM p WHERE km IS NOT NULL GROUP BY 1)",
) + (
    f"SELECT DISTINCT ON (district) district, start_km, crashes, deaths, {rate_sql('deaths', 'all_deaths')} AS death_share "
    "FROM s JOIN n USING (district) ORDER BY district, deaths DESC, crashes DESC, start_km"
)
