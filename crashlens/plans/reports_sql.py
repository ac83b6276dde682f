"""DuckDB statements of the collision report analyses, one constant per analysis in ``reports``."""

from __future__ import annotations

from crashlens.plans.sql_rules import (
    REPORTS_CTE,
    rate_sql,
    with_sql,
)


def _trend(keys: str, source: str = "mreports", where: str = "TRUE") -> str:
    return (
        f"SELECT {keys}, CAST(count(intensity) AS BIGINT) AS crashes, CAST(count_if(is_death) AS BIGINT) AS deaths, "
        + rate_sql("count_if(is_death)", "count(intensity)")
        + f" AS death_rate FROM {source} WHERE {where} GROUP BY ALL"
    )


YEARLY_FATALITY_TREND_SQL = with_sql(REPORTS_CTE) + _trend("year", where="year IS NOT NULL")
DISTRICT_YEAR_TREND_SQL = with_sql(REPORTS_CTE) + _trend(
    "district, year", where="district IS NOT NULL AND year IS NOT NULL"
)
YEARLY_COLLISION_TYPE_TREND_SQL = with_sql(REPORTS_CTE) + _trend(
    "vehicle_info, year", where="vehicle_info IS NOT NULL AND year IS NOT NULL"
)

DISTRICT_FATALITY_RATES_SQL = with_sql(REPORTS_CTE) + (
    "SELECT district, CAST(count(*) AS BIGINT) AS reports, CAST(count(intensity) AS BIGINT) AS crashes, "
    "CAST(count_if(is_death) AS BIGINT) AS deaths, " + rate_sql("count_if(is_death)", "count(intensity)")
    + " AS death_rate FROM mreports WHERE district IS NOT NULL GROUP BY 1"
)

FATALITY_RATE_CHANGE_SQL = with_sql(REPORTS_CTE, "t AS (" + _trend("year", where="year IS NOT NULL") + ")") + (
    "SELECT min(year) AS first_year, max(year) AS last_year, arg_min(crashes, year) AS first_crashes, "
    "arg_max(crashes, year) AS last_crashes, arg_min(death_rate, year) AS first_death_rate, "
    "arg_max(death_rate, year) AS last_death_rate, "
    "arg_max(crashes, year) - arg_min(crashes, year) AS crash_change, "
    "arg_max(death_rate, year) - arg_min(death_rate, year) AS rate_change FROM t HAVING count(*) > 0"
)

DEADLIEST_COLLISIONS_SQL = with_sql(
    REPORTS_CTE,
    "g AS (SELECT vehicle_info, count(*) AS total, count_if(is_death) AS deaths FROM mreports "
    "WHERE vehicle_info IS NOT NULL GROUP BY 1 HAVING count(*) >= 50)",
    "t AS (SELECT *, 100.0::DOUBLE * deaths / total AS death_rate, "
    "row_number() OVER (ORDER BY 100.0::DOUBLE * deaths / total DESC, vehicle_info COLLATE \"C\") AS rk FROM g)",
) + (
    "SELECT CAST(rk AS INTEGER) AS rank, t.vehicle_info, CAST(total AS BIGINT) AS total, "
    "CAST(deaths AS BIGINT) AS deaths, death_rate, coalesce(p.short_label, substr(t.vehicle_info, 1, 8)) AS label "
    "FROM t LEFT JOIN collision_partners p ON p.vehicle_info = t.vehicle_info WHERE rk <= 10"
)

DISTRICT_RISK_RANKING_SQL = with_sql(
    REPORTS_CTE,
    "g AS (SELECT district, count(*) AS reports, count_if(is_death) AS deaths, "
    "100.0::DOUBLE * count_if(is_death) / count(*) AS death_rate FROM mreports WHERE district IS NOT NULL "
    "GROUP BY 1 HAVING count(*) >= 50)",
) + (
    "SELECT district, CAST(reports AS BIGINT) AS reports, CAST(deaths AS BIGINT) AS deaths, death_rate, "
    "CAST(row_number() OVER (ORDER BY death_rate DESC, district COLLATE \"C\") AS INTEGER) AS position, "
    "CASE WHEN death_rate = max(death_rate) OVER () THEN 'highest' "
    "WHEN death_rate = min(death_rate) OVER () THEN 'lowest' ELSE 'middle' END AS tag FROM g"
)

COLLISION_INTENSITY_MIX_SQL = with_sql(
    REPORTS_CTE,
    "k AS (SELECT vehicle_info, intensity FROM mreports WHERE vehicle_info IS NOT NULL AND intensity IN "
    "('Death', 'Grievous Injury', 'Simple Injury', 'Property Damage'))",
    "lv AS (SELECT DISTINCT vehicle_info FROM k)",
    "i AS (SELECT unnest(['Death', 'Grievous Injury', 'Simple Injury', 'Property Damage']) AS intensity)",
    "c AS (SELECT lv.vehicle_info, i.intensity, count(k.intensity) AS n FROM lv CROSS JOIN i LEFT JOIN k "
    "ON k.vehicle_info = lv.vehicle_info AND k.intensity = i.intensity GROUP BY ALL)",
) + (
    "SELECT vehicle_info, intensity, CAST(n AS BIGINT) AS rows, "
    + rate_sql("n", "sum(n) OVER (PARTITION BY vehicle_info)")
    + " AS percent FROM c"
)

REPORT_ARRIVAL_LAG_SQL = with_sql(
    REPORTS_CTE,
    "g AS (SELECT year, CAST(year(received_at) - year AS INTEGER) AS lag_years, count(*) AS n FROM reports "
    "WHERE year IS NOT NULL GROUP BY 1, 2)",
) + (
    "SELECT year, lag_years, CAST(n AS BIGINT) AS reports, "
    + rate_sql("n", "sum(n) OVER (PARTITION BY year)")
    + " AS share FROM g"
)

SOURCE_YEAR_COVERAGE_SQL = with_sql(REPORTS_CTE) + (
    "SELECT source, year, CAST(count(*) AS BIGINT) AS reports, "
    + rate_sql("count_if(is_motorcycle)", "count(*)") + " AS motorcycle_share, "
    + rate_sql("count_if(is_death)", "count(intensity)")
    + " AS death_share FROM reports WHERE year IS NOT NULL GROUP BY 1, 2"
)

LINKS_CTE = (
    "d AS (SELECT DISTINCT ON (report_id) * FROM reports ORDER BY report_id), "
    "k AS (SELECT * FROM d WHERE district IS NOT NULL AND year IS NOT NULL AND vehicle_info IS NOT NULL "
    "AND intensity IS NOT NULL AND narrative IS NOT NULL), "
    "r AS (SELECT *, first_value(report_id) OVER w AS kept_report_id, first_value(source) OVER w AS kept_source, "
    "count(*) OVER (PARTITION BY district, year, vehicle_info, intensity, narrative) AS n FROM k "
    "WINDOW w AS (PARTITION BY district, year, vehicle_info, intensity, narrative ORDER BY received_at, report_id)), "
    "links AS (SELECT report_id, kept_report_id, coalesce(source = kept_source, false) AS same_source FROM r "
    "WHERE n > 1 AND report_id <> kept_report_id)"
)

CROSS_SOURCE_DUPLICATES_SQL = with_sql(REPORTS_CTE, LINKS_CTE) + "SELECT * FROM links"

DEDUPLICATED_YEARLY_TREND_SQL = with_sql(
    REPORTS_CTE, LINKS_CTE, "kept AS (SELECT * FROM d WHERE report_id NOT IN (SELECT report_id FROM links))"
) + _trend("year", source="kept", where="is_motorcycle AND year IS NOT NULL")

NARRATIVE_CIRCUMSTANCE_RATES_SQL = with_sql(
    REPORTS_CTE,
    "c AS (SELECT *, CASE WHEN narrative IS NULL THEN 'unknown' "
    "WHEN lower(narrative) LIKE '%fled%' THEN 'fled' "
    "WHEN lower(narrative) LIKE '%rain%' OR lower(narrative) LIKE '%wet%' THEN 'rain' "
    "WHEN lower(narrative) LIKE '%midnight%' OR lower(narrative) LIKE '%dusk%' "
    "OR lower(narrative) LIKE '%street lights%' THEN 'dark' "
    "WHEN lower(narrative) LIKE '%overtaking%' THEN 'overtaking' ELSE 'other' END AS circumstance FROM mreports)",
) + (
    "SELECT circumstance, CAST(count(*) AS BIGINT) AS reports, CAST(count(intensity) AS BIGINT) AS crashes, "
    "CAST(count_if(is_death) AS BIGINT) AS deaths, " + rate_sql("count_if(is_death)", "count(intensity)")
    + " AS death_rate FROM c GROUP BY 1"
)

LATE_REPORT_TREND_REVISIONS_SQL = with_sql(
    REPORTS_CTE,
    "d AS (SELECT DISTINCT ON (report_id) * FROM reports ORDER BY report_id)",
    "m AS (SELECT * FROM d WHERE is_motorcycle AND year IS NOT NULL)",
    "lastyear AS (SELECT max(year(received_at)) AS l FROM reports)",
    "grid AS (SELECT y.year, unnest(range(y.year, l + 1)) AS as_of FROM (SELECT DISTINCT year FROM m) y, lastyear "
    "WHERE y.year <= l)",
) + (
    "SELECT grid.year, CAST(grid.as_of AS INTEGER) AS as_of, "
    "CAST(count(m.intensity) AS BIGINT) AS crashes, CAST(count_if(m.is_death) AS BIGINT) AS deaths, "
    + rate_sql("count_if(m.is_death)", "count(m.intensity)")
    + " AS death_rate FROM grid LEFT JOIN m ON m.year = grid.year AND year(m.received_at) <= grid.as_of GROUP BY ALL"
)


SOURCE_INTENSITY_MIX_SQL = with_sql(
    REPORTS_CTE,
    "k AS (SELECT source, intensity FROM mreports WHERE source IS NOT NULL AND intensity IN "
    "('Death', 'Grievous Injury', 'Simple Injury', 'Property Damage'))",
    "lv AS (SELECT DISTINCT source FROM k)",
    "i AS (SELECT unnest(['Death', 'Grievous Injury', 'Simple Injury', 'Property Damage']) AS intensity)",
    "c AS (SELECT lv.source, i.intensity, count(k.intensity) AS n FROM lv CROSS JOIN i LEFT JOIN k "
    "ON k.source = lv.source AND k.intensity = i.intensity GROUP BY ALL)",
) + (
    "SELECT source, intensity, CAST(n AS BIGINT) AS rows, " + rate_sql("n", "sum(n) OVER (PARTITION BY source)")
    + " AS percent FROM c"
)
