"""DuckDB statements of the rider severity analyses, one constant per analysis in ``riders``."""

from __future__ import annotations

from crashlens.plans.domains import RIDER_CATEGORIES, RIDER_NUMBERS
from crashlens.plans.sql_rules import (
    RIDERS_CTE,
    SEVERITIES,
    finite_sql,
    in_list_sql,
    rate_sql,
    with_sql,
)


def _mix(factors: list[tuple[str, str, list[str]]]) -> str:
    """Row-percentage severity mix over listed levels (occurring levels only)."""
    parts = []
    for name, expr, levels in factors:
        parts.append(
            f"SELECT '{name}' AS factor, CAST({expr} AS VARCHAR) AS level, Accident_Severity FROM riders "
            f"WHERE CAST({expr} AS VARCHAR) IN {in_list_sql(levels)} AND Accident_Severity IS NOT NULL"
        )
    body = " UNION ALL ".join(parts)
    return (
        with_sql(RIDERS_CTE, f"long AS ({body})", "lv AS (SELECT DISTINCT factor, level FROM long)",
              f"sev AS (SELECT unnest({[s for s in SEVERITIES]}) AS Accident_Severity)")
        + "SELECT lv.factor, lv.level, sev.Accident_Severity, "
        "CAST(count(long.level) AS BIGINT) AS rows, "
        "100.0::DOUBLE * count(long.level) / sum(count(long.level)) OVER (PARTITION BY lv.factor, lv.level) AS percent "
        "FROM lv CROSS JOIN sev LEFT JOIN long ON long.factor = lv.factor AND long.level = lv.level "
        "AND long.Accident_Severity = sev.Accident_Severity "
        "GROUP BY lv.factor, lv.level, sev.Accident_Severity"
    )


ALCOHOL = "CASE WHEN Biker_Alcohol = 0 THEN '0' WHEN Biker_Alcohol = 1 THEN '1' END"
SPEEDING = (
    "coalesce(CASE WHEN Speed_Limit = 0 THEN Speed_Over_Limit > 0 "
    "ELSE (CASE WHEN isnan(Speed_Over_Limit / Speed_Limit) THEN false "
    "ELSE Speed_Over_Limit / Speed_Limit > 0.10 END) END, false)"
)
NOVICE = "coalesce(Riding_Experience < 2, false)"

RIDER_SEVERITY_MIX_SQL = _mix(
    [(c, f'"{c}"', RIDER_CATEGORIES[c]) for c in ["Biker_Education_Level", "Biker_Occupation", "Valid_Driving_License"]]
)

ENVIRONMENT_SEVERITY_MIX_SQL = _mix(
    [(c, f'"{c}"', RIDER_CATEGORIES[c]) for c in ["Road_Type", "Weather", "Road_condition", "Time_of_Day"]]
)

AGE_GROUP_SEVERITY_MIX_SQL = (
    "SELECT level AS Age_Group, Accident_Severity, rows, percent FROM ("
    + _mix([("Age_Group", "Age_Group", ["<20", "20-29", "30-39", "40+"])])
    + ")"
)

BEHAVIOUR_SEVERITY_MIX_SQL = (
    with_sql(
        RIDERS_CTE,
        "long AS ("
        f"SELECT 'Biker_Alcohol' AS factor, {ALCOHOL} AS level, Accident_Severity FROM riders "
        f"UNION ALL SELECT 'Wearing_Helmet', CASE WHEN Wearing_Helmet IN ('No', 'Yes') THEN Wearing_Helmet END, "
        "Accident_Severity FROM riders "
        "UNION ALL SELECT 'Talk_While_Riding', CASE WHEN Talk_While_Riding IN ('Never', 'Sometimes', 'Regularly') "
        "THEN Talk_While_Riding END, Accident_Severity FROM riders "
        "UNION ALL SELECT 'Smoke_While_Riding', CASE WHEN Smoke_While_Riding IN ('Never', 'Sometimes', 'Regularly') "
        "THEN Smoke_While_Riding END, Accident_Severity FROM riders)",
        "kept AS (SELECT * FROM long WHERE level IS NOT NULL AND Accident_Severity IS NOT NULL)",
        "lv AS (SELECT DISTINCT factor, level FROM kept UNION SELECT * FROM (VALUES ('Biker_Alcohol', '0'), "
        "('Biker_Alcohol', '1'), ('Wearing_Helmet', 'No'), ('Wearing_Helmet', 'Yes')) t(factor, level))",
        f"sev AS (SELECT unnest({SEVERITIES}) AS Accident_Severity)",
        "cells AS (SELECT lv.factor, lv.level, sev.Accident_Severity, count(kept.level) AS n "
        "FROM lv CROSS JOIN sev LEFT JOIN kept ON kept.factor = lv.factor AND kept.level = lv.level "
        "AND kept.Accident_Severity = sev.Accident_Severity GROUP BY ALL)",
    )
    + "SELECT factor, level, Accident_Severity, CAST(n AS BIGINT) AS rows, "
    f"{rate_sql('n', 'sum(n) OVER (PARTITION BY factor, level)')} AS percent FROM cells"
)

LICENCE_BY_STUDENT_SQL = with_sql(RIDERS_CTE) + (
    "SELECT coalesce(Biker_Occupation = 'Student', false) AS is_student, Valid_Driving_License, "
    "CAST(count(*) AS BIGINT) AS rows, CAST(count_if(severe) AS BIGINT) AS severe, "
    f"{rate_sql('count_if(severe)', 'count(*)')} AS severe_rate FROM riders "
    "WHERE Valid_Driving_License IN ('No', 'Yes') GROUP BY 1, 2"
)

KEY_BEHAVIOUR_RATES_SQL = with_sql(
    RIDERS_CTE,
    "lv AS (SELECT * FROM (VALUES ('Biker_Alcohol', '1'), ('Biker_Alcohol', '0'), "
    "('Valid_Driving_License', 'No'), ('Valid_Driving_License', 'Yes')) t(factor, level))",
    f"long AS (SELECT 'Biker_Alcohol' AS factor, {ALCOHOL} AS level, severe FROM riders "
    "UNION ALL SELECT 'Valid_Driving_License', Valid_Driving_License, severe FROM riders)",
) + (
    "SELECT lv.factor, lv.level, CAST(count(long.level) AS BIGINT) AS rows, "
    "coalesce(" + rate_sql("count_if(long.severe)", "count(long.level)") + ", 0.0) AS severe_rate "
    "FROM lv LEFT JOIN long ON long.factor = lv.factor AND long.level = lv.level GROUP BY ALL"
)

TRAFFIC_DENSITY_RATES_SQL = with_sql(RIDERS_CTE, "d AS (SELECT unnest(range(1, 9)) AS Traffic_Density)") + (
    "SELECT CAST(d.Traffic_Density AS INTEGER) AS Traffic_Density, CAST(count(r.record_id) AS BIGINT) AS rows, "
    "coalesce(" + rate_sql("count_if(r.severe)", "count(r.record_id)") + ", 0.0) AS severe_rate "
    "FROM d LEFT JOIN riders r ON r.Traffic_Density = d.Traffic_Density GROUP BY ALL"
)

ROAD_RISK_RANKING_SQL = with_sql(
    RIDERS_CTE,
    "r AS (SELECT Road_Type, CAST(count(*) AS BIGINT) AS rows, "
    f"{rate_sql('count_if(severe)', 'count(*)')} AS severe_rate FROM riders "
    "WHERE Road_Type IN ('City Road', 'Highway', 'Village Road') GROUP BY 1)",
) + (
    "SELECT Road_Type, rows, severe_rate, "
    "CAST(row_number() OVER (ORDER BY severe_rate, Road_Type) AS INTEGER) AS position, "
    "CASE WHEN severe_rate = min(severe_rate) OVER () THEN 'lowest' "
    "WHEN severe_rate = max(severe_rate) OVER () THEN 'highest' ELSE 'middle' END AS tag FROM r"
)

RISK_INTERACTIONS_SQL = with_sql(
    RIDERS_CTE,
    "cells AS ("
    "SELECT 'age_helmet' AS interaction, a AS row_level, b AS col_level FROM "
    "(SELECT unnest(['<20', '20-29', '30-39', '40+']) AS a), (SELECT unnest(['No', 'Yes']) AS b) "
    "UNION ALL SELECT 'age_novice', a, b FROM (SELECT unnest(['<20', '20-29', '30-39', '40+']) AS a), "
    "(SELECT unnest(['true', 'false']) AS b) "
    "UNION ALL SELECT 'alcohol_time', a, b FROM (SELECT unnest(['0', '1']) AS a), "
    "(SELECT unnest(['Morning', 'Noon', 'Afternoon', 'Evening', 'Night']) AS b) "
    "UNION ALL SELECT 'speeding_surface', a, b FROM (SELECT unnest(['true', 'false']) AS a), "
    "(SELECT unnest(['Dry', 'Wet']) AS b))",
    "long AS ("
    "SELECT 'age_helmet' AS interaction, Age_Group AS row_level, Wearing_Helmet AS col_level, severe FROM riders "
    f"UNION ALL SELECT 'age_novice', Age_Group, CAST({NOVICE} AS VARCHAR), severe FROM riders "
    f"UNION ALL SELECT 'alcohol_time', {ALCOHOL}, Time_of_Day, severe FROM riders "
    f"UNION ALL SELECT 'speeding_surface', CAST({SPEEDING} AS VARCHAR), Road_condition, severe FROM riders)",
) + (
    "SELECT c.interaction, c.row_level, c.col_level, CAST(count(l.severe) AS BIGINT) AS rows, "
    f"{rate_sql('count_if(l.severe)', 'count(l.severe)')} AS severe_rate "
    "FROM cells c LEFT JOIN long l ON l.interaction = c.interaction AND l.row_level = c.row_level "
    "AND l.col_level = c.col_level GROUP BY ALL"
)

RISK_FACTOR_TABLE_SQL = with_sql(
    RIDERS_CTE,
    "v AS (SELECT * FROM riders WHERE Accident_Severity IS NOT NULL)",
    "long AS ("
    "SELECT 'alcohol' AS factor, Biker_Alcohol = 1 AS e, Biker_Alcohol = 0 AS b, severe FROM v "
    f"UNION ALL SELECT 'speeding', {SPEEDING}, NOT {SPEEDING}, severe FROM v "
    "UNION ALL SELECT 'no_licence', Valid_Driving_License = 'No', Valid_Driving_License = 'Yes', severe FROM v "
    "UNION ALL SELECT 'highway', Road_Type = 'Highway', Road_Type = 'Village Road', severe FROM v "
    "UNION ALL SELECT 'old_bike', Bike_Condition = 'Old', Bike_Condition = 'New', severe FROM v)",
    "g AS (SELECT factor, count_if(coalesce(e, false)) AS en, count_if(coalesce(e, false) AND severe) AS eh, "
    "count_if(coalesce(b, false)) AS bn, count_if(coalesce(b, false) AND severe) AS bh FROM long GROUP BY 1)",
) + (
    "SELECT factor, CAST(en AS BIGINT) AS exposed_rows, " + rate_sql("eh", "en") + " AS exposed_rate, "
    "CAST(bn AS BIGINT) AS baseline_rows, " + rate_sql("bh", "bn") + " AS baseline_rate, "
    + rate_sql("eh", "en") + " - " + rate_sql("bh", "bn") + " AS rate_difference FROM g"
)

NOVICE_UPLIFT_BY_AGE_SQL = with_sql(
    RIDERS_CTE,
    "bands AS (SELECT unnest(['<20', '20-29', '30-39', '40+']) AS Age_Group)",
    f"g AS (SELECT b.Age_Group, count_if(r.record_id IS NOT NULL AND {NOVICE}) AS nn, "
    f"count_if(r.record_id IS NOT NULL AND {NOVICE} AND r.severe) AS ns, "
    f"count_if(r.record_id IS NOT NULL AND NOT {NOVICE}) AS en, "
    f"count_if(r.record_id IS NOT NULL AND NOT {NOVICE} AND r.severe) AS es "
    "FROM bands b LEFT JOIN riders r ON r.Age_Group = b.Age_Group GROUP BY 1)",
    f"h AS (SELECT Age_Group, nn, en, {rate_sql('ns', 'nn')} AS nr, {rate_sql('es', 'en')} AS er FROM g)",
) + (
    "SELECT Age_Group, CAST(nn AS BIGINT) AS novice_rows, CAST(en AS BIGINT) AS experienced_rows, "
    "nr AS novice_rate, er AS experienced_rate, nr - er AS difference, "
    "CASE WHEN er = 0 THEN NULL ELSE nr / er END AS ratio FROM h"
)

_FACTORS13 = list(RIDER_CATEGORIES) + ["Age_Group"]
_LEVELS13 = dict(RIDER_CATEGORIES, Age_Group=["<20", "20-29", "30-39", "40+"])

FACTOR_SEVERE_RATES_SQL = with_sql(
    RIDERS_CTE,
    "long AS ("
    + " UNION ALL ".join(
        f"SELECT '{f}' AS factor, \"{f}\" AS level, severe FROM riders WHERE \"{f}\" IN {in_list_sql(_LEVELS13[f])}"
        for f in _FACTORS13
    )
    + ")",
    "g AS (SELECT factor, level, count(*) AS n, count_if(severe) AS s FROM long GROUP BY 1, 2)",
) + (
    "SELECT factor, level, CAST(n AS BIGINT) AS rows, CAST(s AS BIGINT) AS severe, "
    + rate_sql("s", "n")
    + " AS severe_rate, CAST(row_number() OVER (PARTITION BY factor ORDER BY 100.0::DOUBLE * s / n DESC, "
    "level COLLATE \"C\") "
    "AS INTEGER) AS rank_in_factor FROM g"
)


def _cramers(a: str, b: str, a_levels: list[str], b_levels: list[str]) -> str:
    return (
        f"cells AS (SELECT \"{a}\" AS la, \"{b}\" AS lb, count(*) AS o FROM riders "
        f"WHERE \"{a}\" IN {in_list_sql(a_levels)} AND \"{b}\" IN {in_list_sql(b_levels)} GROUP BY 1, 2), "
        "rt AS (SELECT la, sum(o) AS r FROM cells GROUP BY 1), ct AS (SELECT lb, sum(o) AS c FROM cells GROUP BY 1), "
        "s AS (SELECT sum(o) AS n, sum(o * o / (r * c)) AS q, count(DISTINCT cells.la) AS nr, "
        "count(DISTINCT cells.lb) AS nc FROM cells JOIN rt USING (la) JOIN ct USING (lb))"
    )


TALK_SMOKE_ASSOCIATION_SQL = with_sql(
    RIDERS_CTE,
    _cramers("Talk_While_Riding", "Smoke_While_Riding", ["Never", "Sometimes", "Regularly"],
             ["Never", "Sometimes", "Regularly"]),
) + (
    "SELECT CAST(n AS BIGINT) AS n, n * (q - 1) AS chi2, "
    "CASE WHEN least(nr, nc) < 2 THEN NULL ELSE sqrt(greatest(n * (q - 1) / (n * (least(nr, nc) - 1)), 0)) END AS v "
    "FROM s"
)

RIDER_SEGMENTS_SQL = with_sql(
    RIDERS_CTE,
    "seg AS (SELECT *, CASE WHEN Smoke_While_Riding = 'Never' AND Talk_While_Riding = 'Sometimes' THEN 'safe' "
    "WHEN Smoke_While_Riding = 'Sometimes' AND Talk_While_Riding IN ('Never', 'Regularly') THEN 'risky' "
    "WHEN Smoke_While_Riding = 'Regularly' AND Talk_While_Riding IN ('Never', 'Regularly') THEN 'extreme' "
    "ELSE 'other' END AS segment FROM riders)",
    "names AS (SELECT unnest(['safe', 'risky', 'extreme', 'other']) AS segment)",
    "total AS (SELECT count(*) AS t FROM riders)",
) + (
    "SELECT names.segment, CAST(count(seg.record_id) AS BIGINT) AS rows, "
    "coalesce(" + rate_sql("count(seg.record_id)", "any_value(total.t)") + ", 0.0) AS share, "
    "avg(seg.Biker_Age) AS mean_age, 100.0 * avg(seg.Biker_Alcohol) AS drinking_rate, "
    + rate_sql("count_if(seg.severe)", "count(seg.record_id)")
    + " AS severe_rate FROM names CROSS JOIN total LEFT JOIN seg ON seg.segment = names.segment GROUP BY 1"
)

CONFOUNDER_PROFILE_SQL = with_sql(
    RIDERS_CTE,
    "long AS ("
    "SELECT 'Road_Type' AS grouping, Road_Type AS level, * EXCLUDE (Road_Type) FROM riders "
    "WHERE Road_Type IN ('City Road', 'Highway', 'Village Road') "
    "UNION ALL BY NAME SELECT 'Road_condition' AS grouping, Road_condition AS level, * EXCLUDE (Road_condition) "
    "FROM riders WHERE Road_condition IN ('Dry', 'Wet') "
    "UNION ALL BY NAME SELECT 'Age_Group x Wearing_Helmet' AS grouping, Age_Group || '|' || Wearing_Helmet AS level, "
    "* FROM riders WHERE Age_Group IS NOT NULL AND Wearing_Helmet IN ('No', 'Yes'))",
) + (
    "SELECT grouping, level, CAST(count(*) AS BIGINT) AS rows, 100.0 * avg(Biker_Alcohol) AS drinking_rate, "
    "avg(Bike_Speed) AS mean_speed, avg(Speed_Limit) AS mean_limit, avg(Speed_Over_Limit) AS mean_excess, "
    + rate_sql(f"count_if({SPEEDING})", "count(*)")
    + " AS speeding_rate FROM long GROUP BY 1, 2"
)

EXCESS_SPEED_BY_SEVERITY_SQL = with_sql(
    RIDERS_CTE,
    f"v AS (SELECT Accident_Severity, Speed_Over_Limit AS x FROM riders WHERE Accident_Severity IS NOT NULL "
    f"AND {finite_sql('Speed_Over_Limit')})",
    "q AS (SELECT Accident_Severity, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, "
    "quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1)",
    "w AS (SELECT q.*, least(coalesce(min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)), q1), q1) AS whisker_low, "
    "greatest(coalesce(max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)), q3), q3) AS whisker_high "
    "FROM q JOIN v USING (Accident_Severity) GROUP BY q.Accident_Severity, q.n, q.q1, q.median, q.q3)",
) + (
    "SELECT w.Accident_Severity, CAST(w.n AS BIGINT) AS n, q1, median, q3, whisker_low, whisker_high, "
    "CAST(count_if(x < whisker_low OR x > whisker_high) AS BIGINT) AS outliers "
    "FROM w JOIN v USING (Accident_Severity) "
    "GROUP BY w.Accident_Severity, w.n, q1, median, q3, whisker_low, whisker_high"
)

RIDER_NUMERIC_OVERVIEW_SQL = with_sql(RIDERS_CTE) + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count({c}) AS BIGINT) AS present, "
    f"min({c}) AS minimum, max({c}) AS maximum, avg({c}) AS mean FROM riders"
    for c in RIDER_NUMBERS
)

RIDER_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM rider_crashes GROUP BY 2"
    for c in RIDER_NUMBERS + list(RIDER_CATEGORIES) + ["Accident_Severity"]
)

PREPARE_RIDERS_SQL = with_sql(RIDERS_CTE) + "SELECT * EXCLUDE (severe) FROM riders"


EXCESS_SPEED_BAND_RATES_SQL = with_sql(
    RIDERS_CTE,
    "b AS (SELECT * FROM (VALUES ('at_or_under', 1), ('over_0_10', 2), ('over_10_20', 3), ('over_20_30', 4), "
    "('over_30', 5)) t(band, band_order))",
    f"r AS (SELECT severe, CASE WHEN NOT {finite_sql('Speed_Over_Limit')} THEN NULL "
    "WHEN Speed_Over_Limit <= 0 THEN 'at_or_under' WHEN Speed_Over_Limit <= 10 THEN 'over_0_10' "
    "WHEN Speed_Over_Limit <= 20 THEN 'over_10_20' WHEN Speed_Over_Limit <= 30 THEN 'over_20_30' "
    "ELSE 'over_30' END AS band FROM riders)",
) + (
    "SELECT b.band, CAST(b.band_order AS INTEGER) AS band_order, CAST(count(r.band) AS BIGINT) AS rows, "
    "CAST(count_if(r.severe) AS BIGINT) AS severe, coalesce(" + rate_sql("count_if(r.severe)", "count(r.band)")
    + ", 0.0) AS severe_rate FROM b LEFT JOIN r USING (band) GROUP BY ALL"
)
