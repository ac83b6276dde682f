"""DuckDB statements of the fatal-crash person analyses, one constant per analysis in ``fatal``."""

from __future__ import annotations

from crashlens.plans.sql_rules import (
    FATAL_CTE,
    finite_sql,
    rate_sql,
    with_sql,
)


FATAL_MEDIAN_AGE_SQL = with_sql(FATAL_CTE) + (
    f"SELECT CAST(count(age) FILTER (WHERE {finite_sql('age')}) AS BIGINT) AS n, "
    f"quantile_cont(age, 0.5) FILTER (WHERE {finite_sql('age')}) AS median_age FROM moto"
)

FATAL_MONTHS_SQL = with_sql(FATAL_CTE) + (
    "SELECT month, CAST(count(*) AS BIGINT) AS rows FROM moto WHERE month IS NOT NULL GROUP BY 1"
)

FATAL_ROAD_CLASSES_SQL = with_sql(
    FATAL_CTE,
    "g AS (SELECT a_roadfc, count(*) AS n FROM moto WHERE a_roadfc IS NOT NULL GROUP BY 1)",
    "t AS (SELECT *, row_number() OVER (ORDER BY n DESC, a_roadfc COLLATE \"C\") AS rk FROM g)",
) + (
    "SELECT CAST(rk AS INTEGER) AS rank, t.a_roadfc, CAST(n AS BIGINT) AS rows, "
    "coalesce(l.label, substr(t.a_roadfc, 1, 6)) AS label FROM t "
    "LEFT JOIN road_function_classes l ON l.a_roadfc = t.a_roadfc WHERE rk <= 8"
)

FATAL_DRIVER_FACTORS_SQL = with_sql(
    FATAL_CTE,
    "f AS (SELECT unnest(['speeding_driver_involved', 'drunk_driver_involved', 'other']) AS driver_factor)",
    "g AS (SELECT f.driver_factor, count(moto.person_id) AS n FROM f LEFT JOIN moto USING (driver_factor) GROUP BY 1)",
) + "SELECT driver_factor, CAST(n AS BIGINT) AS rows, " + rate_sql("n", "sum(n) OVER ()") + " AS share FROM g"


def _factor_mix(key: str, key_expr: str, where: str) -> str:
    return with_sql(
        FATAL_CTE,
        f"k AS (SELECT {key_expr} AS {key}, driver_factor FROM moto WHERE {where} AND driver_factor IN "
        "('speeding_driver_involved', 'drunk_driver_involved', 'other'))",
        f"lv AS (SELECT DISTINCT {key} FROM k)",
        "f AS (SELECT unnest(['speeding_driver_involved', 'drunk_driver_involved', 'other']) AS driver_factor)",
        f"c AS (SELECT lv.{key}, f.driver_factor, count(k.{key}) AS n FROM lv CROSS JOIN f "
        f"LEFT JOIN k ON k.{key} = lv.{key} AND k.driver_factor = f.driver_factor GROUP BY ALL)",
    ) + f"SELECT {key}, driver_factor, CAST(n AS BIGINT) AS rows, " + rate_sql(
        "n", f"sum(n) OVER (PARTITION BY {key})"
    ) + " AS percent FROM c"


FATAL_AREA_BY_FACTOR_SQL = _factor_mix("a_ru", "a_ru", "a_ru IN ('Rural', 'Urban')")
FATAL_FACTOR_BY_HOUR_SQL = _factor_mix(
    "hour", "CAST(hour AS INTEGER)", f"{finite_sql('hour')} AND hour = floor(hour) AND hour BETWEEN 0 AND 23"
)

VEHICLE_COMPARISON_SQL = with_sql(
    FATAL_CTE,
    "c AS (SELECT unnest(['motorcycle', 'other']) AS cohort)",
    "t AS (SELECT CASE WHEN is_motorcycle THEN 'motorcycle' ELSE 'other' END AS cohort, * FROM fatal)",
) + (
    "SELECT c.cohort, CAST(count(t.person_id) AS BIGINT) AS rows, "
    f"avg(t.age) FILTER (WHERE {finite_sql('t.age')}) AS mean_age, "
    + rate_sql("count_if(t.driver_factor = 'speeding_driver_involved')", "count(t.person_id)") + " AS speeding_share, "
    + rate_sql("count_if(t.driver_factor = 'drunk_driver_involved')", "count(t.person_id)") + " AS drunk_share, "
    + rate_sql("count_if(t.a_ru = 'Rural')", "count(t.person_id)")
    + " AS rural_share FROM c LEFT JOIN t USING (cohort) GROUP BY 1"
)

FATAL_AGE_COMPARISON_SQL = with_sql(
    FATAL_CTE,
    "b AS (SELECT CASE WHEN is_motorcycle THEN 'motorcycle' ELSE 'other' END AS cohort, "
    "CASE WHEN age > 0 AND age <= 20 THEN '<20' WHEN age > 20 AND age <= 30 THEN '20-29' "
    "WHEN age > 30 AND age <= 40 THEN '30-39' WHEN age > 40 AND age <= 50 THEN '40-49' "
    "WHEN age > 50 AND age <= 60 THEN '50-59' WHEN age > 60 AND age <= 100 THEN '60+' END AS age_band FROM fatal)",
    "grid AS (SELECT * FROM (SELECT unnest(['motorcycle', 'other']) AS cohort), "
    "(SELECT unnest(['<20', '20-29', '30-39', '40-49', '50-59', '60+']) AS age_band))",
    "g AS (SELECT grid.cohort, grid.age_band, count(b.age_band) AS n FROM grid LEFT JOIN b "
    "ON b.cohort = grid.cohort AND b.age_band = grid.age_band GROUP BY ALL)",
) + (
    "SELECT cohort, age_band, CAST(n AS BIGINT) AS rows, round_even("
    + rate_sql("n", "sum(n) OVER (PARTITION BY cohort)")
    + ", 1) AS percent FROM g"
)

FATAL_CASE_INVOLVEMENT_SQL = with_sql(
    FATAL_CTE,
    "p AS (SELECT st_case, person_id, bool_or(is_motorcycle) AS m FROM fatal GROUP BY 1, 2)",
    "c AS (SELECT st_case, count(*) AS persons, bool_or(m) AS m FROM p GROUP BY 1)",
) + (
    "SELECT CAST(persons AS BIGINT) AS persons, CAST(count(*) AS BIGINT) AS cases, "
    "CAST(count_if(m) AS BIGINT) AS motorcycle_cases, " + rate_sql("count_if(m)", "count(*)")
    + " AS motorcycle_share FROM c GROUP BY 1"
)

FATAL_ROAD_CLASS_BY_AREA_SQL = with_sql(
    FATAL_CTE,
    "g AS (SELECT a_roadfc, a_ru, count(*) AS n FROM moto WHERE a_ru IN ('Rural', 'Urban') "
    "AND a_roadfc IS NOT NULL GROUP BY 1, 2)",
) + (
    "SELECT g.a_roadfc, a_ru, CAST(n AS BIGINT) AS rows, " + rate_sql("n", "sum(n) OVER (PARTITION BY g.a_roadfc)")
    + " AS percent, coalesce(l.label, substr(g.a_roadfc, 1, 6)) AS label, CAST(l.class_rank AS INTEGER) AS class_rank "
    "FROM g LEFT JOIN road_function_classes l ON l.a_roadfc = g.a_roadfc"
)

FATAL_HOUR_MONTH_MATRIX_SQL = with_sql(
    FATAL_CTE,
    "grid AS (SELECT * FROM (SELECT unnest(range(0, 24)) AS hour), (SELECT unnest(range(1, 13)) AS month))",
    f"k AS (SELECT CAST(hour AS INTEGER) AS hour, CAST(month AS INTEGER) AS month FROM moto "
    f"WHERE {finite_sql('hour')} AND hour = floor(hour) AND hour BETWEEN 0 AND 23 "
    f"AND {finite_sql('month')} AND month = floor(month) AND month BETWEEN 1 AND 12)",
) + (
    "SELECT CAST(grid.hour AS INTEGER) AS hour, CAST(grid.month AS INTEGER) AS month, "
    "CAST(count(k.hour) AS BIGINT) AS rows FROM grid LEFT JOIN k ON k.hour = grid.hour AND k.month = grid.month "
    "GROUP BY ALL"
)


FATAL_PERSON_TYPE_MIX_SQL = with_sql(
    FATAL_CTE,
    "k AS (SELECT CASE WHEN is_motorcycle THEN 'motorcycle' ELSE 'other' END AS cohort, a_ptype FROM fatal "
    "WHERE a_ptype IN ('Driver', 'Passenger', 'Pedestrian', 'Cyclist'))",
    "grid AS (SELECT * FROM (SELECT unnest(['motorcycle', 'other']) AS cohort), "
    "(SELECT unnest(['Driver', 'Passenger', 'Pedestrian', 'Cyclist']) AS a_ptype))",
    "c AS (SELECT grid.cohort, grid.a_ptype, count(k.a_ptype) AS n FROM grid LEFT JOIN k "
    "ON k.cohort = grid.cohort AND k.a_ptype = grid.a_ptype GROUP BY ALL)",
) + (
    "SELECT cohort, a_ptype, CAST(n AS BIGINT) AS rows, " + rate_sql("n", "sum(n) OVER (PARTITION BY cohort)")
    + " AS percent FROM c"
)
