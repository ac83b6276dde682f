"""Typing rules of the raw crash tables, written as DuckDB SQL.

The statements beside each analysis module (``riders_sql``, ``fatal_sql``,
``reports_sql``, ``audits_sql``) start from these common table expressions, so
every statement types the raw tables itself: missing tokens, number parsing,
exact level matching. They are independent statements of the rules the Spark
jobs apply, and the tests run both and compare.
"""

from __future__ import annotations

from crashlens.functions.parsing import NULL_TOKENS
from crashlens.plans.domains import RIDER_CATEGORIES, RIDER_NUMBERS

TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
INFINITY_PATTERN = r"[+-]?inf(inity)?"


def trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def missing_sql(c: str) -> str:
    t = trim_sql(c)
    return f"({c} IS NULL OR {t} IN ({TOKENS_SQL}))"


def is_number_sql(c: str) -> str:
    t = trim_sql(c)
    return (
        f"(coalesce(regexp_full_match({t}, '{DECIMAL_PATTERN}'), false) "
        f"OR coalesce(regexp_full_match(lower({t}), '{INFINITY_PATTERN}'), false))"
    )


def number_sql(c: str) -> str:
    t = trim_sql(c)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN}') THEN CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '{INFINITY_PATTERN}') THEN "
        f"CASE WHEN starts_with({t}, '-') THEN -CAST('inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END)"
    )


def text_sql(c: str) -> str:
    return f"(CASE WHEN {missing_sql(c)} THEN NULL ELSE {c} END)"


def rate_sql(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE 100.0::DOUBLE * ({num}) / ({den}) END)"


def finite_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c}))"


def in_list_sql(values: list[str]) -> str:
    return "(" + ", ".join("'" + v + "'" for v in values) + ")"


SEVERITIES = ["Severe Accident", "Moderate Accident", "No Accident"]

# Typed rider rows, as the Spark preparation types them.
RIDERS_CTE = (
    "riders_t AS (SELECT CAST(record_id AS BIGINT) AS record_id, "
    + ", ".join(f"{number_sql(c)} AS {c}" for c in RIDER_NUMBERS)
    + ", "
    + ", ".join(f'{text_sql(c)} AS "{c}"' for c in RIDER_CATEGORIES)
    + f", CASE WHEN Accident_Severity IN {in_list_sql(SEVERITIES)} THEN Accident_Severity END AS Accident_Severity "
    "FROM rider_crashes), "
    "riders AS (SELECT *, "
    "CAST(CASE Accident_Severity WHEN 'Severe Accident' THEN 1 WHEN 'Moderate Accident' THEN 2 "
    "WHEN 'No Accident' THEN 3 END AS INTEGER) AS severity_rank, "
    "CASE WHEN isnan(Bike_Speed - Speed_Limit) THEN NULL ELSE Bike_Speed - Speed_Limit END AS Speed_Over_Limit, "
    "CASE WHEN Biker_Age > 0 AND Biker_Age <= 20 THEN '<20' WHEN Biker_Age > 20 AND Biker_Age <= 30 THEN '20-29' "
    "WHEN Biker_Age > 30 AND Biker_Age <= 40 THEN '30-39' WHEN Biker_Age > 40 AND Biker_Age <= 100 THEN '40+' "
    "END AS Age_Group, "
    "coalesce(Accident_Severity = 'Severe Accident', false) AS severe "
    "FROM riders_t)"
)

# Typed fatal-crash persons.
FATAL_CTE = (
    "fatal AS (SELECT CAST(person_id AS BIGINT) AS person_id, CAST(st_case AS BIGINT) AS st_case, "
    "CAST(veh_no AS INTEGER) AS veh_no, CAST(per_no AS INTEGER) AS per_no, "
    f"{text_sql('a_body')} AS a_body, {number_sql('age')} AS age, {number_sql('hour')} AS hour, {number_sql('month')} AS month, "
    f"{text_sql('a_roadfc')} AS a_roadfc, {text_sql('driver_factor')} AS driver_factor, {text_sql('a_ru')} AS a_ru, "
    f"{text_sql('sex')} AS sex, {text_sql('a_ptype')} AS a_ptype, "
    "coalesce(regexp_matches(a_body, '(?i)Motorcycle|Moped|All-Terrain'), false) AS is_motorcycle "
    "FROM fatal_persons), "
    "moto AS (SELECT * FROM fatal WHERE is_motorcycle)"
)

# Typed collision reports.
REPORTS_CTE = (
    "reports AS (SELECT CAST(report_id AS BIGINT) AS report_id, source, district, "
    f"CASE WHEN {finite_sql(number_sql('year'))} THEN CAST(trunc({number_sql('year')}) AS INTEGER) END AS year, "
    f"{text_sql('vehicle_info')} AS vehicle_info, {text_sql('accident_intensity')} AS intensity, "
    f"coalesce(regexp_matches({text_sql('vehicle_info')}, 'Motorcycle|motorcycle'), false) AS is_motorcycle, "
    f"coalesce({text_sql('accident_intensity')} = 'Death', false) AS is_death, "
    "received_at, narrative FROM crash_reports), "
    "mreports AS (SELECT * FROM reports WHERE is_motorcycle)"
)


def with_sql(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "
