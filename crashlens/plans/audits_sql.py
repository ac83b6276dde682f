"""DuckDB statements of the audits and the overview, one constant per analysis in ``audits``."""

from __future__ import annotations

from crashlens.plans.domains import RIDER_CATEGORIES, RIDER_NUMBERS
from crashlens.plans.sql_rules import (
    FATAL_CTE,
    REPORTS_CTE,
    RIDERS_CTE,
    SEVERITIES,
    finite_sql,
    in_list_sql,
    is_number_sql,
    missing_sql,
    number_sql,
    rate_sql,
    with_sql,
)


_RANGES = [
    ("rider_crashes", "Biker_Age", 15, 70), ("rider_crashes", "Riding_Experience", 0, 30),
    ("rider_crashes", "Daily_Travel_Distance", 0, 150), ("rider_crashes", "Traffic_Density", 1, 8),
    ("rider_crashes", "Speed_Limit", 40, 80), ("rider_crashes", "Bike_Speed", 20, 120),
    ("rider_crashes", "Number_of_Vehicles", 1, 8), ("rider_crashes", "Biker_Alcohol", 0, 1),
    ("fatal_persons", "age", 0, 120), ("fatal_persons", "hour", 0, 23), ("fatal_persons", "month", 1, 12),
    ("crash_reports", "year", 2007, 2021),
]

NUMERIC_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count_if({missing_sql(c)}) AS BIGINT) AS missing, "
    f"CAST(count_if(NOT {missing_sql(c)} AND NOT {is_number_sql(c)}) AS BIGINT) AS unparsable, "
    f"CAST(count_if(NOT {missing_sql(c)} AND {is_number_sql(c)}) AS BIGINT) AS parsed, "
    f"CAST(count_if(NOT {missing_sql(c)} AND {is_number_sql(c)} AND NOT ({finite_sql(number_sql(c))} "
    f"AND {number_sql(c)} BETWEEN {lo} AND {hi})) AS BIGINT) AS out_of_range FROM {t}"
    for t, c, lo, hi in _RANGES
)

UNMAPPED_CATEGORY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS value, CAST(count(*) AS BIGINT) AS rows FROM rider_crashes "
    f"WHERE NOT {missing_sql(chr(34) + c + chr(34))} AND \"{c}\" NOT IN {in_list_sql(levels)} GROUP BY 2"
    for c, levels in list(RIDER_CATEGORIES.items()) + [("Accident_Severity", SEVERITIES)]
)


def _delivery(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, CAST((SELECT count(*) FROM {table}) AS BIGINT) AS rows, "
        f"CAST((SELECT count(DISTINCT {key}) FROM {table}) AS BIGINT) AS distinct_ids, "
        f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS distinct_rows, "
        f"CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) "
        "AS extra_copies, "
        f"CAST((SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) "
        "AS ids_with_copies"
    )


DUPLICATE_DELIVERY_AUDIT_SQL = " UNION ALL ".join(
    [_delivery("rider_crashes", "record_id"), _delivery("fatal_persons", "person_id"),
     _delivery("crash_reports", "report_id")]
)

DATASET_OVERVIEW_SQL = with_sql(RIDERS_CTE, FATAL_CTE, REPORTS_CTE) + " UNION ALL ".join(
    [
        "SELECT 'rider_rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM riders",
        "SELECT 'severe', CAST(count_if(Accident_Severity = 'Severe Accident') AS DOUBLE) FROM riders",
        "SELECT 'moderate', CAST(count_if(Accident_Severity = 'Moderate Accident') AS DOUBLE) FROM riders",
        "SELECT 'no_accident', CAST(count_if(Accident_Severity = 'No Accident') AS DOUBLE) FROM riders",
        "SELECT 'severe_share', " + rate_sql("count_if(Accident_Severity = 'Severe Accident')", "count(*)")
        + " FROM riders",
        "SELECT 'moderate_share', " + rate_sql("count_if(Accident_Severity = 'Moderate Accident')", "count(*)")
        + " FROM riders",
        "SELECT 'no_accident_share', " + rate_sql("count_if(Accident_Severity = 'No Accident')", "count(*)")
        + " FROM riders",
    ]
    + [f"SELECT 'mean_{c}', avg({c}) FROM riders" for c in RIDER_NUMBERS]
    + [
        "SELECT 'fatal_rows', CAST(count(*) AS DOUBLE) FROM fatal",
        "SELECT 'fatal_motorcycle_rows', CAST(count_if(is_motorcycle) AS DOUBLE) FROM fatal",
        "SELECT 'fatal_motorcycle_share', " + rate_sql("count_if(is_motorcycle)", "count(*)") + " FROM fatal",
        "SELECT 'report_rows', CAST(count(*) AS DOUBLE) FROM reports",
        "SELECT 'report_motorcycle_rows', CAST(count_if(is_motorcycle) AS DOUBLE) FROM reports",
        "SELECT 'report_motorcycle_share', " + rate_sql("count_if(is_motorcycle)", "count(*)") + " FROM reports",
        "SELECT 'truck_share', " + rate_sql("count_if(is_motorcycle AND vehicle_info LIKE '%Truck%')",
                                        "count_if(is_motorcycle)") + " FROM reports",
    ]
)

def _quarantine_reason() -> tuple[str, str]:
    bad_number, out_range = [], []
    for t, c, lo, hi in _RANGES[:8]:
        present = f"NOT {missing_sql(c)}"
        bad_number.append(f"WHEN {present} AND (NOT {is_number_sql(c)} OR NOT {finite_sql(number_sql(c))}) THEN '{c}'")
        out_range.append(
            f"WHEN {present} AND {is_number_sql(c)} AND {finite_sql(number_sql(c))} AND NOT ({number_sql(c)} BETWEEN {lo} AND {hi}) "
            f"THEN '{c}'"
        )
    return "CASE " + " ".join(bad_number) + " END", "CASE " + " ".join(out_range) + " END"


_BAD_NUMBER, _OUT_OF_RANGE = _quarantine_reason()

QUARANTINE_RIDER_ROWS_SQL = (
    "WITH m AS (SELECT record_id, "
    f"coalesce(Accident_Severity IN {in_list_sql(SEVERITIES)}, false) AS sev_ok, "
    f"{_BAD_NUMBER} AS bad_number, {_OUT_OF_RANGE} AS out_range FROM rider_crashes) "
    "SELECT CAST(record_id AS BIGINT) AS record_id, "
    "CASE WHEN NOT sev_ok THEN 'bad_severity' WHEN bad_number IS NOT NULL THEN 'bad_number' "
    "ELSE 'out_of_range' END AS reason, "
    "CASE WHEN NOT sev_ok THEN NULL WHEN bad_number IS NOT NULL THEN bad_number ELSE out_range END AS column_name "
    "FROM m WHERE NOT sev_ok OR bad_number IS NOT NULL OR out_range IS NOT NULL"
)
