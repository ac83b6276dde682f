"""DuckDB statement of what ``stated_figures_check`` returns."""

from __future__ import annotations

from crashlens.plans import audits_sql, fatal_sql, reports_sql, riders_sql
from crashlens.plans.stated_figures import STATED_FIGURES, half_unit

_SOURCES = {
    "risk_factor_table": (riders_sql.RISK_FACTOR_TABLE_SQL, "factor"),
    "confounder_profile": (riders_sql.CONFOUNDER_PROFILE_SQL, "level"),
    "rider_segments": (riders_sql.RIDER_SEGMENTS_SQL, "segment"),
    "risk_interactions": (riders_sql.RISK_INTERACTIONS_SQL, "row_level || '|' || col_level"),
    "vehicle_comparison": (fatal_sql.VEHICLE_COMPARISON_SQL, "cohort"),
    "talk_smoke_association": (riders_sql.TALK_SMOKE_ASSOCIATION_SQL, "'all'"),
    "fatality_rate_change": (reports_sql.FATALITY_RATE_CHANGE_SQL, "'all'"),
    "dataset_overview": (audits_sql.DATASET_OVERVIEW_SQL, "metric"),
}
_FIGURES = [
    f"SELECT '{result}' AS result, '{item}' AS item, '{measure}' AS measure, {stated}::DOUBLE AS stated, "
    f"(SELECT {measure} FROM ({_SOURCES[result][0]}) WHERE {_SOURCES[result][1]} = '{item}') AS computed, {half_unit(stated)}::DOUBLE AS allowed"
    for result, items in STATED_FIGURES.items()
    for item, measures in items.items()
    for measure, stated in measures.items()
]

STATED_FIGURES_CHECK_SQL = (
    "SELECT result, item, measure, stated, computed, coalesce(abs(computed - stated) > allowed, true) AS stale "
    f"FROM ({' UNION ALL '.join(_FIGURES)})"
)
