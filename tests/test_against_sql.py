"""Every analysis with a DuckDB statement returns the same rows as that statement.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
keys, dirty values), where the missing-value and exact-match rules matter.
"""

from __future__ import annotations

import pytest

from crashlens.plans import (
    combinations,
    combinations_sql,
    crashes,
    crashes_sql,
    fatal,
    fatal_sql,
    reports,
    reports_sql,
    riders,
    riders_sql,
    stated_figures,
    stated_figures_sql,
)
from tests.conftest import data_root
from tests.frames import compare, duckdb_rows, spark_rows

# Each analysis beside the DuckDB statement of what it returns.
QUERIES = {
    "prepare_riders": (riders.prepare_riders, riders_sql.PREPARE_RIDERS_SQL),
    "rider_severity_mix": (riders.rider_severity_mix, riders_sql.RIDER_SEVERITY_MIX_SQL),
    "behaviour_severity_mix": (riders.behaviour_severity_mix, riders_sql.BEHAVIOUR_SEVERITY_MIX_SQL),
    "environment_severity_mix": (riders.environment_severity_mix, riders_sql.ENVIRONMENT_SEVERITY_MIX_SQL),
    "age_group_severity_mix": (riders.age_group_severity_mix, riders_sql.AGE_GROUP_SEVERITY_MIX_SQL),
    "licence_by_student": (riders.licence_by_student, riders_sql.LICENCE_BY_STUDENT_SQL),
    "key_behaviour_rates": (riders.key_behaviour_rates, riders_sql.KEY_BEHAVIOUR_RATES_SQL),
    "traffic_density_rates": (riders.traffic_density_rates, riders_sql.TRAFFIC_DENSITY_RATES_SQL),
    "road_risk_ranking": (riders.road_risk_ranking, riders_sql.ROAD_RISK_RANKING_SQL),
    "risk_interactions": (riders.risk_interactions, riders_sql.RISK_INTERACTIONS_SQL),
    "risk_factor_table": (riders.risk_factor_table, riders_sql.RISK_FACTOR_TABLE_SQL),
    "novice_uplift_by_age": (riders.novice_uplift_by_age, riders_sql.NOVICE_UPLIFT_BY_AGE_SQL),
    "factor_severe_rates": (riders.factor_severe_rates, riders_sql.FACTOR_SEVERE_RATES_SQL),
    "talk_smoke_association": (riders.talk_smoke_association, riders_sql.TALK_SMOKE_ASSOCIATION_SQL),
    "rider_segments": (riders.rider_segments, riders_sql.RIDER_SEGMENTS_SQL),
    "confounder_profile": (riders.confounder_profile, riders_sql.CONFOUNDER_PROFILE_SQL),
    "excess_speed_by_severity": (riders.excess_speed_by_severity, riders_sql.EXCESS_SPEED_BY_SEVERITY_SQL),
    "rider_numeric_overview": (riders.rider_numeric_overview, riders_sql.RIDER_NUMERIC_OVERVIEW_SQL),
    "rider_value_counts": (riders.rider_value_counts, riders_sql.RIDER_VALUE_COUNTS_SQL),
    "fatal_median_age": (fatal.fatal_median_age, fatal_sql.FATAL_MEDIAN_AGE_SQL),
    "fatal_months": (fatal.fatal_months, fatal_sql.FATAL_MONTHS_SQL),
    "fatal_road_classes": (fatal.fatal_road_classes, fatal_sql.FATAL_ROAD_CLASSES_SQL),
    "fatal_driver_factors": (fatal.fatal_driver_factors, fatal_sql.FATAL_DRIVER_FACTORS_SQL),
    "fatal_area_by_factor": (fatal.fatal_area_by_factor, fatal_sql.FATAL_AREA_BY_FACTOR_SQL),
    "fatal_factor_by_hour": (fatal.fatal_factor_by_hour, fatal_sql.FATAL_FACTOR_BY_HOUR_SQL),
    "vehicle_comparison": (fatal.vehicle_comparison, fatal_sql.VEHICLE_COMPARISON_SQL),
    "fatal_age_comparison": (fatal.fatal_age_comparison, fatal_sql.FATAL_AGE_COMPARISON_SQL),
    "fatal_case_involvement": (fatal.fatal_case_involvement, fatal_sql.FATAL_CASE_INVOLVEMENT_SQL),
    "fatal_road_class_by_area": (fatal.fatal_road_class_by_area, fatal_sql.FATAL_ROAD_CLASS_BY_AREA_SQL),
    "fatal_hour_month_matrix": (fatal.fatal_hour_month_matrix, fatal_sql.FATAL_HOUR_MONTH_MATRIX_SQL),
    "yearly_fatality_trend": (reports.yearly_fatality_trend, reports_sql.YEARLY_FATALITY_TREND_SQL),
    "district_year_trend": (reports.district_year_trend, reports_sql.DISTRICT_YEAR_TREND_SQL),
    "yearly_collision_type_trend": (reports.yearly_collision_type_trend, reports_sql.YEARLY_COLLISION_TYPE_TREND_SQL),
    "district_fatality_rates": (reports.district_fatality_rates, reports_sql.DISTRICT_FATALITY_RATES_SQL),
    "fatality_rate_change": (reports.fatality_rate_change, reports_sql.FATALITY_RATE_CHANGE_SQL),
    "deadliest_collisions": (reports.deadliest_collisions, reports_sql.DEADLIEST_COLLISIONS_SQL),
    "district_risk_ranking": (reports.district_risk_ranking, reports_sql.DISTRICT_RISK_RANKING_SQL),
    "collision_intensity_mix": (reports.collision_intensity_mix, reports_sql.COLLISION_INTENSITY_MIX_SQL),
    "report_arrival_lag": (reports.report_arrival_lag, reports_sql.REPORT_ARRIVAL_LAG_SQL),
    "source_year_coverage": (reports.source_year_coverage, reports_sql.SOURCE_YEAR_COVERAGE_SQL),
    "cross_source_duplicates": (reports.cross_source_duplicates, reports_sql.CROSS_SOURCE_DUPLICATES_SQL),
    "deduplicated_yearly_trend": (reports.deduplicated_yearly_trend, reports_sql.DEDUPLICATED_YEARLY_TREND_SQL),
    "narrative_circumstance_rates": (reports.narrative_circumstance_rates, reports_sql.NARRATIVE_CIRCUMSTANCE_RATES_SQL),
    "late_report_trend_revisions": (reports.late_report_trend_revisions, reports_sql.LATE_REPORT_TREND_REVISIONS_SQL),
    "severe_risk_combinations": (combinations.severe_risk_combinations, combinations_sql.SEVERE_RISK_COMBINATIONS_SQL),
    "crash_register": (crashes.crash_register, crashes_sql.CRASH_REGISTER_SQL),
    "death_rate_decomposition": (crashes.death_rate_decomposition, crashes_sql.DEATH_RATE_DECOMPOSITION_SQL),
    "district_excess_deaths": (crashes.district_excess_deaths, crashes_sql.DISTRICT_EXCESS_DEATHS_SQL),
    "deadliest_road_stretches": (crashes.deadliest_road_stretches, crashes_sql.DEADLIEST_ROAD_STRETCHES_SQL),
    "excess_speed_band_rates": (riders.excess_speed_band_rates, riders_sql.EXCESS_SPEED_BAND_RATES_SQL),
    "fatal_person_type_mix": (fatal.fatal_person_type_mix, fatal_sql.FATAL_PERSON_TYPE_MIX_SQL),
    "stated_figures_check": (stated_figures.stated_figures_check, stated_figures_sql.STATED_FIGURES_CHECK_SQL),
    "source_intensity_mix": (reports.source_intensity_mix, reports_sql.SOURCE_INTENSITY_MIX_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_statement(spark, name, folder):
    data_dir = f"{data_root()}/{folder}"
    query, sql = QUERIES[name]
    got = spark_rows(query(spark, data_dir))
    expected = duckdb_rows(data_dir, sql)
    assert compare(got, expected) is None, compare(got, expected)
