"""The study's single entry point: run every analysis and publish each result table.

The three raw tables are typed once and written as shared inputs; every
analysis then reads those copies, and the two attribution results share one
all-rows forest. Each run writes beside the published results and publishes its
results together when all are written, so readers never see results of two runs
side by side, and a stopped run leaves the published ones as they were. Runs take
turns between two folders. Once a run is published, the results of the one before
it are emptied, so one complete copy of each result is left.
"""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans import fatal, reports, riders, severity_model
from crashlens.plans.audits import dataset_overview
from crashlens.plans.shared import release, share
from crashlens.session import job_folder
from crashlens.sources.sinks import has_results, publish_results, published_results, retire_table, write_table

# The published results, by name, in report order.
STUDY_RESULTS: list[tuple[str, Callable[[SparkSession, str], DataFrame]]] = [
    ("rider_density", riders.rider_density),
    ("rider_severity_mix", riders.rider_severity_mix),
    ("licence_by_student", riders.licence_by_student),
    ("behaviour_severity_mix", riders.behaviour_severity_mix),
    ("excess_speed_by_severity", riders.excess_speed_by_severity),
    ("key_behaviour_rates", riders.key_behaviour_rates),
    ("environment_severity_mix", riders.environment_severity_mix),
    ("traffic_density_rates", riders.traffic_density_rates),
    ("road_risk_ranking", riders.road_risk_ranking),
    ("fatal_age_histogram", fatal.fatal_age_histogram),
    ("fatal_hour_histogram", fatal.fatal_hour_histogram),
    ("fatal_median_age", fatal.fatal_median_age),
    ("fatal_months", fatal.fatal_months),
    ("fatal_road_classes", fatal.fatal_road_classes),
    ("fatal_driver_factors", fatal.fatal_driver_factors),
    ("fatal_area_by_factor", fatal.fatal_area_by_factor),
    ("severity_drivers", severity_model.severity_drivers),
    ("risk_interactions", riders.risk_interactions),
    ("model_evaluation", severity_model.model_evaluation),
    ("cross_validated_f1", severity_model.cross_validated_f1),
    ("yearly_fatality_trend", reports.yearly_fatality_trend),
    ("deadliest_collisions", reports.deadliest_collisions),
    ("fatal_age_comparison", fatal.fatal_age_comparison),
    ("dataset_overview", dataset_overview),
    ("vehicle_comparison", fatal.vehicle_comparison),
    ("environment_contribution", severity_model.environment_contribution),
    ("risk_factor_table", riders.risk_factor_table),
]


# The folders that runs write to in turn.
SLOTS = ("results-a", "results-b")


def write_shared_inputs(spark: SparkSession, data_dir: str, root: str) -> None:
    """Type each raw table once and register the written copies for this run."""
    inputs = {
        "riders": riders.prepared_riders(spark, data_dir),
        "fatal_persons": fatal.typed_fatal_persons(spark, data_dir),
        "crash_reports": reports.typed_reports(spark, data_dir, with_narrative=True),
    }
    paths = {name: write_table(df, f"{root}/inputs/{name}") for name, df in inputs.items()}
    for name, path in paths.items():
        share(data_dir, name, path)


FOREST_RESULTS = {"severity_drivers", "model_evaluation", "cross_validated_f1", "environment_contribution"}


def run_study(
    spark: SparkSession,
    data_dir: str,
    root: str,
    settings: severity_model.ForestSettings | None = None,
    parallelism: int = 4,
) -> list[tuple[str, int, str]]:
    """Write every study result under ``root`` and publish them; returns ``(result, rows, path)`` per table.

    Up to ``parallelism`` analyses are submitted at once from driver threads;
    each is an independent set of Spark jobs over the shared inputs, so small
    analyses overlap instead of waiting for the forest fits. A run that stops after
    publishing but before it has emptied the earlier results leaves that to the next
    run, which overwrites them.
    """
    published = {row["result"]: row["path"] for row in published_results(spark, root).collect()} if has_results(spark, root) else {}
    current, free = SLOTS if f"{root}/{SLOTS[0]}/" in next(iter(published.values()), "") else SLOTS[::-1]
    run = f"{root}/{free}"
    write_shared_inputs(spark, data_dir, root)

    def write(item: tuple[str, Callable[..., DataFrame]]) -> tuple[str, int, str]:
        name, job = item
        df = job(spark, data_dir, settings) if name in FOREST_RESULTS else job(spark, data_dir)
        path = write_table(df, f"{run}/{name}")
        return name, spark.read.parquet(path).count(), path

    try:
        with ThreadPool(max(1, parallelism)) as pool:
            written = pool.map(write, STUDY_RESULTS)
    finally:
        release(data_dir)
    publish_results(spark, root, written)
    for name in published:
        retire_table(spark, f"{root}/{current}/{name}")
    return written


def severity_report_refresh(
    spark: SparkSession, data_dir: str, settings: severity_model.ForestSettings | None = None
) -> DataFrame:
    """Run the whole study from the raw tables; one row per published result with its row count."""
    root = job_folder(spark, "severity_report", data_dir)
    written = run_study(spark, data_dir, root, settings)
    return spark.createDataFrame([(name, rows) for name, rows, _ in written], "result string, rows bigint")
