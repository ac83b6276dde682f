"""Plan shape: no Python in the hot path, filters and columns pushed to the scan, properties."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.plans import fatal, reports, riders
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_plans(spark):
    base = data_root() + "/sf0.001"
    for df in [riders.rider_severity_mix(spark, base), riders.rider_density(spark, base),
               fatal.fatal_age_histogram(spark, base), reports.cross_source_duplicates(spark, base),
               reports.late_report_trend_revisions(spark, base)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    base = data_root() + "/sf0.001"
    plan = _plan(reports.yearly_fatality_trend(spark, base))
    assert "narrative" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_repeat_reports_are_matched_by_digest_alone(spark):
    plan = _plan(reports.cross_source_duplicates(spark, data_root() + "/sf0.001"))
    assert "hashpartitioning(_crash" in plan and "hashpartitioning(district" not in plan


def test_crosstab_rows_sum_to_100(spark):
    base = data_root() + "/odd"
    sums = riders.environment_severity_mix(spark, base).groupBy("factor", "level").agg(F.sum("percent").alias("s"))
    assert all(abs(r["s"] - 100.0) < 1e-9 for r in sums.collect())


def test_histogram_counts_sum_to_values(spark):
    base = data_root() + "/odd"
    total = fatal.fatal_age_histogram(spark, base).agg(F.sum("rows")).first()[0]
    moto = fatal.motorcycle_persons(spark, base)
    finite = moto.where(F.col("age").isNotNull() & ~F.isnan("age") & (F.abs(F.col("age")) != float("inf")))
    assert total == finite.count()


def test_results_do_not_depend_on_partitioning(spark):
    base = data_root() + "/sf0.001"
    a = sorted(tuple(r) for r in riders.factor_severe_rates(spark, base).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in riders.factor_severe_rates(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_long_rider_projections_are_compiled_in_parts(spark, scratch):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    rows = spark.range(3).select(F.col("id").alias("record_id"), *[F.lit("40").alias(c) for c in riders.RIDER_COLUMNS[1:]])
    rows.write.parquet(scratch + "/long-projections/rider_crashes.parquet")
    assert riders.prepared_riders(spark, scratch + "/long-projections").where("Biker_Age = 40").count() == 3
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
