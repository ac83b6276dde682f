"""Streaming jobs end equal to the batch results on one row per id, and restart cleanly."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crashlens.plans import reports, riders
from crashlens.sources.tables import MissingColumnsError
from crashlens.streaming import jobs
from tests.conftest import data_root
from tests.frames import compare, spark_rows


def test_ingest_keeps_each_report_once_across_restarts(spark, scratch):
    base = data_root() + "/odd"
    target, ckpt = os.path.join(scratch, "ingest"), os.path.join(scratch, "ingest_ckpt")
    jobs.ingest_reports(spark, base, target, ckpt)
    jobs.ingest_reports(spark, base, target, ckpt)
    got = spark.read.parquet(target)
    expected = reports.typed_reports(spark, base).dropDuplicates(["report_id"])
    assert got.count() == expected.count()
    assert got.groupBy("report_id").count().where("count > 1").count() == 0
    assert compare(spark_rows(got), spark_rows(expected.select(*got.columns))) is None


def test_running_trend_equals_batch_trend_on_distinct_reports(spark, scratch):
    base = data_root() + "/odd"
    target, ckpt = os.path.join(scratch, "trend"), os.path.join(scratch, "trend_ckpt")
    jobs.running_yearly_trend(spark, base, target, ckpt)
    jobs.running_yearly_trend(spark, base, target, ckpt)
    got = spark.read.parquet(target)
    distinct = reports.typed_reports(spark, base).dropDuplicates(["report_id"]).where(F.col("is_motorcycle"))
    expected = reports.yearly_trend(distinct, ["year"])
    assert compare(spark_rows(got), spark_rows(expected.select(*got.columns))) is None


def test_running_road_rates_count_each_record_once(spark, scratch):
    base = data_root() + "/odd"
    target, ckpt = os.path.join(scratch, "road"), os.path.join(scratch, "road_ckpt")
    got = spark.read.parquet(jobs.running_road_severity(spark, base, target, ckpt))
    distinct = riders.prepared_riders(spark, base).dropDuplicates(["record_id"])
    total = distinct.where(F.col("Road_Type").isin("City Road", "Highway", "Village Road")).count()
    assert got.agg(F.sum("rows")).first()[0] == total


def test_streams_stop_before_output_when_a_column_is_missing(spark, scratch):
    raw = spark.read.parquet(f"{data_root()}/odd/crash_reports.parquet")
    raw.drop("accident_intensity").write.parquet(os.path.join(scratch, "landed", "crash_reports.parquet"))
    target = os.path.join(scratch, "no_output")
    with pytest.raises(MissingColumnsError):
        jobs.ingest_reports(spark, os.path.join(scratch, "landed"), target, os.path.join(scratch, "no_output_ckpt"))
    assert not os.path.exists(target)


def test_second_delivery_with_repeats_adds_only_new_reports(spark, scratch):
    raw = spark.read.parquet(f"{data_root()}/odd/crash_reports.parquet")
    folder, path = os.path.join(scratch, "deliveries"), os.path.join(scratch, "deliveries", "crash_reports.parquet")
    target, ckpt = os.path.join(scratch, "delivered"), os.path.join(scratch, "delivered_ckpt")
    raw.where(F.pmod(F.xxhash64("report_id"), F.lit(2)) == 0).write.parquet(path)
    jobs.ingest_reports(spark, folder, target, ckpt)
    raw.write.mode("append").parquet(path)
    jobs.ingest_reports(spark, folder, target, ckpt)
    got = spark.read.parquet(target)
    assert got.count() == got.select("report_id").distinct().count() == raw.select("report_id").distinct().count()
