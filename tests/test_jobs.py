"""Jobs that write tables: required columns, replaced outputs, the study refresh, merges."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crashlens.plans import fatal, refresh, reports, riders
from crashlens.plans.upsert import upsert_prepared_riders
from crashlens.session import job_folder
from crashlens.sources.tables import MissingColumnsError
from tests.conftest import data_root


def _folder_without(spark, data_dir: str, table: str, column: str) -> str:
    out = tempfile.mkdtemp(prefix="crashlens-missing-")
    spark.read.parquet(f"{data_dir}/{table}.parquet").drop(column).write.parquet(f"{out}/{table}.parquet")
    return out


def test_loaders_fail_before_output_when_a_column_is_missing(spark):
    base = data_root() + "/sf0.001"
    with pytest.raises(MissingColumnsError):
        riders.prepare_riders(spark, _folder_without(spark, base, "rider_crashes", "Weather"))
    with pytest.raises(MissingColumnsError):
        fatal.load_fatal_persons(spark, _folder_without(spark, base, "fatal_persons", "a_ru"))
    with pytest.raises(MissingColumnsError):
        reports.load_crash_reports(spark, _folder_without(spark, base, "crash_reports", "accident_intensity"))


def test_prepare_riders_replaces_previous_copy(spark):
    base = data_root() + "/sf0.001"
    first = riders.prepare_riders(spark, base).count()
    second = riders.prepare_riders(spark, base).count()
    raw = spark.read.parquet(f"{base}/rider_crashes.parquet").count()
    assert first == second == raw


def test_fatal_cohorts_partition_the_input(spark):
    base = data_root() + "/odd"
    out = fatal.load_fatal_persons(spark, base)
    raw = spark.read.parquet(f"{base}/fatal_persons.parquet")
    assert out.count() == raw.count()
    root = job_folder(spark, "fatal_cohorts", base)
    moto = spark.read.parquet(root + "/motorcycle")
    other = spark.read.parquet(root + "/other")
    assert moto.where(~F.col("is_motorcycle")).count() == 0
    assert other.where(F.col("is_motorcycle")).count() == 0
    assert moto.count() + other.count() == raw.count()


def test_upsert_is_idempotent_and_keyed(spark, scratch):
    base = data_root() + "/odd"
    raw = spark.read.parquet(f"{base}/rider_crashes.parquet").select(*riders.RIDER_COLUMNS)
    parts = raw.randomSplit([0.5, 0.5], seed=3)
    target = os.path.join(scratch, "merged_riders")
    once = upsert_prepared_riders(spark, target, [parts[0], parts[1]])
    n_once = once.count()
    again = upsert_prepared_riders(spark, target, [parts[1], parts[0]])
    assert again.count() == n_once == raw.select("record_id").distinct().count()
    assert again.groupBy("record_id").count().where("count > 1").count() == 0
    expected = riders.prepared_riders(spark, base).dropDuplicates(["record_id"])
    assert again.exceptAll(expected.select(*again.columns)).count() == 0
