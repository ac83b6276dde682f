"""Accounted deliveries and scores by a saved model."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crashlens.plans import delivery
from crashlens.plans.riders import RIDER_COLUMNS, prepared_riders
from tests.conftest import data_root


@pytest.fixture(scope="module")
def raw(spark):
    return spark.read.parquet(data_root() + "/odd/rider_crashes.parquet").select(*RIDER_COLUMNS)


def state(spark, target):
    return sorted(map(str, delivery.stored_riders(spark, target).collect())), sorted(map(str, delivery.quarantined_riders(spark, target).collect()))


def test_every_row_has_one_outcome_and_a_repeated_load_changes_nothing(spark, scratch, raw):
    target = os.path.join(scratch, "delivery")
    outcomes = delivery.load_delivery(spark, target, raw, 4).collect()
    assert len(outcomes) == 5 and sum(r["rows"] for r in outcomes) == raw.count()
    assert abs(sum(r["share"] for r in outcomes) - 100) < 1e-9
    before = state(spark, target)
    assert len(before[0]) + len(before[1]) == raw.select("record_id").distinct().count()
    assert delivery.load_delivery(spark, target, raw.orderBy(F.desc("record_id")), 4).collect() == outcomes
    assert state(spark, target) == before
    expected = prepared_riders(spark, data_root() + "/odd").dropDuplicates(["record_id"])
    stored = delivery.stored_riders(spark, target)
    assert stored.exceptAll(expected.select(*stored.columns)).isEmpty()


def test_a_stopped_or_unaccounted_load_changes_neither_table(spark, scratch, raw, monkeypatch):
    target = os.path.join(scratch, "stopped-delivery")
    first = raw.where("record_id % 2 = 0")
    delivery.load_delivery(spark, target, first, 4)
    before = state(spark, target)
    monkeypatch.setattr(delivery, "publish_merge", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        delivery.load_delivery(spark, target, raw, 4)
    assert state(spark, target) == before
    monkeypatch.undo()
    checked = delivery.checked_records
    monkeypatch.setattr(delivery, "checked_records", lambda rows: checked(rows).where("record_id % 7 != 0"))
    with pytest.raises(delivery.UnaccountedRowsError):
        delivery.load_delivery(spark, target, raw, 4)
    assert state(spark, target) == before


def test_a_corrected_record_moves_between_the_tables(spark, scratch, raw):
    target = os.path.join(scratch, "corrected-delivery")
    record = delivery.checked_records(raw).where("reason IS NULL").select(*RIDER_COLUMNS).orderBy("record_id").limit(1)
    broken = record.withColumn("Biker_Age", F.lit("12a"))
    for batch, rows in ((record, (1, 0)), (broken, (0, 1)), (record, (1, 0))):
        delivery.load_delivery(spark, target, batch, 4)
        assert (delivery.stored_riders(spark, target).count(), delivery.quarantined_riders(spark, target).count()) == rows


def test_an_empty_delivery_has_all_outcomes(spark, scratch, raw):
    rows = delivery.load_delivery(spark, os.path.join(scratch, "no-delivery"), raw.where("false"), 4).collect()
    assert [(r["rows"], r["share"]) for r in rows] == [(0, None)] * 5
