"""Incremental maintenance of the prepared rider table.

Raw rider records arrive in batches and may be delivered again. Each batch is
prepared exactly as ``prepare_riders`` does and merged into the target table
by ``record_id``: a new id is inserted, a known id replaces the stored row.
Because the merge is keyed, replaying a batch (after a failure, or by
mistake) leaves the table unchanged, and the final table has one row per
record whatever the batch boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans.riders import RIDER_COLUMNS, type_riders
from crashlens.session import checkpoint_root
from crashlens.sources.sinks import merge_into, read_merged
from crashlens.sources.tables import require_columns

PREPARED_COLUMNS = [
    "record_id", "Biker_Age", "Riding_Experience", "Daily_Travel_Distance", "Traffic_Density",
    "Speed_Limit", "Bike_Speed", "Number_of_Vehicles", "Biker_Alcohol", "Biker_Occupation",
    "Biker_Education_Level", "Talk_While_Riding", "Smoke_While_Riding", "Wearing_Helmet",
    "Motorcycle_Ownership", "Valid_Driving_License", "Bike_Condition", "Road_Type",
    "Road_condition", "Weather", "Time_of_Day", "Accident_Severity", "severity_rank",
    "Speed_Over_Limit", "Age_Group",
]


def merge_rider_batch(spark: SparkSession, target: str, raw_batch: DataFrame, buckets: int = 64) -> str:
    """Prepare one raw batch and merge it into the prepared table at ``target``."""
    checkpoint_root(spark)
    require_columns(raw_batch, RIDER_COLUMNS, "rider batch")
    prepared = type_riders(raw_batch.select(*RIDER_COLUMNS))
    return merge_into(spark, target, prepared, "record_id", buckets)


def upsert_prepared_riders(
    spark: SparkSession, target: str, raw_batches: Iterable[DataFrame], buckets: int = 64
) -> DataFrame:
    """Merge each raw batch in turn; returns the prepared table, one row per record."""
    for batch in raw_batches:
        merge_rider_batch(spark, target, batch, buckets)
    return read_prepared(spark, target)


def read_prepared(spark: SparkSession, target: str) -> DataFrame:
    """The merged prepared table."""
    return read_merged(spark, target).select(*PREPARED_COLUMNS)
