"""Loading deliveries of raw rider records, with every row accounted for.

A delivery's rows end in one of five outcomes: copies of a record, three reasons to
set a record aside, and loaded. The stored riders and the records set aside are two
tables that change together: both are written, counted against the delivery and only
then published by one manifest. A stopped load changes neither, and a repeated one
leaves both as they are. A record that a later delivery corrects moves from one
table to the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.rates import rate
from crashlens.plans.audits import number_states, quarantine_reason
from crashlens.plans.domains import RIDER_NUMBERS
from crashlens.plans.riders import RIDER_COLUMNS, read_raw_riders, type_riders
from crashlens.session import checkpoint_root, job_folder
from crashlens.sources.sinks import Merge, publish_merge, read_merged, write_merge
from crashlens.sources.tables import require_columns

OUTCOMES = ["loaded", "repeated", "bad_severity", "bad_number", "out_of_range"]
RIDERS, QUARANTINE = "riders", "quarantine"


class UnaccountedRowsError(RuntimeError):
    """The rows stored, set aside and repeated are not those received; nothing was published."""


def checked_records(raw: DataFrame) -> DataFrame:
    """One row per record of a raw delivery, with its number of copies and the first rule it fails."""
    others = [F.first(c).alias(c) for c in RIDER_COLUMNS if c != "record_id"]
    records = raw.groupBy("record_id").agg(F.count("*").alias("copies"), *others)
    numbers = [c for c in RIDER_COLUMNS if c in RIDER_NUMBERS]
    reason, column = quarantine_reason(numbers)
    return records.select("*", *number_states(numbers)).select(*RIDER_COLUMNS, "copies", reason.alias("reason"), column.alias("column_name"))


def count_outcomes(records: DataFrame) -> DataFrame:
    """Rows of the delivery per outcome, with all five outcomes, and their share."""
    counts = {
        outcome: F.count_if(F.coalesce("reason", F.lit("loaded")) == outcome) if outcome != "repeated" else F.sum(F.col("copies") - 1)
        for outcome in OUTCOMES
    }
    totals = records.agg(*[F.coalesce(n, F.lit(0)).alias(outcome) for outcome, n in counts.items()])
    received = sum((F.col(outcome) for outcome in OUTCOMES[1:]), F.col(OUTCOMES[0]))
    cells = [F.struct(F.lit(o).alias("outcome"), F.col(o).alias("rows"), rate(F.col(o), received).alias("share")) for o in OUTCOMES]
    return totals.select(F.inline(F.array(*cells)))


def check_sums(spark: SparkSession, merge: Merge, records: DataFrame, received: int) -> None:
    """Fails unless the delivery's records in both written tables and its repeated rows are the rows received."""
    keys = records.select("record_id")
    stored = [merge.rows(spark, name).select("record_id").join(keys, "record_id", "left_semi").count() for name in (RIDERS, QUARANTINE)]
    repeated = records.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))).first()[0]
    if sum(stored) + repeated != received:
        raise UnaccountedRowsError(f"{received} rows received, but {stored[0]} stored, {stored[1]} set aside and {repeated} repeated")


def load_delivery(spark: SparkSession, target: str, raw: DataFrame, buckets: int = 64) -> DataFrame:
    """Loads one delivery into the tables at ``target`` and returns its rows per outcome.

    Copies of a record are taken to be equal. See ``merge_into`` for ``buckets``.
    """
    checkpoint_root(spark)
    raw = require_columns(raw, RIDER_COLUMNS, "rider delivery").select(*RIDER_COLUMNS)
    records = checked_records(raw).checkpoint()
    loaded = type_riders(records.where("reason IS NULL").select(*RIDER_COLUMNS))
    set_aside = records.where("reason IS NOT NULL").drop("copies")
    merge = write_merge(spark, target, {RIDERS: loaded, QUARANTINE: set_aside}, "record_id", buckets)
    check_sums(spark, merge, records, raw.count())
    publish_merge(spark, merge)
    return count_outcomes(records)


def stored_riders(spark: SparkSession, target: str) -> DataFrame:
    """The prepared rows of all records loaded so far, one per record."""
    return read_merged(spark, target, RIDERS)


def quarantined_riders(spark: SparkSession, target: str) -> DataFrame:
    """The raw rows of all records set aside, one per record, with the reason and the column."""
    return read_merged(spark, target, QUARANTINE)


def rider_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the folder's rider records as one delivery; one row per outcome."""
    return load_delivery(spark, job_folder(spark, "rider_delivery", data_dir), read_raw_riders(spark, data_dir))
