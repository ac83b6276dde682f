"""Re-delivered rows: one row per key, copy numbering, and delivery audits.

Raw crash files repeat rows when a record is delivered again; copies agree in
every column. Deduplication is a grouped ``first`` with partial aggregation,
so a key with many copies is folded inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key value (copies are identical, so any copy).

    Groups on the key alone and carries the other columns along: rows may
    hold long text (report narratives), which is cheaper to carry through a
    sort on an 8-byte key than to hash and compare as part of the grouping
    key (about 30% faster on the report table than ``distinct``). Partial
    aggregation folds a hot key inside each task.
    """
    return df.dropDuplicates([key])


# Copies regenerated from one row at most; every key's copies are cut into chunks of this many.
COPIES_PER_TASK = 100_000


def number_copies(df: DataFrame, key: str, copy_col: str = "copy_index", chunk: int = COPIES_PER_TASK) -> DataFrame:
    """Every row with a 1-based number among the copies of its key.

    Folds copies into one row and a count, grouping on the key alone (see
    ``one_per_key``; partial aggregation folds a hot key inside each task),
    then regenerates them with ``sequence``: no window over a possibly hot
    key, and the numbering is the same on every run. The copies of a key are
    regenerated in chunks of ``chunk``, dealt to tasks by key and chunk, so no
    single task emits a third of the table.
    """
    others = [c for c in df.columns if c != key]
    folded = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_copies"), *[F.first(F.col(f"`{c}`")).alias(c) for c in others]
    )
    cols = [F.col(f"`{c}`") for c in df.columns]
    copies = F.col("_copies")
    last_chunk = F.floor((copies - 1) / F.lit(chunk)).cast("int")
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    chunks = folded.select("*", F.explode(F.sequence(F.lit(0), last_chunk)).alias("_chunk")).repartition(
        partitions, F.col(f"`{key}`"), F.col("_chunk")
    )
    first_copy = F.col("_chunk") * chunk + 1
    last_copy = F.least(copies, (F.col("_chunk") + 1) * chunk)
    return chunks.select(*cols, F.explode(F.sequence(first_copy.cast("int"), last_copy.cast("int"))).alias(copy_col))


def delivery_audit(df: DataFrame, key: str, table: str) -> DataFrame:
    """One row: rows, distinct keys, distinct whole rows, extra copies and keys with copies.

    Whole rows compare null-equal per column (``distinct`` semantics). Their text
    columns are compared by one digest, so long texts are not shuffled. Three
    chained aggregations, each with map-side combining: copies per whole row,
    then rows and distinct rows per key, then the totals.
    """
    texts = [f.name for f in df.schema if isinstance(f.dataType, StringType) and f.name != key]
    others = [F.col(f"`{c}`") for c in df.columns if c not in texts]
    written = F.to_json(F.struct(*[F.col(f"`{c}`") for c in texts]), {"ignoreNullFields": "false"})
    digest = [F.unhex(F.sha2(written, 256)).alias("_texts")] if texts else []
    per_row = df.select(*others, *digest).groupBy(*others, *["_texts"] * len(digest)).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_copies").alias("_n"), F.count(F.lit(1)).alias("_d")
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).alias("ids_with_copies"),
    )
    return totals.select(
        F.lit(table).alias("table_name"),
        "rows",
        "distinct_ids",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
        "ids_with_copies",
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
