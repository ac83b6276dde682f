"""Work on every row of a table beside the row that follows it in some order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from crashlens.llm.bytehash import bound_batches
from crashlens.llm.tables import settled

#: Expected rows of a range; the ranges are sorted side by side.
RANGE_ROWS = 10_000


def beside_next(
    rows: DataFrame,
    order: list[str],
    prepare: Callable[[pa.Table], pa.Table],
    compute: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """``compute(rows, next rows)`` over all rows in ascending ``order``; the first row follows the last.

    ``prepare`` adds columns to the rows once, before they are paired, so that what a
    row needs for itself and for the row before it is worked out a single time.
    ``compute`` returns the columns of ``schema``, one row per row.

    Ranges of the first column of ``order`` are sorted side by side, and each task passes over its range
    holding one batch. A range's last row needs the first one of the next range. Both
    leave the pass with their columns and are joined by the number of their range, so
    only range numbers are ever sorted in one task. An empty table gives no rows.
    """
    spark = rows.sparkSession
    bound_batches(spark)
    ranges = max(1, round(rows.count() / RANGE_ROWS))
    result = T.StructType.fromDDL(schema)
    edge = T.StructType([T.StructField(f"own_{f.name}", f.dataType) for f in rows.schema])
    full = T.StructType([*result, T.StructField("place", T.LongType()), T.StructField("edge", T.StringType()), *edge])
    target, own = to_arrow_schema(full), rows.columns

    def paired(these: pa.Table, following: pa.Table) -> Iterator[pa.RecordBatch]:
        done = compute(these, following)
        columns = [done.column(i).cast(target.types[i]) if i < done.num_columns else pa.nulls(len(these), t) for i, t in enumerate(target.types)]
        yield from pa.table(columns, schema=target).to_batches()

    def at_edge(row: pa.Table, name: str) -> Iterator[pa.RecordBatch]:
        place = pa.array([TaskContext.get().partitionId()])
        columns = [pa.nulls(1, t) for t in target.types[: len(result)]] + [place, pa.array([name])] + [row.column(c) for c in own]
        yield from pa.table([pa.chunked_array(c).cast(t) if isinstance(c, pa.Array) else c.cast(t) for c, t in zip(columns, target.types)], schema=target).to_batches()

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            here = prepare(pa.Table.from_batches([batch]))
            if held is None:
                yield from at_edge(here.slice(0, 1), "first")
            else:
                here = pa.concat_tables([held, here])
            if len(here) > 1:
                yield from paired(here.slice(0, len(here) - 1), here.slice(1))
            # Taken out of the batch, which would stay in memory with it.
            held = here.take([len(here) - 1])
        if held is not None:
            yield from at_edge(held, "last")

    ranged = rows.repartitionByRange(ranges, order[0]).sortWithinPartitions(*order)
    table = settled(ranged.mapInArrow(passed, full))
    edges = table.where("edge IS NOT NULL")
    places = edges.where("edge = 'first'").select("place")
    every = Window.orderBy("place")
    whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = places.select("place", F.coalesce(F.lead("place").over(every), F.first("place").over(whole)).alias("next_place"))
    firsts = edges.where("edge = 'first'").select(F.col("place").alias("next_place"), *[F.col(c).alias(c.replace("own_", "next_", 1)) for c in edge.names])
    open_rows = edges.where("edge = 'last'").select("place", *edge.names).join(after, "place").join(firsts, "next_place")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                these, following = (prepare(pa.table({c: batch.column(f"{side}_{c}") for c in own})) for side in ("own", "next"))
                yield from (b.select(result.names) for b in paired(these, following))

    return table.where("edge IS NULL").select(*result.names).union(open_rows.mapInArrow(joined, result))
