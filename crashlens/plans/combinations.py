"""Combinations of rider, behaviour and road conditions that are more dangerous together than apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.rates import rate
from crashlens.plans.domains import AGE_BANDS, RIDER_CATEGORIES
from crashlens.plans.riders import alcohol_level, level, prepared_riders, severe, speeding
from crashlens.session import checkpoint_root

# Every condition searched, with its levels.
CONDITIONS = RIDER_CATEGORIES | {"Age_Group": AGE_BANDS, "Biker_Alcohol": ["0", "1"], "speeding": ["true", "false"]}
LARGEST_SIZE = 3
# Combinations are numbers to this base, one digit for each level they hold.
DIGIT = 64


def count_combinations(rows: DataFrame, levels: dict[str, tuple[Column, list[str]]], hit: Column, size: int = LARGEST_SIZE) -> DataFrame:
    """Rows and hits of every combination of up to ``size`` levels of different factors that occurs.

    ``levels`` gives each factor's column and its levels, fewer than DIGIT in all.
    Each task counts its rows in one table of cells for each choice of factors, a batch
    of rows at a time, so no row is written out once for each of its combinations; only
    counts per combination are shuffled. Returns parts (``factor=level`` by factor
    name), rows and hits.
    """
    factors = sorted(levels)
    names = [f"{factor}={value}" for factor in factors for value in levels[factor][1]]
    if len(names) >= DIGIT:
        raise ValueError(f"{len(names)} levels are too many")
    # A factor's digits follow those of the factors before it; place 0 stands for a row without a level.
    widths = [len(levels[factor][1]) + 1 for factor in factors]
    before = [sum(widths[:i]) - i for i in range(len(widths))]
    chosen = [c for n in range(1, size + 1) for c in combinations(range(len(factors)), n)]
    places = [F.coalesce(F.array_position(F.array(*map(F.lit, values)), column), F.lit(0)) for column, values in (levels[factor] for factor in factors)]
    coded = rows.select(F.coalesce(hit.cast("long"), F.lit(0).cast("long")).alias("_hit"), *[place.cast("long").alias(f"_{i}") for i, place in enumerate(places)])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = {c: np.zeros(2 * prod(widths[i] for i in c), np.int64) for c in chosen}
        for batch in batches:
            hits, *digits = (column.to_numpy() for column in batch.columns)
            cell = {(): hits}
            for c in chosen:
                here = cell[c[:-1]] * widths[c[-1]] + digits[c[-1]]
                cells[c] += np.bincount(here, minlength=len(cells[c]))
                if len(c) < size:
                    cell[c] = here
        for c, counts in cells.items():
            missed, hits = counts.reshape(2, -1)
            held = np.array(np.unravel_index(np.arange(len(hits)), [widths[i] for i in c]))
            used = (missed + hits > 0) & (held > 0).all(0)
            combination = np.zeros(int(used.sum()), np.int64)
            for i, digit in zip(c, held[:, used], strict=True):
                combination = combination * DIGIT + before[i] + digit
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (combination, (missed + hits)[used], hits[used])], ["combination", "rows", "hits"])

    counts = coded.mapInArrow(counted, "combination long, rows long, hits long")
    counts = counts.groupBy("combination").agg(F.sum("rows").alias("rows"), F.sum("hits").alias("hits"))
    held = F.transform(F.sequence(F.lit(size - 1), F.lit(0)), lambda i: F.floor(F.col("combination") / F.pow(F.lit(DIGIT), i)).cast("int") % DIGIT)
    parts = F.transform(F.filter(held, lambda digit: digit > 0), lambda digit: F.get(F.array(*map(F.lit, names)), digit - 1))
    return counts.select(parts.alias("parts"), "rows", "hits")


def severe_risk_combinations(spark: SparkSession, data_dir: str, least_rows: int = 50) -> DataFrame:
    """Severe-accident rate of every combination of two or three conditions that enough riders share.

    ``uplift`` is how far the rate lies above the highest one of any smaller part of
    the combination; it is negative where a part alone is more dangerous.
    """
    special = {"Biker_Alcohol": alcohol_level(), "speeding": speeding().cast("string")}
    levels = {name: (special[name] if name in special else level(name), values) for name, values in CONDITIONS.items()}
    checkpoint_root(spark)
    # Written once: each size is compared with the smaller ones. There are only as many counts as combinations.
    counts = count_combinations(prepared_riders(spark, data_dir), levels, severe()).where(F.col("rows") >= least_rows).checkpoint()
    rates = counts.withColumn("severe_rate", rate(F.col("hits"), F.col("rows"))).withColumn("combination", F.array_join("parts", " & "))
    # Parts with one condition left out hold all smaller parts, so a pair passes on the highest rate of its conditions.
    without_one = F.transform("parts", lambda left_out: F.array_join(F.array_remove(F.col("parts"), left_out), " & "))
    smaller_rates = rates.where("size(parts) = 1").select(F.col("combination").alias("part"), F.col("severe_rate").alias("highest"))
    done = []
    for size in range(2, LARGEST_SIZE + 1):
        smaller = rates.where(F.size("parts") == size).select("combination", F.explode(without_one).alias("part"))
        found = smaller.join(smaller_rates, "part").groupBy("combination").agg(F.max("highest").alias("highest_part"))
        with_parts = rates.join(found, "combination")
        done.append(with_parts)
        smaller_rates = with_parts.select(F.col("combination").alias("part"), F.greatest("severe_rate", "highest_part").alias("highest"))
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    uplift = F.col("severe_rate") - F.col("highest_part")
    return result.select("combination", F.size("parts").alias("size"), "rows", F.col("hits").alias("severe"), "severe_rate", uplift.alias("uplift"))
