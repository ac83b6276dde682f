"""Cramér's V between categorical factors.

Every row adds one to a cell of each factor pair. Cells are counted inside each
task before the shuffle, so only the counts of level pairs are exchanged and the
raw rows are scanned once, whatever the number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cramers_v_pairs(
    df: DataFrame,
    factors: Sequence[tuple[str, Column]],
    pairs: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """Chi-square and uncorrected Cramér's V for each pair of factors.

    ``factors`` pairs a name with a string column that is the row's level or
    null. For each pair, rows where both levels are present count. With cell
    counts O, row totals R and column totals C,
    ``chi2 = n (sum O^2 / (R C) - 1)`` (empty cells add nothing) and
    ``v = sqrt(chi2 / (n (min(r, c) - 1)))`` over the occurring levels; negative
    rounding gives 0 and fewer than two levels on a side gives null.
    Returns ``factor_a, factor_b, n, chi2, v``, one row per pair; by default every
    pair with ``factor_a < factor_b`` by name. A pair without common rows has n and
    chi2 0 and v null.
    """
    names = [n for n, _ in factors]
    if pairs is None:
        pairs = [(a, b) for a in sorted(names) for b in sorted(names) if a < b]
    levels = df.select(*[c.cast("string").alias(n) for n, c in factors])
    cells = F.array(
        *[
            F.struct(
                F.lit(a).alias("factor_a"),
                F.lit(b).alias("factor_b"),
                F.col(f"`{a}`").alias("la"),
                F.col(f"`{b}`").alias("lb"),
            )
            for a, b in pairs
        ]
    )
    pair_cells = (
        levels.select(F.explode(cells).alias("_c"))
        .select("_c.*")
        .where(F.col("la").isNotNull() & F.col("lb").isNotNull())
        .groupBy("factor_a", "factor_b", "la", "lb")
        .agg(F.count(F.lit(1)).alias("o"))
    )
    keys = ["factor_a", "factor_b"]
    totals = {side: F.sum("o").over(Window.partitionBy(*keys, level)) for side, level in (("rt", "la"), ("ct", "lb"))}
    per_pair = pair_cells.withColumns(totals).groupBy(*keys).agg(
        F.sum("o").alias("n"),
        F.sum(F.col("o").cast("double") ** 2 / (F.col("rt").cast("double") * F.col("ct"))).alias("_s"),
        F.count_distinct("la").alias("_r"),
        F.count_distinct("lb").alias("_k"),
    )
    chi2 = F.col("n").cast("double") * (F.col("_s") - 1.0)
    k = F.least(F.col("_r"), F.col("_k"))
    v = F.when(k >= 2, F.sqrt(F.greatest(chi2 / (F.col("n") * (k - 1)), F.lit(0.0))))
    figures = per_pair.select(*keys, F.col("n").cast("bigint").alias("n"), chi2.alias("chi2"), v.alias("v"))
    asked = df.sparkSession.createDataFrame(list(pairs), "factor_a string, factor_b string")
    return asked.join(figures, keys, "left").fillna(0, ["n", "chi2"])
