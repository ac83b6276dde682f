"""Outcome rates, crosstabs and exposure contrasts.

All operators aggregate with Spark's partial (map-side) aggregation, so a key
holding a third of the rows costs no more than any other: each task folds its
rows into one partial count per key before the shuffle. Several factors are
answered from one scan by exploding each row into ``(factor, level)`` pairs
(one per factor, a fixed small number) and aggregating once. Grids that must
show absent levels are completed against a literal domain table, whose size is
the number of listed levels and never grows with the data.

A missing outcome is a non-event unless an operator says otherwise; missing
group keys are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.predicates import flag


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def in_domain(c: Column | str, levels: Sequence) -> Column:
    """The value when it is one of the listed levels (exact), else null."""
    x = _col(c)
    return F.when(x.isin(*levels), x)


def domain_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A literal table of listed levels, small by construction, for completing grids."""
    return F.broadcast(spark.createDataFrame(list(rows), schema))


def outcome_rate(
    df: DataFrame,
    keys: Sequence[Column | str],
    hit: Column,
    rows: str = "rows",
    hits: str = "severe",
    rate_name: str = "severe_rate",
) -> DataFrame:
    """Per group: all rows, rows with the outcome (null counts as none), and their percentage."""
    key_cols = [_col(k) for k in keys]
    names = [df.select(k).columns[0] for k in key_cols]
    out = (
        df.select(*key_cols, flag(hit).alias("_hit"))
        .na.drop(subset=names)
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias(rows), F.count_if(F.col("_hit")).alias(hits))
    )
    return out.withColumn(rate_name, rate(F.col(hits), F.col(rows)))


def listed_rates(
    df: DataFrame,
    specs: Sequence[tuple[str, Column, Sequence]],
    hit: Column,
    rows: str = "rows",
    hits: str = "severe",
    rate_name: str = "severe_rate",
    empty_rate: float | None = 0.0,
) -> DataFrame:
    """Exactly one row per listed level of each factor: rows equal to it, outcome rows, rate.

    ``specs`` holds ``(factor, column, levels)``. One global aggregate with a
    conditional count per level (no shuffle of rows, no join), then a
    fixed-size unpivot. Levels are returned as text in ``level``; a level with
    no rows gets ``empty_rate``.
    """
    h = flag(hit)
    aggs = []
    names = []
    for fi, (factor, key, levels) in enumerate(specs):
        for li, lv in enumerate(levels):
            eq = flag(key == F.lit(lv))
            aggs.append(F.count_if(eq).alias(f"_n{fi}_{li}"))
            aggs.append(F.count_if(eq & h).alias(f"_h{fi}_{li}"))
            names.append((factor, str(lv), f"_n{fi}_{li}", f"_h{fi}_{li}"))
    one = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(factor).alias("factor"),
                F.lit(lv).alias("level"),
                F.col(n).alias(rows),
                F.col(hc).alias(hits),
            )
            for factor, lv, n, hc in names
        ]
    )
    out = one.select(F.inline(cells))
    r = rate(F.col(hits), F.col(rows))
    if empty_rate is not None:
        r = F.when(F.col(rows) == 0, F.lit(float(empty_rate))).otherwise(r)
    return out.withColumn(rate_name, r)


def crosstab_percent(
    df: DataFrame,
    factors: Sequence[tuple[str, Column]],
    outcome: Column,
    outcome_levels: Sequence[str],
    outcome_name: str = "Accident_Severity",
    complete: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Row-percentage crosstabs of several factors against one outcome, from one scan.

    ``factors`` pairs a factor name with a string column that is the row's level
    or null (out-of-domain values should already be null). Rows need a level and
    an outcome among ``outcome_levels``. Returns one row per occurring
    ``(factor, level)`` and each outcome level: ``rows`` (0 for an empty cell) and
    ``percent`` of the level's rows, so a level's percents sum to 100. Factors in
    ``complete`` show every listed level; an absent level has rows 0 and a null
    percent.
    """
    pairs = F.array(
        *[F.struct(F.lit(name).alias("factor"), lvl.cast("string").alias("level")) for name, lvl in factors]
    )
    o = in_domain(outcome, outcome_levels)
    exploded = (
        df.select(F.explode(pairs).alias("_f"), o.alias("_o"))
        .select("_f.factor", "_f.level", "_o")
        .where(F.col("level").isNotNull() & F.col("_o").isNotNull())
    )
    counts = exploded.groupBy("factor", "level").agg(
        *[F.count_if(F.col("_o") == F.lit(lv)).alias(f"_c{i}") for i, lv in enumerate(outcome_levels)]
    )
    if complete:
        spark = df.sparkSession
        domain = domain_frame(
            spark,
            [(f, lv) for f, lvs in complete.items() for lv in lvs],
            "factor string, level string",
        )
        filled = domain.join(counts, ["factor", "level"], "left").select(
            "factor",
            "level",
            *[F.coalesce(F.col(f"_c{i}"), F.lit(0)).alias(f"_c{i}") for i in range(len(outcome_levels))],
        )
        counts = counts.join(domain, ["factor", "level"], "left_anti").unionByName(filled)
    total = sum((F.col(f"_c{i}") for i in range(len(outcome_levels))), F.lit(0))
    cells = F.array(
        *[
            F.struct(F.lit(lv).alias(outcome_name), F.col(f"_c{i}").cast("bigint").alias("rows"))
            for i, lv in enumerate(outcome_levels)
        ]
    )
    return counts.select("factor", "level", total.alias("_total"), F.inline(cells)).select(
        "factor", "level", outcome_name, "rows", rate(F.col("rows"), F.col("_total")).alias("percent")
    )


def interaction_rate(
    df: DataFrame,
    grids: Sequence[tuple[str, Column, Sequence[str], Column, Sequence[str]]],
    hit: Column,
) -> DataFrame:
    """Outcome rate over two-factor grids, every listed cell present.

    ``grids`` holds ``(name, row_level, row_levels, col_level, col_levels)``;
    level columns are strings. Empty cells have rows 0 and a null rate.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("interaction"),
                in_domain(r.cast("string"), rl).alias("row_level"),
                in_domain(c.cast("string"), cl).alias("col_level"),
            )
            for name, r, rl, c, cl in grids
        ]
    )
    counts = (
        df.select(F.explode(cells).alias("_g"), flag(hit).alias("_hit"))
        .select("_g.*", "_hit")
        .where(F.col("row_level").isNotNull() & F.col("col_level").isNotNull())
        .groupBy("interaction", "row_level", "col_level")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_hit")).alias("_hits"))
    )
    domain = domain_frame(
        df.sparkSession,
        [(name, a, b) for name, _, rl, _, cl in grids for a in rl for b in cl],
        "interaction string, row_level string, col_level string",
    )
    return domain.join(counts, ["interaction", "row_level", "col_level"], "left").select(
        "interaction",
        "row_level",
        "col_level",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        rate(F.col("_hits"), F.col("rows")).alias("severe_rate"),
    )


def exposure_contrast(
    df: DataFrame,
    contrasts: Sequence[tuple[str, Column, object, object]],
    hit: Column,
    valid: Column | None = None,
) -> DataFrame:
    """Outcome rate at an exposed level beside a baseline level, for several factors.

    ``contrasts`` holds ``(name, column, exposed, baseline)``. ``valid`` restricts
    the rows first (for instance to rows with a known outcome). One global
    aggregate computes every count, then a fixed-size unpivot gives one row per
    factor. Rates are null when a level has no rows.
    """
    base = df if valid is None else df.where(flag(valid))
    h = flag(hit)
    aggs = []
    for i, (_, c, exposed, baseline) in enumerate(contrasts):
        e = flag(c == F.lit(exposed))
        b = flag(c == F.lit(baseline))
        aggs += [
            F.count_if(e).alias(f"_en{i}"),
            F.count_if(e & h).alias(f"_eh{i}"),
            F.count_if(b).alias(f"_bn{i}"),
            F.count_if(b & h).alias(f"_bh{i}"),
        ]
    one = base.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("factor"),
                F.col(f"_en{i}").alias("exposed_rows"),
                rate(F.col(f"_eh{i}"), F.col(f"_en{i}")).alias("exposed_rate"),
                F.col(f"_bn{i}").alias("baseline_rows"),
                rate(F.col(f"_bh{i}"), F.col(f"_bn{i}")).alias("baseline_rate"),
            )
            for i, (name, _, _, _) in enumerate(contrasts)
        ]
    )
    return one.select(F.inline(rows)).withColumn(
        "rate_difference", F.col("exposed_rate") - F.col("baseline_rate")
    )


def period_trend(
    df: DataFrame,
    keys: Sequence[str],
    outcome: Column,
    event: Column,
    extra_counts: bool = False,
) -> DataFrame:
    """Per key: rows with a known outcome (``crashes``), events (``deaths``) and the event rate.

    With ``extra_counts`` also returns ``reports``, all rows of the key.
    """
    aggs = [
        F.count(outcome).alias("crashes"),
        F.count_if(flag(event)).alias("deaths"),
    ]
    if extra_counts:
        aggs = [F.count(F.lit(1)).alias("reports")] + aggs
    out = df.na.drop(subset=list(keys)).groupBy(*keys).agg(*aggs)
    return out.withColumn("death_rate", rate(F.col("deaths"), F.col("crashes")))


def supported_rate(
    df: DataFrame, key: str, event: Column, min_count: int = 50
) -> DataFrame:
    """Per key: all rows, events and their rate, for keys with at least ``min_count`` rows."""
    out = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(flag(event)).alias("deaths"))
        .where(F.col("total") >= min_count)
    )
    return out.withColumn("death_rate", rate(F.col("deaths"), F.col("total")))

