"""Mixing document sources to target weights.

Every document gets a hash-random key. Within its source, documents are taken in
key order until the source's budget of words is spent; a budget larger than the
source starts it over. The cut is found from sums over ranges of the key, so no
task ever orders a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Adds a weight to each source: 1, 2, ... cycle and again, by source name in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (place - 1) % cycle + 1)


def targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Adds each source's target: its share, by weight, of all words, at most ``most_repeats`` times its own.

    Expects one row per source with source_size and weight. What sources beyond
    their limit leave over goes to the others by weight. All uncapped sources then
    get the same number of words per weight; ordered by the limit per weight, the
    capped ones come first, so running sums find that number directly.
    """
    limit = most_repeats * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - capped) / open_weight
    # The first source that its share does not fill sets the level for itself and all after it.
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    common = F.first(fits, ignorenulls=True).over(everything)
    target = F.least(limit.cast("double"), F.coalesce(F.col("common"), F.lit(float("inf"))) * F.col("weight"))
    return sources.withColumn("level", level).withColumn("common", common).withColumn("target", target).drop("level", "common")


def with_keys(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Adds size (words of text) and the hash-random order_key; equal rows have equal keys."""
    return docs.withColumns({"size": word_count(F.col("text")), "order_key": F.xxhash64(F.lit(seed), "doc_id", "source", "text")})


def mix_plan(keyed: DataFrame, weigh=cyclic_weights, most_repeats: int = 3) -> DataFrame:
    """One row per source that says what the mix takes of it.

    Expects source, size and order_key. Returns source, source_size, target,
    epochs (times that every document is taken whole), cut_key, cut_words and
    cut_rows: in one more epoch, documents with a key below cut_key are taken
    whole, and the cut_rows ones at the key share cut_words words. A source
    without words has target 0. ``weigh`` adds the weights to the sources.
    """
    keyed = keyed.select("source", "size", "order_key")
    ranges = F.greatest(F.lit(1), F.ceil(F.count("*") / RANGE_ROWS))
    n_ranges = keyed.agg(ranges.alias("n")).first()["n"]
    # Ranges are numbered in the order of the signed keys, as the cut compares them.
    place = F.floor((F.shiftright("order_key", 32) + F.lit(1 << 31)) * F.lit(n_ranges) / F.lit(1 << 32)).alias("place")
    sums = keyed.groupBy("source", place).agg(F.sum("size").alias("size"))
    sources = sums.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    plan = targets(weigh(sources), most_repeats).withColumn("epochs", whole).withColumn("rest", budget - F.col("epochs") * F.col("source_size"))

    def reached(rows: DataFrame, order: str) -> DataFrame:
        """Of each source, the row in which its running sum passes the rest; rest becomes what that row may give."""
        before = F.sum("size").over(Window.partitionBy("source").orderBy(order)) - F.col("size")
        found = rows.withColumn("before", before).where("before <= rest and rest < before + size")
        return found.withColumn("rest", F.col("rest") - F.col("before")).drop("before")

    rests = plan.select(F.col("source").alias("of"), "rest")
    ranged = sums.join(rests, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    at_range = reached(ranged, "place").select(F.col("source").alias("of"), F.col("place").alias("at"), "rest")
    rows = keyed.withColumn("place", place).join(at_range, F.col("source").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at")))
    by_key = rows.groupBy("source", "order_key", "rest").agg(F.sum("size").alias("size"), F.count("*").alias("cut_rows"))
    cuts = reached(by_key, "order_key").select(F.col("source").alias("of"), F.col("order_key").alias("cut_key"), F.col("rest").alias("cut_words"), "cut_rows")
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "source_size", "target", "epochs", "cut_key", "cut_words", "cut_rows")


def taken_words(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds to every document source_size, target, epochs, part (words it gives beyond whole epochs) and taken."""
    joined = keyed.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    part = (
        F.when(F.col("order_key") < F.col("cut_key"), F.col("size"))
        .when(F.col("order_key") == F.col("cut_key"), F.floor(F.col("cut_words") / F.col("cut_rows")))
        .otherwise(0)
    )
    return joined.withColumn("part", part).withColumn("taken", F.col("epochs") * F.col("size") + F.col("part")).drop("cut_key", "cut_words", "cut_rows")


def mix_documents(docs: DataFrame, weigh=cyclic_weights, most_repeats: int = 3, seed: int = 7) -> DataFrame:
    """The mixed corpus itself: the rows of ``docs``, each as often as the mix takes it.

    Every source gives as many words as its target says (see ``mix_plan``). The
    document at a source's cut ends after the last word that the budget allows;
    its n_chars, where there is such a column, is that of the shorter text. A
    document without words is never taken. Null sources form one source. Equal
    rows at a cut share what is left. An empty table gives an empty mix. Reruns
    give the same mix. Other columns pass through.
    """
    names = docs.columns
    inner = docs.select(F.struct(*names).alias("row"), "doc_id", "source", "text")
    keyed = with_keys(inner, seed)
    taken = taken_words(keyed, mix_plan(keyed, weigh, most_repeats))
    space, word = r"[\x20\x09-\x0D]*+", r"[^\x20\x09-\x0D]++"
    pattern = F.concat(F.lit(f"^{space}(?:{word}{space}){{"), (F.col("part") - 1).cast("string"), F.lit(f"}}+{word}"))
    shorter = F.regexp_substr("text", pattern)
    whole = F.when(F.col("size") > 0, F.col("epochs") + (F.col("part") == F.col("size")).cast("long")).otherwise(0)
    cut = F.when((F.col("part") > 0) & (F.col("part") < F.col("size")), F.array(shorter)).otherwise(F.array().cast("array<string>"))
    copies = taken.withColumn("text", F.explode(F.concat(F.array_repeat("text", whole.cast("int")), cut)))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return copies.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in names])
