"""Quality rules for documents, with SQL expressions alone.

Base rules count words, symbols, repeated lines and repeated word windows. The
main rule compares how a document spreads over character classes and over the
common words of its language with how all documents of that language do, by
Jensen-Shannon distance. Documents too short for a fair comparison pass it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.mixing import WORD
from crashlens.llm.tables import settled
from crashlens.session import checkpoint_root

WINDOW_WORDS = 8
#: Classes of characters; what is in none of them is a class of its own.
CHARACTER_CLASSES = (r"\p{Ll}", r"\p{Lu}", "[0-9]", r"[.,;:!?'\"()-]", r"[\x20\x09-\x0D]")
#: How many of a language's most common words are compared.
COMMON_WORDS = 12
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def once(value: Column, use) -> Column:
    """use(value), with the value computed a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words in windows of eight that occur twice or more in the text, the first occurrence included."""
    n = F.size(words) - WINDOW_WORDS + 1
    hashes = F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))

    def places(found: Column) -> Column:
        """Starts of the repeated windows, ascending: equal hashes are neighbours once sorted."""
        pairs = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, i, j: F.coalesce(F.get(s, j)["h"] == s[i]["h"], F.lit(False))
        return F.array_sort(once(pairs, lambda s: F.transform(F.filter(F.transform(s, lambda x, i: F.when(same(s, i, i - 1) | same(s, i, i + 1), x["i"])), lambda x: x.isNotNull()), lambda x: x)))

    def covered(starts: Column) -> Column:
        add = lambda done, i: F.struct((done["n"] + F.least(F.lit(WINDOW_WORDS), i - done["last"])).alias("n"), i.alias("last"))
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")), add, lambda done: done["n"])

    any_repeated = lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(places(found))).otherwise(0)
    return F.when(n > 1, once(hashes, any_repeated)).otherwise(0)


def common_words(docs: DataFrame, most: int = COMMON_WORDS) -> DataFrame:
    """The most common words of every language over all rows of (text, lang): of, listed (most common first).

    Words count as written. Those without a letter come after all others.
    """
    words = docs.select("lang", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    counts = words.groupBy("lang", "word").count()
    with_letter = F.when(F.col("word").rlike(r"\p{L}"), F.col("count"))
    # The filter on the rank lets every task pass on only its own most common words.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(with_letter.desc_nulls_last(), F.desc("count"), "word"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= most)
    listed = F.sort_array(F.collect_list(F.struct("rank", "word")))
    return top.groupBy(F.col("lang").alias("of")).agg(F.transform(listed, lambda x: x["word"]).alias("listed"))


def counted(text: Column, common: Column) -> Column:
    """All counts of one text: the base metrics, character classes and the given common words."""
    length = F.length(text)
    kept = lambda pattern: length - F.length(F.regexp_replace(text, pattern, ""))
    classes = F.array(*[kept(f"{c}+").cast("long") for c in CHARACTER_CLASSES])
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    dup_lines = once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))

    def of_words(words: Column) -> Column:
        in_list = lambda listed: once(F.filter(words, lambda w: F.array_contains(listed, w)), lambda few: F.transform(listed, lambda w: F.size(F.filter(few, lambda x: x == w)).cast("long")))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.coalesce(once(common, in_list), F.array().cast("array<bigint>")).alias("common"),
        )

    words = once(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), of_words)
    return F.struct(words.alias("words"), classes.alias("classes"), length.cast("long").alias("chars"), kept("[#*$%&|<>]+").cast("long").alias("n_symbols"), dup_lines.cast("long").alias("n_dup_lines"))


def distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of counts; 0 where either is empty."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda s, v: s + v)
    term = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    def compared(t: Column) -> Column:
        parts = F.zip_with(a, b, lambda x, y: F.struct((x / t["a"]).alias("p"), (y / t["b"]).alias("q")))
        sums = F.aggregate(parts, F.lit(0.0), lambda s, v: s + term(v["p"], (v["p"] + v["q"]) / 2) + term(v["q"], (v["p"] + v["q"]) / 2))
        return F.when((t["a"] > 0) & (t["b"] > 0), F.sqrt(F.greatest(F.lit(0.0), sums / 2))).otherwise(0.0)

    return once(F.struct(total(a).alias("a"), total(b).alias("b")), compared)


def with_rest(counts: Column, whole: Column) -> Column:
    """A histogram with what its classes leave of the whole as last class."""
    return F.when(F.size(counts) > 0, F.concat(counts, F.array(whole - F.aggregate(counts, F.lit(0).cast("long"), lambda s, v: s + v)))).otherwise(counts)


def quality_verdicts(docs: DataFrame, most_class_distance: float = 0.27, most_word_distance: float = 0.45, least_words: int = 40) -> DataFrame:
    """Judges every row of (doc_id, text, lang).

    Returns doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words,
    base_failed, class_distance, word_distance and kept. A document fails the base
    rules with fewer than 20 words or with over 30% of its words in repeated
    windows. It is kept if it passes them and, from ``least_words`` words on, both
    distances to its language are within their limits.

    A null text counts as empty. Rows without a language are compared with one
    another. Each language's common words and the references are counted over all
    rows. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    # A written table has a known size, so the planner spreads it to all tasks only if it is small.
    common = settled(common_words(docs))
    with_words = docs.join(common, F.col("lang").eqNullSafe(F.col("of")), "left")
    c = counted(F.coalesce("text", F.lit("")), F.col("listed"))
    flat = with_words.select("doc_id", "lang", c.alias("c")).select(
        "doc_id",
        "lang",
        F.col("c.words.n_words").alias("n_words"),
        (F.col("c.chars") - F.col("c.classes")[len(CHARACTER_CLASSES) - 1]).alias("word_chars"),
        F.col("c.n_symbols").alias("n_symbols"),
        F.col("c.n_dup_lines").alias("n_dup_lines"),
        F.col("c.words.n_repeat_words").alias("n_repeat_words"),
        with_rest(F.col("c.classes"), F.col("c.chars")).alias("classes"),
        with_rest(F.col("c.words.common"), F.col("c.words.n_words")).alias("common"),
    )
    measured = flat.checkpoint()
    widths = {"classes": len(CHARACTER_CLASSES) + 1, "common": COMMON_WORDS + 1}
    sums = [F.array(*[F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0)) for i in range(width)]).alias(f"all_{name}") for name, width in widths.items()]
    languages = measured.groupBy(F.col("lang").alias("of")).agg(*sums)
    compared = measured.join(languages, F.col("lang").eqNullSafe(F.col("of")))
    fails = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    far = (F.col("class_distance") > most_class_distance) | (F.col("word_distance") > most_word_distance)
    judged = compared.withColumns(
        {
            "base_failed": fails,
            "class_distance": distance(F.col("classes"), F.col("all_classes")),
            "word_distance": F.when(F.size("common") > 0, distance(F.col("common"), F.col("all_common"))).otherwise(0.0),
        }
    )
    return judged.withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < least_words) | ~far)).select("doc_id", *METRICS, "base_failed", "class_distance", "word_distance", "kept")
