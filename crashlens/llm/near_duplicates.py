"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Each text is the set of its five-word shingles, weighted by how often they occur.
Every shingle sends arrivals of a Poisson process whose rate is its weight to
random registers of the sketch; a register keeps the shingle that arrives first,
and a text is done when no later arrival can be first anywhere. Two texts agree
in a register with a probability equal to their probability Jaccard similarity.
A second sketch gives every shingle the weight 1, so texts that differ mainly in
how often they repeat a line agree in it. Bands of registers bring candidates
together; candidates are then compared shingle by shingle, and links join texts
into classes.

Large groups of near copies are mostly edits of one text. Where many texts share a
band, they are compared with the most central ones first, which the others have most
in common with. That puts most of them into one class. Where several classes are left,
all texts of different classes are compared, many at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.bytehash import TextSlice, bound_batches, mix, text_slices
from crashlens.llm.tables import settled
from crashlens.llm.workers import release

SHINGLE_WORDS = 5
#: Two texts that are 0.8 alike share a band in 99.8 of 100 cases.
BANDS, BAND_ROWS = 21, 6
#: A power of 2.
REGISTERS = 128
#: Candidates whose sketches agree this much less than the threshold are not compared: over five standard errors.
SKETCH_MARGIN = 0.2
#: All texts of a bucket up to this size are compared with one another.
SMALL_BUCKET = 16
#: Texts of a larger bucket that all others are compared with: the most central one of each of so many random parts.
HUBS = 4
#: Large buckets are compared in parts of about so many shingles and at most so many texts.
PART_SHINGLES, PART_TEXTS = 500_000, 1000
#: Shingles compared at once.
COLUMNS = 4096
STEP = np.uint64(0xD1342543DE82EF95)


def weighted_shingles(texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct shingle, by text and hash.

    A text with fewer words than a shingle has one shingle of all its words; a
    text without words has none.
    """
    starts, ends, before = texts.words
    words = texts.span_hashes(starts, ends)
    owner = np.repeat(np.arange(len(texts)), np.diff(before))
    left = before[owner + 1] - np.arange(len(words))
    joined = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        following = np.roll(words, -k)
        joined = np.where(left > k, joined * STEP + following, joined)
    used = (left >= SHINGLE_WORDS) | (np.arange(len(words)) == before[owner])
    owner, joined = owner[used], mix(joined[used])
    order = np.lexsort((joined, owner))
    owner, joined = owner[order], joined[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (joined[1:] != joined[:-1])
    first = np.flatnonzero(new)
    return owner[first], joined[first], np.diff(np.append(first, len(owner)))


def prob_min_hash(owner: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """The sketch of each text: the first shingle to arrive in each register (0 for texts without shingles)."""
    arrival = np.full(n_texts * REGISTERS, np.inf)
    winner = np.zeros(n_texts * REGISTERS, np.uint64)
    at, seed = np.zeros(len(owner)), shingles
    while len(owner):
        seed = mix(seed + STEP)
        at = at - np.log((seed >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / weights
        cell = owner * REGISTERS + (seed & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(arrival, cell, at)
        first = arrival[cell] == at
        winner[cell[first]] = shingles[first]
        going = at < arrival.reshape(n_texts, REGISTERS).max(1)[owner]
        owner, shingles, weights, at, seed = owner[going], shingles[going], weights[going], at[going], seed[going]
    return winner.reshape(n_texts, REGISTERS)


@F.arrow_udf(T.StructType().add("bands", T.ArrayType(T.LongType())).add("sketch", T.BinaryType()))
def sketch(column: pa.Array) -> pa.Array:
    """Band keys and the shortened sketch of each text; both null for a text without words.

    A text that repeats a shingle has the bands and registers of both sketches; for others the two are the same.
    """
    release()
    bands, sketches = [], []
    salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for texts in text_slices(column):
        owner, shingles, counts = weighted_shingles(texts)
        repeats = np.zeros(len(texts), bool)
        repeats[owner[counts > 1]] = True
        again = repeats[owner]
        place = np.cumsum(repeats) - 1
        winners = prob_min_hash(owner, shingles, counts.astype(np.float64), len(texts))
        plain = prob_min_hash(place[owner[again]], shingles[again], np.ones(int(again.sum())), int(repeats.sum()))
        both = np.concatenate([winners, plain])
        keys = np.zeros((len(both), BANDS), np.uint64) + salt
        for row in range(BAND_ROWS):
            keys = mix(keys * STEP + both[:, row : BANDS * BAND_ROWS : BAND_ROWS])
        keys, short = keys.view(np.int64), mix(both).astype(np.uint8)
        for i, full in enumerate(np.diff(texts.words[2]) > 0):
            rows = [i, len(texts) + place[i]] if repeats[i] else [i]
            bands.append(np.unique(keys[rows]) if full else None)
            sketches.append(short[rows].tobytes() if full else None)
    return pa.StructArray.from_arrays([pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], ["bands", "sketch"])


@F.arrow_udf(T.DoubleType())
def sketch_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of registers in which two texts agree, in the weighted or the plain sketch, whichever is more."""
    one, other = (np.frombuffer(b"".join(s if len(s) > REGISTERS else s * 2 for s in x.to_pylist()), np.uint8).reshape(-1, 2, REGISTERS) for x in (a, b))
    return pa.array((one == other).mean(2).max(1))


@F.arrow_udf(T.StructType().add("hashes", T.ArrayType(T.LongType())).add("counts", T.ArrayType(T.IntegerType())))
def shingle_counts(column: pa.Array) -> pa.Array:
    hashes, counts = [], []
    for texts in text_slices(column):
        owner, shingles, n = weighted_shingles(texts)
        cuts = np.searchsorted(owner, np.arange(1, len(texts)))
        hashes += np.split(shingles.view(np.int64), cuts)
        counts += np.split(n.astype(np.int32), cuts)
    return pa.StructArray.from_arrays([pa.array(hashes, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int32()))], ["hashes", "counts"])


def similarity(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """The larger of plain and probability Jaccard similarity of two texts with shingles a, b and counts x, y."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    plain = len(i) / (len(a) + len(b) - len(i))
    both_x, both_y = x[i].astype(float), y[j].astype(float)
    only_x, only_y = x.sum() - both_x.sum(), y.sum() - both_y.sum()
    ratios, which = np.unique(both_x / both_y, return_inverse=True)
    totals = np.array([np.maximum(both_x, r * both_y).sum() + only_x + r * only_y for r in ratios])
    return max(plain, float((both_x / totals[which]).sum()))


def shingle_parts(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The shingles and counts of each text."""
    hashes, counts = column.field("hashes"), column.field("counts")
    return [(hashes[i].values.to_numpy(), counts[i].values.to_numpy()) for i in range(len(column))]


@F.arrow_udf(T.DoubleType())
def exact_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([similarity(*p, *q) for p, q in zip(shingle_parts(a), shingle_parts(b), strict=True)], pa.float64())


def alike_pairs(one: list[tuple[np.ndarray, np.ndarray]], other: list[tuple[np.ndarray, np.ndarray]], threshold: float) -> np.ndarray:
    """Places (i, j) of the texts of ``one`` and ``other`` that may be ``threshold`` alike; no alike ones are left out.

    Texts are pairs of shingles and counts. Of two texts, a and b are the parts of their
    occurrences whose shingle the other has too. Their probability Jaccard similarity is
    at most ab / (a + b - ab), which is the plain one where no shingle repeats.
    """
    sides, rows = (one, other), [np.repeat(np.arange(len(side)), [len(h) for h, _ in side]) for side in (one, other)]
    hashes = [np.concatenate([h for h, _ in side]) for side in sides]
    shares = [np.concatenate([n / max(1, n.sum()) for _, n in side]).astype(np.float32) for side in sides]
    known = np.intersect1d(*hashes)
    places = [np.searchsorted(known, h) for h in hashes]
    used = [np.isin(h, known) for h in hashes]
    both, a, b = (np.zeros((len(one), len(other)), np.float32) for _ in range(3))
    for first in range(0, len(known), COLUMNS):
        marks = []
        for side, row, place, share, use in zip(sides, rows, places, shares, used, strict=True):
            here = use & (place >= first) & (place < first + COLUMNS)
            held, weight = np.zeros((2, len(side), min(COLUMNS, len(known) - first)), np.float32)
            held[row[here], place[here] - first], weight[row[here], place[here] - first] = 1, share[here]
            marks.append((held, weight))
        (x, p), (y, q) = marks
        both, a, b = both + x @ y.T, a + p @ y.T, b + x @ q.T
    sizes = [np.array([len(h) for h, _ in side], np.float32) for side in sides]
    plain = both / np.maximum(sizes[0][:, None] + sizes[1] - both, 1)
    most = a * b / np.maximum(a + b - a * b, 1e-9)
    # The margin keeps rounding from leaving out a pair.
    return np.argwhere(np.maximum(plain, most) >= threshold - 1e-3)


def links_between_classes(groups: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join all classes with alike texts in a common group.

    ``groups`` has the columns band, text_key, class and shingles. A group is cut into
    parts of bounded size, and every two parts are compared by themselves, so neither a
    task nor a table holds all pairs of a large group.
    """
    weight = F.size("shingles.hashes") + PART_SHINGLES // PART_TEXTS
    parts = groups.groupBy("band").agg(F.ceil(F.sum(weight) / PART_SHINGLES).cast("int").alias("parts"))
    dealt = groups.join(parts, "band").withColumn("part", F.pmod(F.xxhash64("text_key"), F.col("parts")).cast("int"))
    meeting = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with"))
    meeting = meeting.select("band", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "part", "text_key", "class", "shingles")

    def compared(block: pa.Table) -> pa.Table:
        release()
        keys, classes, part = (block.column(c).to_pylist() for c in ("text_key", "class", "part"))
        texts = shingle_parts(block.column("shingles").combine_chunks())
        sides = [[i for i, p in enumerate(part) if p == side] for side in (block.column("low")[0].as_py(), block.column("high")[0].as_py())]
        joined: dict[bytes, bytes] = {}

        def joint_class(name: bytes) -> bytes:
            while name in joined:
                name = joined[name]
            return name

        found = []
        if all(sides):
            for i, j in alike_pairs(*[[texts[i] for i in side] for side in sides], threshold).tolist():
                i, j = sides[0][i], sides[1][j]
                x, y = joint_class(classes[i]), joint_class(classes[j])
                if x != y and similarity(*texts[i], *texts[j]) >= threshold:
                    joined[x] = y
                    found.append((keys[i], keys[j]))
        return pa.table({side: pa.array([pair[k] for pair in found], pa.binary()) for k, side in enumerate("ab")})

    return meeting.groupBy("band", "low", "high").applyInArrow(compared, "a binary, b binary")


def connected_classes(links: DataFrame) -> DataFrame:
    """(node, class) for every node of the links (a, b); linked nodes have one class, named by a node of it.

    In each round every node joins its smallest neighbour, and links inside the joined
    groups go. Node names are hashes, so no long chain of rising names holds this up and
    the links left shrink by a constant part a round.
    """
    links, rounds = links.select("a", "b"), []
    while True:
        both = links.union(links.select("b", "a"))
        joined = settled(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("class")))
        rounds.append(joined)
        for side in ("a", "b"):
            links = links.join(joined.select(F.col("node").alias(side), F.col("class").alias(f"to_{side}")), side)
        links = settled(links.where("to_a != to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        if links.isEmpty():
            break
    classes = rounds.pop()
    while rounds:
        later = classes.select(F.col("node").alias("class"), F.col("class").alias("last"))
        classes = rounds.pop().join(later, "class", "left").select("node", F.coalesce("last", "class").alias("class"))
    return settled(classes)


def text_classes(docs: DataFrame, threshold: float) -> DataFrame:
    """doc_id, text_key and class of every row of ``docs``; the class is the text_key of one of its texts."""
    bound_batches(docs.sparkSession)
    keyed = docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"), "text")
    # Marked as nondeterministic, so that the filter is not pushed below the sketch, which would then be computed twice.
    sketched = keyed.withColumn("s", sketch.asNondeterministic()("text")).select("text_key", "s.*").where("sketch is not null")
    texts = settled(sketched.groupBy("text_key").agg(F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")))

    banded = texts.select(F.explode("bands").alias("band"), "text_key")
    shared = settled(banded.join(banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band"))
    nodes = shared.select("text_key").distinct()
    once_each = keyed.join(nodes, "text_key", "left_semi").dropDuplicates(["text_key"])
    full = settled(once_each.select("text_key", shingle_counts("text").alias("shingles")))

    def beside(pairs: DataFrame, facts: DataFrame, fact: str) -> DataFrame:
        """Adds the fact of either text to each pair (a, b)."""
        for side in ("a", "b"):
            pairs = pairs.join(facts.select(F.col("text_key").alias(side), F.col(fact).alias(f"{fact}_{side}")), side)
        return pairs

    # A text is central if it shares its bands with many others.
    central = shared.groupBy("text_key").agg(F.sum("size").alias("central"))
    shared = settled(shared.join(central, "text_key"))
    part = F.pmod(F.xxhash64("text_key"), F.lit(HUBS))
    hubs = shared.where(F.col("size") > SMALL_BUCKET).groupBy("band", part.alias("part")).agg(F.max(F.struct("central", "text_key")).alias("hub"))
    others = hubs.select("band", F.col("hub.text_key").alias("b")).union(shared.where(F.col("size") <= SMALL_BUCKET).select("band", F.col("text_key").alias("b")))
    met = shared.join(others, "band").where("text_key != b")
    pairs = met.select(F.least("text_key", "b").alias("a"), F.greatest("text_key", "b").alias("b")).distinct()
    likely = beside(pairs, texts, "sketch").where(sketch_similarity("sketch_a", "sketch_b") >= threshold - SKETCH_MARGIN).select("a", "b")
    links = settled(beside(likely, full, "shingles").where(exact_similarity("shingles_a", "shingles_b") >= threshold).select("a", "b"))
    classes = connected_classes(links).withColumnRenamed("node", "text_key")

    placed = shared.where(F.col("size") > SMALL_BUCKET).join(classes, "text_key", "left").withColumn("class", F.coalesce("class", "text_key"))
    mixed = placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    left = placed.join(mixed, "band", "left_semi").select("band", "text_key", "class").join(full, "text_key")
    # A class is a star around its name, so the links found earlier need not be followed again.
    links = settled(links_between_classes(left, threshold)).union(classes.select(F.col("text_key").alias("a"), F.col("class").alias("b")))
    classes = connected_classes(links).withColumnRenamed("node", "text_key")
    return keyed.select("doc_id", "text_key").join(classes, "text_key", "left").withColumn("class", F.coalesce("class", "text_key"))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Groups the texts of (doc_id, text) that are at least ``threshold`` alike.

    Returns one row per row of ``docs``: doc_id, text_key (equal for equal texts),
    class_id (the smallest doc_id of its class) and class_texts (the number of
    different texts in the class). Classes are closed under links: documents that
    are linked through others share a class. Texts without a word, null included,
    are like no other text, but equal ones form one class. Repeated rows stay.
    Null doc_ids are kept and never name a class unless all are null. An empty
    table gives no rows.

    Equal texts are sketched as one. Texts of a bucket with up to SMALL_BUCKET texts
    are all compared with one another, those of a larger one with its HUBS most central
    texts first. Texts of a large bucket that are then in different classes are all
    compared with one another too. So a class is complete but for links between texts
    that share no band.
    """
    rows = text_classes(docs, threshold)
    by_text = rows.groupBy("class", "text_key").agg(F.min("doc_id").alias("doc_id"))
    named = by_text.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_texts"))
    return rows.join(named, "class").select("doc_id", "text_key", "class_id", "class_texts")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keeps one document of each near-duplicate class of ``docs``: the one with the smallest doc_id.

    All columns pass through unchanged. See ``near_duplicate_classes`` for what
    forms a class. Where rows of a class share that doc_id, one of them stays. A
    document without a doc_id stays if its class has none with one. Documents of
    different classes never replace one another, whatever their doc_ids.
    """
    rows = text_classes(docs.select("doc_id", "text"), threshold).groupBy("class", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "copies")).alias("first")
    keepers = rows.groupBy("class").agg(first).select(*[F.col(f"first.{c}").alias(f"keeper_{c}") for c in ("doc_id", "text_key", "copies")])
    key = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    kept = docs.join(keepers, docs["doc_id"].eqNullSafe(keepers["keeper_doc_id"]) & (key == keepers["keeper_text_key"]))
    once = kept.where("keeper_copies = 1").select(*[docs[c] for c in docs.columns])
    again = kept.where("keeper_copies > 1").dropDuplicates(["keeper_text_key"]).select(*[docs[c] for c in docs.columns])
    return once.union(again)
