"""Removing passages that occur more than once, by hashes of blocks around sampled anchors.

Neighbouring starts are handled together: of the seeds that lie in its first
bytes, a string's smallest by hash is its anchor, and starts with a common anchor
form a block. Equal strings have equal anchors, so only blocks with equal seeds can
hold equal strings. A block that occurs twice as a whole is repeated; one that only
shares its seed is cut into smaller blocks with longer seeds, until the seed is the
whole string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.bytehash import TextSlice, bound_batches, mix, text_slices
from crashlens.llm.tables import settled

#: Starts that share one choice of anchor, at each turn; a seed and its choices together span the string.
CHOICES = (128, 16, 1)
PLACE = np.uint64((1 << 28) - 1)


def marked(ranges: list[dict] | None, size: int) -> np.ndarray:
    """Which of the places 0 ... size - 1 lie in the ranges (lo, hi), both ends included; all without ranges."""
    if ranges is None:
        return np.ones(size, bool)
    edges = np.zeros(size + 1, np.int32)
    np.add.at(edges, [r["lo"] for r in ranges], 1)
    np.add.at(edges, [r["hi"] + 1 for r in ranges], -1)
    return np.cumsum(edges[:size]) > 0


def find_blocks(texts: TextSlice, wanted: np.ndarray, length: int, choices: int) -> tuple[np.ndarray, ...]:
    """Text, first and last start, seed hash and whole hash of each block among the wanted starts."""
    seed = length - choices + 1
    n = len(texts.data) - length + 1
    nothing = np.zeros(0, np.int64)
    if n <= 0:
        return nothing, nothing, nothing, nothing, nothing
    wanted = wanted[:n].copy()
    for end in texts.offsets[1:-1].tolist():
        wanted[max(0, end - length + 1) : end] = False
    at = np.arange(len(texts.data) - seed + 1)
    seeds = texts.span_hashes(at, at + seed)
    # Smallest of the following choices: hash first, then place, so equal hashes give the leftmost.
    lowest, width = (seeds & ~PLACE) | at.astype(np.uint64), 1
    while width < choices:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    starts = np.flatnonzero(wanted)
    if not len(starts):
        return nothing, nothing, nothing, nothing, nothing
    anchors = (lowest[starts] & PLACE).astype(np.int64)
    new = np.append(True, (np.diff(starts) > 1) | (np.diff(anchors) != 0))
    lo, hi = starts[new], starts[np.append(new[1:], True)]
    anchor = anchors[new]
    whole = mix(texts.span_hashes(lo, hi + length) + (anchor - lo).astype(np.uint64))
    owner = np.searchsorted(texts.offsets, lo, "right") - 1
    return owner, lo - texts.offsets[owner], hi - texts.offsets[owner], seeds[anchor].view(np.int64), whole.view(np.int64)


def blocks(docs: DataFrame, length: int, choices: int) -> DataFrame:
    """The blocks of (key, text, ranges): key, lo, hi, seed, whole."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ranges = batch.column(0).to_numpy(), batch.column(2).to_pylist()
            for texts in text_slices(batch.column(1)):
                wanted = np.concatenate([marked(ranges[texts.first + i], int(size)) for i, size in enumerate(np.diff(texts.offsets))])
                owner, *rest = find_blocks(texts, wanted, length, choices)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys[texts.first + owner], *rest)], ["key", "lo", "hi", "seed", "whole"])

    return docs.select("key", "text", "ranges").mapInArrow(find, "key long, lo long, hi long, seed long, whole long")


@F.arrow_udf(T.StructType().add("n_bytes", T.LongType()).add("n_removed", T.LongType()).add("n_spans", T.LongType()).add("kept", T.BinaryType()))
def cut_ranges(column: pa.Array, ranges: pa.Array, length: pa.Array) -> pa.Array:
    """Removes the strings that start in the ranges; what is left is joined."""
    rows = []
    for text, own, size in zip(column.cast(pa.binary()).to_pylist(), ranges.to_pylist(), length.to_pylist(), strict=True):
        data = np.frombuffer(text, np.uint8)
        gone = marked([{"lo": r["lo"], "hi": r["hi"] + size - 1} for r in own or []], len(data))
        spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
        rows.append({"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": spans, "kept": data[~gone].tobytes()})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Removes from the texts of (doc_id, text) every byte in a string of ``length`` bytes that starts anywhere else too.

    Texts count as UTF-8 bytes; strings never cross texts, may overlap, and are
    judged on the texts as given. Returns doc_id, n_bytes, n_removed, n_spans (runs
    of removed bytes) and kept (the bytes left, which may cut a character). All
    copies of a repeated text lose everything, if it is long enough. A null text is
    empty. Repeated rows stay. An empty table gives no rows. ``length`` must be over
    the largest of CHOICES.
    """
    bound_batches(docs.sparkSession)
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    asked = keyed.withColumn("ranges", F.lit(None).cast("array<struct<lo:bigint,hi:bigint>>"))
    repeated = []
    for choices in CHOICES:
        found = blocks(asked, length, choices)
        seeds = found.groupBy("seed").count().where("count > 1").select("seed")
        alive = settled(found.join(seeds, "seed"))
        wholes = alive.groupBy("seed", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "lo")).alias("one"))
        kinds = wholes.groupBy("seed").agg(F.count("*").alias("kinds"))
        told = settled(alive.join(wholes.join(kinds, "seed"), ["seed", "whole"]).select("key", "lo", "hi", "n", "kinds", "one"))
        repeated.append(told.where("n > 1").select("key", "lo", "hi"))
        # One block of each kind goes on; the others are like it.
        open_blocks = told.where("kinds > 1 and key = one.key and lo = one.lo")
        ranges = open_blocks.groupBy("key").agg(F.collect_set(F.struct("lo", "hi")).alias("ranges"))
        asked = keyed.join(ranges, "key")
    every = repeated[0]
    for more in repeated[1:]:
        every = every.union(more)
    removed = every.groupBy("key").agg(F.collect_set(F.struct("lo", "hi")).alias("ranges"))
    cut = keyed.join(removed, "key", "left").withColumn("cut", cut_ranges("text", "ranges", F.lit(length)))
    return cut.select("doc_id", "cut.*")
