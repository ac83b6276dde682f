"""Document fingerprints from Lempel-Ziv phrases.

A text's bytes are parsed into phrases, each the longest phrase seen before plus
one byte. Texts that compress well together share many phrases. A fingerprint
keeps the smallest phrase hash of each of 128 bins; the share of bins in which
two fingerprints agree estimates the share of phrases that the texts have in
common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.bytehash import text_slices

BINS = 128
#: Four hexadecimal digits a bin; an empty bin is all ones.
DIGITS = 4
EMPTY = (1 << 4 * DIGITS) - 1


def phrase_ends(data: bytes) -> list[int]:
    """End of each phrase; the last one may repeat an earlier phrase. The tree's edges are (node, byte) numbers."""
    edges: dict[int, int] = {}
    find, ends, node, fresh = edges.get, [], 0, 256
    for place, byte in enumerate(data, 1):
        edge = node + byte
        node = find(edge, 0)
        if not node:
            edges[edge] = fresh
            fresh += 256
            ends.append(place)
    if node:
        ends.append(len(data))
    return ends


def fingerprints(column: pa.Array) -> pa.Array:
    """Fingerprint of each whole text; equal texts have equal ones. Null counts as the empty text, whose bins are all empty."""
    found = []
    for texts in text_slices(column):
        raw, offsets = texts.data.tobytes(), texts.offsets.tolist()
        ends = [np.array(phrase_ends(raw[a:b]), np.int64) + a for a, b in zip(offsets, offsets[1:])]
        owner = np.repeat(np.arange(len(texts)), [len(e) for e in ends])
        end = np.concatenate(ends).astype(np.int64)
        start = np.concatenate([[0], end[:-1]]).astype(np.int64)[: len(end)]
        hashes = texts.span_hashes(start, end)
        bins = np.full(len(texts) * BINS, EMPTY, np.uint64)
        # Below the bin's number lie the compared digits; the largest value is left to empty bins.
        value = np.minimum((hashes >> np.uint64(7)) & np.uint64((1 << 40) - 1), np.uint64((1 << 40) - 2))
        smallest = np.full(len(bins), (1 << 40) - 1, np.uint64)
        cell = owner * BINS + (hashes & np.uint64(BINS - 1)).astype(np.int64)
        np.minimum.at(smallest, cell, value)
        filled = smallest != (1 << 40) - 1
        bins[filled] = smallest[filled] % np.uint64(EMPTY)
        digits = bins.astype(">u2").tobytes().hex()
        width = BINS * DIGITS
        found += [digits[i : i + width] for i in range(0, len(digits), width)]
    return pa.array(found, pa.string())


def likenesses(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share (0 to 1) of bins in which two fingerprints agree, out of those that either fills; two empty ones are alike (1). Null with null input."""
    missing = np.array(a.is_null()) | np.array(b.is_null())
    one, other = (np.frombuffer(bytes.fromhex("".join(x or "0" * BINS * DIGITS for x in c.to_pylist())), ">u2").reshape(-1, BINS) for c in (a, b))
    used = ((one != EMPTY) | (other != EMPTY)).sum(1)
    same = ((one == other) & (one != EMPTY)).sum(1)
    return pa.array(np.where(used > 0, same / np.maximum(used, 1), 1.0), mask=missing)


fingerprint = F.arrow_udf(fingerprints, T.StringType())
likeness = F.arrow_udf(likenesses, T.DoubleType())
