"""Hashes of byte spans for whole batches of texts at once.

A batch arrives as one Arrow column. Its bytes are cut into slices of whole
texts, and a polynomial prefix hash over a slice gives the hash of any span
(word, shingle, passage) with one subtraction, so no Python code runs per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Upper-case ASCII letters to lower-case ones; other bytes to themselves.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def bound_batches(spark: SparkSession, rows: int = 2000, size: int = 2 << 20) -> None:
    """Lets Python workers get at most this many rows and bytes at once, so long texts fit their memory."""
    for name, most in (("maxRecordsPerBatch", rows), ("maxBytesPerBatch", size)):
        setting = f"spark.sql.execution.arrow.{name}"
        now = spark.conf.get(setting)
        # Spark writes a size setting's default with its unit.
        if not now.isdigit() or not 0 < int(now) <= most:
            spark.conf.set(setting, str(most))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**n modulo 2**64; kept and regrown by doubling."""
    known = _powers.get(base)
    if known is None or len(known) <= n:
        steps = np.full(max(n + 1, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass
class TextSlice:
    """Consecutive texts of a batch: text i is data[offsets[i]:offsets[i + 1]], in row first + i."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[self.data] * powers(BASE, len(self.data))[: len(self.data)], out=sums[1:])
        return sums

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each data[start:end]; equal bytes have equal hashes wherever they lie."""
        inverse = powers(pow(BASE, -1, 1 << 64), len(self.data))
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and for each text the number of words before it (one more entry than texts)."""
        solid = ~IS_SPACE[self.data]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        first[inner] = solid[inner]
        last[inner - 1] = solid[inner - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cuts a text column into slices of about slice_bytes; a longer text is a slice of its own. Null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        end = min(end, len(column))
        yield TextSlice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end
