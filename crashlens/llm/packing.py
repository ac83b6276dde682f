"""Packing tokenised documents into fixed-length training sequences.

Documents are tokenised once, cut into pieces no longer than a sequence, and the
pieces are dealt at random into groups of bounded size. Each group is packed on
its own by first-fit decreasing; a tournament tree over the free room of the
bins finds the first bin that fits in logarithmic time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.bytehash import FOLD, TextSlice, bound_batches, text_slices
from crashlens.llm.workers import keep
from crashlens.session import checkpoint_root

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


#: Marks that may end a word; always tokens apart from a letter or digit before them.
IS_TAIL, IS_PLAIN = np.zeros(256, bool), np.zeros(256, bool)
IS_TAIL[list(b".,;:!?)'\"]}*#$%&-")] = True
IS_PLAIN[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")] = True


class WordTokenizer:
    """Token ids of whole texts, for a lower-casing tokenizer file that never joins text across white space.

    Words repeat, so each distinct word, without the marks at its end, is tokenised
    once and its ids are remembered under its 64-bit hash. At most about ``memory``
    words are held, then the memory starts afresh.
    """

    #: Words handed to the tokenizer at once; its results take far more room than the ids kept of them.
    BLOCK = 4096

    def __init__(self, path: str, memory: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.memory = memory
        self.forget()

    def forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Tokenises words and adds them to the memory, which stays sorted by hash."""
        count, ids = np.empty(len(words), np.int32), []
        for at in range(0, len(words), self.BLOCK):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words[at : at + self.BLOCK], add_special_tokens=False)]
            count[at : at + len(found)] = [len(own) for own in found]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        first = len(self.ids) + np.cumsum(count) - count
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.first, self.count = np.insert(self.first, place, first), np.insert(self.count, place, count)
        self.ids = np.concatenate([self.ids, *ids])

    def units(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the parts to look up (words, and the marks at their ends), and the parts before each text."""
        starts, ends, before = texts.words
        solid = np.maximum.accumulate(np.where(IS_TAIL[texts.data], -1, np.arange(len(texts.data))))[ends - 1]
        tail = (solid >= starts) & (solid < ends - 1) & IS_PLAIN[texts.data[solid]]
        core = np.where(tail, solid + 1, ends)
        at = np.arange(len(starts)) + np.cumsum(tail) - tail
        part_starts = np.empty(len(starts) + int(tail.sum()), np.int64)
        part_ends = np.empty_like(part_starts)
        part_starts[at], part_ends[at] = starts, core
        part_starts[at[tail] + 1], part_ends[at[tail] + 1] = core[tail], ends[tail]
        return part_starts, part_ends, np.append(at, len(part_starts))[before]

    def encode(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the slice, and for each text the number of ids before it."""
        if b"<|" not in texts.data.tobytes():  # the tokenizer knows some strings that begin so, in lower case only
            texts = TextSlice(texts.first, FOLD[texts.data], texts.offsets)
        starts, ends, before = self.units(texts)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(before), np.int64)
        hashes, sample, which = np.unique(texts.span_hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > self.memory:
            self.forget()
        new = ~np.isin(hashes, self.hashes, assume_unique=True) if len(self.hashes) else np.ones(len(hashes), bool)
        raw = texts.data.tobytes()
        spans = zip(starts[sample[new]].tolist(), ends[sample[new]].tolist(), strict=True)
        self.learn(hashes[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
        known = np.searchsorted(self.hashes, hashes)
        counts = self.count[known][which].astype(np.int64)
        ends_at = np.cumsum(counts)
        index = np.arange(ends_at[-1]) + np.repeat(self.first[known][which] - (ends_at - counts), counts)
        return self.ids[index], np.append(0, ends_at)[before]


def worker_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process; its memory serves all tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return keep(f"tokenizer {path}", lambda: WordTokenizer(path))


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, length: int) -> DataFrame:
    """Tokenises (doc_id, text) and cuts each document, its end id included, every ``length`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_path)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for texts in text_slices(batch.column(1)):
                ids, before = tokenizer.encode(texts)
                rows = []
                for i in range(len(texts)):
                    own = np.append(ids[before[i] : before[i + 1]], np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(own), length):
                        piece = own[start : start + length]
                        rows.append((doc_ids[texts.first + i], start, len(piece), zlib.crc32(piece.tobytes()), len(own)))
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size, taking sizes from large to small and each to the first bin with room.

    The tree is an implicit binary one: leaf b holds the free room of bin b, each
    inner node the largest room below it, so a walk from the root finds the first
    bin that fits. Equal sizes keep their order.
    """
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = 2048, group_pieces: int = 8192) -> DataFrame:
    """Packs every document of (doc_id, text) into sequences of at most ``length`` token ids.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens
    (ids of the whole document with ``end_id``), sequence_id and offset (ids of
    its sequence before it). Every id of every document lies in exactly one
    piece; the pieces of a sequence follow one another without a gap.

    A null or empty text is its end id alone. Repeated rows are packed as often
    as they occur. An empty table gives no rows. Columns beside the two are
    ignored. ``group_pieces`` is the expected number of pieces packed together;
    more pieces mean more groups, not larger ones.
    """
    checkpoint_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_path, end_id, length).checkpoint()
    groups = max(1, round(pieces.count() / group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        return group.assign(sequence_id=(group["bucket"].to_numpy() << 32) + bins, offset=offsets).drop(columns="bucket")

    # The row's own number joins the hash, so copies of one row spread over the groups too.
    bucket = F.pmod(F.xxhash64("doc_id", "start", F.monotonically_increasing_id()), F.lit(groups))
    return pieces.withColumn("bucket", bucket).groupBy("bucket").applyInPandas(pack, PACKED)
