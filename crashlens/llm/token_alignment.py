"""Links between the tokens that two tokenizers make of the same text.

Tokenizer A reads a space and the text; tokenizer B adds that space itself. Each
tokenizer gives an incidence matrix with a row per token and a column per byte. The
product of one with the other's transpose links the tokens that overlap. Where tokens
of both end at the same byte, the text is cut into groups; a second product over the
groups links the tokens that share one.

Neither tokenizer joins text across the space between two words. So a text is cut into
segments there, each different segment is aligned once, and the links of a text are
those of its segments.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.bytehash import TextSlice, bound_batches, text_slices
from crashlens.llm.tables import settled
from crashlens.llm.workers import keep

#: White space outside ASCII, before a space. A tokenizer may join the two.
WIDE_SPACE = re.compile(rb"(?:\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80) ")
#: Pairs whose counts every task holds; the texts of the others are joined with them.
FREQUENT_PAIRS = 1 << 20
FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]


@dataclass
class Incidence:
    """A matrix of ones in compressed rows: row i has them in columns[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_spans(cls, ends: np.ndarray, width: int) -> Incidence:
        """Row i covers the columns from where row i - 1 ends up to ``ends[i]``."""
        return cls(np.append(0, ends), np.arange(width), width)

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        order = np.argsort(self.columns, kind="stable")
        return Incidence(np.append(0, np.cumsum(np.bincount(self.columns, minlength=self.width))), rows[order], len(self.starts) - 1)

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of each entry of the product: each row adds up the other's rows that it points to."""
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        length = np.diff(other.starts)[self.columns]
        before = np.cumsum(length) - length
        at = np.arange(int(length.sum())) + np.repeat(other.starts[self.columns] - before, length)
        entries = np.repeat(rows, length) * other.width + other.columns[at]
        if (entries[1:] < entries[:-1]).any():
            entries.sort()
        first = np.flatnonzero(np.append(True, entries[1:] != entries[:-1])[: len(entries)])
        return entries[first] // other.width, entries[first] % other.width, np.diff(np.append(first, len(entries)))

    def times_sums(self, other: Incidence) -> np.ndarray:
        """The row sums of the product, without its entries."""
        sums = np.append(0, np.cumsum(np.diff(other.starts)[self.columns]))
        return np.diff(sums[self.starts])


def byte_level_tokens(tokenizer) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary, whose strings have one character for each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    moved = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}
    return [bytes(byte_of.get(c, 0) for c in tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]


def piece_tokens(processor) -> list[bytes]:
    """The bytes of each piece; U+2581 stands for a space and <0xHH> for the byte HH."""
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    return [bytes([int(p[3:-1], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def segments(texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the segments between which no token runs, and the number of segments before each text.

    A segment begins after a space that follows no white space; that space belongs to
    it as the space before a text does. Empty texts have no segment.
    """
    data, offsets = texts.data, texts.offsets
    cut = data == 0x20
    cut[1:] &= data[:-1] > 0x20
    filled = offsets[1:] > offsets[:-1]
    cut[offsets[:-1][filled]] = False
    cut[offsets[1:][filled] - 1] = False
    cut[[match.end() - 1 for match in WIDE_SPACE.finditer(data.tobytes())]] = False
    at = np.flatnonzero(cut)
    starts = np.sort(np.concatenate([offsets[:-1][filled], at + 1]))
    ends = np.sort(np.concatenate([offsets[1:][filled], at]))
    return starts, ends, np.searchsorted(starts, offsets)


class Aligner:
    """Alignments of all segments met by this worker, looked up by their 64-bit hash.

    At most about ``memory`` segments and links are held, then the memory starts afresh.
    """

    BLOCK = 4096

    def __init__(self, path_a: str, path_b: str, memory: int = 500_000) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        self.bytes_a, self.bytes_b = byte_level_tokens(self.a), piece_tokens(self.b)
        self.length_a, self.length_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        self.names = list(map(str, range(max(len(self.bytes_a), len(self.bytes_b)))))
        self.memory = memory
        self.forget()

    def forget(self) -> None:
        self.hashes, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sound, self.figures = np.zeros(0, bool), np.zeros((0, len(FIGURES)), np.int64)
        self.groups: list[bytes] = []
        self.first, self.pairs = np.zeros(1, np.int64), np.zeros(0, np.int64)

    @staticmethod
    def keep_bytes(tokens: list[bytes], ids: list[list[int]], texts: Sequence[bytes]) -> np.ndarray:
        """Whether the tokens of each text are a space and its bytes."""
        joined = [b"".join([tokens[i] for i in own]) for own in ids]
        return np.array([own[1:] == text and own[:1] == b" " for own, text in zip(joined, texts, strict=True)], bool)

    def align(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray, np.ndarray]:
        """Of each segment: whether both tokenizers keep its bytes, its figures, its groups as text, its number of links, and all links."""
        written = [t.decode("utf-8", "replace") for t in texts]
        ids_a = [e.ids for e in self.a.encode_batch_fast([" " + t for t in written], add_special_tokens=False)]
        ids_b = self.b.encode(written, num_threads=1)
        sound = self.keep_bytes(self.bytes_a, ids_a, texts) & self.keep_bytes(self.bytes_b, ids_b, texts)
        kept = np.flatnonzero(sound)
        figures, n_links = np.zeros((len(texts), len(FIGURES)), np.int64), np.zeros(len(texts), np.int64)
        groups = [b""] * len(texts)
        if not len(kept):
            return sound, figures, groups, n_links, np.zeros(0, np.int64)
        a, b = (np.concatenate([ids[i] for i in kept]).astype(np.int64) for ids in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        width = int(ends_a[-1])
        left, right, _ = Incidence.of_spans(ends_a, width).times(Incidence.of_spans(ends_b, width).transposed())

        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        by_group = [Incidence(np.arange(len(ends) + 1), np.searchsorted(shared, ends), len(shared)) for ends in (ends_a, ends_b)]
        group_links = by_group[0].times_sums(by_group[1].transposed())

        segment_ends = np.cumsum([len(texts[i]) + 1 for i in kept])
        of = lambda ends: np.searchsorted(segment_ends, ends)
        count = lambda owner, weights=None: np.bincount(owner, weights, minlength=len(kept)).astype(np.int64)
        owner = of(ends_a)
        figures[kept] = np.column_stack([count(owner), count(of(ends_b)), count(of(shared)), count(owner[left]), count(owner, group_links)])
        n_links[kept] = figures[kept, 3]

        name_a, name_b = ([self.names[i] for i in ids.tolist()] for ids in (a, b))
        last_a, last_b = (np.searchsorted(ends, shared, "right").tolist() for ends in (ends_a, ends_b))
        cuts = zip([0, *last_a], last_a, [0, *last_b], last_b)
        parts = [
            f"{name_a[i]}|{name_b[k]}" if j == i + 1 and m == k + 1 else ",".join(name_a[i:j]) + "|" + ",".join(name_b[k:m]) for i, j, k, m in cuts
        ]
        last = np.searchsorted(shared, segment_ends, "right").tolist()
        for i, start, end in zip(kept.tolist(), [0, *last], last):
            groups[i] = ";".join(parts[start:end]).encode()
        return sound, figures, groups, n_links, (a[left] << 32) + b[right]

    def learn(self, hashes: np.ndarray, texts: list[bytes]) -> None:
        found = [self.align(texts[at : at + self.BLOCK]) for at in range(0, len(texts), self.BLOCK)]
        if not found:
            return
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.number = np.insert(self.number, place, len(self.groups) + np.arange(len(hashes)))
        sound, figures, groups, n_links, pairs = zip(*found, strict=True)
        self.sound, self.figures = np.concatenate([self.sound, *sound]), np.concatenate([self.figures, *figures])
        self.groups += [g for own in groups for g in own]
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.concatenate(n_links))])
        self.pairs = np.concatenate([self.pairs, *pairs])

    def look_up(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each segment of the slice the text it is in and its number here, and which texts have tokens."""
        starts, ends, before = segments(texts)
        hashes, sample, which = np.unique(texts.span_hashes(starts, ends), return_index=True, return_inverse=True)
        if max(len(self.hashes), len(self.pairs) // 4) > self.memory:
            self.forget()
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        raw = texts.data.tobytes()
        self.learn(hashes[new], [raw[i:j] for i, j in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())])
        number = self.number[np.searchsorted(self.hashes, hashes)][which]
        owner = np.repeat(np.arange(len(texts)), np.diff(before))
        sound = np.bincount(owner[~self.sound[number]], minlength=len(texts)) == 0
        return owner[sound[owner]], number[sound[owner]], sound & (np.diff(before) > 0)

    def links(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links of the numbered segments, and for each the place of its segment in ``number``."""
        count = self.first[number + 1] - self.first[number]
        before = np.cumsum(count) - count
        at = np.arange(int(count.sum())) + np.repeat(self.first[number] - before, count)
        return self.pairs[at], np.repeat(np.arange(len(number)), count)


def worker_aligner(path_a: str, path_b: str) -> Aligner:
    return keep(f"aligner {path_a} {path_b}", lambda: Aligner(path_a, path_b))


def list_of(values: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    """The values of each of ``n`` owners as a list; owners ascend."""
    ends = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def text_links(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Every row of (doc_id, text) with a number of its own, its figures, its groups' digest and its links.

    ``pairs`` holds each linked pair of ids once, as id_a * 2**32 + id_b, and ``times`` how often it is linked.
    """
    names = ["row", "doc_id", *FIGURES, "groups_sha256", "pairs", "times"]
    types = {"groups_sha256": "string", "pairs": "array<long>", "times": "array<long>"}

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(path_a, path_b)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                n = len(texts)
                owner, number, sound = aligner.look_up(texts)
                figures = np.zeros((n, len(FIGURES)), np.int64)
                np.add.at(figures, owner, aligner.figures[number])
                known = max(1, len(aligner.groups))
                segment, repeats = np.unique(owner * known + number, return_counts=True)
                links, of = aligner.links(segment % known)
                distinct, which = np.unique(links, return_inverse=True)
                cell = (segment // known)[of] * max(1, len(distinct)) + which
                held, where = np.unique(cell, return_inverse=True)
                times = np.bincount(where, repeats[of], minlength=len(held)).astype(np.int64)
                text, pairs = held // max(1, len(distinct)), distinct[held % max(1, len(distinct))]
                own_groups = [aligner.groups[i] for i in number.tolist()]
                cuts = np.searchsorted(owner, np.arange(n + 1)).tolist()
                digests = [hashlib.sha256(b";".join(own_groups[i:j])).hexdigest() if ok else "" for i, j, ok in zip(cuts, cuts[1:], sound.tolist())]
                figures = [pa.array(column) for column in np.ascontiguousarray(figures.T)]
                own = [pa.array(np.arange(row, row + n)), batch.column(0).slice(texts.first, n)]
                yield pa.record_batch([*own, *figures, pa.array(digests, pa.string()), list_of(pairs, text, n), list_of(times, text, n)], names)
                row += n

    return docs.select("doc_id", "text").mapInArrow(link, ", ".join(f"{name} {types.get(name, 'long')}" for name in names))


def count_pairs(linked: DataFrame) -> DataFrame:
    """In how many texts each pair of ids is linked: pair, docs and best.

    ``best`` marks the pairs whose number is the highest of their A id, ties included.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, docs = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.record_batch([pa.array(pairs), pa.array(docs)], ["pair", "docs"])

    partial = linked.select("pairs").mapInArrow(count, "pair long, docs long")
    pairs = settled(partial.groupBy("pair").agg(F.sum("docs").alias("docs")))
    id_a = F.shiftright("pair", 32)
    highest = pairs.groupBy(id_a.alias("id_a")).agg(F.max("docs").alias("highest"))
    # One row per token of a vocabulary.
    return pairs.withColumn("id_a", id_a).join(F.broadcast(highest), "id_a").select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))


def most_frequent(pairs: DataFrame, most: int) -> DataFrame:
    """The pairs in at least 2**n rows, for the smallest n that leaves at most ``most`` pairs."""
    level = F.floor(F.log2("docs")).cast("int")
    sizes = {row["level"]: row["count"] for row in pairs.groupBy(level.alias("level")).count().collect()}
    lowest, held = 64, 0
    while lowest > 0 and held + sizes.get(lowest - 1, 0) <= most:
        lowest -= 1
        held += sizes.get(lowest, 0)
    return pairs.where(level >= lowest)


def align_documents(docs: DataFrame, path_a: str, path_b: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Aligns the tokens that a byte-level tokenizer (A) and a sentencepiece model (B) make of every text.

    Returns one row per row of (doc_id, text): doc_id, n_a and n_b (tokens), n_groups
    (parts between bytes where tokens of both end), n_links (pairs of tokens that
    overlap), n_group_links (pairs of tokens in one group), n_best (links whose pair of
    ids is linked in as many rows as any pair of its A id), count_sum (those numbers of
    rows, added up over the links) and groups_sha256 (digest of ``a1,a2|b1;a3|b2,b3``,
    the ids of each group in order).

    Strings of special tokens are plain text. A text that is null, empty or changed by a
    tokenizer has no tokens: its figures are 0 and its digest is empty. Repeated rows
    stay, and each counts. An empty table gives no rows; other columns are ignored.

    Every task holds the counts of up to ``frequent_pairs`` pairs, the most frequent
    ones. Texts with rarer links are joined with the counts of those links.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    linked = settled(text_links(docs, path_a, path_b))
    counts = settled(count_pairs(linked))
    known = most_frequent(counts, frequent_pairs).orderBy("pair").toArrow()
    # At most frequent_pairs rows.
    shared = spark.sparkContext.broadcast([known.column(name).to_numpy() for name in ("pair", "docs", "best")])
    kept = ["row", "doc_id", *FIGURES, "groups_sha256"]

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, in_docs, best = shared.value
        for batch in batches:
            n = batch.num_rows
            pairs, times = (batch.column(name).flatten().to_numpy() for name in ("pairs", "times"))
            owner = np.repeat(np.arange(n), batch.column("pairs").value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(frequent, pairs), max(0, len(frequent) - 1))
            held = frequent[at] == pairs if len(frequent) else np.zeros(len(pairs), bool)
            sums = [np.bincount(owner[held], times[held] * values[at[held]], minlength=n).astype(np.int64) for values in (best, in_docs)]
            rare = [list_of(values[~held], owner[~held], n) for values in (pairs, times)]
            yield pa.record_batch([*[batch.column(name) for name in kept], *map(pa.array, sums), *rare], [*kept, "n_best", "count_sum", "pairs", "times"])

    schema = linked.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"), "pairs", "times").schema
    counted = settled(linked.mapInArrow(add_counts, schema))
    result = ["doc_id", *FIGURES, "n_best", "count_sum", "groups_sha256"]
    rare = counted.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    more = rare.join(counts, F.col("pairs") == F.col("pair")).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("docs")).alias("more_sum")
    )
    joined = counted.where("size(pairs) > 0").join(more, "row").withColumns(
        {"n_best": F.col("n_best") + F.col("more_best"), "count_sum": F.col("count_sum") + F.col("more_sum")}
    )
    return counted.where("size(pairs) = 0").select(*result).union(joined.select(*result))
