"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes deep. A byte is
coded in the longest context that has seen it; every shorter step pays that
context's escape probability. The statistics are frozen after training, so the
code length of every (context, byte) is fixed. Those seen in training are kept in
sorted tables, one for each length of context, and the code length of a text is
the sum of its bytes' entries. The language that codes the text in the fewest
bits wins. All byte values stay distinct, so languages in rare scripts do too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.bytehash import FOLD, TextSlice, bound_batches, text_slices
from crashlens.llm.workers import keep

UNKNOWN = "und"
ORDER = 3


def byte_strings(texts: TextSlice) -> np.ndarray:
    """Each byte after its ORDER predecessors, as one number; upper-case letters count as lower-case, before a text lie spaces."""
    column = FOLD[texts.data].astype(np.uint32)
    starts = texts.offsets[:-1][texts.offsets[:-1] < len(column)]
    strings = column.copy()
    for shift in range(8, 8 * ORDER + 1, 8):
        previous = np.empty_like(column)
        previous[1:] = column[:-1]
        previous[starts] = ord(" ")
        column = previous
        strings |= column << np.uint32(shift)
    return strings


@dataclass(frozen=True)
class CodeTable:
    """Bits of the byte strings of one length seen in training, in every language, and of the escapes from their contexts."""

    strings: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray
    shorter: CodeTable | None

    def look_up(self, strings: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each string after the others, one column per language."""
        at = np.minimum(np.searchsorted(self.strings, strings), len(self.strings) - 1)
        found = self.bits[at]
        new = np.flatnonzero(self.strings[at] != strings)
        if len(new):
            found[new] = self.escape(strings[new])
        return found

    def escape(self, strings: np.ndarray) -> np.ndarray:
        """Bits of each string's last byte where its context has not seen it."""
        context = strings >> np.uint32(8)
        at = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        paid = np.where((self.contexts[at] == context)[:, None], self.escapes[at], np.float32(0))
        if self.shorter is None:
            return paid + np.float32(8)
        return paid + self.shorter.look_up(strings & np.uint32((1 << 8 * self.shorter_bytes) - 1))

    @cached_property
    def shorter_bytes(self) -> int:
        """Bytes of the strings in the next shorter table."""
        return 1 if self.shorter.shorter is None else self.shorter.shorter_bytes + 1


@dataclass(frozen=True)
class LanguageModel:
    """Counts of four-byte strings by language, as gathered from the training texts."""

    languages: list[str]
    language: np.ndarray
    grams: np.ndarray
    counts: np.ndarray

    def code_table(self) -> CodeTable:
        """The table of the longest strings; it leads to the shorter ones."""
        table, n = None, len(self.languages)
        # Where all training texts are empty, a string that never occurred keeps the tables from being empty.
        grams, language, counts = (self.grams, self.language, self.counts) if len(self.grams) else np.zeros((3, 1), np.int64)
        for order in range(ORDER + 1):
            strings, at = np.unique((grams & ((1 << 8 * (order + 1)) - 1)).astype(np.uint32), return_inverse=True)
            seen = np.bincount(at * n + language, counts, len(strings) * n).reshape(-1, n)
            contexts, first, of = np.unique(strings >> np.uint32(8), return_index=True, return_inverse=True)
            total, kinds = np.add.reduceat(seen, first), np.add.reduceat((seen > 0).astype(float), first)
            # A context that a language has not seen costs it nothing to leave.
            escapes = np.log2(np.where(total > 0, (total + kinds) / np.maximum(kinds, 1), 1)).astype(np.float32)
            table = CodeTable(strings, np.zeros((0, n), np.float32), contexts, escapes, table)
            bits = np.where(seen > 0, np.log2(np.maximum(total + kinds, 1))[of] - np.log2(np.maximum(seen, 1)), table.escape(strings))
            table = replace(table, bits=bits.astype(np.float32))
        return table


def worker_table(identity: str, model: LanguageModel) -> CodeTable:
    """The code table of a model, built once in each worker process."""
    return keep(f"language {identity}", model.code_table)


def train(labelled: DataFrame, docs_per_language: int = 3000) -> LanguageModel:
    """Learns a model from (text, lang); rows without a text or a language are left out.

    At most about ``docs_per_language`` texts of each language are used, chosen by
    a hash of the text, so the model's size and cost stay the same for any input.
    An empty table gives a model without languages.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        nothing = np.zeros(0, np.int64)
        return LanguageModel([], nothing, nothing, nothing)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, docs_per_language / sizes[lang]))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(1).to_pylist())
            for texts in text_slices(batch.column(0)):
                keys = byte_strings(texts).astype(np.int64)
                of_byte = np.repeat(names[texts.first : texts.first + len(texts)], np.diff(texts.offsets))
                for name in np.unique(of_byte):
                    found, counts = np.unique(keys[of_byte == name], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([str(name)] * len(found)), pa.array(found), pa.array(counts)], ["lang", "gram", "n"])

    counted = chosen.mapInArrow(grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.orderBy("lang", "gram").toArrow()
    which = np.searchsorted(np.array(languages), np.array(table.column("lang").to_pylist(), dtype=str)) if len(table) else np.zeros(0, np.int64)
    return LanguageModel(languages, which, table.column("gram").to_numpy(), table.column("n").to_numpy())


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds lang_pred, score and bits_per_byte to every row of ``docs``; reads its column text only.

    The score is the share of the winning language when languages are weighted by
    2 to the minus (bits per byte times 8): near 1 when the text fits one language
    much better than the others, near 1 / languages when it fits all alike. A null
    text, one without a letter, or a model without languages gives language
    ``und`` with score 0 and no bits. Ties go to the first language by name.
    Columns of the same names in ``docs`` are replaced.
    """
    bound_batches(docs.sparkSession)
    identity = hashlib.sha1(repr(model.languages).encode() + model.grams.tobytes() + model.counts.tobytes()).hexdigest()

    @F.arrow_udf("language int, score double, bits double")
    def code(texts_in: pa.Array) -> pa.Array:
        table = worker_table(identity, model)
        best, share = np.zeros(len(texts_in), np.int32), np.zeros(len(texts_in))
        rate = np.full(len(texts_in), np.nan)
        for texts in text_slices(texts_in):
            filled = np.flatnonzero(np.diff(texts.offsets))
            if len(filled):
                total = np.add.reduceat(table.look_up(byte_strings(texts)), texts.offsets[filled], axis=0, dtype=np.float64)
                per_byte = total / np.diff(texts.offsets)[filled, None]
                rows = texts.first + filled
                best[rows], rate[rows] = per_byte.argmin(1), per_byte.min(1)
                share[rows] = 1 / np.exp2(8 * (per_byte.min(1, keepdims=True) - per_byte)).sum(1)
        return pa.StructArray.from_arrays([pa.array(best), pa.array(share), pa.array(rate)], ["language", "score", "bits"])

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if model.languages else F.lit(False)
    names = F.array(*[F.lit(x) for x in model.languages or [UNKNOWN]])
    code = code.asNondeterministic()  # a filter on the result must not code every text again
    coded = docs.withColumns({"lang_pred": code("text") if model.languages else F.lit(None).cast("struct<language:int,score:double,bits:double>"), "score": known})
    return coded.withColumns(
        {
            "lang_pred": F.when(F.col("score"), names[F.col("lang_pred.language")]).otherwise(UNKNOWN),
            "score": F.when(F.col("score"), F.col("lang_pred.score")).otherwise(0.0),
            "bits_per_byte": F.when(F.col("score"), F.col("lang_pred.bits")),
        }
    )
