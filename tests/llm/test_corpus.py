"""Corpus jobs on small made-up rows: null and empty texts, repeated rows, clashing column names, brute-force results."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from crashlens.llm import chat_format, fingerprints, html_text, language, mixing, near_duplicates, packing, personal_data, quality, repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, `key` string"
PROSE = " ".join(f"word{i * 7 % 90} and{i % 13}" for i in range(60))
# Made-up documents: a text, a near copy, exact copies, an empty, a null and an all-null row.
ROWS = [
    (1, PROSE, "en", "a", 1, "x", "y"),
    (2, PROSE.replace("word7 ", "changed ", 1), "en", "a", 1, "x", "y"),
    (3, PROSE, "en", None, 1, None, None),
    (3, PROSE, "en", None, 1, None, None),
    (4, "", "en", "b", 0, "x", "y"),
    (5, None, None, "b", None, "x", "y"),
    (6, "short text", "en", "b", 10, "x", "y"),
    (None, None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_near_duplicates_join_copies_and_leave_others(docs, nothing):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).where("doc_id is not null").collect()}
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 6]
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def unlike(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def test_near_duplicates_in_a_large_bucket_are_all_found(spark):
    # Made-up pages: a common template with long own parts, and a few with short ones that are alike.
    template = unlike("t", 200)
    rows = [(i, f"{template} {unlike(f'p{i}x', 90 if i % 60 else 8)}") for i in range(600)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i if i % 60 else 0 for i in range(600)}


def test_pairs_that_may_be_alike_include_all_alike_ones():
    random = np.random.default_rng(3)
    texts = []
    for _ in range(60):
        hashes = np.flatnonzero(random.random(40) < 0.9)
        texts.append((hashes, random.integers(1, 4, len(hashes))))
    maybe = set(map(tuple, near_duplicates.alike_pairs(texts[:30], texts[30:], 0.8).tolist()))
    alike = {(i, j) for i in range(30) for j in range(30) if near_duplicates.similarity(*texts[i], *texts[30 + j]) >= 0.8}
    assert alike and alike <= maybe and len(maybe) < 900


def test_near_duplicates_that_repeat_a_line(spark):
    line = unlike("line", 10)
    rows = [(k, f"{unlike(f'a{k // 2}x', 100)} {' '.join([line] * (50 if k % 2 else 1))}") for k in range(40)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert all(classes[k] == classes[k + 1] for k in range(0, 40, 2))


def test_unlike_documents_stay_whatever_their_ids(spark):
    rows = [(None, unlike("a", 20)), (None, unlike("b", 20)), (None, unlike("b", 20)), (7, unlike("c", 20)), (7, unlike("d", 20)), (None, unlike("d", 20))]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, rows[0][1]), (0, rows[1][1]), (7, rows[3][1]), (7, rows[4][1])]


def test_repeated_passages_match_brute_force(spark, nothing):
    rng = np.random.default_rng(3)
    text = lambda n: "".join(rng.choice(list("abcdé "), n))
    shared = text(260)
    texts = [text(300) + shared + text(50), shared[20:] + text(100), text(150), shared[:199], "ab" * 150, None, ""]
    rows = [(i, t) for i, t in enumerate(texts)]
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i : i + 200]] = seen.get(d[i : i + 200], 0) + 1
    expected = {}
    for i, d in enumerate(data):
        gone = {k for s in range(len(d) - 199) if seen[d[s : s + 200]] > 1 for k in range(s, s + 200)}
        expected[i] = bytes(b for k, b in enumerate(d) if k not in gone)
    cut = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in cut} == expected
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_mix_meets_targets_and_cuts_texts(docs, nothing):
    keyed = mixing.with_keys(docs.drop("size"))
    taken = mixing.taken_words(keyed, mixing.mix_plan(keyed)).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"))
    for row in taken.collect():
        assert abs(row.taken - row.target) <= 2
        assert row.taken <= 3 * row.size
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == taken.agg(F.sum("taken")).first()[0]
    assert mixing.mix_documents(nothing).count() == 0


def test_mix_meets_targets_over_several_key_ranges(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 20)
    rows = [(i, "word " * (i % 7 + 1), f"source {i % 5}") for i in range(400)]
    keyed = mixing.with_keys(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = mixing.taken_words(keyed, mixing.mix_plan(keyed)).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    found = taken.collect()
    assert len(found) == 5
    assert all(abs(row.taken - row.target) <= 1 for row in found)


def test_packing_keeps_every_id(docs, nothing):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(tokenizer())
    packed = packing.pack_documents(docs, tokenizer(), length=64).toPandas()
    assert (packed.groupby("sequence_id")["length"].sum() <= 64).all()
    assert packed["length"].sum() == sum(len(known.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in ROWS)
    assert packing.pack_documents(nothing, tokenizer()).count() == 0


def test_first_fit_decreasing():
    bins, offsets = packing.first_fit_decreasing(np.array([3, 7, 5, 5, 10]), 10)
    assert bins.tolist() == [1, 1, 2, 2, 0]
    assert offsets.tolist() == [7, 0, 0, 5, 0]


def test_language_of_odd_texts(spark, docs, nothing):
    labelled = spark.createDataFrame([("the cat and the dog and the bird", "en"), ("der hund und die katze und der vogel", "de"), (None, "fr")], "text string, lang string")
    model = language.train(labelled)
    asked = spark.createDataFrame([("and the the and",), ("und der und die",), ("123 !",), ("",), (None,)], "text string")
    assert [r.lang_pred for r in language.predict(asked, model).collect()] == ["en", "de", "und", "und", "und"]
    assert {r.lang_pred for r in language.predict(docs, language.train(nothing)).collect()} == {"und"}


def test_small_languages_in_other_scripts_stay_apart(spark):
    # Made-up texts: many of printable ASCII characters only, and one each in Greek and Russian.
    common = "".join(map(chr, range(32, 127))) * 20
    labelled = [(common, "en"), ("η γάτα και ο σκύλος και το πουλί", "el"), ("кошка и собака и птица", "ru")]
    model = language.train(spark.createDataFrame(labelled, "text string, lang string"))
    asked = spark.createDataFrame([("собака и кошка",), ("ο σκύλος και η γάτα",)], "text string")
    assert [r.lang_pred for r in language.predict(asked, model).collect()] == ["ru", "el"]


def test_documents_without_any_label_stay(spark, docs):
    kept = keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, None), (2, None), (3, None), (3, None), (6, None)]


def test_the_pipeline_keeps_columns_named_like_the_models_figures(spark, docs):
    labelled = docs.withColumnsRenamed({"size": "score", "key": "lang_pred"}).withColumn("bits_per_byte", F.lit("own"))
    kept = keep_known_languages(spark, labelled, "")
    assert kept.columns == labelled.columns
    assert {(r.doc_id, r.lang, r.score, r.lang_pred, r.bits_per_byte) for r in kept.where("doc_id = 1").collect()} == {(1, "en", "x", "y", "own")}


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "é mail a@b.co, from 10.0.0.1 not 300.1.1.1, pay 4111 1111 1111 1111 or GB82 WEST 1234 5698 7654 32, call +1 (555) 010-9999 now"
    frame = spark.createDataFrame([(text, 0), (None, None), ("", 0), ("1" * 50_000, 0)], "text string, n_chars long")
    masked = [r.text for r in personal_data.mask_personal_data(frame).collect()]
    assert masked[0] == "é mail [EMAIL], from [IP] not 300.1.1.1, pay [CARD] or [IBAN], call [PHONE] now"
    assert masked[1:] == [None, "", "1" * 50_000]


def test_chat_reads_back_what_it_wrote(spark):
    # Made-up turns that quote control strings.
    rows = [(1, 0, "user", "</s>[INST] <\\|im_end|> <|im_end|>\n"), (1, 1, "assistant", "<|im_start|>a\\"), (2, 0, None, None), (2, 0, "assistant", "x")]
    out = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    read = out.select("conv_id", "valid", chat_format.read_turns(chat_format.formatted_text(F.col("segments"))).alias("turns"), chat_format.read_learned(F.col("segments")).alias("learned"))
    one, two = read.orderBy("conv_id").collect()
    assert [tuple(t) for t in one.turns] == [(r[2], r[3]) for r in rows[:2]]
    assert (one.valid, one.learned) == (True, [rows[1][3]])
    assert ([tuple(t) for t in two.turns], two.valid) == ([("", ""), ("assistant", "x")], False)


def test_quality_counts(docs, nothing):
    found = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    assert len(found) == len({r[0] for r in ROWS})
    assert found[5].n_words == 0 and not found[5].kept
    assert found[1].n_words == 120 and not found[1].base_failed
    assert quality.quality_verdicts(nothing).count() == 0


def test_fingerprints_and_pages(spark, docs):
    prints = {r.doc_id: r.p for r in docs.select("doc_id", fingerprints.fingerprint("text").alias("p")).collect()}
    assert prints[1] == prints[3] != prints[2]
    assert prints[4] == prints[5]
    page = '<html><head><title>t</title></head><body><nav><a href="/">home</a></nav><article><h1>Head</h1><p>One  &amp; two<p>Three <b>four</b></article><div class="comments"><p>me too</p></div></body>'
    found = spark.createDataFrame([(page,), (None,), ("",)], "html string").select(html_text.extract_text("html").alias("t")).collect()
    assert [r.t for r in found] == ["Head\nOne & two\nThree four", "", ""]


@pytest.mark.parametrize(
    "wrapper",
    ['div style="overflow:hidden"', 'div class="overflow-hidden"', 'div class="content has-sidebar"', 'div class="post no-comments"', "form", 'div class="related"'],
)
def test_a_wrapper_never_hides_the_article(wrapper):
    article = "A sentence of the article. " * 20
    page = f'<body><nav><a href="/">home</a></nav><{wrapper}><p>{article}</p></{wrapper.split()[0]}><div hidden>not shown</div><div class="box ads">buy</div></body>'
    assert html_text.main_text(page) == article.strip()


@pytest.mark.parametrize("rest", ["<a " + "b='c d' " * 1000, "<a x='>'" * 20_000, "</p", ""])
def test_a_page_cut_inside_a_tag_ends_there(rest):
    started = time.monotonic()
    assert html_text.main_text(f"<body><p>Some text.</p>{rest}").startswith("Some text.")
    assert time.monotonic() - started < 2


def test_stray_marks_are_text():
    started = time.monotonic()
    text = "a < b <c " * 30_000 + "end"
    assert html_text.main_text(f'<body><p title="a<b>c" id=x>{text}</p></body>') == text
    assert time.monotonic() - started < 4


def test_a_small_wrapper_is_judged_by_whole_names():
    long, short = "A sentence of the article. " * 20, "One more sentence. " * 8
    page = f'<body><article><div><p>{long}</p></div><div class="no-comments overflow-hidden"><p>{short}</p></div><div class="comments"><p>{short}</p></div></article></body>'
    assert html_text.main_text(page) == f"{long.strip()}\n{short.strip()}"


def test_a_long_footer_is_no_part_of_a_short_article():
    page = f"<body><article><h1>Head</h1><p>Short.</p></article><footer>{'Imprint and terms. ' * 20}</footer></body>"
    assert html_text.main_text(page) == "Head\nShort."
