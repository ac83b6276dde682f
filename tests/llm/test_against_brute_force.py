"""Corpus operators against plain Python versions of the same rules, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashlens.llm import centroid_clusters, chat_format, mixing, near_duplicates, neighbours, packing, personal_data, quality, refill_packing, token_alignment

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: double spaces, other white space, special-token strings, accents, a null, an empty one and copies.
TEXTS = [
    "The quick  brown fox, jumped over\n the lazy dog. ", " leading space", "tab\tand wide　 space", "<|endoftext|> </s> <s> plain", "Čeština a 漢字 teksty 🙂 ok",
    "▁marked text", None, "", " ", "a b c " * 40, "a b c " * 40, "word" * 60, "x   y", "don't can't 12,5 e.g. www.example.org",
]
CLASHING = "doc_id long, text string, row string, length string, `class` string, pair string"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y", "z", "p") for i, t in enumerate(TEXTS)], CLASHING)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def plain_alignment(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    one, other = Tokenizer.from_file(path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    one.encode_special_tokens = True
    bytes_a, bytes_b = token_alignment.byte_level_tokens(one), token_alignment.piece_tokens(other)
    found = {}
    for i, text in enumerate(texts):
        a, b = one.encode(" " + (text or ""), add_special_tokens=False).ids, other.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a[t] for t in a) != whole or b"".join(bytes_b[t] for t in b) != whole:
            continue
        spans = [[(int(e) - len(known[t]), int(e), t) for t, e in zip(ids, np.cumsum([len(known[t]) for t in ids]))] for ids, known in ((a, bytes_a), (b, bytes_b))]
        links = [(t, u) for s, e, t in spans[0] for v, w, u in spans[1] if s < w and v < e]
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(t) for _, e, t in side if low < e <= high) for side in spans) for low, high in zip([0, *cuts], cuts)]
        found[i] = (len(a), len(b), links, groups)
    counts = Counter(pair for *_, links, _ in found.values() for pair in set(links))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest()
    return {
        i: (n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), digest(groups))
        for i, (n_a, n_b, links, groups) in found.items()
    }


@pytest.mark.parametrize("frequent_pairs", [1 << 20, 20, 0])
def test_token_links_match_whole_texts(docs, nothing, frequent_pairs):
    files = path("byte_bpe_50k.json"), path("piece_bpe_32k.model")
    rows = token_alignment.align_documents(docs, *files, frequent_pairs).collect()
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    expected = plain_alignment(TEXTS)
    assert {r.doc_id: tuple(r[n] for n in names) for r in rows} == {i: expected.get(i, (0,) * 6 + ("",)) for i in range(len(TEXTS))}
    assert len(expected) > 8
    assert token_alignment.align_documents(nothing, *files).count() == 0


def test_incidence_products():
    random = np.random.default_rng(2)
    dense = [random.integers(0, 2, (7, 9)), random.integers(0, 2, (9, 6))]
    one, other = (token_alignment.Incidence(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1], m.shape[1]) for m in dense)
    rows, columns, values = one.times(other)
    product = np.zeros((7, 6), int)
    product[rows, columns] = values
    assert (product == dense[0] @ dense[1]).all() and (one.times_sums(other) == product.sum(1)).all()
    back = other.transposed()
    assert (np.diff(back.starts) == dense[1].sum(0)).all() and (back.columns == np.nonzero(dense[1].T)[1]).all()


def test_clusters_match_plain_rounds(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(60, 5)).round(1).tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(3, vectors[3], "x"), (90, None, "x"), (91, [1.0], "x"), (92, [None] * 5, "x"), (93, [float("nan")] * 5, "x"), (94, [float("inf")] * 5, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string")
    kept = [(i, np.floor(10 * np.array(v)).astype(int)) for i, v, _ in rows[:61]]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1].tolist()))
    points, centroids = np.array([v for _, v in kept]), np.array([v for _, v in order[:4]])
    for step in range(4):
        distance = ((points[:, None] - centroids) ** 2).sum(2)
        nearest = distance.argmin(1)
        for c in range(4) if step < 3 else ():
            if (nearest == c).any():
                centroids[c] = points[nearest == c].sum(0) // (nearest == c).sum()
    least = distance.min(1)
    expected = sorted((i, int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), centroids[c].tolist()) for (i, _), c, d in zip(kept, nearest, least))
    found = centroid_clusters.cluster_vectors(frame, width=5, clusters=4, rounds=3, scale=10)
    assert sorted(map(tuple, found.collect())) == expected
    assert centroid_clusters.cluster_vectors(frame.where("false"), width=5).count() == 0
    few = centroid_clusters.cluster_vectors(frame.where("vec_id < 2"), width=5, clusters=4, rounds=3, scale=10).collect()
    assert len(few) == 2 and {r.distance for r in few} == {0}


def test_the_threshold_walk_finds_the_nearest_of_equal_centroids():
    random = np.random.default_rng(1)
    for k in (1, 2, 9):
        vectors, centroids = random.integers(-3, 4, (500, 4)), random.integers(-3, 4, (k, 4))
        centroids[-1] = centroids[0]
        number, distance = centroid_clusters.nearest_centroids(vectors, centroids)
        every = ((vectors[:, None] - centroids) ** 2).sum(2)
        assert (number == every.argmin(1)).all() and (distance == every.min(1)).all()


def token_ids(text):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(path("word_bpe_49k.json")).encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("pack", [packing.pack_documents, refill_packing.pack_whole_documents])
def test_packed_pieces_are_the_documents_ids(docs, nothing, pack):
    rows = pack(docs, path("word_bpe_49k.json"), length=32).collect()
    pieces, places = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, {})[r.start] = (r.length, r.ids_crc32)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = np.array(token_ids(text), "<u4")
        own = sorted(pieces[i].items())
        assert [start for start, _ in own] == np.cumsum([0] + [n for _, (n, _) in own])[:-1].tolist() and sum(n for _, (n, _) in own) == len(ids)
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == crc for s, (n, crc) in own)
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1].tolist()] and ends[-1] <= 32
    assert pack(nothing, path("word_bpe_49k.json")).count() == 0


def test_refilling_empties_sequences():
    sizes = np.array([6, 6, 5, 5, 4, 4])
    # Each holds one large item, so nothing fits without exchanges.
    bins = refill_packing.refill([[0, 4], [1], [2, 5], [3]], sizes, 10)
    assert sorted(i for own in bins for i in own) == list(range(6)) and all(sizes[own].sum() <= 10 for own in bins) and len(bins) == 3
    random = np.random.default_rng(6)
    sizes = random.integers(300, 900, 400)
    first = refill_packing.best_fit(sizes, 2000)
    better = refill_packing.refill(first, sizes, 2000)
    assert len(better) <= len(first) and sorted(i for own in better for i in own) == list(range(400)) and all(sizes[own].sum() <= 2000 for own in better)


def test_next_rows_cross_range_borders(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "RANGE_ROWS", 7)
    pair = lambda own, after: pa.table([own.column("n"), after.column("n"), own.column("twice")], names=["n", "after", "twice"])
    double = lambda rows: rows.append_column("twice", pa.array([2 * n for n in rows.column("n").to_pylist()], pa.int64()))
    for size in (0, 1, 60):
        rows = spark.createDataFrame([(n * 3,) for n in range(size)], "n long").repartition(4)
        found = neighbours.beside_next(rows, ["n"], double, pair, "n long, after long, twice long").collect()
        assert sorted(map(tuple, found)) == [(3 * n, 3 * ((n + 1) % size), 6 * n) for n in range(size)]


def test_no_link_between_copies_is_lost_in_a_large_group(spark):
    # Made-up copies of one text with more and more words changed, and copies of the changed ones.
    random = np.random.default_rng(8)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(300):
        words = list(base)
        for place in random.choice(150, i % 12, replace=False):
            words[place] = f"x{i // 3}y{place}"
        texts.append(" ".join(words))
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    classes = {r.doc_id: r.class_id for r in rows}
    links = [(i, j) for i in range(300) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert len(links) > 1000 and sum(classes[i] == classes[j] for i, j in links) >= 0.99 * len(links)


def test_pairs_far_from_the_centre_of_a_large_group_are_linked(spark, monkeypatch):
    # Made-up versions of one text: many with a single change, and pairs that have the same eight of those changes.
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 2)
    monkeypatch.setattr(near_duplicates, "HUBS", 1)
    random = np.random.default_rng(5)
    changes = [[i] for i in range(40)] + [c for _ in range(100) for c in [random.choice(40, 8, replace=False)] * 2]
    texts = []
    for i, changed in enumerate(changes):
        words = [f"w{k}" for k in range(300)] + [f"end{i}"]
        for place in changed:
            words[7 * place + 6] = f"x{place}"
        texts.append(" ".join(words))
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    links = [(i, j) for i in range(len(sets)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert len(set(classes.values())) > 50 and all(classes[i] == classes[j] for i, j in links)
    kept = [r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(kept) == sorted(set(classes.values()))


def test_mix_targets(spark):
    sizes = {"a": 500, "b": 40, "c": 900, "é": 300, None: 120}
    rows = [(i, "w " * 10, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n // 10))]
    keyed = mixing.with_keys(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = {r.source: r.target for r in mixing.taken_words(keyed, mixing.mix_plan(keyed)).select("source", "target").distinct().collect()}
    weights = {s: i % 3 + 1 for i, s in enumerate(sizes)}
    full, left, open_sources = {}, float(sum(sizes.values())), dict(weights)
    while over := [s for s in open_sources if left * open_sources[s] / sum(open_sources.values()) > 3 * sizes[s]]:
        for s in over:
            full[s] = 3.0 * sizes[s]
            del open_sources[s]
        left = sum(sizes.values()) - sum(full.values())
    expected = full | {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
    assert found == pytest.approx(expected)


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data_matches_plain_patterns(spark):
    # Made-up addresses and numbers.
    parts = ["é a.b@c.de", "10.0.0.1", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+12", "x@y", "漢字", "1.2.3.4.5", "a@b.c@d.e"]
    random = np.random.default_rng(9)
    texts = [" ".join(random.choice(parts, n)) for n in (1, 5, 30, 700)] + ["", None]
    found = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", personal_data.personal_data(F.col("text")).alias("spans")).collect()
    for row in found:
        text = texts[row.doc_id] or ""
        expected = [(m.start(), rank, m.end()) for rank, (pattern, ok) in enumerate(PATTERNS.values()) for m in re.finditer(pattern, text) if ok(m[0])]
        assert [(s.start, s.rank, s.end) for s in row.spans if s.rank < 4] == sorted(expected)


def test_long_lists_of_addresses_take_linear_time(spark):
    # Made-up server log; with copied lists this took minutes.
    text = " ".join(f"host 10.{i % 250}.{i // 250 % 250}.7" for i in range(50_000))
    masked = personal_data.mask_personal_data(spark.createDataFrame([(text,)], "text string")).first().text
    assert masked == " ".join(["host [IP]"] * 50_000)


def test_quality_counts_match_plain_loops(docs, nothing):
    extra = [(90, "one two three four five six seven eight " * 3 + "\nsame line\nsame line\n\n# * $ |"), (91, "a b " * 30)]
    texts = dict(enumerate(TEXTS)) | dict(extra)
    rows = docs.sparkSession.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("lang", F.lit("en"))
    for r in quality.quality_verdicts(rows).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r.doc_id
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_common_words_match_plain_counts(docs, nothing):
    rows = [(t, lang) for t in TEXTS for lang in ("en", None)] + [("Zwei, zwei (zwei) drei! | | | |", "de")]
    expected = {}
    for text, lang in rows:
        expected.setdefault(lang, Counter()).update(WORD.findall(text or ""))
    order = lambda own: sorted(own, key=lambda w: (not any(map(str.isalpha, w)), -own[w], w.encode()))
    found = quality.common_words(docs.sparkSession.createDataFrame(rows, "text string, lang string"), 5).collect()
    assert {r["of"]: r["listed"] for r in found} == {lang: order(own)[:5] for lang, own in expected.items()}
    assert quality.common_words(nothing.withColumn("lang", F.lit("en"))).count() == 0


def test_no_conversations_give_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat_format.format_conversations(empty).count() == 0
