"""Text operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import (
    contamination, language, near_duplicates, neighbours, packing, quality, repeated_lines, repeated_passages, suffix_array, token_files,
    tokens, url_rules)
from orderlens.llm.components import connected_components

DOCS = "doc_id long, text string, score string, kept string"  # two columns with clashing names


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)


def _words(seed: int, n: int) -> str:
    """Made-up words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], tokens.BYTE_BPE)


def test_token_files_round_trip(spark, vocabulary):
    from tokenizers import Tokenizer

    texts = [None, "", "one two, two.\n\n three", "\x1c\x1d odd  spaces ", _words(1, 3000), "é中😀 123 <|x|>", "one two, two.\n\n three"]
    docs = _docs(spark, texts)
    plain = Tokenizer.from_file(vocabulary)
    expected = [plain.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/files"
    token_files.write_token_files(tokens.with_token_ids(docs, vocabulary), path)
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    assert [r.start for r in rows] == np.cumsum([0, *map(len, expected[:-1])]).tolist()

    token_files.write_token_files(tokens.with_token_ids(docs.limit(0), vocabulary), path + "-empty")
    assert token_files.read_token_files(spark, path + "-empty").count() == 0


@pytest.mark.parametrize("kind", ["long", "string"])
def test_token_files_keep_the_order_of_missing_and_repeated_ids(spark, kind):
    ids = [5, None, 3, 3, 20, 7, None, 1] + list(range(100, 140))
    rows = [(i, np.full(n % 4 + 1, n, "<u4").tobytes()) for n, i in enumerate(ids)]
    tokens_ = spark.createDataFrame(rows, "doc_id long, ids binary").withColumn("doc_id", F.col("doc_id").cast(kind))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(tokens_, path)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert sorted(bytes(r.ids) for r in found) == sorted(ids for _, ids in rows)
    read = [r.doc_id for r in found]
    cast = (lambda i: i) if kind == "long" else str
    assert read == [None, None] + sorted(cast(i) for i in ids if i is not None)
    assert [r.start for r in found] == [sum(len(x.ids) // 4 for x in found[:n]) for n in range(len(found))]


def test_piece_ids_equal_those_of_whole_texts(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_PIECES", 50)
    with open(vocabulary, encoding="utf-8") as file:
        encoder = tokens.PieceEncoder(file.read())
    parts, draw = ["a", "b1", "_", "'s", "’", ".", "23", " ", "  ", "\n", "é", "中", "½", "́", "😀", "\xa0", "don't", "`"], random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 9)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_code_lengths_are_limited_and_complete():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    for longest in (4, 5, 9):
        lengths = token_files.code_lengths(counts, longest)
        assert lengths.max() <= longest and (0.5**lengths).sum() == 1
    assert token_files.code_lengths(np.array([1, 4, 1, 2])).tolist() == [3, 1, 3, 2]
    assert code_cost(counts, 4) >= code_cost(counts, 5) >= code_cost(counts, 9)


def code_cost(counts: np.ndarray, longest: int) -> int:
    return int((counts * token_files.code_lengths(counts, longest)).sum())


def test_packing_is_gapless_and_search_empties_bins(spark):
    lengths = random.Random(3).choices(range(1, 1025), k=500)
    pieces = spark.createDataFrame([(i, 0, n, "x") for i, n in enumerate(lengths)], "doc_id long, piece int, length long, offset_ string")
    rows = packing.pack_pieces(pieces).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    fill: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 1024 and len(fill) <= sum(lengths) / 1024 + 8
    bins = [[0], [1, 2], [3]]  # 4, 5 + 2 and 8 of 10: exchanging 4 for 2 lets the 2 move on
    packing._search(bins, [4, 5, 2, 8], 10)
    assert bins == [[], [1, 0], [3, 2]]
    assert packing.pack_pieces(pieces.limit(0)).count() == 0


def test_packed_sequences_hold_the_tokens(spark, vocabulary):
    from tokenizers import Tokenizer

    texts = [_words(41, 900), "two words", "", _words(42, 30)]
    docs = _docs(spark, texts).union(spark.createDataFrame([(None, "no id", "x", None), (1, "same id", "x", None)], DOCS))
    rows = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("doc_id", "piece").collect()
    ids = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    assert [len(i) for _, i in ids] == [r.length for r in rows]
    plain = Tokenizer.from_file(vocabulary)
    whole, *short = ([*plain.encode(t, add_special_tokens=False).ids, 2] for t in [*texts, "no id", "same id"])
    assert sum((i for d, i in ids if d == 0), []) == whole and len(whole) > 1024
    assert sorted(i for d, i in ids if d != 0) == sorted(short)


def test_packing_search_goes_on_to_all_sequences(monkeypatch):
    monkeypatch.setattr(packing, "SEARCH_BINS", 1)
    bins = [[0], [1], [2, 3]]  # 4, 7 and 2 + 6 of 10: only the last takes the 4, for its 2
    packing._search(bins, [4, 7, 2, 6], 10)
    assert [sorted(b) for b in bins] == [[], [1, 2], [0, 3]]


@pytest.mark.parametrize("few_others", [0, 8])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, few_others):
    monkeypatch.setattr(near_duplicates, "FEW_OTHERS", few_others)
    base, draw = _words(2, 120), random.Random(7)
    edited = [" ".join(w + "y" * (draw.random() < n / 400) for w in base.split()) for n in range(40)]  # from alike to too different
    texts = [*edited, base, base, *(base.replace(w, w + "x", 1) for w in base.split()[10:60:10]), _words(5, 80), "Two Words", "two words", "", None, " \n", base + " " + _words(6, 60)]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(_docs(spark, texts), width=3, percent=85).collect()}
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    assert [found[i].component_id for i in range(len(texts))] == root
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_components_follow_a_chain(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in connected_components(chain).collect()} == {(n, 0) for n in range(1, 41)}


def test_repeated_lines_go_from_later_places(spark):
    run = "\n".join(_words(s, 20) for s in (11, 12, 13))
    texts = ["start\n" + run + "\nend", "other\n" + run + "\nmore words", _words(11, 20), None, "", "\n".join(["same line of six short words"] * 30)]
    rows = {r.doc_id: r for r in repeated_lines.remove_repeated_lines(_docs(spark, texts)).collect()}
    assert rows[1].text == "other\nmore words"
    assert [rows[i].text for i in (0, 2, 3, 4)] == [texts[i] for i in (0, 2, 3, 4)]
    assert 9 <= len(rows[5].text.split("\n")) < 30
    assert rows[0].asDict().keys() == {"doc_id", "text", "score", "kept"}


def test_repeated_passages_inside_lines_are_cut_to_the_word(spark):
    """Made-up texts: copies start, end and break anywhere in lines, or are a word too short."""
    base, draw = _words(31, 300).split(), random.Random(9)
    texts = [" ".join(base), "Before it " + " ".join(base[20:45]) + "\n" + " ".join(base[45:74]) + " after it.\n", " ".join(base[100:149]), " ".join(base[7:90]) + "\nrest "]
    for n in range(12):
        low = draw.randrange(240)
        texts.append(f"x{n} " + "  ".join(base[low : low + draw.randint(45, 120)]) + f" y{n}\n " + " ".join(draw.choices(base[:3], k=90)) + " " + " ".join(base[:2] * 60))
    seen: dict[tuple, tuple] = {}
    expected = []
    for doc, text in enumerate(texts):
        words, gone = text.split(), set()
        for i in range(len(words) - 49):
            first = seen.setdefault(tuple(words[i : i + 50]), (doc, i))
            if first[0] != doc or i >= first[1] + 50:
                gone.update(range(i, i + 50))
        expected.append([w for i, w in enumerate(words) if i not in gone])
    rows = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(_docs(spark, texts)).collect()}
    assert [rows[i].split() for i in range(len(texts))] == expected
    assert [rows[i] for i in range(4)] == [texts[0], "Before it after it.\n", texts[2], "rest "]


def test_suffix_arrays_equal_sorting():
    draw = random.Random(1)
    for _ in range(2000):
        text = bytes(draw.choices(b"abc", k=draw.randint(0, 12)))
        assert suffix_array.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("suffix_array_bytes", [1 << 15, 0])
def test_repeated_passages_match_brute_force(spark, monkeypatch, suffix_array_bytes):
    monkeypatch.setattr(repeated_passages, "SUFFIX_ARRAY_BYTES", suffix_array_bytes)
    shared = _words(21, 60)
    texts = [_words(22, 30) + shared, shared[40:300] + _words(23, 30), "é" * 150, "ab" * 300, None, "", shared[:199], _words(24, 40) + shared[7:280] + "!"]
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for t in data:
        for i in range(len(t) - 199):
            seen[t[i : i + 200]] = seen.get(t[i : i + 200], 0) + 1
    rows = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(_docs(spark, texts)).collect()}
    for doc, t in enumerate(data):
        gone = {j for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(rows[doc].kept) == bytes(b for i, b in enumerate(t) if i not in gone)
        assert (rows[doc].n_removed, rows[doc].n_spans) == (len(gone), sum(i - 1 not in gone for i in gone))


def test_edges_of_widespread_passages_take_few_rows(spark, monkeypatch):
    """Made-up texts: many copies of a passage, each with one word changed, between words of their own."""
    monkeypatch.setattr(repeated_passages, "SUFFIX_ARRAY_BYTES", 0)
    passage, n = _words(41, 150).split(), 60
    texts = [" ".join([_words(100 + i, 20), *passage[:i + 40], f"changed{i}", *passage[i + 41:], _words(200 + i, 20)]) for i in range(n)]
    spans = repeated_passages.repeated_spans(_docs(spark, texts)).collect()
    covered = {(s.doc_id, at) for s in spans for at in range(s.start, s.end)}
    assert len(covered) > n * 700
    assert len(spans) < n * 60


def test_url_rules_follow_the_longest_fit(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("Example.net", "/en/", "allow"), ("example.net", "/en/ads/", "block"), ("net", "/", "allow")], "host string, path string, verdict string")
    urls = {"http://a.net/x": "net/", "https://www.EXAMPLE.net/en/1?q": "Example.net/en/".lower(), "http://example.net/en/ads/9": "example.net/en/ads/", "http://example.net/fr": "net/",
            "http://net?x": None, "http://internet/": None, "no url": None, None: None, "http://example.net/en0": "net/", "": None}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: r for r in url_rules.judge_urls(pages.union(pages), rules).collect()}
    assert [found[i].rule for i in range(len(urls))] == list(urls.values())
    assert found[0].verdict == "block" and found[1].verdict == "allow" and found[4].verdict == "allow"
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_languages_are_told_apart(spark):
    made_up = {"aa": "kato miru sena", "bb": "strolf gwimp drax"}
    rows = [(n * 10 + i, " ".join(random.Random(i).choices(words.split(), k=12)), lang) for n, (lang, words) in enumerate(made_up.items()) for i in range(8)]
    docs = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 !", None), (92, "", "bb")], "doc_id long, text string, lang string")
    model = language.train_prototypes(docs)
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == lang and 0.3 < found[i].score <= 1 for i, _, lang in rows)
    assert [(found[i].lang_pred, found[i].score) for i in (90, 91, 92)] == [("und", 0)] * 3
    assert {r.lang_pred for r in language.identify_languages(docs, {}).collect()} == {"und"}


def test_quality_ranks_held_out_documents(spark):
    texts = [_words(i, 60) + "." if i % 3 else _words(i, 60).replace(" ", "## ") for i in range(60)] + [None, ""]
    docs = _docs(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality")).where("doc_id < 40")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.train_quality(docs, labels)).collect()}
    assert all((scores[i] >= quality.KEEP_FROM) == (i % 3 != 0) for i in range(40, 60))
    assert scores[60] == scores[61] and 0 <= scores[60] <= 1
    one_label = quality.train_quality(docs, labels.where("quality = 1"))
    assert quality.score_quality(docs, one_label).where(f"score < {quality.KEEP_FROM} - 1e-9").count() == 0


def test_quality_is_fitted_to_all_pairs(spark):
    draw = np.random.default_rng(5)
    good = np.arange(300) % 3 > 0
    table = draw.normal(size=(300, 2)) + good[:, None] * [1.0, 0.5]
    rows = spark.createDataFrame([(int(g), x.tolist()) for g, x in zip(good, table)], "label int, features array<double>")
    model = quality.fit_preferences(rows.repartition(3), 2)
    x = (table - table.mean(0)) / table.std(0)
    gaps = (x[good][:, None] - x[~good]).reshape(-1, 2)
    slope = gaps.T @ (1 / (1 + np.exp(gaps @ model.weights))) / len(gaps) - 1e-3 * model.weights
    assert np.abs(slope).max() < 1e-3  # the loss over every pair is least
    assert (model.score(table) < quality.KEEP_FROM).sum() == (~good).sum()


@pytest.mark.parametrize("broadcast_windows", [1000, 0])
def test_benchmark_passages_are_cut_out(spark, broadcast_windows):
    item = "What is the Answer to the question of life and everything?"
    texts = ["Intro. " + item.upper() + " Outro.", "the answer to the question of life", None, "", "say: tiny item!", "Tiny  ITEM tiny item"]
    benchmark = spark.createDataFrame([(7, item), (8, "tiny item"), (9, None), (None, "what is")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_contamination(_docs(spark, texts), benchmark, broadcast_windows=broadcast_windows).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i]["items"]) for i in range(6)] == [
        (13, 11, ["7"]), (7, 0, []), (0, 0, []), (0, 0, []), (3, 2, ["8"]), (4, 4, ["8"])]
    assert [found[i].clean_text for i in range(6)] == ["Intro. ? Outro.", texts[1], None, "", "say: !", ""]


def test_quality_is_fitted_to_all_pairs(spark):
    draw = np.random.default_rng(5)
    good = np.arange(300) % 3 > 0
    table = draw.normal(size=(300, 2)) + good[:, None] * [1.0, 0.5]
    rows = spark.createDataFrame([(int(g), x.tolist()) for g, x in zip(good, table)], "label int, features array<double>")
    model = quality.fit_preferences(rows.repartition(3), 2)
    x = (table - table.mean(0)) / table.std(0)
    gaps = (x[good][:, None] - x[~good]).reshape(-1, 2)
    slope = gaps.T @ (1 / (1 + np.exp(gaps @ model.weights))) / len(gaps) - 1e-3 * model.weights
    assert np.abs(slope).max() < 1e-3  # the loss over every pair is least
    assert (model.score(table) < quality.KEEP_FROM).sum() == (~good).sum()


@pytest.mark.parametrize("broadcast_windows", [1000, 0])
def test_benchmark_passages_are_judged_by_row(spark, broadcast_windows):
    docs = spark.createDataFrame([(1, "a tiny item"), (1, "b"), (None, "tiny item c"), (2, "tiny words")], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(8, "tiny item")], "item_id long, text string")
    found = contamination.find_contamination(docs, benchmark, broadcast_windows=broadcast_windows).collect()
    assert sorted((r.clean_text, r.n_hit) for r in found) == [(" c", 2), ("a ", 2), ("b", 0), ("tiny words", 0)]


def test_neighbours_reach_the_recall(spark):
    rows = np.random.default_rng(4).normal(size=(600, 16))
    data = [(i, v.tolist()) for i, v in enumerate(rows)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10, block_rows=200, query_rows=20).collect()
    hits = 0
    for query in range(0, 600, 20):
        scores = rows @ rows[query]
        scores[query] = -np.inf
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]])
        hits += len({r.vec_id for r in own} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 300 and all(r.vec_id < 900 for r in found)
