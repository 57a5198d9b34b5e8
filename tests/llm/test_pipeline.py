"""The document pipeline and the text jobs over small written tables. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from orderlens.llm import jobs, tokens

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, of_doc string, flags string, Changed string, gone string, label int, score double"
ITEM = "seven rivers below these hills reach their ocean after twenty winding miles"


def _words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


def _write(spark, texts: list, labels: list, items: list) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, text, "en", "web", len(text or ""), *[None] * 6) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark) -> str:
    """Forty good and twenty poor documents, a near copy, a shared passage and a benchmark item."""
    shared = _words(99, 60)
    texts = [_words(i, 120) + "." if i < 40 else _words(i, 120).replace(" ", "## ") for i in range(60)]
    near = texts[3].split()
    near[40] = near[80] = "other"  # no passage of 50 words stays the same
    texts += [" ".join(near), f"{_words(70, 90)} {shared} end.", f"{_words(71, 90)} {shared} stop.", f"{_words(72, 90)} {ITEM} {_words(73, 20)}.", None, ""]
    return _write(spark, texts, [(i, int(i < 40), 0) for i in range(60)], [("q1", ITEM)])


def test_each_stage_takes_effect_and_keeps_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r.text for r in docs.collect()}
    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
        rows = docs.collect()
        assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)
        results.append({r.doc_id: r.text for r in rows})
        docs = spark.createDataFrame(rows, docs.schema)
    good, lines, copies, clean = results
    assert set(range(40)) | {60, 61, 62, 63} <= set(good) and not set(range(40, 60)) & set(good)
    assert lines[62] == f"{_words(71, 90)} stop." and lines[61] == before[61]
    assert len({3, 60} & set(copies)) == 1 and set(lines) - set(copies) <= {3, 60, 64, 65}
    assert ITEM not in clean[63] and clean[63].startswith(_words(72, 80)) and {i: t for i, t in clean.items() if i != 63} == {i: t for i, t in copies.items() if i != 63}


def test_the_pipeline_returns_packed_tokens(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    filled: dict = {}
    for row in rows:
        assert len(row.ids) == 4 * row.length
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in filled.values():
        places.sort()
        assert [at for at, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist() and sum(n for _, n in places) <= 1024


@pytest.mark.parametrize("texts", [[], [_words(1, 80), None, "", _words(1, 80)]])
def test_stages_run_without_labels_items_or_documents(spark, texts):
    folder = _write(spark, texts, [], [])
    assert jobs.document_quality(spark, folder).where("score < 0.7").count() == 0
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert kept == set(range(len(texts)))  # the copy of the first text stays as an empty document


def test_job_results_follow_from_the_texts(spark, folder):
    from tokenizers import Tokenizer

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.BYTE_BPE))
    ids = {i: np.array(plain.encode(text, add_special_tokens=False).ids + [2], "<u4") for i, text in texts.items()}
    files = {r.doc_id: r for r in jobs.token_file_index(spark, folder).collect()}
    assert {i: (r.n_tokens, r.ids_crc32) for i, r in files.items()} == {i: (len(x), zlib.crc32(x.tobytes())) for i, x in ids.items()}
    for row in jobs.packed_sequences(spark, folder).collect():
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length].tobytes())

    remainder = lambda i, n: zlib.crc32(str(i).encode()) % n
    assert {r.doc_id: (r.held_out, r.predicted) for r in jobs.document_quality(spark, folder).collect() if r.doc_id < 60} == {
        i: (remainder(i, 4) == 2, int(i < 40)) for i in range(60)}
    languages = {r.doc_id: (r.held_out, r.lang_pred) for r in jobs.document_languages(spark, folder).collect()}
    assert languages == {i: (remainder(i, 5) == 0, "en" if text else "und") for i, text in texts.items()}

    found = {r.doc_id: r for r in jobs.benchmark_contamination(spark, folder).collect()}
    n_item = len(ITEM.split())
    assert (found[63].n_hit, found[63].n_items, found[63].contaminated) == (n_item, 1, True)
    assert found[63].items_sha256 == hashlib.sha256(b"q1").hexdigest() and found[5].items_sha256 == hashlib.sha256(b"").hexdigest()
    assert [i for i, r in found.items() if r.contaminated] == [63]

    data = {i: text.encode() for i, text in texts.items()}
    uses = Counter(b[at : at + 200] for b in data.values() for at in range(len(b) - 199))
    for row in jobs.repeated_passage_removal(spark, folder).collect():
        b = data[row.doc_id]
        gone = {k for at in range(len(b) - 199) if uses[b[at : at + 200]] > 1 for k in range(at, at + 200)}
        spans = sum(k - 1 not in gone for k in gone)
        kept = bytes(byte for k, byte in enumerate(b) if k not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (len(b), len(gone), spans, hashlib.sha256(kept).hexdigest())
