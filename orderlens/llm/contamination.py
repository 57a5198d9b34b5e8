"""Finding and removing benchmark passages in training documents.

Benchmark items are cut into windows of ten words. The windows' hashes go to every task as one
sorted array, and each document's own windows are looked up in it. More windows than
``BROADCAST_WINDOWS`` would not fit there; they are joined with the documents' windows instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.hashing import PLAIN_WORDS, Words, find_words, run_hashes, small_slices
from orderlens.llm.staging import staged

WINDOW_WORDS = 10
#: Benchmark windows that are sent to all tasks; about 100 MB at most.
BROADCAST_WINDOWS = 4_000_000


class Hits(NamedTuple):
    """Benchmark windows found in a batch: first word, number of words and item of each."""

    start: np.ndarray
    length: np.ndarray
    item: np.ndarray


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``length`` words within one text."""
    last = np.repeat(words.first[1:], np.diff(words.first)) - length
    starts = np.flatnonzero(np.arange(len(last)) <= last)
    return starts, run_hashes(words.hashes, starts, starts + length).view(np.int64)


def _benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, width: int) -> DataFrame:
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            words = find_words(batch.column("text"), PLAIN_WORDS)
            n = np.diff(words.first)
            for length in np.unique(np.minimum(n[n > 0], width)):
                starts, hashes = _windows(words, length)
                item = np.searchsorted(words.first, starts, "right") - 1
                own = np.minimum(n[item], width) == length
                yield pa.record_batch(
                    [batch.column("item_id").take(pa.array(item[own])), pa.array(np.full(own.sum(), length, np.int32)), pa.array(hashes[own])],
                    names=["item_id", "length", "hash"])

    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(text_col).alias("text"))
    return items.where("item_id is not null").mapInArrow(windows, "item_id string, length int, hash long").distinct()


def _finder(windows: DataFrame) -> Callable[[Words], Hits]:
    """Look-up in the windows of all items, which are few enough for every task."""
    rows = windows.orderBy("length", "hash", "item_id").toPandas()
    tables = {
        int(length): (group["hash"].to_numpy(np.int64), group["item_id"].to_numpy(object)) for length, group in rows.groupby("length")}

    def find(words: Words) -> Hits:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, object))]
        for length, (known, items) in tables.items():
            starts, hashes = _windows(words, length)
            low = np.searchsorted(known, hashes)
            hit = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == hashes)
            low, uses = low[hit], np.searchsorted(known, hashes[hit], "right") - low[hit]
            entry = np.repeat(low - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
            start = np.repeat(starts[hit], uses)
            found.append((start, np.full(len(start), length), items[entry]))
        return Hits(*(np.concatenate(part) for part in zip(*found)))

    return find


def _joined_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """The documents with a column ``hits``, by a join of all windows; for very large benchmarks."""
    lengths = [int(r[0]) for r in windows.select("length").distinct().collect()]
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))  # rows that repeat an id may differ in their texts

    def own_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            words = find_words(batch.column("text"), PLAIN_WORDS)
            for length in lengths:
                starts, hashes = _windows(words, length)
                doc = np.searchsorted(words.first, starts, "right") - 1
                yield pa.record_batch(
                    [batch.column("row").take(pa.array(doc)), pa.array(starts - words.first[doc]), pa.array(np.full(len(doc), length, np.int32)),
                     pa.array(hashes)], names=["row", "start", "length", "hash"])

    hits = docs.mapInArrow(own_windows, "row long, start long, length int, hash long").join(windows, ["length", "hash"])
    by_row = hits.groupBy("row").agg(F.collect_set(F.struct("start", "length", "item_id")).alias("hits"))
    return docs.join(by_row, "row", "left").drop("row")


def _given_hits(batch: pa.RecordBatch, words: Words) -> Hits:
    rows = [(words.first[doc] + h["start"], h["length"], h["item_id"]) for doc, hits in enumerate(batch.column("hits").to_pylist()) for h in hits or ()]
    start, length, item = zip(*rows) if rows else ((), (), ())
    return Hits(np.array(start, np.int64), np.array(length, np.int64), np.array(item, object))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", width: int = WINDOW_WORDS, broadcast_windows: int = BROADCAST_WINDOWS,
) -> DataFrame:
    """Per document, the words inside benchmark windows and the text without them.

    Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z lower-cased. An
    item with fewer than ``width`` words is one window. Returns ``doc_id, n_words, n_hit`` (words
    that lie in any occurrence of a window), ``items`` (the items found, sorted) and ``clean_text``
    (each run of hit words cut out, the rest untouched; null for a null text). Null and empty texts
    have no words; items without an id or words are skipped. Rows that repeat an id are judged each.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    windows = staged(_benchmark_windows(benchmark, item_col, item_text_col, width), "benchmark-windows")
    find = None
    if windows.count() <= broadcast_windows:
        find = _finder(windows)
    else:
        docs = _joined_hits(docs, windows)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            words = find_words(batch.column("text"), PLAIN_WORDS)
            hits = find(words) if find else _given_hits(batch, words)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, hits.start, 1)
            np.add.at(change, hits.start + hits.length, -1)
            hit = np.cumsum(change)[:-1] > 0
            before = np.concatenate([[0], np.cumsum(hit)])
            n_hit = before[words.first[1:]] - before[words.first[:-1]]

            items: list[set[str]] = [set() for _ in range(batch.num_rows)]
            texts = batch.column("text").to_pylist()
            for doc, item in zip(np.searchsorted(words.first, hits.start, "right") - 1, hits.item):
                items[doc].add(item)
            for doc in np.flatnonzero(n_hit):
                texts[doc] = _without(words, doc, hit)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(n_hit), pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                 pa.array(texts, pa.string())], names=["doc_id", "n_words", "n_hit", "items", "clean_text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(judge, f"doc_id {id_type}, n_words long, n_hit long, items array<string>, clean_text string")


def _without(words: Words, doc: int, hit: np.ndarray) -> str:
    """One text without its runs of hit words."""
    first, last = words.first[doc], words.first[doc + 1]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[first:last], [False]]).astype(np.int8))) + first
    at, kept = words.offsets[doc], []
    for start, end in zip(words.starts[edges[::2]], words.ends[edges[1::2] - 1]):
        kept.append(words.data[at:start].tobytes())
        at = end
    kept.append(words.data[at : words.offsets[doc + 1]].tobytes())
    return b"".join(kept).decode()
