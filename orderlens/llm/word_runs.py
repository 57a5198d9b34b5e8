"""Periodic runs of words: stretches in which a text repeats itself several times in a row."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.hashing import small_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A run has at least this many words, and at least ``REPEATS`` times its period.
FEWEST_WORDS = 6
REPEATS = 4

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _suspects(words: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of words that may hold runs; each run lies in one of them.

    In a run of period q, every word but the first q occurred at most q words before. Periods are
    looked at by powers of two, so a text without runs costs a few array passes.
    """
    last: dict[str, int] = {}
    n = len(words)
    back = np.empty(n + 1, np.int64)
    back[n] = far = 2 * n
    for i, word in enumerate(words):
        back[i] = i - last.get(word, -far)
        last[word] = i
    found, reach = [], 1
    while reach <= 2 * (n // REPEATS):
        edges = np.flatnonzero(np.diff(back <= reach, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        fewest = max(FEWEST_WORDS - 1, (REPEATS - 1) * (reach // 2 + 1))
        long = ends - starts >= fewest
        found += zip(np.maximum(starts[long] - reach, 0).tolist(), ends[long].tolist())
        reach *= 2
    merged = None
    for start, end in sorted(found):
        if merged and start <= merged[1]:
            merged = (merged[0], max(end, merged[1]))
        else:
            if merged:
                yield merged
            merged = (start, end)
    if merged:
        yield merged


def _runs_within(words: list[str]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, found word by word.

    Each earlier occurrence of a word continues the match on its diagonal, which is the distance
    between the two. A diagonal without a match at the current word has ended, and is a run if it
    was long enough. Multiples of a period end at the same word with the same start, so of these the
    shortest counts.
    """
    numbers: dict[str, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    n, longest = len(codes), len(codes) // REPEATS
    by_word = np.argsort(codes, kind="stable")
    place = np.empty(n, np.int64)
    place[by_word] = np.arange(n)
    first_place = np.searchsorted(codes[by_word], codes)
    lags = np.arange(longest + 1)
    needed = np.maximum(FEWEST_WORDS, REPEATS * lags) - lags
    since, latest = np.zeros(longest + 1, np.int64), np.full(longest + 1, -2)
    active, runs = lags[:0], []
    for i in range(n + 1):
        if i < n:
            earlier = by_word[first_place[i] : place[i]]
            matching = i - earlier[np.searchsorted(earlier, i - longest) :]
            since[matching[latest[matching] != i - 1]] = i
            latest[matching] = i
        ended = active[latest[active] != i]
        ended = ended[i - since[ended] >= needed[ended]]
        periods: dict[int, int] = {}
        for lag in ended.tolist():
            start = int(since[lag]) - lag
            periods[start] = min(lag, periods.get(start, lag))
        runs += [(start, i - start, period) for start, period in periods.items()]
        active = matching if i < n else active
    return runs


def word_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All periodic runs of a text as ``(start, length, period)``, by start, then period.

    A run is a stretch with the smallest period q, at least six words and four times q long, that
    can't be extended on either side.
    """
    return sorted((low + start, length, period) for low, high in _suspects(words) for start, length, period in _runs_within(words[low:high]))


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The text with each run cut down to its first period, words joined by one space."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return " ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])


def find_word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, runs, collapsed)`` of every whole text.

    ``runs`` lists the periodic runs of words as ``(start, length, period)``, and ``collapsed`` is
    the text with each run cut down to its first period. Null, empty and blank texts have no runs
    and collapse to an empty text. Repeated rows stay repeated; other columns are left out.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            all_runs, texts = [], []
            for text in batch.column("text").to_pylist():
                words = WORD.findall(text or "")
                runs = word_runs(words)
                all_runs.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                texts.append(collapse(words, runs))
            yield pa.record_batch([batch.column("doc_id"), pa.array(all_runs, RUNS), pa.array(texts, pa.string())], names=["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        find, f"doc_id {docs.schema[id_col].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarize_word_runs(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its longest run, and digests of both results.

    The longest run is the first of several, and of these the one with the shortest period; without
    runs its columns are null. ``runs_sha256`` covers a line ``start,length,period`` per run.
    """
    found = find_word_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","), r.period.cast("string"), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"), F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
