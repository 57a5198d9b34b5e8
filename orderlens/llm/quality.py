"""Document quality learned from pairwise preferences (a Bradley-Terry model).

Each pair of a good and a poor document says that the first one is preferred. The model gives every
document a strength, linear in text statistics, so that the logistic loss on the differences of
strength over all such pairs is least. The pairs are never formed: what a document adds depends only
on its own strength and on how the strengths of the other label are spread. The quantile of strengths that cuts off the share of poor training documents is
the threshold; scores are scaled so that it lies at ``KEEP_FROM``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.hashing import SPACED_WORDS, find_words, small_slices
from orderlens.llm.staging import staged

KEEP_FROM = 0.7
#: Strengths between which the spread of each label is interpolated.
_GRID = np.linspace(-32, 32, 257)


def _byte_classes() -> np.ndarray:
    """Class of each byte: letters by case, digits, white space, common stops, other signs, control, non-ASCII."""
    table = np.full(256, 7)
    table[0:32], table[128:] = 8, 9
    table[[9, 10, 13, 32]] = [3, 4, 4, 3]
    table[48:58], table[65:91], table[97:123] = 2, 1, 0
    table[[ord(c) for c in ".,"]] = 5
    table[[ord(c) for c in ";:!?'\"()-"]] = 6
    return table


_CLASSES = _byte_classes()


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text: shares of byte classes, word and line shape, repetition.

    An empty or null text has zeros.
    """
    words = find_words(texts, SPACED_WORDS)
    n_texts = len(words.offsets) - 1
    size = np.diff(words.offsets)
    text_of_byte = np.repeat(np.arange(n_texts), size)
    counts = np.bincount(text_of_byte * 10 + _CLASSES[words.data], minlength=10 * n_texts).reshape(-1, 10)
    shares = counts / np.maximum(size, 1)[:, None]

    n_words = np.diff(words.first)
    text_of_word = np.repeat(np.arange(n_texts), n_words)
    lengths = (words.ends - words.starts).astype(float)
    per_word = np.maximum(n_words, 1)
    mean = np.bincount(text_of_word, lengths, n_texts) / per_word
    spread = np.sqrt(np.maximum(np.bincount(text_of_word, lengths**2, n_texts) / per_word - mean**2, 0))
    last_class = _CLASSES[words.data[words.ends - 1]] if len(words.ends) else np.zeros(0, int)
    odd_ends = np.bincount(text_of_word, last_class >= 6, n_texts) / per_word  # words that end in a sign
    order = np.lexsort((words.hashes, text_of_word))
    again = (text_of_word[order][1:] == text_of_word[order][:-1]) & (words.hashes[order][1:] == words.hashes[order][:-1])
    repeated = np.bincount(text_of_word[order][1:][again], minlength=n_texts) / per_word
    return np.column_stack([shares, np.sqrt(shares[:, [1, 2, 4, 6, 7, 8]]), mean, spread, odd_ends, repeated, np.log1p(n_words), np.log1p(n_words) ** 2])


class QualityModel(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``KEEP_FROM`` is the threshold."""
        strength = ((features - self.centre) / self.scale) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(strength + np.log(KEEP_FROM / (1 - KEEP_FROM)), -60, 60)))


def _sum_over(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Add up ``measure(features, good)``, an array of ``size`` numbers, over all rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                features = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
                total += measure(features, batch.column("label").to_numpy() == 1)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["total"])

    return sum((np.frombuffer(r["total"]) for r in rows.mapInArrow(add, "total binary").collect()), np.zeros(size))


def _on_grid(strength: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Deal the values over the two grid points next to each strength, by nearness, and add them up."""
    place = np.clip((strength - _GRID[0]) / (_GRID[1] - _GRID[0]), 0, len(_GRID) - 1.001)
    low = place.astype(int)
    share = (place - low)[:, None]
    sums = np.zeros((len(_GRID), values.shape[1]))
    np.add.at(sums, low, values * (1 - share))
    np.add.at(sums, low + 1, values * share)
    return sums


def fit_preferences(rows: DataFrame, width: int) -> QualityModel:
    """Fit strengths to all pairs of a good and a poor document, by Newton's method.

    ``rows`` has the ``label`` (1 good, 0 poor) and ``width`` numbers (``features``) of each document.
    With one label only there are no preferences, and every document scores ``KEEP_FROM`` or 0;
    without documents, ``KEEP_FROM``.
    """
    sums = _sum_over(rows, lambda x, good: np.concatenate([[good.sum(), (~good).sum()], x.sum(0), (x**2).sum(0)]), 2 + 2 * width)
    n_good, n_poor = sums[:2]
    n_docs = max(1, n_good + n_poor)
    centre = sums[2 : 2 + width] / n_docs
    scale = np.sqrt(np.maximum(sums[2 + width :] / n_docs - centre**2, 0)) + 1e-6
    weights = np.zeros(width)
    if not n_good or not n_poor:
        return QualityModel(centre, scale, weights, 60.0 if n_poor else -1e-9)

    chance = 1 / (1 + np.exp(_GRID[:, None] - _GRID))  # that the first (good) strength loses to the second (poor)
    doubt = chance * (1 - chance)
    for _ in range(25):
        def spread(x: np.ndarray, good: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            return _on_grid((x - centre) / scale @ weights, np.column_stack([good / n_good, ~good / n_poor])).ravel()

        good_spread, poor_spread = _sum_over(rows, spread, 2 * len(_GRID)).reshape(-1, 2).T
        lost, bent = (chance @ poor_spread, good_spread @ chance), (doubt @ poor_spread, good_spread @ doubt)

        def slopes(x: np.ndarray, good: np.ndarray, weights: np.ndarray = weights, lost: tuple = lost, bent: tuple = bent) -> np.ndarray:
            x = (x - centre) / scale
            found = []
            for side, sign, n, loss, bend in zip((good, ~good), (1, -1), (n_good, n_poor), lost, bent):
                own, strength = x[side], x[side] @ weights
                found += [sign * np.interp(strength, _GRID, loss) @ own / n, (own * np.interp(strength, _GRID, bend)[:, None]).T @ own / n, _on_grid(strength, own / n)]
            return np.concatenate([part.ravel() for part in found])

        sizes = [width, width**2, width * len(_GRID)] * 2
        up, own_good, good_sums, down, own_poor, poor_sums = np.split(_sum_over(rows, slopes, sum(sizes)), np.cumsum(sizes)[:-1])
        across = good_sums.reshape(-1, width).T @ doubt @ poor_sums.reshape(-1, width)
        bend = (own_good + own_poor).reshape(width, width) - across - across.T + 1e-3 * np.eye(width)
        step = np.linalg.solve(bend, up + down - 1e-3 * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, width)
            yield pa.record_batch([pa.array((features - centre) / scale @ weights)], names=["strength"])

    # halfway between the two strengths at the cut; rounding bounds the number of distinct values
    cut = F.percentile(F.round("strength", 4), F.lit(float((n_poor - 0.5) / (n_docs - 1))))
    return QualityModel(centre, scale, weights, rows.mapInArrow(strengths, "strength double").agg(cut).first()[0])


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from all labelled documents (1 good, 0 poor); null labels are left out.

    Labels are joined to the statistics of the texts, so that texts stay where they are.
    """
    width = text_features(pa.array([""])).shape[1]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            table = text_features(batch.column("text"))
            rows = pa.ListArray.from_arrays(np.arange(0, table.size + 1, width, dtype=np.int32), table.ravel())
            yield pa.record_batch([batch.column("doc_id"), rows], names=["doc_id", "features"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    known = texts.mapInArrow(features, f"doc_id {docs.schema[id_col].dataType.simpleString()}, features array<double>")
    marked = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    return fit_preferences(staged(known.join(marked, "doc_id").select("label", "features"), "quality-features"), width)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` of every whole text; null and empty texts are scored alike."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.score(text_features(batch.column("text"))))], names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
