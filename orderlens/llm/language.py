"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. A letter triple is the product of its letters'
vectors, each rotated by its place. A text is the sum of its triples, and a language's prototype is
the sum of its texts. Texts are compared with the prototypes by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.hashing import mix, small_slices
from orderlens.llm.sampling import sample_per_class

DIMENSIONS = 512
#: Labelled texts a language's prototype is made of, about.
TEXTS_PER_LANGUAGE = 3_000
UNDETERMINED = "und"
_KEPT_TRIPLES = 50_000


@lru_cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _letter_vectors(codes: np.ndarray) -> np.ndarray:
    """A row of +1 and -1 for each code point."""
    words = mix(codes.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS // 64, dtype=np.uint64))
    bits = np.unpackbits(np.ascontiguousarray(words).view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


class Profiler:
    """Makes text vectors and keeps the vectors of the triples it has met."""

    def __init__(self) -> None:
        self.known: dict[int, int] = {}
        self.vectors = np.zeros((1, DIMENSIONS), np.float32)

    def _rows(self, triples: np.ndarray) -> np.ndarray:
        rows = np.array([self.known.get(t, -1) for t in triples.tolist()])
        new = triples[rows < 0]
        if len(new):
            if len(self.known) > _KEPT_TRIPLES:
                self.known = {}
                return self._rows(triples)
            letters = [_letter_vectors((new >> np.int64(shift)) & 0x1FFFFF) for shift in (42, 21, 0)]
            made = np.roll(letters[0], 2, 1) * np.roll(letters[1], 1, 1) * letters[2]
            self.known.update(zip(new.tolist(), range(len(self.known), len(self.known) + len(new))))
            used = len(self.known)
            if used > len(self.vectors):
                self.vectors = np.resize(self.vectors, (2 * used, DIMENSIONS))
            rows[rows < 0] = np.arange(used - len(new), used)
            self.vectors[used - len(new) : used] = made
        return rows

    def profile(self, text: str) -> np.ndarray | None:
        """The unit vector of a text; None without letters."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        letter = _is_letter()[codes]
        if not letter.any():
            return None
        codes = np.concatenate([[32], np.where(letter, codes, 32), [32]])
        codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]  # one gap between words
        triples, counts = np.unique((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:], return_counts=True)
        rows = self._rows(triples)  # may grow the table
        total = counts.astype(np.float32) @ self.vectors[rows]
        size = float(np.linalg.norm(total))
        return total / size if size else total


@lru_cache(maxsize=1)
def _profiler() -> Profiler:
    return Profiler()


def train_prototypes(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """A unit vector for each language from about ``per_language`` of its texts.

    Texts without letters and rows without a language teach nothing. The prototypes are one short
    vector a language, so they are gathered on the driver. The ids of the sample are sent to all tasks.
    """
    ids = sample_per_class(labelled.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang")), "lang", "doc_id", per_language)
    texts = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(ids), "doc_id")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                vector = _profiler().profile(text)
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector
        yield pa.record_batch(
            [pa.array(list(sums), pa.string()), pa.array([v.astype(np.float64) for v in sums.values()], pa.list_(pa.float64()))], names=["lang", "part"])

    parts = texts.select("text", "lang").mapInArrow(bundle, "lang string, part array<double>")
    rows = parts.select("lang", F.posexplode("part")).groupBy("lang", "pos").agg(F.sum("col").alias("value")).toPandas()
    found = {lang: group.sort_values("pos")["value"].to_numpy() for lang, group in rows.groupby("lang")}
    return {lang: vector / max(np.linalg.norm(vector), 1e-9) for lang, vector in sorted(found.items())}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The most similar language of every whole text and the cosine, from 0 to 1.

    Returns ``doc_id, lang_pred, score``. A null text, one without letters, and every text if there
    are no prototypes, is ``und`` with score 0. Ties go to the first language in order.
    """
    langs, table = list(prototypes), np.array(list(prototypes.values()), np.float32).reshape(-1, DIMENSIONS)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            found, scores = [], []
            for text in batch.column("text").to_pylist():
                vector = _profiler().profile(text or "") if langs else None
                near = table @ vector if vector is not None else np.zeros(1)
                found.append(langs[int(near.argmax())] if vector is not None else UNDETERMINED)
                scores.append(float(np.clip(near.max(), 0, 1)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
