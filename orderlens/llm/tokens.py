"""Token ids of whole texts from a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.hashing import small_slices

END_OF_TEXT = 2
BYTE_BPE = "byte_bpe_50k.json"

#: Pieces that a byte-level vocabulary always splits at: a piece ends after a letter, digit or other
#: visible character, and the next one starts with white space or, after letters and digits, with an
#: ASCII sign. An apostrophe may belong to the letters after it, and an underscore is a sign.
PIECES = re.compile(r" ?\w++(?<!_)(?=[\s!-&(-/:-@\[-`{-~]|$)|\s*\S+|\s+")
#: Characters that Python takes as white space and the vocabulary's split pattern doesn't.
ODD_SPACE = re.compile("[\x1c-\x1f]")
#: Pieces in each of the two generations that an encoder remembers; about 150 MB each at most.
KNOWN_PIECES = 600_000

#: Byte-level vocabularies write each byte as one visible character: printable Latin-1 characters
#: stand for themselves, the other bytes for the characters from 256 on, in order.
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [b for b in range(256) if b not in _SHOWN]
BYTE_LEVEL = {b: 256 + n for n, b in enumerate(_HIDDEN)}


class PieceEncoder(dict):
    """Encodes texts piece by piece and remembers the ids of the pieces it has seen.

    Natural text repeats most of its words, so the vocabulary's merge search runs once per
    distinct piece instead of once per word. The ids equal those of encoding the whole text. When
    the memory is full, it becomes the older generation, from which pieces in use move back.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KNOWN_PIECES:
            self.older = dict(self)
            self.clear()
        found = self.older.pop(piece, None)
        if found is None:
            found = np.array(self._ids(piece), "<u4").tobytes()
        self[piece] = found
        return found

    def _ids(self, piece: str) -> list[int]:
        if piece.removeprefix(" ").isalpha():  # one word, which no split pattern cuts
            return [t.id for t in self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_LEVEL))]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if ODD_SPACE.search(text):
            return np.array(self._ids(text), "<u4").tobytes()
        return b"".join(map(self.__getitem__, PIECES.findall(text)))


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return PieceEncoder(vocabulary)


def with_token_ids(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` of every whole text, with the end id 2 appended.

    ``ids`` is binary: little-endian unsigned 32-bit integers. A null text counts as empty and
    has the end id only. Repeated rows stay repeated; other columns are left out. The vocabulary
    is read on the driver, so executors need no copy of the file.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in small_slices(batches):
            ids = [encoder.encode(text or "") + end for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {docs.schema[id_col].dataType.simpleString()}, ids binary")
