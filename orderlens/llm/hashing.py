"""64-bit hashes of words, word runs and byte runs, for whole Arrow batches of texts at a time.

A run of values ``v[i:j]`` hashes to the polynomial ``sum(v[i + k] * M**k)`` modulo 2**64, then
mixed. Prefix sums give the hash of any run in constant time, so sliding windows cost the same for
every length. Equal runs hash alike on every machine and in every run of a job.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
BLOCK_BYTES = 1 << 20
SLICE_BYTES = 1 << 22

_powers = {m: np.ones(1, np.uint64) for m in (MULTIPLIER, pow(MULTIPLIER, -1, 2**64))}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(multiplier: int, n: int) -> np.ndarray:
    if len(_powers[multiplier]) < n:
        factors = np.full(max(n, BLOCK_BYTES), multiplier, np.uint64)
        factors[0] = 1
        _powers[multiplier] = np.cumprod(factors, dtype=np.uint64)
    return _powers[multiplier][:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; ``values`` are uint64."""
    forward, inverse = _powers
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(forward, len(values)), dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(inverse, len(values) + 1)[starts])


def byte_values(lower: bool = False) -> np.ndarray:
    """A random-looking 64-bit value for each byte; with ``lower``, A-Z count as a-z."""
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


def separator_table(*ranges: tuple[int, int]) -> np.ndarray:
    """True for the bytes that belong to words: all but the given inclusive ranges."""
    inside = np.ones(256, bool)
    for first, last in ranges:
        inside[first : last + 1] = False
    return inside


#: Words are runs without ASCII white space.
SPACED_WORDS = separator_table((0x09, 0x0D), (0x20, 0x20))
#: Words are runs of ASCII digits, ASCII letters and any non-ASCII characters.
PLAIN_WORDS = separator_table((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_LOWER_VALUES = byte_values(lower=True)


class Words(NamedTuple):
    """Words of several texts in order; text ``t`` owns those from ``first[t]`` to ``first[t + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray  # byte positions within ``data``
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray  # UTF-8 bytes of all texts, one after the other
    offsets: np.ndarray  # where each text starts in ``data``


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and the offsets of each text; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, inside_word: np.ndarray) -> Words:
    """Words of each text, with A-Z lower-cased in their hashes."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = inside_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    hashes = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # by blocks, so that the 64-bit work arrays stay small
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES)))
        low, high = starts[at], ends[to - 1]
        hashes[at:to] = run_hashes(_LOWER_VALUES[data[low:high]], starts[at:to] - low, ends[at:to] - low)
        at = to
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def small_slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about 4 MB of text at most, or one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
