"""Removal of byte strings of a fixed length that occur more than once in all documents.

Every such string has an anchor: of its 120-byte grams, the one with the least hash. Copies of a
string have the same anchor at the same place, so grouping anchors by their gram brings all
copies together without sorting the whole text:

* Neighbouring strings with one anchor form a stretch. If a stretch occurs twice as a whole, all its
  strings repeat. This settles everything but the edges of repeated passages.
* Stretches that share the gram and differ are compared by a suffix array over their bytes. All
  their strings hold the gram, so one sign stands for it there.
* Grams with very many different stretches, as at the edges of a widespread passage, would be too
  much for one task. Their stretches are cut into ever smaller blocks of strings. A block goes on only
  if the bytes that all its strings share occur in a different block too, so few get down to one string.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.hashing import byte_values, run_hashes, small_slices, text_bytes
from orderlens.llm.staging import staged
from orderlens.llm.suffix_array import repeated_starts

PASSAGE_BYTES = 200
GRAM_BYTES = 120
BLOCK_BYTES = 1 << 19
#: Bytes of different stretches with one gram that a suffix array takes.
SUFFIX_ARRAY_BYTES = 1 << 15
#: Neighbouring strings in a block, for each round of cutting. Each number divides the one before.
BLOCK_STRINGS = (27, 9, 3, 1)
_VALUES = byte_values()
_GAP, _GRAM = b"\xff", b"\xfe"  # never in UTF-8


def _least_at(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the least hash in each window of ``width``; the first of equal ones."""
    n = len(hashes) - width + 1
    low = np.uint64((1 << 20) - 1)
    keys = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    keys[: len(hashes)] = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    rows = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & low).astype(np.int64)


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, first string, number of strings, place of the gram, gram and content hash of each stretch."""
    ends = np.repeat(offsets[1:], np.diff(offsets)) - length  # last start in the text of each byte
    for low in range(0, len(data) - length + 1, BLOCK_BYTES):
        values = _VALUES[data[low : low + BLOCK_BYTES + length - 1]]
        grams = np.arange(len(values) - GRAM_BYTES + 1)
        hashes = run_hashes(values, grams, grams + GRAM_BYTES)
        anchor = _least_at(hashes, length - GRAM_BYTES + 1)
        starts = np.flatnonzero(np.arange(low, low + len(anchor)) <= ends[low : low + len(anchor)])
        if not len(starts):
            continue
        new = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(anchor[starts]) != 0)]))
        first, count = starts[new], np.diff(np.append(new, len(starts)))
        text = np.searchsorted(offsets, first + low, "right") - 1
        content = run_hashes(values, first, first + count - 1 + length)
        yield text, first + low - offsets[text], count, anchor[first] - first, hashes[anchor[first]].view(np.int64), content.view(np.int64)


def repeated_spans(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """``(doc_id, start, end)`` byte spans that cover all strings of ``length`` that occur elsewhere."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            for text, start, count, at, gram, content in _stretches(data, offsets, length):
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array(text)), pa.array(start), pa.array(count), pa.array(at), pa.array(gram), pa.array(content)],
                    names=["doc_id", "start", "n", "at", "gram", "content"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    stretches = docs.mapInArrow(find, f"doc_id {id_type}, start long, n long, at long, gram long, content long")
    grams = stretches.groupBy("gram").agg(F.count("*").alias("uses")).where("uses > 1").select("gram")
    shared = staged(stretches.join(grams, "gram"), "stretches")

    contents = shared.groupBy("gram", "content").agg(
        F.count("*").alias("uses"), F.min(F.struct("doc_id", "start", "n", "at")).alias("one"), F.max("n").alias("n"))
    whole = contents.where("uses > 1").select("gram", "content")
    settled = shared.join(whole, ["gram", "content"], "left_semi").select("doc_id", "start", (F.col("start") + F.col("n") - 1 + length).alias("end"))

    size = contents.groupBy("gram").agg(F.sum(F.col("n") + length).alias("bytes"), F.count("*").alias("contents"), F.min("uses").alias("least"))
    open_grams = size.where("contents > 1 and least = 1").select("gram", (F.col("bytes") > SUFFIX_ARRAY_BYTES).alias("many"))
    unsettled = contents.join(open_grams, "gram").select(
        "one.doc_id", F.struct(
            "gram", "many", F.col("one.start").alias("start"), F.col("one.n").alias("n"), F.col("one.at").alias("at"), (F.col("uses") == 1).alias("open")).alias("stretch"))
    strings = staged(_with_bytes(docs, unsettled, length), "stretch-bytes")

    compared = strings.where("not many").repartition("gram").sortWithinPartitions("gram").mapInArrow(
        _by_suffix_array(length), f"doc_id {id_type}, start long, end long")
    spans = settled.union(compared)
    for found in _by_blocks(strings.where("many").drop("many"), length):
        spans = spans.union(found)
    return spans


def _with_bytes(docs: DataFrame, stretches: DataFrame, length: int) -> DataFrame:
    """Look up the bytes of stretches in their documents, with one sign for the gram."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            rows = []
            for doc, found in enumerate(batch.column("stretches").to_pylist()):
                for s in found:
                    start = offsets[doc] + s["start"]
                    string = data[start : start + s["n"] - 1 + length].tobytes()
                    rows.append((doc, s, string[: s["at"]] + _GRAM + string[s["at"] + GRAM_BYTES :]))
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64())), pa.array([r[1]["start"] for r in rows], pa.int64()),
                 pa.array([r[1]["gram"] for r in rows], pa.int64()), pa.array([r[1]["many"] for r in rows], pa.bool_()),
                 pa.array([r[1]["open"] for r in rows], pa.bool_()), pa.array([r[2] for r in rows], pa.binary())],
                names=["doc_id", "start", "gram", "many", "open", "bytes"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    by_doc = stretches.groupBy("doc_id").agg(F.collect_list("stretch").alias("stretches"))
    return docs.join(by_doc, "doc_id").select("doc_id", "text", "stretches").mapInArrow(
        cut, f"doc_id {id_type}, start long, gram long, many boolean, open boolean, bytes binary")


def _by_suffix_array(length: int):
    width = length - GRAM_BYTES + 1  # of a string, with one sign for the gram

    def repeated(rows: list[tuple]) -> Iterator[tuple]:
        """Spans of the repeated strings in open stretches of one gram."""
        at, places = 0, {}
        for doc, start, string, is_open, _ in rows:
            places.update((at + i, (doc, start + i, is_open)) for i in range(len(string) - width + 1))
            at += len(string) + 1
        hits = sorted(i for i in repeated_starts(_GAP.join(r[2] for r in rows), width, places) if places[i][2])
        for _, run in groupby(enumerate(hits), key=lambda hit: hit[1] - hit[0]):  # neighbouring strings make one span
            first, *rest = (places[i] for _, i in run)
            yield first[0], first[1], (rest or [first])[-1][1] + length

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = None

        def stretches() -> Iterator[tuple]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field("doc_id").type
                yield from zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "bytes", "open", "gram")))

        found = (hit for _, rows in groupby(stretches(), key=itemgetter(4)) for hit in repeated(list(rows)))
        while part := list(islice(found, 100_000)):
            docs, starts, ends = zip(*part)
            yield pa.record_batch([pa.array(docs, id_type), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], names=["doc_id", "start", "end"])

    return compare


def _by_blocks(strings: DataFrame, length: int) -> Iterator[DataFrame]:
    """Spans of the repeated strings in open stretches, found in rounds of smaller blocks."""
    id_type = strings.schema["doc_id"].dataType.simpleString()
    for width in BLOCK_STRINGS:
        blocks = staged(strings.mapInArrow(
            _cut_blocks(width, length), f"doc_id {id_type}, start long, gram long, open boolean, bytes binary, core long, content long"), "string-blocks")
        contents = blocks.groupBy("core", "content").agg(F.count("*").alias("uses"), F.min(F.struct("doc_id", "start", "gram", "open", "bytes")).alias("one"))
        whole = contents.where("uses > 1").select("core", "content")
        yield blocks.where("open").join(whole, ["core", "content"], "left_semi").select(
            "doc_id", "start", (F.col("start") + F.length("bytes") + (GRAM_BYTES - 1)).alias("end"))

        contents = contents.withColumn("open", F.expr("one.open and uses = 1"))
        differing = contents.groupBy("core").agg(F.count("*").alias("contents"), F.max("open").alias("open")).where("contents > 1 and open").select("core")
        strings = contents.join(differing, "core", "left_semi").select("one.doc_id", "one.start", "one.gram", "open", "one.bytes")


def _cut_blocks(width: int, length: int):
    """Cut stretches where the gram's place in the string is a multiple of ``width``.

    ``core`` is the hash of the bytes that all strings of a full block share, ``content`` that of the whole block.
    """
    context = length - GRAM_BYTES  # bytes of a string beside its gram

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                strings = [b.as_py() for b in part.column("bytes")]
                data = b"".join(strings)
                values = np.frombuffer(data, np.uint8)
                offsets = np.cumsum([0, *map(len, strings)])
                signs = np.flatnonzero(values == _GRAM[0])  # one in each stretch
                last = signs - offsets[:-1]  # place of the gram in the first string, which falls from string to string
                first = last - (np.diff(offsets) - context - 1)
                counts = last // width - first // width + 1
                row = np.repeat(np.arange(len(strings)), counts)
                block = (first // width)[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                lowest, highest = block * width, block * width + width - 1
                starts = signs[row] - np.minimum(highest, last[row])
                ends = signs[row] - np.maximum(lowest, first[row]) + context + 1
                gram = part.column("gram").to_numpy()[row]
                core = run_hashes(_VALUES[values], signs[row] - lowest, signs[row] + 1 + np.maximum(context - highest, 0))
                content = run_hashes(_VALUES[values], starts, ends)
                yield pa.record_batch(
                    [part.column("doc_id").take(pa.array(row)), pa.array(part.column("start").to_numpy()[row] + starts - offsets[row]), pa.array(gram),
                     part.column("open").take(pa.array(row)), pa.array([data[i:j] for i, j in zip(starts, ends)], pa.binary()),
                     pa.array(core.view(np.int64) ^ gram), pa.array(content.view(np.int64) ^ gram)],
                    names=["doc_id", "start", "gram", "open", "bytes", "core", "content"])

    return cut


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = PASSAGE_BYTES) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes that also starts anywhere else.

    Texts count as UTF-8 bytes and are judged as given, so all copies of a passage go. Strings never
    span two documents; overlapping occurrences in one document count. Returns ``doc_id, n_bytes,
    n_removed, n_spans`` (runs of removed bytes) and ``kept``, the remaining bytes, which may start or
    end inside a character. A null text is empty. Document ids must be unique.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            columns: list[list] = [[], [], [], []]
            for doc, spans in enumerate(batch.column("spans").to_pylist()):
                text, kept, at, runs = data[offsets[doc] : offsets[doc + 1]].tobytes(), [], 0, 0
                for span in spans or ():
                    if span["start"] > at or not runs:
                        kept.append(text[at : span["start"]])
                        runs += 1
                    at = max(at, span["end"])
                kept.append(text[at:])
                rest = b"".join(kept)
                for column, value in zip(columns, (len(text), len(text) - len(rest), runs, rest)):
                    column.append(value)
            yield pa.record_batch(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
