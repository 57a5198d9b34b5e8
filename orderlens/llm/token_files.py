"""Compact token files: ids of many documents under one canonical, length-limited Huffman code.

A token file is a Parquet folder with two tables. ``code`` holds the code length of each id; the
code words follow from the lengths. ``blocks`` holds one row per document in ascending order of
document id, dealt over files by ranges:

* ``n_tokens`` and ``bits``, the packed code words, most significant bit first,
* ``checkpoints``, the bit offset of every 128th token as little-endian unsigned 64-bit integers,
* ``shard`` and ``start``, the file's number and the tokens before the document in that file.

Blocks are independent, and decoding can begin at any checkpoint. The decoder walks all
checkpoints of a batch side by side, one table look-up per token.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHECKPOINT_TOKENS = 128
#: Longest code word in bits; a code for n ids needs log2(n) at least.
LONGEST_CODE = 18
BATCH_TOKENS = 1 << 20


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of an optimal prefix code without words over ``longest`` bits (package-merge).

    ``counts`` are positive. A single symbol gets one bit.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    longest = max(longest, int(n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    merged, rows = leaves, [np.ones(n, bool)]
    for _ in range(longest - 1):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, packages])
        by_weight = np.argsort(both, kind="stable")
        merged = both[by_weight]
        rows.append(by_weight < n)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(rows):
        chosen = int(is_leaf[:taken].sum())
        lengths[order[:chosen]] += 1
        taken = 2 * (taken - chosen)
    return lengths


class Code:
    """A canonical code: words are numbered by length, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.width = int(lengths.max(initial=1))
        room = 1 << (self.width - lengths)  # table entries of each word
        words = (np.cumsum(room) - room) >> (self.width - lengths)
        size = int(ids.max(initial=0)) + 1
        self.words, self.lengths = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.words[ids], self.lengths[ids] = words, lengths
        unused = (1 << self.width) - int(room.sum())
        self.id_at = np.concatenate([np.repeat(ids, room), np.zeros(unused, np.int64)]).astype("<u4")
        self.length_at = np.concatenate([np.repeat(lengths, room), np.ones(unused, np.int64)])

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The packed words of one document and its checkpoints."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = ends - lengths
        # each word touches two neighbouring 32-bit cells at most; sums of disjoint bits are exact
        placed = self.words[ids] << (64 - (at & 31) - lengths).astype(np.uint64)
        cells = int(ends[-1] // 32 + 2) if len(ids) else 0
        packed = np.bincount(at >> 5, placed >> np.uint64(32), cells)
        packed += np.bincount((at >> 5) + 1, placed & np.uint64(0xFFFFFFFF), cells)
        return packed.astype(">u4").tobytes(), at[::CHECKPOINT_TOKENS].astype("<u8").tobytes()

    def decode(self, bits: list[bytes], checkpoints: list[bytes], n_tokens: np.ndarray) -> np.ndarray:
        """The ids of several documents, one after the other."""
        cells = np.array([len(b) // 4 for b in bits], np.int64)
        parts = -(-n_tokens // CHECKPOINT_TOKENS)
        data = np.frombuffer(b"".join(bits) + bytes(4 * (CHECKPOINT_TOKENS * self.width // 32 + 2)), ">u4").astype(np.uint64)
        pairs = (data[:-1] << np.uint64(32)) | data[1:]
        at = np.frombuffer(b"".join(checkpoints), "<u8").astype(np.int64) + np.repeat(32 * (np.cumsum(cells) - cells), parts)
        out = np.empty((CHECKPOINT_TOKENS, len(at)), "<u4")
        for step in range(CHECKPOINT_TOKENS):
            seen = (pairs[at >> 5] << (at & 31).astype(np.uint64)) >> np.uint64(64 - self.width)
            out[step] = self.id_at[seen]
            at += self.length_at[seen]
        first_part = np.cumsum(parts) - parts
        place = np.arange(len(at)) - np.repeat(first_part, parts)  # number of the part in its document
        left = np.repeat(n_tokens, parts) - place * CHECKPOINT_TOKENS
        return out.T[np.arange(CHECKPOINT_TOKENS) < left[:, None]]


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
    used = np.flatnonzero(total)
    yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["id", "n"])


def _file_bounds(tokens: DataFrame, files: int) -> list:
    """The greatest document id of each file but the last, when ids are dealt over files by ranges.

    Spark samples only the ids for this. Dealing the encoded documents by ranges would encode them twice,
    once for the sample.
    """
    dealt = tokens.select("doc_id").where("doc_id is not null").repartitionByRange(files, "doc_id")
    last = dealt.groupBy(F.spark_partition_id()).agg(F.max("doc_id").alias("last")).toPandas()["last"]
    return sorted(last)[:-1]


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the file and count the tokens before each document in it."""
    before, shard = 0, TaskContext.get().partitionId()
    for batch in batches:
        ends = before + np.cumsum(batch.column("n_tokens").to_numpy())
        starts = ends - batch.column("n_tokens").to_numpy()
        before = int(ends[-1]) if len(ends) else before
        yield batch.append_column("shard", pa.array(np.full(len(ends), shard, np.int32))).append_column("start", pa.array(starts))


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write ``(doc_id, ids)`` rows as a token file; ``ids`` are little-endian 32-bit integers.

    The code comes from the counts of all ids. ``tokens`` is read three times, so pass a written
    table. Only the counts pass through the driver, one row per id of the vocabulary. Repeated
    document ids follow each other. An empty table gives a token file without documents.
    """
    spark = tokens.sparkSession
    counts = tokens.mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    lengths = code_lengths(counts["n"].to_numpy(np.int64))
    code = Code(counts["id"].to_numpy(np.int64), lengths)
    rows = [(int(i), int(n)) for i, n in zip(counts["id"], lengths)]
    spark.createDataFrame(rows, "id long, length int").coalesce(1).write.parquet(f"{path}/code")

    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = _file_bounds(tokens, files)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # documents without an id come first
            file = [0 if doc_id is None else bisect_left(bounds, doc_id) for doc_id in batch.column("doc_id").to_pylist()]
            arrays = [np.frombuffer(ids.as_buffer(), "<u4") for ids in batch.column("ids")]
            packed = [code.encode(ids) for ids in arrays]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([len(ids) for ids in arrays], pa.int64()),
                 pa.array([p[0] for p in packed], pa.binary()), pa.array([p[1] for p in packed], pa.binary()), pa.array(file, pa.int32())],
                names=["doc_id", "n_tokens", "bits", "checkpoints", "file"])

    schema = f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, n_tokens long, bits binary, checkpoints binary"
    blocks = tokens.mapInArrow(encode, f"{schema}, file int").repartitionById(files, F.col("file")).sortWithinPartitions("doc_id")
    blocks.drop("file").mapInArrow(_place, f"{schema}, shard int, start long").write.parquet(f"{path}/blocks")


def _decoder(code: Code) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n_tokens").to_numpy()
            group = (np.cumsum(n) - n) // BATCH_TOKENS  # documents decoded together
            for part in np.split(np.arange(len(n)), np.flatnonzero(np.diff(group)) + 1):
                if not len(part):
                    continue
                rows = batch.slice(part[0], len(part))
                ids = code.decode(rows.column("bits").to_pylist(), rows.column("checkpoints").to_pylist(), n[part])
                offsets = np.concatenate([[0], np.cumsum(n[part])]) * 4
                texts = pa.Array.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.record_batch(
                    [rows.column("doc_id"), rows.column("shard"), rows.column("start"), texts.cast(pa.binary())],
                    names=["doc_id", "shard", "start", "ids"])

    return decode


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in a token file.

    ``start`` counts the tokens of all documents before it, over all files.
    """
    lengths = spark.read.parquet(f"{path}/code").toPandas()
    code = Code(lengths["id"].to_numpy(np.int64), lengths["length"].to_numpy(np.int64))
    blocks = spark.read.parquet(f"{path}/blocks")
    # one row per file, so the running total over files is small enough to send to all tasks
    files = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    documents = blocks.mapInArrow(
        _decoder(code), f"doc_id {blocks.schema['doc_id'].dataType.simpleString()}, shard int, start long, ids binary")
    return documents.join(F.broadcast(files.select("shard", before.alias("before"))), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")
