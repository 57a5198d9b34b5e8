"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents that the stage before kept, and the folder with the other
tables (``labels``, ``benchmark``). All stages but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import contamination, near_duplicates, packing, quality, repeated_lines, tokens
from orderlens.llm.columns import free_names
from orderlens.llm.staging import staged


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """Replace the text by another column and bring the number of characters up to date."""
    changed = docs.withColumn("text", F.col(text))
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold."""
    model = quality.train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    poor = quality.score_quality(docs, model).where(F.col("score") < quality.KEEP_FROM)
    return docs.join(poor, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that stood earlier, in any document."""
    return _with_text(repeated_lines.remove_repeated_lines(docs), "text").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    copies = near_duplicates.near_duplicates(docs).where("not kept")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that share ten words in a row with a benchmark item."""
    found = contamination.find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    (changed,) = free_names(docs, "changed")
    clean = found.where("n_hit > 0").select("doc_id", F.col("clean_text").alias(changed))
    joined = docs.join(clean, "doc_id", "left").withColumn(changed, F.coalesce(changed, "text"))
    return _with_text(joined, changed).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut documents into pieces of at most 1,024 tokens and pack these into sequences.

    One row per piece: its place in the cleaned document (``piece``, ``start``, ``length``), its token
    ``ids`` as 4-byte integers, and its place in the packing (``sequence_id``, ``offset``).
    """
    ids = tokens.with_token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], tokens.BYTE_BPE))
    # a key of its own for each piece, as document ids may be null or repeated; written, it stays the same
    pieces = staged(packing.token_pieces(ids).withColumn("_row", F.monotonically_increasing_id()), "token-pieces")
    packed = packing.pack_pieces(pieces.drop("ids"))
    return packed.join(pieces.select("_row", "ids"), "_row").select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``documents``, each on the written result of the one before."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
