"""Jobs that prepare text for language-model training, one function per result table.

Each takes a session and the folder with the Parquet tables ``documents``, ``labels``, ``pages``,
``benchmark`` and ``embeddings``, and returns a DataFrame. Vocabulary files are found in the folder
that the environment variable ``TOKENIZER_DIR`` names, unless another path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    contamination, language, near_duplicates, neighbours, packing, page_text, quality, repeated_lines, repeated_passages, token_files, tokens, url_rules)
from orderlens.llm.staging import staged
from orderlens.session import new_run_dir

#: Host, path and verdict of the rules for crawled pages.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], tokens.BYTE_BPE)


def token_file_index(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as a token file and list what reading it back gives.

    One row per document: ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    with the end id, and ``ids_crc32`` is the checksum of its ids as 32-bit integers.
    """
    ids = staged(tokens.with_token_ids(_table(spark, data_dir, "documents"), _vocabulary(vocabulary)), "token-ids")
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(ids, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of at most 1,024 tokens.

    One row per piece of a document: its place in the document (``piece``, ``start``, ``length``),
    the checksum of its ids, and its place in the packing (``sequence_id``, ``offset``).
    """
    ids = tokens.with_token_ids(_table(spark, data_dir, "documents"), _vocabulary(vocabulary))
    pieces = packing.token_pieces(ids).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(staged(pieces, "token-pieces"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85 % of their distinct three-word shingles.

    One row per document; ``kept`` marks the one that stands for its group.
    """
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), width=3, percent=85)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of each document that lie in ten-word windows of benchmark items.

    One row per document; ``items_sha256`` is the digest of the comma-joined ids of the items found.
    """
    found = contamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, data_dir: str, rules: list[tuple[str, str, str]] = URL_RULES) -> DataFrame:
    """Allow or block every crawled page by the longest rule that fits its URL."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), spark.createDataFrame(rules, "host string, path string, verdict string"))


def _remainder(n: int) -> Column:
    """A fixed split of documents into ``n`` parts, for held-out rows."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality; a quarter of the labels is held out of the training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.train_quality(docs, labels.where(_remainder(4) != 2))
    return quality.score_quality(docs, model).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents; a fifth of them is held out of the training."""
    docs = _table(spark, data_dir, "documents")
    prototypes = language.train_prototypes(docs.where(_remainder(5) != 0))
    return language.identify_languages(docs, prototypes).select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte strings that occur more than once in the documents.

    One row per document with what was removed and the digest of the remaining bytes.
    """
    return repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 50 words or more that stood earlier."""
    return repeated_lines.remove_repeated_lines(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page and its number of characters."""
    return page_text.extract_main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
