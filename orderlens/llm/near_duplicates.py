"""Near-duplicate documents by bottom-k MinHash sketches, confirmed on full shingle sets.

One hash function numbers all word shingles. A document's sketch is its ``k`` smallest shingle
hashes. Documents with the same shingle set count as one. Sketch values and the documents that
retain them form inverted lists:

* Two sets as similar as asked for share at least ``_shared(...)`` sketch values (but for a
  chance below one in a billion), so they meet in the lists of their rarer values alone. Values of
  common passages and phrases stay out unless they make up about half of a document.
* In each list, documents are compared with one hub first. Documents that this ties together are
  one class from then on, and only different classes of a list are compared with each other. So a
  large group of copies costs one comparison a document, and no link between texts is lost.
* Lists in which many documents stay outside the largest class hold variants that are alike, but
  not enough. Sketches are too coarse there. These documents meet again in lists of their rarest
  shingles, taken from the full sets: similar sets share one of them, and its rank in both bounds
  what the sets can have in common.
* An estimate from the sketch of the union drops most dissimilar pairs. The others are compared
  on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.hashing import SPACED_WORDS, find_words, mix, run_hashes, small_slices
from orderlens.llm.staging import staged

SKETCH_VALUES = 48
MISS_CHANCE = 1e-9
#: Documents outside a list's largest class that are compared with the whole list.
FEW_OTHERS = 8


@lru_cache
def _shared(k: int, percent: int) -> int:
    """Sketch values that two sets of at least this similarity share, but for ``MISS_CHANCE``."""
    p, tail = percent / 100, 0.0
    for n in range(k + 1):
        tail += comb(k, n) * p**n * (1 - p) ** (k - n)
        if tail > MISS_CHANCE:
            return max(1, n)
    return k


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    words = find_words(texts, SPACED_WORDS)
    sets = []
    n = np.diff(words.first)
    firsts = np.repeat(words.first[:-1], np.maximum(n - width + 1, np.minimum(n, 1)))
    counts = np.maximum(n - width + 1, np.minimum(n, 1))
    ends_of = np.cumsum(counts)
    starts = firsts + np.arange(len(firsts)) - np.repeat(ends_of - counts, counts)
    ends = np.minimum(starts + width, np.repeat(words.first[1:], counts))
    hashes = run_hashes(words.hashes, starts, ends).view(np.int64)
    for first, last in zip(ends_of - counts, ends_of):
        sets.append(np.unique(hashes[first:last]))
    return sets


def _sketch(docs: DataFrame, width: int, k: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            sets = _shingle_sets(batch.column("text"), width)
            # two sums name the set; equal sets have equal sums
            sums = [(int(s.sum()), int(mix(s.view(np.uint64)).sum().astype(np.int64))) for s in sets]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([s[0] for s in sums], pa.int64()),
                 pa.array([s[1] for s in sums], pa.int64()), pa.array([s[:k] for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "sum_a", "sum_b", "sketch"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, sum_a long, sum_b long, sketch array<long>")


def _full_sets(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """``(doc_id, shingles)`` of the documents that ``members`` names."""
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(_shingle_sets(batch.column("text"), width), pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    chosen = docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    return staged(chosen.mapInArrow(full_sets, "doc_id long, shingles array<long>"), "shingle-sets")


def _mixed_lists(entries: DataFrame) -> DataFrame:
    """Entries of the lists that hold several classes, with the number of ``others`` outside the largest one."""
    by_class = entries.groupBy("value", "class").agg(F.count("*").alias("n"))
    mixed = by_class.groupBy("value").agg(
        F.max_by("class", F.struct("n", "class")).alias("main"), (F.sum("n") - F.max("n")).alias("others")).where("others > 0")
    return entries.join(mixed, "value").withColumn("in_main", F.col("class") == F.col("main")).drop("main")


def _across_classes(members: DataFrame, condition: str = "true") -> DataFrame:
    """Pairs ``a > b`` from different classes of a list; the condition compares the entries ``x`` and ``y``."""
    pairs = members.where("not in_main").alias("x").join(
        members.alias("y"), F.expr(f"x.value = y.value and x.class <> y.class and (y.in_main or x.doc_id > y.doc_id) and {condition}"))
    return pairs.select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct()


def _pairs_by_rare_shingles(members: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of ``(doc_id, class)`` rows whose full sets can be similar enough.

    With shingles ranked from rare to common, two similar sets share one of their first ones. From
    the first shared one on, both sets must have as many shingles left as they need in common.
    """
    sets = _full_sets(docs, members, width).withColumn("row", F.xxhash64("shingles")).dropDuplicates(["doc_id", "row"])
    values = staged(sets.select("doc_id", "row", F.explode("shingles").alias("value")), "shingles")
    uses = values.groupBy("value").agg(F.count("*").alias("uses"))
    ranked = values.join(uses, "value").groupBy("doc_id", "row").agg(F.array_sort(F.collect_list(F.struct("uses", "value"))).alias("ranked"))
    first = F.expr(f"slice(ranked, 1, int(size(ranked) - ceil(size(ranked) * {percent} / 100) + 1))")
    entries = ranked.select("doc_id", F.size("ranked").alias("size"), F.posexplode(first).alias("rank", "entry")).where("entry.uses > 1").select(
        "doc_id", "entry.value", "size", (F.col("size") - F.col("rank")).alias("left"))
    return _across_classes(
        staged(_mixed_lists(entries.join(members, "doc_id")), "rare-shingles"), f"least(x.left, y.left) * {100 + percent} >= (x.size + y.size) * {percent}")


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, k: int, percent: int) -> DataFrame:
    """Those ``(a, b)`` pairs whose full shingle sets are similar enough."""
    def both(columns: str, table: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            right = table.select(F.col("doc_id").alias(side), F.struct(*table.columns).alias(f"of_{side}"))
            pairs_with = (pairs if side == "a" else pairs_with).join(right, side)
        return pairs_with.select("a", "b", *(F.col(f"of_{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in columns.split()))

    near = both("sketch", sets).withColumn("least", F.expr(f"slice(array_sort(array_union(sketch_a, sketch_b)), 1, {k})")).where(
        f"""size(array_intersect(least, array_intersect(sketch_a, sketch_b)))
            >= if(size(least) < {k}, size(least) * {percent} / 100, {_shared(k, percent)})""")
    pairs = staged(near.select("a", "b"), "near-pairs")

    shingles = _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), width)
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return both("shingles", shingles).select(
        "a", "b", common.alias("common"), (F.size("shingles_a") + F.size("shingles_b") - common).alias("either")).where(
        f"100L * common >= {percent}L * either").select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80,
                    k: int = SKETCH_VALUES) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are runs without ASCII white space, with A-Z lower-cased. A text with fewer words than
    ``width`` is one shingle; a null or empty text has none and is linked with nothing. Returns one
    row per document: ``doc_id, n_shingles, component_id`` (the smallest id that links lead to,
    itself included) and ``kept`` (whether that is the document's own id). Ids are integers; rows
    that repeat an id are one document each in the result and share its component.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = staged(_sketch(docs, width, k), "sketches")
    same = ["n_shingles", "sum_a", "sum_b"]
    sets = staged(
        sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.min_by("sketch", "doc_id").alias("sketch")), "sets")

    # inverted lists of the rarer sketch values, without values that one set alone has
    values = sets.select("doc_id", F.explode("sketch").alias("value"))
    lists = values.groupBy("value").agg(F.count("*").alias("uses")).where("uses > 1")
    shared = F.expr(f"if(size(used) * 100 < {k * percent}, ceil(size(used) * {percent} / 100), {_shared(k, percent)})")
    entries = (
        values.join(lists, "value", "left").groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(1)).alias("uses"), "value"))).alias("used"))
        .select("doc_id", F.explode(F.slice("used", F.lit(1), (F.size("used") - shared + 1).cast("int"))).alias("entry"))
        .where("entry.uses > 1").select("doc_id", "entry.value"))
    entries = staged(entries, "entries")

    hubs = entries.groupBy("value").agg(F.min("doc_id").alias("b"))
    first = entries.join(hubs, "value").where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct()
    links = staged(_confirmed(staged(first, "pairs"), sets, docs, width, k, percent), "links")
    classes = connected_components(links).select(F.col("node").alias("doc_id"), F.col("root").alias("class"))

    # lists that still hold several classes: members of all but the largest class meet the others
    classed = entries.join(classes, "doc_id", "left").select("value", "doc_id", F.coalesce("class", "doc_id").alias("class"))
    members = staged(_mixed_lists(classed), "members")
    crowded = staged(members.where(F.col("others") > FEW_OTHERS).select("doc_id", "class").distinct(), "crowded")
    second = _across_classes(members.where(F.col("others") <= FEW_OTHERS)).union(_pairs_by_rare_shingles(crowded, docs, width, percent)).distinct()
    more = _confirmed(staged(second.join(first, ["a", "b"], "left_anti"), "pairs"), sets, docs, width, k, percent)

    roots = connected_components(links.union(more)).select(F.col("node").alias("set_id"), "root")
    of_set = sets.select(*same, F.col("doc_id").alias("set_id")).join(roots, "set_id", "left").select(
        *same, F.coalesce("root", "set_id").alias("component_id"))
    return sketches.join(of_set, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))
