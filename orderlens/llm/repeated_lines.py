"""Removal of passages that already stood earlier, found by winnowing.

All runs of a few words (grams) are hashed. The gram with the least hash among the first ones of each
passage of ``min_words`` words is its fingerprint, so copies of a passage share one, wherever lines break and
whatever surrounds them. Neighbouring passages with one fingerprint form a stretch:

* Fingerprints that occur once rule out most of the text.
* A stretch that stood earlier as a whole goes. This settles everything but the edges of copies.
* Stretches that share a fingerprint and differ are compared passage by passage, so that copies
  are found to the word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.columns import free_names
from orderlens.llm.staging import staged

MIN_WORDS = 50
_SPACE = " \t\n\r\x0B\f"
#: Low bits of a gram's hash that give way to its position, so that each place has its own value. No text has more words.
_PLACE = (1 << 30) - 1


def _gram_words(min_words: int) -> int:
    return max(1, min_words // 6)


def _over_runs(table: DataFrame, column: str, length: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Combine each value of an array with the ``length - 1`` after it, in steps that double the reach.

    The last ``length - 1`` values of the result cover what is left.
    """
    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        table = table.withColumn(column, F.zip_with(column, F.slice(column, step + 1, F.size(column)), lambda a, b: combine(a, b)))
        reach += step
    return table


def _with_grams(docs: DataFrame, min_words: int) -> DataFrame:
    """Replace the text by ``grams``, the hash of the gram at each word."""
    words = F.split(F.btrim("text", F.lit(_SPACE)), f"[{_SPACE}]+")
    hashed = docs.withColumn("grams", F.transform(words, lambda word: F.xxhash64(word))).drop("text")
    return _over_runs(hashed, "grams", _gram_words(min_words), F.xxhash64)


def _passage(at: str, min_words: int) -> str:
    """SQL for the hash of the passage that starts at a word."""
    gram = _gram_words(min_words)
    return f"xxhash64({', '.join(f'get(grams, {at} + {i})' for i in [*range(0, min_words - gram, gram), min_words - gram])})"


def _stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """First passage, number of passages, fingerprint and content hash of each stretch."""
    window = 1 << (min_words - _gram_words(min_words) + 1).bit_length() - 1  # a power of two takes the fewest steps
    least = _with_grams(docs, min_words).withColumn("least", F.expr(f"transform(grams, (gram, i) -> (gram & {~_PLACE}L) | i)"))
    least = _over_runs(least, "least", window, F.least)
    # neighbouring passages share their least gram until a lesser one comes in or it drops out
    least = least.withColumn("least", F.expr(f"array_distinct(slice(least, 1, greatest(size(grams) - {min_words - 1}, 0)))"))
    firsts = least.withColumn("firsts", F.expr(f"""
        transform(least, (gram, k) -> cast(case
            when k = 0 then 0
            when gram < get(least, k - 1) then (gram & {_PLACE}) - {window - 1}
            else (get(least, k - 1) & {_PLACE}) + 1 end as int))"""))
    return firsts.select("doc_id", F.expr(f"""
        inline(transform(
            transform(firsts, (first, k) -> named_struct(
                'first', first, 'n', coalesce(get(firsts, k + 1), size(grams) - {min_words - 1}) - first,
                'print', get(grams, cast(get(least, k) & {_PLACE} as int)))),
            s -> named_struct(
                'first', s.first, 'n', s.n, 'print', s.print,
                'content', xxhash64(s.n, {_passage('s.first', min_words)}, {_passage('s.first + s.n - 1', min_words)}))))"""))


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, start, end)`` word spans that cover all passages of ``min_words`` words that stood earlier."""
    stretches = staged(_stretches(docs, min_words), "stretches")
    twice = stretches.groupBy("print").agg(F.count("*").alias("uses")).where("uses > 1").select("print")
    shared = staged(stretches.join(twice, "print"), "shared-stretches")

    contents = shared.groupBy("print", "content").agg(F.min(F.struct("doc_id", "first")).alias("earliest"))
    placed = staged(shared.join(contents, ["print", "content"]).withColumn(
        "copy", F.expr(f"doc_id <> earliest.doc_id or first >= earliest.first + {min_words}")), "placed-stretches")
    whole = placed.where("copy").select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("n") + (min_words - 1)).alias("end"))

    # the earliest stretches of each content, and those that overlap them, may hold passages of other contents
    differing = contents.groupBy("print").agg(F.count("*").alias("contents")).where("contents > 1").select("print")
    by_doc = placed.where("not copy").join(differing, "print", "left_semi").groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("open"))
    passages = staged(_with_grams(docs.join(by_doc, "doc_id"), min_words).select("doc_id", F.expr(f"""
        inline(flatten(transform(open, s -> transform(
            sequence(s.first, s.first + s.n - 1), i -> named_struct('start', i, 'passage', {_passage('i', min_words)})))))""")), "passages")
    earliest = passages.groupBy("passage").agg(F.min(F.struct("doc_id", "start")).alias("earliest"), F.count("*").alias("uses")).where("uses > 1")
    single = passages.join(earliest, "passage").where(f"doc_id <> earliest.doc_id or start >= earliest.start + {min_words}")
    return whole.union(single.select("doc_id", "start", (F.col("start") + min_words).alias("end")))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Cut out all passages of at least ``min_words`` words that stood before, in any document.

    "Before" goes by document id, then by place. Words are runs without white space; passages match
    if their words are equal, so they may start, end and break anywhere in lines. Copies that overlap
    the first one stay. The white space before a passage goes with it, at the start of a text that
    after it. All columns are kept, and ``text`` alone changes. Null and empty texts stay as they are,
    and so do rows with a null id. Document ids must be unique.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = repeated_spans(texts, min_words).withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0)))
    spans = spans.select("doc_id", F.greatest("start", "covered").alias("start"), "end").where("start < end")
    gone = spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("gone"))
    # a flag for each word up to the last removed one, so that long documents take linear time
    flagged = F.expr("""
        flatten(transform(gone, (s, i) -> concat(
            array_repeat(cast(null as boolean), s.start - if(i = 0, 0, gone[i - 1].end)), array_repeat(true, s.end - s.start))))""")
    of_doc, flags = free_names(docs, "of_doc", "flags")
    gone = gone.select(F.col("doc_id").alias(of_doc), flagged.alias(flags))
    words = F.regexp_extract_all(text_col, F.lit(f"[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++"), F.lit(0))
    pairs = F.zip_with(words, flags, lambda word, flag: F.struct(word.alias("word"), flag.alias("gone")))
    left = F.array_join(F.transform(F.filter(pairs, lambda p: p.gone.isNull()), lambda p: p.word), "")
    left = F.when(F.col(flags)[0], F.ltrim(left, F.lit(_SPACE))).otherwise(left)
    changed = docs.join(gone, docs[id_col] == F.col(of_doc), "left")
    return changed.withColumn(text_col, F.when(F.col(flags).isNull(), F.col(text_col)).otherwise(left)).select(*docs.columns)
