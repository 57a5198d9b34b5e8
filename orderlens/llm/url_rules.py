"""Judging URLs by host and path rules with a sorted sweep.

A rule covers its host, all subdomains, and the paths that start with its own. With host labels
reversed (``net.example``), a rule's subdomains share its key, and its paths form one interval of
the sort order. Intervals of one host nest or are apart. So the sweep over rules and URL paths in
order needs the rule that began last and the rules around it: the stack of open intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the URLs of each host with rules are dealt into, so that a very common host is no
#: single task. Each part gets the host's rules.
PARTS = 64


def _lower(text: Column | str) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _reversed_labels(host: str) -> Column:
    return F.reverse(F.split(host, r"\."))


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's reversed host and path with the rules of that host whose interval holds it."""
    rules = rules.select(_lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict").where("host <> ''")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))  # "block" sorts after "allow"
    around = rules.select("host", F.col("path").alias("around"), F.struct(
        F.length("path").alias("depth"), "path", F.concat("host", "path").alias("rule"), "verdict").alias("open"))
    prefixes = rules.select("host", "path", F.explode(F.expr("transform(sequence(0, length(path)), n -> left(path, n))")).alias("around"))
    return prefixes.join(around, ["host", "around"]).groupBy("host", "path").agg(F.array_sort(F.collect_list("open")).alias("stack")).select(
        F.array_join(_reversed_labels("host"), ".").alias("key"), "path", "stack")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """The longest fitting rule of each URL and its verdict, or ``default`` where no rule fits.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). The host of a URL
    follows the first ``://`` and ends at ``/``, ``?`` or ``#``, with A-Z lower-cased; the path follows
    up to ``?`` or ``#``. Both are empty for a null URL and one without ``://``. Returns ``page_id, host,
    path, rule, verdict``, a row for each row of ``pages``; ``rule`` is null where none fits. Of rules
    with the same host and path, ``block`` wins; of fitting rules equally long, the one that sorts last.
    """
    parts = r"://([^/?#]*)([^?#]*)"
    pages = pages.select(
        F.col(id_col).alias("page_id"), F.coalesce(_lower(F.regexp_extract(url_col, parts, 1)), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(url_col, parts, 2), F.lit("")).alias("path"))
    stacks = _rule_stacks(rules)
    # host names have at most 127 labels, so these are few numbers
    depths = sorted(r[0] for r in stacks.select(F.size(F.split("key", r"\."))).distinct().collect())

    # each URL joins the sweep of every host suffix that has rules
    suffixes = F.transform(
        F.filter(F.lit(depths).cast("array<int>"), lambda n: n <= F.size("labels")), lambda n: F.array_join(F.slice("labels", F.lit(1), n), "."))
    urls = pages.where("host <> ''").select("host", "path").distinct().withColumn("labels", _reversed_labels("host"))
    urls = urls.select("host", "path", F.explode(suffixes).alias("key")).join(stacks.select("key").distinct(), "key", "left_semi")

    begun = stacks.select(
        "key", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"), "path", F.lit(None).cast("string").alias("host"), "stack")
    met = urls.select("key", F.pmod(F.xxhash64("host", "path"), F.lit(PARTS)).cast("int").alias("part"), "path", "host")
    sweep = Window.partitionBy("key", "part").orderBy("path", F.col("host").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    swept = begun.unionByName(met, allowMissingColumns=True).withColumn("open", F.last("stack", ignorenulls=True).over(sweep))
    found = swept.where("host is not null").select(
        "host", "path", F.explode(F.slice(F.reverse(F.filter("open", lambda r: F.col("path").startswith(r["path"]))), 1, 1)).alias("open"))
    best = found.groupBy("host", "path").agg(F.max(F.struct(F.length("open.rule"), "open.rule", "open.verdict")).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
