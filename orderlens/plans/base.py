"""Base tables that many jobs share, parsed once and written as Parquet.

Parsing damaged text is the costly part of every job, and Catalyst copies
derived expressions into pushed-down filters. So the jobs write each base
table (cleaned orders, the star schema, roster shifts, roster-enriched
orders, menu profiles) once, below the cluster's shared work folder
(``spark.checkpoint.dir``), and later stages read plain typed columns from
it. That cuts lineage (a lost executor recomputes from the written table),
gives later plans real column pruning and predicate pushdown, and lets
Spark size broadcasts of the small dimension tables from their file sizes.

Written tables are reused within a Spark application for as long as the
raw input is unchanged: the key includes each input's size, file count and
modification time.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import new_run_dir
from orderlens.sources.tables import table_path

_lock = threading.Lock()
_written: dict[tuple[str, str], DataFrame] = {}


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Size, file count and modification time of each input path, hashed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        status = fs.getFileStatus(hp)
        summary = fs.getContentSummary(hp)
        parts.append(f"{fs.makeQualified(hp).toString()}|{summary.getLength()}|{summary.getFileCount()}|"
                     f"{status.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()


def materialize(spark: SparkSession, name: str, inputs: list[str], build) -> DataFrame:
    """Write ``build()`` once per application and input state; return it read back."""
    key = (spark.sparkContext.applicationId, f"{name}:{input_fingerprint(spark, inputs)}")
    with _lock:
        table = _written.get(key)
    if table is None:
        path = new_run_dir(spark, name)
        build().write.mode("overwrite").parquet(path)
        table = spark.read.parquet(path)
        with _lock:
            _written[key] = table
    return table


class TableFolder:
    """A folder for the tables that a job writes; without one, a fresh folder in the shared work folder.

    Existing tables are left alone: writing one again is an error unless ``mode`` says otherwise.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None, job: str, mode: str = "errorifexists"):
        self.spark, self.path, self.mode = spark, (out_dir or new_run_dir(spark, job)).rstrip("/"), mode

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table whole and return it as written."""
        path = f"{self.path}/{name}"
        table.write.mode(self.mode).parquet(path)
        return self.spark.read.parquet(path)


def raw_inputs(data_dir: str, *names: str) -> list[str]:
    return [table_path(data_dir, n) for n in names]
