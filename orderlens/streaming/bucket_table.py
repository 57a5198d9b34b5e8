"""A Parquet table that a stream keeps up to date bucket by bucket.

Rows are dealt into buckets by a hash of their key. Each batch writes the new contents of the buckets it
touches to a folder of its own (``batch_id=N/bucket=B``), and readers take the newest finished copy of every
bucket. So a batch costs in proportion to the buckets it touches, a stop at any point leaves the whole table
as it was before, and a batch applied again replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Buckets of a table. Choose more for larger tables, so that a bucket stays below about a gigabyte.
BUCKETS = 16


class BucketTable:
    """One table below ``path``. ``key`` and ``buckets`` must stay the same for as long as the table lives."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: tuple[str, ...], buckets: int = BUCKETS):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets
        self.schema = StructType.fromDDL(schema)
        self._written: set[str] = set()

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def _glob(self, pattern: str) -> list:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [status.getPath() for status in files.globStatus(folder) or []]

    def _copies(self, before: int | None = None) -> dict[int, list[tuple[int, str]]]:
        """The finished copies of each bucket, oldest first, of batches before the given one."""
        number = lambda folder: int(folder.getName().split("=")[1])
        finished = {number(mark.getParent()) for mark in self._glob("batch_id=*/_SUCCESS")}
        copies: dict[int, list[tuple[int, str]]] = {}
        for folder in self._glob("batch_id=*/bucket=*"):
            batch = number(folder.getParent())
            if batch in finished and (before is None or batch < before):
                copies.setdefault(number(folder), []).append((batch, folder.toString()))
        return {bucket: sorted(found) for bucket, found in copies.items()}

    def read(self, buckets: set[int] | None = None, before: int | None = None) -> DataFrame:
        """The table, or some of its buckets, as it stands or as it stood before a batch."""
        newest = [found[-1][1] for bucket, found in self._copies(before).items() if buckets is None or bucket in buckets]
        if not newest:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*newest)

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Replace the buckets that occur in ``rows``, which must hold their whole contents.

        The copy before the last one of each bucket is removed if this object wrote it, so a long-running
        stream keeps two copies at most.
        """
        dealt = rows.select(*self.schema.fieldNames(), self.bucket().alias("bucket"))
        # large buckets are split over several tasks and files, small ones share a task
        dealt.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/batch_id={batch_id}")
        for found in self._copies().values():
            for batch, folder in found[:-2]:
                if folder in self._written:
                    self._remove(folder)
            self._written.update(folder for batch, folder in found if batch == batch_id)

    def _remove(self, folder: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._written.discard(folder)


def touched(rows: DataFrame, bucket: Column) -> set:
    """The buckets that occur in some rows, or pairs of them: their number is bounded by that of the buckets."""
    return {row[0] for row in rows.select(bucket).distinct().collect()}
