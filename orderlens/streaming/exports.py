"""Order exports as a stream: typed once per exported row, restart-safe.

Every job reads the export table as a file stream with the declared raw
schema, types each row (no outlier cap: a stream has no final quantile),
and drops repeated ``(source_file, export_row)`` keys with a stateful
``dropDuplicates``. Rows are accepted however late they arrive, so the
de-duplication state is kept for all keys; on a large cluster use the
RocksDB state store provider. Sinks are checkpointed. Jobs that write per
micro-batch overwrite that batch's own folder (``batch_id=N``), so a batch
replayed after a restart replaces its earlier output instead of doubling it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.aggregates import money_sum
from orderlens.functions.text import canonical_platform, plain_decimal
from orderlens.functions.timestamps import with_export_time
from orderlens.operators import cleaning, roster
from orderlens.sources.tables import ORDER_EXPORTS_SCHEMA, check_columns
from orderlens.streaming.bucket_table import BUCKETS, BucketTable, touched

KEY = ("source_file", "export_row")

INGEST_COLUMNS = ("source_file", "export_row", "ingested_at", "customer_id", "platform", "order_number",
                  "ordered_time", "delivered_time", "total_paid", "food_cost", "delivery_time_bad",
                  "delivery_minutes", "order_date")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hp).isDirectory()


def read_export_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The order export table as a file stream with the declared raw schema."""
    path = check_columns(spark, data_dir, "order_exports", ORDER_EXPORTS_SCHEMA)
    reader = spark.readStream.schema(ORDER_EXPORTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A single-file table: stream its folder, limited to that file name.
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def type_exports(raw: DataFrame, fill_platform_by_row: bool = True) -> DataFrame:
    """Row-level typing of exports: times, delivery checks, amounts and the platform.

    A null platform takes the file name row by row (unless switched off), and
    no outlier cap applies, so only a bad delivery time is nulled.
    """
    df = raw
    if fill_platform_by_row:
        df = df.withColumn("platform", F.coalesce(F.col("platform"), cleaning.file_label(F.col("source_file"))))
    df = with_export_time(with_export_time(df, "ordered_time"), "delivered_time")
    df = cleaning.delivery_time_checks(df)
    return (df.withColumn("total_paid", plain_decimal(F.col("total_paid")))
              .withColumn("food_cost", plain_decimal(F.col("food_cost")))
              .withColumn("order_date", F.to_date("ordered_time")))


def unique_typed_exports(stream: DataFrame) -> DataFrame:
    """Typed export rows, each ``(source_file, export_row)`` once across all batches."""
    return type_exports(stream.dropDuplicates(list(KEY))).select(*INGEST_COLUMNS)


def run_to_completion(writer, available_now: bool = True):
    """Start a stream writer, process everything available, and wait for it."""
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    return query


def ingest_exports(spark: SparkSession, data_dir: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append typed, de-duplicated export rows to a Parquet table (exactly once)."""
    stream = unique_typed_exports(read_export_stream(spark, data_dir))
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    run_to_completion(writer)
    return spark.read.schema(stream.schema).parquet(table_dir)


def _batch_writer(out_dir: str, transform: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def daily_spend_updates(stream: DataFrame) -> DataFrame:
    """Running per-person daily counts and spend (a stateful aggregation)."""
    dated = stream.where(F.col("order_date").isNotNull())
    return dated.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("rows"), money_sum(F.col("total_paid")).alias("total_spend"),
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"))


DAILY_SPEND_SCHEMA = (
    "customer_id bigint, order_date date, rows bigint, total_spend double, first_ingested_at timestamp_ntz, last_ingested_at timestamp_ntz")


def maintain_daily_spend(spark: SparkSession, data_dir: str, out_dir: str, checkpoint_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep per-person daily spend up to date; return the current table.

    The aggregation runs in update mode, so each micro-batch holds only the groups it changed, with their
    full new values. They are written once (``updates``) and then replace their older values in the buckets
    of the current table (``current``), so reading it costs the same after any number of batches.
    """
    key = ("customer_id", "order_date")
    table = BucketTable(spark, f"{out_dir}/current", DAILY_SPEND_SCHEMA, key)
    log = _batch_writer(f"{out_dir}/updates", lambda batch: batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        log(batch, batch_id)
        changed = spark.read.schema(DAILY_SPEND_SCHEMA).parquet(f"{out_dir}/updates/batch_id={batch_id}")
        stored = table.read(touched(changed, table.bucket()), before=batch_id)
        table.write(batch_id, stored.join(changed, list(key), "left_anti").unionByName(changed))

    updates = daily_spend_updates(unique_typed_exports(read_export_stream(spark, data_dir, files_per_batch)))
    run_to_completion(updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(merge))
    return table.read()


def enrich_stream_batches(spark: SparkSession, data_dir: str, shifts: DataFrame, out_dir: str,
                          checkpoint_dir: str) -> DataFrame:
    """Attach roster context to each arriving timed order; return all enriched rows.

    Each micro-batch is matched against the whole shifts table with the same
    batch logic as the roster enrichment, and appended under its batch id.
    """
    stream = unique_typed_exports(read_export_stream(spark, data_dir))

    def enrich(batch: DataFrame) -> DataFrame:
        timed = batch.where(F.col("ordered_time").isNotNull()).select(
            "source_file", "export_row", "customer_id", "ordered_time")
        return roster.enrich_with_roster(timed, shifts).select(
            "source_file", "export_row", "customer_id", "ordered_time", "shift_type", "shift_start_dt",
            "shift_end_dt", "work_hours", "is_workday")

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(_batch_writer(out_dir, enrich))
    run_to_completion(writer)
    return spark.read.parquet(out_dir).drop("batch_id")


VERSIONS_SCHEMA = (
    "customer_id bigint, platform string, order_number string, source_file string, export_row bigint, "
    "ingested_at timestamp_ntz, order_status string, total_paid double, ordered_time timestamp_ntz, file_named boolean")
CURRENT_ORDERS_SCHEMA = (
    "customer_id bigint, platform string, order_number string, source_file string, export_row bigint, "
    "ingested_at timestamp_ntz, order_status string, total_paid double, ordered_time timestamp_ntz, versions bigint")
FILES_SCHEMA = "source_file string, file_named boolean, buckets array<int>"


def current_orders(versions: DataFrame) -> DataFrame:
    """One current row per platform order: the latest ingested version.

    Rows without a platform take their file's name if no row of the file names one (``file_named`` is false).
    Ties go to the greatest ``source_file``, then ``export_row``. ``versions`` counts the exported rows seen
    for the order.
    """
    key = ["customer_id", "platform", "order_number"]
    label = F.when(~F.col("file_named"), cleaning.file_label(F.col("source_file")))
    named = versions.withColumn("platform", canonical_platform(F.coalesce("platform", label)))
    return (named.groupBy(*key)
                    .agg(F.max_by(F.struct("source_file", "export_row", "ingested_at", "order_status",
                                           "total_paid", "ordered_time"),
                                  F.struct("ingested_at", "source_file", "export_row")).alias("_v"),
                         F.count(F.lit(1)).alias("versions"))
                    .select(*key, "_v.*", "versions"))


class OrderMerge:
    """Merges export batches into a table of current orders.

    Three tables lie below ``out_dir``, each in buckets of which a batch rewrites only those it touches:

    * ``current``: one row per platform order, for readers;
    * ``versions``: every exported row of these orders once, so that copies aren't counted again;
    * ``files``: whether a file names a platform, and the buckets that hold its rows without one. When the
      first named row of a file arrives late, the file's earlier rows lose the platform taken from its name.
    """

    def __init__(self, spark: SparkSession, out_dir: str, buckets: int = BUCKETS):
        key = ("customer_id", "order_number")
        self.current = BucketTable(spark, f"{out_dir}/current", CURRENT_ORDERS_SCHEMA, key, buckets)
        self.versions = BucketTable(spark, f"{out_dir}/versions", VERSIONS_SCHEMA, key, buckets)
        self.files = BucketTable(spark, f"{out_dir}/files", FILES_SCHEMA, ("source_file",), buckets)

    def merge_files(self, batch: DataFrame, changed: set[int], batch_id: int) -> tuple[DataFrame, set[int]]:
        """Bring the changed buckets of the files table up to date.

        Returns the batch's files that name a platform, and the buckets with earlier rows of files that do so
        for the first time.
        """
        waiting = F.when(F.col("platform").isNull() & F.col("order_number").isNotNull(), self.versions.bucket())
        arrived = batch.groupBy("source_file").agg(
            (F.count("platform") > 0).alias("file_named"), F.collect_set(waiting).alias("buckets"))
        stored = self.files.read(changed, before=batch_id)
        self.files.write(batch_id, stored.unionByName(arrived).groupBy("source_file").agg(
            F.bool_or("file_named").alias("file_named"), F.array_distinct(F.flatten(F.collect_list("buckets"))).alias("buckets")))
        named = self.files.read(changed, before=batch_id + 1).where("file_named")
        reopened = stored.where("not file_named").join(named.select("source_file"), "source_file", "left_semi")
        return named.select("source_file", F.lit(True).alias("now_named")), touched(reopened, F.explode("buckets"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch of raw export rows. Applying it again changes nothing."""
        numbered = batch.where(F.col("order_number").isNotNull())
        pairs = touched(batch, F.struct(self.files.bucket(), F.when(F.col("order_number").isNotNull(), self.versions.bucket())))
        named, reopened = self.merge_files(batch, {of_file for of_file, _ in pairs}, batch_id)
        arrived = type_exports(numbered, fill_platform_by_row=False).withColumn("file_named", F.lit(False))
        buckets = {of_order for _, of_order in pairs if of_order is not None} | reopened
        rows = (self.versions.read(buckets, before=batch_id).unionByName(arrived.select(*self.versions.schema.fieldNames()))
                .dropDuplicates(list(KEY)).join(named, "source_file", "left"))
        self.versions.write(batch_id, rows.withColumn("file_named", F.col("file_named") | F.coalesce("now_named", F.lit(False))))
        self.current.write(batch_id, current_orders(self.versions.read(buckets, before=batch_id + 1)))


def merge_export_batches(spark: SparkSession, data_dir: str, out_dir: str, checkpoint_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Merge arriving export batches into the current-orders table; return it.

    ``files_per_batch`` limits how many new files one batch takes.
    """
    merge = OrderMerge(spark, out_dir)
    stream = read_export_stream(spark, data_dir, files_per_batch)
    run_to_completion(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge.apply))
    return merge.current.read()
