"""Keep the national rollup current while raw report files keep arriving.

The job reads the landing folder as a file stream with the declared raw
schema and folds each micro-batch into the stored rollup in ``foreachBatch``.

The rollup is partitioned by case type and month, and each partition is kept
in two versions, in the folders ``slot=0`` and ``slot=1``.  A batch is summed
per group once, added to the newest earlier version of each partition it
touches, and written over the other version.  So a batch reads and writes no
more than the partitions it touches however many came before it, and a batch
replayed after a failure still finds the version it started from and is never
counted twice.

No watermark is used and no streaming state is kept: rows for dates long
past still update their groups.  Sums of partial sums equal the full sums
(nulls skipped), and the largest code is the largest of the partial ones.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelseries.operators.rollup import ROLLUP_COLUMNS, ROLLUP_KEYS, national_daily
from panelseries.schemas import CASE_REPORTS
from panelseries.streaming.refresh import PARTITION_COLUMNS, partitions_of, with_month

VERSION_SCHEMA = T.StructType([
    T.StructField("country_region", T.StringType()), T.StructField("iso3166_1", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("total_cases", T.LongType()),
    T.StructField("new_cases", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("case_type", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("slot", T.IntegerType())])


def _found(error: AnalysisException) -> bool:
    return error.getCondition() != "PATH_NOT_FOUND"


def read_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """Both versions of every stored partition; no rows before the first batch."""
    try:
        return spark.read.schema(VERSION_SCHEMA).parquet(f"{table_path.rstrip('/')}/national_daily")
    except AnalysisException as error:
        if _found(error):
            raise
        return spark.createDataFrame([], VERSION_SCHEMA)


def apply_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Fold one micro-batch of raw rows into the stored rollup (idempotent).

    An empty case type counts as none, since a folder cannot tell them apart.
    """
    named = batch.withColumn("case_type", F.nullif(F.col("case_type"), F.lit("")))
    partial = with_month(national_daily(named)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = partitions_of(partial)
        if touched is None:
            return
        partition = Window.partitionBy(*PARTITION_COLUMNS)
        before = (read_versions(batch.sparkSession, table_path)
                  .where(touched & (F.col("batch_id") < batch_id))
                  .withColumn("newest", F.max("batch_id").over(partition))
                  .where(F.col("batch_id") == F.col("newest")).drop("batch_id", "newest"))
        merged = (before.unionByName(partial, allowMissingColumns=True).groupBy(*ROLLUP_KEYS, "month")
                  .agg(F.max("iso3166_1").alias("iso3166_1"), F.sum("total_cases").alias("total_cases"),
                       F.sum("new_cases").alias("new_cases"), F.max("slot").alias("slot")))
        (merged.withColumn("slot", F.coalesce(1 - F.max("slot").over(partition), F.lit(0)))
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .select(*VERSION_SCHEMA.names)
         .sortWithinPartitions(*PARTITION_COLUMNS, "slot", "country_region", "date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTITION_COLUMNS, "slot").parquet(f"{table_path.rstrip('/')}/national_daily"))
    finally:
        partial.unpersist()


def _text(spark: SparkSession, path: str) -> str | None:
    try:
        line = spark.read.text(path).first()
    except AnalysisException as error:
        if _found(error):
            raise
        return None
    return line and line[0]


def refuse_foreign(spark: SparkSession, table_path: str, checkpoint: str) -> None:
    """Raise ValueError if the table was begun with another checkpoint."""
    owner = _text(spark, f"{table_path.rstrip('/')}/owner")
    if owner and owner != _text(spark, f"{checkpoint.rstrip('/')}/metadata"):
        raise ValueError(f"{table_path} is kept by a stream with another checkpoint than {checkpoint}")


def claim(spark: SparkSession, table_path: str, checkpoint: str) -> None:
    """Note in a table without an owner that it belongs to ``checkpoint``."""
    owner = f"{table_path.rstrip('/')}/owner"
    if not _text(spark, owner):
        spark.read.text(f"{checkpoint.rstrip('/')}/metadata").write.mode("overwrite").text(owner)


def stream_national_daily(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None
                          ) -> StreamingQuery:
    """Start the stream from the landing folder ``source`` into ``table_path``.

    ``trigger`` defaults to an hourly processing-time trigger (the rollup's
    freshness target); pass ``{"availableNow": True}`` to process what has
    arrived and stop.  Restarting with the same ``checkpoint`` resumes after
    the last committed batch.  A table belongs to the checkpoint that began
    it: another one would read and count the same files again, so it is
    refused with a ``ValueError``.
    """
    refuse_foreign(spark, table_path, checkpoint)
    reader = spark.readStream.schema(CASE_REPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def fold(batch: DataFrame, batch_id: int) -> None:
        claim(batch.sparkSession, table_path, checkpoint)
        apply_batch(batch, batch_id, table_path)

    writer = (reader.parquet(source).writeStream.foreachBatch(fold)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "1 hour"})))
    return writer.start()


def read_stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The rollup maintained by :func:`stream_national_daily`: the newest
    version of every group."""
    values = [c for c in ROLLUP_COLUMNS if c not in ROLLUP_KEYS]
    newest = F.max_by(F.struct(*values), "batch_id").alias("newest")
    return (read_versions(spark, table_path).groupBy(*ROLLUP_KEYS).agg(newest)
            .select(*ROLLUP_KEYS, "newest.*").select(*ROLLUP_COLUMNS))
