"""Intermediate tables in the shared folder, so that lost executors cost no
long recomputation and expensive passes over the texts run once."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from panelseries.session import checkpoint_dir


def shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave it unset; it then gets a
    temporary folder.
    """
    local = spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master
    unset = not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())
    return checkpoint_dir(spark, tempfile.mkdtemp(prefix="panelseries-") if local and unset else None)


def short_batches(spark: SparkSession) -> None:
    """Hand fewer rows to Python at a time than Spark's default, as texts are
    long; a number that the session has set stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, "1000")


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once to a new folder in the shared folder and read it back."""
    spark = df.sparkSession
    short_batches(spark)
    path = f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
