"""Writers: replaced tables, clustered layouts and JSON-record exports.

A replaced table is a folder of versions.  Each write makes a new one and,
once it is complete, adds its name to the list of versions kept beside it;
the last name is the current version.  So a failed write leaves the table as
it was, and results read from an earlier version stay readable.  Old versions
are the user's to delete.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def new_version(path: str) -> str:
    """Folder for the next version of the table at ``path``."""
    return f"{path.rstrip('/')}/version-{uuid.uuid4().hex}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a completely written version the current one of its table."""
    path, name = version.rsplit("/", 1)
    (spark.range(0, 1, 1, 1).select(F.lit(time.time_ns()).alias("at"), F.lit(name).alias("version"))
     .write.mode("append").json(f"{path}/versions"))


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the current version of the table at ``path``."""
    path = path.rstrip("/")
    names = spark.read.schema("at long, version string").json(f"{path}/versions")
    return f"{path}/{names.agg(F.max_by('version', 'at')).first()[0]}"


def materialize_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Create or replace a Parquet table from a query and return it, read back.

    The result reads this version even after the table was replaced again.
    """
    return _write_version(df.write, df, path, partition_by)


def _write_version(writer, df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    version = new_version(path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    publish(df.sparkSession, version)
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str],
                    partitions: int | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace a table with rows laid out by ``keys``.

    Rows are range-partitioned and sorted on the keys, so each file and row
    group covers a narrow key range and readers filtering on the leading keys
    skip the rest using Parquet statistics.  ``partition_by`` (low-cardinality
    leading keys) adds folder partitions, so readers filtering on them do
    not even list the other files.  Meant for tables that are small next to
    their source, such as rollups, since the input is persisted while the
    layout is computed.  The whole table is replaced.
    """
    # Range partitioning samples its input before the shuffle; persisting the
    # input keeps that sample from recomputing the whole upstream plan.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        spread = (kept.repartitionByRange(partitions, *keys) if partitions
                  else kept.repartitionByRange(*keys))
        return _write_version(spread.sortWithinPartitions(*keys).write, df, path, partition_by)
    finally:
        kept.unpersist()


def json_safe(df: DataFrame) -> DataFrame:
    """Replace NaN in floating columns by null, as JSON has no NaN."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def to_json_records(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One JSON object text per row holding every column, nulls as ``null``,
    dates as ``YYYY-MM-DD``; ``keep`` columns are repeated alongside."""
    safe = json_safe(df)
    record = F.to_json(F.struct(*[F.col(f"`{c}`") for c in safe.columns]), JSON_OPTIONS)
    return safe.select(*[F.col(f"`{c}`") for c in keep], record.alias("record"))


def export_json_records(df: DataFrame, path: str) -> None:
    """Write the rows as JSON lines, one object per row, nulls kept as null."""
    json_safe(df).write.mode("overwrite").options(**JSON_OPTIONS).json(path)
