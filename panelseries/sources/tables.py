"""Reading tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelseries.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a known table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def scan_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
               limit: int | None = None, schema=None) -> DataFrame:
    """Read a Parquet table with an optional projection and preview limit.

    The projection reaches the Parquet reader, so only the named columns are
    read.  ``limit`` is for previews only.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    if columns:
        df = df.select(*columns)
    if limit is not None:
        df = df.limit(limit)
    return df
