"""Document collections stored as Parquet folders.

Documents keep their nested shape (arrays and structs).  A collection grows
by whole batches; ids are content hashes, so identical documents share an id.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from panelseries.functions.columns import first_by


def scan_documents(spark: SparkSession, path: str, schema, hide_id: bool = True) -> DataFrame:
    """Read a collection with its declared schema, hiding the storage id."""
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    return df.drop("_id") if hide_id else df


def read_collection(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a collection, or an empty one when nothing was stored yet."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def append_documents(docs: DataFrame, collection_path: str, batch: str) -> DataFrame:
    """Append a batch of documents to a collection and return them, read back.

    ``batch`` names the load.  Each batch is a folder of the collection, so
    repeating a load under its name replaces what it had written, while other
    batches keep all their documents, equal ones included.
    """
    path = f"{collection_path.rstrip('/')}/batch-{uuid.uuid5(uuid.NAMESPACE_URL, batch).hex}"
    docs.write.mode("overwrite").parquet(path)
    return docs.sparkSession.read.schema(docs.schema).parquet(path)


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: str, order_by: str,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Incoming rows whose ``key`` is not in ``target`` yet, first per key.

    Among incoming rows sharing a key the smallest ``order_by`` wins, taken
    with a struct-minimum aggregate that Spark combines map-side, so a key
    repeated by a third of the batch does not gather in one task; the target's
    keys are made distinct first for the same reason.  Loading
    the result and running again inserts nothing.
    """
    columns = list(columns) if columns is not None else incoming.columns
    values = [c for c in columns if c not in (key, order_by)]
    firsts = (incoming.where(F.col(key).isNotNull()).groupBy(key)
              .agg(first_by(order_by, *values).alias("_first"))
              .select(key, F.col("_first._order").alias(order_by),
                      *[F.col(f"_first.{c}").alias(c) for c in values]))
    new = firsts.join(target.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
    return new.select(*columns)
