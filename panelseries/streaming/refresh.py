"""Refresh the national rollup from changed raw rows.

Only the groups that changed rows touch are recomputed, each from all raw
rows with its key, so a late or revised row for an old date updates its old
group and applying the same changes twice changes nothing.  Deleted rows are
changes too: pass them in ``changed`` once they are gone from the raw table.
The stored table is partitioned by case type and month; a refresh reads only
the months that changed and rewrites only the touched partitions
(dynamic partition overwrite).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelseries.operators.rollup import ROLLUP_COLUMNS, ROLLUP_KEYS, national_daily
from panelseries.schemas import NATIONAL_DAILY
from panelseries.session import checkpoint_dir

PARTITION_COLUMNS = ["case_type", "month"]
STORED_SCHEMA = T.StructType(
    [f for f in NATIONAL_DAILY.fields if f.name != "case_type"]
    # Set on the one row that stands in for a partition's contents, so that a
    # partition left without rows is overwritten too.
    + [T.StructField("placeholder", T.BooleanType())]
    + [T.StructField("case_type", T.StringType()), T.StructField("month", T.DateType())])


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("date", "month"))


def matching(df: DataFrame, other: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join of ``df`` on ``keys``, where nulls equal nulls."""
    named = other.select(*[F.col(k).alias(f"other_{k}") for k in keys]).distinct()
    return df.join(named, reduce(and_, [F.col(k).eqNullSafe(F.col(f"other_{k}")) for k in keys]), how)


def partitions_of(rows: DataFrame) -> Column | None:
    """A filter for the (case type, month) partitions that ``rows`` touch, with
    their values written out so that no file of others is read;
    None if there are no rows.  There are as many as months in the calendar."""
    months: dict[str | None, list] = {}
    for case_type, month in rows.select(*PARTITION_COLUMNS).distinct().collect():
        months.setdefault(case_type, []).append(month)
    filters = [F.col("case_type").eqNullSafe(case_type)
               & (F.col("month").isin([m for m in found if m]) | (F.col("month").isNull() & F.lit(None in found)))
               for case_type, found in months.items()]
    return reduce(or_, filters) if filters else None


def in_months_of(rows: DataFrame) -> Column:
    """A filter for the months in which ``rows`` are dated, written out as spans
    of days that reach the scan, and for rows without a date."""
    months = [m for m, in with_month(rows).select("month").distinct().collect() if m]
    spans: list[list[dt.date]] = []
    for month in sorted(months):
        following = (month + dt.timedelta(days=31)).replace(day=1)
        if spans and spans[-1][1] == month:
            spans[-1][1] = following
        else:
            spans.append([month, following])
    return reduce(or_, [(F.col("date") >= F.lit(a)) & (F.col("date") < F.lit(b)) for a, b in spans], F.col("date").isNull())


def refresh_national_daily(current: DataFrame, raw: DataFrame, changed: DataFrame) -> DataFrame:
    """The rollup after ``changed`` rows arrived, recomputing touched groups.

    ``raw`` holds every raw row, the changed ones included.  Untouched groups
    keep their current values.  Both joins are on the full group key; the
    touched-key set is small next to the raw table, so adaptive execution
    can broadcast it and the raw scan needs no shuffle before the filter.
    """
    recomputed = national_daily(matching(raw, changed, ROLLUP_KEYS, "left_semi"))
    kept = matching(current.select(*ROLLUP_COLUMNS), changed, ROLLUP_KEYS, "left_anti")
    return kept.unionByName(recomputed)


def write_partitioned(df: DataFrame, path: str, touched: DataFrame | None = None) -> None:
    """Replace the (case type, month) partitions present in ``df``, and those
    listed in ``touched`` even if ``df`` has no row for them."""
    rows = with_month(df)
    if touched is not None:
        rows = rows.unionByName(touched.select(*PARTITION_COLUMNS, F.lit(True).alias("placeholder")),
                                allowMissingColumns=True)
    else:
        rows = rows.withColumn("placeholder", F.lit(None).cast("boolean"))
    (rows.select(*[f.name for f in STORED_SCHEMA.fields])
     .repartition(*PARTITION_COLUMNS).sortWithinPartitions("country_region", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def _stored_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(path).where(F.col("placeholder").isNull())


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored rollup partitioned by case type and month."""
    return _stored_rows(spark, path).select(*ROLLUP_COLUMNS)


def refresh_stored_national(spark: SparkSession, table_path: str, raw: DataFrame,
                            changed: DataFrame) -> DataFrame:
    """Bring a stored, partitioned rollup up to date and return it.

    The changed months are looked up before planning, so both the raw and the
    stored scan skip all others, however far apart the changes are.  The new content
    of each touched partition (its untouched groups plus the recomputed ones)
    is checkpointed to the shared checkpoint folder before the overwrite,
    since the table is read and rewritten by the same job.
    """
    checkpoint_dir(spark)
    touched = with_month(changed).select(*PARTITION_COLUMNS).distinct()
    named = partitions_of(touched)
    if named is None:
        return read_partitioned(spark, table_path)
    current = _stored_rows(spark, table_path).where(named)
    fresh = refresh_national_daily(current, raw.where(in_months_of(changed)), changed)
    write_partitioned(fresh.checkpoint(eager=True), table_path, touched)
    return read_partitioned(spark, table_path)
