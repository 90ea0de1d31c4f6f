"""A numeric profile that grows load by load.

A load is all rows whose ``last_updated`` falls in one UTC month.  Each load is
read once and leaves one small row per column in a stored table: counts, exact
sums and sketches that merge.  The profile after any load comes from those
rows alone, so earlier reports are never read again, and loads may arrive in
any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelseries.operators.profile import QUANTILE_NAMES, QUANTILES

SUMMARY_SCHEMA = ("load_month date, column_name string, n_rows long, n long, total decimal(38,0), mean double, "
                  "squares double, min long, max long, distinct binary, ranks binary")
# Items kept per sketch level: ranks err by under 0.04% in 99 of 100 sketches.
SKETCH_ITEMS = 16384


def load_month() -> Column:
    return F.trunc(F.to_date("last_updated"), "month")


def summarize_loads(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One mergeable summary per load and column, from a single scan."""
    x = F.col("value")
    values = rows.where("last_updated is not null").select(load_month().alias("load_month"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value")) for c in columns])))
    return values.groupBy("load_month", "column_name").agg(
        F.count("*").alias("n_rows"), F.count(x).alias("n"), F.sum(x.cast("decimal(20,0)")).cast("decimal(38,0)").alias("total"),
        F.avg(x).alias("mean"), (F.var_pop(x) * F.count(x)).alias("squares"), F.min(x).alias("min"), F.max(x).alias("max"),
        F.hll_sketch_agg(x, 14).alias("distinct"), F.kll_sketch_agg_bigint(x, SKETCH_ITEMS).alias("ranks"))


def _summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def refresh_profile(spark: SparkSession, path: str, rows: DataFrame, columns: Sequence[str]) -> None:
    """Add the loads in ``rows`` to the profile stored at ``path``.

    Loads must be complete.  Those already in the profile are skipped before
    they are summarised, so a repeated load changes nothing.  One refresh may
    run at a time.
    """
    spark.createDataFrame([], SUMMARY_SCHEMA).write.mode("append").parquet(path)
    known = _summaries(spark, path).select("load_month").distinct()
    new = rows.withColumn("load_month", load_month()).join(F.broadcast(known), "load_month", "left_anti")
    summarize_loads(new, columns).coalesce(1).write.mode("append").parquet(path)


def _merge_spread(loads: Column) -> Column:
    """Squared deviations from the common mean, from each load's own (Chan 1979)."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))

    def add(a: Column, b: Column) -> Column:
        n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
        return F.struct(n.alias("n"), (a["mean"] + apart * b["n"] / n).alias("mean"),
                        (a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / n).alias("squares"))

    return F.aggregate(loads, start, add, lambda s: s["squares"])


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """The profile of each column after every load: that load and all earlier ones.

    Quantiles are values of the column.  Without values, statistics are null
    and the distinct count is 0.
    """
    so_far = Window.partitionBy("column_name").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.when(F.col("n") > 0, F.struct("n", "mean", "squares"))
    merged = _summaries(spark, path).select(
        "load_month", "column_name", F.sum("n_rows").over(so_far).alias("n_rows"), F.sum("n").over(so_far).alias("n"),
        F.sum("total").over(so_far).cast("double").alias("total"),
        _merge_spread(F.collect_list(filled).over(so_far)).alias("squares"),
        F.min("min").over(so_far).alias("min"), F.max("max").over(so_far).alias("max"),
        F.hll_union_agg("distinct").over(so_far).alias("distinct"),
        F.kll_merge_agg_bigint("ranks", SKETCH_ITEMS).over(so_far).alias("ranks"))
    n = F.col("n")
    cuts = F.when(n > 0, F.kll_sketch_get_quantile_bigint("ranks", F.array(*map(F.lit, QUANTILES))))
    return merged.withColumn("cuts", cuts).select(
        "load_month", "column_name", "n_rows", (F.col("n_rows") - n).alias("n_missing"),
        F.when(n > 0, F.hll_sketch_estimate("distinct")).otherwise(0).alias("approx_distinct"),
        F.when(n > 0, F.col("total") / n).alias("mean"),
        F.when(n > 1, F.sqrt(F.col("squares") / (n - 1))).alias("std"),
        F.col("min").cast("double").alias("min"), F.col("max").cast("double").alias("max"),
        *[F.col("cuts")[k].cast("double").alias(name) for k, name in enumerate(QUANTILE_NAMES)])
