"""Column profiles of a table, as Spark aggregations that return tables.

Each profile is one scan: the per-column statistics of every column are
computed in a single aggregate and then turned into one row per column with
``inline``.  Nothing is collected to the driver.  Exact quantiles use
Spark's ``percentile``; :func:`profile_numeric` with ``exact=False`` and
:func:`profile_distinct_approx` use mergeable sketches instead, whose memory
does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]
QUANTILE_NAMES = ["p5", "p25", "p50", "p75", "p95"]
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _rows(per_column: list[Column]) -> Column:
    return F.inline(F.array(*per_column))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, rows, missing and distinct counts with shares, date
    range for dates and character lengths for text."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"_c{i}"), F.count_distinct(c).alias(f"_d{i}")]
        if isinstance(f.dataType, T.DateType):
            aggs += [F.min(c).alias(f"_mind{i}"), F.max(c).alias(f"_maxd{i}")]
        if isinstance(f.dataType, T.StringType):
            n = F.length(c)
            aggs += [F.min(n).alias(f"_minl{i}"), F.max(n).alias(f"_maxl{i}"),
                     F.avg(n).alias(f"_avgl{i}")]
    stats = df.agg(*aggs)
    per_column = []
    for i, f in enumerate(df.schema.fields):
        is_date = isinstance(f.dataType, T.DateType)
        is_text = isinstance(f.dataType, T.StringType)
        rows, present = F.col("_rows"), F.col(f"_c{i}")
        per_column.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            rows.alias("n_rows"),
            (rows - present).alias("n_missing"),
            F.try_divide((rows - present).cast("double"), rows.cast("double")).alias("p_missing"),
            F.col(f"_d{i}").alias("n_distinct"),
            F.try_divide(F.col(f"_d{i}").cast("double"), present.cast("double")).alias("p_distinct"),
            (F.col(f"_mind{i}") if is_date else F.lit(None).cast("date")).alias("min_date"),
            (F.col(f"_maxd{i}") if is_date else F.lit(None).cast("date")).alias("max_date"),
            (F.col(f"_minl{i}").cast("long") if is_text else F.lit(None).cast("long")).alias("min_length"),
            (F.col(f"_maxl{i}").cast("long") if is_text else F.lit(None).cast("long")).alias("max_length"),
            (F.col(f"_avgl{i}") if is_text else F.lit(None).cast("double")).alias("mean_length")))
    return stats.select(_rows(per_column))


def profile_numeric(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True,
                    quantiles: bool = True, accuracy: int = 10000) -> DataFrame:
    """Descriptive statistics of each numeric column; nulls are excluded.

    Variance and deviation use divisor n-1.  Skewness and kurtosis are the
    sample-adjusted (bias-corrected) figures; Spark's own are population
    figures, so the correction is applied here.  ``exact=False`` replaces the
    exact quantiles with ``percentile_approx`` at ``accuracy``.

    The columns are unpivoted to (column, value) and grouped by column, so
    each statistic is one aggregate expression whatever the column count,
    and every task combines its rows into one partial row per column.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    x = F.col("value")
    aggs = [F.count(x).alias("n"), F.sum(x).alias("sum"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.var_samp(x).alias("variance"),
            F.var_pop(x).alias("_vp"), F.min(x).alias("min"), F.max(x).alias("max"),
            F.skewness(x).alias("_g1"), F.kurtosis(x).alias("_g2"),
            F.count_if(x == 0).alias("n_zeros"), F.count_if(x < 0).alias("n_negative")]
    if quantiles:
        aggs.append((F.percentile(x, QUANTILES) if exact
                     else F.percentile_approx(x, QUANTILES, accuracy)).alias("_q"))
    stats = _unpivot(df, columns, "double").groupBy("column_name").agg(*aggs)
    n = F.col("n").cast("double")
    spread = F.col("_vp") > 0
    skew = F.when(spread & (n > 2), F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    ratio = F.col("_g2") + 3  # fourth central moment over squared variance
    kurt = F.when(spread & (n > 3), (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * ratio - 3 * (n - 1)))
    fields = ["column_name", "n", "sum", "mean", "std", "variance", "min", "max"]
    if quantiles:
        fields += [F.col("_q")[k].cast("double").alias(name) for k, name in enumerate(QUANTILE_NAMES)]
        fields.append((F.col("_q")[3] - F.col("_q")[1]).cast("double").alias("iqr"))
    fields += [skew.alias("skewness"), kurt.alias("kurtosis"), "n_zeros", "n_negative"]
    return stats.select(*fields)


def profile_numeric_approx(df: DataFrame, columns: Sequence[str] | None = None,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error at most n/accuracy) with exact count,
    mean, deviation and range."""
    full = profile_numeric(df, columns, exact=False, accuracy=accuracy)
    return full.select("column_name", "n", "mean", "std", "min", "max", *QUANTILE_NAMES, "iqr")


def _sketch_input(df: DataFrame, name: str) -> Column:
    """A value the HLL sketch accepts, equal exactly when the values are equal."""
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.StringType, T.LongType, T.IntegerType, T.BinaryType)):
        return c
    if isinstance(dtype, T.DateType):
        return F.unix_date(c)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(c == 0, F.lit(0.0)).otherwise(c).cast("string")
    return c.cast("string")


def profile_distinct_approx(df: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct counts from HLL sketches (relative error about
    1.6% at the default size; small counts are kept exactly by the sketch's
    list mode), with exact row and missing counts."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs += [F.count(F.col(f"`{f.name}`")).alias(f"_c{i}"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, f.name), lg_config_k))
                 .alias(f"_a{i}")]
    stats = df.agg(*aggs)
    per_column = [F.struct(F.lit(f.name).alias("column_name"), F.col("_rows").alias("n_rows"),
                           (F.col("_rows") - F.col(f"_c{i}")).alias("n_missing"),
                           F.col(f"_a{i}").cast("long").alias("approx_distinct"))
                  for i, f in enumerate(df.schema.fields)]
    return stats.select(_rows(per_column))


def _unpivot(df: DataFrame, columns: Sequence[str], value_type: str) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast(value_type).alias("value"))
             for c in columns]
    return df.select(F.inline(F.array(*pairs)))


def profile_top_values(df: DataFrame, columns: Sequence[str] | None = None, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-null values of each text column, with their
    share of all rows (nulls included in the divisor).  Ties go to the smaller
    value in code-point order.

    Counts are partial aggregates and the per-column top-n is pushed below
    the shuffle, so a column with many distinct values is never sorted whole.
    """
    columns = list(columns) if columns is not None else text_columns(df)
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = (_unpivot(df, columns, "string").where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("column_name", "rank", "value", "count",
                    (F.col("count") / total.cast("double")).alias("share")))


def profile_histograms(df: DataFrame, columns: Sequence[str] | None = None,
                       bins: int = 50) -> DataFrame:
    """Equal-width histograms of each numeric column, every bin listed.

    The maximum falls in the last bin; a constant column has one bin holding
    every value.  The ranges are one row, looked up before the values are
    read, so only bin counts are shuffled, never values.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    numbers = {c: F.col(f"`{c}`").cast("double") for c in columns}
    found = df.agg(F.create_map(*[x for c, v in numbers.items() for x in (
        F.lit(c), F.struct(F.min(v).alias("mn"), F.max(v).alias("mx")))]).alias("ranges"))
    ranges = (found.select(F.explode("ranges").alias("column_name", "range"))
              .select("column_name", "range.*").where(F.col("mn").isNotNull()))
    values = (_unpivot(df, columns, "double").where(F.col("value").isNotNull())
              .withColumn("range", F.element_at(found.scalar(), F.col("column_name"))).select("*", "range.*"))
    span = F.col("mx") - F.col("mn")
    raw_bin = F.floor((F.col("value") - F.col("mn")) / span * bins).cast("int")
    counts = (values.select("column_name", F.when(span == 0, F.lit(0))
                      .otherwise(F.least(raw_bin, F.lit(bins - 1))).alias("bin"))
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = ranges.select("column_name", "mn", "mx", F.explode(
        F.when(F.col("mx") == F.col("mn"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).alias("bin"))
    width = span / bins
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    F.when(span == 0, F.col("mn")).otherwise(F.col("mn") + F.col("bin") * width).alias("lower"),
                    F.when(span == 0, F.col("mn")).otherwise(F.col("mn") + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


# Alert thresholds: share of missing values, share of zeros, absolute skewness.
ALERT_THRESHOLDS = {"missing": 0.1, "zeros": 0.1, "skewed": 20.0}


def profile_alerts(df: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Columns that are constant, unique, often missing, zero-heavy or skewed."""
    return alerts_from_profiles(profile_columns(df), profile_numeric(df, quantiles=False), thresholds)


def alerts_from_profiles(columns: DataFrame, numeric: DataFrame,
                         thresholds: dict[str, float] | None = None) -> DataFrame:
    """The alerts that existing column and numeric profiles give rise to."""
    t = {**ALERT_THRESHOLDS, **(thresholds or {})}
    cols = columns.select("column_name", "n_rows", "n_distinct", "p_missing")
    nums = numeric.select("column_name", "n_zeros", "skewness")
    both = cols.join(nums, "column_name", "left")
    flags = F.array(
        F.when(F.col("n_distinct") == 1, F.lit("CONSTANT")),
        F.when(F.col("n_distinct") == F.col("n_rows"), F.lit("UNIQUE")),
        F.when(F.col("p_missing") > t["missing"], F.lit("MISSING")),
        F.when(F.try_divide(F.col("n_zeros").cast("double"), F.col("n_rows").cast("double"))
               > t["zeros"], F.lit("ZEROS")),
        F.when(F.abs(F.col("skewness")) > t["skewed"], F.lit("SKEWED")))
    return (both.select("column_name", F.explode(flags).alias("alert"))
            .where(F.col("alert").isNotNull()))
