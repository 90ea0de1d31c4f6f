"""Data-quality audits of the raw reports and join-key checks.

Audits are single grouped or global aggregates (``count_if`` and friends), so
each is one scan with map-side partial aggregation.  Key checks use semi and
anti joins, which never multiply rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelseries.functions.columns import utc_date
from panelseries.operators.rollup import SERIES_KEYS

GRAIN = ["country_region", "province_state", "fips", "date", "case_type"]

#: Rows that a task groups when nearly all are groups of their own.
GROUPED_ROWS_A_TASK = 400_000


def county_reporting_country(raw: DataFrame) -> Column:
    """The country with the most rows carrying a county code (ties: smallest
    name), as a scalar subquery evaluated once.

    It is the country that reports by county, the one audits single out.
    """
    ranked = (raw.where(F.col("fips").isNotNull())
              .groupBy("country_region").agg(F.count(F.lit(1)).alias("_n"))
              .orderBy(F.desc("_n"), F.asc("country_region")).limit(1))
    return ranked.select("country_region").scalar()


def null_counts(df: DataFrame, cols: Sequence[str] = ("country_region", "date", "case_type", "cases"),
                names: Sequence[str] | None = None) -> DataFrame:
    """Null count per column in one pass; 0 rather than null on empty input."""
    names = names or [f"null_{c.replace('country_region', 'country')}" for c in cols]
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(n) for c, n in zip(cols, names)])


def duplicate_keys(df: DataFrame, grain: Sequence[str] = GRAIN, n: int | None = None) -> DataFrame:
    """Groups with more than one row at ``grain``; nulls group together.

    Nearly every row is a group of its own, so a task needs room for all the
    rows it reads.  The rows are counted first and dealt out by that number.
    Copies of a key are first counted for each part of the input, so that a
    very common key does not fill one task.
    """
    tasks = df.count() // GROUPED_ROWS_A_TASK + 1
    part = "_part"
    counts = (df.select(*grain, F.spark_partition_id().alias(part)).repartition(tasks, *grain, part)
              .groupBy(*grain, part).agg(F.count(F.lit(1)).alias("_n")))
    out = (counts.repartition(tasks, *grain).groupBy(*grain).agg(F.sum("_n").alias("dup_count"))
           .where(F.col("dup_count") > 1))
    if n is not None:
        out = out.orderBy(F.desc("dup_count"), *[F.asc_nulls_first(c) for c in grain]).limit(n)
    return out


def negative_values(df: DataFrame, col: str = "cases", by: str = "case_type") -> DataFrame:
    """Count of negative values and the lowest one, per group."""
    return (df.where(F.col(col) < 0).groupBy(by)
            .agg(F.count(F.lit(1)).alias("negative_rows"), F.min(col).alias("most_negative_value")))


def cumulative_decreases(raw: DataFrame, n: int | None = None) -> DataFrame:
    """Days on which a national cumulative total fell below the previous
    present day's total, with both values.

    Subregions are summed first; the lag then runs over one row per day.
    """
    daily = (raw.groupBy("country_region", "case_type", "date")
             .agg(F.sum("cases").alias("current_day_cases")))
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    out = (daily.withColumn("prev_day_cases", F.lag("current_day_cases").over(w))
           .where(F.col("current_day_cases") < F.col("prev_day_cases"))
           .select("country_region", "case_type", "date", "prev_day_cases", "current_day_cases"))
    if n is not None:
        out = out.orderBy(F.desc("date"), "country_region", "case_type").limit(n)
    return out


def reporting_gaps(raw: DataFrame, n: int | None = None) -> DataFrame:
    """Series with missing days: first and last date, days present, days
    expected and days missing.  A day is present if any province reports it."""
    days = raw.select(*SERIES_KEYS, "date").distinct()
    out = (days.groupBy(*SERIES_KEYS)
           .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                F.count(F.lit(1)).alias("actual_reporting_days"))
           .withColumn("expected_reporting_days",
                       (F.datediff("last_date", "first_date") + 1).cast("long"))
           .withColumn("missing_days",
                       F.col("expected_reporting_days") - F.col("actual_reporting_days"))
           .where(F.col("missing_days") > 0))
    if n is not None:
        out = out.orderBy(F.desc("missing_days"), *SERIES_KEYS).limit(n)
    return out


def quality_summary(raw: DataFrame, fips_country: str | Column | None = None) -> DataFrame:
    """One-row audit to rerun after each fix.

    ``fips_country`` defaults to the country that reports by county (most rows
    with a county code, ties: smallest name); its rows that lack a county code
    are counted.  The reports are read once, into one row per country.
    """
    country, coded, uncoded = F.col("country_region"), F.col("_coded"), F.col("_uncoded")
    per_country = raw.groupBy("country_region").agg(
        F.count(F.lit(1)).alias("_n"), F.min("date").alias("_first"), F.max("date").alias("_last"),
        F.count_if(F.col("cases") < 0).alias("_negative"),
        F.count_if(F.col("fips").isNotNull()).alias("_coded"),
        F.count_if(F.col("fips").isNull()).alias("_uncoded"))
    if fips_country is None:
        missing = F.min_by(F.when(country.isNotNull(), uncoded), F.when(coded > 0, F.struct(-coded, country)))
    else:
        chosen = F.lit(fips_country) if isinstance(fips_country, str) else fips_country
        missing = F.sum(F.when(country == chosen, uncoded))

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return per_country.agg(
        total(F.col("_n")).alias("total_rows"), F.count("country_region").alias("distinct_countries"),
        F.min("_first").alias("earliest_date"), F.max("_last").alias("latest_date"),
        total(F.when(country.isNull(), F.col("_n"))).alias("null_country_rows"),
        total(F.col("_negative")).alias("negative_case_rows"),
        F.coalesce(missing, F.lit(0)).alias("hot_rows_missing_fips"))


def distinct_key_sample(sources: dict[str, DataFrame], key: str, n: int = 10) -> DataFrame:
    """The ``n`` smallest distinct non-null keys of each source, side by side,
    to compare their formats.  Each sample is a top-n, never a full sort."""
    parts = [df.where(F.col(key).isNotNull()).select(key).distinct()
             .orderBy(key).limit(n).select(F.lit(name).alias("source"), key)
             for name, df in sources.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def search_log(log: DataFrame, any_of: Sequence[Sequence[str]], n: int = 10,
               width: int = 60, text: str = "query_text") -> DataFrame:
    """Newest log rows whose text contains every term of at least one group,
    ignoring case, with the text cut to ``width`` characters.

    Terms are plain substrings (no wildcards), so ``_`` matches only itself.
    """
    lowered = F.lower(F.col(text))
    cond = None
    for group in any_of:
        g = None
        for term in group:
            t = lowered.contains(term.lower())
            g = t if g is None else g & t
        cond = g if cond is None else cond | g
    return (log.where(cond)
            .orderBy(F.desc("start_time"), F.asc("query_id")).limit(n)
            .select("query_id", "bytes_scanned",
                    F.col("total_elapsed_time").alias("elapsed_ms"),
                    F.substring(text, 1, width).alias("query_start"), "start_time"))


def join_match_rows(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of an inner join on ``key``, fan-out counted, to test a join key.

    Both sides are first reduced to a count per key, so the join itself meets
    one row per key however often a key repeats.
    """
    matches = _rows_per_key(left, key, "_n").join(_rows_per_key(right, key, "_m"), key)
    return matches.agg(F.coalesce(F.sum(F.col("_n") * F.col("_m")), F.lit(0)).alias("matched_rows"))


def _rows_per_key(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def repaired_county_code(c: str | Column) -> Column:
    """A county code with lost leading zeros restored: a trimmed code of one
    to four digits is left-padded with zeros to five; others are trimmed."""
    c = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(c.rlike("^[0-9]{1,4}$"), F.lpad(c, 5, "0")).otherwise(c)


def county_code_repair(left: DataFrame, right: DataFrame, key: str = "fips") -> DataFrame:
    """Join rows on the county code as stored and after repairing lost
    leading zeros on both sides, fan-out counted, to size the repair.

    Each side is read once and counted per stored code; every count then
    stands under the code as stored and under the repaired one.
    """
    def both(df: DataFrame, name: str) -> DataFrame:
        codes = F.array(F.struct(F.lit(False).alias("repaired"), F.col(key).alias("code")),
                        F.struct(F.lit(True).alias("repaired"), repaired_county_code(key).alias("code")))
        counts = _rows_per_key(df, key, "n")
        return (counts.select("n", F.inline(codes)).groupBy("repaired", "code").agg(F.sum("n").alias(name)))

    rows = both(left, "_n").join(both(right, "_m"), ["repaired", "code"])
    matched = F.col("_n") * F.col("_m")
    return rows.agg(F.coalesce(F.sum(F.when(~F.col("repaired"), matched)), F.lit(0)).alias("matched_rows_exact"),
                    F.coalesce(F.sum(F.when(F.col("repaired"), matched)), F.lit(0)).alias("matched_rows_repaired"))


def matched_key_count(left: DataFrame, right: DataFrame, key: str,
                      right_key: str | None = None, name: str = "matched") -> DataFrame:
    """Distinct keys of ``left`` that occur in ``right`` (a semi join)."""
    rk = right_key or key
    keys = right.select(F.col(rk).alias(key)).distinct()
    return (left.select(key).distinct().join(keys, key, "left_semi")
            .agg(F.count(F.lit(1)).alias(name)))


def unmatched_keys(left: DataFrame, right: DataFrame, key: str,
                   right_key: str | None = None, name: str | None = None) -> DataFrame:
    """Distinct keys of ``left`` with no partner in ``right``; a null key is
    unmatched (an anti join never pairs nulls)."""
    rk = right_key or key
    keys = right.select(F.col(rk).alias(key)).distinct()
    out = left.select(key).distinct().join(keys, key, "left_anti")
    return out.withColumnRenamed(key, name) if name else out


def reporting_levels(raw: DataFrame) -> DataFrame:
    """Periods in which a series was reported at the same levels: by county,
    by province, nationally, or at several of them at once.

    Days without rows do not end a period.
    """
    county = F.col("fips").isNotNull()
    province = ~county & F.col("province_state").isNotNull()
    levels = {"has_county": county, "has_province": province, "has_national": ~county & ~province}
    days = raw.groupBy(*SERIES_KEYS, "date").agg(
        *[F.max(rule).alias(name) for name, rule in levels.items()], F.count("*").alias("n"))
    series = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    now = F.struct(*levels)
    days = days.withColumn("changed", F.coalesce((now != F.lag(now).over(series)).cast("int"), F.lit(1)))
    return (days.withColumn("period", F.sum("changed").over(series)).groupBy(*SERIES_KEYS, "period", *levels)
            .agg(F.min("date").alias("period_start"), F.max("date").alias("period_end"),
                 F.count("*").alias("reported_dates"), F.sum("n").alias("report_rows"))
            .select(*SERIES_KEYS, "period_start", "period_end", "reported_dates", *levels, "report_rows"))


def query_costs(log: DataFrame, sources: dict[str, str], other: str = "other") -> DataFrame:
    """Per month and source: logged queries, failures, and what the successful
    ones scanned and took.  A query belongs to the first of ``sources`` (name
    to search text) whose text it contains in any letter case."""
    text, source = F.lower("query_text"), F.lit(other)
    for name, term in reversed(sources.items()):
        source = F.when(text.contains(term.lower()), F.lit(name)).otherwise(source)
    done = F.coalesce(F.col("execution_status") == "SUCCESS", F.lit(False))
    return (log.groupBy(F.trunc(utc_date("start_time"), "month").alias("month"), source.alias("source"))
            .agg(F.count("*").alias("queries"), F.count_if(~done).alias("failed_queries"),
                 F.sum(F.when(done, F.col("bytes_scanned"))).alias("bytes_scanned"),
                 F.median(F.when(done, F.col("bytes_scanned"))).alias("median_bytes"),
                 F.median(F.when(done, F.col("total_elapsed_time"))).alias("median_elapsed_ms")))
