"""Roll-ups and summaries of the raw case reports.

The national rollup is the core table: one row per country, case type and
date.  It is an ordinary grouped aggregate, so Spark sums map-side before the
shuffle and a country that holds most of the rows spreads over many tasks
(the grouping key includes the date).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelseries.functions.columns import utc_date

SERIES_KEYS = ["country_region", "case_type"]
ROLLUP_KEYS = ["country_region", "case_type", "date"]
ROLLUP_COLUMNS = ["country_region", "iso3166_1", "case_type", "date", "total_cases", "new_cases"]


def national_daily(raw: DataFrame) -> DataFrame:
    """Sum every raw row per country, case type and date.

    Repeats, revisions and the province, county and national rows of one
    country all add up (this is the published rollup's rule, double counting
    included; :func:`granularity_split` exposes it).  ``iso3166_1`` is the
    largest code of the group: ``max`` can be maintained incrementally, unlike
    an arbitrary pick.  Sums skip nulls and are null when all values are.
    """
    return (raw.groupBy(*ROLLUP_KEYS)
            .agg(F.max("iso3166_1").alias("iso3166_1"),
                 F.sum("cases").alias("total_cases"),
                 F.sum("difference").alias("new_cases"))
            .select(*ROLLUP_COLUMNS))


def national_daily_deduplicated(raw: DataFrame) -> DataFrame:
    """National totals without repeats, superseded revisions or double counting.

    Each raw grain (country, province, county code, date, case type) keeps
    only its newest load (exact repeats collapse to one row).  A province
    counts through its county rows where it has any, else through its own
    row; a country counts through its provinces where any reports, else
    through its national row.  County rows without a province are a province
    of their own.  ``rows_left_out`` and ``cases_left_out`` tell what the
    coarser rows held that were not added.  All steps are grouped aggregates
    with map-side combining.
    """
    newest = (raw.groupBy("country_region", "province_state", "fips", "date", "case_type")
              .agg(F.max(F.struct("last_updated", "cases", "difference", "iso3166_1")).alias("r"))
              .select("country_region", "province_state", "fips", "date", "case_type", "r.*"))
    values = ["cases", "difference"]

    def finest(rows: DataFrame, keys: list[str], is_fine: Column) -> DataFrame:
        """Sum the fine rows of each key, or its other rows if it has none."""
        sums = rows.groupBy(*keys).agg(
            F.max("iso3166_1").alias("iso3166_1"), F.max(is_fine).alias("fine"),
            F.count(F.when(~is_fine, 1)).alias("coarse_rows"),
            *[F.sum(F.when(is_fine == fine, F.col(c))).alias(f"{c}_{fine}") for c in values for fine in (True, False)],
            F.sum("rows_left_out").alias("rows"), F.sum("cases_left_out").alias("left"))
        return sums.select(
            *keys, "iso3166_1", *[F.when(F.col("fine"), F.col(f"{c}_True")).otherwise(F.col(f"{c}_False")).alias(c) for c in values],
            (F.col("rows") + F.when(F.col("fine"), F.col("coarse_rows")).otherwise(0)).alias("rows_left_out"),
            (F.col("left") + F.when(F.col("fine"), F.coalesce("cases_False", F.lit(0))).otherwise(0)).alias("cases_left_out"))

    zero = F.lit(0).cast("long")
    rows = newest.withColumns({"rows_left_out": zero, "cases_left_out": zero,
                               "local": F.col("province_state").isNotNull() | F.col("fips").isNotNull()})
    provinces = finest(rows, [*ROLLUP_KEYS, "local", "province_state"], F.col("fips").isNotNull())
    return finest(provinces, ROLLUP_KEYS, F.col("local")).select(
        "country_region", "iso3166_1", "case_type", "date", F.col("cases").alias("total_cases"),
        F.col("difference").alias("new_cases"), "rows_left_out", "cases_left_out")


def confirmed_daily(raw: DataFrame, case_type: str = "Confirmed") -> DataFrame:
    """National daily totals of one case type straight from the raw reports.

    The filter on ``case_type`` reaches the Parquet scan.
    """
    return (raw.where(F.col("case_type") == case_type)
            .groupBy("country_region", "date")
            .agg(F.max("iso3166_1").alias("iso3166_1"),
                 F.sum("cases").alias("cases"),
                 F.sum("difference").alias("new_cases"))
            .select("country_region", "iso3166_1", "date", "cases", "new_cases"))


def list_countries(reports: DataFrame) -> DataFrame:
    """Each country with its largest ISO code, from the raw reports or the rollup."""
    return reports.groupBy("country_region").agg(F.max("iso3166_1").alias("iso3166_1"))


def dataset_extent(raw: DataFrame) -> DataFrame:
    """Rows, first and last date, distinct dates and distinct countries."""
    # Counting per country and date first leaves few rows for the distinct counts.
    days = raw.groupBy("country_region", "date").agg(F.count("*").alias("n"))
    return days.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        F.count_distinct("date").alias("distinct_dates"),
        F.count_distinct("country_region").alias("distinct_countries"))


def rows_by_case_type(raw: DataFrame) -> DataFrame:
    """Rows per case type (a null case type is its own group)."""
    return raw.groupBy("case_type").agg(F.count(F.lit(1)).alias("row_count"))


def granularity_split(raw: DataFrame, by: Sequence[str] = ("case_type",)) -> DataFrame:
    """Rows with and without a province, to expose national rows summed with
    subregional ones.  ``by=()`` gives one overall row."""
    grouped = raw.groupBy(*by) if by else raw.groupBy()
    return (grouped.agg(F.count(F.lit(1)).alias("total_rows"),
                        F.count("province_state").alias("rows_with_province"))
            .withColumn("rows_without_province",
                        F.col("total_rows") - F.col("rows_with_province")))


def subregion_row_counts(raw: DataFrame, country: str | Column, case_type: str = "Confirmed",
                         n: int | None = 10) -> DataFrame:
    """Provinces of one country with the most rows; the null province is a group."""
    country = F.lit(country) if isinstance(country, str) else country
    out = (raw.where((F.col("country_region") == country) & (F.col("case_type") == case_type))
           .groupBy("province_state").agg(F.count(F.lit(1)).alias("row_count"))
           .orderBy(F.desc("row_count"), F.asc_nulls_first("province_state")))
    return out.limit(n) if n is not None else out


def country_outcomes(national: DataFrame) -> DataFrame:
    """Per country with confirmed rows: code, highest total, highest daily
    increase and highest death total, in one pass over the rollup.

    Totals are maxima, not last values, since cumulative series get revised.
    """
    confirmed = F.col("case_type") == "Confirmed"
    deaths = F.col("case_type") == "Deaths"
    return (national.groupBy("country_region")
            .agg(F.count_if(confirmed).alias("_n_confirmed"),
                 F.max(F.when(confirmed, F.col("iso3166_1"))).alias("iso3166_1"),
                 F.max(F.when(confirmed, F.col("total_cases"))).alias("total_cases"),
                 F.max(F.when(confirmed, F.col("new_cases"))).alias("peak_new_cases"),
                 F.max(F.when(deaths, F.col("total_cases"))).alias("total_deaths"))
            .where(F.col("_n_confirmed") > 0)
            .select("country_region", "iso3166_1", "total_cases", "peak_new_cases", "total_deaths"))


def monthly_totals(raw: DataFrame, case_type: str = "Confirmed") -> DataFrame:
    """Largest daily national sum within each calendar month.

    Subregions are summed per day first, then the month's maximum is taken;
    both steps are partial aggregates.
    """
    daily = (raw.where(F.col("case_type") == case_type)
             .groupBy("country_region", "date").agg(F.sum("cases").alias("day_cases")))
    return (daily.groupBy("country_region", F.trunc("date", "month").alias("month"))
            .agg(F.max("day_cases").alias("cumulative_cases")))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one labelled row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return _union_all(parts)


def compare_table_extents(tables: Mapping[str, tuple[DataFrame, str | Column]]) -> DataFrame:
    """Row count and date range per table; each table names its own date column."""
    parts = []
    for name, (df, date_col) in tables.items():
        d = F.col(date_col) if isinstance(date_col, str) else date_col
        parts.append(df.select(d.cast("date").alias("_d"))
                     .agg(F.count(F.lit(1)).alias("row_count"),
                          F.min("_d").alias("earliest_date"), F.max("_d").alias("latest_date"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             "earliest_date", "latest_date"))
    return _union_all(parts)


def latest_date(df: DataFrame, date_col: str = "date") -> Column:
    """The table's largest date as a scalar subquery, evaluated once."""
    return df.agg(F.max(date_col)).scalar()


def top_countries_latest(raw: DataFrame, n: int | None = 20,
                         case_type: str = "Confirmed") -> DataFrame:
    """Countries with the highest total on the latest date of the whole table.

    A country that did not report on that date drops out.
    """
    last = latest_date(raw)
    out = (raw.where((F.col("case_type") == case_type) & (F.col("date") == last))
           .groupBy("country_region").agg(F.sum("cases").alias("total_confirmed"))
           .orderBy(F.desc_nulls_last("total_confirmed"), F.asc("country_region")))
    return out.limit(n) if n is not None else out


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_ledger(raw: DataFrame) -> DataFrame:
    """What each UTC day's load added to the national rollup.

    Rows are first summed per group and day, so the order of loads is looked
    up among few rows.  The running totals go over one row per day.
    """
    parts = (raw.where(F.col("last_updated").isNotNull())
             .groupBy(*ROLLUP_KEYS, utc_date("last_updated").alias("load_date"))
             .agg(F.count("*").alias("n"), F.sum("cases").alias("cases"), F.sum("difference").alias("difference")))
    first = F.row_number().over(Window.partitionBy(*ROLLUP_KEYS).orderBy("load_date")) == 1
    days = parts.withColumn("first", first).groupBy("load_date").agg(
        F.sum("n").alias("loaded_rows"), F.count("*").alias("touched_groups"),
        F.count_if("first").alias("new_groups"), F.min("date").alias("oldest_date"),
        F.coalesce(F.sum("cases"), F.lit(0)).alias("cases_added"),
        F.coalesce(F.sum("difference"), F.lit(0)).alias("new_cases_added"))
    so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("*", F.sum("new_groups").over(so_far).alias("groups_after"),
                       F.sum("cases_added").over(so_far).alias("cases_after"))
