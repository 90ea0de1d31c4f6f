"""Reports over the raw case reports and the national rollup.

Reports on national series group the raw reports anew unless they are given
the rollup as ``national``, usually a stored one
(:func:`panelseries.plans.jobs.stored_national`).  Their further keyword
arguments (country, case type, dates, window and so on) are those of the
operator they call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelseries.functions.columns import utc_date
from panelseries.operators import quality, rollup, series
from panelseries.sources.tables import read_table

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_reports")


def _national(spark: SparkSession, tables_dir: str, national: DataFrame | None) -> DataFrame:
    return rollup.national_daily(_raw(spark, tables_dir)) if national is None else national


def case_series(spark: SparkSession, tables_dir: str, national: DataFrame | None = None,
                **choice) -> DataFrame:
    """Every country's confirmed cumulative total and new cases by date."""
    return series.case_series(_national(spark, tables_dir, national), **choice)


def confirmed_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily national confirmed totals per country, the base of the enrichment."""
    return rollup.confirmed_daily(_raw(spark, tables_dir))


def list_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries of the rollup with their ISO codes."""
    return rollup.list_countries(_raw(spark, tables_dir))


def dataset_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, date span, distinct dates and countries of the raw reports."""
    return rollup.dataset_extent(_raw(spark, tables_dir))


def rows_by_case_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per case type."""
    return rollup.rows_by_case_type(_raw(spark, tables_dir))


def granularity_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subregional and national rows per case type."""
    return rollup.granularity_split(_raw(spark, tables_dir))


def subregion_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten provinces with most confirmed rows in the county-reporting country."""
    raw = _raw(spark, tables_dir)
    return rollup.subregion_row_counts(raw, quality.county_reporting_country(raw))


def country_outcomes(spark: SparkSession, tables_dir: str, national: DataFrame | None = None) -> DataFrame:
    """Per-country code, highest total, highest daily increase, highest deaths."""
    return rollup.country_outcomes(_national(spark, tables_dir, national))


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's confirmed cumulative total per calendar month."""
    return rollup.monthly_totals(_raw(spark, tables_dir))


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month growth of the confirmed cumulative total, in percent."""
    return series.month_over_month_growth(rollup.monthly_totals(_raw(spark, tables_dir)))


LOADED_TABLES = ("case_reports", "vaccination_reports", "geo_index", "indicator_series",
                 "county_demographics", "annotation_docs", "annotation_submissions",
                 "source_docs", "source_submissions", "query_history")


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each loaded table."""
    return rollup.table_row_counts({name: read_table(spark, tables_dir, name)
                                    for name in LOADED_TABLES})


def compare_table_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and date range of each time-stamped table."""
    t = {name: read_table(spark, tables_dir, name)
         for name in ("case_reports", "vaccination_reports", "indicator_series",
                      "annotation_docs", "query_history")}
    return rollup.compare_table_extents({
        "case_reports": (t["case_reports"], "date"),
        "vaccination_reports": (t["vaccination_reports"], "date"),
        "indicator_series": (t["indicator_series"], "date"),
        "annotation_docs": (t["annotation_docs"], "date"),
        "query_history": (t["query_history"], utc_date("start_time")),
    })


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 20 raw rows in a stated total order, with a projection."""
    cols = ["country_region", "province_state", "fips", "date", "case_type", "cases"]
    return (_raw(spark, tables_dir).select(*cols)
            .orderBy(*[F.asc_nulls_first(c) for c in cols]).limit(20))


def top_countries_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 countries with the highest confirmed total on the latest date."""
    return rollup.top_countries_latest(_raw(spark, tables_dir))


def fatality_rate_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 countries with the highest fatality rate on the latest date."""
    return series.fatality_rate_latest(_raw(spark, tables_dir))


def fatality_rate_series(spark: SparkSession, tables_dir: str, national: DataFrame | None = None,
                         **choice) -> DataFrame:
    """Fatality rate per country and date from the national rollup."""
    return series.fatality_rate_series(_national(spark, tables_dir, national), **choice)


def vaccination_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entity's fully vaccinated share by date, as reported."""
    return series.vaccination_series(read_table(spark, tables_dir, "vaccination_reports"))


def date_preset_filter(spark: SparkSession, tables_dir: str, national: DataFrame | None = None,
                       **choice) -> DataFrame:
    """The last 90 days of the national rollup, counted back from its end."""
    return series.date_preset_filter(_national(spark, tables_dir, national), **{"preset": 90} | choice)


def daily_from_cumulative(spark: SparkSession, tables_dir: str, national: DataFrame | None = None) -> DataFrame:
    """Lag-derived daily change per country and case type."""
    return series.daily_from_cumulative(_national(spark, tables_dir, national))


def rolling_average_7d(spark: SparkSession, tables_dir: str, national: DataFrame | None = None) -> DataFrame:
    """Seven-row trailing mean of the lag-derived daily change, full history."""
    return series.rolling_average_7d(_national(spark, tables_dir, national))


def rolling_average(spark: SparkSession, tables_dir: str, national: DataFrame | None = None,
                    **choice) -> DataFrame:
    """Trailing 14-row mean of confirmed new cases within 2021 and 2022."""
    return series.rolling_average(_national(spark, tables_dir, national),
                                  **{"window": 14, "start": "2021-01-01", "end": "2022-12-31"} | choice)


def peak_day(spark: SparkSession, tables_dir: str, national: DataFrame | None = None,
             **choice) -> DataFrame:
    """The 20 countries with the largest single-day confirmed rise."""
    return series.peak_day(_national(spark, tables_dir, national), **choice)


def most_recent_rows(spark: SparkSession, tables_dir: str, national: DataFrame | None = None,
                     **choice) -> DataFrame:
    """The 30 newest rows of each series, averaged over the full history first."""
    return series.most_recent_rows(series.rolling_average_7d(_national(spark, tables_dir, national)), **choice)


def regularize_daily(spark: SparkSession, tables_dir: str, national: DataFrame | None = None,
                     **choice) -> DataFrame:
    """Gap-free, non-negative daily confirmed new cases per country."""
    return series.regularize_daily(series.case_series(_national(spark, tables_dir, national), **choice))


def dashboard_country_view(spark: SparkSession, tables_dir: str, national: DataFrame | None = None,
                           **choice) -> DataFrame:
    """The dashboard's 90-day view for every country."""
    return series.dashboard_country_view(_national(spark, tables_dir, national),
                                         read_table(spark, tables_dir, "vaccination_reports"), **choice)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in the key columns of the raw reports."""
    return quality.null_counts(_raw(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every group of raw rows sharing the full grain."""
    return quality.duplicate_keys(_raw(spark, tables_dir))


def negative_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative cumulative counts per case type."""
    return quality.negative_values(_raw(spark, tables_dir))


def cumulative_decreases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day a national cumulative total fell."""
    return quality.cumulative_decreases(_raw(spark, tables_dir))


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with missing reporting days."""
    return quality.reporting_gaps(_raw(spark, tables_dir))


def quality_audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row data-quality summary of the raw reports."""
    return quality.quality_summary(_raw(spark, tables_dir))


def distinct_key_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County codes of the reports and the demographics table, side by side."""
    raw = _raw(spark, tables_dir)
    hot = quality.county_reporting_country(raw)
    return quality.distinct_key_sample(
        {"case_reports": raw.where(F.col("country_region") == hot),
         "county_demographics": read_table(spark, tables_dir, "county_demographics")}, "fips")


def join_match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows of the county-reporting country that find a demographics row."""
    raw = _raw(spark, tables_dir)
    hot = quality.county_reporting_country(raw)
    return quality.join_match_rows(raw.where(F.col("country_region") == hot),
                                   read_table(spark, tables_dir, "county_demographics"), "fips")


def matched_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaccination entity names that exactly match a reported country."""
    return quality.matched_key_count(read_table(spark, tables_dir, "vaccination_reports"),
                                     _raw(spark, tables_dir), "country_region",
                                     name="vax_countries_matched")


def unmatched_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaccination entity names that match no reported country."""
    return quality.unmatched_keys(read_table(spark, tables_dir, "vaccination_reports"),
                                  _raw(spark, tables_dir), "country_region",
                                  name="unmatched_vaccination_country")


# Search terms for the log: reads of the national rollup, or raw reports
# grouped by date.
ROLLUP_QUERY_TERMS = [["national_daily_cases"], ["group by", "case_reports"]]


def search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest logged queries that read the rollup or group raw reports."""
    return quality.search_log(read_table(spark, tables_dir, "query_history"), ROLLUP_QUERY_TERMS)


def national_daily_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National totals from the newest load of each raw row, summing only the
    finest reporting level present for each country, case type and date."""
    return rollup.national_daily_deduplicated(_raw(spark, tables_dir))


def fips_repaired_match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demographics matches of the county-reporting country's rows, with
    county codes as stored and with lost leading zeros restored."""
    raw = _raw(spark, tables_dir)
    hot = quality.county_reporting_country(raw)
    return quality.county_code_repair(raw.where(F.col("country_region") == hot),
                                      read_table(spark, tables_dir, "county_demographics"))


def reporting_level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each series was reported by county, by province or nationally."""
    return quality.reporting_levels(_raw(spark, tables_dir))


def query_cost_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cost of logged queries on the raw reports and on the rollup."""
    return quality.query_costs(read_table(spark, tables_dir, "query_history"),
                               {"rollup": "national_daily_cases", "raw": "case_reports"})
