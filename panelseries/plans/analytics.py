"""Enrichment, profiling, waves, forecasts and clusters over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelseries.operators import cluster, enrich, forecast, profile, rollup, series, waves
from panelseries.sources.tables import read_table

PROFILE_NUMERIC = ["cases", "new_cases", "people_fully_vaccinated_per_hundred",
                   "gdp_per_capita_ppp", "population_total"]
PROFILE_TEXT = ["country_region", "iso3166_1", "iso_alpha2"]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_reports")


def _national(spark: SparkSession, tables_dir: str, national: DataFrame | None) -> DataFrame:
    """The rollup as given, or else grouped from the raw reports."""
    return rollup.national_daily(_raw(spark, tables_dir)) if national is None else national


def enriched_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed daily totals with vaccination coverage, GDP and population."""
    econ = enrich.country_indicators(read_table(spark, tables_dir, "geo_index"),
                                     read_table(spark, tables_dir, "indicator_series"))
    return enrich.enrich_cases(rollup.confirmed_daily(_raw(spark, tables_dir)),
                               read_table(spark, tables_dir, "vaccination_reports"), econ)


def join_vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed daily totals with the fully vaccinated share, exact names."""
    return enrich.join_vaccinations(rollup.confirmed_daily(_raw(spark, tables_dir)),
                                    read_table(spark, tables_dir, "vaccination_reports"))


def vaccination_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaccination entity names paired with the reported countries they denote."""
    return enrich.vaccination_name_matches(read_table(spark, tables_dir, "vaccination_reports"),
                                           _raw(spark, tables_dir))


def country_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest GDP per capita and population of each country-level geography."""
    return enrich.country_indicators(read_table(spark, tables_dir, "geo_index"),
                                     read_table(spark, tables_dir, "indicator_series"))


def country_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest population of each country-level geography with a series."""
    return enrich.country_population(read_table(spark, tables_dir, "geo_index"),
                                     read_table(spark, tables_dir, "indicator_series"))


def latest_indicator_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest value of every indicator of every geography."""
    return enrich.latest_indicator_values(read_table(spark, tables_dir, "indicator_series"))


def outcomes_with_population(spark: SparkSession, tables_dir: str, national: DataFrame | None = None) -> DataFrame:
    """Country outcome totals with a positive latest population."""
    return enrich.outcomes_with_population(
        rollup.country_outcomes(_national(spark, tables_dir, national)),
        country_population(spark, tables_dir))


def per_capita_features(spark: SparkSession, tables_dir: str, national: DataFrame | None = None) -> DataFrame:
    """Per-capita outcome features per country."""
    return cluster.per_capita_features(outcomes_with_population(spark, tables_dir, national))


def standardize_features(spark: SparkSession, tables_dir: str, national: DataFrame | None = None) -> DataFrame:
    """Z-scores of the per-capita features across countries."""
    z = cluster.standardize(per_capita_features(spark, tables_dir, national))
    return z.select("country_region", "iso3166_1", *[f"z_{c}" for c in cluster.FEATURES])


def country_clusters(spark: SparkSession, tables_dir: str, national: DataFrame | None = None,
                     k: int = 4) -> DataFrame:
    """Countries grouped into ``k`` clusters by per-capita outcomes."""
    return cluster.cluster_countries(per_capita_features(spark, tables_dir, national), k=k)


def enrichment_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of enriched rows that found their economic indicators."""
    return enrich.enrichment_match_rate(enriched_cases(spark, tables_dir))


def enrichment_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries whose enriched rows found no economic indicators."""
    return enrich.enrichment_unmatched(enriched_cases(spark, tables_dir))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column profile of the enriched table."""
    return profile.profile_columns(enriched_cases(spark, tables_dir))


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact descriptive statistics of the enriched table's numeric columns."""
    return profile.profile_numeric(enriched_cases(spark, tables_dir), PROFILE_NUMERIC)


def profile_numeric_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the enriched table's numeric columns."""
    return profile.profile_numeric_approx(enriched_cases(spark, tables_dir), PROFILE_NUMERIC)


def profile_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct counts per column of the enriched table."""
    return profile.profile_distinct_approx(enriched_cases(spark, tables_dir))


def profile_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent values of each text column of the enriched table."""
    return profile.profile_top_values(enriched_cases(spark, tables_dir), PROFILE_TEXT)


def profile_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-bin histograms of the enriched table's numeric columns."""
    return profile.profile_histograms(enriched_cases(spark, tables_dir), PROFILE_NUMERIC)


def profile_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constant, unique, missing, zero-heavy and skewed columns of the enriched table."""
    return profile.profile_alerts(enriched_cases(spark, tables_dir))


def trend_flags(spark: SparkSession, tables_dir: str, national: DataFrame | None = None) -> DataFrame:
    """Smoothed confirmed new cases with rise and fall flags per country."""
    return waves.trend_flags(_national(spark, tables_dir, national))


def detected_waves(spark: SparkSession, tables_dir: str, national: DataFrame | None = None) -> DataFrame:
    """Every wave of every country's smoothed confirmed series."""
    return waves.detect_waves(waves.trend_flags(_national(spark, tables_dir, national)))


def top_waves(spark: SparkSession, tables_dir: str, national: DataFrame | None = None) -> DataFrame:
    """Each country's ten largest waves."""
    return waves.top_waves(detected_waves(spark, tables_dir, national))


def waves_with_annotations(spark: SparkSession, tables_dir: str, national: DataFrame | None = None) -> DataFrame:
    """Waves paired with the annotations of the same country dated inside them."""
    return waves.waves_with_annotations(detected_waves(spark, tables_dir, national),
                                        read_table(spark, tables_dir, "annotation_docs"))


def wave_annotation_coverage(spark: SparkSession, tables_dir: str, national: DataFrame | None = None) -> DataFrame:
    """Per country, the detected waves with and without annotations inside them."""
    return waves.wave_annotation_coverage(detected_waves(spark, tables_dir, national),
                                          read_table(spark, tables_dir, "annotation_docs"))


def forecast_eligibility(spark: SparkSession, tables_dir: str, national: DataFrame | None = None) -> DataFrame:
    """Which countries have at least 14 observed confirmed rows."""
    return forecast.forecast_eligibility(series.case_series(_national(spark, tables_dir, national)))


def forecasts(spark: SparkSession, tables_dir: str, horizon: int = 14,
              national: DataFrame | None = None) -> DataFrame:
    """Next ``horizon`` days of confirmed new cases for every eligible country."""
    confirmed = series.case_series(_national(spark, tables_dir, national))
    eligible = (forecast.forecast_eligibility(confirmed)
                .where(F.col("eligible")).select("country_region"))
    regular = series.regularize_daily(confirmed.join(eligible, "country_region", "left_semi"))
    return forecast.forecast_holt_winters(regular, horizon=horizon)
