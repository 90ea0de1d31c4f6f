"""Batch jobs that store their results.

Each job writes under a folder of its own (by default a stable folder per
input folder below the session's output root, replaced on every run) and
returns the stored result read back, so what a caller sees is exactly what
was written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelseries.operators import (cluster, clusterings, courses, delays, enrich, forecast, hierarchy, names,
                                   phases, profile, quality, rollup, series, waves)
from panelseries.plans import analytics
from panelseries.schemas import NATIONAL_DAILY
from panelseries.session import dataset_dir
from panelseries.sources import sinks
from panelseries.sources.sinks import materialize_table, to_json_records, write_clustered
from panelseries.sources.tables import read_table

CLUSTER_KEYS = ["case_type", "country_region", "date"]


def _out(spark: SparkSession, tables_dir: str, job: str, output: str | None) -> str:
    return output.rstrip("/") if output else dataset_dir(spark, tables_dir, job)


def write_all(tables: dict[str, DataFrame], threads: int = 4) -> dict[str, DataFrame]:
    """Replace several independent tables and return them read back, submitting
    the writes as concurrent Spark jobs so that small jobs share the cluster
    instead of queueing."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        writes = {path: pool.submit(materialize_table, df, path) for path, df in tables.items()}
        return {path: write.result() for path, write in writes.items()}


def national_rollup_build(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Roll the raw reports up to the national daily table and store it,
    replacing an earlier one, laid out by case type, country and date (one
    folder per case type, files range-partitioned and sorted on all three)."""
    raw = read_table(spark, tables_dir, "case_reports")
    path = _out(spark, tables_dir, "national_rollup_build", output)
    return write_clustered(rollup.national_daily(raw), f"{path}/national_daily", CLUSTER_KEYS,
                           partition_by=["case_type"])


def wave_detection_batch(spark: SparkSession, tables_dir: str, output: str | None = None,
                         national: DataFrame | None = None) -> DataFrame:
    """Store the national table and the smoothed series with trend flags,
    then list every wave of every country from the stored series.  A national
    table given as ``national`` is used as it is and not stored again."""
    path = _out(spark, tables_dir, "wave_detection_batch", output)
    if national is None:
        national = write_clustered(rollup.national_daily(read_table(spark, tables_dir, "case_reports")),
                                   f"{path}/national_daily", CLUSTER_KEYS, partition_by=["case_type"])
    # The flags are already hash-partitioned by country by their windows;
    # sorting within those partitions gives each file whole, ordered series
    # without another shuffle.
    smoothed = materialize_table(waves.trend_flags(national)
                                 .sortWithinPartitions("country_region", "date"),
                                 f"{path}/smoothed")
    return waves.detect_waves(smoothed)


def confirmed_enrichment_etl(spark: SparkSession, tables_dir: str,
                             output: str | None = None) -> DataFrame:
    """Enrich the confirmed daily totals, audit the economy match and profile
    the stored table.

    Writes ``enriched``, ``match_rate``, ``unmatched`` and one table per
    profile under ``profile/``; returns the stored enriched table.
    """
    path = _out(spark, tables_dir, "confirmed_enrichment_etl", output)
    enriched = materialize_table(analytics.enriched_cases(spark, tables_dir), f"{path}/enriched")
    reports = {
        "match_rate": enrich.enrichment_match_rate(enriched),
        "unmatched": enrich.enrichment_unmatched(enriched).orderBy("country_region"),
        "profile/columns": profile.profile_columns(enriched),
        "profile/numeric": profile.profile_numeric(enriched, analytics.PROFILE_NUMERIC),
        "profile/top_values": profile.profile_top_values(enriched, analytics.PROFILE_TEXT),
        "profile/histograms": profile.profile_histograms(enriched, analytics.PROFILE_NUMERIC),
    }
    stored = write_all({f"{path}/{name}": df for name, df in reports.items()})
    materialize_table(profile.alerts_from_profiles(stored[f"{path}/profile/columns"],
                                                   stored[f"{path}/profile/numeric"]), f"{path}/profile/alerts")
    return enriched


def export_json_records(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Export the country outcome table as JSON lines, one object per row.

    Returns the written records with the country repeated alongside.
    """
    path = _out(spark, tables_dir, "export_json_records", output)
    outcomes = rollup.country_outcomes(rollup.national_daily(read_table(spark, tables_dir, "case_reports")))
    version = sinks.new_version(f"{path}/records")
    to_json_records(outcomes).write.text(version)
    sinks.publish(spark, version)
    lines = spark.read.text(version)
    return lines.select(F.get_json_object("value", "$.country_region").alias("country_region"),
                        F.col("value").alias("record"))


ROLLING_EXPORT_SCHEMA = T.StructType([
    T.StructField("country_region", T.StringType()), T.StructField("case_type", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("cases", T.LongType()),
    T.StructField("new_cases", T.LongType()), T.StructField("rolling_avg", T.DoubleType())])


def rolling_average_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Export each series' daily new cases with their trailing 7-row mean as
    JSON records; returns the export read back."""
    path = _out(spark, tables_dir, "rolling_average_export", output)
    national = rollup.national_daily(read_table(spark, tables_dir, "case_reports"))
    version = sinks.new_version(f"{path}/records")
    sinks.export_json_records(series.rolling_mean_by_series(national, 7), version)
    sinks.publish(spark, version)
    return spark.read.schema(ROLLING_EXPORT_SCHEMA).option("dateFormat", "yyyy-MM-dd").json(version)


def forecast_all_countries(spark: SparkSession, tables_dir: str, output: str | None = None,
                           horizon: int = 14) -> DataFrame:
    """Forecast every eligible country and store the forecasts together with
    the skipped countries and their observed row counts."""
    path = _out(spark, tables_dir, "forecast_all_countries", output)
    raw = read_table(spark, tables_dir, "case_reports").where(F.col("case_type") == "Confirmed")
    confirmed = series.case_series(rollup.national_daily(raw)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        eligibility = forecast.forecast_eligibility(confirmed)
        materialize_table(eligibility.where(~F.col("eligible")).select("country_region", "observed_rows"),
                          f"{path}/skipped")
        eligible = eligibility.where(F.col("eligible")).select("country_region")
        regular = series.regularize_daily(confirmed.join(eligible, "country_region", "left_semi"))
        return materialize_table(forecast.forecast_holt_winters(regular, horizon=horizon),
                                 f"{path}/forecast")
    finally:
        confirmed.unpersist()


CLUSTER_SCHEMA = T.StructType([
    T.StructField("country_region", T.StringType()), T.StructField("iso3166_1", T.StringType()),
    T.StructField("cases_per_100k", T.DoubleType()),
    T.StructField("peak_new_cases_per_100k", T.DoubleType()),
    T.StructField("cfr_percent", T.DoubleType()), T.StructField("cluster", T.IntegerType())])


def country_clusters(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Cluster countries by per-capita outcomes and write the result as JSON
    records; returns the records read back."""
    path = _out(spark, tables_dir, "country_clusters", output)
    features = materialize_table(analytics.per_capita_features(spark, tables_dir), f"{path}/features")
    version = sinks.new_version(f"{path}/records")
    sinks.export_json_records(cluster.cluster_countries(features), version)
    sinks.publish(spark, version)
    return spark.read.schema(CLUSTER_SCHEMA).json(version)


def stored_national(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a stored national daily table, to be passed
    as ``national`` to the reports that work from it."""
    return spark.read.schema(NATIONAL_DAILY).parquet(sinks.current_version(spark, path))


def load_day_ledger(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store what each day's load added to the national table, to reconcile an
    incrementally kept one load by load."""
    path = _out(spark, tables_dir, "load_day_ledger", output)
    return materialize_table(rollup.load_ledger(read_table(spark, tables_dir, "case_reports")), f"{path}/ledger")


def county_incidence(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Cases and deaths per 100,000 people for each county of the country that
    reports by county; counties without demographics are also listed in a
    table of their own, ``without_demographics``."""
    path = _out(spark, tables_dir, "county_incidence", output)
    raw = read_table(spark, tables_dir, "case_reports")
    found = materialize_table(enrich.county_incidence(
        raw.where(F.col("country_region") == quality.county_reporting_country(raw)),
        read_table(spark, tables_dir, "county_demographics")), f"{path}/incidence")
    materialize_table(found.where("not has_demographics").select("fips", "total_cases", "total_deaths"),
                      f"{path}/without_demographics")
    return found.drop("has_demographics")


def enrichment_with_repaired_names(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store the enriched confirmed table with vaccination names matched up to
    case, accents and white space, and how many rows that gains (``gain``)."""
    path = _out(spark, tables_dir, "enrichment_with_repaired_names", output)
    reports = read_table(spark, tables_dir, "case_reports")
    enriched = materialize_table(enrich.enrich_by_folded_names(
        rollup.confirmed_daily(reports), read_table(spark, tables_dir, "vaccination_reports"),
        analytics.country_indicators(spark, tables_dir), reports), f"{path}/enriched")
    materialize_table(enrich.name_match_gain(enriched), f"{path}/gain")
    return enriched


def outcome_correlations(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """How countries' wealth and vaccination coverage go together with their
    case and death rates: the correlation of every pair of measures."""
    path = _out(spark, tables_dir, "outcome_correlations", output)
    context = analytics.enriched_cases(spark, tables_dir).groupBy("country_region").agg(
        F.max("gdp_per_capita_ppp").alias("gdp_per_capita_ppp"), F.max("population_total").alias("people"),
        F.max("people_fully_vaccinated_per_hundred").alias("fully_vaccinated"))
    outcomes = rollup.country_outcomes(rollup.national_daily(read_table(spark, tables_dir, "case_reports")))

    def rate(part: str, whole: str, per: int):
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole) * per)

    measures = materialize_table(context.join(outcomes, "country_region").select(
        "country_region", "gdp_per_capita_ppp", "fully_vaccinated",
        rate("total_cases", "people", 100000).alias("cases_per_100k"),
        rate("total_deaths", "people", 100000).alias("deaths_per_100k"),
        rate("total_deaths", "total_cases", 100).alias("cfr_percent")), f"{path}/measures")
    return enrich.pairwise_correlations(measures, "country_region", measures.columns[1:])


def wave_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One line per wave: new cases and deaths, vaccination coverage at its
    start, annotations and sources.  Stores the waves and the national table."""
    path = _out(spark, tables_dir, "wave_report", output)
    waves_found = materialize_table(wave_detection_batch(spark, tables_dir, path), f"{path}/waves")
    tables = [read_table(spark, tables_dir, t) for t in ("vaccination_reports", "annotation_docs", "source_docs")]
    return waves.wave_report(waves_found, stored_national(spark, f"{path}/national_daily"), *tables)


def forecast_backtest(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Score 14-day forecasts made every 30 days in the past; countries with
    too few rows for any are listed with their row counts in ``skipped``."""
    path = _out(spark, tables_dir, "forecast_backtest", output)
    raw = read_table(spark, tables_dir, "case_reports").where(F.col("case_type") == "Confirmed")
    confirmed = materialize_table(series.case_series(rollup.national_daily(raw)), f"{path}/confirmed")
    cuts = materialize_table(forecast.cut_offs(confirmed), f"{path}/cut_offs")
    materialize_table(confirmed.groupBy("country_region").agg(F.count("*").alias("observed_rows"))
                      .join(cuts, "country_region", "left_anti"), f"{path}/skipped")
    return materialize_table(forecast.backtest(series.regularize_daily(confirmed), confirmed, cuts), f"{path}/errors")


def answer_request_batch(spark: SparkSession, tables_dir: str, requests: DataFrame,
                         output: str | None = None, longest: int = 30) -> DataFrame:
    """Answer chart requests from one stored national table.

    Requests whose window is not 1 to ``longest`` are listed in ``rejected``,
    accepted ones that select no row in ``unanswered``.
    """
    path = _out(spark, tables_dir, "answer_request_batch", output)
    national_rollup_build(spark, tables_dir, path)
    valid = F.coalesce(F.col("window").between(1, longest), F.lit(False))
    materialize_table(requests.where(~valid), f"{path}/rejected")
    accepted = requests.where(valid)
    answers = materialize_table(series.answer_requests(
        stored_national(spark, f"{path}/national_daily"), accepted, longest), f"{path}/answers")
    materialize_table(accepted.join(answers.select("request_id").distinct(), "request_id", "left_anti"),
                      f"{path}/unanswered")
    return answers


def cluster_count_selection(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Compare country clusterings for every number of clusters from 2 to 10.

    Stores the features, and every clustering by country in ``assignments``.
    """
    path = _out(spark, tables_dir, "cluster_count_selection", output)
    features = materialize_table(analytics.per_capita_features(spark, tables_dir), f"{path}/features")
    scaled = [f"z_{c}" for c in cluster.FEATURES]
    rows = materialize_table(cluster.standardize(features).select("country_region", "iso3166_1", *scaled)
                             .withColumn("row", F.monotonically_increasing_id()), f"{path}/standardized")
    ks = range(2, min(10, rows.select(*scaled).distinct().count()) + 1)
    if not ks:
        none = rows.select(F.lit(0).alias("k"), "row", F.lit(0).alias("cluster")).where("false")
        return clusterings.compare_clusterings(none.join(rows, "row"), scaled)
    assigned = materialize_table(clusterings.clusterings(rows, scaled, ks).join(rows, "row"), f"{path}/assignments")
    return clusterings.compare_clusterings(assigned, scaled)


def unreported_cases_estimate(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store how many new cases recent dates will show once late reports are
    in, beside what was known and what was finally reported."""
    path = _out(spark, tables_dir, "unreported_cases_estimate", output)
    return materialize_table(delays.unreported_cases(read_table(spark, tables_dir, "case_reports")), f"{path}/estimate")


def case_death_lag(spark: SparkSession, tables_dir: str, national: DataFrame | None = None) -> DataFrame:
    """By how many days deaths trail cases in each country."""
    if national is None:
        national = rollup.national_daily(read_table(spark, tables_dir, "case_reports"))
    return delays.death_lag(national)


def growth_phases(spark: SparkSession, tables_dir: str, national: DataFrame | None = None) -> DataFrame:
    """Phases of steady growth or decline of every country's epidemic."""
    if national is None:
        national = rollup.national_daily(read_table(spark, tables_dir, "case_reports"))
    return phases.growth_phases(waves.trend_flags(national))


def corrected_case_totals(spark: SparkSession, tables_dir: str, national: DataFrame | None = None) -> DataFrame:
    """Cumulative totals of every series, repaired where they fall."""
    if national is None:
        national = rollup.national_daily(read_table(spark, tables_dir, "case_reports"))
    return phases.corrected_totals(national)


def waves_with_sources(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every wave with the external sources about its country and time."""
    path = _out(spark, tables_dir, "waves_with_sources", output)
    found = materialize_table(wave_detection_batch(spark, tables_dir, path), f"{path}/waves")
    return waves.waves_with_sources(found, read_table(spark, tables_dir, "source_docs"))


def country_name_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reported country that each unmatched name in the side tables may mean."""
    written = [read_table(spark, tables_dir, t).select(F.col("country_region").alias("name"))
               for t in ("vaccination_reports", "annotation_docs", "annotation_submissions")]
    listed = [read_table(spark, tables_dir, t).select(F.explode("related_countries").alias("name"))
              for t in ("source_docs", "source_submissions")]
    return names.suggest_countries(reduce(DataFrame.union, written + listed), read_table(spark, tables_dir, "case_reports"))


def similar_country_courses(spark: SparkSession, tables_dir: str, output: str | None = None,
                            national: DataFrame | None = None, block_size: int = 16) -> DataFrame:
    """For each country, the ten whose epidemic took the most similar course,
    whatever its size and with shifts of up to four weeks."""
    path = _out(spark, tables_dir, "similar_country_courses", output)
    if national is None:
        national = rollup.national_daily(read_table(spark, tables_dir, "case_reports"))
    found = materialize_table(courses.standard_courses(national), f"{path}/courses")
    return materialize_table(courses.similar_courses(found, found.count() // block_size + 1), f"{path}/similar")


def province_forecasts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Forecast the next 14 days for provinces and countries, so that the
    provinces add up to their country every day."""
    path = _out(spark, tables_dir, "province_forecasts", output)
    daily = materialize_table(hierarchy.province_daily(read_table(spark, tables_dir, "case_reports")), f"{path}/daily")
    base = materialize_table(hierarchy.base_forecasts(daily), f"{path}/base")
    return hierarchy.reconcile(base)
