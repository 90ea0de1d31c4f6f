"""Joins, audits, counts and smoothing on a few rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from panelseries.operators import enrich, quality, rollup, series, waves
from panelseries.schemas import CASE_REPORTS, GEO_INDEX, INDICATOR_SERIES, NATIONAL_DAILY, VACCINATION_REPORTS

GDP, PEOPLE = enrich.GDP_PER_CAPITA_PPP, enrich.POPULATION_TOTAL


def day(n: int) -> dt.date:
    return dt.date(2021, 1, 30) + dt.timedelta(days=n - 1)


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def raw(spark):
    rows = [("A", "x", "01001", "AA", day(1), "Confirmed", 5, 5), ("A", "x", "01001", "AA", day(1), "Confirmed", 5, 5),
            ("A", "y", None, None, day(1), "Confirmed", -2, None), ("A", None, None, "AA", day(3), "Confirmed", 9, 1),
            ("A", "x", "1003", "AA", day(3), "Deaths", 1, 1), ("B", None, None, None, day(1), "Confirmed", None, 4),
            ("C", None, None, "CC", day(2), "Confirmed", 7, 7), (None, None, None, None, day(2), None, -8, 0)]
    return spark.createDataFrame([(*r, dt.datetime(2023, 3, 10)) for r in rows], CASE_REPORTS)


@pytest.fixture(scope="module")
def geo(spark):
    return spark.createDataFrame([("g/A", "A", "AA", "Country"), ("g/A1", "x", "AA", "State"), ("g/B", "B", None, "Country"),
                                  ("g/C", "C", "CC", "Country"), ("g/D", "D", "DD", "Country")], GEO_INDEX)


@pytest.fixture(scope="module")
def indicators(spark):
    return spark.createDataFrame([("g/A", GDP, day(1), 10.0), ("g/A", GDP, day(9), 12.0), ("g/A", PEOPLE, day(1), 100.0),
                                  ("g/A", "other", day(99), 1.0), ("g/A1", PEOPLE, day(1), 30.0), ("g/B", PEOPLE, day(1), 50.0),
                                  ("g/C", PEOPLE, day(1), 70.0), ("g/C", PEOPLE, day(2), None)], INDICATOR_SERIES)


def test_countries_take_their_newest_indicators(geo, indicators):
    assert found(enrich.country_indicators(geo, indicators)) == [
        ("g/A", "AA", 12.0, 100.0), ("g/B", None, None, 50.0), ("g/C", "CC", None, None), ("g/D", "DD", None, None)]
    assert found(enrich.country_population(geo, indicators)) == [
        ("g/A", "AA", 100.0), ("g/B", None, 50.0), ("g/C", "CC", None)]


def test_enriched_days_and_their_match_rate(spark, raw, geo, indicators):
    daily = rollup.confirmed_daily(raw)
    assert found(daily) == [("A", "AA", day(1), 8, 10), ("A", "AA", day(3), 9, 1), ("B", None, day(1), None, 4),
                            ("C", "CC", day(2), 7, 7)]
    vax = spark.createDataFrame([("A", day(1), 1.5, None, None), ("A", day(1), 2.5, None, None), ("A", day(2), 3.0, None, None),
                                 ("a", day(3), 4.0, None, None), ("B", day(1), None, 9.0, 9)], VACCINATION_REPORTS)
    got = enrich.enrich_cases(daily, vax, enrich.country_indicators(geo, indicators))
    assert found(got) == [
        ("A", "AA", day(1), 8, 10, 1.5, "AA", 12.0, 100.0), ("A", "AA", day(1), 8, 10, 2.5, "AA", 12.0, 100.0),
        ("A", "AA", day(3), 9, 1, None, "AA", 12.0, 100.0), ("B", None, day(1), None, 4, None, None, None, None),
        ("C", "CC", day(2), 7, 7, None, "CC", None, None)]
    assert found(enrich.enrichment_match_rate(got)) == [(4, 5, 0.8)]
    assert found(enrich.enrichment_match_rate(got.limit(0))) == [(0, 0, None)]
    assert found(enrich.enrichment_unmatched(got)) == [("B",)]


def test_outcomes_keep_countries_with_people(spark):
    outcomes = spark.createDataFrame([("A", "AA", 9, 5, 1), ("B", None, 4, 4, None), ("C", "CC", 7, 7, 0), ("D", "DD", 1, 1, 1)],
                                     "country_region string, iso3166_1 string, total_cases long, peak_new_cases long, total_deaths long")
    people = spark.createDataFrame([("g/A", "AA", 100.0), ("g/B", None, 50.0), ("g/C", "CC", 0.0), ("g/D", "DD", None)],
                                   "geo_id string, iso_alpha2 string, population_total double")
    assert found(enrich.outcomes_with_population(outcomes, people)) == [("A", "AA", 9, 5, 1, 100.0)]


def test_audit_of_the_raw_reports(raw):
    assert found(quality.null_counts(raw)) == [(1, 0, 1, 1)]
    grain = ["country_region", "province_state", "date"]
    assert found(quality.duplicate_keys(raw, grain)) == [("A", "x", day(1), 2)]
    assert found(quality.negative_values(raw)) == [("Confirmed", 1, -2), (None, 1, -8)]
    assert found(quality.quality_summary(raw)) == [(8, 3, day(1), day(3), 1, 2, 2)]
    assert found(quality.quality_summary(raw.limit(0))) == [(0, 0, None, None, 0, 0, 0)]


def test_join_keys(spark, raw):
    counties = spark.createDataFrame([("01001",), ("01001",), ("01003",), (None,)], "fips string")
    assert found(quality.join_match_rows(raw, counties, "fips")) == [(4,)]
    assert found(quality.county_code_repair(raw, counties)) == [(4, 5)]
    assert found(quality.matched_key_count(raw, counties, "fips")) == [(1,)]
    assert found(quality.unmatched_keys(raw, counties, "fips")) == [("1003",), (None,)]


def test_counts_of_the_raw_reports(raw):
    assert found(rollup.list_countries(raw)) == [("A", "AA"), ("B", None), ("C", "CC"), (None, None)]
    assert found(rollup.dataset_extent(raw)) == [(8, day(1), day(3), 3, 3)]
    assert found(rollup.rows_by_case_type(raw)) == [("Confirmed", 6), ("Deaths", 1), (None, 1)]
    assert found(rollup.granularity_split(raw)) == [("Confirmed", 6, 3, 3), ("Deaths", 1, 1, 0), (None, 1, 0, 1)]
    assert [tuple(r) for r in rollup.subregion_row_counts(raw, "A").collect()] == [("x", 2), (None, 1), ("y", 1)]
    february = dt.date(2021, 2, 1)
    assert found(rollup.monthly_totals(raw)) == [("A", dt.date(2021, 1, 1), 8), ("A", february, 9),
                                                 ("B", dt.date(2021, 1, 1), None), ("C", dt.date(2021, 1, 1), 7)]


def test_trailing_means_and_trend_flags(spark):
    new = [7, None, 1, 4, 4, 4, 4, 4, 18]
    totals = [7, 7, 8, 12, 16, 20, 24, 28, 46]
    daily = spark.createDataFrame([("A", None, "Confirmed", day(n), t, x) for n, (t, x) in enumerate(zip(totals, new, strict=True), 1)],
                                  NATIONAL_DAILY)
    by_day = series.rolling_average_7d(daily).orderBy("date").collect()
    assert [r.daily_new_cases for r in by_day] == [None, 0, 1, 4, 4, 4, 4, 4, 18]
    assert [r.new_cases_7day_avg for r in by_day] == pytest.approx([None, 0, 1 / 2, 5 / 3, 9 / 4, 13 / 5, 17 / 6, 3, 39 / 7])
    flags = waves.trend_flags(daily).orderBy("date").collect()
    assert [r.smoothed_new_cases for r in flags] == pytest.approx([7, 7, 4, 4, 4, 4, 4, 3.5, 39 / 7])
    assert [(r.is_up, r.is_down) for r in flags] == [
        (None, None)] * 3 + [(False, True), (False, True), (False, False), (False, False), (False, True), (True, False)]


def test_duplicate_keys_are_dealt_out_by_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "GROUPED_ROWS_A_TASK", 10)
    keys = spark.range(0, 100, 1, 4).selectExpr("if(id % 4 = 0, null, if(id < 50, 'often', string(id))) as key")
    found = quality.duplicate_keys(keys, ["key"])
    assert {tuple(r) for r in found.collect()} == {(None, 25), ("often", 37)}
    assert found.rdd.getNumPartitions() == 11
