"""Reports that combine several tables, on small tables with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from panelseries.operators import enrich, series, waves
from panelseries.schemas import NATIONAL_DAILY


def day(n: int) -> dt.date:
    return dt.date(2021, 1, 1) + dt.timedelta(days=n - 1)


def national(spark, rows):
    return spark.createDataFrame([(c, None, kind, day(n), total, new) for c, kind, n, total, new in rows],
                                 "country_region string, iso3166_1 string, case_type string, date date, "
                                 "total_cases long, new_cases long").select(*NATIONAL_DAILY.fieldNames())


def test_wave_report_counts_what_bears_on_each_wave(spark):
    found = spark.createDataFrame([("A", 1, day(3), day(5)), ("A", 2, day(10), day(12)), ("B", 1, day(3), day(4))],
                                  "country_region string, wave_number long, wave_start date, wave_end date")
    daily = national(spark, [("A", "Confirmed", n, None, n) for n in range(1, 12)] + [("A", "Deaths", 4, None, 7)])
    vax = spark.createDataFrame([("A", day(1), 1.0), ("A", day(3), None), ("A", day(10), 9.0), ("A", day(11), 99.0)],
                                "country_region string, date date, people_fully_vaccinated_per_hundred double")
    notes = spark.createDataFrame([("A", day(5)), ("A", day(5)), ("A", day(6)), ("A", None)],
                                  "country_region string, date date")
    sources = spark.createDataFrame(
        [(["A", "A"], (day(5), None)), (["A", "B"], (day(1), day(3))), (["A"], (None, day(9))), (None, None)],
        "related_countries array<string>, date_range struct<start:date,end:date>")
    got = waves.wave_report(found, daily, vax, notes, sources).orderBy("country_region", "wave_number").collect()
    assert [tuple(r)[4:] for r in got] == [(12, 7, 1.0, 2, 2), (21, None, 9.0, 0, 1), (None, None, None, 0, 1)]


def test_each_request_has_its_own_dates_and_window(spark):
    daily = national(spark, [("A", "Confirmed", n, 10 * n, new) for n, new in enumerate([100, 2, None, 6, 1], 1)])
    asked = spark.createDataFrame([("open", "A", "Confirmed", None, None, 1), ("cut", "A", "Confirmed", day(2), day(4), 3),
                                   ("none", "a", "Confirmed", None, None, 3)],
                                  "request_id string, country_region string, case_type string, start date, end date, window int")
    got = {(r.request_id, r.date): r.rolling_avg for r in series.answer_requests(daily, asked).collect()}
    assert got == {("open", day(n)): v for n, v in enumerate([100, 2, None, 6, 1], 1)} \
        | {("cut", day(2)): 2, ("cut", day(3)): 2, ("cut", day(4)): 4}


def test_names_match_up_to_case_accents_and_spaces_unless_one_is_exact(spark):
    cases = spark.createDataFrame([("Côte  Bleue", day(1)), ("Nord", day(1)), ("NORD", day(1)), ("Sud", day(1))],
                                  "country_region string, date date")
    vax = spark.createDataFrame([("cote bleue ", day(1)), ("Nord", day(1)), ("nord", day(1)), ("Sud Est", day(1)), (None, day(1))],
                                "country_region string, date date")
    got = {(r.vaccination_name, r.country_region) for r in enrich.with_reported_country(vax, cases).collect()}
    assert got == {("cote bleue ", "Côte  Bleue"), ("Nord", "Nord"), ("nord", "Nord"), ("nord", "NORD")}


def test_correlations_share_ranks_and_skip_missing_values(spark):
    rows = [("p", 1.0, 1.0, 5.0), ("q", 2.0, 1.0, 5.0), ("r", 3.0, 4.0, 5.0), ("s", None, 0.0, 5.0)]
    table = spark.createDataFrame(rows, "name string, x double, y double, z double")
    got = {(r.metric_a, r.metric_b): tuple(r)[2:] for r in enrich.pairwise_correlations(table, "name", ["z", "y", "x"]).collect()}
    assert got["x", "y"] == (3, pytest.approx(3 / 12 ** 0.5), pytest.approx(1.5 / 3 ** 0.5))
    assert got["x", "z"] == (3, None, None) and got["y", "z"] == (4, None, None)
