"""Edge cases of log search, table extents and latest-day rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelseries.operators import quality, rollup, series
from panelseries.schemas import CASE_REPORTS, QUERY_HISTORY


def test_log_search_terms_are_literal_and_case_blind(spark):
    t = dt.datetime(2026, 1, 1, 12)
    rows = [("q1", "select * from NATIONAL_DAILY_CASES", 1, 5, t, "u", "SUCCESS"),
            ("q2", "select * from nationalXdailyXcases", 2, 5, t, "u", "SUCCESS"),
            ("q3", "SELECT date FROM case_reports GROUP BY date", None, 5, t, "u", "FAILED"),
            ("q4", "select date from case_reports group\nby date", 3, 5, t, "u", "SUCCESS"),
            ("q5", "ünïcödé " * 20 + "national_daily_cases", 4, 5, t - dt.timedelta(days=1), "u", "SUCCESS")]
    log = spark.createDataFrame(rows, QUERY_HISTORY)
    got = quality.search_log(log, [["national_daily_cases"], ["group by", "case_reports"]]).collect()
    assert [r.query_id for r in got] == ["q1", "q3", "q5"]
    assert got[1].bytes_scanned is None
    assert got[2].query_start == ("ünïcödé " * 20)[:60]


def test_extents_count_rows_with_null_dates(spark):
    df = spark.createDataFrame([(None,), (dt.date(2021, 1, 2),), (dt.date(2020, 5, 1),)], "date date")
    empty = spark.createDataFrame([], "date date")
    got = {r.table_name: (r.row_count, r.earliest_date, r.latest_date)
           for r in rollup.compare_table_extents({"a": (df, "date"), "b": (empty, "date")}).collect()}
    assert got == {"a": (3, dt.date(2020, 5, 1), dt.date(2021, 1, 2)), "b": (0, None, None)}
    assert {r.table_name: r.row_count for r in rollup.table_row_counts({"b": empty}).collect()} == {"b": 0}


def _raw(spark, rows):
    stamp = dt.datetime(2023, 3, 10)
    return spark.createDataFrame([(c, None, None, None, d, ct, v, 0, stamp) for c, d, ct, v in rows],
                                 CASE_REPORTS)


def test_latest_day_rankings(spark):
    last, before = dt.date(2023, 3, 9), dt.date(2023, 3, 8)
    raw = _raw(spark, [
        ("A", last, "Confirmed", 200), ("A", last, "Deaths", 3),
        ("B", last, "Confirmed", 300), ("B", last, "Deaths", None),
        ("C", last, "Confirmed", 0), ("C", last, "Deaths", 1),
        ("D", before, "Confirmed", 900), ("D", before, "Deaths", 9),
        ("E", last, "Confirmed", 100),
        ("F", last, "Confirmed", 8), ("F", last, "Deaths", 1)])
    got = [(r.country_region, r.case_fatality_rate_pct) for r in series.fatality_rate_latest(raw).collect()]
    assert got == [("F", 12.5), ("A", 1.5), ("B", None)]
    top = [(r.country_region, r.total_confirmed) for r in rollup.top_countries_latest(raw).collect()]
    assert top == [("B", 300), ("A", 200), ("E", 100), ("F", 8), ("C", 0)]


def test_half_way_rates_round_away_from_zero(spark):
    raw = _raw(spark, [("A", dt.date(2023, 3, 9), "Confirmed", 16), ("A", dt.date(2023, 3, 9), "Deaths", 1),
                       ("B", dt.date(2023, 3, 9), "Confirmed", 20000), ("B", dt.date(2023, 3, 9), "Deaths", 1)])
    got = {r.country_region: r.case_fatality_rate_pct for r in series.fatality_rate_latest(raw).collect()}
    assert got == {"A": 6.25, "B": 0.01}
    assert raw.where(F.col("cases") < 0).count() == 0
