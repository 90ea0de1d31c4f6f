"""Hand-made series with known answers for the rollup and series operators.

Days run 2020-03-01 to 2020-03-04; each cell is (cases, difference).
Country A reports two provinces plus a national deaths series; B skips day 3.
"""

from __future__ import annotations

import datetime as dt

import pytest

from panelseries.operators import cluster, quality, rollup, series

D = [dt.date(2020, 3, d) for d in range(1, 5)]
CELLS = {
    ("A", "north", "Confirmed"): [(1, 1), (3, 2), (6, 3), (10, 4)],
    ("A", "south", "Confirmed"): [(0, 0), (2, 2), (2, 0), (1, -1)],
    ("A", None, "Deaths"): [(0, 0), (0, 0), (1, 1), (1, 0)],
    ("B", None, "Confirmed"): [(5, 5), (9, 4), None, (7, -2)],
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for (country, province, case_type), cells in CELLS.items():
        for day, cell in zip(D, cells):
            if cell is not None:
                rows.append((country, province, None, country * 2, day, case_type, cell[0], cell[1],
                             dt.datetime(2020, 3, 5)))
    return spark.createDataFrame(
        rows, "country_region string, province_state string, fips string, iso3166_1 string, "
              "date date, case_type string, cases long, difference long, last_updated timestamp")


def _by(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*cols[:2]).collect()]


def test_national_rollup(raw):
    a = rollup.national_daily(raw).where("country_region = 'A' AND case_type = 'Confirmed'")
    assert [r.total_cases for r in a.orderBy("date").collect()] == [1, 5, 8, 11]
    assert [r.new_cases for r in a.orderBy("date").collect()] == [1, 4, 3, 3]


def test_lag_difference(raw):
    d = series.daily_from_cumulative(rollup.national_daily(raw)).where("case_type = 'Confirmed'")
    got = {}
    for r in d.orderBy("date").collect():
        got.setdefault(r.country_region, []).append(r.daily_new_cases)
    assert got == {"A": [None, 4, 3, 3], "B": [None, 4, -2]}


def test_rolling_average_restarts_at_start(raw):
    n = rollup.national_daily(raw)
    full = series.rolling_average(n, window=2, country="A")
    assert [r.rolling_avg for r in full.collect()] == [1.0, 2.5, 3.5, 3.0]
    late = series.rolling_average(n, window=2, country="A", start="2020-03-03")
    assert [r.rolling_avg for r in late.collect()] == [3.0, 3.0]
    with pytest.raises(ValueError):
        series.rolling_average(n, window=31)


def test_peak_day_ignores_first_null(raw):
    got = {r.country_region: (r.peak_date, r.peak_new_cases)
           for r in series.peak_day(rollup.national_daily(raw)).collect()}
    assert got == {"A": (D[1], 4), "B": (D[1], 4)}


def test_cumulative_decreases_and_gaps(raw):
    dec = quality.cumulative_decreases(raw).collect()
    assert [(r.country_region, r.date, r.prev_day_cases, r.current_day_cases) for r in dec] == \
        [("B", D[3], 9, 7)]
    gaps = quality.reporting_gaps(raw).collect()
    assert [(r.country_region, r.actual_reporting_days, r.expected_reporting_days, r.missing_days)
            for r in gaps] == [("B", 3, 4, 1)]


def test_fatality_rate_latest(raw):
    got = series.fatality_rate_latest(raw).collect()
    assert [(r.country_region, r.confirmed, r.deaths, r.case_fatality_rate_pct) for r in got] == \
        [("A", 11, 1, 9.09)]


def test_outcomes_use_maxima(raw):
    got = {r.country_region: r for r in rollup.country_outcomes(rollup.national_daily(raw)).collect()}
    assert (got["B"].total_cases, got["B"].peak_new_cases, got["B"].total_deaths) == (9, 5, None)
    assert (got["A"].total_cases, got["A"].total_deaths) == (11, 1)


def test_regularize_fills_and_clips(raw):
    reg = series.regularize_daily(series.case_series(rollup.national_daily(raw)))
    got = [r.new_cases for r in reg.where("country_region = 'B'").orderBy("date").collect()]
    assert got == [5, 4, 0, 0]


def test_date_preset_bounds(raw):
    n = rollup.national_daily(raw)
    assert {r.date for r in series.date_preset_filter(n, 1).collect()} == {D[2], D[3]}
    assert series.date_preset_filter(n, "all").count() == n.count()


def test_month_over_month_rounding(spark):
    monthly = spark.createDataFrame(
        [("x", dt.date(2020, m, 1), v) for m, v in [(1, 3), (2, 4), (3, 4), (4, 0), (5, 7), (6, None)]]
        + [("y", dt.date(2020, 1, 1), 200), ("y", dt.date(2020, 2, 1), 201)],
        "country_region string, month date, cumulative_cases long")
    got = {(r.country_region, r.month.month): r.mom_growth_pct
           for r in series.month_over_month_growth(monthly).collect()}
    assert got[("x", 2)] == 33.33 and got[("x", 3)] == 0.0 and got[("x", 4)] == -100.0
    assert got[("x", 5)] is None and got[("x", 6)] is None and got[("x", 1)] is None
    assert got[("y", 2)] == 0.5


def test_per_capita_and_standardize(spark):
    outcomes = spark.createDataFrame(
        [("zero", "ZZ", 0, 0, 1, 100.0), ("nodeaths", "ND", 50, 5, None, 1000.0),
         ("ok", "OK", 10, 2, 1, 100.0)],
        "country_region string, iso3166_1 string, total_cases long, peak_new_cases long, "
        "total_deaths long, population_total double")
    feats = {r.country_region: r for r in cluster.per_capita_features(outcomes).collect()}
    assert set(feats) == {"nodeaths", "ok"}
    assert feats["nodeaths"].cfr_percent == 0.0 and feats["ok"].cfr_percent == 10.0
    df = spark.createDataFrame([(str(v), "X", float(v)) for v in (1, 2, 3, 10)],
                               "country_region string, iso3166_1 string, f double")
    z = {r.country_region: r.z_f for r in cluster.standardize(df, ["f"]).collect()}
    assert z["10"] == pytest.approx((10 - 4) / 3.5355339, rel=1e-6)
    const = spark.createDataFrame([("a", "A", 2.0), ("b", "B", 2.0)], "country_region string, iso3166_1 string, f double")
    assert {r.z_f for r in cluster.standardize(const, ["f"]).collect()} == {0.0}


def test_deduplicated_rollup_uses_finest_level_and_newest_load(spark):
    t0, t1 = dt.datetime(2020, 3, 5), dt.datetime(2020, 4, 1)
    rows = [
        ("A", "p1", "00001", "AA", D[0], "Confirmed", 5, 5, t0),
        ("A", "p1", "00001", "AA", D[0], "Confirmed", 5, 5, t0),    # exact repeat
        ("A", "p1", "00002", "AA", D[0], "Confirmed", 3, 3, t0),
        ("A", "p1", "00002", "AA", D[0], "Confirmed", 4, 4, t1),    # later revision wins
        ("A", "p1", None, "AA", D[0], "Confirmed", 8, 8, t0),       # province row over its counties, not added
        ("A", "p2", None, "AA", D[0], "Confirmed", 6, 6, t0),       # province without county rows
        ("A", None, "00009", "AA", D[0], "Confirmed", 2, 2, t0),    # county of no named province
        ("A", None, None, "AA", D[0], "Confirmed", 100, 100, t0),   # national row, not added
        ("B", "north", None, None, D[0], "Confirmed", 7, 1, t0),
        ("B", None, None, "BB", D[0], "Confirmed", 9, 2, t0),
        ("C", None, None, "CC", D[0], "Deaths", None, None, t0),
    ]
    raw = spark.createDataFrame(
        rows, "country_region string, province_state string, fips string, iso3166_1 string, "
              "date date, case_type string, cases long, difference long, last_updated timestamp")
    got = {r.country_region: (r.total_cases, r.new_cases, r.iso3166_1, r.rows_left_out, r.cases_left_out)
           for r in rollup.national_daily_deduplicated(raw).collect()}
    assert got == {"A": (17, 17, "AA", 2, 108), "B": (7, 1, "BB", 1, 9), "C": (None, None, "CC", 0, 0)}
