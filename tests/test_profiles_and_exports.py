"""Approximate profiles stay within their error bounds; exports round-trip."""

from __future__ import annotations

import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelseries.operators import profile
from panelseries.plans import analytics, jobs, reports
from panelseries.sources.sinks import export_json_records, to_json_records


@pytest.fixture(scope="module")
def enriched(spark, sf001):
    return analytics.enriched_cases(spark, sf001).cache()


def test_approx_distinct_bounds(enriched):
    exact = {r.column_name: r.n_distinct for r in profile.profile_columns(enriched).collect()}
    approx = {r.column_name: r for r in profile.profile_distinct_approx(enriched).collect()}
    assert set(exact) == set(approx)
    for name, n in exact.items():
        got = approx[name].approx_distinct
        if n <= 100:
            assert got == n, name
        else:
            assert abs(got - n) <= 0.1 * n, name


def test_approx_quantile_ranks(enriched):
    rows = {r.column_name: r for r in profile.profile_numeric_approx(enriched, analytics.PROFILE_NUMERIC).collect()}
    for name in analytics.PROFILE_NUMERIC:
        values = sorted(v[0] for v in enriched.select(name).where(F.col(name).isNotNull()).collect())
        n = len(values)
        for q, key in zip(profile.QUANTILES, profile.QUANTILE_NAMES):
            got = getattr(rows[name], key)
            assert got in set(values), (name, key)
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            target = q * n
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, (name, key)
        assert rows[name].iqr == pytest.approx(rows[name].p75 - rows[name].p25)


def test_histogram_counts_add_up(enriched):
    hist = profile.profile_histograms(enriched, analytics.PROFILE_NUMERIC).collect()
    for name in analytics.PROFILE_NUMERIC:
        bins = [r for r in hist if r.column_name == name]
        n = enriched.where(F.col(name).isNotNull()).count()
        assert sum(r["count"] for r in bins) == n
        assert len(bins) in (0, 1, 50)


def test_constant_column_histogram(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (None,)], "x double")
    got = profile.profile_histograms(df, ["x"]).collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in got] == [(0, 2.0, 2.0, 2)]


def test_alerts(spark):
    df = spark.createDataFrame([(i, 1, None if i % 3 else 0.0, f"u{i}") for i in range(30)],
                               "id long, same long, z double, name string")
    got = {(r.column_name, r.alert) for r in profile.profile_alerts(df).collect()}
    assert ("same", "CONSTANT") in got and ("id", "UNIQUE") in got and ("name", "UNIQUE") in got
    assert ("z", "MISSING") in got and ("z", "ZEROS") in got and ("z", "CONSTANT") in got


def test_json_records_round_trip(spark, sf001):
    outcomes = reports.country_outcomes(spark, sf001)
    records = to_json_records(outcomes, keep=["country_region"]).collect()
    expected = {r.country_region: r.asDict() for r in outcomes.collect()}
    assert len(records) == len(expected)
    for r in records:
        parsed = json.loads(r.record)
        assert parsed == expected[r.country_region]
        assert set(parsed) == set(outcomes.columns)


def test_nan_and_dates_in_exports(spark):
    df = spark.createDataFrame([("a", float("nan"), None)], "k string, x double, d date") \
        .withColumn("d", F.to_date(F.lit("2021-03-04")))
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    export_json_records(df, path)
    lines = [json.loads(line) for f in sorted(os.listdir(path)) if f.endswith(".json")
             for line in open(os.path.join(path, f))]
    assert lines == [{"k": "a", "x": None, "d": "2021-03-04"}]


def test_export_job_writes_what_it_returns(spark, sf001):
    got = jobs.export_json_records(spark, sf001).collect()
    assert got and all(json.loads(r.record)["country_region"] == r.country_region for r in got)
    assert all(not isinstance(v, float) or not math.isnan(v)
               for r in got for v in json.loads(r.record).values())
