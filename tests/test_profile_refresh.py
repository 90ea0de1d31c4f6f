"""A profile kept load by load against one computed from all rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics
import uuid

import pytest

from panelseries.session import output_root
from panelseries.streaming.profile_refresh import read_profile, refresh_profile

SCHEMA = "last_updated timestamp, cases long, difference long"


def _month(k):
    return dt.datetime(2021 + k // 12, k % 12 + 1, 1, tzinfo=dt.timezone.utc)


def _rows(draw, k, n):
    return [(_month(k) + dt.timedelta(hours=draw.randrange(600)), draw.choice([None, draw.randrange(10**9, 10**9 + 5000)]), None)
            for _ in range(n)]


def _profile(spark, path):
    return {(r.load_month.isoformat(), r.column_name): r.asDict() for r in read_profile(spark, path).collect()}


def test_each_load_extends_the_profile(spark):
    draw = random.Random(4)
    loads = [_rows(draw, k, n) for k, n in ((0, 1), (1, 60), (11, 30_000), (12, 9_000))]
    loads[3] += [(_month(12), 7, 5), (_month(12), 7, -5)]
    path = f"{output_root(spark)}/profile-{uuid.uuid4().hex}"
    for batch in (loads[1], loads[0] + loads[2], loads[1] + loads[3]):  # a late load, and one that comes twice
        refresh_profile(spark, path, spark.createDataFrame(batch, SCHEMA), ["cases", "difference"])
    got = _profile(spark, path)
    assert len(got) == 8
    seen = []
    for load in loads:
        seen += load
        month = load[0][0].date().replace(day=1).isoformat()
        r, values = got[month, "cases"], sorted(v for _, v, _ in seen if v is not None)
        n = len(values)
        assert (r["n_rows"], r["n_missing"]) == (len(seen), len(seen) - n)
        assert r["approx_distinct"] == pytest.approx(len(set(values)), rel=0 if len(set(values)) <= 100 else .1)
        if n:
            assert (r["min"], r["max"], r["mean"]) == (values[0], values[-1], pytest.approx(statistics.fmean(values), rel=1e-14))
        if n > 1:
            assert r["std"] == pytest.approx(statistics.stdev(values), rel=1e-6)
        for name, q in (("p5", .05), ("p25", .25), ("p50", .5), ("p75", .75), ("p95", .95)):
            if n:
                below, upto = sum(v < r[name] for v in values), sum(v <= r[name] for v in values)
                assert upto > below and below + 1 - q * n <= .001 * n + 1 and q * n - upto <= .001 * n + 1
    none, two = got["2021-12-01", "difference"], got["2022-01-01", "difference"]
    assert none["approx_distinct"] == 0 and none["n_missing"] == none["n_rows"]
    assert {none[c] for c in ("mean", "std", "min", "max", "p5", "p50", "p95")} == {None}
    assert (two["mean"], two["std"], two["min"], two["p95"]) == (0, pytest.approx(50 ** .5), -5, 5)


def test_a_repeated_load_changes_nothing(spark):
    rows = spark.createDataFrame(_rows(random.Random(1), 3, 40_000), SCHEMA)
    path = f"{output_root(spark)}/profile-{uuid.uuid4().hex}"
    refresh_profile(spark, path, rows, ["cases"])
    before = _profile(spark, path)
    refresh_profile(spark, path, rows.limit(10), ["cases"])
    assert _profile(spark, path) == before
