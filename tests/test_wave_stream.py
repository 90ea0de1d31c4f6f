"""The streamed list of waves equals the batch result after every stop."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelseries.operators.rollup import national_daily
from panelseries.operators.waves import detect_waves, trend_flags
from panelseries.schemas import CASE_REPORTS
from panelseries.sources.tables import read_table
from panelseries.streaming import wave_stream
from tests.oracle import assert_same_rows, spark_rows


def _batch_waves(raw):
    return spark_rows(detect_waves(trend_flags(national_daily(raw))))


def test_stream_equals_batch_at_every_stop(spark, sf001):
    run = tempfile.mkdtemp(prefix="waves-")
    landing, table, checkpoint = (os.path.join(run, p) for p in ("landing", "table", "checkpoint"))
    raw = read_table(spark, sf001, "case_reports").where(F.col("case_type") == "Confirmed")
    for until in ("2021-06-01", "2022-02-01", "2030-01-01"):
        since = raw.where(F.col("last_updated") < until)
        part = since if not os.path.exists(landing) else since.where(F.col("last_updated") >= before)
        part.repartition(3).write.mode("append").parquet(landing)
        before = until
        wave_stream.stream_waves(spark, landing, table, checkpoint, trigger={"availableNow": True},
                                 max_files_per_trigger=2).awaitTermination()
        assert_same_rows(spark_rows(wave_stream.read_waves(spark, table)), _batch_waves(since), until)
    with pytest.raises(ValueError, match="another checkpoint"):
        wave_stream.stream_waves(spark, landing, table, f"{run}/other")


def test_a_late_row_removes_a_wave_and_leaves_other_countries(spark):
    run = tempfile.mkdtemp(prefix="late-")
    rise = [0, 0, 0, 0, 10, 20, 30, 45, 21, 11, 3, 0, 0, 0, 0, 0, 0]

    def arrive(rows):
        spark.createDataFrame([(c, None, None, "AA", dt.date(2021, 1, 1) + dt.timedelta(days=i), "Confirmed", 0, n,
                                dt.datetime(2022, 1, 1)) for c, i, n in rows], CASE_REPORTS).write.mode("append").parquet(f"{run}/in")
        wave_stream.stream_waves(spark, f"{run}/in", f"{run}/t", f"{run}/c", trigger={"availableNow": True}).awaitTermination()
        return {r.country_region for r in wave_stream.read_waves(spark, f"{run}/t").collect()}

    assert arrive([(c, i, n) for c in "AB" for i, n in enumerate(rise)]) == {"A", "B"}
    assert arrive([("A", i, 5000 - 300 * i - n) for i, n in enumerate(rise)]) == {"B"}
    batches = spark.read.parquet(f"{run}/t/waves").groupBy("country_region").agg(F.countDistinct("batch_id")).collect()
    assert {tuple(r) for r in batches} == {("A", 2), ("B", 1)}


def test_days_without_values_are_rows(spark):
    """The plain matching of one series equals the one over all series."""
    draw = np.random.default_rng(8)
    for _ in range(5):
        new = [None if draw.random() < .3 else int(50 * np.sin(i / 7) + draw.integers(30)) for i in range(150)]
        days = np.cumsum(draw.choice([1, 1, 3], 150)) + 18000
        rows = [("A", "Confirmed", dt.date(1970, 1, 1) + dt.timedelta(days=int(d)), n) for d, n in zip(days, new, strict=True)]
        series = spark.createDataFrame(rows, "country_region string, case_type string, date date, new_cases long")
        want = sorted(tuple(r)[1:] for r in detect_waves(trend_flags(series)).collect())
        known = np.array([n is not None for n in new], np.int64)
        assert wave_stream.waves_of(days, np.array([n or 0 for n in new]), known) == want and want
