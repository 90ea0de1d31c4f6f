"""The refreshed and the streamed rollup both equal a full rollup."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelseries.operators.rollup import ROLLUP_COLUMNS, national_daily
from panelseries.schemas import CASE_REPORTS
from panelseries.sources.tables import read_table
from panelseries.streaming import refresh, stream
from tests.oracle import assert_same_rows, spark_rows

CUTOFF = dt.datetime(2022, 7, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_table(spark, sf001, "case_reports")


def test_refresh_equals_full_rollup_and_is_idempotent(spark, raw):
    before = raw.where(F.col("last_updated") < F.lit(CUTOFF))
    changed = raw.where(F.col("last_updated") >= F.lit(CUTOFF))
    assert changed.where(F.col("date") < F.lit(dt.date(2022, 1, 1))).count() > 0, "needs late rows"
    full = spark_rows(national_daily(raw).select(*ROLLUP_COLUMNS))
    plain = refresh.refresh_national_daily(national_daily(before), raw, changed)
    assert_same_rows(spark_rows(plain.select(*ROLLUP_COLUMNS)), full, "refresh")

    table = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "national")
    refresh.write_partitioned(national_daily(before), table)
    once = refresh.refresh_stored_national(spark, table, raw, changed)
    assert_same_rows(spark_rows(once.select(*ROLLUP_COLUMNS)), full, "stored refresh")
    twice = refresh.refresh_stored_national(spark, table, raw, changed)
    assert_same_rows(spark_rows(twice.select(*ROLLUP_COLUMNS)), full, "repeated refresh")


def test_stream_survives_restart(spark, raw):
    run = tempfile.mkdtemp(prefix="stream-")
    landing, table, ckpt = (os.path.join(run, p) for p in ("landing", "table", "checkpoint"))
    bounds = [dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1),
              dt.datetime(2022, 9, 1), dt.datetime(2030, 1, 1)]
    parts = [raw.where((F.col("last_updated") >= F.lit(lo)) & (F.col("last_updated") < F.lit(hi)))
             for lo, hi in zip(bounds, bounds[1:])]
    for part in parts[:2]:
        part.write.mode("append").parquet(landing)
    q = stream.stream_national_daily(spark, landing, table, ckpt, trigger={"availableNow": True},
                                     max_files_per_trigger=3)
    q.awaitTermination()
    first_batches = q.lastProgress["batchId"] + 1
    for part in parts[2:]:
        part.write.mode("append").parquet(landing)
    q = stream.stream_national_daily(spark, landing, table, ckpt, trigger={"availableNow": True},
                                     max_files_per_trigger=3)
    q.awaitTermination()
    assert q.lastProgress["batchId"] + 1 > first_batches
    full = spark_rows(national_daily(raw).select(*ROLLUP_COLUMNS))
    got = stream.read_stream_table(spark, table)
    assert_same_rows(spark_rows(got), full, "stream")


def test_replayed_batch_is_counted_once(spark):
    rows = [("A", None, None, "AA", dt.date(2020, 3, d), "Confirmed", d, 1, dt.datetime(2020, 3, 5))
            for d in range(1, 4)]
    batch = spark.createDataFrame(rows, raw_schema())
    table = os.path.join(tempfile.mkdtemp(prefix="replay-"), "t")
    stream.apply_batch(batch, 0, table)
    stream.apply_batch(batch, 0, table)
    late = spark.createDataFrame([("A", "p", None, None, dt.date(2020, 3, 1), "Confirmed", 10, 10,
                                   dt.datetime(2021, 1, 1))], raw_schema())
    stream.apply_batch(late, 1, table)
    got = {r.date.day: (r.total_cases, r.new_cases, r.iso3166_1)
           for r in stream.read_stream_table(spark, table).collect()}
    assert got == {1: (11, 11, "AA"), 2: (2, 1, "AA"), 3: (3, 1, "AA")}


def test_files_read_by_a_batch_do_not_grow_with_earlier_batches(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="bounded-"), "t")
    read = []
    for batch_id in range(5):
        # Every batch has a row for March and one for a month of its own.
        rows = [("A", None, None, "AA", dt.date(2020, month, 1), "Confirmed", 1, 1, dt.datetime(2021, 1, 1))
                for month in (3, 4 + batch_id)]
        batch = spark.createDataFrame(rows, raw_schema())
        stream.apply_batch(batch, batch_id, table)
        touched = refresh.partitions_of(refresh.with_month(batch))
        plan = stream.read_versions(spark, table).where(touched)._jdf.queryExecution().executedPlan()
        plan.executeCollect()
        read.append(plan.collectLeaves().head().metrics().apply("numFiles").value())
    assert read == [2, 3, 3, 3, 3]
    assert {r.date.month: r.total_cases for r in stream.read_stream_table(spark, table).collect()} == {
        3: 5, 4: 1, 5: 1, 6: 1, 7: 1, 8: 1}


def test_foreign_checkpoint_is_refused(spark):
    run = tempfile.mkdtemp(prefix="owner-")
    rows = [("A", None, None, "AA", dt.date(2020, 3, 1), "Confirmed", 4, 1, dt.datetime(2020, 3, 5))]
    spark.createDataFrame(rows, raw_schema()).write.parquet(f"{run}/landing")

    def start(checkpoint):
        stream.stream_national_daily(spark, f"{run}/landing", f"{run}/table", f"{run}/{checkpoint}",
                                     trigger={"availableNow": True}).awaitTermination()

    start("first")
    start("first")
    with pytest.raises(ValueError, match="another checkpoint"):
        start("second")
    assert [r.total_cases for r in stream.read_stream_table(spark, f"{run}/table").collect()] == [4]


def test_refresh_clears_groups_whose_rows_were_deleted(spark):
    def reports(*days):
        return spark.createDataFrame([("A", None, None, "AA", day, "Confirmed", 5, 5, dt.datetime(2021, 1, 1))
                                      for day in days], raw_schema())

    march, may, undated = dt.date(2020, 3, 1), dt.date(2020, 5, 1), None
    table = os.path.join(tempfile.mkdtemp(prefix="deleted-"), "national")
    refresh.write_partitioned(national_daily(reports(march, may, undated)), table)
    left = refresh.refresh_stored_national(spark, table, reports(march, undated), reports(may))
    assert {r.date for r in left.collect()} == {march, undated}
    left = refresh.refresh_stored_national(spark, table, reports(march), reports(undated))
    assert {r.date for r in left.collect()} == {march}
    left = refresh.refresh_stored_national(spark, table, reports(march, may), reports(may))
    assert {r.date for r in left.collect()} == {march, may}


def test_only_changed_months_reach_both_scans(spark, raw):
    """One very old row and one new one leave the months between unread."""
    def changed(*days):
        return spark.createDataFrame([("A", None, None, "AA", day, "Confirmed", 5, 5, dt.datetime(2023, 1, 1))
                                      for day in days], raw_schema())

    late = changed(dt.date(2020, 3, 7), dt.date(2022, 5, 31), dt.date(2022, 6, 2))
    plan = raw.where(refresh.in_months_of(late))._jdf.queryExecution().optimizedPlan().toString()
    assert all(day in plan for day in ("2020-03-01", "2020-04-01", "2022-05-01", "2022-07-01")) and "2022-06-01" not in plan
    table = os.path.join(tempfile.mkdtemp(prefix="months-"), "national")
    refresh.write_partitioned(national_daily(raw), table)
    plan = spark.read.schema(refresh.STORED_SCHEMA).parquet(table).where(refresh.partitions_of(refresh.with_month(late))) \
        ._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    assert 0 < plan.collectLeaves().head().metrics().apply("numPartitions").value() <= 3


def raw_schema():
    return CASE_REPORTS
