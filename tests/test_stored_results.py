"""Stored tables: versions, series served from the stored rollup, side
outputs of the jobs, and where results are written."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from types import SimpleNamespace

import pytest

from panelseries import session
from panelseries.plans import analytics, jobs, reports
from panelseries.sources import sinks
from tests.oracle import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def rollup_dir(spark, sf001):
    path = tempfile.mkdtemp(prefix="stored-")
    jobs.national_rollup_build(spark, sf001, path)
    return path


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_earlier_result_stays_readable(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t")
    first = sinks.materialize_table(spark.range(3), path)
    second = sinks.write_clustered(spark.range(5), path, ["id"])
    assert (first.count(), second.count()) == (3, 5)
    assert spark.read.parquet(sinks.current_version(spark, path)).count() == 5


def test_failed_write_leaves_the_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t")
    sinks.materialize_table(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        sinks.materialize_table(spark.range(9).selectExpr("if(id = 8, raise_error('made to fail'), id) as id"), path)
    assert spark.read.parquet(sinks.current_version(spark, path)).count() == 3


@pytest.mark.parametrize("report", [
    reports.case_series, reports.rolling_average, reports.peak_day, reports.dashboard_country_view,
    reports.regularize_daily, analytics.top_waves, analytics.per_capita_features], ids=lambda f: f.__name__)
def test_stored_rollup_serves_the_same_rows(spark, sf001, rollup_dir, report):
    national = jobs.stored_national(spark, f"{rollup_dir}/national_daily")
    assert_same_rows(spark_rows(report(spark, sf001, national=national)), spark_rows(report(spark, sf001)),
                     report.__name__)


def test_choices_reach_the_stored_files(spark, sf001, rollup_dir):
    national = jobs.stored_national(spark, f"{rollup_dir}/national_daily")
    country = national.selectExpr("min(country_region)").first()[0]
    rows = reports.rolling_average(spark, sf001, national=national, country=country, window=3,
                                   start="2021-03-01", end="2021-03-31")
    assert {r.country_region for r in rows.select("country_region").collect()} == {country}
    plan = _plan(rows)
    assert re.search(r"PartitionFilters: \[[^\]]*case_type", plan)
    assert f"EqualTo(country_region,{country})" in plan and "GreaterThanOrEqual(date,2021-03-01)" in plan


@pytest.mark.parametrize("report,scans", [
    (reports.quality_audit_summary, 1), (reports.regularize_daily, 1), (reports.dataset_extent, 1),
    (reports.list_countries, 1), (reports.join_match_rows, 2), (reports.fips_repaired_match_rows, 2)],
    ids=lambda x: getattr(x, "__name__", None))
def test_raw_reports_are_scanned_no_more_than_needed(spark, sf001, report, scans):
    # Finding the country that reports by county is a scan of its own for the last two.
    # A subquery is printed wherever its value is used, always with the same column ids.
    found = re.findall(r"FileScan parquet (\[.*?\])[^\n]*case_reports\.parquet", _plan(report(spark, sf001)))
    assert len(set(found)) == scans


def test_histogram_values_are_not_shuffled(spark):
    from panelseries.operators.profile import profile_histograms
    df = spark.createDataFrame([(float(i), None) for i in range(10)], "a double, b double")
    hist = profile_histograms(df, ["a", "b"], bins=3)
    got = [(r.column_name, r.bin, r.lower, r.upper, r["count"]) for r in hist.orderBy("bin").collect()]
    assert got == [("a", 0, 0.0, 3.0, 3), ("a", 1, 3.0, 6.0, 3), ("a", 2, 6.0, 9.0, 4)]


def test_enrichment_job_stores_its_reports(spark, sf001):
    path = tempfile.mkdtemp(prefix="etl-")
    enriched = jobs.confirmed_enrichment_etl(spark, sf001, path)

    def stored(name):
        return spark.read.parquet(sinks.current_version(spark, f"{path}/{name}"))

    rows = {r.country_region for r in enriched.where("gdp_per_capita_ppp is null and population_total is null")
            .select("country_region").distinct().collect()}
    assert rows >= {r.country_region for r in stored("unmatched").collect()}
    assert stored("match_rate").count() == 1
    assert {r.column_name for r in stored("profile/columns").collect()} == set(enriched.columns)
    assert_same_rows(spark_rows(stored("profile/alerts")), spark_rows(analytics.profile_alerts(spark, sf001)), "alerts")


def test_waves_from_a_given_rollup(spark, sf001, rollup_dir):
    national = jobs.stored_national(spark, f"{rollup_dir}/national_daily")
    path = tempfile.mkdtemp(prefix="waves-")
    given = jobs.wave_detection_batch(spark, sf001, path, national=national)
    assert_same_rows(spark_rows(given), spark_rows(analytics.detected_waves(spark, sf001)), "waves")
    assert os.listdir(path) == ["smoothed"]


def test_output_folder_does_not_depend_on_the_working_directory(spark, monkeypatch):
    before = session.dataset_dir(spark, "s3a://bucket/tables", "job")
    monkeypatch.chdir(tempfile.mkdtemp(prefix="cwd-"))
    assert session.dataset_dir(spark, "s3a://bucket/tables/", "job") == before


def test_cluster_without_a_shared_folder_is_refused():
    class Session:
        """Stands in for a cluster session left at its default warehouse."""

        class sparkContext:
            master = "yarn"

            @staticmethod
            def getCheckpointDir():
                return None

        class conf:
            @staticmethod
            def get(key, default=None):
                return f"file:{os.getcwd()}/spark-warehouse" if key == "spark.sql.warehouse.dir" else default

    with pytest.raises(ValueError, match="all executors share"):
        session.output_root(Session)
    Session.sparkContext.master = "local[4]"
    assert session.output_root(Session).endswith("spark-warehouse")


@pytest.mark.parametrize("master,checkpoints,root", [
    ("spark://host:7077", "file:///shared/checkpoints", "file:///shared/checkpoints"),
    ("local-cluster[3,4,1024]", "file:///shared/checkpoints", "file:///shared/checkpoints"),
    ("local-cluster[3,4,1024]", None, f"file:{os.getcwd()}/spark-warehouse")])
def test_cluster_at_its_default_warehouse_stores_in_a_shared_folder(master, checkpoints, root):
    settings = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse", "spark.checkpoint.dir": checkpoints}
    cluster = SimpleNamespace(conf=settings, sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None))
    assert session.output_root(cluster) == root


def test_cluster_stores_in_a_checkpoint_folder_set_on_its_context():
    settings = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"}
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: "file:/shared/checkpoints/1")
    assert session.output_root(SimpleNamespace(conf=settings, sparkContext=context)) == "file:/shared/checkpoints/1"


def test_gaps_are_filled_and_negatives_clipped(spark):
    from panelseries.operators.series import regularize_daily
    rows = [("A", dt.date(2021, 1, 1), 5), ("A", dt.date(2021, 1, 4), -2), ("A", dt.date(2021, 1, 5), None),
            ("A", dt.date(2021, 1, 6), 7), ("B", dt.date(2021, 1, 3), 1)]
    df = spark.createDataFrame(rows, "country_region string, date date, new_cases long")
    got = [(r[0], r[1].day, r[2]) for r in regularize_daily(df).orderBy("country_region", "date").collect()]
    assert got == [("A", 1, 5), ("A", 2, 0), ("A", 3, 0), ("A", 4, 0), ("A", 5, 0), ("A", 6, 7), ("B", 3, 1)]
