"""Physical plans: pushed filters, pruned columns, partitioned windows, and
Python only where the forecast needs it."""

from __future__ import annotations

import inspect
import re

import pytest

from panelseries.plans import analytics, documents, reports

PYTHON_NODES = ("FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def _queries():
    for module in (reports, analytics, documents):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    yield f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn


QUERIES = dict(_queries())


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(reports.case_series(spark, sf001))
    assert "PushedFilters: [IsNotNull(case_type), EqualTo(case_type,Confirmed)]" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "last_updated" not in schema and "fips" not in schema and "province_state" not in schema
    plan = _plan(reports.subregion_row_counts(spark, sf001))
    assert "EqualTo(case_type,Confirmed)" in plan
    # The county-reporting country is a scalar subquery whose value reaches the scan.
    assert "EqualTo(country_region,ScalarSubquery" in plan


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_windows_are_partitioned_and_python_is_rare(spark, sf001, name):
    plan = _plan(QUERIES[name](spark, sf001))
    for line in plan.splitlines():
        m = re.search(r"\bWindow \[.*?\], \[(.*?)\], \[", line)
        if m:
            assert m.group(1).strip(), f"{name}: unpartitioned window: {line.strip()}"
    has_python = any(node in plan for node in PYTHON_NODES)
    assert has_python == (name == "analytics.forecasts"), name
