"""Every query with expected-result SQL returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from panelseries.plans import analytics, documents, jobs, reports
from panelseries.plans.sql import expected_sql
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows

MODULES = (reports, analytics, documents, jobs)
SQL = expected_sql()


def _query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


NAMES = sorted(n for n in SQL if _query(n) is not None)


def test_most_queries_have_expected_sql():
    assert len(NAMES) >= 55


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, data_root, name, which):
    tables = f"{data_root}/{which}"
    df = _query(name)(spark, tables)
    expected = duck_rows(duck(tables), SQL[name], df.columns)
    actual = spark_rows(df)
    assert_same_rows(actual, expected, name)
    if which == "sf0.01" and name not in {"negative_values"}:
        assert actual, f"{name} returned no rows"
