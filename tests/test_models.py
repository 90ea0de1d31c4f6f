"""Forecasts continue known series; clustering recovers well-separated groups."""

from __future__ import annotations

import datetime as dt

import numpy as np

from panelseries.operators import cluster

SEASON = [-9, -3, 0, 2, 4, 5, 1]


def test_clusters_recover_separated_groups(spark):
    rng = np.random.default_rng(3)
    centres = [(10, 10, 1), (500, 40, 2), (1000, 5, 8), (50, 90, 5)]
    rows = []
    for g, (a, b, c) in enumerate(centres):
        for i in range(6):
            rows.append((f"g{g}-{i}", f"{g}{i}", a + rng.normal(0, 1), b + rng.normal(0, 0.5),
                         c + rng.normal(0, 0.05)))
    df = spark.createDataFrame(rows, "country_region string, iso3166_1 string, cases_per_100k double, "
                                     "peak_new_cases_per_100k double, cfr_percent double")
    got = cluster.cluster_countries(df, k=4).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.cluster, set()).add(r.country_region.split("-")[0])
    assert sorted(len(v) for v in groups.values()) == [1, 1, 1, 1]
    # Numbered by the first standardised coordinate: g0 < g3 < g1 < g2.
    label = {next(iter(v)): k for k, v in groups.items()}
    assert [label[g] for g in ("g0", "g3", "g1", "g2")] == [0, 1, 2, 3]
    assert {r.cases_per_100k > 5 for r in got} == {True}


def test_too_few_rows_give_no_clusters(spark):
    df = spark.createDataFrame([("a", "A", 1.0, 1.0, 1.0), ("b", "B", 2.0, 2.0, 2.0)],
                               "country_region string, iso3166_1 string, cases_per_100k double, "
                               "peak_new_cases_per_100k double, cfr_percent double")
    assert cluster.cluster_countries(df, k=4).count() == 0
