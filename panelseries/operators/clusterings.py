"""Comparing clusterings of countries for several numbers of clusters.

Every start of every number of clusters is a task of its own, which runs
k-means in NumPy over the feature table (one row per country, so it stays
small whatever the reports hold).  Costs and silhouettes are then ordinary
aggregates over the stored assignments.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import panelseries.operators.clusterings as _this_module

cloudpickle.register_pickle_by_value(_this_module)


def k_means(points: np.ndarray, k: int, seed: int, max_iter: int = 300) -> np.ndarray:
    """The cluster of every point from one seeded start; no cluster is empty
    if there are ``k`` different points.

    Centres start at points drawn by their squared distance to the centres so
    far; a centre that loses all its points moves to the worst placed one.
    """
    draw = np.random.default_rng(seed)
    centres = points[[draw.integers(len(points))]]
    while len(centres) < k:
        far = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        centres = np.vstack([centres, points[draw.choice(len(points), p=far / far.sum())]])
    labels = None
    for _ in range(max_iter):
        distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        found = distances.argmin(axis=1)
        own = distances[np.arange(len(points)), found]
        for empty in np.setdiff1d(np.arange(k), found):
            shared = np.bincount(found, minlength=k)[found] > 1
            worst = np.where(shared, own, -1).argmax()
            found[worst], own[worst] = empty, 0
        if labels is not None and (found == labels).all():
            break
        labels = found
        centres = np.array([points[labels == c].mean(axis=0) for c in range(k)])
    return labels


def clusterings(rows: DataFrame, features: Sequence[str], ks: Sequence[int], n_init: int = 10, seed: int = 42) -> DataFrame:
    """(k, row, cluster) of the best of ``n_init`` starts for every ``k``.

    ``rows`` has a number ``row`` and the standardised ``features``.
    """
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("row")
        points, k = pdf[list(features)].to_numpy(), int(pdf["k"].iloc[0])
        labels = k_means(points, k, seed + int(pdf["start"].iloc[0]))
        cost = sum(((points[labels == c] - points[labels == c].mean(axis=0)) ** 2).sum() for c in range(k))
        return pdf[["k", "start", "row"]].assign(cluster=labels, cost=cost)

    starts = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.lit(s).alias("start")) for k in ks for s in range(n_init)]))
    fits = rows.select("row", *features, starts.alias("fit")).select("fit.*", "row", *features) \
        .repartition(4 * rows.sparkSession.sparkContext.defaultParallelism + 1, "k", "start") \
        .groupBy("k", "start").applyInPandas(fit, "k int, start int, row long, cluster int, cost double")
    best = F.min_by(F.struct("row", "cluster"), F.struct(F.round("cost", 9), "start")).alias("best")
    return fits.groupBy("k", "row").agg(best).select("k", "row", "best.cluster")


def _squares(a: Sequence[Column], b: Sequence[Column]) -> Column:
    return sum(((x - y) * (x - y) for x, y in zip(a, b, strict=True)), F.lit(0.0))


def compare_clusterings(assigned: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per ``k``: rows clustered, squared distances to the common mean
    and to each cluster's own, the smallest cluster, and the mean silhouette.

    ``assigned`` has (k, row, cluster) with the features.  The silhouette
    compares a row's mean distance to its own cluster with that to the nearest
    other one; a row alone in its cluster counts 0.
    """
    def spread(keys: list[str]) -> DataFrame:
        return assigned.groupBy(*keys).agg(F.count("*").alias("n"), sum((F.var_pop(f) for f in features), F.lit(0.0)).alias("v"))

    total = spread(["k"]).select("k", F.col("n").alias("countries"), (F.col("n") * F.col("v")).alias("total_cost"))
    within = spread(["k", "cluster"]).groupBy("k").agg(F.sum(F.col("n") * F.col("v")).alias("within_cost"),
                                                       F.min("n").alias("smallest_cluster"))
    other = assigned.select("k", F.col("row").alias("to"), F.col("cluster").alias("near"), *[F.col(f).alias(f"o_{f}") for f in features])
    distance = F.sqrt(_squares([F.col(f) for f in features], [F.col(f"o_{f}") for f in features]))
    own = F.col("cluster") == F.col("near")
    means = assigned.join(other, "k").where("row != to").groupBy("k", "row", "cluster", "near").agg(F.avg(distance).alias("mean"))
    sides = means.groupBy("k", "row").agg(F.min(F.when(own, F.col("mean"))).alias("a"), F.min(F.when(~own, F.col("mean"))).alias("b"))
    score = F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0))
    return total.join(within, "k").join(sides.groupBy("k").agg(F.avg(score).alias("silhouette")), "k") \
        .select("k", "countries", "total_cost", "within_cost", "smallest_cluster", "silhouette")
