"""Per-capita outcome features, standardisation and k-means clustering.

The feature table has one row per country.  Scaling statistics come from
one global aggregate used as a scalar subquery; k-means is Spark ML's, run
from several seeds on a cached, fixed partitioning so that results are
repeatable.  Only centroids and costs reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["cases_per_100k", "peak_new_cases_per_100k", "cfr_percent"]


def per_capita_features(outcomes: DataFrame) -> DataFrame:
    """Cases and peak daily cases per 100k people, and deaths over cases in
    percent (missing deaths count as 0).  A division by zero gives null and
    rows with a null feature are dropped."""
    def per(num: str, den: str, factor: float):
        return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")) * F.lit(factor)

    return (outcomes.select(
        "country_region", "iso3166_1",
        per("total_cases", "population_total", 100000.0).alias("cases_per_100k"),
        per("peak_new_cases", "population_total", 100000.0).alias("peak_new_cases_per_100k"),
        (F.try_divide(F.coalesce("total_deaths", F.lit(0)).cast("double"),
                      F.col("total_cases").cast("double")) * F.lit(100.0)).alias("cfr_percent"))
        .dropna(subset=FEATURES))


def standardize(df: DataFrame, cols: Sequence[str] = FEATURES, prefix: str = "z_",
                keep: Sequence[str] = ("country_region", "iso3166_1")) -> DataFrame:
    """Z-scores with the population deviation; a constant feature becomes 0."""
    stats = df.agg(F.struct(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                            *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)])).scalar()
    z = []
    for i, c in enumerate(cols):
        mean, sd = stats.getField(f"m{i}"), stats.getField(f"s{i}")
        z.append(F.when(sd == 0, F.lit(0.0)).otherwise((F.col(c) - mean) / sd).alias(f"{prefix}{c}"))
    return df.select(*keep, *[c for c in df.columns if c not in keep], *z)


def cluster_countries(features: DataFrame, k: int = 4, n_init: int = 10, seed: int = 42,
                      max_iter: int = 100, cols: Sequence[str] = FEATURES) -> DataFrame:
    """K-means on the standardised features, best of ``n_init`` seeded starts
    by within-cluster squared distance.  Clusters are numbered by their
    centroid's first standardised coordinate, ascending, so labels are stable.
    The output keeps the unscaled features.  Fewer rows than ``k`` give none.
    """
    if not 2 <= k <= 10:
        raise ValueError("k must be between 2 and 10")
    # The scaling statistics and the rows come from the same features; keep
    # them once so the upstream rollup is not computed twice.
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    scaled = standardize(features, cols)
    zcols = [f"z_{c}" for c in cols]
    out_cols = ["country_region", "iso3166_1", *cols]
    assembled = (VectorAssembler(inputCols=zcols, outputCol="features")
                 .transform(scaled).select(*out_cols, "features")
                 .persist(StorageLevel.MEMORY_AND_DISK))
    rows = assembled.count()
    if rows < k:
        assembled.unpersist()
        features.unpersist()
        return assembled.select(*out_cols, F.lit(None).cast("int").alias("cluster")).limit(0)
    # A hash partitioning sized to the data alone (64 rows a task) makes the
    # seeded starts repeatable on any cluster and keeps each fit's jobs small.
    parts = -(-rows // 64)
    vectors = (assembled.repartition(parts, "country_region")
               .sortWithinPartitions("country_region").cache())
    vectors.count()
    assembled.unpersist()
    features.unpersist()

    def fit(s: int):
        model = KMeans(k=k, seed=s, maxIter=max_iter, tol=1e-6,
                       featuresCol="features", predictionCol="_raw").fit(vectors)
        return model.summary.trainingCost, s, model

    # The starts are independent Spark jobs over the same cached rows; running
    # them from several driver threads lets the scheduler overlap them.
    with ThreadPoolExecutor(max_workers=min(n_init, 8)) as pool:
        fits = list(pool.map(fit, range(seed, seed + n_init)))
    model = min(fits, key=lambda f: (round(f[0], 9), f[1]))[2]
    order = sorted(range(len(model.clusterCenters())), key=lambda i: float(model.clusterCenters()[i][0]))
    relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    vectors.unpersist()
    result = model.transform(vectors).select(*out_cols, relabel[F.col("_raw")].cast("int").alias("cluster"))
    return result
