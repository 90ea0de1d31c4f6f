"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelseries.llm.storage import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Every link (u, v) with the smallest node among u and its partners.

    The minimum is combined before the shuffle, and the join splits a node
    with very many links over several tasks.
    """
    least = links.groupBy("u").agg(F.min("v").alias("least")) \
        .select("u", F.least("u", "least").alias("least"))
    return links.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach: (node, component).

    ``links`` has two integer columns.  Each pass hangs a node's larger
    partners, then its smaller ones, under the smallest; stars remain when
    nothing changes, after a number of passes near the logarithm of the
    longest path.  Passes are written to the shared folder.
    """
    a, b = links.columns[:2]
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    pairs, seen = stored(pairs, "links"), None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")) \
                .union(pairs.select("v", "v").distinct())
        seen = now
        both = pairs.union(pairs.select("v", "u"))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _with_least(large)
        pairs = stored(small.select("u", F.col("least").alias("v"))
                       .union(small.select("v", "least")).where("u > v").distinct(), "links")
