"""Suggestions for country names that match no reported country.

Names are compared by the groups of three letters in their words, through an
inverted index from groups to countries, so word order and case play no part
and no name is compared with countries it has nothing in common with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelseries.operators.enrich import folded_name


def letter_groups(folded: Column) -> Column:
    """The distinct runs of three characters in a folded name's words, each
    word with a space at both ends."""
    words = F.regexp_extract_all(folded, F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.array_distinct(F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.length(w)), lambda i: F.substring(F.concat(F.lit(" "), w, F.lit(" ")), i, F.lit(3))))))


def suggest_countries(names: DataFrame, countries: DataFrame) -> DataFrame:
    """The most similar reported countries for every name that denotes none.

    ``names`` has one row per occurrence of a name.  Similarity is the share
    of letter groups that both have; ties go to the smaller edit distance
    between the folded names, and what still ties is all returned.  A name
    without any group in common has a row without a country.
    """
    known = countries.select("country_region").distinct().withColumn("folded_country", folded_name("country_region"))
    used = names.where(F.trim(folded_name("name")) != "").groupBy("name").agg(F.count("*").alias("uses")) \
        .withColumn("folded", folded_name("name"))
    wanted = used.join(known, F.col("name") == F.col("country_region"), "left_anti") \
        .join(known, F.col("folded") == F.col("folded_country"), "left_anti").withColumn("groups", letter_groups(F.col("folded")))
    indexed = known.withColumn("country_groups", letter_groups(F.col("folded_country")))
    postings = indexed.select("country_region", "folded_country", F.size("country_groups").alias("size"),
                              F.explode("country_groups").alias("group"))
    common = wanted.select("name", "folded", F.size("groups").alias("own"), F.explode("groups").alias("group")) \
        .join(postings, "group").groupBy("name", "folded", "own", "country_region", "folded_country", "size").agg(F.count("*").alias("both"))
    scored = common.select("name", "country_region", (F.col("both") / (F.col("own") + F.col("size") - F.col("both"))).alias("similarity"),
                           F.levenshtein("folded", "folded_country").alias("edit_distance"))
    best = scored.withColumn("place", F.rank().over(Window.partitionBy("name").orderBy(F.desc("similarity"), "edit_distance"))) \
        .where("place = 1").drop("place")
    return wanted.select("name", "uses").join(best, "name", "left").select(
        "name", "country_region", F.coalesce("similarity", F.lit(0.0)).alias("similarity"), "edit_distance", "uses")
