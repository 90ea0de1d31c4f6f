"""Enrichment: vaccination coverage, latest economic indicators, population.

Dimension tables are joined without broadcast hints.  Adaptive execution
measures each side at run time and broadcasts it only when it is under
``spark.sql.autoBroadcastJoinThreshold``; beyond that it keeps the shuffle
join, so a dimension that grows never overloads the executors.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from panelseries.operators.series import latest_per_key

# Indicator variable names in the indicator table.
GDP_PER_CAPITA_PPP = "WDI_NY.GDP.PCAP.PP.KD"
POPULATION_TOTAL = "IDS_SP.POP.TOTL"


def latest_indicator_values(indicators: DataFrame) -> DataFrame:
    """The newest row of each (geography, variable), even when its value is null."""
    return latest_per_key(indicators, ["geo_id", "variable"], "date", ["value"])


def country_indicators(geo: DataFrame, indicators: DataFrame,
                       variables: dict[str, str] | None = None,
                       level: str = "Country") -> DataFrame:
    """One row per country-level geography with the latest value of each
    listed variable (output column -> variable name); missing ones are null."""
    variables = variables or {"gdp_per_capita_ppp": GDP_PER_CAPITA_PPP,
                              "population_total": POPULATION_TOTAL}
    latest = latest_indicator_values(
        indicators.where(F.col("variable").isin(list(variables.values()))))
    wide = latest.groupBy("geo_id").agg(*[
        F.max(F.when(F.col("variable") == var, F.col("value"))).alias(out)
        for out, var in variables.items()])
    return (geo.where(F.col("level") == level).select("geo_id", "iso_alpha2")
            .join(wide, "geo_id", "left")
            .select("geo_id", "iso_alpha2", *variables.keys()))


def country_population(geo: DataFrame, indicators: DataFrame, level: str = "Country",
                       variable: str = POPULATION_TOTAL) -> DataFrame:
    """Latest population of every country-level geography that has a series."""
    latest = latest_indicator_values(indicators.where(F.col("variable") == variable))
    return (geo.where(F.col("level") == level).select("geo_id", "iso_alpha2")
            .join(latest.select("geo_id", F.col("value").alias("population_total")), "geo_id"))


def join_vaccinations(cases: DataFrame, vax: DataFrame) -> DataFrame:
    """Attach the fully vaccinated share by exact country name and date.

    A left join with no fill: each matching vaccination row gives a row, and
    a day without a report keeps a null share.
    """
    shares = vax.select("country_region", "date", "people_fully_vaccinated_per_hundred")
    joined = cases.join(shares, ["country_region", "date"], "left")
    return joined.select(*cases.columns, "people_fully_vaccinated_per_hundred")


def enrich_cases(cases: DataFrame, vax: DataFrame, econ: DataFrame) -> DataFrame:
    """Confirmed daily totals with vaccination coverage and the latest GDP and
    population, matched by ISO code (a null code never matches).

    ``iso_alpha2`` stays as the marker of an economy match.
    """
    joined = join_vaccinations(cases, vax)
    econ = econ.select("iso_alpha2", "gdp_per_capita_ppp", "population_total")
    out = joined.join(econ, joined["iso3166_1"] == econ["iso_alpha2"], "left")
    return out.select("country_region", "iso3166_1", "date", "cases", "new_cases",
                      "people_fully_vaccinated_per_hundred", "iso_alpha2",
                      "gdp_per_capita_ppp", "population_total")


def _name_key(c: str) -> Column:
    """Comparison key for entity names: inner white space collapsed, ends
    trimmed, compared without regard to case or accents (also composed versus
    decomposed accents) through Spark's ICU collation."""
    return F.collate(F.trim(F.regexp_replace(F.col(c), r"\s+", " ")), "UNICODE_CI_AI")


def vaccination_name_matches(vax: DataFrame, cases: DataFrame) -> DataFrame:
    """Pair each vaccination entity name with the reported country it denotes.

    An exact match wins; otherwise names equal up to case, accents and white
    space are proposed (``match = 'normalized'``); names with neither keep a
    null country.  Only distinct names are joined, so the work is bounded by
    the number of names, not rows.
    """
    names = vax.select(F.col("country_region").alias("vaccination_country")).distinct()
    countries = cases.select(F.col("country_region").alias("case_country")).distinct()
    exact = (names.join(countries, names["vaccination_country"] == countries["case_country"])
             .select("vaccination_country", "case_country", F.lit("exact").alias("match")))
    rest = names.join(exact.select("vaccination_country"), "vaccination_country", "left_anti")
    loose = (rest.join(countries, _name_key("vaccination_country") == _name_key("case_country"), "left")
             .select("vaccination_country", "case_country",
                     F.when(F.col("case_country").isNotNull(), F.lit("normalized")).alias("match")))
    return exact.unionByName(loose)


def enrichment_match_rate(enriched: DataFrame) -> DataFrame:
    """Rows that found their indicators, all rows, and the ratio."""
    return (enriched.agg(F.count("iso_alpha2").alias("matched_rows"),
                         F.count(F.lit(1)).alias("total_rows"))
            .withColumn("match_rate", F.try_divide(F.col("matched_rows").cast("double"),
                                                   F.col("total_rows").cast("double"))))


def enrichment_unmatched(enriched: DataFrame) -> DataFrame:
    """Distinct countries whose rows found no indicators."""
    return enriched.where(F.col("iso_alpha2").isNull()).select("country_region").distinct()


def outcomes_with_population(outcomes: DataFrame, population: DataFrame) -> DataFrame:
    """Outcome totals with the latest population, by ISO code, population > 0.

    The positive-population filter rejects unmatched rows, so this is an
    inner join; a code shared by two geographies gives two rows.
    """
    pop = population.where(F.col("population_total") > 0).select("iso_alpha2", "population_total")
    return (outcomes.join(pop, outcomes["iso3166_1"] == pop["iso_alpha2"])
            .select("country_region", "iso3166_1", "total_cases", "peak_new_cases",
                    "total_deaths", "population_total"))


def county_incidence(reports: DataFrame, demographics: DataFrame) -> DataFrame:
    """Cases and deaths per 100,000 people of every county that reports.

    County codes match whether or not they lost leading zeros.  Totals are
    the largest reported ones, so repeated rows do not add up.  A county
    without demographics has nulls and ``has_demographics`` false.
    """
    def code(df: DataFrame) -> DataFrame:
        padded = F.when(F.length("fips") < 5, F.lpad("fips", 5, "0")).otherwise(F.col("fips"))
        return df.where(F.col("fips").isNotNull()).withColumn("fips", padded)

    def per_100k(total: str) -> Column:
        return F.when(F.col("total_population") > 0, F.col(total) / F.col("total_population") * 100000)

    totals = code(reports).groupBy("fips").agg(*[
        F.max(F.when(F.col("case_type") == kind, F.col("cases"))).alias(name)
        for name, kind in (("total_cases", "Confirmed"), ("total_deaths", "Deaths"))])
    people = code(demographics).select("fips", "county_name", "state_name", "total_population",
                                       F.lit(True).alias("found"))
    return totals.join(people, "fips", "left").select(
        "fips", "county_name", "state_name", "total_population", "total_cases", "total_deaths",
        per_100k("total_cases").alias("cases_per_100k"), per_100k("total_deaths").alias("deaths_per_100k"),
        F.col("found").isNotNull().alias("has_demographics"))


@pandas_udf(T.StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Names without accents, in lower case, with single spaces."""
    def fold(name):
        if not isinstance(name, str):
            return None
        letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        return " ".join("".join(letters).lower().split())
    return names.map(fold)


def with_reported_country(vax: DataFrame, cases: DataFrame) -> DataFrame:
    """Vaccination rows under the country names of the case reports, with
    their own name as ``vaccination_name``.

    A name means the country spelled exactly so, or else every country with
    the same folded name.  Only distinct names are compared.
    """
    names = vax.select(F.col("country_region").alias("vaccination_name")).distinct()
    countries = cases.select("country_region").distinct()
    exact = names.join(countries, F.col("vaccination_name") == F.col("country_region"))
    folded = (names.join(exact.select("vaccination_name"), "vaccination_name", "left_anti")
              .withColumn("folded", folded_name("vaccination_name"))
              .join(countries.withColumn("folded", folded_name("country_region")), "folded")
              .select("vaccination_name", "country_region"))
    return (vax.withColumnRenamed("country_region", "vaccination_name")
            .join(exact.unionByName(folded), "vaccination_name"))


def enrich_by_folded_names(cases: DataFrame, vax: DataFrame, econ: DataFrame, reports: DataFrame) -> DataFrame:
    """Like :func:`enrich_cases`, with vaccination names matched up to case,
    accents and white space to the countries of ``reports``, which may name
    more of them than ``cases``."""
    shares = with_reported_country(vax, reports).select(
        "country_region", "date", "vaccination_name", "people_fully_vaccinated_per_hundred")
    econ = econ.select("iso_alpha2", "gdp_per_capita_ppp", "population_total")
    return (cases.join(shares, ["country_region", "date"], "left")
            .join(econ, F.col("iso3166_1") == F.col("iso_alpha2"), "left")
            .select(*cases.columns, "vaccination_name", "people_fully_vaccinated_per_hundred", *econ.columns))


def name_match_gain(enriched: DataFrame) -> DataFrame:
    """Country days with vaccination data by exact and by folded names."""
    exact = F.max(F.coalesce(F.col("vaccination_name") == F.col("country_region"), F.lit(False)))
    days = enriched.groupBy("country_region", "date").agg(exact.alias("exact"), F.count("vaccination_name").alias("n"))
    return (days.agg(F.count_if("exact").alias("exact_rows"), F.count_if(F.col("n") > 0).alias("repaired_rows"))
            .withColumn("gained_rows", F.col("repaired_rows") - F.col("exact_rows")))


def pairwise_correlations(table: DataFrame, key: str, metrics: Sequence[str]) -> DataFrame:
    """Pearson and Spearman correlation of every pair of metrics over the rows
    that have both; null for fewer than two rows or a constant metric.

    ``table`` has one row per ``key``; equal values share their mean rank.
    """
    pairs = table.select(key, F.explode(F.array(*[
        F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"),
                 F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))
        for a, b in combinations(sorted(metrics), 2)])).alias("pair")).select("pair.*")
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    names = ["metric_a", "metric_b"]

    def mean_rank(value: str) -> Column:
        # Rows without both values are ranked among themselves and then left out.
        ordered = Window.partitionBy(*names, both).orderBy(value)
        return F.rank().over(ordered) + (F.count("*").over(Window.partitionBy(*names, both, value)) - 1) / 2

    ranked = pairs.select("*", both.alias("both"), mean_rank("a").alias("rank_a"), mean_rank("b").alias("rank_b"))

    def kept(c: str) -> Column:
        return F.when(F.col("both"), F.col(c))

    def correlation(x: str, y: str) -> Column:
        x, y = kept(x), kept(y)
        value = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        # Rounding can leave a constant's deviation, or a perfect correlation's value, slightly off.
        return F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)),
                      F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))

    return ranked.groupBy(*names).agg(
        F.count_if("both").alias("countries"), correlation("a", "b").alias("pearson"),
        correlation("rank_a", "rank_b").alias("spearman"))
