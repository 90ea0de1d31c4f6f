"""Reads, checks and display lines over the annotation and source collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelseries.operators import documents, quality, rollup
from panelseries.sources.tables import read_table


def _hot_country(spark: SparkSession, tables_dir: str):
    return quality.county_reporting_country(read_table(spark, tables_dir, "case_reports"))


def country_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries of the rollup with their codes, for lookups."""
    return rollup.list_countries(read_table(spark, tables_dir, "case_reports"))


def _submissions(spark: SparkSession, tables_dir: str, channel: str) -> DataFrame:
    return read_table(spark, tables_dir, "annotation_submissions").where(F.col("channel") == channel)


def filter_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed-case annotations of the county-reporting country, id hidden."""
    return documents.filter_annotations(read_table(spark, tables_dir, "annotation_docs"),
                                        _hot_country(spark, tables_dir), "Confirmed")


def filter_sources_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External sources related to the county-reporting country, id hidden."""
    return documents.filter_sources_by_country(read_table(spark, tables_dir, "source_docs"),
                                               _hot_country(spark, tables_dir))


def parse_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag lists of form submissions."""
    return documents.parse_tags(_submissions(spark, tables_dir, "form")).select("submission_id", "tags")


def format_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One display line per stored annotation."""
    return documents.format_annotations(read_table(spark, tables_dir, "annotation_docs"))


def attach_iso_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO code of each form submission's country, '' when unknown."""
    subs = _submissions(spark, tables_dir, "form").select("submission_id", "country_region")
    return documents.attach_iso_code(subs, country_list(spark, tables_dir)) \
        .select("submission_id", "country_region", "iso3166_1")


def annotation_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each interface submission of an annotation is rejected, if it is."""
    return documents.validate_annotations(_submissions(spark, tables_dir, "api")) \
        .select("submission_id", "valid", "errors")


def source_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each submitted external source is rejected, if it is."""
    return documents.validate_sources(read_table(spark, tables_dir, "source_submissions")) \
        .select("submission_id", "valid", "errors")
