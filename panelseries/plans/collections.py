"""Loading submitted documents into the annotation and source collections.

Each job validates a whole batch with column expressions, quarantines the
invalid rows with their reasons, appends the valid documents to the
collection and returns what it inserted.  Batches and reports of one run
are kept under ``run_dir``, a folder no other run uses.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelseries.functions.columns import content_id, split_tags, strict_iso_date
from panelseries.operators import documents
from panelseries.operators.rollup import table_row_counts
from panelseries.schemas import ANNOTATION_DOCS, SOURCE_DOCS
from panelseries.sources.documents import append_documents, insert_if_absent, read_collection


def _quarantine(checked: DataFrame, run_dir: str) -> None:
    (checked.where(~F.col("valid")).select("submission_id", "errors")
     .write.mode("overwrite").parquet(f"{run_dir}/quarantine"))


def ingest_annotations(spark: SparkSession, submissions: DataFrame, collection_path: str,
                       run_dir: str, now: documents.Clock = None) -> DataFrame:
    """Validate interface submissions, stamp the valid ones, append them to
    the annotation collection and return the inserted documents with ids.
    ``run_dir`` names the load: repeating it replaces its own documents."""
    checked = documents.validate_annotations(submissions)
    _quarantine(checked, run_dir)
    docs = documents.annotation_documents(checked.where("valid"), now)
    return append_documents(docs, collection_path, run_dir)


def ingest_form_annotations(spark: SparkSession, submissions: DataFrame, countries: DataFrame,
                            collection_path: str, run_dir: str,
                            now: documents.Clock = None) -> DataFrame:
    """Turn dashboard-form submissions into stored annotations: look up the
    ISO code, split the tag text, validate, stamp and append."""
    checked = documents.validate_form_annotations(submissions, countries)
    _quarantine(checked, run_dir)
    valid = checked.where("valid")
    docs = valid.select(
        "country_region", "iso3166_1", strict_iso_date("date_text").alias("date"), "case_type",
        "author", "comment_text", "tags", documents.clock(now).alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"))
    docs = docs.select(content_id(docs, *documents.ANNOTATION_FIELDS).alias("_id"),
                       *documents.ANNOTATION_FIELDS)
    return append_documents(docs, collection_path, run_dir)


def ingest_sources(spark: SparkSession, submissions: DataFrame, collection_path: str,
                   run_dir: str, now: documents.Clock = None) -> DataFrame:
    """Validate submitted references, nest their date range, stamp them and
    append the valid ones to the source collection."""
    checked = documents.validate_sources(submissions)
    _quarantine(checked, run_dir)
    docs = documents.source_documents(checked.where("valid"), now)
    return append_documents(docs, collection_path, run_dir)


def _collection_counts(spark: SparkSession, collections: Mapping[str, tuple[str, object]],
                       run_dir: str) -> None:
    counts = table_row_counts({name: read_collection(spark, path, schema)
                               for name, (path, schema) in collections.items()})
    counts.write.mode("overwrite").parquet(f"{run_dir}/collection_counts")


def seed_annotations(spark: SparkSession, submissions: DataFrame, collection_path: str,
                     run_dir: str, report: Mapping[str, tuple[str, object]] | None = None
                     ) -> DataFrame:
    """Insert each submitted comment whose text the collection lacks; the
    earliest submission of a repeated text wins.  A second run with the same
    input inserts nothing.  Row counts of the ``report`` collections (default:
    this one) are written after loading."""
    target = read_collection(spark, collection_path, ANNOTATION_DOCS)
    cols = ["submission_id", "comment_text", "country_region", "iso3166_1", "date_text",
            "case_type", "author", "tags", "tags_text", "submitted_at"]
    new = insert_if_absent(target, submissions.where(F.col("comment_text").isNotNull()),
                           "comment_text", "submission_id", cols)
    new.write.mode("overwrite").parquet(f"{run_dir}/inserted")
    inserted = spark.read.schema(new.schema).parquet(f"{run_dir}/inserted")
    docs = inserted.select(
        "country_region", "iso3166_1", strict_iso_date("date_text").alias("date"),
        F.coalesce("case_type", F.lit("Confirmed")).alias("case_type"), "author", "comment_text",
        F.coalesce("tags", split_tags("tags_text")).alias("tags"),
        F.col("submitted_at").alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"))
    docs = docs.select(content_id(docs, *documents.ANNOTATION_FIELDS).alias("_id"),
                       *documents.ANNOTATION_FIELDS)
    docs.write.mode("append").parquet(collection_path)
    _collection_counts(spark, report or {"annotations": (collection_path, ANNOTATION_DOCS)}, run_dir)
    return inserted.select("submission_id", "comment_text", "country_region", "author")


def seed_sources(spark: SparkSession, submissions: DataFrame, collection_path: str,
                 run_dir: str, report: Mapping[str, tuple[str, object]] | None = None) -> DataFrame:
    """Insert each submitted source whose title the collection lacks; the
    earliest submission of a repeated title wins.  Repeated loads add nothing."""
    target = read_collection(spark, collection_path, SOURCE_DOCS)
    cols = ["submission_id", "title", "description", "url", "related_countries",
            "date_range_start", "date_range_end", "added_by", "submitted_at"]
    new = insert_if_absent(target, submissions.where(F.col("title").isNotNull()),
                           "title", "submission_id", cols)
    new.write.mode("overwrite").parquet(f"{run_dir}/inserted")
    inserted = spark.read.schema(new.schema).parquet(f"{run_dir}/inserted")
    docs = inserted.select(
        "title", "description", "url",
        F.coalesce("related_countries", F.array().cast("array<string>")).alias("related_countries"),
        F.struct(strict_iso_date("date_range_start").alias("start"),
                 strict_iso_date("date_range_end").alias("end")).alias("date_range"),
        "added_by", F.col("submitted_at").alias("added_at"))
    docs = docs.select(content_id(docs, *documents.SOURCE_FIELDS).alias("_id"), *documents.SOURCE_FIELDS)
    docs.write.mode("append").parquet(collection_path)
    _collection_counts(spark, report or {"external_sources": (collection_path, SOURCE_DOCS)}, run_dir)
    return inserted.select("submission_id", "title", "url", "added_by")
