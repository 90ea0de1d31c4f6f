"""Ready-made jobs over a folder of tables: each reads its tables whole and
returns one row per document, conversation or packed sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelseries.llm.decontaminate import decontamination_report
from panelseries.llm.jaccard import similar_documents
from panelseries.llm.language_model import score_documents
from panelseries.llm.licenses import license_scan
from panelseries.llm.packing import pack_documents
from panelseries.llm.pieces import encode_documents
from panelseries.llm.quality import quality_rules
from panelseries.llm.search import ranked_documents
from panelseries.llm.simhash import near_duplicates
from panelseries.llm.spans import remove_repeated_passages
from panelseries.llm.suffixes import remove_repeated_strings


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and verdict of every document."""
    return quality_rules(read(spark, tables_dir, "documents")).drop("removed_lines")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that stand elsewhere, and which
    sentences went."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).selectExpr(
        "doc_id", "coalesce(size(removed_sentences), 0) as n_removed", "removed_sentences", "text")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    return license_scan(read(spark, tables_dir, "documents"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with the text decoded from them."""
    return encode_documents(read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids in rows of 2,048."""
    return pack_documents(read(spark, tables_dir, "documents"), length=2048)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten or more consecutive words of a benchmark item."""
    return decontamination_report(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document under a language model trained on six of seven."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(read(spark, tables_dir, "documents"), held_out)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that start
    more than once."""
    return remove_repeated_strings(read(spark, tables_dir, "documents"), length=200).drop("kept")


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return ranked_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return similar_documents(read(spark, tables_dir, "documents"))
