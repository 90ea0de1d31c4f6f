"""A training corpus from raw documents, stage by stage.

Every stage takes the documents that the one before kept, and all but the
last return the columns of ``documents``.  Null and empty texts fail the
quality rules and go; rows that repeat an id are one document and stay or go
together; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelseries.llm.decontaminate import without_benchmark
from panelseries.llm.pieces import encode_documents
from panelseries.llm.quality import clean
from panelseries.llm.queries import read
from panelseries.llm.simhash import one_of_each_group
from panelseries.llm.spans import remove_repeated_passages
from panelseries.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines their host repeats everywhere."""
    return clean(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs, shingle_words=4, max_bits=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents that had nothing else."""
    cut = remove_repeated_passages(docs)
    return cut.where("removed_sentences is null or trim(text) != ''").select(*[f"`{c}`" for c in docs.columns])


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_benchmark(docs, read(spark, tables_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document, with the text decoded from them."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", decontamination),
    ("sentencepiece encoding", encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each one's result."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
