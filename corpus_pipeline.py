"""The corpus pipeline: from raw documents to packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltide.llm.contamination import remove_contaminated
from voltide.llm.language_id import keep_identified
from voltide.llm.line_dedup import remove_duplicate_lines
from voltide.llm.near_duplicates import drop_near_duplicates
from voltide.llm.packing import pack_documents
from voltide.sources.store import default_store, save_and_reload


def identify(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Keep documents that are in some language."""
    return keep_identified(docs)


def clean_lines(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Remove lines that repeat earlier ones, and documents that consist of such lines."""
    return remove_duplicate_lines(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{data}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify),
    ("line_dedup", clean_lines),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, data: str) -> DataFrame:
    """Apply all stages to the documents table, each on the written result of the one before."""
    docs = spark.read.parquet(f"{data}/documents.parquet")
    for name, stage in STAGES:
        docs = save_and_reload(stage(spark, docs, data), default_store(spark), f"corpus-{name}")
    return docs
