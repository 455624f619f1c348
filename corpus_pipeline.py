"""Turns raw documents into packed training sequences, one stored stage after another.

Quality rules drop noisy and repetitive text, language identification drops text without a clear language and
corrects the ``lang`` column, near-duplicate detection leaves one document of each group, and packing places what is
left in sequences of 1024 tokens. A stage reads the Parquet table that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditspark.llm.language_id import keep_known_languages
from creditspark.llm.near_duplicates import keep_one_of_each
from creditspark.llm.packing import pack_documents
from creditspark.llm.quality_rules import keep_good_text
from creditspark.session import stored
from creditspark.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the simple rules and lie in the perplexity band of their language."""
    return keep_good_text(docs)


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a clear language, which replaces ``lang``."""
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language", language),
    ("near duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the last stage's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
