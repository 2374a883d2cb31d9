"""From raw documents to a training mix: the text operators one after another.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)``, works on
all documents that the step before it kept, and returns documents with the same
columns.  ``run`` writes every step's result to the shared checkpoint folder and
reads it again, so a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitlens.llm import decontamination, line_dedup, mixing, quality_rules, simhash
from profitlens.session import pinned


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, repetitive or unusual for their language and source."""
    return quality_rules.filter_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line, exactly or but for one word."""
    return line_dedup.drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the documents of each source as often as its target weight asks for."""
    return mixing.mix_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", decontaminated),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the whole ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = pinned(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
