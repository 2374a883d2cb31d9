"""The text operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and covers the whole ``documents`` (or
``pages``) table found there as Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm import decontamination, embeddings, language_id, language_model, line_dedup, mixing, quality_rules, secret_scan, simhash, web_archive
from profitlens.llm.rows import text_id
from profitlens.session import checkpoint_dir, pinned


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures, and whether it passes the base rules and those of its group."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    # written once without the texts: the thresholds and the verdicts both read it
    rows = pinned(quality_rules.measured(docs).drop("text"), "text-measures")
    judged = quality_rules.judged(rows, quality_rules.thresholds(quality_rules.sketches(rows)))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col(f"measures.{name}") for name in counts), "base_failed", "kept", "broken_rules")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of sources at weights 1, 2, 3 in turn."""
    docs = table(spark, data_dir, "documents")
    rows = docs.select("doc_id", F.col("doc_id").alias("key"), "source", mixing.n_words(F.col("text")).alias("size"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.copies(rows).select("doc_id", "size", "source_size", "target", taken, "copies")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words inside benchmark passages, the items they come from, the verdict, and items found reworded.

    Documents without an id, or with the same one, are judged by their own texts.
    """
    docs = table(spark, data_dir, "documents").select(F.struct("doc_id", text_id(F.col("text")).alias("text_id")).alias("key"), "text")
    index = decontamination.build_index(docs)
    found = decontamination.contamination(index, table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("key.doc_id"), "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        F.array_join("near_items", ",").alias("near_items"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest doc_id of its group of near-duplicates."""
    docs = table(spark, data_dir, "documents")
    prints = pinned(docs.select(F.col("doc_id").alias("key"), simhash.fingerprints(F.col("text")).alias("print")), "prints")
    return simhash.near_duplicates(prints).select(
        F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near-duplicates each embedding has under its label, its group, and whether it stands for the group."""
    rows = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("key"), "label", "embedding")
    return embeddings.near_duplicates(rows).select(
        F.col("key").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.col("key").eqNullSafe(F.col("component")).alias("kept"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after line deduplication, and how many lines went.

    Documents without an id come first, in an order that follows from their texts; equal ones count as one.
    """
    # a negative number made from the text stands for a missing id
    key = F.coalesce("doc_id", F.xxhash64("text").bitwiseOR(F.lit(-2**63)))
    docs = table(spark, data_dir, "documents").select("doc_id", key.alias("key"), "text")
    removed = line_dedup.repeated_lines(docs)
    return docs.join(removed, "key", "left").select(
        "doc_id",
        F.coalesce(F.size(F.array_distinct("removed")), F.lit(0)).cast("long").alias("n_removed"),
        line_dedup.without(F.col("text"), F.col("removed")).alias("text"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    dictionaries = language_id.samples(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.identified(F.col("text"), dictionaries).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.sure")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens, with a digest of the base kinds."""
    docs = table(spark, data_dir, "documents").select("doc_id", secret_scan.spans(F.col("text")).alias("found"))
    counts = [
        F.size(secret_scan.of_kinds(F.col("found"), [rule])).cast("long").alias(f"n_{rule.kind}") for rule in secret_scan.BASE_RULES
    ]
    base = secret_scan.listed(secret_scan.of_kinds(F.col("found"), secret_scan.BASE_RULES))
    return docs.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), secret_scan.listed(F.col("found")).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages as WARC files in the shared folder, and list what the archives hold.

    A page whose payload appears again on a later page becomes a revisit of the last such page.
    """
    uri = lambda key: F.concat(F.lit("urn:page:"), key)
    page_id = lambda uri: F.substring_index(uri, ":", -1).try_cast("long")
    pages = table(spark, data_dir, "pages").select(F.col("page_id").alias("key"), "url", F.col("html").cast("binary").alias("payload"))
    folder = f"{checkpoint_dir(spark).rstrip('/')}/profitlens-archives/{uuid.uuid4().hex}"
    rows = web_archive.with_revisits(pages)
    web_archive.write_archives(
        rows.select(uri(F.col("key")).alias("id"), F.col("url").alias("uri"), "payload", uri(F.col("refers_to")).alias("refers_to")), folder, date)
    return web_archive.read_archives(spark, folder, payloads=False).select(
        page_id(F.col("id")).alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page_id(F.col("refers_to")).alias("refers_to"), "intact")


def document_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual each document's wording is, by the runs of up to three words in all other documents."""
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").alias("key"), "text")
    return language_model.score_documents(docs).withColumnRenamed("key", "doc_id")
