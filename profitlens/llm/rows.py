"""Small helpers that the text operators share."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.session import pinned

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    Inside the lambda of another array function a plain expression would be
    computed again for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space only; null has none."""
    split = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES)), r"[\x20\x09-\x0D]+")
    return let(split, lambda w: F.when(F.element_at(w, 1) == "", F.slice(w, 1, 0)).otherwise(w))


def packed(rows: DataFrame) -> DataFrame:
    """Each input row as a struct ``row``, apart from the columns that an operator adds, whatever their names."""
    return rows.select(F.struct(*(F.col(f"`{name}`") for name in rows.columns)).alias("row"))


def text_id(text: Column) -> Column:
    """128 bits that tell texts apart, never null.  Deciding by them spares an operator a copy of the texts."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def with_ids(docs: DataFrame, *more: str) -> DataFrame:
    """``packed`` rows and their ``id``: ``doc_id``, the text's id and the columns ``more``."""
    own = [F.col(f"row.`{name}`").alias(name) for name in more]
    return packed(docs).withColumn("id", F.struct(F.col("row.doc_id").alias("doc_id"), text_id(F.col("row.text")).alias("text"), *own))


def one_of_each(docs: DataFrame, *more: str) -> DataFrame:
    """``with_ids``, with one row of those that share an id.

    Only rows that repeat are moved between tasks; there are few or none as a rule.
    """
    rows = with_ids(docs, *more)
    repeated = pinned(rows.groupBy("id").count().where("count > 1").select("id"), "repeated-ids")
    first = rows.join(repeated, "id", "left_semi").groupBy("id").agg(F.first("row").alias("row"))
    return rows.join(repeated, "id", "left_anti").unionByName(first)


def listed_digests(rows: DataFrame, by: list[str], value: str) -> DataFrame:
    """``by`` and ``sha256``: a digest of each group's values in ascending order, joined by commas.

    The values of a group stream past in order, so a group may be of any size.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest = None, None
        for batch in batches:
            done = []
            for key, values in batch.groupby(by, sort=False, dropna=False)[value]:
                text = ",".join(map(str, values)).encode()
                if key == now:
                    digest.update(b"," + text)
                    continue
                done += [] if now is None else [(*now, digest.hexdigest())]
                now, digest = key, hashlib.sha256(text)
            yield pd.DataFrame(done, columns=[*by, "sha256"])
        if now is not None:
            yield pd.DataFrame([(*now, digest.hexdigest())], columns=[*by, "sha256"])

    types = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in by)
    dealt = rows.select(*by, value).repartition(*by).sortWithinPartitions(*by, value)
    return dealt.mapInPandas(digests, f"{types}, sha256 string")
