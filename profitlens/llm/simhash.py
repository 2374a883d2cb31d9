"""Near-duplicate documents by SimHash, with covering locality-sensitive hashing.

A fingerprint has 64 bits; near copies differ in few of them.  Fingerprints are
compared under bit masks: bit ``i`` gets a non-zero vector of ``radius + 1`` bits,
and mask ``v`` keeps the bits whose vector has an odd product with ``v``.  Any
``radius`` differing bits leave some ``v`` orthogonal to all their vectors, so every
pair within the radius is equal under at least one mask.  No pair is missed, unlike
with random tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlens.llm.components import components
from profitlens.llm.rows import one_of_each
from profitlens.session import pinned

SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """A bit is set if over half of the shingles' hashes have it set; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    n = max(1, len(words) - shingle + 1) if words else 0
    counts = np.zeros(64, np.int64)
    for begin in range(0, n, 65536):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), SEED) for i in range(begin, min(n, begin + 65536))), dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of each text as a long."""
    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return compute(text)


def masks(radius: int) -> list[int]:
    """The covering masks, as signed 64-bit numbers; the vectors are dealt out evenly."""
    n = 2 ** (radius + 1) - 1
    found = []
    for v in range(1, n + 1):
        bits = [i for i in range(64) if ((1 + i % n) & v).bit_count() % 2]
        found.append(int(np.array(sum(1 << i for i in bits), np.uint64).astype(np.int64)))
    return found


def _links_within(radius: int):
    """Links that connect what is connected within one small bucket, one for each member at most."""
    @F.pandas_udf("array<struct<a:long,b:long>>")
    def link(buckets: pd.Series) -> pd.Series:
        def one(members: np.ndarray) -> list[dict]:
            prints = np.sort(members).astype(np.int64)
            bits = prints.view(np.uint64)  # signed numbers would count the bits of their magnitude
            near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= radius
            root = np.arange(len(prints))
            while True:  # each takes the smallest root among its neighbours
                lower = np.where(near, root[None, :], len(prints)).min(axis=1)
                if (lower == root).all():
                    break
                root = lower
            return [{"a": int(prints[i]), "b": int(prints[r])} for i, r in enumerate(root) if i != r]

        return buckets.map(one)

    return link


def _links_of_crowded(prints: DataFrame, radius: int) -> DataFrame:
    """Links among ``prints`` within the radius, without comparing pairs.

    Two fingerprints within an even radius have one between them that is at most half
    of it away from both, and two that share such a neighbour are within the radius.
    So all neighbours of each fingerprint are emitted, and those that meet are linked.
    """
    steps = radius // 2
    around = prints.select("print", F.col("print").alias("between"), F.lit(-1).alias("bit"))
    reached = around
    for _ in range(steps):
        bits = F.sequence(F.col("bit") + 1, F.lit(63))
        reached = reached.where("bit < 63").select("print", "between", F.explode(bits).alias("bit")).withColumn(
            "between", F.col("between").bitwiseXOR(F.expr("shiftleft(1L, bit)")))
        around = around.unionAll(reached)
    around = around.select("print", "between")
    least = around.groupBy("between").agg(F.min("print").alias("low"), F.max("print").alias("high")).where("low != high")
    return around.join(least.select("between", "low"), "between").where("print != low").select(F.col("print").alias("a"), F.col("low").alias("b"))


def linked(prints: DataFrame, radius: int = 4, bucket_size: int = 1000) -> DataFrame:
    """Links that connect all distinct fingerprints (column ``print``) within ``radius`` bits.

    The members of a bucket are compared in one task if they are ``bucket_size`` or
    fewer.  The fingerprints of larger buckets are linked through the fingerprints
    between them, which takes work in proportion to their number.  Both are exact.
    """
    if radius % 2:
        raise ValueError("an even radius is needed: crowded fingerprints meet half-way")
    tables = F.explode(F.array(*(
        F.struct(F.lit(k).alias("table"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(masks(radius))
    )))
    place = F.row_number().over(Window.partitionBy("table", "bits").orderBy("print"))
    buckets = pinned(
        prints.select("print", tables.alias("t")).select("print", "t.*")
        .withColumn("place", place).where(F.col("place") <= bucket_size + 1)
        .groupBy("table", "bits").agg(F.collect_list("print").alias("members")).where(F.size("members") > 1),
        "buckets",
    )
    small = buckets.where(F.size("members") <= bucket_size).select(F.explode(_links_within(radius)("members")).alias("link")).select("link.*")
    # few or none: written by themselves, so that their true size decides how they are joined
    crowded = pinned(buckets.where(F.size("members") > bucket_size).select("table", "bits"), "crowded-buckets")
    members = prints.select("print", tables.alias("t")).select("print", "t.*").join(crowded, ["table", "bits"], "left_semi")
    return small.unionAll(_links_of_crowded(members.select("print").distinct(), radius))


def near_duplicates(rows: DataFrame, radius: int = 4) -> DataFrame:
    """``key``, ``print`` and ``component`` (the smallest key reachable) for rows of (``key``, ``print``).

    Keys can have any type with an order.  Equal fingerprints are one node, however many rows share them.
    """
    prints = pinned(rows.groupBy("print").agg(F.min("key").alias("first")), "fingerprints")
    roots = pinned(components(linked(prints.select("print"), radius)), "components")
    grouped = prints.join(roots, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    first = grouped.groupBy("root").agg(F.min("first").alias("component"))
    named = grouped.join(first, "root").select(F.col("print").alias("known"), "component")
    return rows.join(named, F.col("print") == F.col("known")).select("key", "print", "component")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, with its columns as they are.

    Needs ``doc_id`` and ``text``.  The smallest ``doc_id`` stays (a null one only if
    there is no other); of repeated rows, one.  Texts without words form one group.
    """
    rows = one_of_each(docs)
    key = F.struct(F.col("id.doc_id").isNull().alias("none"), "id").alias("key")
    prints = pinned(rows.select(key, fingerprints(F.col("row.text"), shingle).alias("print")), "prints")
    gone = pinned(near_duplicates(prints, radius).where("key != component").select("key.id"), "near-duplicates")
    return rows.join(gone, "id", "left_anti").select("row.*")
