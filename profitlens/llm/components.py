"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.session import pinned


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every node in ``links``.

    ``links`` has two long columns, ``a`` and ``b``, in any order; nulls, loops and
    repeats don't matter.  Every round links each node's larger neighbours to the
    smallest node around it, then its smaller ones, so that components turn into
    stars after few rounds (about the logarithm of their width).  A round's links are
    written to the shared checkpoint folder: the plan doesn't grow, and a lost
    executor costs one round at most.  The number of links never rises.
    """
    def stars(both: DataFrame, keep) -> DataFrame:
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        return both.join(least, "a").where(keep)

    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    now = pinned(tidy(links.select("a", "b")), "links")
    before, seen = None, state(now)
    while seen != before and seen[0]:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stars(both, F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = pinned(tidy(large), "links")
        small = stars(large, F.lit(True))
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(small.select("a", F.col("low").alias("b")))
        now = pinned(tidy(small), "links")
        before, seen = seen, state(now)
    roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionAll(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
