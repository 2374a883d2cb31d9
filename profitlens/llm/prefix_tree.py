"""The tree of shared beginnings of conversations, by van Emde Boas recursion.

Turn sequences are cut at half their depth, the halves again at half of theirs, until
single turns remain.  A beginning is named by combining the names of the cut pieces that
lead to it: its depth in binary says which.  So all cuts are named at the same time, and
a long conversation is no chain of steps but a row for each turn and level.

Totals of subtrees go the other way: what a lower tree holds is grafted onto the path
that leads to it through the piece above, first between single turns, then between
pieces of two, four and more.  Each level moves one row for each turn at most.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.llm.mixing import n_words
from profitlens.operators.ordering import with_rank
from profitlens.session import pinned


class PrefixTree(NamedTuple):
    """``nodes`` has one row for each distinct beginning, ``ends`` the node of each whole conversation."""

    nodes: DataFrame
    ends: DataFrame


def _named(turns: DataFrame, levels: int) -> DataFrame:
    """Add ``name`` and ``parent``, 128 bits each, for the beginning up to each turn and the one before it.

    ``turns`` has ``conv``, ``depth`` and ``own``, a pair of hashes of the turn and its depth.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")
    width = F.expr("shiftleft(1, level)")
    rows = turns.select("conv", "depth", "own", level).withColumn("piece", F.floor(F.col("depth") / (2 * width)))
    lower = F.floor(F.col("depth") / width) % 2 == 1
    joint = lambda column: F.struct(F.bit_xor(f"{column}.a").alias("a"), F.bit_xor(f"{column}.b").alias("b"))
    pieces = rows.where(~lower).groupBy("conv", "level", "piece").agg(joint("own").alias("upper"))
    parents = rows.where(lower).drop("own").join(pieces, ["conv", "level", "piece"]).groupBy("conv", "depth").agg(joint("upper").alias("parent"))
    name = F.struct(*(F.col(f"own.{x}").bitwiseXOR(F.col(f"parent.{x}")).alias(x) for x in "ab"))
    none = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    return turns.join(parents, ["conv", "depth"], "left").withColumn("parent", F.coalesce("parent", none)).withColumn("name", name)


def _grafted(nodes: DataFrame, paths: DataFrame, levels: int) -> DataFrame:
    """``conv``, ``depth`` and the sums of ``n_leaves`` and ``saved_tokens`` over each node's subtree."""
    sums = [F.sum(name).alias(name) for name in ("n_leaves", "saved_tokens")]
    parts = [nodes.select("conv", "depth", "n_leaves", "saved_tokens")]
    for level in range(levels):
        width = 2**level
        piece = F.floor(F.col("depth") / (2 * width)).alias("piece")
        together = reduce(DataFrame.unionAll, parts)
        lower = together.where(F.col("depth") % (2 * width) == width).groupBy("conv", "depth").agg(*sums).select("conv", piece, "n_leaves", "saved_tokens")
        above = paths.where(F.col("depth") % (2 * width) < width).select("conv", "depth", "first", piece)
        parts.append(pinned(above.join(lower, ["conv", "piece"]).groupBy(F.col("first").alias("conv"), "depth").agg(*sums), "grafted-totals"))
    return reduce(DataFrame.unionAll, parts).groupBy("conv", "depth").agg(*sums)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The distinct beginnings of all conversations in ``turns`` (``conv``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first, and turns that tie by a hash of their
    content.  A null role or text is empty.  Rows without a ``conv`` are left out.
    ``conversations`` may name more in its column ``conv``: those have no turns.

    Nodes are known by ``conv``, the smallest conversation that begins like that, and
    ``depth``, their number of turns; the root has none.  They have ``parent`` (the
    ``conv`` of the node above), ``n_convs``, ``n_children``, and for their subtree
    ``n_leaves`` and ``saved_tokens``: the words that needn't be read again if each
    beginning is read once.  ``ends`` has ``conv``, ``first`` (the node's ``conv``) and
    ``depth``.  Without conversations there is no node.
    """
    content = [F.coalesce(F.col(name), F.lit("")) for name in ("role", "text")]
    told = turns.where("conv is not null").select("conv", "turn", F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b"), n_words(F.col("text")).alias("words"))
    ranked = with_rank(told, ["conv"], ["turn", "a", "b"], "depth")
    own = lambda *values: F.struct(F.xxhash64("depth", *values).alias("a"), F.xxhash64("depth", *reversed(values)).alias("b"))
    everyone = told.select("conv") if conversations is None else told.select("conv").unionAll(conversations.select("conv").where("conv is not null"))
    zero = F.lit(0).cast("long")
    roots = everyone.distinct().select("conv", zero.alias("depth"), F.struct(zero.alias("a"), zero.alias("b")).alias("own"), zero.alias("words"))
    rows = pinned(ranked.select("conv", "depth", own("a", "b").alias("own"), "words").unionAll(roots), "turns")
    levels = max(1, int(rows.agg(F.max("depth")).first()[0] or 0).bit_length())

    named = pinned(_named(rows, levels), "named-beginnings")
    distinct = named.groupBy("depth", "name").agg(
        F.min("conv").alias("first"), F.count("*").alias("n_convs"), F.first("words").alias("words"), F.first("parent").alias("parent"))
    distinct = pinned(distinct, "beginnings")
    children = distinct.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("name")).agg(
        F.count("*").alias("n_children"))
    nodes = pinned(distinct.join(children, ["depth", "name"], "left").select(
        F.col("first").alias("conv"), "depth", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "tree-nodes")
    paths = pinned(named.select("conv", "depth", "name").join(distinct.select("depth", "name", "first"), ["depth", "name"]).drop("name"), "tree-paths")

    above = paths.select("conv", (F.col("depth") + 1).alias("depth"), F.col("first").alias("parent"))
    whole = nodes.drop("n_leaves", "saved_tokens").join(_grafted(nodes, paths, levels), ["conv", "depth"]).join(above, ["conv", "depth"], "left")
    lengths = paths.groupBy("conv").agg(F.max("depth").alias("depth"))
    return PrefixTree(whole, paths.join(lengths, ["conv", "depth"]).select("conv", "first", "depth"))
