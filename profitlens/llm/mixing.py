"""Mixing sources to target weights by systematic sampling.

Each source gets a share of all words.  Every one of its texts is then expected
``target / source size`` times in the mix.  The texts of a source are laid end to
end on a line, each as long as its expected copies, and one random offset is added:
a text is taken once for every whole number that its stretch crosses.  Texts are
laid out in order of size, so a source's words miss its target by no more than
about the words of its largest texts, with a single random number per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlens.llm.rows import one_of_each, with_ids
from profitlens.session import pinned


def n_words(text: Column) -> Column:
    """Runs of characters that aren't ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: float = 3) -> DataFrame:
    """Add ``target`` to one row per source with columns ``source`` and ``source_size``.

    Sources take the weights in turn, in code point order with null last, and share
    the sum of all sizes by weight.  None gets more than ``most_copies`` times its
    size; what it can't take goes to the others by weight.  In order of size per
    weight the sources that reach their limit come first, so running sums find the
    level at which the rest share what is left.  The windows see one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    table = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place + 1).cast("int")))
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    limit = most_copies * F.col("source_size")
    filled = F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    used = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - filled) / (F.sum("weight").over(everything) - used)
    table = table.withColumn("level", F.when(limit >= level * F.col("weight"), level))
    shared = F.first("level", ignorenulls=True).over(by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return table.withColumn("target", F.least(limit, shared * F.col("weight"))).drop("weight", "level")


def copies(rows: DataFrame, seed: int = 42, weights: Sequence[float] = (1, 2, 3), most_copies: float = 3) -> DataFrame:
    """How often the mix takes each row of (``source``, ``size``, ``key``); other columns stay.

    Adds ``source_size``, ``target`` and ``copies``.  Rows are numbered within their
    source by size, then a hash of ``key``.  A range partitioning holds the rows in
    that order; each part is numbered by itself and starts after the rows of its
    source in the parts before, so a source is never in one task.  Rows with equal
    keys and sizes are interchangeable.  A source of no words is taken zero times.
    """
    spot = [F.col("source").asc_nulls_last(), F.col("size").asc(), F.col("spot").asc(), F.col("key").asc_nulls_last()]
    placed = pinned(
        rows.withColumn("spot", F.xxhash64(F.lit(seed), F.col("key").cast("string")))
        .repartitionByRange(*spot).withColumn("part", F.spark_partition_id()),
        "mix-order",
    )
    parts = placed.groupBy("source", "part").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col("source").alias("start_source"), F.col("part").alias("start_part"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
    )
    sizes = targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    per_source = sizes.withColumnRenamed("source", "target_source")
    number = F.row_number().over(Window.partitionBy("part", "source").orderBy(*spot[1:])) + F.col("start")
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**40)) / F.lit(float(2**40))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    upto = lambda n: F.floor(offset + rate * n)
    return (
        placed
        .join(starts, (F.col("part") == F.col("start_part")) & F.col("source").eqNullSafe(F.col("start_source")))
        .withColumn("number", number)
        .join(per_source, F.col("source").eqNullSafe(F.col("target_source")))
        .withColumn("copies", (upto(F.col("number")) - upto(F.col("number") - 1)).cast("int"))
        .drop("spot", "part", "start_source", "start_part", "start", "number", "target_source")
    )


def mix_documents(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their columns as they are.

    Needs ``doc_id``, ``text`` and ``source``.  Null sources form one source; null and
    empty texts have size 0 and are taken at their source's rate like others.  Repeated
    rows are separate documents, of which one stands for all in the mix.  An empty table gives an empty mix.
    """
    slim = with_ids(docs, "source").select(
        "id", F.col("row.source").alias("source"), n_words(F.col("row.text")).alias("size"), F.col("id.doc_id").alias("key"))
    taken = copies(slim, seed).where("copies > 0").groupBy("id").agg(F.sum("copies").alias("copies"))
    return (
        one_of_each(docs, "source").join(pinned(taken, "taken-copies"), "id")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*")
    )
