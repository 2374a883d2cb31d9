"""Order-dependent operators that must not funnel a whole table through one task.

A window without ``partitionBy`` sorts every row in a single task.  Here the
rows are range-partitioned on the sort key instead; each range computes its
own previous values, and the first row of a range takes the last value of
the nearest non-empty range before it, from a table with one row per range.
The range assignment is pinned with ``checkpoint()`` (in the cluster's shared
checkpoint folder) so both uses of it see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.session import checkpoint_dir, pinned


def previous_value(
    df: DataFrame, order: Sequence[str], value: str, name: str = "previous_value", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: ``value`` of the preceding row in the global order ``order`` (NULL for the first)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(df.sparkSession)  # on one machine this sets a folder if there is none
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    within = Window.partitionBy("_range").orderBy(*order)
    last_per_range = ranged.groupBy("_range").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    carry = last_per_range.select(
        "_range", F.lag("_last").over(Window.orderBy("_range")).alias("_carry")
    )
    local = ranged.withColumn("_pos", F.row_number().over(within)).withColumn("_lag", F.lag(value).over(within))
    joined = local.join(F.broadcast(carry), "_range", "left")
    return joined.withColumn(name, F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_lag"))).drop(
        "_range", "_pos", "_lag", "_carry"
    )


def with_rank(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "rank") -> DataFrame:
    """Add ``name``: each row's place (from 1) within its ``group``, sorted by ``order``; nulls form a group and sort first.

    A window per group would sort a hot group in one task.  Here the rows are
    range-partitioned on group and order, so a large group lies in several ranges.
    Each range numbers its own rows, and a group that began in an earlier range goes
    on from there.  At most one group of a range did, which keeps that table tiny.
    Rows that tie in ``order`` are numbered in any order.
    """
    ranged = pinned(df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()), "ranked")
    counts = ranged.groupBy("_range", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    begun = counts.withColumn("_before", before).where("_before is not null").select(
        F.col("_range").alias("_in"), F.struct(*group).alias("_of"), "_before")
    place = F.row_number().over(Window.partitionBy("_range", *group).orderBy(*order))
    same = (F.col("_range") == F.col("_in")) & F.struct(*group).eqNullSafe(F.col("_of"))
    return ranged.withColumn(name, place).join(F.broadcast(begun), same, "left").withColumn(
        name, (F.col(name) + F.coalesce("_before", F.lit(0))).cast("long")).drop("_range", "_in", "_of", "_before")
