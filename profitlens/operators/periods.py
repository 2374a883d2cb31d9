"""Values that hold for a period: from a start (included) to an end (excluded, NULL for still open).

Raw periods overlap, leave gaps or are empty.  ``disjoint`` first cuts them into
pieces of which exactly one holds at any time, so that a join by time finds one row
at most and can neither repeat nor lose what it joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def disjoint(periods: DataFrame, key: Sequence[str], start: str, end: str, value: str, priority: Sequence[str] = ()) -> DataFrame:
    """``key``, ``start``, ``end`` and ``value`` as pieces that don't overlap within a key.

    Where several periods hold, the one with the greatest ``start``, then the greatest
    ``priority`` columns, gives the value.  A period goes on after a later one that
    ended before it.  Empty periods give nothing, and no piece stands for a gap.
    The pieces end where any period of the key starts or ends, so their number is at
    most twice that of the periods.
    """
    open_end = F.lit(None).cast(periods.schema[end].dataType)
    edges = periods.select(*key, F.explode(F.array(start, end)).alias("_from")).where("_from is not null").distinct()
    following = F.lead("_from").over(Window.partitionBy(*key).orderBy("_from"))
    pieces = edges.select(*[F.col(k).alias(f"_{k}") for k in key], "_from", F.coalesce(following, open_end).alias("_to"))
    within = (F.col(start) <= F.col("_from")) & (F.col(end).isNull() | (F.col(end) > F.col("_from")))
    same = [F.col(k) == F.col(f"_{k}") for k in key]
    # numbers in order of priority, which Spark compares and aggregates by hash
    numbered = periods.withColumn("_place", F.row_number().over(Window.partitionBy(*key).orderBy(start, *priority)))
    held = numbered.join(pieces, [*same, within]).groupBy(*key, "_from", "_to").agg(F.max_by(value, "_place").alias(value))
    return held.select(*key, F.col("_from").alias(start), F.col("_to").alias(end), value)


def versions_to_periods(versions: DataFrame, key: Sequence[str], start: str, end: str = "valid_to") -> DataFrame:
    """Add ``end``: the next greater ``start`` of the same key, NULL for the newest.  Starts are unique within a key."""
    return versions.withColumn(end, F.lead(start).over(Window.partitionBy(*key).orderBy(start)))


def running_totals(changes: DataFrame, key: Sequence[str], at: str, columns: Sequence[str]) -> DataFrame:
    """Turn changes into the totals that hold from ``at`` until ``until`` (the key's next change, NULL after the last).

    Changes at the same time count together, so a key has one row for each time at which something changed.
    """
    summed = changes.groupBy(*key, at).agg(*[F.sum(c).alias(c) for c in columns])
    order = Window.partitionBy(*key).orderBy(at)
    return summed.withColumn("until", F.lead(at).over(order)).withColumns({
        c: F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, 0)) for c in columns})
