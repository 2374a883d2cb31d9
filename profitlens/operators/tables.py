"""General table utilities: column selection, pivot and unpivot, unions, value lists
and calendar/number generators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from profitlens.functions.columns import slugify


def select_except(
    df: DataFrame, exclude: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """All columns except ``exclude`` (matched ignoring case), in table order, optionally renamed."""
    drop = {c.lower() for c in exclude}
    keep = [c for c in df.columns if c.lower() not in drop]
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}{suffix}") for c in keep])


def blank_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exactly empty text becomes NULL in every (or every listed) string column; no trimming."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    }
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in targets else F.col(c) for c in df.columns])


def pivot(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    values: Sequence[str],
    agg: str = "sum",
    then_value: object = 1,
    else_value: object = 0,
    prefix: str = "",
    suffix: str = "",
    slug: bool = True,
) -> DataFrame:
    """One conditional aggregate per value: ``agg(when(column == value, then).otherwise(else))``.

    Unlike the native pivot, absent cells are ``else_value`` rather than NULL,
    and the value list is given, so Spark needs no extra pass to find it.
    """
    agg_fn = getattr(F, agg)
    exprs = []
    for v in values:
        name = f"{prefix}{slugify(v) if slug else v}{suffix}"
        cell = F.when(F.col(column) == F.lit(v), F.lit(then_value)).otherwise(F.lit(else_value))
        exprs.append(agg_fn(cell).alias(name))
    return df.groupBy(*by).agg(*exprs)


def unpivot(
    df: DataFrame,
    exclude: Sequence[str],
    remove: Sequence[str] = (),
    field_name: str = "field_name",
    value_name: str = "value",
    cast_to: str = "string",
) -> DataFrame:
    """Keep ``exclude`` as ids, drop ``remove`` and melt the rest into (field, value) rows.

    Every melted column is cast to ``cast_to``; NULL values keep their row.  One scan.
    """
    drop = set(remove) | set(exclude)
    melt = [c for c in df.columns if c not in drop]
    casted = df.select(*exclude, *[F.col(c).cast(cast_to).alias(c) for c in melt])
    return casted.unpivot(list(exclude), melt, field_name, value_name)


def union_tables(
    frames: Sequence[tuple[str, DataFrame]],
    source_column: str | None = "source_table",
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_override: dict[str, str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """``UNION ALL`` by name over the superset of columns, in first-seen order.

    Missing columns are NULL; the first type seen wins unless overridden.  The
    optional source column comes first and names each row's table.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    order: list[str] = []
    types: dict[str, object] = {}
    for _, df in frames:
        for f in df.schema.fields:
            key = f.name.lower()
            if (inc and key not in inc) or key in exc:
                continue
            if f.name not in types:
                order.append(f.name)
                types[f.name] = f.dataType
    if not order:
        raise ValueError("no columns left to union")
    overrides = column_override or {}
    out = None
    for name, df in frames:
        if where is not None:
            df = df.where(where)
        present = set(df.columns)
        cols = [] if source_column is None else [F.lit(name).alias(source_column)]
        for c in order:
            target = overrides.get(c, types[c])
            expr = F.col(f"`{c}`") if c in present else F.lit(None)
            cols.append(expr.cast(target).alias(c))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def column_values(
    df: DataFrame,
    column: str,
    order_by: str = "count",
    descending: bool = True,
    max_records: int | None = None,
    where: Column | str | None = None,
    default: Sequence[object] | None = None,
) -> DataFrame:
    """Distinct values with their row counts, most frequent first (ties by value).

    The ordering happens on the aggregated values only: one row per distinct
    value, not per input row.  ``default`` values (with a count of 0) stand in
    when the table has no rows.
    """
    source = df if where is None else df.where(where)
    counts = source.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    if default is not None:
        fallback = source.sparkSession.createDataFrame([(v,) for v in default], [column]).select(
            F.col(column).cast(df.schema[column].dataType), F.lit(0).cast("bigint").alias("rows")
        )
        counts = counts.unionByName(fallback.where(F.lit(source.isEmpty())))
    key = F.col("rows") if order_by == "count" else F.col(column)
    ordered = counts.orderBy(key.desc() if descending else key.asc(), F.col(column).asc())
    return ordered.limit(max_records) if max_records else ordered


def group_by_first(df: DataFrame, n: int, *aggs: Column) -> DataFrame:
    """Group by the first ``n`` columns."""
    return df.groupBy(*df.columns[:n]).agg(*aggs)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, datepart: str = "day") -> DataFrame:
    """Calendar with column ``date_<datepart>`` from ``start`` (included) to ``end`` (excluded).

    Hours and minutes are timestamps and need ``start`` and ``end`` as such; longer parts are dates.
    """
    step = {"minute": "1 minute", "hour": "1 hour", "day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months", "year": "1 year"}[datepart]
    name = f"date_{datepart}"
    if end <= start:
        return spark.range(0).select(F.lit(start).alias(name))
    seq = F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {step}"))
    return spark.range(1).select(F.explode(seq).alias(name)).where(F.col(name) < F.lit(end))


def number_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound``."""
    if upper_bound < 1:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def scalars(df: DataFrame, **named: Column) -> Column:
    """Several single values of ``df`` (aggregates, or columns of a one-row frame) packed in
    one struct by one scalar subquery.

    Attach the result once with ``withColumn`` and read its fields from that
    column: every separate use of a subquery expression is planned as its own
    job, while one attached column is computed once.
    """
    return df.select(F.struct(*[c.alias(n) for n, c in named.items()]).alias("v")).scalar()
