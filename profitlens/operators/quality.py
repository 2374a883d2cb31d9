"""Data checks.  Each returns a DataFrame of violations; empty means the check passes.

Under SQL's three-valued logic a NULL value passes unless a check says
otherwise.  ``by`` names optional grouping columns.  ``quality_report`` runs a
list of checks and counts failures per check, fusing the row-level checks of
one table into a single aggregate so the table is scanned once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cond(c: Column | str) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def accepted_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Distinct non-NULL values outside the list (case-sensitive), with counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def accepted_range(
    df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True
) -> DataFrame:
    """Rows outside either optional bound; a bound may be a Column expression."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        lo = min_value if isinstance(min_value, Column) else F.lit(min_value)
        bad = bad | (c < lo if inclusive else c <= lo)
    if max_value is not None:
        hi = max_value if isinstance(max_value, Column) else F.lit(max_value)
        bad = bad | (c > hi if inclusive else c >= hi)
    return df.where(bad)


def not_accepted_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Values that are on a deny list, with the number of rows holding each."""
    return df.where(F.col(column).isin(list(values))).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    c = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.where(c == F.lit(""))


def expression_is_true(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where the predicate is false (NULL passes)."""
    return df.where(~_cond(predicate))


def at_least_one(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups (or the whole table, even when empty) with no non-NULL value."""
    if by:
        counts = df.groupBy(*by).agg(F.count(column).alias("filled"), F.count(F.lit(1)).alias("rows"))
    else:
        counts = df.agg(F.count(column).alias("filled"), F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("filled") == 0)


def not_constant(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups with exactly one distinct non-NULL value; all-NULL groups pass."""
    agg = [F.countDistinct(column).alias("distinct_values"), F.max(column).alias(column),
           F.count(F.lit(1)).alias("rows")]
    grouped = df.groupBy(*by).agg(*agg) if by else df.agg(*agg)
    return grouped.where(F.col("distinct_values") == 1)


def not_null_proportion(
    df: DataFrame, column: str, at_least: float, at_most: float = 1.0, by: Sequence[str] = ()
) -> DataFrame:
    """Groups whose share of non-NULL values lies outside [at_least, at_most]."""
    agg = [F.try_divide(F.count(column).cast("double"), F.count(F.lit(1)).cast("double")).alias("filled_share")]
    grouped = df.groupBy(*by).agg(*agg) if by else df.agg(*agg)
    return grouped.where((F.col("filled_share") < at_least) | (F.col("filled_share") > at_most))


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repeated key tuples; NULLs compare equal."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def recency(
    df: DataFrame, column: str, as_of: dt.datetime, interval: dt.timedelta, by: Sequence[str] = ()
) -> DataFrame:
    """Groups whose newest value is strictly older than ``as_of - interval``; an empty table passes."""
    threshold = F.lit(as_of - interval)
    if by:
        newest = df.groupBy(*by).agg(F.max(column).alias("newest"))
    else:
        newest = df.agg(F.max(column).alias("newest")).where(F.col("newest").isNotNull())
    return newest.where(F.col("newest") < threshold)


def relationships(
    child: DataFrame, column: str, parent: DataFrame, field_name: str,
    from_condition: Column | str | None = None, to_condition: Column | str | None = None,
) -> DataFrame:
    """Non-NULL child keys with no parent row, after filtering each side; duplicates kept."""
    c = child if from_condition is None else child.where(_cond(from_condition))
    p = parent if to_condition is None else parent.where(_cond(to_condition))
    keys = p.select(F.col(field_name).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return c.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def exclusive_ranges(
    df: DataFrame, lower: str, upper: str, by: Sequence[str] = (), gaps: str = "allowed",
    zero_length: bool = False, tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Rows whose range is malformed or does not meet the next range as ``gaps`` asks.

    ``gaps``: 'allowed' (upper <= next lower), 'not_allowed' (=) or 'required' (<).
    The last row per group skips the adjacency test; NULL bounds fail.
    """
    w = Window.partitionBy(*by).orderBy(F.col(lower).asc_nulls_first(), F.col(upper).asc_nulls_first(),
                                        *[F.col(c) for c in tiebreak])
    nxt = F.lead(F.col(lower)).over(w)
    is_last = F.lead(F.lit(1)).over(w).isNull()
    lower_ok = (F.col(lower) <= F.col(upper)) if zero_length else (F.col(lower) < F.col(upper))
    op = {"allowed": lambda a, b: a <= b, "not_allowed": lambda a, b: a == b, "required": lambda a, b: a < b}[gaps]
    out = df.withColumn("next_lower", nxt).withColumn("_is_last", is_last)
    out = out.withColumn("lower_ok", F.coalesce(lower_ok, F.lit(False))).withColumn(
        "adjacent_ok", F.col("_is_last") | F.coalesce(op(F.col(upper), F.col("next_lower")), F.lit(False))
    )
    return out.where(~F.col("lower_ok") | ~F.col("adjacent_ok")).drop("_is_last")


def sequential_values(
    df: DataFrame, column: str, interval: int = 1, datepart: str | None = None, by: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Rows that are not the previous value plus the step; the first row passes, repeats fail."""
    w = Window.partitionBy(*by).orderBy(F.col(column), *[F.col(c) for c in tiebreak])
    out = df.withColumn("previous_value", F.lag(F.col(column)).over(w))
    prev = F.col("previous_value")
    if datepart:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), prev)
    else:
        expected = prev + F.lit(interval)
    return out.where(prev.isNotNull() & (F.col(column) != expected))


def _counts(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    if by:
        return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count(F.lit(1)).alias(name))


def _join_counts(a: DataFrame, b: DataFrame, by: Sequence[str]) -> DataFrame:
    ca, cb = _counts(a, by, "rows_a"), _counts(b, by, "rows_b")
    if by:
        cond = [ca[k].eqNullSafe(cb[k]) for k in by]
        j = ca.join(cb, cond, "full")
        keys = [F.coalesce(ca[k], cb[k]).alias(k) for k in by]
    else:
        j = ca.crossJoin(cb)
        keys = []
    return j.select(*keys, F.coalesce("rows_a", F.lit(0)).alias("rows_a"), F.coalesce("rows_b", F.lit(0)).alias("rows_b"))


def equal_rowcount(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Groups whose row counts differ; a side missing a group counts 0 there."""
    j = _join_counts(a, b, by)
    return j.withColumn("difference", F.abs(F.col("rows_a") - F.col("rows_b"))).where(F.col("difference") != 0)


def fewer_rows_than(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``a`` must have strictly fewer rows; failures are the excess, or 1 on a tie."""
    j = _join_counts(a, b, by)
    failures = F.when(F.col("rows_a") >= F.col("rows_b"), F.col("rows_a") - F.col("rows_b") + 1).otherwise(0)
    return j.withColumn("failures", failures.cast("bigint"))


def equality(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None, tag: str = "which_diff") -> DataFrame:
    """Symmetric set difference of two tables (repeats ignored), tagged a_minus_b / b_minus_a."""
    cols = list(columns) if columns else a.columns
    sa, sb = a.select(*cols), b.select(*cols)
    left = sa.subtract(sb).select(F.lit("a_minus_b").alias(tag), *cols)
    right = sb.subtract(sa).select(F.lit("b_minus_a").alias(tag), *cols)
    return left.unionByName(right)


def cardinality_equality(
    a: DataFrame, column: str, b: DataFrame, field_name: str, tag: str = "which_diff"
) -> DataFrame:
    """Symmetric difference of the (value, count) tables of two columns."""
    ca = a.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
    cb = b.groupBy(F.col(field_name).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
    return equality(ca, cb, ["value", "occurrences"], tag)


# Suite ------------------------------------------------------------------------

@dataclass(frozen=True)
class RowCheck:
    """A check that counts rows matching ``failing`` in one table."""

    name: str
    table: str
    failing: Column
    where: Column | None = None


@dataclass(frozen=True)
class AggCheck:
    """A check whose failures are one aggregate over a table (for example a distinct
    count of unexpected values); fused with the table's row checks."""

    name: str
    table: str
    failures: Column


@dataclass(frozen=True)
class TableCheck:
    """A check whose failures come from its own violations DataFrame (uniqueness, ranges...)."""

    name: str
    table: str
    violations: Callable[[DataFrame], DataFrame]
    count: Callable[[DataFrame], Column] = field(default=lambda v: F.count(F.lit(1)))


def quality_report(
    tables: dict[str, DataFrame],
    checks: Sequence[RowCheck | AggCheck | TableCheck],
    warn_if: Callable[[Column], Column] = lambda f: f != 0,
    error_if: Callable[[Column], Column] = lambda f: f != 0,
    thresholds: dict[str, tuple[Callable[[Column], Column], Callable[[Column], Column]]] | None = None,
) -> DataFrame:
    """One row per check: ``check_name, failures, should_warn, should_error``.

    Row and aggregate checks of one table are fused into one ``agg(...)``, so
    the table is read once for all of them.  A check may carry its own
    (warn_if, error_if) pair in ``thresholds``.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[RowCheck | AggCheck]] = {}
    for chk in checks:
        if isinstance(chk, (RowCheck, AggCheck)):
            by_table.setdefault(chk.table, []).append(chk)
    for tname, row_checks in by_table.items():
        aggs = []
        for chk in row_checks:
            if isinstance(chk, AggCheck):
                aggs.append(chk.failures.cast("bigint").alias(chk.name))
                continue
            cond = chk.failing if chk.where is None else (chk.where & chk.failing)
            aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(chk.name))
        wide = tables[tname].agg(*aggs)
        stack = ", ".join(f"'{c.name}', `{c.name}`" for c in row_checks)
        parts.append(wide.selectExpr(f"stack({len(row_checks)}, {stack}) AS (check_name, failures)"))
    for chk in checks:
        if isinstance(chk, TableCheck):
            v = chk.violations(tables[chk.table])
            parts.append(v.agg(chk.count(v).alias("failures")).select(F.lit(chk.name).alias("check_name"), "failures"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report = report.withColumn("failures", F.col("failures").cast("bigint"))
    thresholds = thresholds or {}
    warn = error = None
    for name, (w_if, e_if) in thresholds.items():
        is_name = F.col("check_name") == F.lit(name)
        warn = F.when(is_name, w_if(F.col("failures"))) if warn is None else warn.when(is_name, w_if(F.col("failures")))
        error = F.when(is_name, e_if(F.col("failures"))) if error is None else error.when(is_name, e_if(F.col("failures")))
    default_warn, default_error = warn_if(F.col("failures")), error_if(F.col("failures"))
    warn = default_warn if warn is None else warn.otherwise(default_warn)
    error = default_error if error is None else error.otherwise(default_error)
    return report.select("check_name", "failures", warn.alias("should_warn"), error.alias("should_error"))


class QualityGateError(RuntimeError):
    """Raised when checks configured to block a run report errors."""


def enforce(report_rows: Sequence, blocking: Callable[[str], bool] = lambda name: True) -> None:
    """Raise after listing every erroring check that ``blocking`` selects."""
    failing = [r for r in report_rows if r["should_error"] and blocking(r["check_name"])]
    if failing:
        detail = ", ".join(f"{r['check_name']}={r['failures']}" for r in failing)
        raise QualityGateError(f"{len(failing)} blocking data checks failed: {detail}")
