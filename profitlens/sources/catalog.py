"""Find tables by name pattern and read them as one table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from profitlens.operators.tables import union_tables
from profitlens.sources import fs
from profitlens.sources.tables import read_table


def like_to_regex(pattern: str) -> re.Pattern:
    """SQL ``LIKE`` pattern (``%`` any run, ``_`` one character) as a case-insensitive regex."""
    parts = []
    for ch in pattern:
        parts.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return re.compile("^" + "".join(parts) + "$", re.IGNORECASE)


def tables_matching(spark: SparkSession, data_dir: str, pattern: str, exclude: str | None = None) -> list[str]:
    """Names of the tables in ``data_dir`` matching ``pattern`` (and not ``exclude``), in name order."""
    rx = like_to_regex(pattern)
    skip = like_to_regex(exclude) if exclude else None
    names = [n[: -len(".parquet")] for n in fs.list_names(spark, data_dir) if n.endswith(".parquet")]
    return sorted(n for n in names if rx.match(n) and not (skip and skip.match(n)))


def union_matching(spark: SparkSession, data_dir: str, pattern: str, exclude: str | None = None) -> DataFrame:
    """All rows of the matching tables, unioned by column name, tagged with ``source_table``."""
    names = tables_matching(spark, data_dir, pattern, exclude)
    if not names:
        raise ValueError(f"no table in {data_dir} matches {pattern!r}")
    return union_tables([(n, read_table(spark, data_dir, n)) for n in names], source_column="source_table")
