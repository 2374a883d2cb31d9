"""CSV export of published marts."""

from __future__ import annotations

import time
import uuid
import warnings

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


#: Text comes back as it was: outer spaces, line breaks, quotes and backslashes stay, and
#: an empty text (written as "") differs from NULL (written as nothing).
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(spark: SparkSession, tables: dict[str, DataFrame | None], out_dir: str) -> DataFrame:
    """Write each table as CSV with a header into ``<run folder>/<table name>``.

    A missing table (``None``) is skipped with a warning; any write error
    raises.  Row counts are observed during the write itself, so each table is
    computed once.  Returns one row per exported table: ``table_name, rows``.
    """
    run_dir = f"{out_dir.rstrip('/')}/run-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    results: list[tuple[str, int]] = []
    for name, df in tables.items():
        if df is None:
            warnings.warn(f"table {name} does not exist; not exported", stacklevel=2)
            continue
        seen = Observation(f"export_{name}_{uuid.uuid4().hex[:6]}")
        counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("errorifexists").options(**CSV_OPTIONS).csv(f"{run_dir}/{name}")
        results.append((name, int(seen.get["rows"])))
    out = spark.createDataFrame(results, "table_name string, rows bigint")
    return out.withMetadata("table_name", {"export_folder": run_dir})


def read_csv_export(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read an exported table back with its schema."""
    # a null mark that no text has: the default would turn "" into NULL
    return spark.read.options(**CSV_OPTIONS, multiLine=True, nullValue="\0").schema(schema).csv(folder)
