"""Landed API pages, seed files and model materialization.

Shop API responses land as JSON documents ``{"<resource>": [record, ...]}``,
one document per page.  ``read_pages`` turns a folder of pages into one row
per record; a page without the resource key contributes no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from profitlens.sources.warehouse import Warehouse


def read_pages(spark: SparkSession, path: str, resource: str, schema: StructType) -> DataFrame:
    """One row per record of ``resource`` over every landed page under ``path``.

    The page is read with an explicit schema (``{resource: array<schema>}``),
    multi-line JSON allowed; the records are expanded with ``inline``, so the
    work is spread over as many tasks as there are page files.
    """
    page_schema = StructType([StructField(resource, ArrayType(schema, True), True)])
    pages = spark.read.schema(page_schema).option("multiLine", True).json(path)
    return pages.select(F.inline(F.col(resource)))


def read_seed(spark: SparkSession, path: str, column_types: dict[str, str] | None = None) -> DataFrame:
    """A CSV seed with a header: listed columns are read as their given types (so ``007``
    stays text when asked), the others with inferred types."""
    overrides = column_types or {}
    inferred = spark.read.option("header", True).option("inferSchema", True).csv(path).schema
    fields = [
        StructField(f.name, DataType.fromDDL(overrides[f.name]) if f.name in overrides else f.dataType, True)
        for f in inferred.fields
    ]
    return spark.read.option("header", True).schema(StructType(fields)).csv(path)


def materialize(df: DataFrame, name: str, kind: str = "view", warehouse: Warehouse | None = None) -> DataFrame:
    """Publish a model as a session view (lazy) or as a table replaced in full."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        if warehouse is None:
            raise ValueError("a table needs a warehouse")
        return warehouse.publish(df, name)
    raise ValueError(f"kind must be 'view' or 'table', got {kind!r}")
