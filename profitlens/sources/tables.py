"""Typed readers for the landed tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from profitlens.schemas import RAW_TABLES
from profitlens.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema.

    Parquet pushes filters and column pruning down to the scan, so callers may
    select only what they need.
    """
    use_utc(spark)
    schema = RAW_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its explicit types, and any column that later loads have added.

    Rows of earlier loads have NULL there.
    """
    use_utc(spark)
    known = read_table(spark, data_dir, name).schema
    landed = spark.read.option("mergeSchema", True).parquet(table_path(data_dir, name)).schema
    added = [field for field in landed.fields if field.name not in known.names]
    return spark.read.schema(StructType(known.fields + added)).parquet(table_path(data_dir, name))


class Source:
    """Lazy access to the landed tables of one folder: ``Source(spark, dir).shop_orders``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @classmethod
    def for_environment(cls, spark: SparkSession, locations: dict[str, str], env: str) -> "Source":
        """The source of one environment (for example ``dev`` or ``prod``) from a name-to-folder map."""
        if env not in locations:
            raise KeyError(f"no location configured for environment {env!r}")
        return cls(spark, locations[env])

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)
