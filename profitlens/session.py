"""Spark session settings used by the jobs.

Every job expects UTC as the session time zone, because order days, report
days and cart days are all UTC calendar dates.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "profitlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Make reporting days UTC calendar dates: every job reads through this."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _named_checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return configured or spark.sparkContext.getCheckpointDir() or None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    Where Spark runs in this process alone, a new temporary folder serves instead.
    """
    if _named_checkpoint_dir(spark) is None and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="profitlens-"))
    return _named_checkpoint_dir(spark)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when none is set."""
    existing = _named_checkpoint_dir(spark)
    if existing:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(existing)
        return existing
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def pinned(df: DataFrame, label: str = "pinned") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, but later readers get column
    pruning and filter pushdown on the written files.  Survives the loss of
    any executor, since the files live in the cluster's shared folder.
    """
    import uuid

    spark = df.sparkSession
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder to pin intermediate results")
    folder = f"{base.rstrip('/')}/profitlens-pinned/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)
