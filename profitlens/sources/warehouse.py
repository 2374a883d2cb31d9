"""A folder of published tables with atomic replacement and no in-place changes.

Every write goes to a new version folder.  A table's current content is named
by its newest pointer file (``_pointers/p-<sequence>``), written under a
temporary name and renamed into place only after the data is complete, so
readers always see a whole table and a failed run leaves the previous version
readable and unchanged.  Nothing is overwritten or deleted: a replaced table
gets a new folder and a new pointer; an appended table's pointer lists all of
its folders; a partitioned table's pointer maps each partition key to the
folder holding its current rows, so an update rewrites only the partitions it
touches.  Run state (cursors, last stream batch) is versioned the same way.

The root folder is taken from the session's ``spark.checkpoint.dir`` (the
cluster's shared folder) unless one is given.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from profitlens import __version__
from profitlens.session import checkpoint_dir
from profitlens.sources import fs


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, data_dir: str, root: str | None = None) -> "Warehouse":
        """The warehouse holding tables built from ``data_dir``; one per source folder."""
        base = root or checkpoint_dir(spark)
        if not base:
            raise RuntimeError("no warehouse root: pass one or set spark.checkpoint.dir to a shared folder")
        tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
        return cls(spark, f"{base.rstrip('/')}/profitlens-warehouse/v{__version__}/{tag}")

    # Pointers -------------------------------------------------------------------
    def _latest(self, folder: str, prefix: str) -> tuple[int, str | None]:
        names = [n for n in fs.list_names(self.spark, folder) if n.startswith(prefix)]
        if not names:
            return 0, None
        newest = max(names)
        return int(newest[len(prefix):].split(".")[0]), fs.read_text(self.spark, f"{folder}/{newest}")

    def _advance(self, folder: str, prefix: str, text: str, suffix: str = "") -> None:
        seq, _ = self._latest(folder, prefix)
        fs.write_text_new(self.spark, f"{folder}/{prefix}{seq + 1:012d}{suffix}", text)

    def _pointers(self, table: str) -> str:
        return f"{self.root}/{table}/_pointers"

    def _lines(self, table: str) -> list[str]:
        _, text = self._latest(self._pointers(table), "p-")
        return [line for line in (text or "").splitlines() if line.strip()]

    def folders(self, table: str) -> list[str]:
        return [line.split("\t")[-1] for line in self._lines(table)]

    def parts(self, table: str) -> dict[str, str]:
        """Partition key to folder, for a partitioned table."""
        return dict(line.split("\t", 1) for line in self._lines(table) if "\t" in line)

    def exists(self, table: str) -> bool:
        return bool(self._lines(table))

    def tags(self, table: str) -> list[str]:
        """Tags of all folders of a table (see ``stage``)."""
        names = [f.rsplit("/", 1)[-1] for f in self.folders(table)]
        return [n.rsplit("-t", 1)[-1] for n in names if "-t" in n]

    def tag_of(self, table: str) -> str | None:
        """The tag of the published version of a replaced table, if it has one."""
        folders = self.folders(table)
        if len(folders) != 1 or "-t" not in folders[0].rsplit("/", 1)[-1]:
            return None
        return folders[0].rsplit("-t", 1)[-1]

    def read(self, table: str) -> DataFrame:
        lines = self._lines(table)
        if not lines:
            raise FileNotFoundError(f"table {table} has not been published in {self.root}")
        folders = [line.split("\t")[-1] for line in lines]
        reader = self.spark.read
        if any("\t" in line for line in lines):
            reader = reader.option("mergeSchema", "true")
        return reader.parquet(*folders)

    # Writes ---------------------------------------------------------------------
    def stage(self, df: DataFrame, table: str, partition_by: list[str] | None = None, tag: str | None = None) -> str:
        """Write a new folder for ``table`` without publishing it; returns the folder.

        ``tag`` is kept in the folder name (for example the stream batch the
        version includes) and read back with ``tag_of``.
        """
        suffix = f"-t{tag}" if tag is not None else ""
        folder = f"{self.root}/{table}/v-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}{suffix}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return folder

    def commit(
        self,
        replace: dict[str, str] | None = None,
        append: dict[str, str] | None = None,
        parts: dict[str, dict[str, str]] | None = None,
    ) -> None:
        """Publish staged folders: ``replace`` makes a folder the whole table, ``append``
        adds it, ``parts`` points the given partitions of a partitioned table at new folders
        (``None`` removes a partition that no longer has rows).

        Call only after every staged write of the run succeeded.
        """
        for table, folder in (replace or {}).items():
            self._advance(self._pointers(table), "p-", folder)
        for table, folder in (append or {}).items():
            self._advance(self._pointers(table), "p-", "\n".join([*self.folders(table), folder]))
        for table, changed in (parts or {}).items():
            current = {k: v for k, v in {**self.parts(table), **changed}.items() if v is not None}
            body = "\n".join(f"{key}\t{current[key]}" for key in sorted(current, key=_part_order))
            self._advance(self._pointers(table), "p-", body)

    def publish(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace ``table`` in full with ``df`` and return the published table."""
        folder = self.stage(df, table, partition_by)
        self.commit(replace={table: folder})
        return self.spark.read.parquet(folder)

    # State -------------------------------------------------------------------------
    def read_state(self, name: str) -> dict:
        _, text = self._latest(f"{self.root}/_state/{name}", "s-")
        return json.loads(text) if text else {}

    def write_state(self, name: str, state: dict) -> None:
        self._advance(f"{self.root}/_state/{name}", "s-", json.dumps(state, sort_keys=True, default=str), ".json")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


def _part_order(key: str):
    try:
        return (0, int(key), key)
    except ValueError:
        return (1, 0, key)
