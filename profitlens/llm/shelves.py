"""Comparing rows with the stored rows of the same place.

Index searches deal their data out by place (an inverted list, a branch of a tree).
A crowded place is split into shelves of bounded size, and whoever asks there asks at
every shelf.  A task holds one shelf at a time and lets the questions stream past it,
so memory doesn't depend on how many rows share a place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Gets the rows of a shelf and returns the function that answers a batch of questions.
Search = Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]]


def _streamed(search: Search) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, stored, ask = None, [], None
        for batch in batches:
            marks = [np.asarray(batch.column("place").dictionary_encode().indices), np.asarray(batch.column("shelf")), np.asarray(batch.column("asks"), bool)]
            edges = [0, *(np.flatnonzero(np.any([m[1:] != m[:-1] for m in marks], axis=0)) + 1), len(batch)] if len(batch) else []
            for begin, end in zip(edges, edges[1:]):
                run = batch.slice(begin, end - begin)
                spot = (run.column("place")[0].as_py(), run.column("shelf")[0].as_py())
                if spot != now:
                    now, stored, ask = spot, [], None
                if not marks[2][begin]:
                    stored.append(run)
                elif stored:
                    ask = ask or search(pa.Table.from_batches(stored))
                    yield ask(run)

    return answer


def answered(stored: DataFrame, questions: DataFrame, key: str, search: Search, schema: str, shelf_rows: int) -> DataFrame:
    """What ``search`` finds for ``questions`` among the ``stored`` rows of the same ``place`` (a string).

    ``stored`` is read twice, so it should be a written table; its ``key`` deals the rows
    of a crowded place out to shelves of about ``shelf_rows``.  Columns that only one of
    the tables has are null for the other.  Questions at empty places find nothing.
    """
    shelves = stored.groupBy("place").agg(F.ceil(F.count("*") / shelf_rows).cast("int").alias("shelves"))
    put = stored.join(shelves, "place").withColumn("shelf", F.pmod(F.xxhash64(key), "shelves").cast("int")).withColumn("asks", F.lit(False))
    asked = questions.join(shelves, "place").withColumn("shelf", F.explode(F.sequence(F.lit(0), F.col("shelves") - 1))).withColumn("asks", F.lit(True))
    together = put.unionByName(asked, allowMissingColumns=True).drop("shelves")
    return together.repartition("place", "shelf").sortWithinPartitions("place", "shelf", "asks").mapInArrow(_streamed(search), schema)
