"""Shared pieces of the streaming jobs.

Each stream hands micro-batches to ``foreachBatch``.  A batch is applied to
warehouse tables that are replaced atomically, and the id of the last applied
batch is stored after the data.  Spark re-delivers a batch whose commit was
not recorded in the checkpoint; such a batch is either skipped (its id is
already stored) or re-applied, and every apply is idempotent, so a stop at
any point and a restart from the checkpoint give the same final tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from profitlens.sources.warehouse import Warehouse


def once_per_batch(wh: Warehouse, name: str, apply: Callable[[DataFrame, int], None]):
    """Wrap ``apply`` so a batch id already recorded for ``name`` is not applied again."""

    def run(batch: DataFrame, batch_id: int) -> None:
        state = wh.read_state(name)
        if batch_id <= state.get("last_batch", -1):
            return
        apply(batch, batch_id)
        wh.write_state(name, {**state, "last_batch": batch_id})

    return run


def run_available(stream_df: DataFrame, handler, checkpoint: str, query_name: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = (
        stream_df.writeStream.queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query_name} failed: {query.exception()}")
