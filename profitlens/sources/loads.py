"""Loading landed records into bronze tables.

Two dispositions, as the sources need them:

* merge (shop orders, customers, products): landed versions are flattened,
  typed, stamped with lineage and upserted on the key; the newest version by
  (``updated_at``, ``loaded_at``) wins, so a stale version landing late never
  replaces a newer one and replaying a batch changes nothing.
* append (ad sets, ads and daily reports): each landed load is appended once.

A load is the set of landed rows sharing ``loaded_at``, and loads land in
``loaded_at`` order.  Each written folder is tagged with the newest load it
holds; the next run reads only later loads, with a filter pushed into the
scan.  For merges the tag sits on a ledger committed after the data, so a run
that stops half-way is simply repeated (merges are idempotent); appended
tables carry the tag on their own folders, committed with the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from profitlens.assumptions import INITIAL_CURSOR
from profitlens.operators.versions import latest
from profitlens.sources import fs
from profitlens.sources.warehouse import Warehouse

SEP = "__"


def flatten(df: DataFrame, sep: str = SEP, keep: Sequence[str] = ()) -> DataFrame:
    """Nested objects become columns named by their path joined with ``sep``, to any depth.

    Lists are left as they are (see ``child_table``); ``keep`` names structs to keep whole.
    """
    cols: list[Column] = []

    def walk(prefix: str, path: list[str], dtype: DataType):
        if isinstance(dtype, StructType) and prefix not in keep:
            for f in dtype.fields:
                walk(f"{prefix}{sep}{f.name}", path + [f.name], f.dataType)
        else:
            ref = F.col(".".join(f"`{p}`" for p in path))
            cols.append(ref.alias(prefix))

    for f in df.schema.fields:
        walk(f.name, [f.name], f.dataType)
    return df.select(*cols)


def child_table(df: DataFrame, parent_key: str, list_column: str, sep: str = SEP) -> DataFrame:
    """One row per element of ``list_column``: parent key, list index (from 0) and the element's fields."""
    exploded = df.select(
        F.col(parent_key).alias("_parent_id"),
        F.posexplode(list_column).alias("_list_idx", "_item"),
        *[c for c in ("_load_id",) if c in df.columns],
    )
    flat = flatten(exploded, sep)
    return flat.select(*[F.col(c).alias(c.replace(f"_item{sep}", "", 1)) for c in flat.columns])


def apply_hints(df: DataFrame, hints: dict[str, str]) -> DataFrame:
    """Force hinted columns to a type; a hinted column exists even when always NULL.

    A nested value hinted as text is kept as its JSON.
    """
    out = df
    for name, dtype in hints.items():
        if name in out.columns:
            current = out.schema[name].dataType
            if dtype == "string" and isinstance(current, (StructType, ArrayType)):
                out = out.withColumn(name, F.to_json(F.col(name)))
            else:
                out = out.withColumn(name, F.col(name).cast(dtype))
        else:
            out = out.withColumn(name, F.lit(None).cast(dtype))
    return out


def load_id(loaded_at: Column) -> Column:
    """Identifier of a landed load, from its landing time."""
    return F.date_format(loaded_at, "yyyyMMdd'T'HHmmss.SSSSSS")


def with_lineage(df: DataFrame, key: Sequence[str], loaded_at: str = "loaded_at") -> DataFrame:
    """Stamp each row with its load id and a deterministic row id."""
    lid = load_id(F.col(loaded_at))
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in key]
    return df.withColumn("_load_id", lid).withColumn("_row_id", F.sha2(F.concat_ws("|", *parts, lid), 256))


def numbered_repeats(stamped: DataFrame, held: DataFrame | None) -> DataFrame:
    """Give equal rows of a load different row ids.

    The first keeps its own.  The others' ids also depend on their number, and on how
    many rows of their load ``held`` has, so that repeats which land later differ too.
    """
    sizes = stamped.select("loaded_at").limit(0).withColumn("had", F.lit(0)) if held is None else load_sizes(held).withColumnRenamed("n", "had")
    repeat = F.row_number().over(Window.partitionBy("_row_id").orderBy("_row_id"))
    joined = stamped.withColumn("_repeat", repeat).join(sizes, "loaded_at", "left").withColumn("had", F.coalesce("had", F.lit(0)))
    again = F.sha2(F.concat_ws("|", "_row_id", F.col("_repeat").cast("string"), F.col("had").cast("string")), 256)
    return joined.withColumn("_row_id", F.when((F.col("_repeat") > 1) | (F.col("had") > 0), again).otherwise(F.col("_row_id"))).select(stamped.columns)


def incremental(df: DataFrame, cursor: str, last_value) -> DataFrame:
    """Rows at or after the stored cursor value (inclusive, so boundary rows are read
    again and absorbed by the merge).  A plain column filter, pushed into the scan."""
    return df.where(F.col(cursor) >= F.lit(last_value))


def key_range(key: str, width: int) -> Column:
    """Partition of a numeric key: ranges of ``width`` consecutive ids.

    Shop ids grow over time, so a day's changes touch few ranges.  Any
    deterministic function of the key keeps merges correct; this one keeps
    them small.
    """
    return F.floor(F.col(key) / F.lit(width)).cast("bigint")


def merge_partitioned(
    wh: Warehouse, table: str, updates: DataFrame, key: Sequence[str], order: Sequence[str], part: Column,
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> dict[str, str]:
    """Upsert ``updates`` into a partitioned table, rewriting only the partitions they touch.

    ``finish`` may derive columns from all merged rows of these partitions.
    Returns the new folder of each touched partition, ready for ``wh.commit(parts=...)``.
    The list of touched partitions is collected to the driver; it holds one
    small number per partition, not rows.
    """
    upd = updates.withColumn("_part", part)
    touched = sorted(r[0] for r in upd.select("_part").distinct().collect())
    current = wh.parts(table)
    old_folders = [current[str(p)] for p in touched if str(p) in current]
    rows = upd
    if old_folders:
        old = wh.spark.read.option("mergeSchema", "true").parquet(*old_folders).withColumn("_part", part)
        rows = old.unionByName(upd, allowMissingColumns=True)
    merged = finish(latest(rows, key, order))
    folder = wh.stage(merged, table, partition_by=["_part"])
    return {str(p): f"{folder}/_part={p}" for p in touched}


# Column hints of the shop resources: columns forced to a type (text, timestamp or
# bigint) whatever the landed value, and present even when always empty.
ORDER_HINTS = {
    "browser_ip": "string", "cancel_reason": "string", "cancelled_at": "timestamp", "cart_token": "string",
    "checkout_id": "string", "checkout_token": "string", "client_details": "string", "closed_at": "timestamp",
    "current_total_additional_fees_set": "string", "current_total_duties_set": "string",
    "customer_locale": "string", "device_id": "string", "fulfillment_status": "string", "landing_site": "string",
    "landing_site_ref": "string", "location_id": "bigint", "merchant_of_record_app_id": "string",
    "note": "string", "original_total_additional_fees_set": "string", "original_total_duties_set": "string",
    "phone": "string", "po_number": "string", "reference": "string", "referring_site": "string",
    "source_identifier": "string", "source_url": "string", "user_id": "bigint",
    "billing_address__address2": "string", "billing_address__company": "string", "customer__note": "string",
    "customer__multipass_identifier": "string",
    "customer__email_marketing_consent__consent_updated_at": "timestamp",
    "customer__sms_marketing_consent__consent_updated_at": "timestamp",
    "customer__default_address__company": "string", "customer__default_address__address2": "string",
    "payment_terms": "string", "shipping_address__address2": "string", "shipping_address__company": "string",
}
CUSTOMER_HINTS = {
    "multipass_identifier": "string", "email_marketing_consent__consent_updated_at": "timestamp",
    "sms_marketing_consent__consent_updated_at": "timestamp", "default_address__address2": "string",
}
PRODUCT_HINTS = {"template_suffix": "string", "image": "string"}


@dataclass(frozen=True)
class MergeResource:
    """A landed resource upserted on ``key``."""

    name: str
    hints: dict[str, str] = field(default_factory=dict)
    child_lists: tuple[str, ...] = ()
    key: str = "id"
    order: tuple[str, ...] = ("updated_at", "loaded_at")
    cursor: str = "updated_at"
    initial_cursor: dt.datetime = INITIAL_CURSOR
    part_width: int = 1 << 16


SHOP_ORDERS = MergeResource("shop_orders", ORDER_HINTS, ("line_items",))
SHOP_CUSTOMERS = MergeResource("shop_customers", CUSTOMER_HINTS)
SHOP_PRODUCTS = MergeResource("shop_products", PRODUCT_HINTS)


def load_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("loaded_at").agg(F.count("*").alias("n"))


def new_loads(landed: DataFrame, written: DataFrame | None) -> DataFrame:
    """Landed rows of the loads that are new, or have grown since they were written.

    ``written`` has ``loaded_at`` and the number of rows ``n`` of each written load.
    Loads are compared one by one, so one that lands late, or in two parts, isn't
    missed.  The oldest of them bounds the scan, which skips the row groups before it.
    """
    if written is None:
        return landed
    known = written.groupBy(F.col("loaded_at").alias("known")).agg(F.max("n").alias("had"))
    new = load_sizes(landed).join(known, F.col("loaded_at") == F.col("known"), "left").where(F.col("n") > F.coalesce("had", F.lit(0)))
    oldest = new.agg(F.min("loaded_at").alias("t"), F.unix_micros(F.min("loaded_at")).alias("micros")).first()
    if oldest.t is None:
        return landed.limit(0)
    late = landed.where(F.col("loaded_at") >= F.timestamp_micros(F.lit(oldest.micros)))
    return late.join(new.select("loaded_at"), "loaded_at", "left_semi")


def load_merge(landed: DataFrame, wh: Warehouse, res: MergeResource) -> DataFrame:
    """Upsert the loads of ``landed`` not yet written into the bronze table; return the table.

    The bronze table is partitioned by key range; a run rewrites only the
    ranges its batch touches, and child tables follow their parent's range.
    The cursor (greatest ``updated_at`` written) is stored after the data; the
    lower bound is inclusive, so rows equal to it are read again and absorbed
    by the merge.
    """
    ledger = f"_loads_{res.name}"
    state = wh.read_state(res.name)
    fresh_loads = new_loads(landed, wh.read(ledger) if wh.exists(ledger) else None)
    batch = incremental(fresh_loads, res.cursor, res.initial_cursor)
    identity = [res.key, *res.order]
    if batch.isEmpty():
        if not wh.exists(res.name):
            empty = apply_hints(flatten(landed.drop(*res.child_lists)), res.hints)
            wh.publish(with_lineage(empty, identity).limit(0), res.name)
        return wh.read(res.name).drop("_part")
    newest = latest(with_lineage(batch, identity), [res.key], list(res.order))
    flat = apply_hints(flatten(newest.drop(*res.child_lists)), res.hints)
    parts = {res.name: merge_partitioned(wh, res.name, flat, [res.key], list(res.order), key_range(res.key, res.part_width))}
    if res.child_lists:
        winners = wh.spark.read.option("mergeSchema", "true").parquet(*parts[res.name].values())
        fresh = newest.join(winners.select(res.key, "_row_id"), [res.key, "_row_id"], "left_semi")
        for list_col in res.child_lists:
            child_name = f"{res.name}{SEP}{list_col}"
            children = child_table(fresh, res.key, list_col).withColumn("_part", key_range("_parent_id", res.part_width))
            touched = [p for p in parts[res.name]]
            current = wh.parts(child_name)
            old_folders = [current[p] for p in touched if p in current]
            if old_folders:
                replaced = fresh.select(F.col(res.key).alias("_parent_id"))
                kept = (
                    wh.spark.read.parquet(*old_folders)
                    .withColumn("_part", key_range("_parent_id", res.part_width))
                    .join(replaced, "_parent_id", "left_anti")
                )
                children = kept.unionByName(children, allowMissingColumns=True)
            folder = wh.stage(children, child_name, partition_by=["_part"])
            written = {p: f"{folder}/_part={p}" for p in touched}
            parts[child_name] = {p: (f if fs.exists(wh.spark, f) else None) for p, f in written.items()}
    loads_done = wh.stage(load_sizes(fresh_loads), ledger)
    wh.commit(parts=parts)
    wh.commit(append={ledger: loads_done})
    top = batch.agg(F.date_format(F.max(res.cursor), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")).first()[0]
    previous = state.get("cursor")
    wh.write_state(res.name, {**state, "cursor": max(top, previous) if previous else top})
    return wh.read(res.name).drop("_part")


def load_append(tables: dict[str, DataFrame], wh: Warehouse) -> dict[str, DataFrame]:
    """Append each landed load of every table exactly once; return the bronze tables.

    A table's own rows say which loads it holds, so each table is committed on its
    own and a repeated run appends only what is missing.  Of a load that has grown,
    the rows that the table doesn't have yet are appended, repeats counted.
    """
    out = {}
    for name, landed in tables.items():
        bronze = f"bronze_{name}"
        held = wh.read(bronze) if wh.exists(bronze) else None
        batch = new_loads(landed, None if held is None else load_sizes(held))
        if held is not None:
            same = [F.col(c) if c in held.columns else F.lit(None).cast(landed.schema[c].dataType).alias(c) for c in landed.columns]
            batch = batch.select(landed.columns).exceptAll(
                held.join(batch.select("loaded_at").distinct(), "loaded_at", "left_semi").select(*same))
        if not batch.isEmpty():
            stamped = numbered_repeats(with_lineage(batch, [c for c in batch.columns if c != "loaded_at"]), held)
            wh.commit(append={bronze: wh.stage(stamped, bronze)})
        out[name] = wh.read(bronze) if wh.exists(bronze) else with_lineage(landed, ["loaded_at"]).limit(0)
    return out
