"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.session import pinned


def _pairs(baskets: DataFrame, chunk: int) -> DataFrame:
    """``product_a`` < ``product_b`` for all pairs within each basket, an ascending list of different products.

    The pairs of a list grow with its square.  A list longer than ``chunk`` is cut into
    chunks, and each two of its chunks travel to some task by themselves: none gets a
    whole large order, and small orders aren't moved at all.
    """
    small = baskets.where(F.size("products") <= chunk).select(F.col("products").alias("left"), F.col("products").alias("right"))
    # a fixed number: Spark would merge these partitions, which are small until their pairs are formed
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(chunk))
    part = lambda start: F.slice("products", F.col(start), chunk)
    large = (
        baskets.where(F.size("products") > chunk)
        .select("products", F.explode(starts).alias("i")).select("products", "i", F.explode(starts).alias("j")).where("i <= j")
        .select(part("i").alias("left"), part("j").alias("right")).repartition(tasks, "left", "right")
    )
    first = small.unionAll(large).select(F.explode("left").alias("product_a"), "right")
    return first.select("product_a", F.explode("right").alias("product_b")).where("product_a < product_b")


def product_pairs(orders: DataFrame, chunk: int = 100) -> DataFrame:
    """Pairs of products in one order: how many orders hold both and each, and the ``lift``.

    The lift says how much more often the two meet than if products were bought
    independently.  ``orders`` has ``line_items``; repeated items count once, items
    without a product not at all.  Pairs are counted where they arise, so what moves
    between tasks is one number for each pair and task.
    """
    ids = F.filter(F.transform("line_items", lambda item: item["product_id"]), lambda x: x.isNotNull())
    baskets = pinned(orders.select(F.array_sort(F.array_distinct(ids)).alias("products")).where(F.size("products") > 0), "baskets")
    together = _pairs(baskets, chunk).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    alone = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    count = lambda name: alone.select(F.col("product").alias(f"product_{name}"), F.col("n").alias(f"orders_{name}"))
    joined = together.join(count("a"), "product_a").join(count("b"), "product_b").withColumn("all", baskets.select(F.count("*")).scalar())
    lift = F.col("orders_together") * F.col("all").cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return joined.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
