"""Stock cover and velocity alerts from the stock history and current orders.

A stock row holds from ``valid_from`` up to ``valid_to`` (open when NULL) and counts for
the days at whose end it holds.  Stock and the units sold over a trailing window both
change on few days only, so they are kept as changes and added up along each product:
the work follows the changes, not the days that they last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions.columns import money
from profitlens.operators.periods import disjoint, running_totals
from profitlens.operators.tables import scalars
from profitlens.operators.versions import latest


def stock_changes(inventory: DataFrame) -> DataFrame:
    """``product_id``, ``date_day`` and the ``change`` of its stock at the end of that day, over all locations.

    ``places`` is the change in the number of locations whose stock is known.  Where rows of one location overlap, the later ``valid_from``, then ``level_id``, holds.
    """
    days = inventory.select(
        "product_id", "location_id", "level_id", "valid_from", "available",
        F.to_date("valid_from").alias("first"), F.to_date("valid_to").alias("after"))
    held = disjoint(days, ["product_id", "location_id"], "first", "after", "available", ["valid_from", "level_id"])
    change = lambda day, sign: F.struct(F.col(day).alias("date_day"), (sign * F.col("available")).alias("change"), F.lit(sign).cast("bigint").alias("places"))
    both = F.explode(F.array(change("first", 1), change("after", -1))).alias("c")
    return held.select("product_id", both).select("product_id", "c.*").where("date_day is not null")


def velocity_alerts(product_orders: DataFrame, inventory: DataFrame, lookback_days: int = 30, horizon_days: float = 7.0) -> DataFrame:
    """Per calendar day (first to last order day): products running out within
    ``horizon_days`` and stocked products with no sales in the lookback window.

    ``product_orders`` are the daily product sales.  An alert begins and ends with a
    change of its product's stock or sales; the days add these up.
    """
    none = F.lit(0).cast("bigint")
    sale = lambda day, amount: F.struct(day.alias("date_day"), none.alias("stock"), amount.alias("units"))
    sold = product_orders.where("product_id is not null and units_sold is not null").select("product_id", F.explode(F.array(
        sale(F.col("date_day"), F.col("units_sold")), sale(F.date_add("date_day", lookback_days), -F.col("units_sold")))).alias("c"))
    stocked = stock_changes(inventory).select("product_id", "date_day", F.col("change").alias("stock"), none.alias("units"))
    steps = running_totals(stocked.unionAll(sold.select("product_id", "c.*")), ["product_id"], "date_day", ["stock", "units"])

    rate = F.col("units") / F.lit(float(lookback_days))
    high = (F.col("stock") > 0) & (F.col("units") > 0) & (F.try_divide(F.col("stock").cast("double"), rate) <= F.lit(horizon_days))
    low = (F.col("stock") > 0) & (F.col("units") == 0)
    count = lambda flag: F.coalesce(flag, F.lit(False)).cast("bigint")
    flagged = steps.select("date_day", "until", count(high).alias("high"), count(low).alias("low")).where("high + low > 0")
    alert = lambda day, sign: F.struct(F.col(day).alias("date_day"), (sign * F.col("high")).alias("high"), (sign * F.col("low")).alias("low"), F.lit(False).alias("asked"))
    changes = flagged.select(F.explode(F.array(alert("date_day", 1), alert("until", -1))).alias("c")).select("c.*").where("date_day is not null")
    calendar = product_orders.agg(F.min("date_day").alias("lo"), F.max("date_day").alias("hi")).select(F.explode(F.sequence("lo", "hi")), none, none, F.lit(True))
    # from here on there is a row for each day
    days = changes.unionAll(calendar).groupBy("date_day").agg(F.sum("high").alias("high"), F.sum("low").alias("low"), F.bool_or("asked").alias("asked"))
    so_far = Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "date_day", F.sum("high").over(so_far).alias("high_velocity_alerts"), F.sum("low").over(so_far).alias("low_velocity_alerts"), "asked"
    ).where("asked").drop("asked")


def stock_cover(
    current_orders: DataFrame, inventory: DataFrame, as_of: dt.date, lookback_days: int = 30,
    low_days: float = 5.0,
) -> DataFrame:
    """Days of stock cover per stocked product as of a day; low-stock flag at ``low_days`` or fewer."""
    none = F.lit(0).cast("bigint")
    held = inventory.where((F.to_date("valid_from") <= F.lit(as_of)) & (F.col("valid_to").isNull() | (F.to_date("valid_to") > F.lit(as_of))))
    stock = latest(held, ["product_id", "location_id"], ["valid_from", "level_id"]).groupBy("product_id").agg(F.sum("available").alias("stock"))
    day, start = F.to_date("created_at"), as_of - dt.timedelta(days=lookback_days - 1)
    units = current_orders.where(day.between(F.lit(start), F.lit(as_of)) & (F.col("financial_status") != "voided")).groupBy("product_id").agg(
        F.sum("product_quantity").alias("units_sold"))
    products = inventory.select("product_id").distinct()
    j = products.join(stock, "product_id", "left").join(units, "product_id", "left")
    units_sold = F.coalesce("units_sold", none).cast("bigint")
    stock_col = F.coalesce("stock", none).cast("bigint")
    days_left = F.when(units_sold == 0, F.lit(None).cast("double")).otherwise(
        stock_col / (units_sold / F.lit(float(lookback_days)))
    )
    return j.select(
        "product_id", stock_col.alias("stock"), units_sold.alias("units_sold"), days_left.alias("days_left"),
    ).withColumn("low_stock", F.coalesce(F.col("days_left") <= F.lit(low_days), F.lit(False)))


def stockout_losses(product_orders: DataFrame, inventory: DataFrame, products: DataFrame, lookback_days: int = 30) -> DataFrame:
    """One row per stock-out: the days it lasted, the units sold meanwhile, and the units and sales it probably cost.

    A stock-out is a longest run of days (within the first to last order day) at whose end a
    product has a known stock of 0 or less; a day of unknown stock ends it.  The loss
    is what would have sold at the mean of the ``lookback_days`` days before, less what did.
    ``product_orders`` are the daily product sales, ``products`` the current products.

    Sales within a stock-out and before it are differences of the product's running
    total at three days, so stock-outs aren't joined to the days that they cover.
    """
    steps = running_totals(stock_changes(inventory), ["product_id"], "date_day", ["change", "places"])
    calendar = scalars(product_orders, first=F.min("date_day"), after=F.date_add(F.max("date_day"), 1))
    out = steps.where("places > 0 and change <= 0").withColumn("calendar", calendar).select(
        "product_id", F.greatest("date_day", "calendar.first").alias("first_day"),
        F.least(F.coalesce("until", "calendar.after"), "calendar.after").alias("after")).where("first_day < after")
    # stock can change during a stock-out: steps that touch are one
    by_day = Window.partitionBy("product_id").orderBy("first_day")
    begins = F.coalesce(F.lag("after").over(by_day) < F.col("first_day"), F.lit(True))
    runs = out.withColumn("begins", begins).withColumn("run", F.count_if("begins").over(by_day)).groupBy("product_id", "run").agg(
        F.min("first_day").alias("first_day"), F.date_sub(F.max("after"), 1).alias("last_day"))

    # the units sold up to three days of each stock-out, and how they count
    point = lambda day, before, during: F.struct(day.alias("day"), F.lit(before).alias("before"), F.lit(during).alias("during"))
    points = runs.select("product_id", "first_day", "last_day", F.explode(F.array(
        point(F.date_sub("first_day", lookback_days + 1), -1, 0), point(F.date_sub("first_day", 1), 1, -1), point(F.col("last_day"), 0, 1))).alias("p"))
    sold = product_orders.where("product_id is not null").groupBy("product_id", F.col("date_day").alias("day")).agg(F.sum("units_sold").alias("units"))
    both = points.select("product_id", "first_day", "last_day", "p.*").unionByName(sold, allowMissingColumns=True)
    so_far = F.coalesce(F.sum("units").over(Window.partitionBy("product_id").orderBy("day")), F.lit(0))
    sums = both.withColumn("so_far", so_far).where("first_day is not null").groupBy("product_id", "first_day", "last_day").agg(
        F.sum(F.col("so_far") * F.col("before")).alias("before"), F.sum(F.col("so_far") * F.col("during")).cast("bigint").alias("units_sold"))

    days = (F.date_diff("last_day", "first_day") + 1).cast("bigint")
    lost = F.greatest(F.col("days") * F.col("before") / F.lit(float(lookback_days)) - F.col("units_sold"), F.lit(0.0))
    prices = products.select(F.col("id").alias("product_id"), money("price").cast("double").alias("price"))
    return sums.withColumn("days", days).withColumn("lost_units", lost).join(prices, "product_id", "left").select(
        "product_id", "first_day", "last_day", "days", "units_sold", "lost_units", (F.col("lost_units") * F.col("price")).alias("lost_sales"))
