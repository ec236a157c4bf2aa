"""Products that are bought together, and customers who come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import utc_date
from salescope.operators.search import line_amount_metric


def bought_together(baskets: DataFrame) -> DataFrame:
    """How many orders hold both of two products, and how far that exceeds chance.

    ``baskets`` has each ``order_id`` and ``product_id`` once, without nulls;
    it is read several times, so pass a stored table.  ``lift`` is 1 if the two
    products are bought independently of each other.  Pairs are formed within
    orders only; products that never share an order have no row.
    """
    other = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = baskets.withColumnRenamed("product_id", "product_a").join(other, "order_id").where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    held = baskets.groupBy("product_id").agg(F.count("*").cast("double").alias("held"))
    total = baskets.agg(F.count_distinct("order_id").cast("double")).scalar()
    for side in ("a", "b"):
        pairs = pairs.join(held.toDF(f"product_{side}", f"held_{side}"), f"product_{side}")
    lift = F.col("orders") * total / (F.col("held_a") * F.col("held_b"))
    return pairs.select("product_a", "product_b", "orders", lift.alias("lift"))


def retention(sales: DataFrame) -> DataFrame:
    """Customers and revenue per month, by the month of their first purchase.

    ``sales`` has ``customer_id``, ``timestamp``, ``price`` and ``quantity``.
    Rows without a customer or time don't count; those without a finite price
    and a quantity count as purchases of nothing.  Sales are added up per
    customer and month first, so that a customer is at most as many rows as
    there are months.
    """
    known = sales.where("customer_id IS NOT NULL AND timestamp IS NOT NULL")
    month = F.trunc(utc_date("timestamp"), "month").alias("month")
    monthly = known.groupBy("customer_id", month).agg(F.coalesce(F.sum(line_amount_metric()), F.lit(0)).alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    return monthly.withColumn("cohort", cohort).groupBy("cohort", "month").agg(
        F.count("*").alias("customers"), F.sum("revenue").cast("double").alias("revenue")
    )
