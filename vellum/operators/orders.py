"""Revenue from nested order documents, computed in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# Prices carry at most two decimals; sums stay exact in this decimal type.
MONEY = "decimal(38,2)"


def order_lines(orders: DataFrame) -> DataFrame:
    """``(cust_id, month, amount)`` per contributing item of each distinct order.

    Items are exploded with their positions before copies of an order are
    dropped on (order, position), so the shuffle carries narrow rows.
    """
    rows = (orders.where(F.col("customer.id").isNotNull() & F.col("order_date").isNotNull())
            .select("order_id", F.col("customer.id").alias("cust_id"),
                    F.date_trunc("month", F.col("order_date")).cast("timestamp_ntz").alias("month"),
                    F.posexplode("items").alias("pos", "item"))
            .where(F.col("item.price").isNotNull() & F.col("item.quantity").isNotNull()))
    lines = rows.select("order_id", "pos", "cust_id", "month",
                        (F.col("item.price").cast(MONEY) * F.col("item.quantity")).alias("amount"))
    return lines.dropDuplicates(["order_id", "pos"])


def monthly_revenue_exact(orders: DataFrame) -> DataFrame:
    """``(cust_id, month, total)`` with ``total`` as an exact decimal.

    Partial sums per task mean a customer holding a large share of orders
    sends one row per month per task through the shuffle.
    """
    return order_lines(orders).groupBy("cust_id", "month").agg(F.sum("amount").alias("total"))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    return monthly_revenue_exact(orders).select("cust_id", "month", F.col("total").cast("double").alias("total_rev"))


def above_average_months(orders: DataFrame) -> DataFrame:
    """Months whose revenue is strictly above the customer's mean month, compared exactly.

    ``total > sum / n`` is tested as ``total · n > sum`` on decimals, so no
    rounded mean decides a tie.  The window holds one row per customer month.
    """
    monthly = monthly_revenue_exact(orders)
    w = Window.partitionBy("cust_id")
    scored = monthly.withColumn("s", F.sum("total").over(w)).withColumn("n", F.count(F.lit(1)).over(w))
    return (scored.where(F.col("total") * F.col("n") > F.col("s"))
            .select("cust_id", "month", F.col("total").cast("double").alias("total_rev")))
