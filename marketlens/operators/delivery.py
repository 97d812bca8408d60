"""Delivery performance: how often, and by how much, orders arrive after their estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (customer state, purchase month): delivered orders, late ones, late share, mean days late.

    An order counts when it has a delivery date and an estimate and its customer is known.
    Late means delivered on a later calendar day than estimated.
    """
    o = (orders.where(F.col("order_delivered_customer_date").isNotNull()
                      & F.col("order_estimated_delivery_date").isNotNull())
         .select("order_id", "customer_id",
                 F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month"),
                 F.datediff(F.to_date("order_delivered_customer_date"),
                            F.to_date("order_estimated_delivery_date")).alias("days_late"))
         .join(customers.select("customer_id", "customer_state"), "customer_id"))
    late = F.col("days_late") > 0
    per = o.groupBy("customer_state", "month").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.sum(late.cast("long")).alias("late"),
        F.avg(F.when(late, F.col("days_late"))).alias("avg_days_late"))
    return per.select("customer_state", "month", F.col("delivered").cast("long"), F.col("late").cast("long"),
                      (F.col("late") / F.col("delivered")).cast("double").alias("late_share"), "avg_days_late")
