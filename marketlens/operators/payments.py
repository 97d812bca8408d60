"""Payment mix: how orders are paid, per purchase month and payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (purchase month, payment type): orders, payments, value, mean instalments, value share.

    Payments of orders without a known purchase time fall in a NULL month.
    """
    months = orders.select("order_id", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month"))
    p = payments.join(months, "order_id", "left")
    per = p.groupBy("month", "payment_type").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast("decimal(26,2)").alias("value"),
        F.avg("payment_installments").alias("avg_installments"))
    month_total = F.sum("value").over(Window.partitionBy("month"))
    return per.withColumn("value_share", F.try_divide(F.col("value").cast("double"), month_total.cast("double")))
