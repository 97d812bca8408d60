"""Products bought together more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import store

PRODUCTS_IN_BLOCK = 500


def bundle_candidates(lines: DataFrame, min_orders: int = 2, block: int = PRODUCTS_IN_BLOCK) -> DataFrame:
    """One row per pair of products (product_a < product_b) that at least ``min_orders`` orders hold, with lift above 1.

    Lift is the pair's orders over those expected if the two products were bought independently.
    Units of a product in an order count once; lines without a product only count as orders.

    Products in fewer than ``min_orders`` orders cannot be in a result and are dropped before any
    pair is formed. An order of more than ``block`` products is cut into blocks, and each
    pair of its blocks is joined on its own, so a wholesale order spreads over many tasks.
    """
    orders = lines.where("order_id is not null").select("order_id", "product_id")
    total = orders.select(F.count_distinct("order_id")).scalar()
    baskets = store.stage(orders.where("product_id is not null").distinct())
    popularity = baskets.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    popular = store.stage(popularity)
    kept = baskets.join(popular.select("product_id"), "product_id", "left_semi")
    large = kept.groupBy("order_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    kept = (kept.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    left = kept.select("order_id", F.col("own").alias("i"), F.col("other").alias("j"), F.col("product_id").alias("product_a"))
    right = kept.select("order_id", F.col("other").alias("i"), F.col("own").alias("j"), F.col("product_id").alias("product_b"))
    pairs = (left.join(right, ["order_id", "i", "j"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both"))
             .where(F.col("orders_both") >= min_orders))
    for side in "ab":
        pairs = pairs.join(popular.select(F.col("product_id").alias(f"product_{side}"),
                                          F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    together = F.col("orders_both").cast("decimal(19,0)") * total
    apart = F.col("orders_a").cast("decimal(19,0)") * F.col("orders_b")
    return pairs.where(together > apart).select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b",
        (together.cast("double") / apart.cast("double")).alias("lift"))
