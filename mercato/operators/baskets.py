"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of one order that a task pairs with the others; larger orders are dealt over several tasks.
PART_PRODUCTS = 200


def products_bought_together(items: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Each pair of products that an order contains, in how many orders, and its lift over chance.

    An order contains a product once, however many lines name it.  An order of n products has
    n * (n - 1) / 2 pairs; its products are dealt into parts, and each part meets all of them in
    a task of its own.  Pairs are counted before they are shuffled.
    """
    bought = items.select("order_id", "product_id").distinct()
    totals = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    orders = items.select("order_id").distinct().count()

    sizes = bought.groupBy("order_id").agg(F.count(F.lit(1)).alias("products")).where("products > 1").select(
        "order_id", F.ceil(F.col("products") / part_products).cast("int").alias("parts"))
    sized = bought.join(sizes, "order_id")
    one = sized.select("order_id", F.col("product_id").alias("product_a"),
                       F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int").alias("part"))
    other = sized.select("order_id", F.col("product_id").alias("product_b"),
                         F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = one.join(other, ["order_id", "part"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))

    found = (pairs.join(totals.toDF("product_a", "orders_a"), "product_a")
             .join(totals.toDF("product_b", "orders_b"), "product_b"))
    return found.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT order_id, product_id FROM market_order_items),
totals AS (SELECT product_id, count(*) AS n FROM bought GROUP BY ALL),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM bought)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN totals a ON a.product_id = product_a JOIN totals b ON b.product_id = product_b
"""
