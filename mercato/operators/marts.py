"""The four reporting marts and their variants.

Every mart is one ``groupBy().agg()``.  Distinct counts are exact
(``count(DISTINCT ...)``); Spark plans them as a partial aggregate keyed by
(group keys, distinct value), a shuffle on that pair and a final aggregate, so a
hot group (one seller with a third of all lines) is spread over many tasks by its
distinct values instead of landing in one task.  Sums and averages stay decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import exact_avg, is_active
from mercato.operators.intermediate import (
    INT_ORDERS_JOIN_CUSTOMERS_SQL,
    ITEMS_WITH_PRODUCTS_SQL,
)
from mercato.operators.staging import STG_ORDER_ITEMS_SQL, STG_ORDERS_SQL

# Relative standard deviation of the approximate distinct counts: small enough
# that almost every estimate lands within a few percent of the exact count.
APPROX_RSD = 0.02


def fact_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders and customer accounts per local purchase year and status (active orders)."""
    active = orders.where(is_active("order_status"))
    return (
        active.groupBy(
            F.year("order_purchase_timestamp").alias("order_purchase_year"),
            F.col("order_status"))
        .agg(
            F.countDistinct("order_id").alias("cnt_distinct_order"),
            F.countDistinct("customer_id").alias("cnt_distinct_customer"))
    )


def fact_orders_geography(orders_customers: DataFrame) -> DataFrame:
    """Distinct orders and persons per year, status, customer state and city."""
    return (
        orders_customers.groupBy(
            F.year("order_purchase_date").alias("order_purchase_year"),
            "order_status", "customer_state", "customer_city")
        .agg(
            F.countDistinct("order_id").alias("cnt_distinct_order"),
            F.countDistinct("customer_unique_id").alias("cnt_distinct_customer"))
    )


def fact_seller_performance(sales: DataFrame) -> DataFrame:
    """Exact sales value (no freight) and distinct orders per seller over priced lines."""
    return sales.groupBy("seller_id").agg(
        F.sum("price").alias("total_sales_value"),
        F.countDistinct("order_id").alias("order_count"))


def fact_product_performance(items_products: DataFrame) -> DataFrame:
    """Revenue, distinct products and orders, and item-weighted averages per category.

    A line with a NULL price adds no revenue (not even its freight) but still
    counts in the other measures.
    """
    revenue = F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0))
    return (
        items_products.groupBy(F.col("product_category_name").alias("category"))
        .agg(
            F.sum(revenue).alias("total_revenue"),
            F.countDistinct("product_id").alias("cnt_distinct_products_sold"),
            F.countDistinct("order_id").alias("cnt_distinct_order"),
            exact_avg("order_delivery_days").alias("avg_delivery_days"),
            exact_avg("product_weight_g").alias("avg_product_weight_g"),
            exact_avg("product_photos_qty").alias("avg_product_photos_qty"))
    )


def approx_fact_orders(orders: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """fact_orders with HyperLogLog++ distinct counts: one fixed-size sketch per group."""
    active = orders.where(is_active("order_status"))
    return (
        active.groupBy(
            F.year("order_purchase_timestamp").alias("order_purchase_year"),
            F.col("order_status"))
        .agg(
            F.approx_count_distinct("order_id", rsd).alias("approx_distinct_order"),
            F.approx_count_distinct("customer_id", rsd).alias("approx_distinct_customer"))
    )


def approx_fact_orders_geography(orders_customers: DataFrame,
                                 rsd: float = APPROX_RSD) -> DataFrame:
    """fact_orders_geography with HyperLogLog++ distinct counts."""
    return (
        orders_customers.groupBy(
            F.year("order_purchase_date").alias("order_purchase_year"),
            "order_status", "customer_state", "customer_city")
        .agg(
            F.approx_count_distinct("order_id", rsd).alias("approx_distinct_order"),
            F.approx_count_distinct("customer_unique_id", rsd).alias("approx_distinct_customer"))
    )


def with_english_category(performance: DataFrame, translation: DataFrame) -> DataFrame:
    """Add the English category name; categories without a translation get NULL.

    Both sides hold one row per category, so the left join neither adds nor
    loses rows as long as the translation list has no repeated name; repeats are
    collapsed first to keep that guarantee on dirty lists.
    """
    names = (translation
             .select(F.col("product_category_name").alias("category"),
                     F.col("product_category_name_english").alias("category_english"))
             .where(F.col("category").isNotNull())
             .groupBy("category").agg(F.min("category_english").alias("category_english")))
    joined = performance.join(names, on="category", how="left")
    return joined.select(
        "category", "category_english", "total_revenue", "cnt_distinct_products_sold",
        "cnt_distinct_order", "avg_delivery_days", "avg_product_weight_g",
        "avg_product_photos_qty")


# Expected-result SQL (DuckDB) over the raw tables, used by the tests.
FACT_ORDERS_SQL = f"""
WITH o AS ({STG_ORDERS_SQL})
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS order_purchase_year, order_status,
  count(DISTINCT order_id) AS cnt_distinct_order,
  count(DISTINCT customer_id) AS cnt_distinct_customer
FROM o WHERE order_status IN ('shipped', 'approved', 'delivered')
GROUP BY 1, 2
"""

FACT_ORDERS_GEOGRAPHY_SQL = f"""
WITH oc AS ({INT_ORDERS_JOIN_CUSTOMERS_SQL})
SELECT CAST(year(order_purchase_date) AS INTEGER) AS order_purchase_year, order_status,
  customer_state, customer_city,
  count(DISTINCT order_id) AS cnt_distinct_order,
  count(DISTINCT customer_unique_id) AS cnt_distinct_customer
FROM oc GROUP BY 1, 2, 3, 4
"""

FACT_SELLER_PERFORMANCE_SQL = f"""
WITH i AS ({STG_ORDER_ITEMS_SQL})
SELECT seller_id, CAST(sum(price) AS DECIMAL(20,2)) AS total_sales_value,
  count(DISTINCT order_id) AS order_count
FROM i WHERE price IS NOT NULL GROUP BY seller_id
"""

FACT_PRODUCT_PERFORMANCE_SQL = f"""
WITH ip AS ({ITEMS_WITH_PRODUCTS_SQL}),
g AS (
  SELECT product_category_name AS category,
    CAST(sum(price + coalesce(freight_value, 0)) AS DECIMAL(23,2)) AS total_revenue,
    count(DISTINCT product_id) AS cnt_distinct_products_sold,
    count(DISTINCT order_id) AS cnt_distinct_order,
    sum(order_delivery_days) AS s_days, count(order_delivery_days) AS n_days,
    sum(product_weight_g) AS s_weight, count(product_weight_g) AS n_weight,
    sum(product_photos_qty) AS s_photos, count(product_photos_qty) AS n_photos
  FROM ip GROUP BY 1)
SELECT category, total_revenue, cnt_distinct_products_sold, cnt_distinct_order,
  CAST(CAST(sign(s_days) * ((2 * abs(s_days) * 1000000 + n_days) // (2 * n_days)) AS DECIMAL(38,0))
       * 0.000001 AS DECIMAL(25,6)) AS avg_delivery_days,
  CAST(CAST(sign(s_weight) * ((2 * abs(s_weight) * 1000000 + n_weight) // (2 * n_weight)) AS DECIMAL(38,0))
       * 0.000001 AS DECIMAL(25,6)) AS avg_product_weight_g,
  CAST(CAST(sign(s_photos) * ((2 * abs(s_photos) * 1000000 + n_photos) // (2 * n_photos)) AS DECIMAL(38,0))
       * 0.000001 AS DECIMAL(25,6)) AS avg_product_photos_qty
FROM g
"""

FACT_PRODUCT_PERFORMANCE_ENGLISH_SQL = f"""
WITH f AS ({FACT_PRODUCT_PERFORMANCE_SQL})
SELECT f.category, t.product_category_name_english AS category_english, f.total_revenue,
  f.cnt_distinct_products_sold, f.cnt_distinct_order, f.avg_delivery_days,
  f.avg_product_weight_g, f.avg_product_photos_qty
FROM f LEFT JOIN category_translation t ON f.category = t.product_category_name
"""
