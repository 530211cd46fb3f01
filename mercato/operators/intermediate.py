"""Intermediate models: active orders, categorized products, priced lines and joins.

All joins are single-key inner equi-joins: NULL and unmatched keys drop out and
repeated keys multiply rows, exactly as stored; nothing is deduplicated.  The
joins are left to Catalyst: sort-merge on the key for large sides, with AQE
turning a side into a broadcast only when its measured size is small and
splitting skewed partitions (a hot product or seller) into several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import days_between, is_active, local_date
from mercato.operators.staging import (
    STG_CUSTOMERS_SQL,
    STG_ORDER_ITEMS_SQL,
    STG_ORDERS_SQL,
    STG_PRODUCTS_SQL,
)


def int_orders_clean(orders: DataFrame) -> DataFrame:
    """Staged orders whose status is exactly shipped, approved or delivered."""
    return orders.where(is_active("order_status"))


def int_products_clean(products: DataFrame) -> DataFrame:
    """Staged products with a category; an empty-string category is kept."""
    return products.where(F.col("product_category_name").isNotNull())


def int_order_items_sales(items: DataFrame) -> DataFrame:
    """Priced item lines as (seller_id, order_id, price); no status filter."""
    return items.where(F.col("price").isNotNull()).select("seller_id", "order_id", "price")


def int_orders_join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Active orders with the customer's person id, city and state and the local purchase date."""
    active = int_orders_clean(orders).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp")
    people = customers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state")
    joined = active.join(people, on="customer_id", how="inner")
    return joined.select(
        "order_id",
        "customer_id",
        "order_status",
        local_date("order_purchase_timestamp").alias("order_purchase_date"),
        "customer_unique_id",
        "customer_city",
        "customer_state",
    )


def int_order_items_join_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item lines of active orders with local purchase and delivery dates and the days between.

    The line number is not carried, so identical output rows are legitimate.
    """
    lines = items.select("order_id", "product_id", "price", "freight_value")
    active = int_orders_clean(orders).select(
        "order_id",
        "order_status",
        local_date("order_purchase_timestamp").alias("order_purchase_date"),
        local_date("order_delivered_customer_date").alias("order_delivered_customer_date"),
    )
    joined = lines.join(active, on="order_id", how="inner")
    return joined.select(
        "order_id",
        "product_id",
        "price",
        "freight_value",
        "order_status",
        "order_purchase_date",
        "order_delivered_customer_date",
        days_between("order_delivered_customer_date", "order_purchase_date")
        .alias("order_delivery_days"),
    )


def items_with_products(items_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Active-order item lines joined to categorized products (category, weight, photos)."""
    categorized = int_products_clean(products).select(
        "product_id", "product_category_name", "product_weight_g", "product_photos_qty")
    joined = items_orders.join(categorized, on="product_id", how="inner")
    return joined.select(
        "order_id", "product_id", "price", "freight_value", "order_status",
        "order_purchase_date", "order_delivered_customer_date", "order_delivery_days",
        "product_category_name", "product_weight_g", "product_photos_qty",
    )


# Expected-result SQL (DuckDB) over the raw tables, used by the tests.
INT_ORDERS_CLEAN_SQL = f"""
WITH stg_orders AS ({STG_ORDERS_SQL})
SELECT * FROM stg_orders WHERE order_status IN ('shipped', 'approved', 'delivered')
"""

INT_PRODUCTS_CLEAN_SQL = f"""
WITH stg_products AS ({STG_PRODUCTS_SQL})
SELECT * FROM stg_products WHERE product_category_name IS NOT NULL
"""

INT_ORDER_ITEMS_SALES_SQL = f"""
WITH stg_order_items AS ({STG_ORDER_ITEMS_SQL})
SELECT seller_id, order_id, price FROM stg_order_items WHERE price IS NOT NULL
"""

INT_ORDERS_JOIN_CUSTOMERS_SQL = f"""
WITH stg_orders AS ({STG_ORDERS_SQL}), stg_customers AS ({STG_CUSTOMERS_SQL})
SELECT o.order_id, o.customer_id, o.order_status,
  CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_date,
  c.customer_unique_id, c.customer_city, c.customer_state
FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
WHERE o.order_status IN ('shipped', 'approved', 'delivered')
"""

INT_ORDER_ITEMS_JOIN_ORDERS_SQL = f"""
WITH stg_orders AS ({STG_ORDERS_SQL}), stg_order_items AS ({STG_ORDER_ITEMS_SQL}),
j AS (
  SELECT i.order_id, i.product_id, i.price, i.freight_value, o.order_status,
    CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_date,
    CAST(o.order_delivered_customer_date AS DATE) AS order_delivered_customer_date
  FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
  WHERE o.order_status IN ('shipped', 'approved', 'delivered'))
SELECT *, CAST(date_diff('day', order_purchase_date, order_delivered_customer_date) AS INTEGER)
  AS order_delivery_days
FROM j
"""

ITEMS_WITH_PRODUCTS_SQL = f"""
WITH ioj AS ({INT_ORDER_ITEMS_JOIN_ORDERS_SQL}), p AS ({INT_PRODUCTS_CLEAN_SQL})
SELECT ioj.order_id, ioj.product_id, ioj.price, ioj.freight_value, ioj.order_status,
  ioj.order_purchase_date, ioj.order_delivered_customer_date, ioj.order_delivery_days,
  p.product_category_name, p.product_weight_g, p.product_photos_qty
FROM ioj JOIN p ON ioj.product_id = p.product_id
"""
