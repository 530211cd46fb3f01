"""Staging models: name and type the raw columns, one output row per raw row.

Staging never filters or deduplicates.  Column names are aliased to lower case
explicitly, so raw tables loaded with upper-cased names work the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import to_integer, to_local_timestamp, to_money

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

PRODUCT_MEASURES = (
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
)


def stg_orders(raw: DataFrame, source_tz: str) -> DataFrame:
    """Orders with ids and status as stored and five times on the local clock."""
    return raw.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("order_status").cast("string").alias("order_status"),
        *[to_local_timestamp(name, source_tz).alias(name) for name in ORDER_TIMESTAMPS],
    )


def stg_order_items(raw: DataFrame, source_tz: str) -> DataFrame:
    """Item lines with an integer line number, money-typed amounts and a local deadline."""
    return raw.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("product_id").cast("string").alias("product_id"),
        to_integer("order_item_id").alias("order_item_id"),
        F.col("seller_id").cast("string").alias("seller_id"),
        to_money("price").alias("price"),
        to_money("freight_value").alias("freight_value"),
        to_local_timestamp("shipping_limit_date", source_tz).alias("shipping_limit_date"),
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customers with the zip prefix as an integer (leading zeros are lost)."""
    return raw.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("customer_unique_id").cast("string").alias("customer_unique_id"),
        to_integer("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("customer_city").cast("string").alias("customer_city"),
        F.col("customer_state").cast("string").alias("customer_state"),
    )


def stg_products(raw: DataFrame) -> DataFrame:
    """Products with seven integer measures and the misspelled length columns renamed."""
    return raw.select(
        F.col("product_id").cast("string").alias("product_id"),
        F.col("product_category_name").cast("string").alias("product_category_name"),
        *[to_integer(src).alias(dst) for src, dst in PRODUCT_MEASURES],
    )


# Expected-result SQL (DuckDB) over the raw tables, used by the tests.
STG_ORDERS_SQL = """
SELECT order_id, customer_id, order_status,
  timezone('America/Sao_Paulo', timezone('UTC', strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'))) AS order_purchase_timestamp,
  timezone('America/Sao_Paulo', timezone('UTC', strptime(order_approved_at, '%Y-%m-%d %H:%M:%S'))) AS order_approved_at,
  timezone('America/Sao_Paulo', timezone('UTC', strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S'))) AS order_delivered_carrier_date,
  timezone('America/Sao_Paulo', timezone('UTC', strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S'))) AS order_delivered_customer_date,
  timezone('America/Sao_Paulo', timezone('UTC', strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S'))) AS order_estimated_delivery_date
FROM market_orders
"""

STG_ORDER_ITEMS_SQL = """
SELECT order_id, product_id,
  CAST(round(order_item_id) AS BIGINT) AS order_item_id,
  seller_id,
  CAST(price AS DECIMAL(10,2)) AS price,
  CAST(freight_value AS DECIMAL(10,2)) AS freight_value,
  timezone('America/Sao_Paulo', timezone('UTC', strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S'))) AS shipping_limit_date
FROM market_order_items
"""

STG_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id,
  CAST(customer_zip_code_prefix AS BIGINT) AS customer_zip_code_prefix,
  customer_city, customer_state
FROM market_customers
"""

STG_PRODUCTS_SQL = """
SELECT product_id, product_category_name,
  CAST(round(product_name_lenght) AS BIGINT) AS product_name_length,
  CAST(round(product_description_lenght) AS BIGINT) AS product_description_length,
  CAST(round(product_photos_qty) AS BIGINT) AS product_photos_qty,
  CAST(round(product_weight_g) AS BIGINT) AS product_weight_g,
  CAST(round(product_length_cm) AS BIGINT) AS product_length_cm,
  CAST(round(product_height_cm) AS BIGINT) AS product_height_cm,
  CAST(round(product_width_cm) AS BIGINT) AS product_width_cm
FROM market_products
"""
