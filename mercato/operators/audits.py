"""Data audits over the raw and staged tables.

These find what the marts' inner joins and casts silently hide: repeated keys,
child rows without a parent, NULLs, negative amounts and text that a US-ASCII
decode would reject.  Each audit is a handful of aggregations; repeated keys
and hot values are collapsed by partial (map-side) aggregation before any
shuffle, so a key holding a third of the rows costs one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.staging import STG_ORDER_ITEMS_SQL
from mercato.sources.raw import RAW_SCHEMAS


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def repeated_keys(df: DataFrame, model: str, key_column: str, value: Column) -> DataFrame:
    """Each non-NULL key value held by more than one row, with its row count."""
    return (df.select(value.alias("value"))
            .where(F.col("value").isNotNull())
            .groupBy("value").agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1)
            .select(F.lit(model).alias("model"), F.lit(key_column).alias("key_column"),
                    "value", "n_records"))


def staging_unique_checks(stg_orders: DataFrame, stg_customers: DataFrame,
                          stg_products: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Repeated values of the implied grain of each staged table."""
    item_key = F.concat(F.col("order_id"), F.lit("#"), F.col("order_item_id").cast("string"))
    return _union([
        repeated_keys(stg_orders, "stg_orders", "order_id", F.col("order_id")),
        repeated_keys(stg_customers, "stg_customers", "customer_id", F.col("customer_id")),
        repeated_keys(stg_products, "stg_products", "product_id", F.col("product_id")),
        repeated_keys(stg_order_items, "stg_order_items", "order_id#order_item_id", item_key),
    ])


# The links between the raw tables: (relation, child table, child key, parent table, parent key).
REFERENCES = (
    ("order_items.order_id->orders", "market_order_items", "order_id", "market_orders", "order_id"),
    ("orders.customer_id->customers", "market_orders", "customer_id", "market_customers",
     "customer_id"),
    ("order_items.product_id->products", "market_order_items", "product_id", "market_products",
     "product_id"),
    ("order_items.seller_id->sellers", "market_order_items", "seller_id", "market_sellers",
     "seller_id"),
    ("reviews.order_id->orders", "market_reviews", "order_id", "market_orders", "order_id"),
    ("payments.order_id->orders", "market_payments", "order_id", "market_orders", "order_id"),
)


def orphan_counts(relation: str, child: DataFrame, child_key: str,
                  parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows with a non-NULL key, those whose key has no parent, and their distinct keys.

    Child rows are counted per key and parents reduced to their distinct keys first, so the
    join moves one row for each key and no key is hot.
    """
    keys = child.select(F.col(child_key).alias("k")).where(F.col("k").isNotNull()).groupBy("k").agg(
        F.count(F.lit(1)).alias("n"))
    parents = (parent.select(F.col(parent_key).alias("k")).where(F.col("k").isNotNull())
               .distinct().withColumn("found", F.lit(True)))
    joined = keys.join(parents, on="k", how="left")
    missing = F.col("found").isNull()
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("unmatched_rows"),
        F.count_if(missing).alias("unmatched_keys"),
    ).select(F.lit(relation).alias("relation"), "child_rows", "unmatched_rows", "unmatched_keys")


def referential_checks(raw: dict[str, DataFrame]) -> DataFrame:
    """Orphan counts for the six links between the raw tables."""
    return _union([orphan_counts(rel, raw[child], ck, raw[parent], pk)
                   for rel, child, ck, parent, pk in REFERENCES])


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Row, NULL and exact distinct counts for every column, in one aggregation."""
    columns = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(columns):
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"n{i}"))
        aggs.append(F.countDistinct(F.col(name)).alias(f"d{i}"))
    stack = ", ".join(f"'{name}', n{i}, d{i}" for i, name in enumerate(columns))
    return (df.agg(*aggs)
            .selectExpr("rows", f"stack({len(columns)}, {stack}) AS (column_name, null_count, distinct_count)")
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("rows").alias("row_count"), "null_count", "distinct_count"))


def profile_raw_tables(raw: dict[str, DataFrame]) -> DataFrame:
    return _union([profile_table(df, name) for name, df in raw.items()])


def negative_amount_rows(stg_order_items: DataFrame) -> DataFrame:
    """Staged lines whose price or freight is below zero (NULL and zero pass)."""
    failing = (F.col("price") < 0) | (F.col("freight_value") < 0)
    return (stg_order_items.where(failing)
            .select("order_id", "order_item_id", "seller_id", "price", "freight_value"))


# Any character above U+007F.
NON_ASCII_PATTERN = "[^\\x00-\\x7F]"


def ascii_audit_table(df: DataFrame, table_name: str) -> DataFrame:
    """Per string column: values holding a non-ASCII character, and NULL values."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = []
    for i, name in enumerate(text):
        aggs.append(F.count_if(F.col(name).rlike(NON_ASCII_PATTERN)).alias(f"a{i}"))
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"n{i}"))
    stack = ", ".join(f"'{name}', a{i}, n{i}" for i, name in enumerate(text))
    return (df.agg(*aggs)
            .selectExpr(f"stack({len(text)}, {stack}) AS (column_name, non_ascii_values, null_values)")
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    "non_ascii_values", "null_values"))


def ascii_audit(raw: dict[str, DataFrame]) -> DataFrame:
    return _union([ascii_audit_table(df, name) for name, df in raw.items()])


# Expected-result SQL (DuckDB) over the raw tables, used by the tests.
STAGING_UNIQUE_CHECKS_SQL = f"""
WITH i AS ({STG_ORDER_ITEMS_SQL})
SELECT 'stg_orders' AS model, 'order_id' AS key_column, order_id AS value, count(*) AS n_records
FROM market_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_customers', 'customer_id', customer_id, count(*)
FROM market_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_products', 'product_id', product_id, count(*)
FROM market_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_order_items', 'order_id#order_item_id', order_id || '#' || CAST(order_item_id AS VARCHAR),
  count(*)
FROM i WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
GROUP BY order_id || '#' || CAST(order_item_id AS VARCHAR) HAVING count(*) > 1
"""

REFERENTIAL_CHECKS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{rel}' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE p.k IS NULL) AS unmatched_rows,
  count(DISTINCT c.{ck}) FILTER (WHERE p.k IS NULL) AS unmatched_keys
FROM {child} c LEFT JOIN (SELECT DISTINCT {pk} AS k FROM {parent}) p ON c.{ck} = p.k
WHERE c.{ck} IS NOT NULL"""
    for rel, child, ck, parent, pk in REFERENCES)

PROFILE_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({f.name}) AS null_count, count(DISTINCT {f.name}) AS distinct_count "
    f"FROM {table}"
    for table, schema in RAW_SCHEMAS.items() for f in schema.fields)

NEGATIVE_AMOUNT_ROWS_SQL = f"""
WITH i AS ({STG_ORDER_ITEMS_SQL})
SELECT order_id, order_item_id, seller_id, price, freight_value FROM i
WHERE price < 0 OR freight_value < 0
"""

ASCII_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE regexp_matches({f.name}, '[^\\x00-\\x7F]')) AS non_ascii_values, "
    f"count(*) - count({f.name}) AS null_values FROM {table}"
    for table, schema in RAW_SCHEMAS.items() for f in schema.fields
    if isinstance(f.dataType, T.StringType))
