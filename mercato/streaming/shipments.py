"""Item lines that missed their shipping deadline, from streams of orders and lines.

A line may arrive long before or after its order, and a late handover corrects an earlier
result.  So nothing can be dropped by age: each stream keeps what it has learned in a store,
and the overdue lines are found by joining both when they are asked for.  All figures kept
are minimums and maximums, so that batches can come in any order, or twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import is_active
from mercato.operators.incremental import COMPACT_AFTER
from mercato.sources.snapshots import SnapshotStore
from mercato.streaming.marts import merge_stream, read_stream

ORDERS = (T.StructType().add("order_id", "string").add("active", "boolean").add("purchased_at", "string")
          .add("handed_over_at", "string"))
LINES = (T.StructType().add("order_id", "string").add("order_item_id", "long").add("seller_id", "string")
         .add("shipping_limit_date", "string"))


def order_progress(rows: DataFrame) -> DataFrame:
    """One row per order: whether it was ever active, its last purchase time and first handover."""
    return rows.groupBy("order_id").agg(
        F.max("active").alias("active"), F.max("purchased_at").alias("purchased_at"),
        F.min("handed_over_at").alias("handed_over_at"))


def single_lines(rows: DataFrame) -> DataFrame:
    """One row per item line."""
    return rows.groupBy("order_id", "order_item_id").agg(
        F.min(F.struct("shipping_limit_date", "seller_id")).alias("line")).select(
        "order_id", "order_item_id", "line.seller_id", "line.shipping_limit_date")


def _keep(store: SnapshotStore, part: str, fold: Callable[[DataFrame], DataFrame], batch: DataFrame, batch_id: str,
          compact_after: int) -> bool:
    """Adds a folded batch to the store, and folds the whole store when many batches have piled up."""
    if store.applied(batch_id):
        return False
    folders = ((store.latest() or {}).get("parts") or {}).get(part) or []
    if len(folders) >= compact_after:
        store.commit(batch_id, replace={part: fold(store.read(part).unionByName(batch))})
    else:
        store.commit(batch_id, append={part: fold(batch)})
    return True


def overdue_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of active orders whose deadline has passed without a handover.

    The clock is the latest purchase.  ``handed_over_at`` is the handover after the deadline, if any.
    """
    orders = order_progress(orders)
    clock = orders.agg(F.max("purchased_at")).first()[0]
    due = single_lines(lines).where(F.col("shipping_limit_date") < F.lit(clock))
    late = F.col("handed_over_at").isNull() | (F.col("handed_over_at") > F.col("shipping_limit_date"))
    return due.join(orders.where("active"), "order_id").where(late).select(*LINES.names, "handed_over_at")


def stream_overdue_shipments(spark: SparkSession, orders_dir: str, items_dir: str, checkpoint: str, store_root: str,
                             files_per_trigger: int | None = None, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Reads what has arrived of both streams since the last call, and returns all lines that are overdue now."""
    orders = SnapshotStore(spark, store_root, "order_progress", {"orders": ORDERS})
    lines = SnapshotStore(spark, store_root, "item_lines", {"lines": LINES})
    arrived = read_stream(spark, orders_dir, "market_orders", files_per_trigger).select(
        "order_id", F.coalesce(is_active(), F.lit(False)).alias("active"), F.col("order_purchase_timestamp").alias("purchased_at"),
        F.col("order_delivered_carrier_date").alias("handed_over_at"))
    merge_stream(arrived, f"{checkpoint}/orders",
                 lambda batch, batch_id: _keep(orders, "orders", order_progress, batch, batch_id, compact_after))
    arrived = read_stream(spark, items_dir, "market_order_items", files_per_trigger).select(*LINES.names)
    merge_stream(arrived, f"{checkpoint}/lines",
                 lambda batch, batch_id: _keep(lines, "lines", single_lines, batch, batch_id, compact_after))
    return overdue_lines(orders.read("orders"), lines.read("lines"))


# Expected-result SQL (DuckDB) over the raw tables, used by the tests.
OVERDUE_SHIPMENTS_SQL = """
WITH o AS (
  SELECT order_id, min(order_delivered_carrier_date) AS handed_over_at,
    bool_or(order_status IN ('shipped', 'approved', 'delivered')) AS active
  FROM market_orders GROUP BY order_id)
SELECT DISTINCT i.order_id, i.order_item_id, i.seller_id, i.shipping_limit_date, o.handed_over_at
FROM market_order_items i JOIN o USING (order_id)
WHERE o.active AND i.shipping_limit_date < (SELECT max(order_purchase_timestamp) FROM market_orders)
  AND (o.handed_over_at IS NULL OR o.handed_over_at > i.shipping_limit_date)
"""
