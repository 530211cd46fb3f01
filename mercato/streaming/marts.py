"""Marts kept current over streams of raw rows.

Exact distinct counts over an unbounded stream need every distinct value seen
so far.  The mart streams therefore hand each micro-batch to the incremental
merge (:mod:`mercato.operators.incremental`) through ``foreachBatch``: the
micro-batch's epoch id is the merge's batch id, so a batch replayed after a
restart from the checkpoint is recognized and skipped - exactly-once results
on top of Spark's at-least-once replay.

The hourly counts use Spark's own stateful operators: a streaming
``dropDuplicates`` on (hour, order) followed by a count per hour.  Without a
watermark no row is ever too late; with one (:func:`windowed_active_orders`)
state is evicted and rows later than the bound are dropped.  The state store
provider set by :func:`mercato.session.build_session` (RocksDB) keeps large
state on local disk with checkpointed changelogs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import is_active
from mercato.operators import incremental, staging
from mercato.sources.raw import RAW_SCHEMAS
from mercato.sources.snapshots import SnapshotStore
from mercato.sources.tables import read_table, replace_table


def read_stream(spark: SparkSession, source_dir: str, table: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of a raw table arriving in ``source_dir``, with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def run_until_caught_up(stream_writer) -> None:
    """Process everything available now, in as many micro-batches as the source asks for."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def merge_stream(stream: DataFrame, checkpoint: str,
                 merge: Callable[[DataFrame, str], bool]) -> None:
    """Feed each micro-batch to ``merge(batch, batch_id)`` with the epoch as batch id."""
    writer = (stream.writeStream
              .foreachBatch(lambda batch, epoch: merge(batch, f"epoch-{epoch}"))
              .option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)


def stream_fact_seller_performance(spark: SparkSession, source_dir: str, checkpoint: str,
                                   store_root: str, source_tz: str = "UTC",
                                   files_per_trigger: int | None = None) -> DataFrame:
    """Seller mart over a stream of item lines; returns the mart after the available input."""
    store = incremental.seller_store(spark, store_root)
    stream = read_stream(spark, source_dir, "market_order_items", files_per_trigger)
    merge_stream(stream, checkpoint,
                 lambda batch, bid: incremental.merge_seller_batch(store, batch, bid, source_tz))
    return incremental.seller_store(spark, store_root).read("mart")


def stream_fact_orders(spark: SparkSession, source_dir: str, checkpoint: str, store_root: str,
                       source_tz: str = "UTC",
                       files_per_trigger: int | None = None) -> DataFrame:
    """fact_orders over a stream of order rows, late rows included."""
    store = incremental.orders_store(spark, store_root)
    stream = read_stream(spark, source_dir, "market_orders", files_per_trigger)
    merge_stream(stream, checkpoint,
                 lambda batch, bid: incremental.merge_orders_batch(store, batch, bid, source_tz))
    return incremental.orders_store(spark, store_root).read("mart")


def stream_fact_product_performance(spark: SparkSession, source_dir: str, orders: DataFrame,
                                    products: DataFrame, checkpoint: str, store_root: str,
                                    source_tz: str = "UTC",
                                    files_per_trigger: int | None = None) -> DataFrame:
    """Category performance over a stream of item lines against complete orders and products."""
    store = incremental.product_store(spark, store_root)
    stream = read_stream(spark, source_dir, "market_order_items", files_per_trigger)
    merge_stream(stream, checkpoint, lambda batch, bid: incremental.merge_product_batch(
        store, batch, orders, products, bid, source_tz))
    return incremental.product_mart(incremental.product_store(spark, store_root))


def _active_purchases(stream: DataFrame, source_tz: str) -> DataFrame:
    staged = staging.stg_orders(stream, source_tz)
    return staged.where(is_active("order_status") & F.col("order_purchase_timestamp").isNotNull())


def hourly_active_orders(stream: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Distinct active orders per local purchase hour; no watermark, so nothing is dropped."""
    # Taking the minutes off keeps the local clock; date_trunc would pass through the session's zone.
    hour = F.expr("order_purchase_timestamp - make_dt_interval(0, 0, minute(order_purchase_timestamp), "
                  "extract(SECOND FROM order_purchase_timestamp))")
    purchases = _active_purchases(stream, source_tz).select(hour.alias("window_start"), "order_id")
    return (purchases.dropDuplicates(["window_start", "order_id"])
            .groupBy("window_start").agg(F.count(F.lit(1)).alias("active_orders")))


def stream_hourly_active_orders(spark: SparkSession, source_dir: str, checkpoint: str,
                                warehouse: str, name: str = "hourly_active_orders",
                                source_tz: str = "UTC",
                                files_per_trigger: int | None = None) -> DataFrame:
    """Hourly active-order counts over the orders stream; every epoch replaces the table."""
    counts = hourly_active_orders(
        read_stream(spark, source_dir, "market_orders", files_per_trigger), source_tz)
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(lambda batch, epoch: replace_table(
                  batch.select(F.col("window_start").cast("timestamp_ntz").alias("window_start"),
                               "active_orders"), warehouse, name))
              .option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)
    return read_table(spark, warehouse, name)


def windowed_active_orders(stream: DataFrame, lateness: str = "2 hours",
                           source_tz: str = "UTC") -> DataFrame:
    """Hourly distinct active orders that drop rows later than ``lateness`` behind the stream.

    Event time is the local purchase time (as a timestamp on the session clock);
    the dedup state and the window counts are evicted once the watermark passes.
    """
    purchases = _active_purchases(stream, source_tz).select(
        F.to_timestamp(F.col("order_purchase_timestamp").cast("string")).alias("event_time"),
        "order_id")
    return (purchases.withWatermark("event_time", lateness)
            .dropDuplicates(["order_id", "event_time"])
            .groupBy(F.window("event_time", "1 hour"))
            .agg(F.count(F.lit(1)).alias("active_orders"))
            .select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("window.end").cast("timestamp_ntz").alias("window_end"),
                    "active_orders"))


def stream_windowed_orders_with_watermark(spark: SparkSession, source_dir: str, checkpoint: str,
                                          store_root: str, lateness: str = "2 hours",
                                          source_tz: str = "UTC",
                                          files_per_trigger: int | None = None) -> DataFrame:
    """Append-mode hourly counts: each closed window is emitted once and stored once."""
    counts = windowed_active_orders(
        read_stream(spark, source_dir, "market_orders", files_per_trigger), lateness, source_tz)
    store = SnapshotStore(spark, store_root, "windowed_active_orders", {
        "windows": counts.schema})

    def append(batch: DataFrame, epoch: int) -> None:
        if not store.applied(f"epoch-{epoch}"):
            store.commit(f"epoch-{epoch}", append={"windows": batch})

    writer = (counts.writeStream.outputMode("append").foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)
    return SnapshotStore(spark, store_root, "windowed_active_orders",
                         {"windows": counts.schema}).read("windows")


# Expected-result SQL (DuckDB) over the raw tables, used by the tests.
HOURLY_ACTIVE_ORDERS_SQL = """
WITH o AS (
  SELECT order_id, order_status,
    timezone('America/Sao_Paulo', timezone('UTC', strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'))) AS ts
  FROM market_orders)
SELECT date_trunc('hour', ts) AS window_start, count(DISTINCT order_id) AS active_orders
FROM o WHERE order_status IN ('shipped', 'approved', 'delivered') AND ts IS NOT NULL
GROUP BY 1
"""
