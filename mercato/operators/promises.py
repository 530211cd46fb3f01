"""Delivery dates to promise when an order is placed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import local_date


def _state(name: str) -> F.Column:
    return F.coalesce(F.upper(F.trim(name)), F.lit(""))


def delivery_promise(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, start: dt.date,
                     kept: float = 0.9, settled_days: int = 60, enough: int = 200) -> DataFrame:
    """``order_id`` and ``promised_date`` of all orders bought from ``start`` on.

    A promise is the number of days in which the share ``kept`` of earlier deliveries between the
    same two states arrived.  Routes with fewer than ``enough`` deliveries use those into the
    customer's state, or else all.  If several sellers share an order, the slowest route counts.

    Only deliveries before ``start`` teach, and only of orders that were ``settled_days`` old by then:
    of later ones, just the fast half has arrived.  Without any such delivery the promise is the
    estimate.  ``orders`` has local times; rows that repeat an order count once, with their earliest times.
    """
    placed = orders.groupBy("order_id").agg(
        F.min(local_date("order_purchase_timestamp")).alias("bought"),
        F.min(local_date("order_delivered_customer_date")).alias("delivered"),
        F.min(local_date("order_estimated_delivery_date")).alias("estimated"),
        F.min("customer_id").alias("customer_id")).where("bought IS NOT NULL")
    destinations = customers.groupBy("customer_id").agg(F.min(_state("customer_state")).alias("to_state"))
    origins = (items.select("order_id", "seller_id").join(sellers.select("seller_id", "seller_state"), "seller_id")
               .select("order_id", _state("seller_state").alias("from_state")).distinct())
    routes = placed.join(destinations, "customer_id", "left").join(origins, "order_id", "left").fillna(
        "", ["to_state", "from_state"])

    settled = (F.col("bought") < F.date_sub(F.lit(start), settled_days)) & (F.col("delivered") < F.lit(start))
    days = F.datediff("delivered", "bought")
    # An exact percentile keeps one count for each number of days, so its state is small.
    learned = routes.where(settled).rollup("to_state", "from_state").agg(
        F.grouping_id().alias("level"), F.percentile(days, F.lit(kept)).alias("days"), F.count(F.lit(1)).alias("deliveries"))
    by_route = learned.where((F.col("level") == 0) & (F.col("deliveries") >= enough)).select(
        "to_state", "from_state", F.col("days").alias("route_days"))
    by_state = learned.where((F.col("level") == 1) & (F.col("deliveries") >= enough)).select(
        "to_state", F.col("days").alias("state_days"))
    overall = learned.where(F.col("level") == 3).select(F.lit(3).alias("level"), F.col("days").alias("all_days"))

    new = routes.where(F.col("bought") >= F.lit(start)).withColumn("level", F.lit(3))
    found = (new.join(by_route, ["to_state", "from_state"], "left").join(by_state, "to_state", "left")
             .join(overall, "level", "left"))
    expected = F.coalesce("route_days", "state_days", "all_days", F.datediff("estimated", "bought"), F.lit(0))
    return found.groupBy("order_id", "bought").agg(F.max(F.greatest(F.ceil(expected), F.lit(0))).cast("int").alias("days")).select(
        "order_id", F.date_add("bought", F.col("days")).alias("promised_date"))
