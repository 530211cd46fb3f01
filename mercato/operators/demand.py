"""Demand forecasts for stock and staffing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_demand_forecast(items: DataFrame, start: dt.date, months: int = 6, level_months: int = 6,
                             share_months: int = 12) -> DataFrame:
    """Item lines that each category will sell in each of the ``months`` from ``start`` on.

    ``items`` has ``product_category_name`` and ``order_purchase_date``.  A forecast is the
    marketplace's monthly demand over the last ``level_months``, times the category's share over
    the last ``share_months``: the level is recent, as sales grow, and the share is steady, as most
    categories sell few lines a month.  Categories that have sold nothing for that long get 0.
    Only purchases before ``start`` are read.
    """
    past = items.where(F.col("order_purchase_date") < F.lit(start))
    recent = F.col("order_purchase_date") >= F.add_months(F.lit(start), -level_months)
    shared = F.col("order_purchase_date") >= F.add_months(F.lit(start), -share_months)
    demand = past.groupBy("product_category_name").agg(
        F.count_if(recent).alias("recent"), F.count_if(shared).alias("shared"))
    total = demand.agg(F.sum("recent").alias("all_recent"), F.sum("shared").alias("all_shared"))
    month = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months(F.lit(start), i)))
    lines = F.coalesce(F.try_divide(F.col("shared") * F.col("all_recent"), F.col("all_shared") * level_months), F.lit(0.0))
    return demand.crossJoin(F.broadcast(total)).select(  # one row of totals
        "product_category_name", month.alias("month"), lines.alias("forecast_lines"))
