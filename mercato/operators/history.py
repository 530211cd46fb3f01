"""The history of orders, kept from successive full exports.

An export shows every order as it is at that time, and replaces the one before.  The history
keeps what it replaces: a version of an order is a run of exports that show the same times,
and holds from the first of them until the first export that shows others.

Current versions are one part of the stored table and closed ones another.  So an export
rewrites as many rows as it has itself, and only adds to the past.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.incremental import latest_per_key
from mercato.sources.snapshots import SnapshotStore

TRACKED = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
_VERSION = [T.StructField(name, T.StringType()) for name in ("order_id", *TRACKED)] + [T.StructField("valid_from", T.DateType())]
HISTORY_SCHEMAS = {
    "current": T.StructType(_VERSION),
    "closed": T.StructType([*_VERSION, T.StructField("valid_to", T.DateType())]),
}


def history_store(spark: SparkSession, root: str, name: str = "order_history") -> SnapshotStore:
    return SnapshotStore(spark, root, name, HISTORY_SCHEMAS)


def add_export(store: SnapshotStore, orders: DataFrame, day: dt.date) -> bool:
    """Take in the full export of ``day``; False if it has been taken in before.

    An order that the export leaves out keeps its current version.  Of several rows of an order
    the one with the greatest times counts.  Exports come in the order of their days: an
    earlier one than the last raises ValueError.
    """
    if store.applied(day.isoformat()):
        return False
    latest = store.latest()
    if latest and day.isoformat() < latest["batch_id"]:
        raise ValueError(f"the export of {latest['batch_id']} has been taken in before that of {day}")
    shown = latest_per_key(orders.select("order_id", *TRACKED), "order_id")
    old, new = store.read("current").alias("old"), shown.alias("new")
    same = F.lit(True)
    for name in TRACKED:
        same &= F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    merged = old.join(new, F.col("old.order_id") == F.col("new.order_id"), "full").select(
        F.when(F.col("old.order_id").isNotNull(), F.struct("old.*")).alias("old"),
        F.when(F.col("new.order_id").isNotNull(), F.struct("new.*", F.lit(day).alias("valid_from"))).alias("new"),
        (F.col("new.order_id").isNull() | (F.col("old.order_id").isNotNull() & same)).alias("stays"))
    # Both parts come from one join. Few orders change, so few rows hold a closed version too.
    versions = merged.select(
        F.when(F.col("stays"), F.col("old")).otherwise(F.col("new")).alias("current"),
        F.when(~F.col("stays"), F.col("old")).alias("closed")).select("current.*", "closed")
    versions.persist(StorageLevel.DISK_ONLY)
    try:
        store.commit(
            day.isoformat(),
            replace={"current": versions.drop("closed")},
            append={"closed": versions.where(F.col("closed").isNotNull()).select("closed.*", F.lit(day).alias("valid_to"))})
    finally:
        versions.unpersist()
    return True


def order_history(store: SnapshotStore) -> DataFrame:
    """All versions of all orders; ``valid_to`` is NULL for the current one of each."""
    return store.read("closed").unionByName(store.read("current").withColumn("valid_to", F.lit(None).cast("date")))
