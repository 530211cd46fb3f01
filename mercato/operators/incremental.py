"""Marts maintained by merging batches instead of rebuilding them.

Exact distinct counts are not additive, so each mart keeps, next to its
numbers, the distinct values it has already counted: (seller, order) pairs for
the seller mart, (year, status, kind, value) tokens for fact_orders,
(category, kind, value) tokens for category performance.  A batch adds only
its values not seen before (an anti-join against the state) and the sums of its
rows.  The seller mart stores all pairs of a batch instead, with their sales and
a flag for the new ones.  The new values are written first and counted from
there, so that the state is read once.  Everything is committed through a
:class:`~mercato.sources.snapshots.SnapshotStore` together with the batch id,
so re-applying a batch - interrupted or not - never counts twice.

These joins shuffle on the full distinct key (seller *and* order, group
*and* value), so a hot seller or category is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import is_active
from mercato.operators import intermediate, staging
from mercato.sources.raw import RAW_SCHEMAS
from mercato.sources.snapshots import SnapshotStore


STRING, BIGINT, INT = T.StringType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A StructType of nullable fields given as (name, type) pairs."""
    return T.StructType([T.StructField(name, data_type, True) for name, data_type in fields])


def _plus(old: str, new: str) -> Column:
    """old + new where a missing side counts as nothing (NULL only if both are)."""
    return F.coalesce(F.col(old) + F.col(new), F.col(old), F.col(new))


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def _new_values(batch: DataFrame, seen: DataFrame, keys: list[str], flag: str | None = None) -> DataFrame:
    """Rows of ``batch`` (already distinct) whose key is not in ``seen``; NULL keys compare equal.

    With ``flag``, all rows stay and that column tells which are new; ``seen`` must be distinct then.
    """
    if flag is None:
        return batch.join(seen, on=_null_safe_keys(batch, seen, keys), how="left_anti")
    seen = seen.select(*keys, F.lit(True).alias("_seen"))
    return batch.join(seen, on=_null_safe_keys(batch, seen, keys), how="left").select(
        batch["*"], F.col("_seen").isNull().alias(flag))


# --- seller mart -------------------------------------------------------------

SELLER_SCHEMAS = {
    "mart": _schema(("seller_id", STRING), ("total_sales_value", T.DecimalType(20, 2)),
                    ("order_count", BIGINT)),
    # What each batch sold by seller and order, and whether it was the first with that pair.
    "pairs": _schema(("seller_id", STRING), ("order_id", STRING),
                     ("sales_value", T.DecimalType(20, 2)), ("is_new", T.BooleanType())),
}


def seller_store(spark: SparkSession, root: str,
                 name: str = "fact_seller_performance_merged") -> SnapshotStore:
    return SnapshotStore(spark, root, name, SELLER_SCHEMAS)


def merge_seller_batch(store: SnapshotStore, items_raw: DataFrame, batch_id: str,
                       source_tz: str = "UTC") -> bool:
    """Merge raw item lines into the seller mart; False when the batch was already applied.

    The stored pairs carry the batch's sales, so the batch is read once for sums and counts.
    """
    if store.applied(batch_id):
        return False
    sales = intermediate.int_order_items_sales(staging.stg_order_items(items_raw, source_tz))
    pairs = sales.groupBy("seller_id", "order_id").agg(F.sum("price").alias("sales_value"))
    # Pairs stored without the flag were all new.
    counted = store.read("pairs").where(F.coalesce("is_new", F.lit(True)))
    sold = store.write("pairs", _new_values(pairs, counted, ["seller_id", "order_id"], flag="is_new"))
    delta = sold.rows.groupBy("seller_id").agg(
        F.sum("sales_value").alias("batch_sales"), F.count_if("is_new").alias("batch_orders"))
    old = store.read("mart")
    merged = old.join(delta, _null_safe_keys(old, delta, ["seller_id"]), "full").select(
        F.coalesce(old["seller_id"], delta["seller_id"]).alias("seller_id"),
        _plus("total_sales_value", "batch_sales").cast("decimal(20,2)").alias("total_sales_value"),
        (F.coalesce(F.col("order_count"), F.lit(0)) + F.coalesce(F.col("batch_orders"), F.lit(0)))
        .alias("order_count"))
    store.commit(batch_id, replace={"mart": merged}, append={"pairs": sold})
    return True


# --- fact_orders -------------------------------------------------------------

ORDER_SCHEMAS = {
    "mart": _schema(("order_purchase_year", INT), ("order_status", STRING),
                    ("cnt_distinct_order", BIGINT), ("cnt_distinct_customer", BIGINT)),
    "tokens": _schema(("order_purchase_year", INT), ("order_status", STRING), ("kind", STRING),
                      ("value", STRING)),
}
ORDER_KEYS = ["order_purchase_year", "order_status"]


def orders_store(spark: SparkSession, root: str,
                 name: str = "fact_orders_merged") -> SnapshotStore:
    return SnapshotStore(spark, root, name, ORDER_SCHEMAS)


def order_tokens(stg_orders: DataFrame) -> DataFrame:
    """Distinct (year, status, kind, value) of active orders: one token per order and per account.

    A missing id leaves a token without kind and value, which only keeps the group.
    """
    active = stg_orders.where(is_active("order_status")).select(
        F.year("order_purchase_timestamp").alias("order_purchase_year"), "order_status", "order_id", "customer_id")
    tokens = active.select(*ORDER_KEYS, F.explode(F.array(*[
        F.struct(F.when(F.col(name).isNotNull(), kind).alias("kind"), F.col(name).alias("value"))
        for kind, name in (("order", "order_id"), ("customer", "customer_id"))])).alias("t"))
    return tokens.select(*ORDER_KEYS, "t.kind", "t.value").distinct()


def merge_orders_batch(store: SnapshotStore, orders_raw: DataFrame, batch_id: str,
                       source_tz: str = "UTC") -> bool:
    """Merge raw order rows into fact_orders; False when the batch was already applied.

    The new tokens alone tell the new counts and groups, so the batch is read once.
    """
    if store.applied(batch_id):
        return False
    tokens = order_tokens(staging.stg_orders(orders_raw, source_tz))
    fresh = store.write("tokens", _new_values(tokens, store.read("tokens"), ORDER_KEYS + ["kind", "value"]))
    added = fresh.rows.select(
        *ORDER_KEYS,
        F.when(F.col("kind") == "order", 1).otherwise(0).alias("cnt_distinct_order"),
        F.when(F.col("kind") == "customer", 1).otherwise(0).alias("cnt_distinct_customer"))
    merged = store.read("mart").unionByName(added).groupBy(*ORDER_KEYS).agg(
        F.sum("cnt_distinct_order").alias("cnt_distinct_order"),
        F.sum("cnt_distinct_customer").alias("cnt_distinct_customer"))
    store.commit(batch_id, replace={"mart": merged}, append={"tokens": fresh})
    return True


# --- category performance ------------------------------------------------------

PRODUCT_SCHEMAS = {
    "sums": _schema(
        ("category", STRING), ("revenue", T.DecimalType(38, 2)),
        ("s_days", T.DecimalType(38, 0)), ("n_days", BIGINT),
        ("s_weight", T.DecimalType(38, 0)), ("n_weight", BIGINT),
        ("s_photos", T.DecimalType(38, 0)), ("n_photos", BIGINT),
        ("n_products", BIGINT), ("n_orders", BIGINT)),
    "tokens": _schema(("category", STRING), ("kind", STRING), ("value", STRING)),
}


def product_store(spark: SparkSession, root: str,
                  name: str = "fact_product_performance_merged") -> SnapshotStore:
    return SnapshotStore(spark, root, name, PRODUCT_SCHEMAS)


def merge_product_batch(store: SnapshotStore, items_raw: DataFrame, orders_raw: DataFrame,
                        products_raw: DataFrame, batch_id: str, source_tz: str = "UTC") -> bool:
    """Merge new item lines (against complete orders and products) into category performance."""
    if store.applied(batch_id):
        return False
    items = staging.stg_order_items(items_raw, source_tz)
    orders = staging.stg_orders(orders_raw, source_tz)
    products = staging.stg_products(products_raw)
    pairs = intermediate.items_with_products(
        intermediate.int_order_items_join_orders(items, orders), products
    ).withColumnRenamed("product_category_name", "category")
    revenue = F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0))
    sums = pairs.groupBy("category").agg(
        F.sum(revenue).alias("b_revenue"),
        F.sum("order_delivery_days").cast("decimal(38,0)").alias("b_s_days"),
        F.count("order_delivery_days").alias("b_n_days"),
        F.sum("product_weight_g").cast("decimal(38,0)").alias("b_s_weight"),
        F.count("product_weight_g").alias("b_n_weight"),
        F.sum("product_photos_qty").cast("decimal(38,0)").alias("b_s_photos"),
        F.count("product_photos_qty").alias("b_n_photos"))
    tokens = pairs.select(
        "category",
        F.explode(F.array(
            F.struct(F.lit("product").alias("kind"), F.col("product_id").alias("value")),
            F.struct(F.lit("order").alias("kind"), F.col("order_id").alias("value")),
        )).alias("t")).select("category", "t.kind", "t.value").where(
        F.col("value").isNotNull()).distinct()
    fresh = store.write("tokens", _new_values(tokens, store.read("tokens"), ["category", "kind", "value"]))
    counts = fresh.rows.groupBy("category").agg(
        F.count_if(F.col("kind") == "product").alias("b_products"),
        F.count_if(F.col("kind") == "order").alias("b_orders"))
    delta = sums.join(counts, "category", "left")
    old = store.read("sums")
    zero = F.lit(0)
    merged = old.join(delta, "category", "full").select(
        "category",
        _plus("revenue", "b_revenue").cast("decimal(38,2)").alias("revenue"),
        _plus("s_days", "b_s_days").cast("decimal(38,0)").alias("s_days"),
        (F.coalesce("n_days", zero) + F.coalesce("b_n_days", zero)).alias("n_days"),
        _plus("s_weight", "b_s_weight").cast("decimal(38,0)").alias("s_weight"),
        (F.coalesce("n_weight", zero) + F.coalesce("b_n_weight", zero)).alias("n_weight"),
        _plus("s_photos", "b_s_photos").cast("decimal(38,0)").alias("s_photos"),
        (F.coalesce("n_photos", zero) + F.coalesce("b_n_photos", zero)).alias("n_photos"),
        (F.coalesce("n_products", zero) + F.coalesce("b_products", zero)).alias("n_products"),
        (F.coalesce("n_orders", zero) + F.coalesce("b_orders", zero)).alias("n_orders"))
    store.commit(batch_id, replace={"sums": merged}, append={"tokens": fresh})
    return True


def _mean(total: str, count: str) -> Column:
    return F.when(F.col(count) > 0, (F.col(total) / F.col(count)).cast("decimal(25,6)"))


def product_mart(store: SnapshotStore) -> DataFrame:
    """The category performance mart from the merged sums."""
    return store.read("sums").select(
        "category",
        F.col("revenue").cast("decimal(23,2)").alias("total_revenue"),
        F.col("n_products").alias("cnt_distinct_products_sold"),
        F.col("n_orders").alias("cnt_distinct_order"),
        _mean("s_days", "n_days").alias("avg_delivery_days"),
        _mean("s_weight", "n_weight").alias("avg_product_weight_g"),
        _mean("s_photos", "n_photos").alias("avg_product_photos_qty"))


# --- keyed upserts -------------------------------------------------------------

CUSTOMER_COLUMNS = RAW_SCHEMAS["market_customers"].names
# Customer rows as appended by each batch, tagged with the commit sequence number.
CUSTOMER_SCHEMAS = {"changes": _schema(
    *[(f.name, f.dataType) for f in RAW_SCHEMAS["market_customers"].fields], ("_seq", BIGINT))}

# Appended change sets are folded into one when a batch finds this many.
COMPACT_AFTER = 16


def customers_store(spark: SparkSession, root: str,
                    name: str = "customers_current") -> SnapshotStore:
    return SnapshotStore(spark, root, name, CUSTOMER_SCHEMAS)


def upsert_rows(target: DataFrame, batch: DataFrame, key: str,
                version: Column | None = None) -> DataFrame:
    """Target rows whose key is not in the batch, plus one batch row per key.

    Within the batch the row with the greatest ``version`` wins (the whole row
    when no version is given), so the result never depends on row order.
    """
    latest = latest_per_key(batch, key, version)
    kept = target.join(latest, target[key].eqNullSafe(latest[key]), "left_anti")
    return kept.unionByName(latest.select(*target.columns))


def latest_per_key(df: DataFrame, key: str, version: Column | None = None) -> DataFrame:
    """One row per key: the one with the greatest (version, row) - an aggregate, no sort."""
    others = [c for c in df.columns if c != key]
    order = F.struct(*(([version.alias("_v")] if version is not None else [])
                       + [F.col(c) for c in others]))
    return (df.groupBy(key).agg(F.max(order).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in others]))


def current_customers(store: SnapshotStore) -> DataFrame:
    """The customer table as of the last commit: the newest row of every customer_id.

    Within one batch the greatest whole row wins, so the result never depends
    on row order; a NULL customer_id is one key like any other.
    """
    latest = latest_per_key(store.read("changes"), "customer_id", F.col("_seq"))
    return latest.select(*CUSTOMER_COLUMNS)


def upsert_customers_batch(store: SnapshotStore, batch_raw: DataFrame, batch_id: str,
                           compact_after: int = COMPACT_AFTER) -> bool:
    """Insert new customer ids, replace known ones; a repeated batch changes nothing.

    Merge on read: a batch appends only its own rows, tagged with the sequence
    number its commit gets, so the write is proportional to the batch, not to
    the table; :func:`current_customers` keeps the newest row per key.  When
    ``compact_after`` change sets have piled up, the batch instead folds them to
    one row per key (one aggregate, no sort) and replaces them, which bounds
    the work of every read.
    """
    if store.applied(batch_id):
        return False
    latest = store.latest()
    seq = 0 if latest is None else latest["seq"] + 1
    batch = batch_raw.select(*CUSTOMER_COLUMNS).withColumn("_seq", F.lit(seq).cast("bigint"))
    change_sets = ((latest or {}).get("parts") or {}).get("changes") or []
    if len(change_sets) >= compact_after:
        folded = latest_per_key(store.read("changes"), "customer_id", F.col("_seq"))
        store.commit(batch_id, replace={"changes": folded.unionByName(batch)})
    else:
        store.commit(batch_id, append={"changes": batch})
    return True


ORDER_STATUS_RANK = {
    "created": 0, "approved": 1, "invoiced": 2, "processing": 3, "shipped": 4,
    "delivered": 5, "canceled": 6, "unavailable": 6,
}
LIFECYCLE_COLUMNS = (
    "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")


def order_version() -> Column:
    """How far an order row has progressed; a later row of the same order ranks higher.

    Compares the number of lifecycle times filled in, then the latest of them
    (the text sorts like the time), then the status along its usual path.
    """
    filled = sum(F.col(c).isNotNull().cast("int") for c in LIFECYCLE_COLUMNS)
    latest = F.greatest(*[F.coalesce(F.col(c), F.lit("")) for c in LIFECYCLE_COLUMNS])
    rank = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in ORDER_STATUS_RANK.items()
                                    for x in (F.lit(k), F.lit(v))]),
                     F.lower(F.trim(F.col("order_status")))),
        F.lit(-1))
    return F.struct(filled.alias("filled"), latest.alias("latest"), rank.alias("rank"))


ORDER_SCHEMAS_CURRENT = {"orders": RAW_SCHEMAS["market_orders"]}


def current_orders_store(spark: SparkSession, root: str,
                         name: str = "orders_current") -> SnapshotStore:
    return SnapshotStore(spark, root, name, ORDER_SCHEMAS_CURRENT)


def current_order_rows(store: SnapshotStore) -> DataFrame:
    """The current-orders table: the most advanced version of every order_id stored so far."""
    columns = RAW_SCHEMAS["market_orders"].names
    return latest_per_key(store.read("orders"), "order_id", order_version()).select(*columns)


def merge_order_updates_batch(store: SnapshotStore, batch_raw: DataFrame, batch_id: str,
                              compact_after: int = COMPACT_AFTER) -> bool:
    """Upsert order rows by order_id, keeping the most advanced version of each order.

    The version is ranked by content, not by arrival, and picking the greatest
    is associative, so a batch only appends its rows and
    :func:`current_order_rows` picks the winner on read; the write is
    proportional to the batch.  When ``compact_after`` change sets have piled
    up, they are folded to one row per order first.
    """
    if store.applied(batch_id):
        return False
    columns = RAW_SCHEMAS["market_orders"].names
    batch = batch_raw.select(*columns)
    change_sets = ((store.latest() or {}).get("parts") or {}).get("orders") or []
    if len(change_sets) >= compact_after:
        store.commit(batch_id, replace={"orders": current_order_rows(store).unionByName(batch)})
    else:
        store.commit(batch_id, append={"orders": batch})
    return True
