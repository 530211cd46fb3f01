"""Predictive jobs on the marketplace tables, trained with Spark MLlib.

* :func:`review_score_model` - probability that a review will be low (score 1
  or 2), learned from orders purchased before a cut-off and applied to later
  ones.
* :func:`late_delivery_forecast` - probability, at purchase time, that an order
  will arrive after its estimated date.
* :func:`zip_area_clusters` - delivery areas from zip-prefix coordinates by
  k-means.

Features are built with DataFrame aggregations: every per-order figure is
aggregated to one row per order *before* it is joined, so joins are one-to-one
on ``order_id`` and no hot key multiplies rows.  Training and scoring are
distributed MLlib stages (gradient-boosted trees, k-means) with fixed seeds, so
the same input gives the same output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import local_date, to_local_timestamp
from mercato.operators.incremental import latest_per_key, order_version
from mercato.operators.reports import COUNTRY_LAT, COUNTRY_LNG
from mercato.session import work_dir

TRAINING_PARTITIONS = 32
# Rows that a model learns from, about: boosting passes over them many times, and a few
# features gain nothing from more.  Beyond that, a sample by hash of the ids is taken.
TRAINING_ROWS = 2_000_000
SEED = 42
# Orders bought (local time) before this date train the models; later ones are scored.
DEFAULT_CUTOFF = dt.date(2019, 1, 1)


def current_orders(orders_raw: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """One row per order (its most advanced version) with local times."""
    latest = latest_per_key(orders_raw, "order_id", order_version())
    return latest.select(
        "order_id", "customer_id", "order_status",
        *[to_local_timestamp(c, source_tz).alias(c) for c in (
            "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
            "order_delivered_customer_date", "order_estimated_delivery_date")])


def item_features(items_raw: DataFrame, products_raw: DataFrame) -> DataFrame:
    """Per order: lines, sellers, products, value, freight, weight and volume."""
    products = products_raw.select(
        "product_id",
        F.col("product_weight_g").alias("weight"),
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm"))
        .alias("volume"),
        F.col("product_photos_qty").alias("photos"))
    lines = items_raw.select("order_id", "product_id", "seller_id", "price", "freight_value")
    joined = lines.join(products, "product_id", "left")
    return joined.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("seller_id").alias("n_sellers"),
        F.countDistinct("product_id").alias("n_products"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
        F.max("price").alias("max_price"),
        F.sum("weight").alias("total_weight"),
        F.sum("volume").alias("total_volume"),
        F.avg("photos").alias("avg_photos"),
        F.min("seller_id").alias("main_seller_id"))


def place_features(orders: DataFrame, customers_raw: DataFrame, sellers_raw: DataFrame,
                   items: DataFrame) -> DataFrame:
    """Per order: whether customer and main seller share a state, and whether the customer is known."""
    customers = latest_per_key(customers_raw.select("customer_id", "customer_state"),
                               "customer_id")
    sellers = sellers_raw.select("seller_id", "seller_state")
    placed = (orders.select("order_id", "customer_id")
              .join(customers, "customer_id", "left")
              .join(items.select("order_id", "main_seller_id"), "order_id", "left")
              .join(sellers, F.col("main_seller_id") == F.col("seller_id"), "left"))
    return placed.select(
        "order_id",
        (F.upper(F.trim("customer_state")) == F.upper(F.trim("seller_state")))
        .cast("double").alias("same_state"),
        F.col("customer_state").isNull().cast("double").alias("unknown_customer"))


def purchase_time_features(orders: DataFrame) -> list:
    """Figures known when the order is placed."""
    purchase = F.col("order_purchase_timestamp")
    return [
        F.datediff(local_date("order_estimated_delivery_date"), local_date(purchase))
        .cast("double").alias("promised_days"),
        F.month(purchase).cast("double").alias("purchase_month"),
        F.dayofweek(purchase).cast("double").alias("purchase_weekday"),
        F.hour(purchase).cast("double").alias("purchase_hour"),
        ((F.unix_timestamp("order_approved_at") - F.unix_timestamp(purchase)) / 3600.0)
        .alias("approval_hours"),
    ]


def fulfilment_features(orders: DataFrame) -> list:
    """Figures known once the order has been fulfilled (or not)."""
    delivered = local_date("order_delivered_customer_date")
    estimated = local_date("order_estimated_delivery_date")
    purchased = local_date("order_purchase_timestamp")
    status = F.col("order_status")
    return [
        F.col("order_delivered_customer_date").isNull().cast("double").alias("undelivered"),
        F.datediff(delivered, estimated).cast("double").alias("days_late"),
        (F.datediff(delivered, estimated) > 0).cast("double").alias("late"),
        F.datediff(delivered, purchased).cast("double").alias("delivery_days"),
        status.isin("canceled", "unavailable").cast("double").alias("cancelled"),
        (status == "delivered").cast("double").alias("status_delivered"),
        ((F.unix_timestamp("order_delivered_carrier_date")
          - F.unix_timestamp("order_purchase_timestamp")) / 86400.0).alias("carrier_days"),
    ]


def _train_and_score(examples: DataFrame, label: str, features: list[str],
                     train_mask, score_mask, id_columns: list[str], output: str,
                     training_rows: int = TRAINING_ROWS) -> DataFrame:
    # Counting, training and scoring all read the examples; so they are joined once and stored.
    spark, folder = examples.sparkSession, work_dir(examples.sparkSession, "examples")
    examples.write.parquet(folder)
    filled = spark.read.schema(examples.schema).parquet(folder).fillna(0.0, subset=features)
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    model = GBTClassifier(labelCol=label, featuresCol="features", maxIter=40, maxDepth=4,
                          stepSize=0.1, seed=SEED)
    # The trees sample their split candidates; a fixed partitioning and row order of
    # the training rows make that sample, and so the model, the same on any cluster.
    known = filled.where(train_mask)
    sampled = F.pmod(F.xxhash64(*id_columns[:2]), F.lit(max(known.count(), 1))) < training_rows
    training = (known.where(sampled)
                .repartition(TRAINING_PARTITIONS, *id_columns[:2])
                .sortWithinPartitions(*id_columns[:2]))
    fitted = Pipeline(stages=[assembler, model]).fit(training)
    scored = fitted.transform(filled.where(score_mask))
    return scored.select(*id_columns,
                         vector_to_array("probability")[1].alias(output))


def review_score_model(reviews_raw: DataFrame, orders_raw: DataFrame, items_raw: DataFrame,
                       products_raw: DataFrame, customers_raw: DataFrame,
                       sellers_raw: DataFrame,
                       cutoff: dt.date = DEFAULT_CUTOFF, source_tz: str = "UTC") -> DataFrame:
    """(review_id, order_id, p_low) for review pairs of orders bought on or after ``cutoff``.

    Trained on pairs of orders bought before it.  Features come from the order,
    its lines, products and places - never from the review's own
    score, text or dates.
    """
    orders = current_orders(orders_raw, source_tz).where(
        F.col("order_purchase_timestamp").isNotNull())
    items = item_features(items_raw, products_raw)
    order_rows = orders.select(
        "order_id", "order_purchase_timestamp",
        *purchase_time_features(orders), *fulfilment_features(orders))
    features_df = (order_rows
                   .join(items.drop("main_seller_id"), "order_id", "left")
                   .join(place_features(orders, customers_raw, sellers_raw, items), "order_id",
                         "left"))
    pairs = (reviews_raw.select("review_id", "order_id",
                                (F.col("review_score") <= 2).cast("double").alias("low"))
             .groupBy("review_id", "order_id").agg(F.max("low").alias("low")))
    examples = pairs.join(features_df, "order_id", "inner")
    names = [c for c in features_df.columns if c not in ("order_id", "order_purchase_timestamp")]
    before = local_date("order_purchase_timestamp") < F.lit(cutoff)
    return _train_and_score(examples, "low", names, before, ~before,
                            ["review_id", "order_id"], "p_low")


def late_delivery_forecast(orders_raw: DataFrame, items_raw: DataFrame, products_raw: DataFrame,
                           customers_raw: DataFrame, sellers_raw: DataFrame,
                           cutoff: dt.date = DEFAULT_CUTOFF, source_tz: str = "UTC") -> DataFrame:
    """(order_id, order_purchase_timestamp, p_late, late) for orders bought on or after ``cutoff``.

    Uses only what is known at purchase time: promised days, calendar
    position, basket size, value, freight, weight and the places involved.
    Trained on delivered orders bought before the cut-off; ``late`` is the
    actual outcome where it is already known.
    """
    orders = current_orders(orders_raw, source_tz).where(
        F.col("order_purchase_timestamp").isNotNull())
    items = item_features(items_raw, products_raw)
    delivered = local_date("order_delivered_customer_date")
    estimated = local_date("order_estimated_delivery_date")
    order_rows = orders.select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date",
        *purchase_time_features(orders),
        F.when(F.col("order_delivered_customer_date").isNotNull(),
               (F.datediff(delivered, estimated) > 0).cast("double")).alias("late"))
    features_df = (order_rows
                   .join(items.drop("main_seller_id"), "order_id", "left")
                   .join(place_features(orders, customers_raw, sellers_raw, items), "order_id",
                         "left"))
    names = [c for c in features_df.columns if c not in (
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date", "late",
        "approval_hours")]
    before = local_date("order_purchase_timestamp") < F.lit(cutoff)
    train = before & F.col("late").isNotNull()
    return _train_and_score(features_df, "late", names, train, ~before,
                            ["order_id", "order_purchase_timestamp", "late"], "p_late").select(
        "order_id", "order_purchase_timestamp", "p_late", "late")


def zip_points(geolocation_raw: DataFrame) -> DataFrame:
    """One robust point per zip prefix: the median of its distinct coordinates in the country.

    Repeated rows are removed first so a repeated outlier carries no extra weight.  A prefix
    whose coordinates all lie outside the country has no point.
    """
    distinct = geolocation_raw.select(
        F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
        F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng")).where(
        F.col("lat").between(*COUNTRY_LAT) & F.col("lng").between(*COUNTRY_LNG)).distinct()
    return distinct.groupBy("zip_prefix").agg(
        F.percentile_approx("lat", 0.5, 10_000).alias("lat"),
        F.percentile_approx("lng", 0.5, 10_000).alias("lng"),
        F.count(F.lit(1)).alias("n_points"))


def zip_area_clusters(geolocation_raw: DataFrame, areas: int = 12) -> DataFrame:
    """(zip_prefix, area, lat, lng, center_lat, center_lng, distance_km) by k-means on the medians."""
    points = zip_points(geolocation_raw)
    assembled = VectorAssembler(inputCols=["lat", "lng"], outputCol="features").transform(points)
    model = KMeans(k=areas, seed=SEED, maxIter=50, featuresCol="features",
                   predictionCol="area").fit(assembled)
    centers = model.clusterCenters()
    center_rows = [(i, float(c[0]), float(c[1])) for i, c in enumerate(centers)]
    spark = geolocation_raw.sparkSession
    center_df = spark.createDataFrame(center_rows, "area int, center_lat double, center_lng double")
    labelled = model.transform(assembled).select("zip_prefix", "area", "lat", "lng")
    # Haversine distance from the point to its area center.
    lat1, lat2 = F.radians("lat"), F.radians("center_lat")
    dlat = lat2 - lat1
    dlng = F.radians("center_lng") - F.radians("lng")
    a = F.sin(dlat / 2) ** 2 + F.cos(lat1) * F.cos(lat2) * F.sin(dlng / 2) ** 2
    # The centers are ``areas`` rows whatever the data size, so broadcasting them is safe.
    return (labelled.join(F.broadcast(center_df), "area")
            .select("zip_prefix", "area", "lat", "lng", "center_lat", "center_lng",
                    (2 * 6371.0 * F.asin(F.sqrt(a))).alias("distance_km")))
