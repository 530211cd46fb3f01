"""Reports beyond the four marts.

Payments by type, sales by seller state, repeat buyers, delivery-day quantiles,
seller delivery lateness, review scores by category and by seller, buyer
cohorts, installment plans by payment type and month, and the distance goods
travel between seller and customer states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import (
    LOCAL_TZ,
    exact_avg,
    is_active,
    local_date,
    to_local_timestamp,
    to_money,
)
from mercato.operators.intermediate import (
    INT_ORDER_ITEMS_JOIN_ORDERS_SQL,
    INT_ORDER_ITEMS_SALES_SQL,
    INT_ORDERS_JOIN_CUSTOMERS_SQL,
)
from mercato.operators.staging import (
    STG_CUSTOMERS_SQL,
    STG_ORDER_ITEMS_SQL,
    STG_ORDERS_SQL,
    STG_PRODUCTS_SQL,
)

SHARE = "decimal(7,6)"

# Bounding box of the country the marketplace serves (latitude, longitude in
# degrees); geolocation points outside it are data errors and are ignored.
COUNTRY_LAT = (-34.0, 6.0)
COUNTRY_LNG = (-74.0, -34.0)

# A valid zip prefix: five digits.
FIVE_DIGITS = "^[0-9]{5}$"

# Mean Earth radius used by the haversine distance, in kilometres.
EARTH_RADIUS_KM = 6371.0


def _share(part: str, whole: Column) -> Column:
    """part / whole as a six-decimal share, rounded half up."""
    return (F.col(part).cast("decimal(20,0)") / whole).cast(SHARE)

# Rank error bound of percentile_approx is 1 / accuracy of the group's row count.
QUANTILE_ACCURACY = 10_000


def payment_type_summary(payments: DataFrame) -> DataFrame:
    """Payment rows, distinct orders and exact total value (cents) per payment type."""
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.countDistinct("order_id").alias("cnt_distinct_order"),
        F.sum(to_money("payment_value")).alias("total_payment_value"))


def seller_state_performance(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Seller sales rolled up to the seller's state.

    Lines are first summed per (seller, order) - a shuffle on that pair, where
    no seller can be hot - so the join to sellers and the state roll-up move
    one row per pair instead of one per line.
    """
    pairs = sales.groupBy("seller_id", "order_id").agg(F.sum("price").alias("price"))
    states = sellers.select("seller_id", "seller_state")
    joined = pairs.join(states, on="seller_id", how="inner")
    return joined.groupBy("seller_state").agg(
        F.sum("price").cast("decimal(20,2)").alias("total_sales_value"),
        F.countDistinct("seller_id").alias("cnt_distinct_seller"),
        F.countDistinct("order_id").alias("cnt_distinct_order"))


def repeat_buyer_counts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many persons placed 1, 2, 3, ... distinct active orders."""
    active = orders.where(is_active("order_status")).select("order_id", "customer_id")
    people = customers.select("customer_id", "customer_unique_id")
    pairs = active.join(people, on="customer_id", how="inner").select(
        "customer_unique_id", "order_id").distinct()
    per_person = pairs.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders_per_person"))
    return per_person.groupBy("orders_per_person").agg(F.count(F.lit(1)).alias("persons"))


def delivery_days_quantiles(items_products: DataFrame,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per category (item-weighted).

    ``percentile_approx`` keeps a mergeable sketch per group, so the aggregate
    is partial on the map side and a hot category never gathers its rows in
    one task.
    """
    days = F.col("order_delivery_days")
    quantiles = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return (items_products.groupBy("product_category_name")
            .agg(F.count(days).alias("n_days"), quantiles.alias("q"))
            .select("product_category_name", "n_days",
                    F.col("q")[0].cast("int").alias("p50_days"),
                    F.col("q")[1].cast("int").alias("p90_days")))


def seller_delivery_scorecard(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: delivered orders, those delivered after the estimate, and the mean delay.

    Counts use item lines of order rows whose status is exactly 'delivered' and
    whose delivery time is known; dates are local calendar dates.  The delay is
    delivery date minus estimated date, averaged over lines (negative = early).
    Copies of a line or of an order count once.
    """
    delivered = orders.where((F.col("order_status") == "delivered")
                             & F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id",
        F.datediff(local_date("order_delivered_customer_date"),
                   local_date("order_estimated_delivery_date")).alias("delay_days")).distinct()
    lines = _distinct_lines(items).select("seller_id", "order_id").join(delivered, "order_id", "inner")
    late = F.col("delay_days") > 0
    counted = lines.groupBy("seller_id").agg(
        F.countDistinct("order_id").alias("delivered_orders"),
        F.countDistinct(F.when(late, F.col("order_id"))).alias("late_orders"),
        exact_avg("delay_days").alias("avg_delay_days"))
    return counted.select(
        "seller_id", "delivered_orders", "late_orders",
        (F.col("late_orders").cast("decimal(20,0)") / F.col("delivered_orders"))
        .cast("decimal(7,6)").alias("late_share"),
        "avg_delay_days")


def category_review_scores(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category: reviewed orders, mean review score and share of low scores (1-2).

    A (review, order) pair counts once for every category among its order's
    lines; uncategorized products and reviews of orders without lines drop out.
    """
    pairs = reviews.select("review_id", "order_id", "review_score").distinct()
    categories = (items.select("order_id", "product_id")
                  .join(products.where(F.col("product_category_name").isNotNull())
                        .select("product_id", "product_category_name"), "product_id", "inner")
                  .select("order_id", F.col("product_category_name").alias("category"))
                  .distinct())
    scored = pairs.join(categories, "order_id", "inner")
    low = (F.col("review_score") <= 2).cast("int")
    return scored.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        exact_avg("review_score").alias("avg_score"),
        exact_avg(low).alias("low_share"))


def customer_cohort_retention(orders_customers: DataFrame) -> DataFrame:
    """Persons by month of first active purchase, and how many of them buy in each later month.

    One row per (cohort_month, months_since): cohort_persons is the number of
    persons whose first active purchase falls in cohort_month, active_persons
    those of them with an active purchase months_since months later (0 is the
    cohort month itself, so retention there is 1).  Months are local calendar
    months; orders without a purchase time belong to no month.

    Everything runs on distinct (person, month) pairs, formed by a partial
    aggregate before the shuffle, so a person with very many orders adds at
    most one row per month; the first month is a window minimum per person over
    those pairs, and the cohort sizes a window over the small aggregated result.
    """
    pairs = (orders_customers.where(F.col("order_purchase_date").isNotNull())
             .select("customer_unique_id",
                     F.trunc("order_purchase_date", "month").alias("activity_month"))
             .distinct())
    placed = pairs.withColumn(
        "cohort_month", F.min("activity_month").over(Window.partitionBy("customer_unique_id")))
    months_since = ((F.year("activity_month") - F.year("cohort_month")) * 12
                    + F.month("activity_month") - F.month("cohort_month"))
    counts = placed.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_persons"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_persons"))).over(
        Window.partitionBy("cohort_month"))
    sized = counts.withColumn("cohort_persons", size)
    return sized.select("cohort_month", "months_since", "cohort_persons", "active_persons",
                        _share("active_persons", F.col("cohort_persons")).alias("retention"))


def payment_installment_profile(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments per payment type, local purchase month and number of installments.

    Copies of a payment row (same order and sequence number) count once.  The
    purchase month is that of the order's earliest staged purchase time; a
    payment whose order has no row or no purchase time keeps a NULL month
    instead of being dropped.  payment_share is the group's part of the
    payments of its (payment_type, purchase_month).

    The orders are reduced to one row per order before the join, so repeated or
    revised order rows never multiply payments; that aggregate is already
    partitioned by order_id, which the join to the payments reuses.
    """
    purchases = orders.groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("purchased_at"))
    paid = (payments.select("order_id", "payment_sequential", "payment_type",
                            "payment_installments", "payment_value")
            .distinct()
            .withColumn("payment_value", to_money("payment_value")))
    joined = paid.join(purchases, on="order_id", how="left")
    month = F.trunc(local_date("purchased_at"), "month").alias("purchase_month")
    counts = joined.groupBy("payment_type", month, "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("order_id").alias("cnt_distinct_order"),
        F.sum("payment_value").alias("total_value"))
    month_total = F.sum("payments").over(Window.partitionBy("payment_type", "purchase_month"))
    return counts.select("payment_type", "purchase_month", "payment_installments", "payments",
                         "cnt_distinct_order", "total_value",
                         _share("payments", month_total).alias("payment_share"))


def seller_review_scores(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: reviewed orders, mean review score and share of low scores (1-2).

    A (review, order, score) triple counts once for every seller with a line in
    that order; reviews of orders without lines drop out.  Item lines are
    reduced to distinct (order, seller) pairs before the join, so a seller with
    a large share of all lines adds one row per order, not per line.
    """
    triples = reviews.select("review_id", "order_id", "review_score").distinct()
    sellers = items.select("order_id", "seller_id").distinct()
    scored = triples.join(sellers, "order_id", "inner")
    low = (F.col("review_score") <= 2).cast("int")
    return scored.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        exact_avg("review_score").alias("avg_score"),
        exact_avg(low).alias("low_share"))


def zip_prefix(c: Column | str) -> Column:
    """Zip prefix text with leading zeros lost to a numeric cast restored (up to five digits).

    Longer values are kept as they are (and never match a five-digit prefix).
    """
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(F.length(text) < 5, F.lpad(text, 5, "0")).otherwise(text)


def zip_centroids(geolocation: DataFrame, digits: int = 5) -> DataFrame:
    """Mean coordinates per zip area over distinct in-country points of valid five-digit prefixes.

    ``digits`` = 5 gives one row per prefix, 3 one row per three-digit area.
    Repeated rows are removed first so a repeated point carries no extra
    weight.  The result has at most 10 ** ``digits`` rows whatever the size of
    the geolocation table.
    """
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    inside = (lat.between(*COUNTRY_LAT) & lng.between(*COUNTRY_LNG))
    points = (geolocation.where(inside)
              .select(zip_prefix("geolocation_zip_code_prefix").alias("zip_prefix"),
                      lat.alias("lat"), lng.alias("lng"))
              .where(F.col("zip_prefix").rlike(FIVE_DIGITS))
              .distinct())
    return (points.groupBy(F.substring("zip_prefix", 1, digits).alias("zip_prefix"))
            .agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng")))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    dlat = F.radians(lat2) - F.radians(lat1)
    dlng = F.radians(lng2) - F.radians(lng1)
    a = (F.sin(dlat / 2) ** 2
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(dlng / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))


def seller_customer_distance(orders: DataFrame, customers: DataFrame, items: DataFrame,
                             sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Shipments and mean distance in km from seller to customer, per (seller_state, customer_state).

    A shipment is a distinct (active order, seller, customer account) triple.
    Its distance runs between the seller's and the customer's locations,
    rounded to metres.  A location is the mean of the zip prefix's points, or,
    when the prefix has none, the mean of the points of its three-digit area.
    Shipments whose seller or customer cannot be located count in
    ``shipments`` but not in the mean.
    States are kept as stored (a NULL state is its own group); sellers and
    customers without a row drop out with their shipments.

    Orders, lines and customers are reduced to distinct keys before they are
    joined, so repeated or revised rows never multiply shipments.  Shipments
    are then counted per (states, seller zip, customer zip), so the centroid
    lookups and the distance run once per zip pair, not once per shipment; the
    mean is rebuilt exactly from those counts.  The zip centroids have a fixed
    upper bound of 100,000 rows (areas: 1,000), so they are broadcast; each is
    built once and serves both the seller and the customer lookup.
    """
    active = (orders.where(is_active("order_status"))
              .select("order_id", "customer_id").distinct())
    pairs = items.select("order_id", "seller_id").distinct()
    accounts = customers.select(
        "customer_id", "customer_state",
        zip_prefix("customer_zip_code_prefix").alias("customer_zip")).distinct()
    places = sellers.select(
        "seller_id", "seller_state",
        zip_prefix("seller_zip_code_prefix").alias("seller_zip")).distinct()
    shipments = (pairs.join(active, "order_id", "inner")
                 .join(accounts, "customer_id", "inner")
                 .join(places, "seller_id", "inner"))
    per_zip_pair = shipments.groupBy(
        "seller_state", "customer_state", "seller_zip", "customer_zip").agg(
        F.count(F.lit(1)).alias("n"))
    # Seller and customer lookups share each broadcast relation, so Spark builds it once.
    prefixes = F.broadcast(zip_centroids(geolocation, 5))
    areas = F.broadcast(zip_centroids(geolocation, 3))

    def area(zip_column: str) -> Column:
        column = F.col(f"z.{zip_column}")
        return F.when(column.rlike(FIVE_DIGITS), F.substring(column, 1, 3))

    def place(prefix: str, area_alias: str, axis: str) -> Column:
        return F.when(F.col(f"{prefix}.zip_prefix").isNotNull(), F.col(f"{prefix}.{axis}")) \
            .otherwise(F.col(f"{area_alias}.{axis}"))

    located = (per_zip_pair.alias("z")
               .join(prefixes.alias("s"), F.col("z.seller_zip") == F.col("s.zip_prefix"), "left")
               .join(prefixes.alias("c"), F.col("z.customer_zip") == F.col("c.zip_prefix"), "left")
               .join(areas.alias("sa"), area("seller_zip") == F.col("sa.zip_prefix"), "left")
               .join(areas.alias("ca"), area("customer_zip") == F.col("ca.zip_prefix"), "left")
               .select("z.*",
                       place("s", "sa", "lat").alias("s_lat"), place("s", "sa", "lng").alias("s_lng"),
                       place("c", "ca", "lat").alias("c_lat"), place("c", "ca", "lng").alias("c_lng")))
    distance = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    known = F.col("distance_km").isNotNull()
    totals = (located.withColumn("distance_km", distance.cast("decimal(12,3)"))
              .groupBy("seller_state", "customer_state")
              .agg(F.sum("n").alias("shipments"),
                   F.sum(F.when(known, F.col("n")).otherwise(0)).alias("located_shipments"),
                   F.sum(F.col("distance_km") * F.col("n")).alias("total_km")))
    # Same value and rounding as avg() over the shipments: one HALF_UP rounding to 7 places.
    mean = (F.col("total_km").cast("decimal(30,3)")
            / F.col("located_shipments").cast("decimal(20,0)")).cast("decimal(16,7)")
    return totals.select("seller_state", "customer_state", "shipments", "located_shipments",
                         F.when(F.col("located_shipments") > 0, mean).alias("avg_distance_km"))


def state_freight_share(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Freight against goods value per customer state and local purchase month.

    Over priced item lines of active orders (exact copies of a line count
    once; a NULL freight counts as 0): lines, total price, total freight and
    freight_share = freight / (price + freight), NULL when that sum is 0.
    An order's month is that of its earliest active purchase time (NULL when it
    has none) and its state that of its customer account (the smallest account
    id if its active rows disagree); lines of orders whose account has no
    customer row drop out.

    Orders are reduced to one row per order and customers to distinct accounts
    before the join, so revised or repeated rows never multiply lines; the
    aggregate is partial on the map side, so a large state is summed in every
    task before the shuffle.
    """
    per_order = (orders.where(is_active("order_status"))
                 .groupBy("order_id")
                 .agg(F.min("order_purchase_timestamp").alias("purchased_at"),
                      F.min("customer_id").alias("customer_id")))
    accounts = customers.select("customer_id", "customer_state").distinct()
    lines = (items.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                          "freight_value").distinct()
             .where(F.col("price").isNotNull()))
    joined = (lines.join(per_order, "order_id", "inner")
              .join(accounts, "customer_id", "inner"))
    month = F.trunc(local_date("purchased_at"), "month").alias("purchase_month")
    totals = joined.groupBy("customer_state", month).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("total_price"),
        F.sum(F.coalesce(F.col("freight_value"), F.lit(0))).alias("total_freight"))
    whole = F.col("total_price") + F.col("total_freight")
    share = (F.col("total_freight") / whole).cast("decimal(20,6)")  # above 1 where prices are negative
    return totals.select("customer_state", "purchase_month", "lines", "total_price",
                         "total_freight", F.when(whole != 0, share).alias("freight_share"))


def _hours_between(start: str, end: str) -> Column:
    """Hours from ``start`` to ``end`` (UTC, without a zone), to the second; NULL if either is."""
    return (F.col(end) - F.col(start)).cast("interval second").cast("long") / 3600.0


def _local_day(utc: str) -> Column:
    """Local calendar date of a UTC time without a zone."""
    return local_date(F.convert_timezone(F.lit("UTC"), F.lit(LOCAL_TZ), F.col(utc)))


def monthly_order_funnel(orders_raw: DataFrame, source_tz: str,
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per local purchase month: orders reaching each lifecycle step and median hours to it.

    Every order counts once, whatever its status.  Its rows are merged first
    (a revised row may fill times the older one lacked): the earliest purchase
    time and the latest approval, carrier hand-over and delivery times.  Steps:
    approved, handed to the carrier, delivered, and delivered on time (local
    delivery date not after the local estimated date).  The medians of hours
    from purchase to approval and to delivery are approximate
    (``percentile_approx``, rank error at most 1 / ``accuracy`` of the count);
    orders without a purchase time form the NULL month.  Hours are taken between
    UTC times, so a change to or from daylight saving time adds none.

    The merge is one aggregate per order; the monthly aggregate is partial on
    the map side (counts and mergeable quantile sketches), so a busy month is
    never gathered in one task.
    """
    def utc(name: str) -> Column:
        return to_local_timestamp(name, source_tz, "UTC")

    merged = orders_raw.groupBy("order_id").agg(
        F.min(utc("order_purchase_timestamp")).alias("purchased"),
        F.max(utc("order_approved_at")).alias("approved"),
        F.max(utc("order_delivered_carrier_date")).alias("carrier"),
        F.max(utc("order_delivered_customer_date")).alias("delivered"),
        F.max(utc("order_estimated_delivery_date")).alias("estimated"))
    on_time = _local_day("delivered") <= _local_day("estimated")
    to_approve = _hours_between("purchased", "approved")
    to_deliver = _hours_between("purchased", "delivered")
    return (merged.groupBy(F.trunc(_local_day("purchased"), "month").alias("purchase_month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("approved").alias("approved_orders"),
                 F.count("carrier").alias("carrier_orders"),
                 F.count("delivered").alias("delivered_orders"),
                 F.count_if(on_time).alias("on_time_orders"),
                 F.percentile_approx(to_approve, 0.5, accuracy).alias("median_hours_to_approve"),
                 F.percentile_approx(to_deliver, 0.5, accuracy).alias("median_hours_to_deliver")))


def monthly_sales(items_orders: DataFrame) -> DataFrame:
    """Sales per local purchase month over the item lines of active orders.

    Reads the rows of ``int_order_items_join_orders`` as the marts do (an
    order listed twice counts its lines twice).  Per month: distinct orders,
    lines, goods value (prices), freight, revenue (price plus freight, where a
    line without a price adds nothing, as in fact_product_performance) and the
    average order value, revenue / orders rounded to cents.
    """
    revenue = F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0))
    totals = (items_orders
              .groupBy(F.trunc("order_purchase_date", "month").alias("purchase_month"))
              .agg(F.countDistinct("order_id").alias("orders"),
                   F.count(F.lit(1)).alias("lines"),
                   F.sum("price").alias("goods_value"),
                   F.sum("freight_value").alias("freight_value"),
                   F.sum(revenue).alias("revenue")))
    return totals.select(
        "purchase_month", "orders", "lines", "goods_value", "freight_value", "revenue",
        (F.col("revenue") / F.col("orders")).cast("decimal(20,2)").alias("avg_order_value"))


def _distinct_lines(items: DataFrame) -> DataFrame:
    """Item lines without their copies."""
    return items.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                        "freight_value").distinct()


def customer_lifetime_value(orders_customers: DataFrame, items: DataFrame) -> DataFrame:
    """Per person: active orders, first and last local purchase date, item lines and their value.

    A person is a customer_unique_id reached through its accounts' active
    orders.  Distinct item lines meet distinct (order, person) pairs, so copies
    of a line, an order or an account count once; a person whose orders have no
    lines keeps 0 lines and a NULL value.

    Both sides are aggregated per person before they meet, so the final join
    is one-to-one on a key both aggregates are already partitioned by; a person
    with a very large history is summed map-side first.
    """
    persons = orders_customers.groupBy("customer_unique_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.min("order_purchase_date").alias("first_purchase_date"),
        F.max("order_purchase_date").alias("last_purchase_date"))
    owners = orders_customers.select("order_id", "customer_unique_id").distinct()
    spent = (_distinct_lines(items)
             .join(owners, "order_id", "inner")
             .groupBy("customer_unique_id")
             .agg(F.count(F.lit(1)).alias("item_lines"), F.sum("price").alias("item_value")))
    joined = persons.join(spent, "customer_unique_id", "left")
    return joined.select("customer_unique_id", "orders", "first_purchase_date",
                         "last_purchase_date",
                         F.coalesce(F.col("item_lines"), F.lit(0)).alias("item_lines"),
                         "item_value")


def review_response_times(reviews: DataFrame, source_tz: str,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per local month of review creation: reviews, low and commented ones, and answer times.

    One row per review id (a review covering several orders, or a copied row,
    counts once): created at its earliest creation time and answered at its
    earliest answer time, both read in ``source_tz``; months are local, hours
    are taken between UTC times.  A review is low when any of its rows scores 1 or 2 and commented
    when any holds a non-empty message.  answered_within_day counts answers at
    most 24 hours after creation; the median of hours to answer is approximate
    (``percentile_approx``, rank error at most 1 / ``accuracy`` of the count).

    The per-review merge is one aggregate; the monthly aggregate is partial on
    the map side, so a busy month is never gathered in one task.
    """
    per_review = reviews.groupBy("review_id").agg(
        F.min(to_local_timestamp("review_creation_date", source_tz, "UTC")).alias("created"),
        F.min(to_local_timestamp("review_answer_timestamp", source_tz, "UTC")).alias("answered"),
        F.max(F.col("review_score") <= 2).alias("low"),
        F.max(F.length("review_comment_message") > 0).alias("commented"))
    hours = _hours_between("created", "answered")
    return (per_review
            .groupBy(F.trunc(_local_day("created"), "month").alias("creation_month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(F.col("low")).alias("low_reviews"),
                 F.count_if(F.col("commented")).alias("commented_reviews"),
                 F.count_if(hours <= 24).alias("answered_within_day"),
                 F.percentile_approx(hours, 0.5, accuracy).alias("median_hours_to_answer")))


# Expected-result SQL (DuckDB) over the raw tables, used by the tests.
PAYMENT_TYPE_SUMMARY_SQL = """
SELECT payment_type, count(*) AS payment_rows, count(DISTINCT order_id) AS cnt_distinct_order,
  CAST(sum(CAST(payment_value AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_payment_value
FROM market_payments GROUP BY payment_type
"""

SELLER_STATE_PERFORMANCE_SQL = f"""
WITH s AS ({INT_ORDER_ITEMS_SALES_SQL})
SELECT m.seller_state, CAST(sum(s.price) AS DECIMAL(20,2)) AS total_sales_value,
  count(DISTINCT s.seller_id) AS cnt_distinct_seller, count(DISTINCT s.order_id) AS cnt_distinct_order
FROM s JOIN market_sellers m ON s.seller_id = m.seller_id
GROUP BY m.seller_state
"""

REPEAT_BUYER_COUNTS_SQL = f"""
WITH oc AS ({INT_ORDERS_JOIN_CUSTOMERS_SQL}),
p AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n FROM oc GROUP BY 1)
SELECT n AS orders_per_person, count(*) AS persons FROM p GROUP BY n
"""

SELLER_DELIVERY_SCORECARD_SQL = f"""
WITH o AS ({STG_ORDERS_SQL}),
d AS (SELECT DISTINCT order_id, CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
        CAST(order_delivered_customer_date AS DATE)) AS BIGINT) AS delay_days
      FROM o WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
i AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value
      FROM ({STG_ORDER_ITEMS_SQL})),
l AS (SELECT i.seller_id, i.order_id, d.delay_days FROM i JOIN d
      ON i.order_id = d.order_id),
g AS (SELECT seller_id, count(DISTINCT order_id) AS delivered_orders,
        count(DISTINCT CASE WHEN delay_days > 0 THEN order_id END) AS late_orders,
        sum(delay_days) AS s, count(delay_days) AS n
      FROM l GROUP BY seller_id)
SELECT seller_id, delivered_orders, late_orders,
  CAST(CAST((2 * late_orders * 1000000 + delivered_orders) // (2 * delivered_orders) AS DECIMAL(38,0))
       * 0.000001 AS DECIMAL(7,6)) AS late_share,
  CAST(CAST(sign(s) * ((2 * abs(s) * 1000000 + n) // (2 * n)) AS DECIMAL(38,0))
       * 0.000001 AS DECIMAL(25,6)) AS avg_delay_days
FROM g
"""

CATEGORY_REVIEW_SCORES_SQL = f"""
WITH p AS ({STG_PRODUCTS_SQL}),
pairs AS (SELECT DISTINCT review_id, order_id, review_score FROM market_reviews),
cats AS (SELECT DISTINCT i.order_id, p.product_category_name AS category
         FROM market_order_items i JOIN p ON i.product_id = p.product_id
         WHERE p.product_category_name IS NOT NULL),
s AS (SELECT c.category, r.review_score, CASE WHEN r.review_score <= 2 THEN 1 ELSE 0 END AS low
      FROM pairs r JOIN cats c ON r.order_id = c.order_id),
g AS (SELECT category, count(*) AS n_reviews, sum(review_score) AS s, count(review_score) AS n,
        sum(low) AS s_low FROM s GROUP BY category)
SELECT category, n_reviews,
  CAST(CAST(sign(s) * ((2 * abs(s) * 1000000 + n) // (2 * n)) AS DECIMAL(38,0))
       * 0.000001 AS DECIMAL(25,6)) AS avg_score,
  CAST(CAST(sign(s_low) * ((2 * abs(s_low) * 1000000 + n_reviews) // (2 * n_reviews)) AS DECIMAL(38,0))
       * 0.000001 AS DECIMAL(25,6)) AS low_share
FROM g
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH oc AS ({INT_ORDERS_JOIN_CUSTOMERS_SQL}),
p AS (SELECT DISTINCT customer_unique_id,
        CAST(date_trunc('month', order_purchase_date) AS DATE) AS m
      FROM oc WHERE order_purchase_date IS NOT NULL),
f AS (SELECT customer_unique_id, min(m) AS c FROM p GROUP BY 1),
g AS (SELECT f.c AS cohort_month,
        CAST((year(p.m) - year(f.c)) * 12 + month(p.m) - month(f.c) AS INTEGER) AS months_since,
        count(*) AS active_persons
      FROM p JOIN f ON p.customer_unique_id = f.customer_unique_id GROUP BY 1, 2),
s AS (SELECT cohort_month, active_persons AS cohort_persons FROM g WHERE months_since = 0)
SELECT g.cohort_month, g.months_since, s.cohort_persons, g.active_persons,
  CAST(CAST((2 * g.active_persons * 1000000 + s.cohort_persons) // (2 * s.cohort_persons)
       AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(7,6)) AS retention
FROM g JOIN s ON g.cohort_month = s.cohort_month
"""

PAYMENT_INSTALLMENT_PROFILE_SQL = f"""
WITH o AS ({STG_ORDERS_SQL}),
op AS (SELECT order_id, min(order_purchase_timestamp) AS purchased_at FROM o GROUP BY order_id),
p AS (SELECT order_id, payment_sequential, payment_type, payment_installments,
        CAST(payment_value AS DECIMAL(10,2)) AS payment_value
      FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments,
              payment_value FROM market_payments)),
j AS (SELECT p.*, CAST(date_trunc('month', CAST(op.purchased_at AS DATE)) AS DATE) AS purchase_month
      FROM p LEFT JOIN op ON p.order_id = op.order_id),
g AS (SELECT payment_type, purchase_month, payment_installments, count(*) AS payments,
        count(DISTINCT order_id) AS cnt_distinct_order,
        CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value
      FROM j GROUP BY 1, 2, 3),
t AS (SELECT *, sum(payments) OVER (PARTITION BY payment_type, purchase_month) AS month_total
      FROM g)
SELECT payment_type, purchase_month, payment_installments, payments, cnt_distinct_order,
  total_value,
  CAST(CAST((2 * payments * 1000000 + month_total) // (2 * month_total) AS DECIMAL(38,0))
       * 0.000001 AS DECIMAL(7,6)) AS payment_share
FROM t
"""

SELLER_REVIEW_SCORES_SQL = f"""
WITH i AS ({STG_ORDER_ITEMS_SQL}),
t AS (SELECT DISTINCT review_id, order_id, review_score FROM market_reviews),
p AS (SELECT DISTINCT order_id, seller_id FROM i),
s AS (SELECT p.seller_id, t.review_score, CASE WHEN t.review_score <= 2 THEN 1 ELSE 0 END AS low
      FROM t JOIN p ON t.order_id = p.order_id),
g AS (SELECT seller_id, count(*) AS n_reviews, sum(review_score) AS s, count(review_score) AS n,
        sum(low) AS s_low FROM s GROUP BY seller_id)
SELECT seller_id, n_reviews,
  CAST(CAST(sign(s) * ((2 * abs(s) * 1000000 + n) // (2 * n)) AS DECIMAL(38,0))
       * 0.000001 AS DECIMAL(25,6)) AS avg_score,
  CAST(CAST(sign(s_low) * ((2 * abs(s_low) * 1000000 + n_reviews) // (2 * n_reviews)) AS DECIMAL(38,0))
       * 0.000001 AS DECIMAL(25,6)) AS low_share
FROM g
"""

SELLER_CUSTOMER_DISTANCE_SQL = f"""
WITH o AS ({STG_ORDERS_SQL}), c AS ({STG_CUSTOMERS_SQL}), i AS ({STG_ORDER_ITEMS_SQL}),
active AS (SELECT DISTINCT order_id, customer_id FROM o
           WHERE order_status IN ('shipped', 'approved', 'delivered')),
pairs AS (SELECT DISTINCT order_id, seller_id FROM i),
accounts AS (SELECT DISTINCT customer_id, customer_state,
               CASE WHEN length(CAST(customer_zip_code_prefix AS VARCHAR)) < 5 THEN lpad(CAST(customer_zip_code_prefix AS VARCHAR), 5, '0') ELSE CAST(customer_zip_code_prefix AS VARCHAR) END AS customer_zip FROM c),
places AS (SELECT DISTINCT seller_id, seller_state,
             CASE WHEN length(CAST(seller_zip_code_prefix AS VARCHAR)) < 5 THEN lpad(CAST(seller_zip_code_prefix AS VARCHAR), 5, '0') ELSE CAST(seller_zip_code_prefix AS VARCHAR) END AS seller_zip FROM market_sellers),
pts AS (SELECT DISTINCT CASE WHEN length(CAST(geolocation_zip_code_prefix AS VARCHAR)) < 5 THEN lpad(CAST(geolocation_zip_code_prefix AS VARCHAR), 5, '0') ELSE CAST(geolocation_zip_code_prefix AS VARCHAR) END AS z,
          geolocation_lat AS lat, geolocation_lng AS lng
        FROM market_geolocation
        WHERE geolocation_lat BETWEEN -34.0 AND 6.0 AND geolocation_lng BETWEEN -74.0 AND -34.0),
cen AS (SELECT z, avg(lat) AS lat, avg(lng) AS lng FROM pts
        WHERE regexp_full_match(z, '[0-9]{{5}}') GROUP BY z),
ar AS (SELECT substr(z, 1, 3) AS a, avg(lat) AS lat, avg(lng) AS lng FROM pts
       WHERE regexp_full_match(z, '[0-9]{{5}}') GROUP BY 1),
sh AS (SELECT pl.seller_state, a.customer_state, a.customer_zip, pl.seller_zip
       FROM pairs p JOIN active ac ON p.order_id = ac.order_id
       JOIN accounts a ON ac.customer_id = a.customer_id
       JOIN places pl ON p.seller_id = pl.seller_id),
loc AS (SELECT sh.seller_state, sh.customer_state,
          CASE WHEN sc.z IS NOT NULL THEN sc.lat ELSE sa.lat END AS s_lat,
          CASE WHEN sc.z IS NOT NULL THEN sc.lng ELSE sa.lng END AS s_lng,
          CASE WHEN cc.z IS NOT NULL THEN cc.lat ELSE ca.lat END AS c_lat,
          CASE WHEN cc.z IS NOT NULL THEN cc.lng ELSE ca.lng END AS c_lng
        FROM sh LEFT JOIN cen sc ON sh.seller_zip = sc.z LEFT JOIN cen cc ON sh.customer_zip = cc.z
        LEFT JOIN ar sa ON regexp_full_match(sh.seller_zip, '[0-9]{{5}}')
                       AND substr(sh.seller_zip, 1, 3) = sa.a
        LEFT JOIN ar ca ON regexp_full_match(sh.customer_zip, '[0-9]{{5}}')
                       AND substr(sh.customer_zip, 1, 3) = ca.a),
d AS (SELECT seller_state, customer_state,
        CAST(2 * 6371.0 * asin(sqrt(
          sin((radians(c_lat) - radians(s_lat)) / 2) ^ 2
          + cos(radians(s_lat)) * cos(radians(c_lat))
            * sin((radians(c_lng) - radians(s_lng)) / 2) ^ 2)) AS DECIMAL(12,3)) AS km
      FROM loc),
g AS (SELECT seller_state, customer_state, count(*) AS shipments, count(km) AS located_shipments,
        CAST(sum(km) * 1000 AS HUGEINT) AS s, count(km) AS n
      FROM d GROUP BY 1, 2)
SELECT seller_state, customer_state, shipments, located_shipments,
  CASE WHEN n = 0 THEN NULL ELSE
    CAST(CAST(sign(s) * ((2 * abs(s) * 10000 + n) // (2 * n)) AS DECIMAL(38,0))
         * 0.0000001 AS DECIMAL(16,7)) END AS avg_distance_km
FROM g
"""

STATE_FREIGHT_SHARE_SQL = f"""
WITH o AS ({STG_ORDERS_SQL}), c AS ({STG_CUSTOMERS_SQL}), i AS ({STG_ORDER_ITEMS_SQL}),
po AS (SELECT order_id, min(order_purchase_timestamp) AS purchased_at,
         min(customer_id) AS customer_id
       FROM o WHERE order_status IN ('shipped', 'approved', 'delivered') GROUP BY order_id),
acc AS (SELECT DISTINCT customer_id, customer_state FROM c),
l AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value
      FROM i WHERE price IS NOT NULL),
j AS (SELECT acc.customer_state,
        CAST(date_trunc('month', CAST(po.purchased_at AS DATE)) AS DATE) AS purchase_month,
        l.price, coalesce(l.freight_value, 0) AS freight
      FROM l JOIN po ON l.order_id = po.order_id JOIN acc ON po.customer_id = acc.customer_id),
g AS (SELECT customer_state, purchase_month, count(*) AS lines,
        CAST(sum(price) AS DECIMAL(20,2)) AS total_price,
        CAST(sum(freight) AS DECIMAL(21,2)) AS total_freight
      FROM j GROUP BY 1, 2)
SELECT customer_state, purchase_month, lines, total_price, total_freight,
  CASE WHEN total_price + total_freight = 0 THEN NULL ELSE
    CAST(CAST(sign(total_freight * (total_price + total_freight))
         * ((2 * abs(CAST(total_freight * 100 AS HUGEINT)) * 1000000
             + abs(CAST((total_price + total_freight) * 100 AS HUGEINT)))
            // (2 * abs(CAST((total_price + total_freight) * 100 AS HUGEINT)))) AS DECIMAL(38,0))
         * 0.000001 AS DECIMAL(20,6)) END AS freight_share
FROM g
"""

MONTHLY_SALES_SQL = f"""
WITH j AS ({INT_ORDER_ITEMS_JOIN_ORDERS_SQL}),
g AS (SELECT CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month,
        count(DISTINCT order_id) AS orders, count(*) AS lines,
        CAST(sum(price) AS DECIMAL(20,2)) AS goods_value,
        CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight_value,
        CAST(sum(price + coalesce(freight_value, 0)) AS DECIMAL(23,2)) AS revenue
      FROM j GROUP BY 1)
SELECT purchase_month, orders, lines, goods_value, freight_value, revenue,
  CASE WHEN revenue IS NULL THEN NULL ELSE
    CAST(CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + orders) // (2 * orders))
         AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_order_value
FROM g
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH oc AS ({INT_ORDERS_JOIN_CUSTOMERS_SQL}), i AS ({STG_ORDER_ITEMS_SQL}),
p AS (SELECT customer_unique_id, count(DISTINCT order_id) AS orders,
        min(order_purchase_date) AS first_purchase_date,
        max(order_purchase_date) AS last_purchase_date
      FROM oc GROUP BY 1),
ow AS (SELECT DISTINCT order_id, customer_unique_id FROM oc),
l AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value FROM i),
s AS (SELECT ow.customer_unique_id, count(*) AS item_lines,
        CAST(sum(l.price) AS DECIMAL(20,2)) AS item_value
      FROM l JOIN ow ON l.order_id = ow.order_id GROUP BY 1)
SELECT p.customer_unique_id, p.orders, p.first_purchase_date, p.last_purchase_date,
  coalesce(s.item_lines, 0) AS item_lines, s.item_value
FROM p LEFT JOIN s ON p.customer_unique_id = s.customer_unique_id
"""
