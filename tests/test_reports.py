"""Buyer cohorts and installment profiles on hand-made rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercato.operators.reports import customer_cohort_retention, payment_installment_profile

D = dt.date


def test_cohort_retention_by_hand(spark):
    rows = [
        ("u1", D(2018, 1, 5)), ("u1", D(2018, 1, 20)), ("u1", D(2018, 3, 2)),
        ("u2", D(2018, 1, 31)), ("u2", D(2018, 2, 1)),
        ("u3", D(2018, 2, 10)), ("u3", D(2018, 2, 10)),
        ("u4", None),
        ("u5", None), ("u5", D(2018, 3, 15)),
        ("u6", D(2017, 12, 31)), ("u6", D(2018, 1, 1)),
    ]
    orders = spark.createDataFrame(rows, "customer_unique_id string, order_purchase_date date")
    got = sorted(tuple(r) for r in customer_cohort_retention(orders).collect())
    one, half = Decimal("1.000000"), Decimal("0.500000")
    assert got == [
        (D(2017, 12, 1), 0, 1, 1, one), (D(2017, 12, 1), 1, 1, 1, one),
        (D(2018, 1, 1), 0, 2, 2, one), (D(2018, 1, 1), 1, 2, 1, half),
        (D(2018, 1, 1), 2, 2, 1, half),
        (D(2018, 2, 1), 0, 1, 1, one),
        (D(2018, 3, 1), 0, 1, 1, one),
    ]


def test_payment_installment_profile_by_hand(spark):
    payments = spark.createDataFrame([
        ("o1", 1, "credit_card", 3, 10.0),
        ("o1", 1, "credit_card", 3, 10.0),   # an exact copy counts once
        ("o1", 2, "voucher", 1, 5.0),
        ("o2", 1, "credit_card", 3, 20.5),
        ("o2", 2, "credit_card", 1, 4.0),
        ("o3", 1, "credit_card", 1, 7.25),   # order without a purchase time
        ("o9", 1, "boleto", 0, 1.0),         # order without an order row
    ], "order_id string, payment_sequential bigint, payment_type string, "
       "payment_installments bigint, payment_value double")
    orders = spark.createDataFrame([
        ("o1", dt.datetime(2018, 1, 5, 10)),
        ("o1", dt.datetime(2017, 12, 31, 23)),  # a revised row: the earliest time wins
        ("o2", dt.datetime(2018, 1, 31, 23)),
        ("o3", None),
    ], "order_id string, order_purchase_timestamp timestamp_ntz")
    got = sorted((tuple(r) for r in payment_installment_profile(payments, orders).collect()),
                 key=lambda r: (r[0], str(r[1]), r[2]))
    assert got == [
        ("boleto", None, 0, 1, 1, Decimal("1.00"), Decimal("1.000000")),
        ("credit_card", D(2017, 12, 1), 3, 1, 1, Decimal("10.00"), Decimal("1.000000")),
        ("credit_card", D(2018, 1, 1), 1, 1, 1, Decimal("4.00"), Decimal("0.500000")),
        ("credit_card", D(2018, 1, 1), 3, 1, 1, Decimal("20.50"), Decimal("0.500000")),
        ("credit_card", None, 1, 1, 1, Decimal("7.25"), Decimal("1.000000")),
        ("voucher", D(2017, 12, 1), 1, 1, 1, Decimal("5.00"), Decimal("1.000000")),
    ]


def test_seller_review_scores_by_hand(spark):
    from mercato.operators.reports import seller_review_scores

    reviews = spark.createDataFrame([
        ("r1", "o1", 5), ("r1", "o1", 5),   # an exact copy counts once
        ("r2", "o2", 1),
        ("r3", "o2", 4),                    # a second review of the same order
        ("r4", "o9", 2),                    # an order without lines
    ], "review_id string, order_id string, review_score bigint")
    items = spark.createDataFrame([
        ("o1", "s1"), ("o1", "s1"),         # two lines of one seller count once
        ("o2", "s1"), ("o2", "s2"),
    ], "order_id string, seller_id string")
    got = sorted(tuple(r) for r in seller_review_scores(reviews, items).collect())
    assert got == [
        ("s1", 3, Decimal("3.333333"), Decimal("0.333333")),
        ("s2", 2, Decimal("2.500000"), Decimal("0.500000")),
    ]


def test_seller_customer_distance_against_brute_force(spark):
    import math

    from mercato.operators.reports import seller_customer_distance

    geolocation = spark.createDataFrame([
        ("01001", -23.55, -46.63, "sao paulo", "SP"),
        ("01001", -23.55, -46.63, "sao paulo", "SP"),   # a repeat carries no extra weight
        ("01001", -23.57, -46.65, "sao paulo", "SP"),
        ("01001", 38.7, -9.1, "lisboa", "SP"),          # outside the country: ignored
        ("20010", -22.90, -43.17, "rio de janeiro", "RJ"),
        ("30110", -19.92, -43.94, "belo horizonte", "MG"),
    ], "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
       "geolocation_city string, geolocation_state string")
    sellers = spark.createDataFrame([
        ("s1", "01001", "sao paulo", "SP"),
        ("s2", "99999", "nowhere", "RS"),               # zip not located
    ], "seller_id string, seller_zip_code_prefix string, seller_city string, "
       "seller_state string")
    customers = spark.createDataFrame([
        ("c1", "u1", 20010, "rio de janeiro", "RJ"),
        ("c2", "u2", 30110, "belo horizonte", "MG"),
        ("c3", "u3", 1001, "sao paulo", "SP"),          # lost its leading zero
    ], "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
       "customer_city string, customer_state string")
    orders = spark.createDataFrame([
        ("o1", "c1", "delivered"), ("o1", "c1", "shipped"),   # two versions: one shipment
        ("o2", "c2", "delivered"),
        ("o3", "c3", "approved"),
        ("o4", "c1", "canceled"),                              # not active
    ], "order_id string, customer_id string, order_status string")
    items = spark.createDataFrame([
        ("o1", "s1"), ("o1", "s1"), ("o1", "s2"), ("o2", "s1"), ("o3", "s1"), ("o4", "s1"),
    ], "order_id string, seller_id string")
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in
           seller_customer_distance(orders, customers, items, sellers, geolocation).collect()}

    def km(a, b):
        (lat1, lng1), (lat2, lng2) = a, b
        dlat, dlng = math.radians(lat2 - lat1), math.radians(lng2 - lng1)
        h = (math.sin(dlat / 2) ** 2
             + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(dlng / 2) ** 2)
        return Decimal(str(round(2 * 6371.0 * math.asin(math.sqrt(h)), 3)))

    sp, rj, mg = (-23.56, -46.64), (-22.90, -43.17), (-19.92, -43.94)
    assert set(got) == {("SP", "RJ"), ("RS", "RJ"), ("SP", "MG"), ("SP", "SP")}
    assert got[("RS", "RJ")] == (1, 0, None)
    for key, point in ((("SP", "RJ"), rj), (("SP", "MG"), mg)):
        shipments, located, mean = got[key]
        assert (shipments, located) == (1, 1)
        assert abs(mean - km(sp, point)) <= Decimal("0.001")
    assert got[("SP", "SP")] == (1, 1, Decimal("0E-7"))


def test_state_freight_share_by_hand(spark):
    from mercato.operators.reports import state_freight_share

    money = "decimal(10,2)"
    items = spark.createDataFrame([
        ("o1", 1, "p1", "s1", Decimal("10.00"), Decimal("2.00")),
        ("o1", 1, "p1", "s1", Decimal("10.00"), Decimal("2.00")),   # an exact copy counts once
        ("o1", 2, "p2", "s1", Decimal("5.00"), None),               # NULL freight counts as 0
        ("o1", 3, "p3", "s1", None, Decimal("9.00")),               # unpriced: left out
        ("o2", 1, "p1", "s2", Decimal("0.00"), Decimal("0.00")),
        ("o3", 1, "p1", "s2", Decimal("3.00"), Decimal("1.00")),    # canceled order
    ], f"order_id string, order_item_id bigint, product_id string, seller_id string, "
       f"price {money}, freight_value {money}")
    orders = spark.createDataFrame([
        ("o1", "c1", "shipped", dt.datetime(2018, 2, 1, 10)),
        ("o1", "c1", "delivered", dt.datetime(2018, 1, 31, 23)),    # earliest time wins
        ("o2", "c2", "delivered", None),
        ("o3", "c1", "canceled", dt.datetime(2018, 1, 5)),
    ], "order_id string, customer_id string, order_status string, "
       "order_purchase_timestamp timestamp_ntz")
    customers = spark.createDataFrame([("c1", "SP"), ("c1", "SP"), ("c2", "RJ")],
                                      "customer_id string, customer_state string")
    got = sorted((tuple(r) for r in state_freight_share(items, orders, customers).collect()),
                 key=lambda r: r[0])
    assert got == [
        ("RJ", None, 1, Decimal("0.00"), Decimal("0.00"), None),
        ("SP", D(2018, 1, 1), 2, Decimal("15.00"), Decimal("2.00"), Decimal("0.117647")),
    ]


def test_monthly_order_funnel_against_brute_force(spark, data_dir):
    """Counts exactly as a plain Python pass; medians within the rank bound of the sketch."""
    import math
    from zoneinfo import ZoneInfo

    from mercato.plans import jobs

    root = f"{data_dir}/odd"
    utc, local = ZoneInfo("UTC"), ZoneInfo("America/Sao_Paulo")
    merged: dict[str, dict] = {}
    for r in spark.read.parquet(f"{root}/market_orders.parquet").collect():
        m = merged.setdefault(r["order_id"], {})
        for key, name, pick in (("p", "order_purchase_timestamp", min),
                                ("a", "order_approved_at", max),
                                ("c", "order_delivered_carrier_date", max),
                                ("d", "order_delivered_customer_date", max),
                                ("e", "order_estimated_delivery_date", max)):
            value = r[name]
            if value is not None:
                value = dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S").replace(tzinfo=utc)
                m[key] = value if m.get(key) is None else pick(m[key], value)
    expected: dict = {}
    for m in merged.values():
        month = m["p"].astimezone(local).date().replace(day=1) if m.get("p") else None
        e = expected.setdefault(month, {"n": 0, "a": 0, "c": 0, "d": 0, "ok": 0,
                                        "ha": [], "hd": []})
        e["n"] += 1
        e["a"] += "a" in m
        e["c"] += "c" in m
        e["d"] += "d" in m
        e["ok"] += "d" in m and "e" in m and m["d"].astimezone(local).date() <= m["e"].astimezone(local).date()
        if "p" in m and "a" in m:
            e["ha"].append((m["a"] - m["p"]).total_seconds() / 3600.0)
        if "p" in m and "d" in m:
            e["hd"].append((m["d"] - m["p"]).total_seconds() / 3600.0)
    rows = jobs.monthly_order_funnel(spark, root).collect()
    assert {r["purchase_month"] for r in rows} == set(expected)
    for r in rows:
        e = expected[r["purchase_month"]]
        assert (r["orders"], r["approved_orders"], r["carrier_orders"], r["delivered_orders"],
                r["on_time_orders"]) == (e["n"], e["a"], e["c"], e["d"], e["ok"])
        for got, values in ((r["median_hours_to_approve"], sorted(e["ha"])),
                            (r["median_hours_to_deliver"], sorted(e["hd"]))):
            if not values:
                assert got is None
                continue
            target = math.ceil(0.5 * len(values))
            slack = max(1, 0.01 * len(values))
            positions = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_monthly_sales_by_hand(spark):
    from mercato.operators.reports import monthly_sales

    money = "decimal(10,2)"
    lines = spark.createDataFrame([
        ("o1", Decimal("10.00"), Decimal("1.00"), D(2018, 1, 3)),
        ("o1", Decimal("10.00"), Decimal("1.00"), D(2018, 1, 3)),   # a repeat counts again
        ("o2", None, Decimal("4.00"), D(2018, 1, 20)),              # no price: no revenue
        ("o3", Decimal("0.01"), None, D(2018, 2, 1)),
    ], f"order_id string, price {money}, freight_value {money}, order_purchase_date date")
    got = sorted(tuple(r) for r in monthly_sales(lines).collect())
    assert got == [
        (D(2018, 1, 1), 2, 3, Decimal("20.00"), Decimal("6.00"), Decimal("22.00"),
         Decimal("11.00")),
        (D(2018, 2, 1), 1, 1, Decimal("0.01"), None, Decimal("0.01"), Decimal("0.01")),
    ]


ITEM_LINES = ("order_id string, order_item_id int, product_id string, seller_id string, "
              "price decimal(10,2), freight_value decimal(10,2)")


def test_delivery_scorecard_counts_copies_once(spark):
    from mercato.operators.reports import seller_delivery_scorecard

    late, early = (dt.datetime(2018, 1, 14), dt.datetime(2018, 1, 10)), (dt.datetime(2018, 1, 8), dt.datetime(2018, 1, 10))
    orders = spark.createDataFrame(
        [("o1", "delivered", *late), ("o1", "delivered", *late), ("o2", "delivered", *early)],
        "order_id string, order_status string, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz")
    lines = spark.createDataFrame([("o1", 1, "p", "s", None, None), ("o2", 1, "p", "s", None, None),
                                   ("o1", 1, "p", "s", None, None)], ITEM_LINES)
    row, = seller_delivery_scorecard(lines, orders).collect()
    assert tuple(row) == ("s", 2, 1, Decimal("0.5"), Decimal("1"))


def test_hours_to_approval_across_a_clock_change(spark):
    """The local clock went back an hour at midnight after 2018-02-17."""
    from mercato.operators.reports import monthly_order_funnel

    orders = spark.createDataFrame(
        [("o", "2018-02-18 00:00:00", "2018-02-18 04:00:00", None, None, None)],
        "order_id string, order_purchase_timestamp string, order_approved_at string, order_delivered_carrier_date string, "
        "order_delivered_customer_date string, order_estimated_delivery_date string")
    row, = monthly_order_funnel(orders, "UTC").collect()
    assert row["median_hours_to_approve"] == 4.0 and row["purchase_month"] == D(2018, 2, 1)


def test_customer_lifetime_value_by_hand(spark):
    from mercato.operators.reports import customer_lifetime_value

    orders_customers = spark.createDataFrame([
        ("o1", "u1", D(2018, 1, 3)), ("o1", "u1", D(2018, 1, 3)),   # a repeated row
        ("o2", "u1", D(2018, 5, 9)),
        ("o3", "u2", D(2018, 2, 1)),                                # no lines
    ], "order_id string, customer_unique_id string, order_purchase_date date")
    lines = spark.createDataFrame([
        ("o1", 1, "p", "s", Decimal("10.00"), None), ("o1", 1, "p", "s", Decimal("10.00"), None),  # repeated
        ("o1", 2, "p", "s", None, None), ("o2", 1, "p", "s", Decimal("2.50"), None),
        ("o9", 1, "p", "s", Decimal("1.00"), None),
    ], ITEM_LINES)
    got = sorted(tuple(r) for r in customer_lifetime_value(orders_customers, lines).collect())
    assert got == [
        ("u1", 2, D(2018, 1, 3), D(2018, 5, 9), 3, Decimal("12.50")),
        ("u2", 1, D(2018, 2, 1), D(2018, 2, 1), 0, None),
    ]


def test_review_response_times_against_brute_force(spark, data_dir):
    """Counts exactly as a plain Python pass over the raw rows; median within the rank bound."""
    import math
    from zoneinfo import ZoneInfo

    from mercato.plans import jobs

    root = f"{data_dir}/odd"
    utc, local = ZoneInfo("UTC"), ZoneInfo("America/Sao_Paulo")

    def moment_of(text):
        if text is None:
            return None
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=utc)

    merged: dict[str, dict] = {}
    for r in spark.read.parquet(f"{root}/market_reviews.parquet").collect():
        m = merged.setdefault(r["review_id"], {"c": None, "a": None, "low": False, "msg": False})
        for key, name in (("c", "review_creation_date"), ("a", "review_answer_timestamp")):
            value = moment_of(r[name])
            if value is not None and (m[key] is None or value < m[key]):
                m[key] = value
        m["low"] |= r["review_score"] is not None and r["review_score"] <= 2
        m["msg"] |= bool(r["review_comment_message"])
    expected: dict = {}
    for m in merged.values():
        month = m["c"].astimezone(local).date().replace(day=1) if m["c"] else None
        e = expected.setdefault(month, {"n": 0, "low": 0, "msg": 0, "day": 0, "h": []})
        e["n"] += 1
        e["low"] += m["low"]
        e["msg"] += m["msg"]
        if m["c"] and m["a"]:
            hours = (m["a"] - m["c"]).total_seconds() / 3600.0
            e["h"].append(hours)
            e["day"] += hours <= 24
    rows = jobs.review_response_times(spark, root).collect()
    assert {r["creation_month"] for r in rows} == set(expected)
    for r in rows:
        e = expected[r["creation_month"]]
        assert (r["reviews"], r["low_reviews"], r["commented_reviews"],
                r["answered_within_day"]) == (e["n"], e["low"], e["msg"], e["day"])
        values = sorted(e["h"])
        if not values:
            assert r["median_hours_to_answer"] is None
            continue
        target = math.ceil(0.5 * len(values))
        positions = [i + 1 for i, v in enumerate(values)
                     if abs(v - r["median_hours_to_answer"]) < 1e-9]
        assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * len(values))


def test_distance_falls_back_to_the_three_digit_area(spark):
    from mercato.operators.reports import seller_customer_distance

    geolocation = spark.createDataFrame([
        ("01001", -23.50, -46.60, "sp", "SP"), ("01009", -23.60, -46.70, "sp", "SP"),
        ("20010", -22.90, -43.17, "rj", "RJ"),
    ], "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
       "geolocation_city string, geolocation_state string")
    sellers = spark.createDataFrame([
        ("s1", "01002", "sp", "SP"),      # no point of its own: area 010 is used
        ("s2", "010020", "sp", "SP"),     # not a five-digit prefix: never located
    ], "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string")
    customers = spark.createDataFrame([("c1", "u1", 20010, "rj", "RJ")],
                                      "customer_id string, customer_unique_id string, "
                                      "customer_zip_code_prefix bigint, customer_city string, "
                                      "customer_state string")
    orders = spark.createDataFrame([("o1", "c1", "delivered"), ("o2", "c1", "delivered")],
                                   "order_id string, customer_id string, order_status string")
    items = spark.createDataFrame([("o1", "s1"), ("o2", "s2")], "order_id string, seller_id string")
    with_area = seller_customer_distance(orders, customers, items, sellers, geolocation)
    got = [tuple(r) for r in with_area.collect()]
    assert len(got) == 1 and got[0][:4] == ("SP", "RJ", 2, 1)
    area_point = spark.createDataFrame([("01002", -23.55, -46.65, "sp", "SP"),
                                        ("20010", -22.90, -43.17, "rj", "RJ")],
                                       geolocation.schema)
    direct = seller_customer_distance(orders, customers, items, sellers, area_point).collect()
    assert abs(got[0][4] - direct[0][4]) <= Decimal("0.001")
