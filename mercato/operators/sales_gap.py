"""Why the seller mart and the product mart report different sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import is_active

AMOUNT = "decimal(23,2)"


def mart_sales_gap(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """What each reason adds to product revenue less seller sales, for each seller.

    Takes staged tables.  The seller mart counts the price of every priced line.  The product
    mart leaves out lines without an active order or a category, adds freight, and counts a line
    again for each further row of its order.  All amounts add up to the gap between the marts.
    """
    matches = orders.groupBy("order_id").agg(F.count_if(is_active()).alias("matches"))
    sorted_products = products.where("product_category_name IS NOT NULL").select("product_id", F.lit(True).alias("sorted"))
    freight = F.coalesce("freight_value", F.lit(0)).cast(AMOUNT)
    price = F.col("price").cast(AMOUNT)

    def reason(name: str, amount: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("reason"), amount.cast(AMOUNT).alias("amount"))

    again = reason("repeated order", (price + freight) * (F.col("matches") - 1).cast("decimal(10,0)"))
    reasons = (F.when(F.col("matches").isNull(), F.array(reason("no order", -price)))
               .when(F.col("matches") == 0, F.array(reason("inactive order", -price)))
               .when(F.col("sorted").isNull(), F.array(reason("no category", -price)))
               .when(F.col("matches") > 1, F.array(reason("freight", freight), again))
               .otherwise(F.array(reason("freight", freight))))
    lines = items.where("price IS NOT NULL").join(matches, "order_id", "left").join(sorted_products, "product_id", "left")
    return lines.select("seller_id", F.inline(reasons)).groupBy("seller_id", "reason").agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum("amount").cast(AMOUNT).alias("amount"))
