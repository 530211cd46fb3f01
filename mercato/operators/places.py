"""One name for each city, however it is spelled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.names import without_accents


def standardize_city_names(*places: DataFrame) -> DataFrame:
    """``standard_city`` and ``n_rows`` of each ``state`` and ``city`` in the tables (``state``, ``city``).

    Names of a state are one place if they differ in case, accents and white space only.  The
    place takes its most frequent name, and of equally frequent ones the first in code point
    order.  States count in upper case, and rows without one are a state of their own; rows
    without a city are left out.  Spellings are counted first, so names are compared once each.
    """
    rows = reduce(DataFrame.unionByName, [table.select(F.upper("state").alias("state"), "city") for table in places])
    spellings = rows.where("city IS NOT NULL").groupBy("state", "city").agg(F.count(F.lit(1)).alias("n_rows"))
    tidy = F.btrim(F.regexp_replace("city", r"(?U)\s+", " "), F.lit(" "))
    spellings = spellings.withColumn("tidy", tidy).withColumn("place", without_accents(F.col("tidy")))
    names = spellings.groupBy("state", "place", "tidy").agg(F.sum("n_rows").alias("n")).groupBy("state", "place").agg(
        F.min(F.struct(-F.col("n"), "tidy"))["tidy"].alias("standard_city"))
    same = F.col("s.state").eqNullSafe(F.col("n.state")) & (F.col("s.place") == F.col("n.place"))
    return spellings.alias("s").join(names.alias("n"), same).select("s.state", "city", "standard_city", "n_rows")


STANDARDIZE_CITY_NAMES_SQL = r"""
WITH places AS (
    SELECT upper(customer_state) AS state, customer_city AS city FROM market_customers UNION ALL
    SELECT upper(seller_state), seller_city FROM market_sellers UNION ALL
    SELECT upper(geolocation_state), geolocation_city FROM market_geolocation),
spellings AS (SELECT state, city, count(*) AS n_rows, trim(regexp_replace(city, '\s+', ' ', 'g')) AS tidy
              FROM places WHERE city IS NOT NULL GROUP BY ALL),
names AS (SELECT state, lower(strip_accents(tidy)) AS place, tidy, sum(n_rows) AS n FROM spellings GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY state, place ORDER BY n DESC, tidy) AS place_rank FROM names)
SELECT s.state, s.city, r.tidy AS standard_city, s.n_rows
FROM spellings s JOIN ranked r ON s.state IS NOT DISTINCT FROM r.state AND lower(strip_accents(s.tidy)) = r.place AND place_rank = 1
"""
