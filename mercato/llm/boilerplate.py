"""Removes lines that a large share of a site's pages have in common.

For each site, the pages that contain a line are divided by all pages of the site.  The
lines above the limit are few: with limit r and L lines on the mean page there can be at
most L / r.  So they travel to the pages as one short list for each site.  The lists are
written first: Spark then knows their size, and leaves the pages where they are if the lists
are small enough to be broadcast.  Otherwise it joins both by site and splits large sites.
"""

from __future__ import annotations

import html as entities

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.tables import stored

MAX_SHARE = 0.1   # of a site's pages
MIN_PAGES = 3     # with the line, so that two pages don't lose text by chance


def html_lines(html: Column) -> Column:
    """The text of a page, with a line for each block of it and entities such as ``&amp;`` as the signs they mean."""
    @F.pandas_udf("string")
    def decoded(texts: pd.Series) -> pd.Series:
        return texts.map(entities.unescape, na_action="ignore")

    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->", "")
    text = F.regexp_replace(text, r"(?i)</?(?:p|div|li|ul|ol|h[1-6]|br|tr|td|table|article|section|nav|title|footer|header|body)\b[^>]*>", "\n")
    return decoded(F.regexp_replace(F.regexp_replace(text, "<[^>]*>", ""), r"\s*\n\s*", "\n"))


def remove_boilerplate(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``page_id``, ``site``, ``text`` without its boilerplate, and ``n_removed`` lines.

    Lines are compared without white space at their ends; blank lines stay.  A page that
    would lose every line keeps them all, because copies of a page aren't boilerplate.  A
    NULL text stays NULL.  Pages without a site are one site; repeated rows count as pages.
    """
    def print_of(line: Column) -> Column:
        return F.xxhash64(F.btrim(line, F.lit(" \t\r")))

    pages = pages.select("page_id", "site", "text", F.coalesce(F.concat(F.lit("="), "site"), F.lit("")).alias("place"))
    blank = F.xxhash64(F.lit(""))
    prints = F.array_distinct(F.transform(F.split("text", "\n"), print_of))
    counts = pages.select("place", F.explode(F.array_remove(prints, blank)).alias("line")).groupBy("place", "line").count()
    totals = pages.groupBy("place").agg(F.count("*").alias("pages"))  # reads no text
    common = (counts.where(F.col("count") >= min_pages).join(totals, "place")
              .where(F.col("count") > F.col("pages") * max_share)
              .groupBy("place").agg(F.collect_list("line").alias("common")))
    common = stored(common)

    cut = pages.join(common, "place", "left").withColumn("lines", F.split("text", "\n"))
    kept = F.filter("lines", lambda line: ~F.array_contains("common", print_of(line)))
    cut = cut.withColumn("kept", F.when(F.col("common").isNotNull(), kept).otherwise(F.col("lines")))
    whole = ~F.exists("kept", lambda line: print_of(line) != blank)
    return cut.select(
        "page_id", "site", F.when(whole, F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
        F.when(whole | F.col("text").isNull(), 0).otherwise(F.size("lines") - F.size("kept")).cast("long").alias("n_removed"))
