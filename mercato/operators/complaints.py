"""Words that go with low review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.names import composed

LOW_SCORE = 2


def review_complaint_terms(reviews: DataFrame) -> DataFrame:
    """For each word of titles and messages: reviews that hold it, and how many of them have a score of 1 or 2.

    A word is an unbroken run of letters of any script, in lower case with its accents.  A review
    (``review_id`` and ``order_id``) counts once, however often its rows or words repeat.
    """
    texts = reviews.where("review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL").dropDuplicates(
        ["review_id", "order_id"])
    # A digit keeps the last word of the title apart from the first of the message.
    text = composed(F.concat_ws(" 0 ", "review_comment_title", "review_comment_message"))
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0)))
    low = (F.col("review_score") <= LOW_SCORE).cast("bigint")
    found = texts.select(low.alias("low"), F.explode(words).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("low").alias("low_reviews"))
    return found.withColumn("low_share", F.col("low_reviews") / F.col("reviews"))


REVIEW_COMPLAINT_TERMS_SQL = r"""
WITH texts AS (SELECT DISTINCT review_id, order_id, review_score,
                      lower(nfc_normalize(concat_ws(' 0 ', review_comment_title, review_comment_message))) AS text
               FROM market_reviews),
terms AS (SELECT DISTINCT review_id, order_id, review_score, unnest(regexp_extract_all(text, '\p{L}+')) AS term FROM texts)
SELECT term, count(*) AS reviews, count(*) FILTER (review_score <= 2) AS low_reviews,
       count(*) FILTER (review_score <= 2)::DOUBLE / count(*) AS low_share
FROM terms GROUP BY term
"""
