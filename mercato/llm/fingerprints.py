"""Fingerprints of texts by winnowing, with SQL functions only.

Every run of ``GRAM_UNITS`` units of a text is hashed.  Of each window of ``WINDOW_GRAMS``
neighbouring hashes the smallest is chosen, the rightmost one if several are equal, and kept
with its place: how many units behind the one before its run begins.  Texts that share a passage of ``GRAM_UNITS + WINDOW_GRAMS - 1`` units
therefore share a hash, wherever the passage lies, and the places say where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A unit is a word of an alphabet, cut after 16 characters, as encoded data has no spaces.
# From Thai on, which includes Chinese and Japanese, each character is a unit.
UNIT = r"[\x21-\u0DFF]{1,16}|[^\x20\x09-\x0D]"
GRAM_UNITS = 5
WINDOW_GRAMS = 8


def with_fingerprint(rows: DataFrame, text: str, hashes: str, steps: str) -> DataFrame:
    """Adds the chosen hashes of column ``text``, and the steps from one to the next; the first step is its place.

    A text of fewer units than a run is hashed as a whole, and a NULL or blank one has no
    hashes.  Texts with fewer runs than a window are one window.
    """
    def first(array: str, less: int) -> Column:
        """The array without its last elements, but never without its first."""
        return F.slice(array, 1, F.greatest(F.size(array) - less, F.lit(1)))

    def following(array: str, x: Column, i: Column, count: int) -> list[Column]:
        return [x, *[F.get(array, i + k) for k in range(1, count)]]  # NULL behind the end; both functions below skip it

    def place(least: Column, i: Column) -> Column:
        """Of the smallest hash in window ``i``, if it isn't the one that window ``i - 1`` has chosen."""
        window = F.slice("_grams", i + 1, WINDOW_GRAMS)
        rightmost = i + F.size(window) - F.array_position(F.reverse(window), least).cast("int")
        enters = (least == F.get("_grams", i + WINDOW_GRAMS - 1)) | (least != F.get("_least", i - 1))
        return F.when((i == 0) | enters, rightmost)

    kept = rows.columns
    rows = rows.withColumn("_units", F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0)))
    rows = rows.withColumn("_grams", F.transform(
        first("_units", GRAM_UNITS - 1), lambda x, i: F.xxhash64(*following("_units", x, i, GRAM_UNITS))))
    rows = rows.withColumn("_least", F.transform(
        first("_grams", WINDOW_GRAMS - 1), lambda x, i: F.least(*following("_grams", x, i, WINDOW_GRAMS))))
    rows = rows.withColumn("_places", F.array_compact(F.transform("_least", place)))
    return rows.select(
        *kept, F.transform("_places", lambda at: F.get("_grams", at)).alias(hashes),
        F.transform("_places", lambda at, i: (at - F.coalesce(F.get("_places", i - 1), F.lit(0))).cast("tinyint")).alias(steps))


def as_text(hashes: str, steps: str) -> Column:
    """A fingerprint as one string: ``step:hash`` in the order of the text, joined by commas."""
    pairs = F.zip_with(steps, hashes, lambda step, one: F.concat(step.cast("string"), F.lit(":"), F.lower(F.hex(one))))
    return F.array_join(pairs, ",")


def likeness(one: str, other: str) -> Column:
    """The share of all hashes in two columns that both have; 1 if neither has any."""
    union = F.size(F.array_union(one, other))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / union)
