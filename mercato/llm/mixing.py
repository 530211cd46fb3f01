"""Mixes sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size is first taken whole, as often as it fits; the
rest is a sample.  Each document draws an exponential key, divided by its quality
weight, and the documents with the smallest keys fill the rest of the word budget.  The
keys come from a hash of the id, so reruns choose the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.text import WORD

SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5   # words of the mix for each word of the input
MAX_EPOCHS = 2      # how often a source may be repeated
# Steps in which the keys of a source are summed up.  A step of a source with a billion
# documents still has fewer than a million.
_STEPS = 4096


def quality_weight(text: Column) -> Column:
    """1 for plain prose, less the more signs of markup there are for each word."""
    signs = F.regexp_count(text, F.lit(r"[#*$%&|<>!]"))
    return F.coalesce(1 / (1 + signs / F.greatest(F.regexp_count(text, F.lit(" ")), F.lit(1))), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to one row for each ``source`` with its ``source_size``.

    Sources get the weights in turn, by name and NULL last.  No target exceeds
    ``max_epochs`` times its source; what a full source leaves is shared by the others.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.select(
        "*", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double").alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("most"))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "source")
    full = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * total_share
    levels = ranked.select("*", ((total - full) / open_weight).alias("level"))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))
    shared = F.min(fits).over(everything)["level"]
    return levels.select(*sizes.columns, F.least("most", F.coalesce(shared * F.col("weight"), "most")).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE,
        max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words of every document.

    ``taken`` is a multiple of the document's size: 0 if the mix leaves it out.  A NULL or
    blank text has size 0; documents without a source are a source of their own.  Repeated
    rows are separate documents with equal keys.
    """
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (-F.log((F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52))
         / quality_weight(F.col("text"))).alias("key"))
    # A NULL source must find itself again in the join below.
    sized = sized.withColumns({
        "origin": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "step": F.floor(F.col("key") / (1 + F.col("key")) * _STEPS)}).checkpoint()

    steps = sized.groupBy("origin", "source", "step").agg(F.sum("size").alias("step_size"))
    sizes = source_targets(steps.groupBy("source", "origin").agg(F.sum("step_size").alias("source_size")),
                           weights, total_share, max_epochs)
    earlier = Window.partitionBy("origin").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select("origin", "step", F.coalesce(F.sum("step_size").over(earlier), F.lit(0)).alias("before"))
    steps = steps.join(sizes.drop("source"), "origin")

    within = Window.partitionBy("origin", "step").orderBy("key", "doc_id", "size")
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    left = F.col("target") - epochs * F.col("source_size")
    chosen = F.col("before") + F.col("running") - F.col("size") / 2 < left
    return sized.withColumn("running", running).join(steps, ["origin", "step"]).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * (epochs + chosen.cast("int"))).cast("long").alias("taken"))
