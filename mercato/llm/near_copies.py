"""Groups documents whose sets of word shingles are nearly equal.

Each document is reduced to a MinHash signature.  Documents that agree in a whole band
of the signature are candidates.  Candidates are compared one batch of hashes after the
other, and dropped as soon as the posterior probability of a true link falls below the
chosen miss probability; what is left is confirmed on the full sets.

Work follows documents, not pairs: equal sets are merged first, and within a band's
bucket every document is compared with one centre.  Where a bucket then still holds
several groups, its documents outside the largest one are compared with all others, so
that no link is lost.  This happens in blocks of bounded size, which return no more than
one link of a document with a group.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.tables import stored
from mercato.llm.text import Texts, row_prints, split_words, text_blocks, windows

BANDS, BAND_ROWS = 32, 5      # a link at 0.8 shares no band with a chance of 3 in a million
HASHES = BANDS * BAND_ROWS
BATCH = 32                    # hashes compared before each decision
MISS_PROBABILITY = 1e-6       # of a true link, for one decision
BLOCK_SHINGLES = 500_000      # on each side of a block, about; a longer text is a block alone

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, 2 * k + 3, 2**64) | 1 for k in range(HASHES)], np.uint64)


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted; a text with fewer words is one shingle."""
    words = split_words(Texts(texts.first, _LOWER[texts.data], texts.offsets))
    prints, starts = windows(words, size)
    bounds = np.searchsorted(starts, words.rows)
    whole = row_prints(words)
    return [np.unique(prints[a:b]) if b > a else whole[i:i + 1] if words.rows[i + 1] > words.rows[i] else prints[:0]
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of sets that aren't empty, one row each.

    Half of each value is kept: equal ones stay equal, and others rarely become so.
    """
    values = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    found = np.empty((len(sets), HASHES), np.uint16)
    for k, factor in enumerate(_FACTORS):
        found[:, k] = np.minimum.reduceat((values * factor) >> np.uint64(32), starts).astype(np.uint16)
    return found


@functools.cache
def fewest_matches(similarity: float, miss: float = MISS_PROBABILITY) -> tuple[int, ...]:
    """Equal hashes needed after each batch for a link to remain likely enough.

    With a uniform prior the similarity has a beta posterior; its upper tail is summed up on
    a grid.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    needed = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            logs = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(logs - logs.max())
            if density[grid >= similarity].sum() / density.sum() > miss:
                needed.append(m)
                break
    return tuple(needed)


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a fingerprint of the set (NULL if empty) and the signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch["text"]):
                sets = shingle_sets(texts, shingle_words)
                full = [i for i, found in enumerate(sets) if len(found)]
                prints, signs = [None] * len(sets), [None] * len(sets)
                for i, signature in zip(full, signatures([sets[i] for i in full]) if full else ()):
                    signs[i] = signature.tobytes()
                    prints[i] = int((sets[i] * (sets[i] >> np.uint64(7) | np.uint64(1))).sum().astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)), pa.array(map(len, sets), pa.int64()),
                     pa.array(prints, pa.int64()), pa.array(signs, pa.binary())],
                    ["doc_id", "n_shingles", "set_print", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_print long, signature binary")


def bands(sketches: DataFrame) -> DataFrame:
    """A row for each band of each signature: ``doc_id``, ``n_shingles`` and ``bucket``."""
    width = 2 * BAND_ROWS
    return sketches.select("doc_id", "n_shingles", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring("signature", i * width + 1, F.lit(width))))).alias("bucket"))


def likely(left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """The rows whose signatures pass every batch; ``left`` may be a single signature."""
    alive, matches = np.arange(len(right)), np.zeros(len(right), np.int64)
    for step, least in enumerate(fewest_matches(similarity)):
        part = slice(step * BATCH, (step + 1) * BATCH)
        ours = left[part] if left.ndim == 1 else left[alive, part]
        matches = matches + (ours == right[alive, part]).sum(1)
        alive, matches = alive[matches >= least], matches[matches >= least]
    return alive


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, HASHES)


def likely_links(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` whose signatures pass every batch."""
    signs = sketches.select("doc_id", "signature")
    pairs = (pairs.join(signs.toDF("a", "left"), "a").join(signs.toDF("b", "right"), "b")
             .select("a", "b", "left", "right"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive = likely(_signatures(batch["left"]), _signatures(batch["right"]), similarity)
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return pairs.mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, docs: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    texts = docs.select("doc_id", "text")
    pairs = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b").select("a", "b", "left", "right")
    percent = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([s for texts in text_blocks(batch[x]) for s in shingle_sets(texts, shingle_words)]
                           for x in ("left", "right"))
            keep = []
            for one, other in zip(left, right):
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def block_links(block: pa.Table, similarity: float, shingle_words: int) -> pa.Table:
    """Links ``a``, ``b`` between the two sides of a block, one for each document and group.

    Rows have ``doc_id``, ``component``, ``signature``, ``text``, and ``inside`` and
    ``outside`` for the sides that they are on: each row outside is compared with all inside.
    """
    percent = round(100 * similarity)
    outside = block["outside"].to_numpy()
    ids, groups = block["doc_id"].to_numpy(), block["component"].to_numpy()
    signs = _signatures(block["signature"])
    sets = [s for texts in text_blocks(block["text"].combine_chunks()) for s in shingle_sets(texts, shingle_words)]
    others = np.flatnonzero(block["inside"].to_numpy())
    found: list[tuple[int, int]] = []
    if len(others):
        sizes = np.array([len(sets[i]) for i in others])
        values, places = np.unique(np.concatenate([sets[i] for i in others]), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        present = np.zeros(len(values), bool)
        for one in np.flatnonzero(outside):
            near = likely(signs[one], signs[others], similarity)
            near = near[groups[others[near]] != groups[one]]
            if not len(near):
                continue
            own = np.minimum(np.searchsorted(values, sets[one]), len(values) - 1)
            own = own[values[own] == sets[one]]
            present[own] = True
            shared = np.add.reduceat(present[places], starts, dtype=np.int64)[near]
            present[own] = False
            linked = others[near[100 * shared >= percent * (len(sets[one]) + sizes[near] - shared)]]
            found += [(ids[one], ids[linked[i]]) for i in np.unique(groups[linked], return_index=True)[1]]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def links_between_groups(members: DataFrame, sketches: DataFrame, docs: DataFrame, similarity: float,
                         shingle_words: int) -> DataFrame:
    """Links ``a``, ``b`` of documents that share a bucket, but not yet a group.

    ``members`` has ``bucket``, ``doc_id``, ``n_shingles`` and ``component``.  The documents
    outside a bucket's largest group form one side, all documents the other, and both are
    dealt into blocks by size.
    """
    parts = members.groupBy("bucket", "component").agg(
        F.count("*").alias("rows"), F.sum("n_shingles").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("print"))
    mixed = parts.groupBy("bucket").agg(
        F.max_by("component", F.struct("rows", "component")).alias("largest"), F.count("*").alias("groups"),
        F.sum("rows").alias("rows"), F.bit_xor("print").alias("print"), F.sum("size").alias("size"),
        F.max_by("size", F.struct("rows", "component")).alias("inside")).where("groups > 1")
    # Buckets of other bands with the same documents have nothing to add.
    mixed = mixed.groupBy("print", "rows").agg(F.min(F.struct("bucket", "largest", "size", "inside")).alias("m")).select(
        "m.bucket", "m.largest", F.ceil(F.col("m.size") / BLOCK_SHINGLES).alias("blocks"),
        F.ceil((F.col("m.size") - F.col("m.inside")) / BLOCK_SHINGLES).alias("blocks_outside"))
    # Block (i, j) holds part i of all documents and part j of those outside; a document in both is sent once.
    rows = members.join(mixed, "bucket").selectExpr(
        "*", "component <> largest outer_group", "pmod(xxhash64(doc_id), blocks) own_i",
        "pmod(xxhash64(doc_id), blocks_outside) own_j").selectExpr(
        "*", """inline(array_union(
            transform(sequence(0L, blocks_outside - 1), j -> struct(own_i AS i, j AS j)),
            filter(transform(sequence(0L, blocks - 1), i -> struct(i AS i, own_j AS j)), p -> outer_group)))""")
    rows = stored(rows.selectExpr(
        "bucket", "i", "j", "doc_id", "component", "i = own_i inside", "outer_group AND j = own_j outside"))
    rows = rows.join(sketches.select("doc_id", "signature"), "doc_id").join(docs.select("doc_id", "text"), "doc_id")
    return rows.groupBy("bucket", "i", "j").applyInArrow(
        lambda block: block_links(block, similarity, shingle_words), "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """``doc_id`` and ``component``, the smallest id that ``edges`` (``a``, ``b``) connect it with.

    Every round points each end of an edge to its smallest neighbour and follows the pointers to
    their ends, twice as far in each step.  That leaves at most half of the ends, and mostly far
    fewer, so a chain takes as many steps as its length has binary digits.
    """
    edges = stored(edges.where("a <> b").distinct())
    labels = edges.selectExpr("explode(array(a, b)) doc_id").distinct().selectExpr("doc_id", "doc_id component")
    while not edges.isEmpty():
        both = edges.selectExpr("inline(array(struct(a x, b y), struct(b x, a y)))")
        moves = stored(both.groupBy("x").agg(F.least("x", F.min("y")).alias("y")))
        moving = True
        while moving:
            # What y points to; the end of a chain points to itself.
            moves = stored(moves.join(moves.toDF("y", "z"), "y").selectExpr("x", "z y", "z <> y moved"))
            moving = not moves.where("moved").isEmpty()
            moves = moves.drop("moved")
        labels = stored(labels.join(moves.toDF("component", "to"), "component", "left").selectExpr(
            "doc_id", "coalesce(to, component) component"))
        edges = stored(edges.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b")
                       .where("to_a <> to_b").selectExpr("to_a a", "to_b b").distinct())
    return labels


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (``doc_id``, ``component``) after joining those that ``links`` connect."""
    ends = (links.join(groups.toDF("a", "x"), "a").join(groups.toDF("b", "y"), "b").selectExpr("x a", "y b"))
    moves = components(ends).toDF("component", "to")
    return stored(groups.join(moves, "component", "left").selectExpr(
        "doc_id", "coalesce(to, component) component"))


def group_near_copies(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked when their sets of lower-case shingles have at least ``similarity``
    in common (intersection by union); a component is what links connect, and is named after
    its smallest id, the one that is ``kept``.  NULL, empty and blank texts are linked with
    nothing.  Rows that repeat an id are one document if their texts are equal.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(sketch(docs, shingle_words))
    first = sketches.where("set_print IS NOT NULL").groupBy("set_print", "n_shingles").agg(F.min("doc_id").alias("first"))
    unique = sketches.join(first.select(F.col("first").alias("doc_id"), "set_print"), ["doc_id", "set_print"])
    unique = stored(unique.dropDuplicates(["doc_id"]))
    buckets = bands(unique)
    # All bands agree on the centre with the smallest id.
    shared = buckets.groupBy("bucket").agg(
        F.count("*").alias("rows"), F.min(F.struct("doc_id", "n_shingles")).alias("centre")).where("rows > 1")
    members = stored(buckets.join(shared.drop("rows"), "bucket"))
    groups = members.selectExpr("doc_id", "doc_id component").distinct()

    pairs = members.selectExpr(
        "doc_id a", "centre.doc_id b", "n_shingles size_a", "centre.n_shingles size_b").where("a <> b")
    pairs = pairs.where(F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b")).select("a", "b").distinct()
    groups = _merged(groups, confirmed(stored(likely_links(pairs, unique, similarity)), docs, similarity, shingle_words))
    groups = _merged(groups, links_between_groups(
        members.drop("centre").join(groups, "doc_id"), unique, docs, similarity, shingle_words))

    return (sketches.join(first, ["set_print", "n_shingles"], "left")
            .join(groups.toDF("first", "component"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
