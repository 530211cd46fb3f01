"""Exact search for the vectors with the highest inner product, in metric trees.

Inner products follow distances once each vector gets one more component that brings all
of them to the same length.  A tree keeps its vectors in pages.  Every node knows its
pivot, the radius around it and the distance to its parent's pivot.  The triangle
inequality then bounds the distance of everything below a node, mostly without computing
one, and the search opens the nearest node first until none can hold a better vector.

Each partition of the vectors gets one tree.  Queries stream past all trees, so that only
they are copied, once for each tree, and the best of each tree are merged.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE = 2_000              # vectors in a leaf; comparing them costs less than more bounds
CHILDREN = 64             # of a node
TREE_NUMBERS = 8_000_000  # components of a tree's vectors, about


class Node(NamedTuple):
    """A page: vectors in a leaf, nearest to the pivot first, or other nodes."""

    pivot: np.ndarray
    radius: float
    to_pivot: np.ndarray        # distance of each vector, or each child's pivot, to this pivot
    rows: np.ndarray            # numbers of a leaf's vectors
    children: list["Node"]
    pivots: np.ndarray          # of the children
    radii: np.ndarray


def build_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Splits vectors by the nearest of a few distant pivots until they fit into pages."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    pivot = own.mean(0)
    away = np.sqrt(((own - pivot) ** 2).sum(1))
    if len(rows) <= PAGE or away.max() < 1e-9:
        order = np.argsort(away)
        return Node(pivot, float(away.max(initial=0)), away[order], rows[order], [], own[:0], away[:0])
    seeds = own[np.linspace(0, len(rows) - 1, min(CHILDREN, math.ceil(len(rows) / PAGE) + 1)).astype(int)]
    nearest = ((seeds ** 2).sum(1) - 2 * own @ seeds.T).argmin(1)
    parts = [rows[nearest == i] for i in range(len(seeds)) if (nearest == i).any()]
    if len(parts) == 1:  # the seeds are equal
        middle = np.argsort(away, kind="stable")
        parts = [rows[half] for half in np.array_split(middle, 2)]
    children = [build_tree(vectors, part) for part in parts]
    pivots = np.stack([child.pivot for child in children])
    to_pivot = np.sqrt(((pivots - pivot) ** 2).sum(1))
    return Node(pivot, float(away.max()), to_pivot, rows[:0], children, pivots, np.array([child.radius for child in children]))


def leaf_rows(node: Node) -> Iterator[np.ndarray]:
    """The vectors' numbers, leaf by leaf."""
    if not node.children:
        yield node.rows
    for child in node.children:
        yield from leaf_rows(child)


class Tree:
    """Vectors of one dimension in a metric tree."""

    def __init__(self, ids: np.ndarray, scores: np.ndarray) -> None:
        squares = (scores ** 2).sum(1)
        self.length = math.sqrt(squares.max())  # that all vectors get with one more component
        self.root = build_tree(np.column_stack([scores, np.sqrt(np.maximum(self.length ** 2 - squares, 0))]))
        order = np.concatenate(list(leaf_rows(self.root)))
        self.ids, self.scores = ids[order], scores[order]  # each leaf's vectors lie together
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))

    def best(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[float, int]]:
        """The ``k`` highest (product, -id) with the query, but for its own, highest first."""
        best: list[tuple[float, int]] = []
        lifted = np.append(query, 0.0)
        square = float(query @ query) + self.length ** 2

        def reach() -> float:
            """Distance beyond which nothing can enter the list; ties may."""
            return math.inf if len(best) < k else math.sqrt(max(square - 2 * best[0][0], 0)) + 1e-6 * (1 + self.length)

        start = float(np.sqrt(((lifted - self.root.pivot) ** 2).sum()))
        queue = [(max(0.0, start - self.root.radius), 0, start, self.root)]
        count = 1
        while queue and queue[0][0] <= reach():
            _, _, distance, node = heapq.heappop(queue)
            limit = reach()
            if node.children:
                # The stored distances rule children out before their own is computed.
                near = np.flatnonzero(np.abs(distance - node.to_pivot) - node.radii <= limit)
                to_child = np.sqrt(((node.pivots[near] - lifted) ** 2).sum(1))
                bounds = np.maximum(to_child - node.radii[near], 0)
                for i, away, bound in zip(near.tolist(), to_child.tolist(), bounds.tolist()):
                    if bound <= limit:
                        heapq.heappush(queue, (bound, count, away, node.children[i]))
                        count += 1
                continue
            first = self.place[node.rows[0]]
            start, end = first + np.searchsorted(node.to_pivot, [distance - limit, distance + limit])
            products = self.scores[start:end] @ query
            good = np.flatnonzero(products >= best[0][0]) if len(best) == k else np.arange(len(products))
            for score, found in zip(products[good].tolist(), self.ids[start:end][good].tolist()):
                if found != query_id and (len(best) < k or (score, -found) > best[0]):
                    (heapq.heappush if len(best) < k else heapq.heapreplace)(best, (score, -found))
        return sorted(best, reverse=True)


def usable(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that have an id and only finite numbers."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~odd)


def _by_dimension(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for size, some in rows.groupby(rows["embedding"].map(len)):
        yield size, some["vec_id"].to_numpy(), np.stack(some["embedding"].to_list())


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` highest inner products.

    Both tables have ``vec_id`` and ``embedding``.  A query isn't its own answer; ties go to
    the smaller id.  Vectors that are NULL, empty or hold a NULL or a non-finite number take
    no part, and neither do those of another dimension than the query.  An id that repeats
    can be found more than once.
    """
    vectors, queries = usable(vectors), usable(queries)
    numbers = vectors.agg(F.sum(F.size("embedding"))).first()[0] or 0
    trees = max(math.ceil(numbers / TREE_NUMBERS), vectors.sparkSession.sparkContext.defaultParallelism)
    members = vectors.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int").alias("tree"),
                             F.lit(False).alias("asks"))
    asking = queries.select("vec_id", "embedding", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"),
                            F.lit(True).alias("asks"))

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Plants the trees of one partition from the rows that come first, and answers the rest."""
        seeds: dict[int, list] = {}
        planted: dict[int, Tree] = {}
        for batch in batches:
            for size, ids, rows in _by_dimension(batch[~batch["asks"]]):
                seeds.setdefault(size, []).append((ids, rows))
            found = []
            for size, ids, rows in _by_dimension(batch[batch["asks"]]):
                if size in seeds:
                    planted[size] = Tree(*map(np.concatenate, zip(*seeds.pop(size))))
                if size in planted:
                    for query_id, query in zip(ids.tolist(), rows):
                        found += [(query_id, -negative, score) for score, negative in planted[size].best(query_id, query, k)]
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = (members.unionByName(asking).repartitionById(trees, "tree").sortWithinPartitions("asks")
            .mapInPandas(answer, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
