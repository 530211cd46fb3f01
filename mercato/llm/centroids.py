"""Exact k-means over whole-number vectors, with heaps of bounds that spare most distances.

A vector's gap is its distance to the second nearest centroid less that to its own.  While
centroids move, the gap shrinks at most by what its own centroid and the fastest other one
have moved.  Each cluster adds this up as its drift and keeps its vectors in a heap, ordered by
the drift at which their gap is used up.  Only vectors whose gap has expired are taken off the
heap and compared with all centroids again.

Vectors are packed into blocks, each with the heaps of its own members.  Every round reads the
blocks as they were written and writes them anew, so a lost executor costs its blocks only.
What reaches the driver is a sum for each centroid and dimension.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import work_dir

_BLOCK = "ids binary, vectors binary, clusters binary, heaps array<binary>, changes array<struct<cluster:int,members:long,sums:array<long>>>"
_MARGIN = 1e-6      # for rounding, as a share of the distances; a closer tie is compared exactly
_HEAP_ENTRY = np.dtype([("expires", np.float64), ("row", np.int32)])
LARGEST = 1 << 24   # components beyond this size could overflow a squared distance


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of each vector (rows) and centroid (columns)."""
    top = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    # Sums below 2**53 are exact in floating point, which multiplies matrices much faster.
    kind = np.float64 if 4 * int(top) ** 2 * vectors.shape[1] < 1 << 53 else np.int64
    a, b = vectors.astype(kind), centroids.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)).astype(np.int64)


class Members:
    """The vectors of a block: their clusters, and a heap of (expiry, row) for each cluster."""

    def __init__(self, vectors: np.ndarray, clusters: np.ndarray, heaps: list[list[tuple[float, int]]]):
        self.vectors, self.clusters, self.heaps = vectors, clusters, heaps

    def expired(self, drifts: np.ndarray) -> np.ndarray:
        """Takes the rows off the heaps whose gap may be used up."""
        found = []
        for heap, drift in zip(self.heaps, drifts.tolist()):
            while heap and heap[0][0] <= drift:
                found.append(heapq.heappop(heap)[1])
        return np.array(found, np.int64)

    def assign(self, rows: np.ndarray, centroids: np.ndarray, drifts: np.ndarray) -> None:
        """Compares the rows with all centroids and puts them on the heap of the nearest; ties go to the first."""
        squares = squared_distances(self.vectors[rows], centroids)
        nearest = squares.argmin(1)
        own = np.sqrt(squares[np.arange(len(rows)), nearest])
        squares[np.arange(len(rows)), nearest] = np.iinfo(np.int64).max
        second = np.sqrt(squares.min(1))
        expires = second - own - _MARGIN * (second + own + 1) + drifts[nearest]
        self.clusters[rows] = nearest
        for row, cluster, at in zip(rows.tolist(), nearest.tolist(), expires.tolist()):
            heapq.heappush(self.heaps[cluster], (at, row))


def _changes(vectors: np.ndarray, before: np.ndarray | None, after: np.ndarray) -> list[dict]:
    """By how much members and sums of each cluster grow."""
    found = {}
    moved = np.arange(len(after)) if before is None else np.flatnonzero(before != after)
    for sign, clusters in ((1, after), (-1, before)):
        for cluster in [] if clusters is None else np.unique(clusters[moved]).tolist():
            rows = moved[clusters[moved] == cluster]
            members, sums = found.get(cluster, (0, 0))
            found[cluster] = members + sign * len(rows), sums + sign * vectors[rows].sum(0, dtype=np.int64)
    return [{"cluster": cluster, "members": members, "sums": sums.tolist()} for cluster, (members, sums) in found.items()]


def _pack(ids: bytes, members: Members, before: np.ndarray | None, kind: np.dtype) -> dict:
    return {"ids": ids, "vectors": members.vectors.astype(kind).tobytes(), "clusters": members.clusters.tobytes(),
            "heaps": [np.array(heap, _HEAP_ENTRY).tobytes() for heap in members.heaps],
            "changes": _changes(members.vectors, before, members.clusters)}


def _first_round(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Blocks of vectors, each compared with all centroids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            if not len(rows):
                continue
            if np.abs(rows).max() > LARGEST:
                raise ValueError(f"components must lie within {LARGEST} of zero")
            members = Members(rows, np.zeros(len(rows), np.int32), [[] for _ in centroids])
            members.assign(np.arange(len(rows)), centroids, np.zeros(len(centroids)))
            kind = np.int16 if np.abs(rows).max() < 1 << 15 else np.int32
            yield pa.RecordBatch.from_pylist([_pack(batch["vec_id"].to_numpy().tobytes(), members, None, kind)], schema=_ARROW)

    return vectors.select("vec_id", "embedding").mapInArrow(run, _BLOCK)


_ARROW = pa.schema([
    ("ids", pa.binary()), ("vectors", pa.binary()), ("clusters", pa.binary()), ("heaps", pa.list_(pa.binary())),
    ("changes", pa.list_(pa.struct([("cluster", pa.int32()), ("members", pa.int64()), ("sums", pa.list_(pa.int64()))])))])


def _unpack(row: dict, size: int) -> tuple[np.ndarray, np.dtype]:
    """The vectors of a block, and how their numbers are stored."""
    count = len(row["ids"]) // 8
    kind = np.dtype(f"i{len(row['vectors']) // (count * size)}")
    return np.frombuffer(row["vectors"], kind).reshape(count, size).astype(np.int64), kind


def _next_round(blocks: DataFrame, centroids: np.ndarray, drifts: np.ndarray) -> DataFrame:
    """The blocks after comparing the vectors whose gap has expired."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                vectors, kind = _unpack(row, centroids.shape[1])
                before = np.frombuffer(row["clusters"], np.int32)
                members = Members(vectors, before.copy(), [np.frombuffer(heap, _HEAP_ENTRY).tolist() for heap in row["heaps"]])
                members.assign(members.expired(drifts), centroids, drifts)
                yield pa.RecordBatch.from_pylist([_pack(row["ids"], members, before, kind)], schema=_ARROW)

    return blocks.mapInArrow(run, _BLOCK)


def _moved(centroids: np.ndarray, members: np.ndarray, sums: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """The new centroids; ``members`` and ``sums`` (whole numbers of any size) take in the blocks' changes."""
    changes = blocks.select(F.explode("changes").alias("c")).select("c.*")
    counts = changes.groupBy("cluster").agg(F.sum("members").alias("members")).collect()
    totals = changes.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
    for row in counts:
        members[row["cluster"]] += row["members"]
    for row in totals.collect():
        sums[row["cluster"], row["pos"]] += row["total"]
    return np.array([sums[i] // members[i] if members[i] else centroids[i] for i in range(len(centroids))], np.int64)


def cluster(vectors: DataFrame, centroids: Sequence[Sequence[int]], rounds: int = 5) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector, and the final centroids.

    ``vectors`` has ``vec_id`` and ``embedding``, whole numbers as many as in each centroid.
    A round assigns every vector to the nearest centroid, the first of equally near ones, and
    replaces each centroid by the rounded-down mean of its vectors; one without vectors stays.
    At the end vectors are assigned once more.  Repeated rows count as often as they occur.
    """
    spark = vectors.sparkSession
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, 0), np.int64)
    folder = work_dir(spark, "centroids")
    centroids = np.array(centroids, np.int64)
    members, sums = np.zeros(len(centroids), object), np.zeros(centroids.shape, object)
    drifts = np.zeros(len(centroids))
    blocks = _first_round(vectors, centroids)
    for done in range(rounds + 1):
        blocks.write.parquet(f"{folder}/{done}")
        blocks = spark.read.schema(_BLOCK).parquet(f"{folder}/{done}")
        if done == rounds:
            break
        new = _moved(centroids, members, sums, blocks)
        steps = np.sqrt(((new - centroids).astype(float) ** 2).sum(1)) * (1 + _MARGIN)
        others = [np.delete(steps, i).max(initial=0) for i in range(len(steps))]
        centroids, drifts = new, drifts + steps + others
        blocks = _next_round(blocks, centroids, drifts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["ids", "vectors", "clusters"]).to_pylist():
                own, nearest = _unpack(row, centroids.shape[1])[0], np.frombuffer(row["clusters"], np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["ids"], np.int64)), pa.array(nearest),
                     pa.array(((own - centroids[nearest]) ** 2).sum(1))], ["vec_id", "cluster", "distance"])

    return blocks.select("ids", "vectors", "clusters").mapInArrow(run, "vec_id long, cluster int, distance long"), centroids
