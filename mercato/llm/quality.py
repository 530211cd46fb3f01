"""Quality scores by the votes of the nearest labelled texts.

A text becomes a vector of TF-IDF weights of its byte n-grams and of how often it
repeats words, reduced to a few latent dimensions.  Its cosine to every labelled vector
is computed exactly, in blocks, and the nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.grams import BUCKETS, gram_counts, sampled_vectors, unit_rows
from mercato.llm.text import Texts, split_words, text_blocks

LABELLED_DOCUMENTS = 4000  # labelled texts that are learned from and vote, at most about so many
DIMENSIONS = 48
NEIGHBOURS = 15
_REPEATS = 1.0  # weight of the share of repeated words beside the n-grams


class QualityModel(NamedTuple):
    """The labelled vectors with their labels, and what turns a text into such a vector."""

    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    directions: np.ndarray


def _features(texts: Texts) -> np.ndarray:
    """N-gram counts and, last, the share of words that equal the word before them."""
    words = split_words(texts)
    again = np.concatenate([[0], np.cumsum(words.prints[1:] == words.prints[:-1]), [0]])[:len(words.prints) + 1]
    size = np.diff(words.rows)
    last = np.maximum(words.rows[1:] - 1, 0)
    repeats = np.where(size > 1, again[last] - again[np.minimum(words.rows[:-1], last)], 0) / np.maximum(size, 1)
    return np.column_stack([gram_counts(texts, fold=False), repeats]).astype(np.float32)


def _weighted(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    grams = unit_rows(np.log1p(features[:, :BUCKETS]) * weights)
    return np.column_stack([grams, features[:, BUCKETS:] * _REPEATS])


def _main_directions(matrix: np.ndarray, count: int) -> np.ndarray:
    """The first right singular vectors, by repeated multiplication from fixed starting vectors."""
    found = np.cos(np.outer(np.arange(1, matrix.shape[1] + 1), np.arange(1, count + 1)) * 1.7)
    for _ in range(8):
        found = np.linalg.qr(matrix.T @ (matrix @ found.astype(np.float32)))[0]
    return found.astype(np.float32)


def learn(docs: DataFrame, labels: DataFrame, labelled_documents: int = LABELLED_DOCUMENTS,
          dimensions: int = DIMENSIONS) -> QualityModel:
    """Learn from documents with a ``quality`` of 0 or 1 in ``labels``.

    About ``labelled_documents`` labels are chosen by a hash of their document's id; only
    these are sent to the documents' scan.  Without any, every text scores 0.5.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    share = min(1.0, labelled_documents / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    names, features = sampled_vectors(rows, "quality", _features)
    if not len(names):
        return QualityModel(np.zeros((0, 1)), np.zeros(0), np.ones(BUCKETS), np.zeros((BUCKETS + 1, 1)))
    seen = (features[:, :BUCKETS] > 0).sum(0)
    weights = (np.log((1 + len(features)) / (1 + seen)) + 0.1).astype(np.float32)
    matrix = _weighted(features, weights)
    directions = _main_directions(matrix, dimensions)
    return QualityModel(unit_rows(matrix @ directions), (names == "1").astype(np.float32), weights, directions)


def score(docs: DataFrame, model: QualityModel, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every document.

    Neighbours vote with the fourth power of their similarity, so that a few near ones outweigh
    many distant ones.  NULL counts as the empty text.  A text without any similar neighbour, such as an
    empty one, gets the share of good labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, labels, weights, directions = shared.value
        usual = float(labels.mean()) if len(labels) else 0.5
        for batch in batches:
            for texts in text_blocks(batch["text"]):
                scores = np.full(len(texts), usual)
                if len(labels):
                    near = unit_rows(_weighted(_features(texts), weights) @ directions) @ vectors.T
                    if len(labels) > neighbours:
                        top = np.argpartition(near, -neighbours, axis=1)[:, -neighbours:]
                    else:
                        top = np.broadcast_to(np.arange(len(labels)), near.shape)
                    votes = np.maximum(np.take_along_axis(near, top, 1), 0) ** 4
                    total = votes.sum(1)
                    scores = np.where(total > 1e-9, (votes * labels[top]).sum(1) / np.maximum(total, 1e-9), usual)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)), pa.array(np.clip(scores, 0, 1), pa.float64())],
                    ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
