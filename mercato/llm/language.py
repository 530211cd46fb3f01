"""Language identification by the nearest of several centroids per language.

A text becomes a unit vector of TF-IDF weights of its letter n-grams.  A language is
described by a few centroids, because its texts fall into kinds that differ more from
each other than one mean can tell.  A text gets the language of the centroid with the
highest cosine, and is rejected when even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.grams import BUCKETS, gram_counts, sampled_vectors, unit_rows
from mercato.llm.text import Texts, text_blocks

SAMPLE_DOCUMENTS = 4000  # texts that the centroids are learned from, at most about so many
CENTROIDS = 4            # for each language
MIN_SIMILARITY = 0.1     # cosine below which a text is rejected
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Centroids as rows, their languages, and the weight of each n-gram bucket."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray


def _letter_grams(texts: Texts) -> np.ndarray:
    return gram_counts(texts, fold=True)


def _centroids(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means that starts from texts far from each other."""
    chosen = [unit_rows(vectors.mean(0, keepdims=True))[0]]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(vectors[np.argmin((vectors @ np.array(chosen).T).max(1))])
    centers = np.array(chosen)
    for _ in range(10):
        nearest = (vectors @ centers.T).argmax(1)
        centers = np.array([vectors[nearest == i].mean(0) if (nearest == i).any() else centers[i]
                            for i in range(len(centers))])
        centers = unit_rows(centers)
    return centers


def learn(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, centroids: int = CENTROIDS) -> LanguageModel:
    """Centroids from ``text`` and ``lang``; rows with a NULL in either are left out.

    About ``sample_documents`` texts are used, shared evenly between the languages and
    chosen by a hash of the text, so the sample doesn't depend on how rows are stored.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.ones(BUCKETS, np.float32))
    share = F.create_map(*[F.lit(x) for lang, size in sizes.items()
                           for x in (lang, min(1.0, sample_documents / len(sizes) / size))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    names, counts = sampled_vectors(known.where(place < share[F.col("lang")]), "lang", _letter_grams)
    if not len(names):
        return learn(labelled, sample_documents * 10, centroids)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    vectors = unit_rows(counts * weights)
    languages, centers = [], []
    for name in sorted(set(names)):
        found = _centroids(vectors[names == name], centroids)
        languages += [name] * len(found)
        centers.append(found)
    return LanguageModel(languages, np.concatenate(centers).astype(np.float32), weights)


def identify(docs: DataFrame, model: LanguageModel, min_similarity: float = MIN_SIMILARITY,
             keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted`` of every document.

    ``accepted`` is false where the nearest centroid is further than ``min_similarity``.  A
    text that is NULL or has no letter is ``und`` with score 0 and isn't accepted, and so is
    every text when the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, centroids, weights = shared.value
        names = np.array([*languages, UNDETERMINED], object)
        for batch in batches:
            spoken = batch["_spoken"].to_numpy(zero_copy_only=False)
            for texts in text_blocks(batch["_text"]):
                rows = slice(texts.first, texts.first + len(texts))
                best, score = np.full(len(texts), len(languages)), np.zeros(len(texts))
                if languages:
                    cosines = unit_rows(_letter_grams(texts) * weights) @ centroids.T
                    best = np.where(spoken[rows], cosines.argmax(1), best)
                    score = np.where(spoken[rows], np.clip(cosines.max(1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[name].slice(texts.first, len(texts)) for name in keep), pa.array(names[best], pa.string()),
                     pa.array(score, pa.float64()), pa.array((score >= min_similarity) & (best < len(languages)))],
                    [*keep, "lang_pred", "score", "accepted"])

    schema = T.StructType([docs.schema[name] for name in keep]).add("lang_pred", "string").add("score", "double").add(
        "accepted", "boolean")
    spoken = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_spoken")
    return docs.select(*keep, F.col("text").alias("_text"), spoken).mapInArrow(run, schema)
