"""Character n-gram counts of texts, hashed into a fixed number of buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mercato.llm.text import Texts, text_blocks

BUCKETS = 4096

# Letters in lower case; every other single byte as a space.  Bytes of longer characters stay.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = 32
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)


def letters_only(data: np.ndarray) -> np.ndarray:
    """Folds case (of Latin letters, accented ones included) and turns other signs into spaces."""
    folded = _LETTERS[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)) + 1
    folded[accented] += 0x20
    return folded


def gram_counts(texts: Texts, fold: bool) -> np.ndarray:
    """Counts of three-byte grams, one row of ``BUCKETS`` numbers for each text."""
    data = letters_only(texts.data) if fold else texts.data
    counts = np.zeros(len(texts) * BUCKETS, np.float32)
    if len(data) > 2:
        wide = data.astype(np.uint32)
        codes = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(20)
        rows = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
        whole = rows[:-2] == rows[2:]
        if fold:
            whole &= data[1:-1] != 32  # its middle is a letter
        counts = np.bincount(rows[:-2][whole] * BUCKETS + codes[whole], minlength=len(counts))
    return counts.reshape(len(texts), BUCKETS).astype(np.float32)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row divided by its length; rows of zeros stay."""
    return matrix / np.maximum(np.sqrt((matrix * matrix).sum(1, keepdims=True)), 1e-12)


def sampled_vectors(rows: DataFrame, label: str, features: Callable[[Texts], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Labels and feature vectors of a sample whose size the caller has bounded, in a fixed order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch["text"]):
                vectors = [vector.tobytes() for vector in features(texts).astype(np.float32)]
                yield pa.RecordBatch.from_arrays(
                    [batch["label"].slice(texts.first, len(texts)), pa.array(vectors, pa.binary())],
                    ["label", "vector"])

    found = rows.selectExpr(f"string({label}) label", "text").mapInArrow(run, "label string, vector binary").toArrow()
    found = found.sort_by([("label", "ascending"), ("vector", "ascending")])
    vectors = np.frombuffer(b"".join(found["vector"].to_pylist()), np.float32)
    return np.array(found["label"].to_pylist(), object), vectors.reshape(len(found), -1 if len(found) else 0)
