"""Finds credentials in texts: known forms, and strings too random to be words.

Known forms are assignments to a name such as ``password``, access keys and long
hexadecimal strings.  Further strings are judged by the Shannon entropy of a window
that slides over them, for each class of characters with its own bound.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random_hex", "random_alnum", "random_base64")
WINDOW = 20

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_NAME = re.compile("passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
# Candidates of each class and the bits per character from which a window counts as random.
# Under 1% of random strings of WINDOW characters have less; longer ones rarely do.  All need
# a digit: without one, long words would pass.  3% of the shortest mixed strings have none.
_RANDOM = {
    "random_hex": (re.compile(rf"(?<![A-Za-z0-9])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{{{WINDOW},}}(?![A-Za-z0-9])"), 2.85),
    # Digits with letters of one case, but not hexadecimal.
    "random_alnum": (re.compile(rf"(?<![A-Za-z0-9])(?=[a-z]*[0-9]|[A-Z]*[0-9])(?![0-9a-fA-F]+(?![A-Za-z0-9]))"
                                rf"(?:[a-z0-9]{{{WINDOW},}}|[A-Z0-9]{{{WINDOW},}})(?![A-Za-z0-9])"), 3.3),
    # All others.
    "random_base64": (re.compile(rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?!(?:[a-z0-9]+|[A-Z0-9]+|[a-fA-F0-9]+)(?![A-Za-z0-9+/_-]))"
                                 rf"[A-Za-z0-9+/_-]{{{WINDOW},}}"), 3.6),
}
# Harmless strings that look random: numbers, words and short numbers joined by signs (as in
# links and file names), and version 1 to 5 UUIDs.
_WORD = "(?:[A-Z]?[a-z]+(?:[A-Z][a-z]+)*[0-9]{0,2}|[A-Z]+|[0-9]{1,8})"
ALLOWED = (r"^[0-9]+$", rf"^[/_+-]*(?:{_WORD}[/_+-]+)*{_WORD}?$",
           r"^[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def random_stretches(text: str, bits: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Stretches covered by windows whose entropy is at least ``bits`` per character.

    Moving the window changes two counts, so each step costs the same for any width.
    """
    counts: dict[str, int] = {}
    weight = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    total, begin, end = 0.0, -1, -1
    for i, sign in enumerate(text):
        n = counts.get(sign, 0)
        counts[sign] = n + 1
        total += weight[n + 1] - weight[n] if n < window else 0.0
        if i + 1 < window:
            continue
        if math.log2(window) - total / window >= bits - 1e-9:
            if i + 1 - window > end:
                if end > 0:
                    yield begin, end
                begin = i + 1 - window
            end = i + 1
        gone = text[i + 1 - window]
        n = counts[gone]
        counts[gone] = n - 1
        total -= weight[n] - weight[n - 1]
    if end > 0:
        yield begin, end


def find_secrets(text: str, allowed: re.Pattern | None = None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then by kind as listed in ``KINDS``."""
    found = []
    if _NAME.search(text):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    for kind, (candidate, bits) in _RANDOM.items():
        for m in candidate.finditer(text):
            if allowed is None or not allowed.search(m[0]):
                found += [(kind, m.start() + a, m.start() + b) for a, b in random_stretches(m[0], bits)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def scan(docs: DataFrame, allowed: Iterable[str] = ALLOWED) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every document.

    ``allowed`` are patterns of strings that are no secrets however random they look; they
    never suppress a known form.  NULL and empty texts have no spans.
    """
    patterns = "|".join(f"(?:{pattern})" for pattern in allowed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = re.compile(patterns) if patterns else None
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                spans = [[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(text.as_py() or "", known)]
                         for text in rows["text"]]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int>>")
