"""Byte-level BPE encoding and decoding of documents with a given vocabulary.

A text is cut into pieces by the vocabulary's split pattern and each piece is
encoded alone.  The encoding of a byte string by merges has a useful property: it
ends with one certain token, and what stands before that token is the encoding of
the remaining prefix.  So it is enough to store one last token for each prefix.  The
last token of a longer prefix is the only token that ends it and that merging would
leave apart from the last token of the prefix before it.  Bytes can be appended
without looking at older ones again, and after an edit only the prefixes that end
behind it are worked out anew.
"""

from __future__ import annotations

import base64
import functools
import gc
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from mercato.llm.text import Texts, text_blocks

# Contractions, letters, digits, other signs (each with a leading space), white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Stretches of text, and pairs of tokens, that a worker remembers; it starts over when they are full.
REMEMBERED_STRETCHES = 800_000
REMEMBERED_BYTES = 64  # of a stretch; longer ones seldom come again
REMEMBERED_PAIRS = 1_000_000
_ROWS_AT_ONCE = 1500
_BLOCK_BYTES = 1 << 22
_SPLIT = regex.compile(SPLIT_PATTERN)
# Bytes that begin a visible character.  Those that begin white space as well as others are left out.
_VISIBLE = np.arange(256) > 32
_VISIBLE[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


class Vocabulary:
    """Tokens and their ranks, with the merges that the ranks imply."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks), default=1)
        self.apart: dict[int, bool] = {}
        self._left_edge = functools.cache(lambda token: self._edge(token, 0))
        self._right_edge = functools.cache(lambda token: self._edge(token, 1))

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a byte or one that merging never makes."""
        data = self.tokens[token]
        parts = [self.ranks[data[i:i + 1]] for i in range(len(data))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(self.tokens[a] + self.tokens[b], len(self.tokens)), i)
                           for i, (a, b) in enumerate(itertools.pairwise(parts)))
            if rank == len(self.tokens):
                return None
            parts[at:at + 2] = [rank]
        return tuple(parts) if len(parts) == 2 else None

    def _edge(self, token: int, side: int) -> list[tuple[int, bytes]]:
        """The tokens that lie in turn at the left (0) or right (1) edge while this one is merged.

        Each comes with the rank of the merge that uses it up, the last one first.
        """
        found, ends = [], len(self.tokens)
        while True:
            found.append((ends, self.tokens[token]))
            halves = self._halves(token)
            if halves is None:
                return found if len(self.tokens[token]) == 1 else []
            token, ends = halves[side], token

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives back these two.

        Merges happen in the order of their ranks.  So it is enough to look at each pair
        of tokens that meet at the border at some time, and at whether their own merge
        comes before the next one on either side.  Of equal merges the left one is first.
        A ``left`` of -1 stands for the beginning, where any token may be that merging makes.
        """
        if len(self.apart) >= REMEMBERED_PAIRS:
            self.apart.clear()
        known = self.apart[left * len(self.tokens) + right] = self._meet(left, right)
        return known

    def _meet(self, left: int, right: int) -> bool:
        behind = self._left_edge(right)
        if left < 0 or not behind:
            return bool(behind)
        before = self._right_edge(left)
        i = j = 0
        while i < len(before) and j < len(behind):
            (left_ends, a), (right_ends, b) = before[i], behind[j]
            rank = self.ranks.get(a + b)
            if rank is not None and rank < left_ends and rank <= right_ends:
                return False
            # Step back in time: to what lay there before the later of the two merges.
            made_left, made_right = self.ranks[a], self.ranks[b]
            if j + 1 == len(behind) or i + 1 < len(before) and made_left >= made_right:
                i += 1
            else:
                j += 1
        return True


class PrefixEncoding:
    """The tokens of a growing or edited byte string, as the last token of each prefix."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; the work depends on their number alone."""
        begin = len(self.data)
        data = self.data = self.data + more
        find, last, known = self.vocabulary.ranks.get, self.last, self.vocabulary.apart.get
        longest, count = self.vocabulary.longest, len(self.vocabulary.tokens)
        for end in range(begin + 1, len(data) + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):  # most tokens are short
                token = find(data[start:end])
                if token is not None:
                    apart = known(last[start] * count + token)
                    if apart or apart is None and self.vocabulary.stay_apart(last[start], token):
                        last.append(token)
                        break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of ``data[start:stop]``; prefixes that end before it are kept."""
        rest, self.data = new + self.data[stop:], self.data[:start]
        del self.last[start + 1:]
        self.append(rest)

    def tokens(self) -> list[int]:
        """The encoding, read backwards from the last token."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return found[::-1]


class Encoder:
    """Encodes blocks of texts by their distinct stretches, and remembers the short ones."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.tokens = pa.array(vocabulary.tokens, pa.binary())
        self.known: dict[bytes, tuple[int, ...]] = {}

    @staticmethod
    def cuts(texts: Texts) -> np.ndarray:
        """Where stretches begin and end: at the ends of texts, and before some of the spaces.

        A space before a visible character always begins a piece, whatever stands before it.
        """
        cut = np.zeros(len(texts.data) + 1, bool)
        cut[:-2] = (texts.data[:-1] == 32) & _VISIBLE[texts.data[1:]]
        cut[texts.offsets[1:] - 1] = False  # a space at the end of a text stands before none of its characters
        cut[texts.offsets] = True
        return np.flatnonzero(cut)

    def learn(self, stretches: list[bytes]) -> dict[bytes, tuple[int, ...]]:
        """Encode new stretches: sorted, each piece is an edit of the end of the one before."""
        pieces = {stretch: _SPLIT.findall(stretch.decode()) for stretch in stretches}
        ranks, tokens, prefixes = self.vocabulary.ranks, {}, PrefixEncoding(self.vocabulary)
        for piece in sorted(set(itertools.chain.from_iterable(pieces.values()))):
            data = piece.encode()
            whole = ranks.get(data)
            if whole is None:
                common = len(os.path.commonprefix((data, prefixes.data)))
                prefixes.replace(common, len(prefixes.data), data[common:])
                tokens[piece] = prefixes.tokens()
            else:
                tokens[piece] = (whole,)
        return {stretch: tuple(itertools.chain.from_iterable(map(tokens.__getitem__, parts)))
                for stretch, parts in pieces.items()}

    def encode(self, texts: Texts) -> pa.ListArray:
        """Token ids of each text."""
        cuts = self.cuts(texts).astype(np.int64)
        stretches = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(texts.data)]).dictionary_encode()
        distinct = stretches.dictionary.to_pylist()
        new = self.learn([stretch for stretch in distinct if stretch not in self.known])
        found = [new.get(stretch) or self.known.get(stretch, ()) for stretch in distinct]
        if len(self.known) > REMEMBERED_STRETCHES:
            self.known.clear()
        self.known.update((stretch, ids) for stretch, ids in new.items() if len(stretch) <= REMEMBERED_BYTES)

        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        flat = np.fromiter(itertools.chain.from_iterable(found), np.int32, ends[-1])
        ids = pa.ListArray.from_arrays(ends, flat).take(stretches.indices)
        rows = ids.offsets.to_numpy()[np.searchsorted(cuts, texts.offsets)]
        return pa.ListArray.from_arrays(rows, ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of token ids stands for; none for NULL."""
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()], dtype=np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(ends, self.tokens.take(ids.flatten())), b"")


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks from the lines ``base64(token) rank`` of a vocabulary file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@functools.lru_cache(maxsize=2)
def encoder(lines: bytes) -> Encoder:
    """The encoder for the vocabulary file with these lines, kept by each worker."""
    return Encoder(Vocabulary(read_ranks(lines)))


def encode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document.

    ``vocabulary`` holds the bytes of a rank file (about 1 MB) and travels as a
    broadcast.  A NULL text has no tokens, like an empty one.  Each row is encoded by
    itself, so repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # the many small tuples hold no cycles, and looking for some takes a fifth of the time
        for batch in batches:
            for texts in text_blocks(batch["text"], _BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)), encoder(shared.value).encode(texts)],
                    ["doc_id", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, token_ids array<int>")


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that ``token_ids`` stand for (none for NULL), to ``doc_id``."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                rows = batch.slice(at, _ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["token_ids"], encoder(shared.value).decode(rows["token_ids"])],
                    ["doc_id", "token_ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(
        run, f"doc_id {kind}, token_ids array<int>, decoded binary")
