"""Removes passages that occur earlier in the corpus, found with compressed full-text indexes.

A passage is repeated where ``min_words`` consecutive words also start earlier.  Every
window of that many words contains an anchor, the short run of words in it with the
smallest hash.  Equal windows have equal anchors, so each shard of anchors can be searched
by itself.  Neighbouring windows with one anchor form a piece.

First only fingerprints of the pieces are compared.  Later copies of a piece are repeated as
they stand, and a piece whose anchor occurs in no other has nothing to share.  What is left,
mostly the edges of repeated passages, is searched word by word: its words travel as codes of
two or four bytes to a shard that is indexed by its Burrows-Wheeler transform in a wavelet
matrix.  The pieces are streamed through the index from right to left: each step adds a word
in front, and, once ``min_words`` match, drops the last one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.text import Words, range_prints, split_words, text_blocks, windows
from mercato.session import work_dir

MIN_WORDS = 20
ANCHOR_WORDS = 6
RUN_WINDOWS = 16           # windows that travel together, at most
SHARD_BYTES = 64_000_000   # of text whose pieces are compared together by fingerprint, about
SHARD_WORDS = 1_500_000    # that share an index, about
# What is known of each piece, in the order in which it is packed.
_PRINTS = (("doc_id", np.int64), ("start", np.int32), ("size", np.uint16), ("loops", np.uint8), ("anchor", np.uint64), ("key", np.uint64))
_WORDS = (("doc_id", np.int64), ("start", np.int32), ("size", np.uint16))
_PACKED = "shard long, pieces int, bytes int, packed binary"
# Repeated spans have no anchor; pieces to search have one.
_FOUND = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("anchor", pa.int64())])


class WaveletMatrix:
    """Counts of a symbol before any place of a sequence, in one packed row for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.levels, width = [], int(symbols.max()).bit_length()
        for level in range(width - 1, -1, -1):
            bits = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.pad(bits, (0, -len(bits) % 64 + 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.levels.append((level, packed, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.begin = self._place(np.arange(1 << width), np.zeros(1 << width, np.int64))

    def _place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, packed, before, zeros in self.levels:
            block, bit = at >> 6, (at & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << bit) - np.uint64(1)))
            at = np.where(symbols >> level & 1, zeros + ones, at - ones)
        return at

    def count(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        return self._place(symbols, at) - self.begin[symbols]


class PassageIndex:
    """Full-text index for windows of ``size`` codes.

    The text is made of the codes 1, 2, ... without gaps; 0 separates passages.
    """

    def __init__(self, text: np.ndarray, size: int):
        self.size, n = size, len(text)
        rank, step = text, 1

        def behind(ranks: np.ndarray, by: int) -> np.ndarray:
            return np.concatenate([ranks[by:], np.full(min(by, n), -1)]) + 1

        while 2 * step <= size:
            rank = np.unique(rank * (n + 2) + behind(rank, step), return_inverse=True)[1]
            step *= 2
        order = np.argsort(rank * (n + 2) + behind(rank, step), kind="stable")  # by 2 * step >= size codes

        def group_starts(length: int) -> np.ndarray:
            """Where suffixes begin that differ from the one before within ``length`` codes."""
            a, b = rank[order], behind(rank, length - step)[order]
            return np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))

        self.codes = WaveletMatrix(text[order - 1])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])[:-1]
        self.shorter = group_starts(size - 1) if size - 1 >= step else None
        whole = group_starts(size)
        self.whole, self.earliest = whole, np.minimum.reduceat(order, whole)
        self.length = n

    def extend(self, low: np.ndarray, high: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes after putting a code in front of what each range matches."""
        first = self.smaller[codes]
        return first + self.codes.count(codes, low), first + self.codes.count(codes, high)

    def first_places(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window of each passage: its place in ``text``, and where the index has it first.

        Windows that the index doesn't have are left out.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.length)
        matched, at, row = np.zeros(len(starts), np.int64), ends.copy(), np.arange(len(starts))
        places, firsts = [], []
        bounds = np.append(self.shorter, self.length) if self.shorter is not None else None
        while len(row):
            full = matched == self.size
            if full.any():
                if bounds is None:  # too short to share prefixes: match the window's other codes anew
                    low[full], high[full], at[full] = 0, self.length, at[full] + self.size - 1
                    matched[full] = 0
                else:
                    group = np.searchsorted(self.shorter, low[full], "right") - 1
                    low[full], high[full] = bounds[group], bounds[group + 1]
                    matched[full] = self.size - 1
            at -= 1
            low, high = self.extend(low, high, text[at])
            matched += 1
            lost = low >= high
            low[lost], high[lost], matched[lost] = 0, self.length, 0
            found = matched == self.size
            places.append(at[found])
            firsts.append(self.earliest[np.searchsorted(self.whole, low[found], "right") - 1])
            going = at > starts[row]
            low, high, matched, at, row = (x[going] for x in (low, high, matched, at, row))
        return np.concatenate(places or [ends[:0]]), np.concatenate(firsts or [ends[:0]])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    return np.minimum(values[:len(values) - (width - step)], values[width - step:])


def _earlier_equal(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of pieces with equal keys: which one is the first to keep, and which start later than it."""
    order = np.lexsort((starts, docs, keys))
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]]) if len(keys) else np.zeros(0, bool)
    lead = order[new][np.cumsum(new) - 1] if len(keys) else order
    later = (docs[order] != docs[lead]) | (starts[order] != starts[lead])
    return order[new], order[later]


def _packed_codes(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words in 16-bit units, and where each word's units begin.

    Words of up to three small letters, about half of a text, are one unit as they are.
    Others are 30 bits of their fingerprint, with the highest bit of the first unit set.
    """
    size = words.ends - words.starts
    letters = np.array([np.where(size > k, data[np.minimum(words.starts + k, len(data) - 1)].astype(np.int64) - 96, 0)
                        for k in range(3)])
    short = (size <= 3) & ((letters >= 0) & (letters <= 26)).all(0) & (letters[0] > 0)
    begin = np.concatenate([[0], np.cumsum(np.where(short, 1, 2))])
    units = np.zeros(begin[-1], np.uint16)
    units[begin[:-1]] = np.where(short, (letters[0] * 27 + letters[1]) * 27 + letters[2],
                                 (words.prints >> np.uint64(49)).astype(np.int64) | 1 << 15)
    units[begin[:-1][~short] + 1] = (words.prints[~short] >> np.uint64(34)) & np.uint64(0x7FFF)
    return units, begin


def _unpacked_codes(units: np.ndarray) -> np.ndarray:
    """One number for each word."""
    long = np.append(units >> 15 == 1, False)
    begin = np.flatnonzero(~np.concatenate([[False], long[:-2]])) if len(units) else np.zeros(0, np.int64)
    second = np.append(units, 0)[begin + 1].astype(np.uint32)
    return units[begin].astype(np.uint32) << 15 | np.where(long[begin], second, 0).astype(np.uint32)


def _pack(shard: np.ndarray, columns: list[np.ndarray], kinds: tuple, codes: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each shard, with the columns of its pieces and, last, their word codes."""
    order = np.argsort(shard, kind="stable")
    shard, columns = shard[order], [x[order].astype(kind) for x, (_, kind) in zip(columns, kinds)]
    bounds = np.append(np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]])) if len(shard) else [], len(shard)).astype(int)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        packed = b"".join([*(x[a:b].tobytes() for x in columns), *(codes[order[a:b]] if codes is not None else ())])
        out.append((int(shard[a]), b - a, len(packed), pa.compress(packed, "zstd", asbytes=True)))
    types = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in out], kind) for i, kind in enumerate(types)], ["shard", "pieces", "bytes", "packed"])


def _unpacked(rows: pa.Table, kinds: tuple) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The columns of all pieces, and what follows them as 16-bit units."""
    columns, units = {name: [] for name, _ in kinds}, []
    for count, size, packed in zip(*(rows[x].to_pylist() for x in ("pieces", "bytes", "packed"))):
        data, at = pa.decompress(packed, size, "zstd", asbytes=True), 0
        for name, kind in kinds:
            columns[name].append(np.frombuffer(data, kind, count, at))
            at += count * np.dtype(kind).itemsize
        units.append(np.frombuffer(data[at:], np.uint16))
    return {name: np.concatenate(parts) for name, parts in columns.items()}, np.concatenate(units)


def _found(owner: np.ndarray, start: np.ndarray, size: np.ndarray, anchor: np.ndarray | None = None) -> pa.Table:
    start = start.astype(np.int32)
    anchors = pa.nulls(len(owner), pa.int64()) if anchor is None else pa.array(anchor.view(np.int64))
    return pa.table([pa.array(owner), pa.array(start), pa.array(start + size.astype(np.int32)), anchors], schema=_FOUND)


def _piece_prints(docs: DataFrame, min_words: int, shards: int) -> DataFrame:
    """Fingerprints of the pieces of all documents, packed by shard for each batch of rows.

    Of equal pieces in a batch only the first goes to the shard of its anchor.  The others are
    repeated anyway and are dealt over all shards (numbered below 0), so that a passage in a
    large part of all documents doesn't fill one task.
    """
    anchor_words = min(ANCHOR_WORDS, min_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch["doc_id"].to_numpy(), []
            for texts in text_blocks(batch["text"], 1 << 20):
                words = split_words(texts)
                if len(words.prints) < min_words:
                    continue
                smallest = _smallest(windows(words, anchor_words, across=True)[0], min_words - anchor_words + 1)
                prints, first = windows(words, min_words)
                if not len(first):
                    continue
                anchors, row = smallest[first], np.searchsorted(words.rows, first, "right") - 1
                new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])])
                begin = np.flatnonzero(new)
                since = np.arange(len(first)) - np.repeat(begin, np.diff(np.append(begin, len(first))))
                since %= RUN_WINDOWS
                loops = np.zeros(len(first), bool)  # the same window is in this run before
                for lag in range(1, min(RUN_WINDOWS, len(first))):
                    loops[lag:] |= (prints[lag:] == prints[:-lag]) & (since[lag:] >= lag)
                begin = np.flatnonzero(since == 0)
                loops = np.logical_or.reduceat(loops, begin)
                size = np.diff(np.append(begin, len(first))) + min_words - 1
                begin, anchors, row = first[begin], anchors[begin], row[begin]
                keys = range_prints(words.prints, begin, begin + size)
                parts.append((ids[texts.first + row], begin - words.rows[row], size, loops, anchors, keys))
            if not parts:
                continue
            columns = [np.concatenate(x) for x in zip(*parts)]
            owner, start, _, _, anchors, keys = columns
            shard = (anchors % np.uint64(shards)).astype(np.int64)
            later = _earlier_equal(keys, owner, start)[1]
            shard[later] = -1 - owner[later] % shards
            yield _pack(shard, columns, _PRINTS)

    return docs.mapInArrow(run, _PACKED)


def _compare_prints(rows: pa.Table) -> pa.Table:
    """Spans of pieces that start earlier, and the pieces of the shard that may share a part with another."""
    pieces, _ = _unpacked(rows, _PRINTS)
    owner, start, size, loops, anchor, key = pieces.values()
    if rows["shard"][0].as_py() < 0:
        return _found(owner, start, size)
    first, later = _earlier_equal(key, owner, start)
    # Only anchors of several different pieces, and loops, can hide more.
    _, place, often = np.unique(anchor[first], return_inverse=True, return_counts=True)
    first = first[(often[place] > 1) | (loops[first] > 0)]
    return pa.concat_tables([_found(owner[later], start[later], size[later]),
                             _found(owner[first], start[first], size[first], anchor[first])])


def _piece_words(rows: DataFrame, shards: int) -> DataFrame:
    """Word codes of the pieces (``wanted``) of each document, packed by shard for each batch of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["wanted"].is_valid())
            ids, parts = batch["doc_id"].to_numpy(), []
            for texts in text_blocks(batch["text"], 1 << 20):
                words = split_words(texts)
                wanted = batch["wanted"].slice(texts.first, len(texts))
                row = np.repeat(np.arange(len(texts)), wanted.value_lengths().to_numpy())
                start, end, anchor = (x.to_numpy() for x in wanted.flatten().flatten())
                units, unit = _packed_codes(texts.data, words)
                begin, size = words.rows[row] + start, end - start
                codes = np.empty(len(row), object)
                codes[:] = [units[a:b].tobytes() for a, b in zip(unit[begin], unit[begin + size])]
                parts.append((ids[texts.first + row], start, size, anchor, codes))
            if parts:
                owner, start, size, anchor, codes = (np.concatenate(x) for x in zip(*parts))
                yield _pack(anchor.view(np.uint64) % np.uint64(shards), [owner, start, size], _WORDS, codes)

    return rows.mapInArrow(run, _PACKED)


def _search_shard(rows: pa.Table, min_words: int) -> pa.Table:
    """Spans of words that start earlier in another piece of the shard, or in the same."""
    pieces, units = _unpacked(rows, _WORDS)
    owner, start, size = (x.astype(np.int64) for x in pieces.values())
    order = np.lexsort((start, owner))  # of the corpus
    ends, codes = np.cumsum(size), _unpacked_codes(units)
    lengths = size[order]
    begin = np.cumsum(lengths + 1) - lengths - 1
    piece = np.repeat(np.arange(len(order)), lengths)
    within = np.arange(lengths.sum()) - (np.cumsum(lengths) - lengths)[piece]
    text = np.zeros(int((lengths + 1).sum()), np.int64)
    text[begin[piece] + within] = np.unique(codes[(ends - size)[order][piece] + within], return_inverse=True)[1] + 1
    places, firsts = PassageIndex(text, min_words).first_places(text, begin, begin + lengths)
    places = np.sort(places[firsts < places])
    piece = np.searchsorted(begin, places, "right") - 1
    new = np.concatenate([[True], (np.diff(places) != 1) | (np.diff(piece) != 0)]) if len(places) else []
    runs = np.flatnonzero(new)
    width = np.diff(np.append(runs, len(places))) + min_words - 1
    piece, places = piece[runs], places[runs]
    return _found(owner[order][piece], start[order][piece] + places - begin[piece], width)


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (in words) of passages that occur earlier; they may overlap.

    Earlier is a smaller ``doc_id``, or an earlier start in the same document.  Rows without
    an id or a text take no part; rows that repeat an id are one document if their texts are equal.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    own = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    shards = max(1, math.ceil((own.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / SHARD_BYTES))
    kinds = "doc_id long, start int, end int, anchor long"
    folder = work_dir(spark, "repeats")
    _piece_prints(own, min_words, shards).groupBy("shard").applyInArrow(_compare_prints, kinds).write.parquet(folder)
    found = spark.read.schema(kinds).parquet(folder)

    wanted = found.where("anchor IS NOT NULL")
    shards = max(1, math.ceil((wanted.agg(F.sum(F.expr("end - start"))).first()[0] or 0) / SHARD_WORDS))
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "anchor")).alias("wanted"))
    # Joined like the texts in remove_repeats, so that one shuffle of them serves both.
    edges = _piece_words(docs.join(wanted, "doc_id", "left"), shards).groupBy("shard").applyInArrow(
        lambda pieces: _search_shard(pieces, min_words), kinds)
    return found.where("anchor IS NULL").unionByName(edges).drop("anchor")


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    ``kept_text`` holds the words that no repeated passage covers, joined by one space.  A
    NULL text has no words.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = repeated_spans(docs, min_words).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows, out = batch.slice(at, 1000), []
                for text, spans in zip(rows["text"].cast(pa.large_binary()), rows["spans"].to_pylist()):
                    words = (text.as_py() or b"").split()  # bytes are split at the six gaps only
                    kept, end = [], 0
                    for span in sorted((s["start"], s["end"]) for s in spans or ()):
                        kept += words[end:max(end, span[0])]
                        end = max(end, span[1])
                    kept += words[end:]
                    out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], *(pa.array(x, kind) for x, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.string())))],
                    ["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.join(spans, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_text string")
