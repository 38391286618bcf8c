"""Removing passages that an earlier document already has.

Every string of ``length`` bytes that also starts in a document with a smaller
id is removed. The strings of a document fall into runs with the same smallest
k-byte hash, so equal strings of two documents always have the same anchor.
The runs are gathered by anchor and arrive in order of document id. Each batch
of them is sorted into an array of its strings, scanned against the arrays of
earlier batches, and added to them; arrays of similar size are merged, so that
there are only logarithmically many. Arrays are sorted by a 64-bit hash of each
string; strings with equal hashes are compared byte by byte.

A task keeps the arrays of one anchor only, and at most ``open_strings`` strings
of it. If an anchor has more, as short common phrases do, the strings that no
earlier one of the same part equals are written out and compared across parts
by a second shuffle, each under its own bytes. Of equal runs that are read
together, only those of the smallest document are sent, so a passage that very
many documents share does not load the task of its anchor.

Most anchors occur in one document only. A bit set of fixed size keeps their
runs from being sent. The result does not depend on it: runs that it lets
through are sorted out under their anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.sources.storage import job_folder

LENGTH = 50
ANCHOR_BYTES = 20
#: Places in the bit set of repeated anchors; a full one only sorts out less.
FILTER_BITS = 1 << 27
_BITMAP_BITS = 32_768
#: Strings of one anchor that a task keeps at once, about 80 bytes each.
OPEN_STRINGS = 500_000
HASH_BITS = 64
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
BATCH_BYTES = 4_000_000


def _word_places(length: int) -> list[int]:
    """Where 8-byte words start that together cover ``length`` (8 or more) bytes."""
    return [*range(0, length - 8, 8), length - 8]


def _words(buffer: np.ndarray) -> np.ndarray:
    """The 8-byte word from each position on."""
    return np.ndarray((max(len(buffer) - 7, 0),), np.uint64, np.ascontiguousarray(buffer), 0, (1,))


def _hashes(buffer: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` (8 or more) bytes from each position on."""
    count = len(buffer) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    words, value = _words(buffer), np.full(count, _ODD[2])
    for at in _word_places(length):
        value = (value ^ words[at:at + count]) * _ODD[0]
        value ^= value >> np.uint64(29)
    value *= _ODD[1]
    return value ^ (value >> np.uint64(32))


@dataclass(frozen=True)
class Runs:
    """Runs of strings with one anchor: their document, first position in ``buffer`` and number of strings."""

    document: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def _runs(buffer: np.ndarray, sizes: np.ndarray, length: int) -> Runs:
    """Cut documents, laid end to end in ``buffer``, into runs; strings never cross documents."""
    smallest, width, reach = _hashes(buffer, ANCHOR_BYTES), 1, length - ANCHOR_BYTES + 1
    while 2 * width <= reach:
        smallest, width = np.minimum(smallest[:-width], smallest[width:]), 2 * width
    if width < reach:
        smallest = np.minimum(smallest[:len(smallest) - (reach - width)], smallest[reach - width:])
    document = np.repeat(np.arange(len(sizes)), sizes)[:len(smallest)]
    inside = np.arange(len(smallest)) + length <= np.cumsum(sizes)[document]
    new = np.ones(len(smallest), bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (document[1:] != document[:-1]) | ~inside[:-1]
    start = np.flatnonzero(new & inside)
    stop = np.append(np.flatnonzero(new | ~inside), len(smallest))
    count = stop[np.searchsorted(stop, start, side="right")] - start
    return Runs(document[start], start, count, smallest[start])


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents of a few megabytes at a time: ids, sizes and all bytes."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids.append(doc_id), texts.append(text.encode("utf-8", "surrogatepass"))
            size += len(texts[-1])
            if size >= BATCH_BYTES:
                yield np.array(ids), np.array(list(map(len, texts))), np.frombuffer(b"".join(texts), np.uint8)
                ids, texts, size = [], [], 0
        if size:
            yield np.array(ids), np.array(list(map(len, texts))), np.frombuffer(b"".join(texts), np.uint8)


def _stretches(seen: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last string of each unbroken stretch of seen strings of one run."""
    new = run[1:] != run[:-1]
    first, last = seen.copy(), seen.copy()
    first[1:] &= new | ~seen[:-1]
    last[:-1] &= new | ~seen[1:]
    return np.flatnonzero(first), np.flatnonzero(last)


def _is_set(bits: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    place = anchor.view(np.int64) % (8 * len(bits))
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside free their shuffle files when they end, not when Spark's driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def repeated_anchors(documents: DataFrame, length: int = LENGTH) -> np.ndarray:
    """Bit set, of ``FILTER_BITS`` places whatever the corpus, of the anchors that occur in more than one document."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, sizes, buffer in _texts(batches):
            runs = _runs(buffer, sizes, length)
            order = np.lexsort((runs.document, runs.anchor))
            anchor, document = runs.anchor[order], runs.document[order]
            first = np.ones(len(anchor), bool)
            first[1:] = (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1])
            value, documents_with = np.unique(anchor[first], return_counts=True)
            yield pd.DataFrame({"anchor": value.view(np.int64), "documents": documents_with})

    place = F.pmod("anchor", F.lit(FILTER_BITS)) + 1
    bits = (documents.mapInPandas(count, "anchor long, documents long").groupBy("anchor").agg(F.sum("documents").alias("documents"))
            .where("documents > 1").groupBy(F.bitmap_bucket_number(place).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    with _shuffles_freed(documents.sparkSession):
        parts = bits.collect()
    found = np.zeros((FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for part in parts:
        found[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    return found.ravel()


@dataclass(frozen=True)
class Strings:
    """Strings with their hash, document, position in it and bytes (as 8-byte words, one row each)."""

    key: np.ndarray
    document: np.ndarray
    start: np.ndarray
    words: np.ndarray

    def __len__(self) -> int:
        return len(self.key)

    def merge(self, other: Strings) -> Strings:
        key = np.append(self.key, other.key)
        order = np.argsort(key)
        return Strings(key[order], np.append(self.document, other.document)[order], np.append(self.start, other.start)[order],
                       np.concatenate([self.words, other.words])[order])


class StringIndex:
    """Sorted arrays of the strings that no smaller document has, the largest array first.

    Batches arrive in order of document. Different strings with one hash are
    kept apart: the later one moves on to the next free value, as it does again
    whenever it is looked up.
    """

    def __init__(self, length: int = LENGTH):
        self.places, self.levels = _word_places(length), []

    def __len__(self) -> int:
        return sum(map(len, self.levels))

    def add(self, buffer: np.ndarray, at: np.ndarray, key: np.ndarray, document: np.ndarray, start: np.ndarray,
            keep: bool = True) -> np.ndarray:
        """Tells for each string, at ``at`` in ``buffer``, whether a smaller document has it too; with ``keep``, adds those without."""
        words, key, seen, todo = _words(buffer), key.copy(), np.zeros(len(at), bool), np.arange(len(at))
        while len(todo):
            order = todo[np.argsort(key[todo])]
            new = np.flatnonzero(np.append(True, key[order[1:]] != key[order[:-1]]))
            sizes = np.diff(np.append(new, len(order)))
            group, first = np.repeat(np.arange(len(new)), sizes), np.minimum.reduceat(order, new)
            owner, several, stored = document[first], sizes > 1, []
            for level in self.levels:
                place = np.minimum(np.searchsorted(level.key, key[first]), len(level) - 1)
                found = np.flatnonzero(level.key[place] == key[first])
                owner[found], several[found] = level.document[place[found]], True
                stored.append((found, level.words[place[found]]))
            shared, other = np.flatnonzero(several[group]), np.zeros(len(order), bool)
            for column, offset in enumerate(self.places):
                held = words[at[first] + offset]
                for found, known in stored:
                    held[found] = known[:, column]
                other[shared] |= words[at[order[shared]] + offset] != held[group[shared]]
            seen[order] = ~other & (owner[group] < document[order])
            if keep:
                self._store(order[~other & ~seen[order]], words, at, key, document, start)
            todo = order[other]
            key[todo] += np.uint64(1)
        return seen

    def _store(self, some: np.ndarray, words: np.ndarray, at: np.ndarray, key: np.ndarray, document: np.ndarray, start: np.ndarray) -> None:
        if len(some):
            self.levels.append(Strings(key[some], document[some], start[some], words[at[some][:, None] + self.places]))
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            self.levels.append(self.levels.pop().merge(self.levels.pop()))

    def take(self) -> Iterator[pd.DataFrame]:
        """Empty the index and hand out its strings, with their bytes."""
        levels, self.levels = self.levels, []
        for level in levels:
            width = level.words.shape[1] * 8
            for i in range(0, len(level), 50_000):
                part = slice(i, i + 50_000)
                raw = level.words[part].tobytes()
                yield pd.DataFrame({"doc_id": level.document[part], "start": level.start[part], "end": 0,
                                    "string": [raw[j:j + width] for j in range(0, len(raw), width)]})


def _scan(batches: Iterator[pd.DataFrame], length: int, open_strings: int, hash_bits: int) -> Iterator[pd.DataFrame]:
    """Ranges that smaller documents cover, and strings still to be compared, from runs in order of anchor and document."""
    index, anchor, divided = StringIndex(length), None, False
    mask = np.uint64((1 << hash_bits) - 1)

    def covered(runs: pd.DataFrame, into: StringIndex, keep: bool) -> pd.DataFrame:
        buffer = np.frombuffer(b"".join(runs["run"]), np.uint8)
        sizes = runs["run"].map(len).to_numpy(np.int64)
        counts = sizes - length + 1
        row = np.repeat(np.arange(len(runs)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = (np.cumsum(sizes) - sizes)[row] + place
        document, start = runs["doc_id"].to_numpy()[row], runs["start"].to_numpy()[row] + place
        first, last = _stretches(into.add(buffer, at, _hashes(buffer, length)[at] & mask, document, start, keep), row)
        return pd.DataFrame({"doc_id": document[first], "start": start[first], "end": start[last] + length, "string": None})

    for batch in batches:
        known = batch["end"].to_numpy() > 0
        yield batch.loc[known, ["doc_id", "start", "end"]].assign(string=None)
        runs = batch[~known]
        if runs.empty:
            continue
        keys, documents = runs["key"].to_numpy(), runs["doc_id"].to_numpy()
        going_on = int(np.searchsorted(keys, keys[0], "right")) if keys[0] == anchor else 0
        last = int(np.searchsorted(keys, keys[-1]))
        for begin, end in pairwise(sorted({0, going_on, last, len(keys)})):
            if keys[begin] != anchor and divided:
                yield from index.take()
            if keys[begin] != anchor:
                index, anchor, divided = StringIndex(length), keys[begin] if begin == last else None, False
            if anchor is None:  # whole anchors; those of one document have nothing to compare
                new = np.flatnonzero(np.append(True, keys[begin + 1:end] != keys[begin:end - 1]))
                sizes = np.diff(np.append(new, end - begin))
                several = documents[begin + new] < documents[begin + new + sizes - 1]
                yield covered(runs[begin:end][np.repeat(several, sizes)], index, False)
                continue
            yield covered(runs[begin:end], index, True)
            if len(index) > open_strings:
                yield from index.take()
                divided = True
    if divided:
        yield from index.take()


def repeated_spans(documents: DataFrame, length: int = LENGTH, open_strings: int = OPEN_STRINGS, hash_bits: int = HASH_BITS) -> DataFrame:
    """Byte ranges ``start`` to ``end`` (exclusive) of each ``doc_id`` that strings of smaller documents cover; ranges may overlap."""
    spark = documents.sparkSession
    repeated = spark.sparkContext.broadcast(repeated_anchors(documents, length))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, sizes, buffer in _texts(batches):
            runs, raw, offsets = _runs(buffer, sizes, length), buffer.tobytes(), np.cumsum(sizes) - sizes
            some = _is_set(repeated.value, runs.anchor)
            begin, document = runs.start[some], runs.document[some]
            end = begin + runs.count[some] + length - 1
            texts = np.empty(len(begin), object)
            texts[:] = [raw[a:b] for a, b in zip(begin.tolist(), end.tolist())]
            doc_id, start, equal = ids[document], begin - offsets[document], pd.factorize(texts)[0]
            smallest = np.full(len(begin), np.iinfo(np.int64).max)
            np.minimum.at(smallest, equal, doc_id)
            copy = smallest[equal] < doc_id
            texts[copy] = None
            yield pd.DataFrame({"key": np.where(copy, doc_id, runs.anchor[some].view(np.int64)), "doc_id": doc_id, "start": start,
                                "end": np.where(copy, start + end - begin, 0), "run": texts})

    folder = job_folder(spark, "repeats")
    with _shuffles_freed(spark):
        (documents.mapInPandas(gather, "key long, doc_id long, start long, end long, run binary")
         .repartition("key").sortWithinPartitions("key", "doc_id")
         .mapInPandas(lambda batches: _scan(batches, length, open_strings, hash_bits), "doc_id long, start long, end long, string binary")
         .write.parquet(folder))
    found = spark.read.parquet(folder)
    divided = found.where("string is not null").withColumn("first", F.min("doc_id").over(Window.partitionBy("string")))
    return found.where("string is null").select("doc_id", "start", "end").union(
        divided.where("doc_id > first").select("doc_id", "start", F.col("start") + length))


def drop_repeats(documents: DataFrame, length: int = LENGTH, open_strings: int = OPEN_STRINGS, hash_bits: int = HASH_BITS) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes that remain), ``n_bytes``, ``n_removed`` and ``n_spans`` of each document.

    A null text counts as empty. Rows without a doc_id are left out; rows that
    share a doc_id must share their text. ``open_strings`` bounds the memory of a
    task; neither it nor ``hash_bits``, the bits used of each hash, changes the result.
    """
    texts = documents.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = (repeated_spans(texts, length, open_strings, hash_bits)
             .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, begins, stops in zip(texts, starts, ends):
            raw, parts, at, spans = text.encode("utf-8", "surrogatepass"), [], 0, 0
            for begin, stop in zip(begins, stops) if begins is not None else ():
                if begin > at or not spans:
                    parts.append(raw[at:begin])
                    spans += 1
                at = max(at, stop)
            kept = b"".join([*parts, raw[at:]])
            rows.append((kept, len(raw), len(raw) - len(kept), spans))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    joined = texts.join(spans, "doc_id", "left")
    return joined.select("doc_id", cut("text", "spans.start", "spans.end").alias("cut")).select("doc_id", "cut.*")
