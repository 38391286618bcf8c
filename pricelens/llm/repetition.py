"""Stretches of text that repeat themselves word for word: periodic runs.

Periods are searched octave by octave, from P to 2P - 1 words. For each octave
a document is cut into overlapping tiles around boundaries 2P words apart. At a
boundary, the Z-values to the right and to the left tell for each period how
far the words equal those one period on. Every run of four periods or more
holds a boundary and shows up in its tile, cut off where the tile ends. The
fragments are shuffled by document and period and stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.words import AS_WRITTEN, chunks, number_words

MIN_PERIODS = 4
MIN_WORDS = 6
#: A tile reaches this many times P words to both sides of its boundary.
REACH = 6
#: Z-values up to this size are found for all boundaries at once, greater ones boundary by boundary.
SHORT = 16
_PAIRS = 1 << 20
_RUNS = "array<struct<start: long, period: long, length: long>>"


def _short_z(words: np.ndarray, at: np.ndarray, period: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on equal those a ``period`` later, up to ``SHORT`` and ``room``; ``step`` is the direction."""
    z, alive = np.zeros(len(at), np.int64), np.flatnonzero(room > 0)
    for turn in range(SHORT):
        place = at[alive] + step * turn
        alive = alive[words[place] == words[place + period[alive]]]
        z[alive] += 1
        alive = alive[room[alive] > turn + 1]
    return z


def _z(words: np.ndarray, at: int, period: int, room: int, step: int) -> int:
    """The same up to ``room``, for one boundary and period."""
    done, width = 0, 4 * SHORT
    while done < room:
        width = min(2 * width, room - done)
        here = slice(at + done, at + done + width) if step > 0 else slice(at - done - width + 1, at - done + 1)
        equal = (words[here] == words[here.start + period:here.stop + period])[::step]
        if not equal.all():
            return done + int(equal.argmin())
        done += width
    return done


def _tile(words: np.ndarray, boundary: int, periods: np.ndarray, left: int, right: int) -> Iterator[tuple[int, int, int]]:
    """Period, start and end of the stretches in one tile whose words equal those a period later.

    Stretches that also repeat themselves at a divisor of the period belong to
    another octave. They are left out in every tile that they cross, since a
    part of one would look like a run of its own. So a tile never has many.
    """
    while len(periods):
        period, periods = int(periods[0]), periods[1:]
        start = boundary - _z(words, boundary - 1, period, boundary - left, -1)
        end = boundary + _z(words, boundary, period, right - period - boundary, 1)
        if end - start < (MIN_PERIODS - 1) * period:
            continue
        divisors = np.arange(1, period // 2 + 1)
        divisors = divisors[period % divisors == 0].tolist()
        shorter = next((one for one in divisors if _z(words, start, one, period, 1) == period), None)
        if shorter is None:
            yield period, start, end
        else:  # and so do its multiples
            periods = periods[(periods % shorter > 0) | (boundary + periods >= end + period)]


def _fragments(words: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of document, period, start and end for documents that lie in ``words`` end to end."""
    starts = np.append(0, ends[:-1])
    octave = 1
    while len(some := np.flatnonzero(ends - starts >= max(MIN_WORDS, MIN_PERIODS * octave))):
        tiles = (ends[some] - starts[some] - octave - 1) // (2 * octave) + 1
        document = np.repeat(some, tiles)
        boundary = starts[document] + 2 * octave * (np.arange(len(document)) - np.repeat(np.cumsum(tiles) - tiles, tiles))
        left, right = np.maximum(starts[document], boundary - REACH * octave), np.minimum(ends[document], boundary + (REACH + 2) * octave)
        for first in range(0, len(boundary), max(1, _PAIRS // octave)):
            part = np.arange(first, min(len(boundary), first + max(1, _PAIRS // octave)))
            for lowest in range(octave, 2 * octave, _PAIRS):
                periods = np.arange(lowest, min(2 * octave, lowest + _PAIRS))
                tile, period = np.repeat(part, len(periods)), np.tile(periods, len(part))
                inside = boundary[tile] + period < right[tile]
                tile, period = tile[inside], period[inside]
                same = words[boundary[tile]] == words[boundary[tile] + period]
                tile, period = tile[same], period[same]
                after = _short_z(words, boundary[tile], period, right[tile] - period - boundary[tile], 1)
                before = _short_z(words, boundary[tile] - 1, period, boundary[tile] - left[tile], -1)
                known = (after < SHORT) & (before < SHORT)
                good = known & (after + before >= (MIN_PERIODS - 1) * period)
                yield np.stack([document[tile[good]], period[good], boundary[tile[good]] - before[good], boundary[tile[good]] + after[good]], 1)
                more, cut = np.unique(tile[~known], return_index=True)
                rows = [(document[one], *stretch) for one, choice in zip(more, np.split(period[~known], cut[1:]))
                        for stretch in _tile(words, int(boundary[one]), choice, int(left[one]), int(right[one]))]
                yield np.array(rows, np.int64).reshape(-1, 4)
        octave *= 2


def find_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with a column ``runs``: each text's periodic runs by start, then period.

    A run is a stretch of words with smallest period q, at least four periods
    and six words long, that no neighbouring word extends. Words are separated
    by ASCII blanks and numbered from 0. Texts that are null, empty or without
    runs get an empty array. Rows may repeat or lack a doc_id; an existing
    column ``runs`` is replaced.
    """
    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            counts, words, _ = number_words(part.column("text"), AS_WRITTEN)
            ends = np.cumsum(counts)
            for rows in _fragments(words, ends):
                if len(rows):
                    base = (ends - counts)[rows[:, 0]]
                    own = part.select(["doc_id", "digest"]).take(pa.array(rows[:, 0]))
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array(rows[:, 1]), pa.array(rows[:, 2] - base), pa.array(rows[:, 3] - base)],
                                                     ["doc_id", "digest", "period", "first", "last"])

    own = ["doc_id", "digest"]
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text")
    found = texts.mapInArrow(fragments, "doc_id long, digest long, period long, first long, last long")
    in_order = Window.partitionBy(*own, "period").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.sum(F.when(F.col("first") <= F.col("reached"), 0).otherwise(1)).over(in_order)
    length = F.col("last") - F.col("first") + F.col("period")
    runs = (found.withColumn("reached", reached).withColumn("stretch", stretch)
            .groupBy(*own, "period", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select(*own, "period", F.col("first").alias("start"), length.alias("length"))
            .where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_PERIODS * F.col("period")))
            .groupBy(*own, "start", "length").agg(F.min("period").alias("period"))
            .groupBy(*own).agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
            .select(F.col("doc_id").alias("run_doc_id"), F.col("digest").alias("run_digest"), "runs"))
    rows = documents.drop("runs").select(F.struct("*").alias("document"))
    same = (F.col("document.doc_id").cast("long").eqNullSafe(F.col("run_doc_id"))) & (F.xxhash64("document.text") == F.col("run_digest"))
    return rows.join(runs, same, "left").select("document.*", F.coalesce("runs", F.array().cast(_RUNS)).alias("runs"))


def collapse(text: Column, runs: Column) -> Column:
    """The text's words joined by single spaces, with one period left of each run; empty for a null text.

    A word goes if any run holds it after that run's first period.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    repeated = lambda at: F.exists(runs, lambda run: (at >= run["start"] + run["period"]) & (at < run["start"] + run["length"]))
    return F.array_join(F.filter(words, lambda word, at: ~repeated(at)), " ")
