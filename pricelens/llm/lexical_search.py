"""Ranked lexical search over an inverted index, by Block-Max MaxScore.

``build_index`` cuts the corpus into shards of a few megabytes. Every shard
lists, for each of its terms, the documents that hold it, in blocks that cover
256 neighbouring documents. A block's head tells the greatest term count and
the shortest document in it, which bound what the term can add to any score.

``search`` brings the lists of the asked terms together by shard. A query's
lists whose bounds together stay below its k-th best score so far are not
essential: a document that only they hold cannot enter. Candidates come from
the essential lists alone. Before another list is read, the heads of its blocks
reject the candidates that cannot reach the k-th score any more, and only the
blocks of the others are unpacked. Each task keeps the best documents of every
query over its shards; these are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.vector_blocks import Best
from pricelens.llm.words import LETTERS, chunks, number_words
from pricelens.sources.storage import job_folder

BLOCK_DOCUMENTS = 256
#: Queries that one task works on together.
QUERY_BLOCK = 1024
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Each shard has one row under this name, with the ids and lengths of its documents.
DOCUMENTS = ""
_HEAD = np.dtype([("block", "<u4"), ("size", "<u4"), ("most", "<u4"), ("shortest", "<u4")])
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Bytes of ``data`` cut at ``ends``, counted in items."""
    offsets = np.append(0, ends).astype(np.int64) * data.dtype.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def _shard(number: int, ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
    lengths, codes, terms = number_words(texts, LETTERS)
    pair, times = np.unique(codes.astype(np.int64) * len(ids) + np.repeat(np.arange(len(ids)), lengths), return_counts=True)
    term, document = pair // len(ids), pair % len(ids)
    # A count above 255 takes several places, which add up.
    places = (times + 254) // 255
    postings = np.full((places.sum(), 2), 255, np.uint8)
    postings[:, 0] = np.repeat(document % BLOCK_DOCUMENTS, places)
    postings[np.cumsum(places) - 1, 1] = times - 255 * (places - 1)
    first = np.flatnonzero(np.diff(term * (len(ids) + 1) + document // BLOCK_DOCUMENTS, prepend=-1))
    heads = np.zeros(len(first), _HEAD)
    if len(first):
        heads["block"] = document[first] // BLOCK_DOCUMENTS
        heads["size"] = np.add.reduceat(places, first)
        heads["most"] = np.maximum.reduceat(times, first)
        heads["shortest"] = np.minimum.reduceat(lengths[document], first)
    every = np.arange(len(terms))
    columns = [np.full(len(terms), number), terms, np.bincount(term, minlength=len(terms)), np.bincount(term, times, len(terms)).astype(np.int64),
               _binary(heads, np.searchsorted(term[first], every, side="right")),
               _binary(postings.view("<u2").ravel(), np.searchsorted(np.repeat(term, places), every, side="right"))]
    own = [[number], [DOCUMENTS], [np.count_nonzero(lengths)], [lengths.sum()], [ids.tobytes()], [lengths.astype(np.int64).tobytes()]]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    names = ["shard", "term", "documents", "occurrences", "heads", "postings"]
    return pa.RecordBatch.from_arrays([pa.concat_arrays([pa.array(a, t), b if isinstance(b, pa.Array) else pa.array(b, t)])
                                       for a, b, t in zip(own, columns, types)], names)


def build_index(documents: DataFrame) -> DataFrame:
    """Inverted index of all ``documents`` (doc_id, text): one row per shard and term.

    Write it to a table before searching. Terms are runs of letters, digits and
    non-ASCII characters; only A-Z are lower-cased. A null text has no terms.
    Rows without a doc_id are left out; rows that share one are documents of
    their own.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, part in enumerate(chunks(batches)):
            yield _shard((TaskContext.get().partitionId() << 32) + turn, part.column(0).to_numpy(zero_copy_only=False), part.column(1))

    return documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        index, "shard long, term string, documents long, occurrences long, heads binary, postings binary")


class _Corpus:
    """How much a term adds to a document's score; all numbers are whole."""

    def __init__(self, documents: int, occurrences: int):
        self.documents, self.occurrences = documents, max(1, occurrences)

    def gain(self, weight: int, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        times = times.astype(np.int64)
        size = 50 + 50 * lengths.astype(np.int64) * self.documents // self.occurrences
        return weight * (1_000_000_000 * times // (1000 * times + 20 * size))


class _List:
    """The documents of a shard that hold one term."""

    def __init__(self, corpus: _Corpus, lengths: np.ndarray, weight: int, heads: bytes, postings: bytes):
        self.corpus, self.lengths, self.weight = corpus, lengths, weight
        self.heads, self.postings = np.frombuffer(heads, _HEAD), np.frombuffer(postings, np.uint8).reshape(-1, 2)
        self.ends = np.cumsum(self.heads["size"], dtype=np.int64)
        gains = corpus.gain(weight, self.heads["most"], self.heads["shortest"])
        self.bound = int(gains.max())
        self.block_bounds = np.zeros(len(lengths) // BLOCK_DOCUMENTS + 1, np.int64)
        self.block_bounds[self.heads["block"]] = gains

    def unpack(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the blocks at places ``which``, and what the term adds to each."""
        sizes = self.heads["size"][which].astype(np.int64)
        at = np.arange(sizes.sum()) + np.repeat(self.ends[which] - np.cumsum(sizes), sizes)
        document = self.postings[at, 0] + np.repeat(self.heads["block"][which].astype(np.int64) * BLOCK_DOCUMENTS, sizes)
        first = np.flatnonzero(np.diff(document, prepend=-1))
        document, times = document[first], np.add.reduceat(self.postings[at, 1], first, dtype=np.int64)
        return document, self.corpus.gain(self.weight, times, self.lengths[document])

    @cached_property
    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        return self.unpack(np.arange(len(self.heads)))

    def of(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if "whole" in self.__dict__:
            return self.whole
        return self.unpack(np.flatnonzero(np.isin(self.heads["block"], blocks)))


def _candidates(lists: list[_List], documents: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that score at least ``least`` (above 0), and their scores."""
    lists = sorted(lists, key=lambda one: one.bound)
    below = np.cumsum([one.bound for one in lists])
    essential = int(np.searchsorted(below, least))
    scores = np.zeros(documents, np.int64)
    for one in lists[essential:]:
        found, gains = one.whole
        scores[found] += gains
    left = np.flatnonzero(scores)
    for turn in range(essential - 1, -1, -1):
        block = left // BLOCK_DOCUMENTS
        reach = scores[left] + lists[turn].block_bounds[block] + (below[turn - 1] if turn else 0)
        left, block = left[reach >= least], block[reach >= least]
        if not len(left):
            break
        found, gains = lists[turn].of(np.unique(block[lists[turn].block_bounds[block] > 0]))
        scores[found] += gains
    left = left[scores[left] >= least]
    return left, scores[left]


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: the ``k`` best documents of each of the ``queries`` (item_id, text).

    ``index`` is a table that ``build_index`` made. Equal scores rank by
    doc_id; documents without any term of the query, or with a score of 0, are
    left out. Queries that share an item_id count as one with the terms of
    both; rows without an item_id are left out.
    """
    total = index.where(F.col("term") == DOCUMENTS).agg(F.sum("documents"), F.sum("occurrences")).first()
    corpus = _Corpus(total[0] or 0, total[1] or 0)
    parts = -(-queries.count() // QUERY_BLOCK) or 1
    terms = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(TERM), F.lit(0))
    asked = (queries.where("item_id is not null").select(
        F.pmod(F.xxhash64("item_id"), F.lit(parts)).alias("part"), F.col("item_id").cast("long").alias("item_id"),
        F.explode(F.concat(F.coalesce(terms, F.array().cast("array<string>")), F.array(F.lit(DOCUMENTS)))).alias("term"))
        .groupBy("part", "term").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    held = index.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("documents").alias("held"))
    weight = F.floor(1000 * F.log((2.0 * corpus.documents + 2) / (2 * F.col("held") + 1))).cast("long")
    # Read back from a table, the terms have a known size, and Spark need not shuffle the index to meet a few of them.
    folder = job_folder(index.sparkSession, "asked-terms")
    asked.join(held, "term").withColumn("weight", weight).write.parquet(folder)
    lists = (index.join(index.sparkSession.read.parquet(folder), "term")
             .select("part", "shard", "term", "items", "weight", "heads", "postings")
             .repartition("part", "shard").sortWithinPartitions("part", "shard", "term"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, shards in groupby(rows, lambda row: row.part):
            best = None
            for _, group in groupby(shards, lambda row: row.shard):
                own = next(group)
                ids, lengths = np.frombuffer(own.heads, np.int64), np.frombuffer(own.postings, np.int64)
                items = own.items
                best = best or Best(len(items), k, np.dtype(np.int64))
                lists_of: list[list[_List]] = [[] for _ in items]
                for row in group:
                    one = _List(corpus, lengths, row.weight, row.heads, row.postings)
                    for item in np.searchsorted(items, row.items):
                        lists_of[item].append(one)
                for item, held_lists in enumerate(lists_of):
                    found, scores = _candidates(held_lists, len(ids), max(1, int(best.limit()[item])))
                    if len(found):
                        best.merge(np.array([item]), scores[None], ids[found][None])
            filled = best.scores > 0
            yield pd.DataFrame({"item_id": np.repeat(items, filled.sum(1)), "doc_id": best.ids[filled], "score": best.scores[filled]})

    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (lists.mapInPandas(run, "item_id long, doc_id long, score long").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
