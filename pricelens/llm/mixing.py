"""Mixing sources of documents to target weights.

Sizes are words. Every source gets a share of all words by its weight, at most
``max_repeats`` times its own size; what a capped source cannot take goes to
the others. Whole passes over a source come first. The words that remain are
fitted by lengths, not by documents: a table of how many documents have each
exact length is small, and a bounded knapsack over it finds how many of each
length to take so that the sum meets the budget. Which documents of a length
are taken is drawn by a seeded hash, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 20_240
#: Words that are left to the exact fit after lengths were taken in proportion.
EXACT_FIT_WORDS = 20_000
#: Documents of one source and length are ranked in so many parts, as one length can hold most of a source.
DRAW_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (source, source_size) with ``target``.

    Sources take ``weights`` in code-point order, over and over, null last.
    The level at which ``min(weight * level, cap)`` adds up to all words is the
    largest one found by capping the tightest sources first.
    """
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") - 1) % len(weights))
    ranked = (sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("int"))
              .withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_repeats)))
    tighter = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    everything = Window.partitionBy(F.lit(0))
    capped = F.coalesce(F.sum("cap").over(tighter.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(tighter.rowsBetween(0, Window.unboundedFollowing))
    return (ranked.withColumn("level", (F.sum("source_size").over(everything) - capped) / open_weight)
            .withColumn("target", F.least(F.col("cap"), F.col("weight") * F.max("level").over(everything)))
            .select(*sources.columns, "target"))


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near below ``budget`` as can be found.

    Most of the budget is taken from all lengths in proportion; the rest is a
    bounded knapsack, solved by dynamic programming over the reachable sums.
    """
    total = int((lengths * counts).sum())
    taken = np.array([int(n) * budget // total for n in counts.tolist()], np.int64) if total else counts * 0
    rest = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths):
        if rest > EXACT_FIT_WORDS and lengths[i]:
            more = min(int(counts[i] - taken[i]), (rest - EXACT_FIT_WORDS) // int(lengths[i]))
            taken[i] += more
            rest -= more * int(lengths[i])
    # Each sum remembers the item by which it was first reached; items are powers of two of a length.
    by = np.full(rest + 1, -1, np.int64)
    reached = np.zeros(rest + 1, bool)
    reached[0] = True
    items: list[tuple[int, int]] = []
    for i in np.argsort(lengths):
        left, part = int(counts[i] - taken[i]), 1
        while left and 0 < lengths[i] * min(part, left) <= rest and not reached[rest]:
            part = min(part, left)
            step = int(lengths[i]) * part
            new = np.flatnonzero(reached[:-step] & ~reached[step:]) + step
            reached[new], by[new] = True, len(items)
            items.append((int(i), part))
            left, part = left - part, part * 2
    best = int(np.flatnonzero(reached)[-1])
    while best:
        i, part = items[by[best]]
        taken[i] += part
        best -= int(lengths[i]) * part
    return taken


def _plan(histogram: pd.DataFrame, max_repeats: int) -> pd.DataFrame:
    """How often to take every document of each length, and how many of them once more.

    Where single further copies cannot fill the budget, because one document
    holds much of its source, the others are taken again up to the limit.
    """
    histogram = histogram.sort_values("size")
    size, target = int(histogram["source_size"].iloc[0]), round(float(histogram["target"].iloc[0]))
    lengths, documents = histogram["size"].to_numpy(), histogram["documents"].to_numpy()
    passes = target // size if size else 0
    rest, extra = target - passes * size, documents * 0
    for _ in range(passes, max_repeats):
        more = fit_lengths(lengths, documents, rest)
        extra, rest = extra + more, rest - int((lengths * more).sum())
    return histogram.assign(passes=passes + extra // documents, extra=extra % documents)[
        ["source_key", "size", "source_size", "target", "passes", "extra"]]


def mix(documents: DataFrame, keep: list[str] | None = None, weights: tuple[float, ...] = WEIGHTS,
        max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document: ``document``, ``size``, ``source_size``, ``target``, ``copies``.

    ``document`` is a struct of the columns ``keep`` (default: all). A null text
    has no words; documents without words cost nothing and are taken once.
    """
    sized = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in keep or documents.columns)).alias("document"), "source",
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source_key"),
        word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    sized = sized.withColumn("part", F.shiftrightunsigned("draw", 64 - DRAW_BITS))
    parts = sized.groupBy("source_key", "size", "part").agg(F.count("*").alias("documents"), F.min("source").alias("source"))
    lengths = parts.groupBy("source_key", "size").agg(F.sum("documents").alias("documents"), F.min("source").alias("source"))
    sources = source_targets(lengths.groupBy("source_key").agg(
        F.min("source").alias("source"), F.sum(F.col("size") * F.col("documents")).alias("source_size")), weights, max_repeats)
    plan = lengths.drop("source").join(sources.drop("source"), "source_key").groupBy("source_key").applyInPandas(
        lambda histogram: _plan(histogram, max_repeats), "source_key string, size long, source_size long, target double, passes long, extra long")

    earlier = Window.partitionBy("source_key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    drawn = parts.drop("source").withColumn("before", F.coalesce(F.sum("documents").over(earlier), F.lit(0))).drop("documents")
    rank = F.row_number().over(Window.partitionBy("source_key", "size", "part").orderBy("draw"))
    copies = F.when(F.col("size") == 0, 1).otherwise(
        F.col("passes") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("int")).cast("int")
    return (sized.withColumn("rank", rank).join(drawn.join(plan, ["source_key", "size"]), ["source_key", "size", "part"])
            .select("document", "size", "source_size", "target", copies.alias("copies")))


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``documents`` as the mix has them: rows repeated or left out, columns unchanged."""
    mixed = mix(documents, None, weights, max_repeats).where("copies > 0")
    return (mixed.select("document", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*(F.col(f"document.`{c}`") for c in documents.columns)))
