"""Scoring texts with a log-bilinear language model.

The model predicts each word from the one before. The most frequent words are
symbols of their own; all others share a symbol with words that end alike, and
within it a word's probability follows its count. A symbol has a vector as
context and one as prediction, whose product is its log-probability before
normalisation. All training texts count: Spark adds up how often each symbol
follows each other one, and noise-contrastive estimation fits the vectors to
that table, in which noise enters with its expected counts.

Counts of all words stay a table. Only words that make up a fixed share of the
training text travel to every task, so there can only be so many; the others,
none of which is frequent, are looked up by a join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import LOWER, chunks, number_words
from pricelens.sources.storage import job_folder

#: Text that a task works on at once; each of its words takes up to a hundred bytes meanwhile.
TEXT_BYTES = 2_000_000
#: Words with a smaller share of all training text are looked up by a join.
FREQUENT = 1 << 18
OWN_SYMBOLS = 1024
ENDINGS = 1009
SYMBOLS = OWN_SYMBOLS + ENDINGS
DIMENSIONS = 32
STEPS, STEP_SIZE, NOISE = 80, 0.1, 20
#: Pulls vectors to zero, where counts alone decide; it matters only for symbols that are seldom met.
RESTRAINT = 10.0
#: Longer words are counted by their digest, after a blank that no word has.
LONG_BYTES = 64
#: Closes every text, counts as a word and has the first symbol.
END = ""


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Words per text, number of each word, the distinct words, and the group of each one's last two bytes."""
    counts, codes, words = number_words(texts, LOWER)
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    data = np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()), np.uint8).astype(np.int64)
    ending = (data[ends - 1] + 256 * np.where(sizes > 1, data[ends - 2], 0)) % ENDINGS if len(ends) else ends
    if (sizes > LONG_BYTES).any():
        words = pa.array([" " + hashlib.sha256(word.encode("utf-8", "surrogatepass")).hexdigest() if size > LONG_BYTES else word
                          for word, size in zip(words.to_pylist(), sizes)], pa.string())
    return counts, codes, words, ending


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, TEXT_BYTES):
        _, codes, words, ending = _words(part.column("text"))
        yield pa.RecordBatch.from_arrays([pa.concat_arrays([words.cast(pa.string()), pa.array([END])]), pa.array(np.append(ending, -1)),
                                          pa.array(np.append(np.bincount(codes, minlength=len(words)), len(part)))], ["word", "ending", "times"])


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words with their counts, those with a symbol of their own first, and the size of each group of endings."""

    words: pa.Array
    times: np.ndarray
    groups: np.ndarray
    tokens: int
    distinct: int

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """For all texts end to end: text and symbol of each token, its number, and of each distinct word its place in ``words`` (or -1)."""
        counts, codes, words, ending = _words(texts)
        words = pa.concat_arrays([words.cast(pa.string()), pa.array([END])])
        place = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy(zero_copy_only=False)
        symbol = np.where((place >= 0) & (place < OWN_SYMBOLS), place, OWN_SYMBOLS + np.append(ending, 0))
        text = np.repeat(np.arange(len(texts)), counts + 1)
        token = np.full(len(text), len(words) - 1, np.int64)
        token[np.arange(len(codes)) + np.repeat(np.arange(len(texts)), counts)] = codes
        return text, symbol[token], token, place, words


def _fit(follows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context vectors, prediction vectors and biases from how often (row) symbols are followed by (column) others."""
    total = max(1.0, follows.sum())
    follows = (follows / total).astype(np.float32)
    noise = (follows.sum(0) + 1e-9).astype(np.float32)
    expected = NOISE * follows.sum(1)[:, None] * noise
    draw = np.random.default_rng(1)
    parameters = [draw.normal(0, 0.1, (SYMBOLS, DIMENSIONS)).astype(np.float32) for _ in range(2)] + [np.zeros(SYMBOLS, np.float32)]
    mean, square = [0 * p for p in parameters], [0 * p for p in parameters]
    for step in range(1, STEPS + 1):
        context, prediction, bias = parameters
        odds = np.exp(np.clip(context @ prediction.T + bias, -30, 30)) / NOISE
        slope = (follows - expected * odds) / (1 + odds)
        slopes = [slope @ prediction, slope.T @ context, slope.sum(0)]
        for i, gradient in enumerate(slopes):
            gradient = gradient - np.float32(RESTRAINT / total) * parameters[i]
            mean[i] = 0.9 * mean[i] + 0.1 * gradient
            square[i] = 0.99 * square[i] + 0.01 * gradient ** 2
            change = mean[i] / (1 - 0.9 ** step) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-9)
            parameters[i] = parameters[i] + STEP_SIZE * (1 - step / (STEPS + 1)) * change
    return parameters[0], parameters[1], parameters[2] + np.log(noise)


@dataclass(frozen=True)
class LanguageModel:
    """``counts`` has every training word with its count (``word``, ``times``)."""

    counts: DataFrame
    vocabulary: Vocabulary
    context: np.ndarray
    prediction: np.ndarray
    bias: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        """Base-10 log-probability of each symbol (column) after each other one (row)."""
        scores = self.context @ self.prediction.T + self.bias
        scores -= scores.max(1, keepdims=True)
        return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.float32(np.log(10))


def fit(texts: DataFrame) -> LanguageModel:
    """Learn from all ``texts`` (text); null texts count as empty ones, repeated rows each count."""
    spark = texts.sparkSession
    folder = job_folder(spark, "language-model")
    texts = texts.select("text")
    (texts.mapInArrow(_count_words, "word string, ending long, times long")
     .groupBy("word", "ending").agg(F.sum("times").alias("times")).write.parquet(folder))
    counts = spark.read.parquet(folder)
    groups = counts.groupBy("ending").agg(F.sum("times").alias("times"), F.count("*").alias("words")).toPandas()
    tokens = int(groups["times"].sum())
    frequent = (counts.where((F.col("times") * FREQUENT >= tokens) | (F.col("word") == END)).toPandas()
                .assign(rest=lambda rows: rows["word"] != END).sort_values(["rest", "times", "word"], ascending=[True, False, True]))
    if frequent.empty:
        frequent = pd.DataFrame({"word": [END], "ending": [-1], "times": [0]})
    own = frequent.iloc[:OWN_SYMBOLS]
    sizes = np.ones(ENDINGS, np.int64)
    for rows, sign in ((groups, 1), (own.assign(words=1), -1)):
        rows = rows[rows["ending"] >= 0]
        np.add.at(sizes, rows["ending"].to_numpy(np.int64), sign * (rows["times"] + rows["words"]).to_numpy(np.int64))
    vocabulary = Vocabulary(pa.array(frequent["word"], pa.string()), frequent["times"].to_numpy(np.int64), sizes, tokens, int(groups["words"].sum()))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, TEXT_BYTES):
            symbol = vocabulary.symbols(part.column("text"))[1]
            pair, times = np.unique(np.append(0, symbol[:-1]) * SYMBOLS + symbol, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(times)], ["pair", "times"])

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        follows = np.zeros(SYMBOLS * SYMBOLS)
        for batch in batches:
            follows[batch["pair"]] = batch["times"]
        context, prediction, bias = _fit(follows.reshape(SYMBOLS, SYMBOLS))
        yield pd.DataFrame({"symbol": np.arange(SYMBOLS), "context": list(context), "prediction": list(prediction), "bias": bias})

    # The table has at most SYMBOLS squared rows, whatever the corpus.
    fitted = (texts.mapInArrow(count_pairs, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times")).repartition(1)
              .mapInPandas(estimate, "symbol int, context array<float>, prediction array<float>, bias float").toPandas().sort_values("symbol"))
    if fitted.empty:  # no text at all: every symbol is as likely as any other
        none = np.zeros((SYMBOLS, DIMENSIONS), np.float32)
        return LanguageModel(counts, vocabulary, none, none, none[:, 0])
    return LanguageModel(counts, vocabulary, np.stack(fitted["context"]), np.stack(fitted["prediction"]), fitted["bias"].to_numpy())


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Log-probability of each text of ``documents`` (doc_id, text), to base 10.

    Columns: ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    that the training texts have), ``base_score`` (from word counts alone, each
    one raised by one) and ``score`` (the model's). Every row is scored, also
    repeated ones and those without a doc_id; a null text is an empty one.
    """
    vocabulary = model.vocabulary
    table = model.log_probabilities()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, TEXT_BYTES):
            text, symbol, token, place, words = vocabulary.symbols(part.column("text"))
            met = np.where(place >= 0, vocabulary.times[place], 0)
            raised = np.log10(met + 1.0)[token]
            base = raised - np.log10(vocabulary.tokens + vocabulary.distinct + 1)
            share = np.where(symbol < OWN_SYMBOLS, 0, raised - np.log10(vocabulary.groups)[np.maximum(symbol - OWN_SYMBOLS, 0)])
            own = table[np.append(0, symbol[:-1]), symbol] + share
            rare, times = np.unique((text * len(words) + token)[place[token] < 0], return_counts=True)
            size, more = len(part), len(rare)
            rows = pa.array(np.append(np.arange(size), rare // len(words)))
            totals = [np.bincount(text, values, size) for values in (np.ones(len(text)), met[token] > 0, base, own)]
            yield pa.RecordBatch.from_arrays(
                [*part.select(["doc_id", "digest"]).take(rows).columns,
                 pa.concat_arrays([pc.binary_join_element_wise("", part.column("digest").cast(pa.string()), " "), words.take(pa.array(rare % len(words)))]),
                 pa.array(np.append(np.zeros(size, np.int64), times)),
                 *(pa.array(np.append(t, np.zeros(more)).astype(kind)) for t, kind in zip(totals, (np.int64, np.int64, float, float)))],
                ["doc_id", "digest", "word", "times", "n_tokens", "n_known", "base_score", "score"])

    rated = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text").mapInArrow(
        rate, "doc_id long, digest long, word string, times long, n_tokens long, n_known long, base_score double, score double")
    rare = model.counts.where((F.col("times") * FREQUENT < vocabulary.tokens) & (F.col("word") != END)).select("word", F.col("times").alias("met"))
    # A row with times = 0 stands for the text itself; its word, unlike any real one, holds a blank and spreads texts over all tasks.
    # Rows that are equal in both keys are copies: their sums are shared out among them.
    copies = F.count_if(F.col("times") == 0)
    gain = F.coalesce(F.col("times") * F.log10(F.col("met") + 1.0), F.lit(0.0))
    return (rated.join(rare, "word", "left").groupBy("doc_id", "digest").agg(
        copies.alias("copies"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("met").isNull(), 0).otherwise(F.col("times"))).alias("n_known"),
        F.sum(F.col("base_score") + gain).alias("base_score"), F.sum(F.col("score") + gain).alias("score"))
        .select("doc_id", F.explode(F.array_repeat(F.struct(
            F.expr("n_tokens div copies").alias("n_tokens"), F.expr("n_known div copies").alias("n_known"),
            (F.col("base_score") / F.col("copies")).alias("base_score"), (F.col("score") / F.col("copies")).alias("score")),
            F.col("copies").cast("int"))).alias("rated")).select("doc_id", "rated.*"))
