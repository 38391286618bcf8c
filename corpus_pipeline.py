"""Corpus preparation: the steps from raw documents to encoded training text.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps; ``run`` writes every stage's result as Parquet and hands it to the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import jobs, mixing, pieces, private_data, simhash, toxicity
from pricelens.sources.storage import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from the labels in ``data_dir``, is below one half."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(~jobs.held_out())
    return docs.where(toxicity.score(F.col("text"), toxicity.fit(docs, labels)) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def hide_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return private_data.hide_private_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of all words."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with the ids of sampled ``pieces``, which decode to exactly their text; a column of that name is replaced."""
    return docs.withColumn("pieces", pieces.sample_pieces(F.col("doc_id"), F.col("text"), pieces.load_vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_duplicates", drop_near_duplicates),
    ("private_data", hide_private_data),
    ("source_mixture", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
