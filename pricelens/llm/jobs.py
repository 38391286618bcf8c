"""Jobs over a data folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import (exact_topk, language_model, lexical_search, licenses, mixing, neighbours, pieces, private_data, repeats, repetition, secrets,
                           simhash, spans, toxicity)
from pricelens.sources.storage import job_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all documents that models are measured on and never learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of documents that are not held out."""
    documents = _table(spark, data_dir, "documents")
    model = toxicity.fit(documents, _table(spark, data_dir, "labels").where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def _span_report(found: DataFrame, names: list[str], base: int) -> DataFrame:
    """Counts and digest of the first ``base`` kinds, and the list of all spans."""
    fixed = F.filter("spans", lambda s: s["kind"] < base)
    return found.select(
        "doc_id", *(spans.count_of(F.col("spans"), i).alias(f"n_{names[i]}") for i in range(base)),
        F.sha2(spans.listed(fixed, names), 256).alias("base_sha256"), spans.listed(F.col("spans"), names).alias("spans"))


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where each piece stands."""
    found = private_data.private_spans(_table(spark, data_dir, "documents"))
    return _span_report(found, private_data.NAMES, len(private_data.KINDS))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and where each one stands."""
    return _span_report(secrets.secret_spans(_table(spark, data_dir, "documents")), secrets.NAMES, len(secrets.KINDS))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mixing.mix(_table(spark, data_dir, "documents"), keep=["doc_id"]).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def sampled_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled piece ids of every document, and whether they decode to its text."""
    vocabulary = pieces.load_vocabulary()
    encoded = _table(spark, data_dir, "documents").select(
        "doc_id", "text", pieces.sample_pieces(F.col("doc_id"), F.col("text"), vocabulary).alias("pieces"))
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                          pieces.decode_pieces(F.col("pieces"), vocabulary).eqNullSafe(F.col("text")).alias("lossless"))


def _every_twentieth(vectors: DataFrame) -> DataFrame:
    return vectors.where(F.col("vec_id") % 20 == 0)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector over all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return exact_topk.exact_topk(vectors, _every_twentieth(vectors), 20)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, _every_twentieth(vectors), 20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 50-byte strings that an earlier document has."""
    return repeats.drop_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families named in every document, and the paragraphs that name them."""
    documents = _table(spark, data_dir, "documents")
    found = documents.select("doc_id", licenses.license_notices(F.col("text"), licenses.fit(documents)).alias("notices"))
    return found.select("doc_id", F.array_join(F.array_sort(F.array_distinct("notices.family")), ",").alias("families"), "notices")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that rank highest for the text of each benchmark item."""
    folder = job_folder(spark, "lexical-index")
    lexical_search.build_index(_table(spark, data_dir, "documents")).write.parquet(folder)
    return lexical_search.search(spark.read.parquet(folder), _table(spark, data_dir, "benchmark"), 50)


def run_report(documents: DataFrame) -> DataFrame:
    """Every document's periodic runs: how many, the longest, and digests of all runs and of the text without them."""
    found = repetition.find_runs(documents.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2(repetition.collapse(F.col("text"), F.col("runs")), 256).alias("collapsed_sha256"))


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periodic runs of every document, see ``run_report``."""
    return run_report(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model that learns from six sevenths of them."""
    documents = _table(spark, data_dir, "documents")
    apart = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = language_model.fit(documents.where(~apart))
    return language_model.score(documents, model).select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
