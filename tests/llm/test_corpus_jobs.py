"""Whole jobs over a small folder of tables. All texts, labels and vectors are made up for the tests."""

from __future__ import annotations

import random
import zlib

import pytest

import corpus_pipeline
from pricelens.llm import jobs

INSULT = "you worthless idiot, shut up, I hate you, stupid moron"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with odd rows and clashing column names, and the tables that go with them."""
    path, draw = str(tmp_path_factory.mktemp("corpus")), random.Random(3)
    words = [f"{a}{b}" for a in ("lam", "riv", "hou", "pap", "sto", "gre") for b in ("p", "er", "se", "ne", "en", "ly", "ty")]
    texts = [" ".join(draw.choice(words) for _ in range(60)) for _ in range(150)]
    texts = [f"{t} {INSULT} {t[:40]}" if i % 10 == 0 else t for i, t in enumerate(texts)]
    texts += [texts[1], texts[2] + " ", "write to ann@corp.example", "", None]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "mine", 1.5) for i, t in enumerate(texts)]
    spark.createDataFrame(rows + [rows[3]], "doc_id long, text string, source string, pieces string, `n.chars` double").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(INSULT in (t or ""))) for i, t in enumerate(texts)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(i, [draw.random() for _ in range(4)]) for i in range(41)], "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    spark.createDataFrame([(1, texts[1]), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts


def test_each_stage_takes_effect(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    result = corpus_pipeline.run(spark, path)
    assert result.columns == docs.columns
    found = {r["doc_id"]: r for r in result.collect()}
    assert not any(INSULT in r["text"] for r in found.values() if r["text"])
    assert found.keys().isdisjoint({150, 151})  # copies of earlier documents
    assert "ann@corp.example" not in "".join(r["text"] or "" for r in found.values())
    assert all((r["pieces"] is None) == (r["text"] is None) and r["n.chars"] == 1.5 for r in found.values())


def test_stages_take_an_empty_table(spark, folder):
    path, _ = folder
    docs = spark.read.parquet(f"{path}/documents.parquet").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, path).count() == 0


SPANS = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
NEAREST = ["query_id", "rank", "vec_id", "score"]


@pytest.mark.parametrize("job, columns", [
    (jobs.simhash_groups, ["doc_id", "fingerprint", "component_id"]),
    (jobs.private_data_spans, SPANS),
    (jobs.source_mixture, ["doc_id", "size", "source_size", "target", "taken"]),
    (jobs.secret_spans, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]),
    (jobs.license_scan, ["doc_id", "families", "notices"]),
    (jobs.sampled_encodings, ["doc_id", "pieces", "n_pieces", "lossless"]),
    (jobs.periodic_runs, ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]),
])
def test_jobs_return_every_document(spark, folder, job, columns):
    path, texts = folder
    result = job(spark, path)
    assert result.columns == columns
    assert {r["doc_id"] for r in result.select("doc_id").collect()} == set(range(len(texts)))


@pytest.mark.parametrize("job, held_out", [
    (jobs.toxicity_scores, lambda i: zlib.crc32(str(i).encode()) % 5 == 0),
    (jobs.language_model_scores, lambda i: zlib.crc32(str(i).encode()) % 7 == 2)])
def test_held_out_documents_are_marked(spark, folder, job, held_out):
    path, texts = folder
    assert {r["doc_id"]: r["held_out"] for r in job(spark, path).collect()} == {i: held_out(i) for i in range(len(texts))}


@pytest.mark.parametrize("job", [jobs.top_inner_products, jobs.vector_neighbours])
def test_every_twentieth_vector_is_a_query(spark, folder, job):
    result = job(spark, folder[0])
    assert result.columns == NEAREST
    assert sorted((r["query_id"], r["rank"]) for r in result.collect()) == [(q, n) for q in (0, 20, 40) for n in range(1, 21)]


def test_a_document_ranks_first_for_its_own_text(spark, folder):
    found = jobs.ranked_documents(spark, folder[0]).where("rank = 1").collect()
    assert [(r["item_id"], r["doc_id"]) for r in found] == [(1, 1)]
