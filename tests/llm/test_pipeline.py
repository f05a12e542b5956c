"""The pipeline's stages and the registered queries on a small folder of made-up tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import queries

PASSAGE = "the quick brown fox jumps over the lazy dog and then sleeps until noon"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    where = str(tmp_path_factory.mktemp("corpus"))
    plain = [(i, f"Document {i} tells of " + " ".join(f"word{(i * 7 + j) % 97}" for j in range(40)), "en", f"s{i % 3}") for i in range(40)]
    odd = [(100, PASSAGE, "en", "s0"), (101, None, None, None), (102, "", "en", "s1"), (103, "password = aB3dE5gH7jK9 stays here", "en", "s2"), (104, plain[0][1], "en", "s1")]
    docs = spark.createDataFrame(plain + odd, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 9 == 0)) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    return where


def test_stages_keep_columns_that_operators_also_use(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = ["score", "secrets", "n_words", "hits", "items", "near_items", "document"]
    clash = docs.select("*", *[F.lit(f"own {n}").alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, clash, folder)
        assert got.columns == clash.columns, name
        assert got.where(" and ".join(f"{n} = 'own {n}'" for n in names)).count() == got.count() > 0, name
        assert stage(spark, clash.limit(0), folder).count() == 0, name


def test_decisions_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.collect()}
    assert ids(corpus_pipeline.drop_benchmark_text(spark, docs, folder)) == ids(docs) - {100}
    assert len((ids(docs) - ids(corpus_pipeline.keep_distinct(spark, docs, folder))) & {0, 104}) == 1
    masked = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs, folder).collect()}
    assert masked[103].text == "password = [secret] stays here" and masked[103].n_chars == 30 and masked[101].text is None


def test_registered_queries_give_their_columns(spark, folder):
    overlap = {r.doc_id: r for r in queries.benchmark_overlap(spark, folder).collect()}
    assert (overlap[100].n_words, overlap[100].n_hit, overlap[100].n_items, overlap[100].contaminated) == (14, 14, 1, True)
    assert overlap[100].items_sha256 == hashlib.sha256(b"1").hexdigest() and overlap[1].items_sha256 == hashlib.sha256(b"").hexdigest()
    secret = {r.doc_id: r for r in queries.secret_report(spark, folder).collect()}[103]
    assert (secret.n_assign, secret.n_access, secret.n_hex) == (1, 0, 0)
    assert secret.base_sha256 == hashlib.sha256(b"assign:0:23").hexdigest() and "assign:0:23" in secret.spans
    groups = {r.doc_id: r for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert groups[104].component_id == 0 and groups[101].n_shingles == 0 and groups[102].component_id == 102
