"""N-grams are counted in tasks that each hold a bounded share of the texts."""

from pyspark.sql import functions as F

from marketlens.operators import ngrams
from marketlens.plans import sentiment


def test_ngrams_of_many_texts_are_counted_in_more_tasks(spark, sf001, monkeypatch):
    parts, count = [], ngrams.raw_ngram_counts
    monkeypatch.setattr(ngrams, "raw_ngram_counts", lambda reviews, **how: parts.append(how["parts"]) or count(reviews, **how))
    size = spark.read.parquet(f"{sf001}/review_messages.parquet").agg(F.sum(F.octet_length("value"))).first()[0]
    few = sentiment.raw_ngram_counts(spark, sf001).collect()
    assert sentiment.raw_ngram_counts(spark, sf001, task_bytes=size // 5).collect() == few
    assert parts[0] == 1 and parts[1] in (6, 7)


def test_texts_are_dealt_out_before_their_ngrams_are_built(spark):
    reviews = spark.createDataFrame([(2, f"good item {i}") for i in range(60)], "label int, content string").coalesce(1)
    dealt = ngrams.raw_ngram_counts(reviews, parts=6)
    assert "RoundRobinPartitioning(6)" in dealt._jdf.queryExecution().executedPlan().toString()
    assert dealt.exceptAll(ngrams.raw_ngram_counts(reviews)).isEmpty()
    assert dealt.where("word = 'good item'").first()["count"] == 60
