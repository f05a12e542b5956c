"""Raw tables stay whole while they are compacted and landed into, and crawled responses land once."""

import collections

import pytest
from pyspark.sql import functions as F

from marketlens.plans import responses, sentiment
from marketlens.sources.tables import write_table
from marketlens.streaming import landed, topics


def _publish_and_land(spark, scratch, values):
    for v in values:
        spark.createDataFrame([(v,)], "value string").write.mode("append").parquet(f"{scratch}/topic")
    stream = topics.read_topic(spark, "t", path=f"{scratch}/topic", max_files_per_trigger=1)
    topics.drain(topics.land(stream, landed.landing_folder(f"{scratch}/raw"), f"{scratch}/check"))


def _values(spark, scratch):
    return collections.Counter(r.value for r in landed.read(spark, f"{scratch}/raw").collect())


def test_compacting_between_batches(spark, scratch, monkeypatch):
    values = ["a", "a", "0", "", "é", "b"]
    _publish_and_land(spark, scratch, values)
    before = len(landed.files(spark, f"{scratch}/raw"))

    # Stop after the new files are written and before they are named.
    with monkeypatch.context() as m:
        m.setattr(landed.json, "dumps", lambda _: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            landed.compact(spark, f"{scratch}/raw", 2)
    assert _values(spark, scratch) == collections.Counter(values) and len(landed.files(spark, f"{scratch}/raw")) == before

    row = landed.compaction_report(spark, {"t": f"{scratch}/raw"}, 2).first()
    assert tuple(row) == ("t", 6, 5, 6, before, 2) and _values(spark, scratch) == collections.Counter(values)
    _publish_and_land(spark, scratch, ["c", "a"])
    assert _values(spark, scratch) == collections.Counter([*values, "c", "a"]) and len(landed.files(spark, f"{scratch}/raw")) > 2
    landed.compact(spark, f"{scratch}/raw", 2)
    assert _values(spark, scratch) == collections.Counter([*values, "c", "a"]) and len(landed.files(spark, f"{scratch}/raw")) == 2


def test_crawled_responses_land_once(spark, scratch):
    # Made-up responses, the last one failed.
    bodies = [("product", 200, '{"id":1,"other_sellers":[]}'), ("reviews", 200, '{"data":[{"id":2},{"id":2},{"id":"x"},null]}'), ("shop", 200, '{"data":{"seller":{"id":3}}}'), ("shop", 200, "0")]

    def store(rows):
        spark.createDataFrame([(i, k, None, 1, 1, s, "application/json", b) for i, (k, s, b) in enumerate(rows)],
                              "response_id long, kind string, category_id long, product_id long, spid long, status int, content_type string, body string") \
            .write.mode("overwrite").parquet(f"{scratch}/api_responses.parquet")

    store(bodies)
    want = [("product", 1, '{"id":1,"other_sellers":[]}'), ("review", 2, '{"id":2}'), ("review", 2, '{"id":2}'), ("review", None, '{"id":"x"}'), ("review", None, "null"), ("shop", 3, '{"id":3}')]
    for _ in range(2):
        assert collections.Counter(map(tuple, responses.crawl_to_raw_job(spark, scratch).collect())) == collections.Counter(want)
    store([*bodies, ("shop", 200, '{"data":{"seller":{"id":4}}}')])
    assert responses.crawl_to_raw_job(spark, scratch).count() == 7
    assert responses.responses_to_messages(spark, scratch).count() == 7


def test_rule_predictions_from_files(spark, scratch):
    # Made-up labelled reviews and word lists.
    reviews = spark.createDataFrame([(1, 'good, "good"\nday', 5, 2), (2, None, 1, 0), (3, "bad  day", None, 0), (3, "bad  day", None, 0)],
                                    "review_id long, content string, rating int, true_label int")
    write_table(reviews, f"{scratch}/reviews", "csv")
    for name, words in (("positive", ["good", "good", ""]), ("negative", ["bad", "good"])):
        spark.createDataFrame([(w,) for w in words], "word string").coalesce(1).write.text(f"{scratch}/{name}")
    got = sentiment.classify_files(spark, f"{scratch}/reviews", f"{scratch}/positive", f"{scratch}/negative")
    rows = collections.Counter(map(tuple, got.collect()))
    assert rows[(1, 2, 2, 0, 2)] == 1 and sum(n for r, n in rows.items() if r[0] == 3 and r[4] == 0) == 2
