"""Tables that streams keep up to date, whatever the batches and the order of topics."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators import clean, joins
from marketlens.streaming import buckets, topics, upkeep


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _whole(messages):
    raw = {t: messages.where(F.col("topic") == t) for t in upkeep.TOPICS}
    return joins.review_facts(joins.product_shop(clean.clean_products(raw["product"]), clean.clean_shops(raw["shop"])), clean.clean_reviews(raw["review"]))


def _made_up_messages():
    """Few offers and shops, so that messages often meet; some are broken, repeated or without ids."""
    rng = random.Random(8)
    out = [("review", "0"), ("shop", "0"), ("product", "null"), ("review", '{"id":1,"product_id":null,"seller":{"id":1}}')]
    for i in range(60):
        p, s = rng.randrange(4), rng.choice([1, 2, 3, '"N/A"'])
        out.append(("product", f'{{"id":{p},"name":"n{i}","all_time_quantity_sold":{rng.choice(["null", i % 7])},"current_seller":{{"id":{s},"product_id":{p}}}}}'))
        out.append(("review", f'{{"id":{i % 30},"content":"c{i % 9}","product_id":{p},"rating":{i % 5 + 1},"seller":{{"id":{s}}}}}'))
    out += [("shop", f'{{"id":{s},"name":"shop{s}"}}') for s in (1, 1, 2)]
    return out + rng.sample(out, 25)


@pytest.mark.parametrize("order", ["mixed", "reviews first", "shops last"])
def test_batches_in_any_order_give_the_whole_table(spark, scratch, order):
    rows = _made_up_messages()
    random.Random(order).shuffle(rows)
    if order != "mixed":
        first = {"reviews first": "rsp", "shops last": "prs"}[order]
        rows.sort(key=lambda r: first.index(r[0][0]))
    messages = spark.createDataFrame(rows, "topic string, value string").coalesce(1)
    step = len(rows) // 3 + 1
    for batch, i in enumerate(range(0, len(rows), step)):
        part = spark.createDataFrame(rows[i:i + step], "topic string, value string")
        upkeep.apply_batch(part, f"{scratch}/facts", batch, 8)
        if batch == 1:  # it stopped before the stream noted the batch, and runs again
            upkeep.apply_batch(part, f"{scratch}/facts", batch, 8)
    want = _rows(_whole(messages))
    assert _rows(upkeep.read_review_facts(spark, f"{scratch}/facts")) == want and sum(want.values()) > 20


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, scratch):
    rows = [("product", f'{{"id":{p},"current_seller":{{"id":{p % 2 + 1}}}}}') for p in range(40)]
    rows += [("shop", '{"id":1}'), ("shop", '{"id":2}')] + [("review", f'{{"product_id":{p},"seller":{{"id":{p % 2 + 1}}}}}') for p in range(40)]
    messages = spark.createDataFrame(rows, "topic string, value string")
    every = upkeep.apply_batch(messages, f"{scratch}/facts", 0, 16)
    one = spark.createDataFrame([("review", '{"id":5,"product_id":7,"seller":{"id":2}}')], "topic string, value string")
    assert len(every) > 10 and len(upkeep.apply_batch(one, f"{scratch}/facts", 1, 16)) == 1
    versions = buckets.Buckets(spark, f"{scratch}/facts").versions["facts"]
    assert collections.Counter(versions.values()) == {0: len(every) - 1, 1: 1}
    assert upkeep.read_review_facts(spark, f"{scratch}/facts").count() == 41


def test_the_stream_goes_on_after_a_stop(spark, scratch):
    rows = _made_up_messages()
    for part in (rows[:80], rows[80:]):
        for topic in upkeep.TOPICS:
            spark.createDataFrame([(v,) for t, v in part if t == topic], "value string").write.mode("append").parquet(f"{scratch}/{topic}")
        streams = {t: topics.read_topic(spark, t, path=f"{scratch}/{t}") for t in upkeep.TOPICS}
        topics.drain(upkeep.review_facts_stream(streams, f"{scratch}/facts", f"{scratch}/check", buckets=4))
    whole = _whole(spark.createDataFrame(rows, "topic string, value string"))
    assert _rows(upkeep.read_review_facts(spark, f"{scratch}/facts")) == _rows(whole)
