"""Streams: landing survives restarts without loss or doubling; dedupe spans restarts."""

import json

from pyspark.sql import functions as F

from marketlens.streaming import continuous, topics


def publish(spark, folder, offsets_values):
    spark.createDataFrame([(o, v) for o, v in offsets_values], "msg_offset bigint, value string") \
        .withColumn("published_at", F.current_timestamp()) \
        .write.mode("append").parquet(folder)


def test_land_restart_keeps_every_message_once(spark, scratch):
    topic = f"{scratch}/topic"
    publish(spark, topic, [(1, "a"), (2, "b")])
    start = lambda: topics.land(topics.read_topic(spark, "t", path=topic), f"{scratch}/raw", f"{scratch}/ck")
    topics.drain(start())
    assert spark.read.parquet(f"{scratch}/raw").count() == 2
    topics.drain(start())
    assert spark.read.parquet(f"{scratch}/raw").count() == 2
    publish(spark, topic, [(3, "a")])
    topics.drain(start())
    assert sorted(r[0] for r in spark.read.parquet(f"{scratch}/raw").collect()) == ["a", "a", "b"]


def test_clean_stream_drops_repeats_across_restarts(spark, scratch):
    topic = f"{scratch}/topic"
    msg = json.dumps({"id": 1, "rating": 5, "content": "Tốt"})
    other = json.dumps({"id": 1, "rating": 4, "content": "Tốt"})
    start = lambda: continuous.clean_review_stream(
        topics.read_topic(spark, "t", path=topic), f"{scratch}/reviews", f"{scratch}/ck")
    publish(spark, topic, [(1, msg), (2, msg)])
    topics.drain(start())
    publish(spark, topic, [(3, msg), (4, other)])
    topics.drain(start())
    rows = spark.read.parquet(f"{scratch}/reviews").collect()
    assert sorted(r["rating"] for r in rows) == [4, 5]


def test_daily_counts_add_late_messages_to_their_day(spark, scratch):
    topic = f"{scratch}/topic"
    day1 = json.dumps({"id": 1, "rating": 5, "timeline": {"review_created_date": "2021-01-01 10:00:00"}})
    late = json.dumps({"id": 2, "rating": 5, "timeline": {"review_created_date": "2021-01-01 11:00:00"}})
    start = lambda: continuous.daily_review_count_stream(
        topics.read_topic(spark, "t", path=topic), f"{scratch}/counts", f"{scratch}/ck")
    publish(spark, topic, [(1, day1)])
    topics.drain(start())
    publish(spark, topic, [(2, late), (3, day1)])
    topics.drain(start())
    rows = continuous.read_counts(spark, f"{scratch}/counts", ["day", "sentiment"], "reviews").collect()
    assert [(str(r["day"]), r["sentiment"], r["reviews"]) for r in rows] == [("2021-01-01", "Positive", 2)]


def test_upsert_keeps_best_snapshot(spark, scratch):
    topic = f"{scratch}/topic"
    snap = lambda units, spid: json.dumps({"id": 1, "all_time_quantity_sold": units, "name": "P",
                                           "current_seller": {"id": 7, "product_id": str(spid)}})
    start = lambda: continuous.product_upsert_stream(
        topics.read_topic(spark, "t", path=topic), f"{scratch}/products", f"{scratch}/ck")
    publish(spark, topic, [(1, snap(5, 30))])
    topics.drain(start())
    publish(spark, topic, [(2, snap(9, 31)), (3, snap(None, 1))])
    topics.drain(start())
    publish(spark, topic, [(4, snap(9, 29))])
    topics.drain(start())
    rows = continuous.read_products(spark, f"{scratch}/products").collect()
    assert [(r["all_time_quantity_sold"], r["spid"]) for r in rows] == [(9, 29)]
