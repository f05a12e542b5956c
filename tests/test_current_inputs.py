"""Saved tables follow their input, messages reach topics, and common words are not sent to one task."""

from pyspark.sql import functions as F

from marketlens import workspace
from marketlens.operators import corpus
from marketlens.plans import reports, responses, sentiment
from marketlens.streaming import topics


def test_saved_tables_are_renewed_when_the_input_changes(spark, sf001, scratch):
    folder = f"{scratch}/tables"
    for name in ("product_messages", "shop_messages", "review_messages", "holdout_reviews"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    first = reports.category_slice(spark, folder).count()
    assert workspace.is_current(spark, folder, "review_facts", ["product_messages", "shop_messages", "review_messages"])
    assert sentiment.label_slice(spark, folder, 2).count() > 0
    reviews = spark.read.parquet(f"{sf001}/review_messages.parquet")
    reviews.limit(0).write.mode("overwrite").parquet(f"{folder}/review_messages.parquet")
    assert first > 0 and reports.category_slice(spark, folder).count() == 0
    assert sentiment.label_slice(spark, folder, 2).count() == 0


def test_category_slice_reads_one_folder(spark, sf001):
    plan = reports.category_slice(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(category_id" in plan and "from_json" not in plan


def test_published_messages_can_be_landed(spark, sf001, scratch):
    sent = responses.responses_to_messages(spark, sf001)
    topic = workspace.path(spark, sf001, "topics", "responses", "topic=review")
    topics.drain(topics.land(topics.read_topic(spark, "review", path=topic), f"{scratch}/raw", f"{scratch}/check"))
    landed = {r.value for r in spark.read.parquet(f"{scratch}/raw").collect()}
    assert landed == {r.message for r in sent.where("topic = 'review'").collect()} and None not in landed


def test_every_batch_is_reported(spark, scratch):
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    spark.range(8).select(F.col("id").cast("string").alias("value")).repartition(8).write.parquet(f"{scratch}/topic")
    n = len(spark.read.parquet(f"{scratch}/topic").inputFiles())
    before = spark.conf.get(kept)
    spark.conf.set(kept, "4")
    try:
        stream = topics.read_topic(spark, "t", path=f"{scratch}/topic", max_files_per_trigger=1)
        slow = topics.message_text(stream).writeStream.foreachBatch(lambda batch, _: batch.count()).option(
            "checkpointLocation", f"{scratch}/check")
        counts = topics.drain(topics.run(slow))
    finally:
        spark.conf.set(kept, before)
    assert len(counts) >= n and sum(counts) == 8


def test_a_very_common_word_is_split_in_rare_word_removal(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = corpus.with_row_id(spark.range(20_000).select(
            F.concat(F.lit("the the w"), (F.col("id") % 50).cast("string")).alias("clean_content")))
        rare = corpus.rare_words(corpus.word_counts(rows), 401)
        out = corpus.drop_rare_words(rows, rare)
        assert {r.filtered_content for r in out.collect()} == {"the the"}
        assert "SortMergeJoin(skew=true)" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
