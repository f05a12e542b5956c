"""Continuous jobs over the review and product streams.

Repeated messages are dropped with streaming deduplication on a SHA-256 digest of the text:
the state store (partitioned by digest across executors, checkpointed with the query)
remembers every message seen, across batches and restarts, at 32 bytes a message.

Counts are kept as per-batch increments: each batch writes its own folder, overwriting, so a
batch re-run after a failure replaces rather than adds; readers sum the increments, which
also updates earlier days when late messages arrive. The products table is cut in buckets of
offers, and a batch replaces only those it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.values import text_date
from marketlens.operators import clean, ngrams
from marketlens.streaming.buckets import BUCKET, Buckets, bucket, touched
from marketlens.streaming.topics import message_text, run

DIGEST = "_digest"
UPSERT_COLUMNS = ["spid", "all_time_quantity_sold", "price", "name", "clean_name", "category_id",
                  "category_name"]


def distinct_messages(stream: DataFrame) -> DataFrame:
    """Messages never seen before by this query, across batches and restarts."""
    return (message_text(stream).withColumn(DIGEST, F.sha2(F.col("value"), 256))
            .dropDuplicates([DIGEST]).drop(DIGEST))


def clean_review_stream(stream: DataFrame, table_path: str, checkpoint: str,
                        trigger: str | None = None) -> StreamingQuery:
    """Append the clean rows of every new review message to the reviews table."""
    rows = clean.clean_reviews(distinct_messages(stream), distinct=False)
    w = (rows.writeStream.format("parquet").outputMode("append")
         .option("path", table_path).option("checkpointLocation", checkpoint))
    return run(w, trigger)


def _increments(stream_rows: DataFrame, table_path: str, checkpoint: str, count, keys,
                trigger: str | None) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (count(batch).write.mode("overwrite")
         .parquet(f"{table_path}/batch_id={batch_id}"))
    w = stream_rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return run(w, trigger)


def bigram_count_stream(stream: DataFrame, table_path: str, checkpoint: str,
                        trigger: str | None = None) -> StreamingQuery:
    """Keep bigram counts per sentiment of new review messages as per-batch increments."""
    reviews = clean.clean_reviews(distinct_messages(stream), distinct=False)
    return _increments(reviews.select("sentiment", "clean_content"), table_path, checkpoint,
                       ngrams.bigram_counts, ["sentiment", "word"], trigger)


def read_counts(spark: SparkSession, table_path: str, keys: list[str],
                value: str = "count") -> DataFrame:
    """The current counts: increments of all batches summed per key."""
    return (spark.read.parquet(table_path).groupBy(*keys)
            .agg(F.sum(value).cast("bigint").alias(value)))


def daily_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per written day (first ten characters of the review date) and sentiment."""
    return reviews.groupBy(text_date("review_created_date").alias("day"), "sentiment").agg(
        F.count(F.lit(1)).alias("reviews"))


def daily_review_count_stream(stream: DataFrame, table_path: str, checkpoint: str,
                              trigger: str | None = None) -> StreamingQuery:
    """Count new reviews per written day and sentiment as per-batch increments; a message
    that arrives weeks late adds to its own day."""
    reviews = clean.clean_reviews(distinct_messages(stream), distinct=False)
    return _increments(reviews.select("review_created_date", "sentiment"), table_path,
                       checkpoint, daily_counts, ["day", "sentiment"], trigger)


OFFER_BUCKETS = 64
OFFER_STATE = "id long, seller_id long, value string"


def merge_offers(state: Buckets, messages: DataFrame, buckets: int) -> tuple[DataFrame, set[int]]:
    """The best message of every offer in the buckets that new product messages touch, and those buckets."""
    best = clean.best_messages(messages).withColumn(BUCKET, bucket(buckets, *clean.OFFER_KEY))
    changed = touched(best)
    stored = state.read("offers", OFFER_STATE, changed).unionByName(best)
    return clean.best_messages(stored).withColumn(BUCKET, bucket(buckets, *clean.OFFER_KEY)), changed


def product_upsert_stream(stream: DataFrame, table_path: str, checkpoint: str,
                          trigger: str | None = None, buckets: int = OFFER_BUCKETS) -> StreamingQuery:
    """Merge each batch of product snapshots into the products table, keyed by offer.

    The table holds the best message of every offer. Only buckets with an offer of the batch are
    written again.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        state = Buckets(batch.sparkSession, table_path, batch_id)
        state.replace("offers", *merge_offers(state, batch, buckets))
        state.commit()
    w = message_text(stream).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return run(w, trigger)


def read_products(spark: SparkSession, table_path: str) -> DataFrame:
    """The upserted products table in the products table's columns."""
    return clean.clean_products(Buckets(spark, table_path).read("offers", OFFER_STATE), UPSERT_COLUMNS).select(
        *clean.OFFER_KEY, *UPSERT_COLUMNS)
