"""Crawler-side queries over the stored API responses and landed product messages, and the
export of tables as topic messages and search documents."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import workspace
from marketlens.operators import decode, documents, joins, responses
from marketlens.operators.decode import decode_products
from marketlens.plans.tables import (
    build_bigram_counts, build_product_shop, build_reviews, build_shops, raw_table,
)
from marketlens.sources.exports import publish, to_messages
from marketlens.streaming import topics

ID = T.StructType([T.StructField("id", T.LongType())])


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, "api_responses")


def parse_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category slugs and ids from the stored category-list responses."""
    return responses.parse_categories(_responses(spark, data_dir))


def listing_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers found in stored listing pages."""
    return responses.listing_offers(_responses(spark, data_dir))


def accept_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored product responses worth publishing."""
    return responses.accept_products(_responses(spark, data_dir))


def discover_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One crawl round of offers named as other sellers and not yet fetched."""
    r = _responses(spark, data_dir)
    return responses.discover_offers(responses.accept_products(r), r)


def review_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review pages still to fetch for each stored first page."""
    return responses.review_page_requests(_responses(spark, data_dir))


def unwrap_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review message per element of each stored review page."""
    return responses.unwrap_reviews(_responses(spark, data_dir))


def unwrap_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop object of each successful stored shop fetch."""
    return responses.unwrap_shops(_responses(spark, data_dir))


def _publish_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the messages of responses that were not published before, and give all that the topics hold.

    All topics are folders of one table that also names each message's response. One write adds to
    them, so a run that stopped has published everything or nothing.
    """
    where = workspace.path(spark, data_dir, "topics", "responses")
    schema = "response_id bigint, published_at timestamp, value string, topic string"
    new = responses.topic_messages(_responses(spark, data_dir)).select("response_id", F.col("message").alias("value"), "topic")
    try:
        sent = spark.read.schema(schema).parquet(where)
        new = new.join(sent.select("response_id", "topic").distinct(), ["response_id", "topic"], "left_anti")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    new.withColumn("published_at", F.current_timestamp()).hint("rebalance", "topic").write.mode("append").partitionBy("topic").parquet(where)
    return spark.read.schema(schema).parquet(where)


def responses_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape responses into topic messages and publish each topic (keyless); a rerun publishes only new responses."""
    return _publish_new(spark, data_dir).select("topic", "response_id", F.col("value").alias("message"))


def crawl_to_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the messages of all stored responses and land each topic in its append-only raw table."""
    published = _publish_new(spark, data_dir)
    landed = []
    for topic in responses.TOPICS:
        base = workspace.path(spark, data_dir, "crawled", topic)
        source = f"{workspace.path(spark, data_dir, 'topics', 'responses')}/topic={topic}"
        if published.where(F.col("topic") == topic).isEmpty():
            continue
        topics.drain(topics.land(topics.read_topic(spark, topic, path=source), f"{base}/raw", f"{base}/checkpoint", name=f"land_{topic}"))
        landed.append(decode.parse(spark.read.schema("value string").parquet(f"{base}/raw"), ID, keep=["value"]).select(F.lit(topic).alias("topic"), "id", "value"))
    return reduce(DataFrame.unionByName, landed, spark.createDataFrame([], "topic string, id long, value string"))


def seller_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct integer seller ids named in product messages."""
    return responses.seller_ids(decode_products(raw_table(spark, data_dir, "product_messages")))


def offer_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings grouped by the other-seller links that connect them."""
    decoded = decode_products(raw_table(spark, data_dir, "product_messages"))
    # Written once, so the messages are parsed once for all steps that follow the links.
    links = workspace.stage(responses.offer_links(decoded))
    return responses.connected_groups(responses.listing_nodes(decoded), links)


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every shop row as a keyless JSON message and send it to the shop topic folder."""
    msgs = to_messages(build_shops(spark, data_dir))
    out = workspace.path(spark, data_dir, "topics", "shop_messages_out")
    msgs.write.mode("overwrite").parquet(out)
    sent = spark.read.parquet(out)
    publish(sent, "shop", path=workspace.path(spark, data_dir, "topics", "shop"))
    return sent


def search_index_export(spark: SparkSession, data_dir: str, prefix: str = "", limit: int | None = None) -> DataFrame:
    """Write product_shop, review_facts and bigram counts as bulk search documents, one index
    per table; a rerun overwrites each index with the same document ids."""
    # Written once, for its own index and for the join.
    offers = workspace.stage(build_product_shop(spark, data_dir))
    sources = {
        "product_shop": offers,
        "review_facts": joins.review_facts(offers, build_reviews(spark, data_dir)),
        "bigram_counts": build_bigram_counts(spark, data_dir),
    }
    base = workspace.path(spark, data_dir, "search_index")
    parts = []
    for name, df in sources.items():
        docs_path = f"{base}/documents/{name}"
        documents.to_documents(df, name, prefix=prefix, limit=limit).write.mode("overwrite").parquet(docs_path, compression="zstd")
        docs = spark.read.parquet(docs_path)
        documents.export_index(docs, f"{base}/bulk/{name}")
        parts.append(docs)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("index_name", "doc_id", "doc")
