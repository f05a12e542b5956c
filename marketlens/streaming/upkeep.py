"""Keep review_facts up to date while product, shop and review messages arrive in any order.

The messages that count so far are kept in buckets: of each offer the best snapshot, of each shop
every message, and every different review message. A batch finds the buckets of offers whose rows
it may change and joins only those anew, with the functions that build the table in one go.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.functions.values import to_id
from marketlens.operators import clean, joins
from marketlens.operators.decode import decode_reviews, decode_shops
from marketlens.streaming.buckets import BUCKET, Buckets, bucket, touched
from marketlens.streaming.continuous import OFFER_BUCKETS, OFFER_STATE, merge_offers
from marketlens.streaming.topics import message_text, run

TOPICS = ("product", "shop", "review")
VALUE = "value string"
FACTS = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.REVIEW_FACTS.fields)


def all_topics(topics: dict[str, DataFrame]) -> DataFrame:
    """One stream of (topic, value) from the streams of the three topics."""
    named = [message_text(topics[t]).withColumn("topic", F.lit(t)) for t in TOPICS]
    return reduce(DataFrame.unionByName, named)


def apply_batch(messages: DataFrame, path: str, batch_id: int, buckets: int = OFFER_BUCKETS) -> set[int]:
    """Bring the table below `path` up to date with a batch of (topic, value); gives the rewritten buckets."""
    state = Buckets(messages.sparkSession, path, batch_id)
    new = {t: messages.where(F.col("topic") == t).select("value") for t in TOPICS}

    offers, by_product = merge_offers(state, new["product"], buckets)
    if by_product:
        state.replace("offers", offers, by_product)

    # A review is kept once, with the others of its offer; without an offer it can join nothing.
    keyed = decode_reviews(new["review"], keep=["value"], fields=["product_id", "seller"])
    reviews = keyed.select("value", "product_id", to_id(F.col("seller")["id"]).alias("seller_id")).dropna().select(
        "value", bucket(buckets, "product_id", "seller_id").alias(BUCKET))
    by_review = touched(reviews)
    if by_review:
        state.replace("reviews", state.read("reviews", VALUE, by_review).unionByName(reviews).distinct(), by_review)

    # A shop changes the rows of all its offers; every message of it counts, repeats too.
    shops = decode_shops(new["shop"], keep=["value"]).where("id is not null").select("value", "id", bucket(buckets, "id").alias(BUCKET))
    of_shops = touched(shops)
    by_shop = set()
    if of_shops:
        sold = state.read("offers", OFFER_STATE).select("seller_id", BUCKET)
        by_shop = touched(sold.join(shops.select(F.col("id").alias("seller_id")), "seller_id", "left_semi"))
        state.replace("shops", state.read("shops", VALUE, of_shops).unionByName(shops.drop("id")), of_shops)

    changed = by_product | by_review | by_shop
    if changed:
        products = clean.clean_products(state.read("offers", OFFER_STATE, changed))
        facts = joins.review_facts(joins.product_shop(products, clean.clean_shops(state.read("shops", VALUE))),
                                   clean.clean_reviews(state.read("reviews", VALUE, changed)))
        state.replace("facts", facts.withColumn(BUCKET, bucket(buckets, "p_id", "seller_id")), changed)
    state.commit()
    return changed


def review_facts_stream(topics: dict[str, DataFrame], path: str, checkpoint: str,
                        trigger: str | None = None, buckets: int = OFFER_BUCKETS) -> StreamingQuery:
    """Follow the topics `product`, `shop` and `review` and update the saved table after each batch."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times; on disk it does not weigh on memory.
        batch = batch.persist()
        try:
            apply_batch(batch, path, batch_id, buckets)
        finally:
            batch.unpersist()
    return run(all_topics(topics).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), trigger)


def read_review_facts(spark: SparkSession, path: str) -> DataFrame:
    """The review_facts table as the last whole batch left it."""
    return Buckets(spark, path).read("facts", FACTS).drop(BUCKET)
