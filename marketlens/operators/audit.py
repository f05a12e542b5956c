"""Checks on what arrived and on what joins keep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.clean import message_digest
from marketlens.operators.decode import parse_object


def undecodable(raw: DataFrame) -> DataFrame:
    """(msg_offset, published_at, value): every message that is not a JSON object, once however often it was replayed."""
    read = parse_object(raw.select("msg_offset", "published_at", "value"), F.col("value"), "_ int", "_read")
    return read.where("_read is null").drop("_read").dropDuplicates(["msg_offset"])


def ingest_summary(raw: DataFrame) -> DataFrame:
    """One row: rows, messages (rows that share an offset are one), different texts, and the time they span."""
    return raw.select("msg_offset", "published_at", message_digest(F.col("value")).alias("digest")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("msg_offset").alias("messages"), F.countDistinct("digest").alias("distinct_values"),
        F.min("published_at").alias("first_published"), F.max("published_at").alias("last_published"))


FATES = ("no_key", "unknown_product", "other_seller", "unknown_shop", "repeated", "joined")


def review_fates(reviews: DataFrame, products: DataFrame, shops: DataFrame) -> DataFrame:
    """(fate, reviews, facts, share): what joining reviews to products and shops does to each review.

    Reviews are counted per offer first, so an offer with very many of them is one row in the joins.
    """
    counted = reviews.groupBy("product_id", "seller_id").agg(F.count(F.lit(1)).alias("reviews"))
    known = products.select(F.col("id").alias("product_id")).distinct().withColumn("_product", F.lit(True))
    offers = products.groupBy(F.col("id").alias("product_id"), "seller_id").agg(F.count(F.lit(1)).alias("_offers"))
    stores = shops.groupBy(F.col("id").alias("seller_id")).agg(F.count(F.lit(1)).alias("_shops"))
    joined = counted.join(known, "product_id", "left").join(offers, ["product_id", "seller_id"], "left").join(stores, "seller_id", "left")
    made = F.col("_offers") * F.col("_shops")
    fate = (F.when(F.col("product_id").isNull() | F.col("seller_id").isNull(), "no_key").when(F.col("_product").isNull(), "unknown_product")
            .when(F.col("_offers").isNull(), "other_seller").when(F.col("_shops").isNull(), "unknown_shop").when(made > 1, "repeated").otherwise("joined"))
    found = joined.groupBy(fate.alias("fate")).agg(F.sum("reviews").alias("reviews"), F.sum(F.col("reviews") * F.coalesce(made, F.lit(0))).alias("facts"))
    every = reviews.sparkSession.createDataFrame([(f,) for f in FATES], "fate string").join(found, "fate", "left").fillna(0, ["reviews", "facts"])
    total = every.agg(F.sum("reviews").alias("_total"))
    return every.join(F.broadcast(total)).select("fate", "reviews", "facts", F.try_divide("reviews", "_total").alias("share"))
