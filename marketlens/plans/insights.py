"""Questions about sellers, customers and categories, and checks of what arrived, over a folder of landed tables."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import workspace
from marketlens.operators import audit, customers, listings, ngrams, reports
from marketlens.plans.tables import (
    build_product_shop, build_products, build_review_facts, build_reviews, build_shops, raw_table, saved_product_shop,
    saved_review_facts,
)


def customers_also_reviewed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each product, the k others that most of its reviewers also reviewed."""
    return customers.also_reviewed(build_reviews(spark, data_dir, ["customer_id", "product_id"]), k)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new customers bought again in later months."""
    return customers.retention(build_reviews(spark, data_dir, ["customer_id", "date_purchased_at"]))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, discount and units of each listing from one capture to the next."""
    return listings.history(raw_table(spark, data_dir, "product_messages"))


def review_purchase_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with the price and discount that its offer showed when the customer bought."""
    return listings.purchase_prices(build_reviews(spark, data_dir, ["id", "product_id", "seller_id", "rating", "purchased_at"]),
                                    raw_table(spark, data_dir, "product_messages"))


def seller_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product with several sellers: who is cheapest, the price gap, and who sells most."""
    return listings.seller_prices(build_products(spark, data_dir, ["price", "all_time_quantity_sold"]))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and ratings of each category by month, against the same month a year before."""
    return reports.monthly_trend(build_review_facts(spark, data_dir, ["category_id", "review_created_date", "rating"]))


def distinctive_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k words that mark each sentiment most."""
    reviews = build_reviews(spark, data_dir, ["sentiment", "clean_content"]).dropna()
    return ngrams.distinctive_words(ngrams.ngram_counts(reviews, 1, "sentiment"), k)


def category_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, shops and reviews per category, from the saved tables; outdated ones are written anew first."""
    return reports.category_report(saved_product_shop(spark, data_dir), saved_review_facts(spark, data_dir))


def review_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What joining reviews to products and shops does to each review, and why."""
    return audit.review_fates(build_reviews(spark, data_dir, ["product_id", "seller_id"]), build_products(spark, data_dir, []),
                              build_shops(spark, data_dir))


TOPIC_TABLES = {"product": "product_messages", "review": "review_messages", "shop": "shop_messages"}


def ingest_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each topic landed. Messages that can't be decoded are written to a quarantine table, once each."""
    raw = {topic: raw_table(spark, data_dir, name) for topic, name in TOPIC_TABLES.items()}
    where = workspace.path(spark, data_dir, "tables", "quarantine")
    bad = [audit.undecodable(df).withColumn("topic", F.lit(t)) for t, df in raw.items()]
    # The whole table is written each time, so a second run adds nothing.
    reduce(DataFrame.unionByName, bad).write.mode("overwrite").partitionBy("topic").parquet(where)
    kept = quarantine(spark, data_dir).groupBy("topic").agg(F.count(F.lit(1)).alias("undecodable"))
    summaries = reduce(DataFrame.unionByName, [audit.ingest_summary(df).withColumn("topic", F.lit(t)) for t, df in raw.items()])
    return summaries.join(kept, "topic", "left").select(
        "topic", "n_rows", "messages", "distinct_values", F.coalesce("undecodable", F.lit(0)).alias("undecodable"), "first_published", "last_published")


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages that the last audit set aside."""
    return spark.read.schema("msg_offset bigint, published_at timestamp, value string, topic string").parquet(
        workspace.path(spark, data_dir, "tables", "quarantine"))


#: The tables that a question may name.
TABLES = {"products": build_products, "shops": build_shops, "reviews": build_reviews,
          "product_shop": build_product_shop, "review_facts": build_review_facts}

RATINGS_BY_STORE_LEVEL = """
SELECT store_level, is_official, count(DISTINCT seller_id) AS sellers, count(*) AS reviews, avg(rating) AS avg_rating
FROM review_facts GROUP BY store_level, is_official"""


def sql_over_tables(spark: SparkSession, data_dir: str, statement: str = RATINGS_BY_STORE_LEVEL) -> DataFrame:
    """The rows of one SELECT statement over products, shops, reviews, product_shop and review_facts.

    Only tables that the statement names are planned, and Spark reads only what it needs of them.
    The names hold for this statement alone: the session's own views stay as they are.
    """
    named = [t for t in TABLES if re.search(rf"\b{t}\b", statement, re.IGNORECASE)]
    if not named:
        return spark.sql(statement)
    known = ", ".join(f"{t} AS (SELECT * FROM {{{t}}})" for t in named)
    text = statement.strip().replace("{", "{{").replace("}", "}}")
    own = re.match(r"with\s+(?!recursive\b)", text, re.IGNORECASE)
    text = f"WITH {known}, {text[own.end():]}" if own else f"WITH {known} {text}"
    return spark.sql(text, **{t: TABLES[t](spark, data_dir) for t in named})
