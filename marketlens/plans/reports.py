"""Report queries over an input folder of landed message tables.

Each function takes the session and the input folder and returns a lazy DataFrame; nothing is
collected. The clean and joined tables are declared from the raw tables in the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import clean, joins, ngrams, reports, sketches
from marketlens.operators.decode import decode_products, decode_reviews, decode_shops
from marketlens.functions.text import clean_text, spec_text
from marketlens.plans.tables import (
    build_bigram_counts, build_product_shop, build_products, build_review_facts, build_reviews, build_shops, raw_table,
    saved_review_facts,
)

# The product looked up by name in the offers report: the hot product of the review table.
LOOKUP_PRODUCT_ID = 7301455


def decode_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product messages decoded to typed columns, one row per message."""
    return decode_products(raw_table(spark, data_dir, "product_messages"))


def decode_reviews_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review messages decoded to typed columns, one row per message."""
    return decode_reviews(raw_table(spark, data_dir, "review_messages"))


def decode_shops_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop messages decoded to twelve typed columns, one row per message."""
    return decode_shops(raw_table(spark, data_dir, "shop_messages"))


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review message's id, raw content and cleaned content."""
    d = decode_reviews(raw_table(spark, data_dir, "review_messages"))
    return d.select("id", "content", clean_text("content").alias("clean_content"))


def product_spec_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product message's id and its flattened, cleaned specification text."""
    d = decode_products(raw_table(spark, data_dir, "product_messages"))
    return d.select("id", spec_text("specifications").alias("clean_specifications"))


def best_offer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer, the listing, units and price of its best-selling snapshot."""
    return clean.best_offer_snapshot(raw_table(spark, data_dir, "product_messages"))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue (units x price, in billions) per category name, highest first."""
    return reports.revenue_by_category(build_product_shop(
        spark, data_dir, ["category_name", "all_time_quantity_sold", "price"]))


def best_sellers(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The k product names with the most units sold, ranked."""
    return reports.best_sellers(build_product_shop(spark, data_dir, ["p_name", "all_time_quantity_sold"]), k)


def category_price_ranking(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Ten times the summed price per category, ranked by revenue."""
    return reports.category_price_ranking(build_product_shop(
        spark, data_dir, ["category_name", "price", "all_time_quantity_sold"]), k)


def price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of price per category over review_facts (the aggregate workload)."""
    return reports.price_by_category(build_review_facts(spark, data_dir, ["category_id", "price"]))


def rows_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_facts rows per category."""
    return reports.rows_by_category(build_review_facts(spark, data_dir, ["category_id"]))


def total_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold before and after the shop join."""
    units = ["all_time_quantity_sold"]
    return reports.total_units(build_products(spark, data_dir, units),
                               build_product_shop(spark, data_dir, units))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw, clean and joined tables in one result."""
    tables = {
        "product_messages": raw_table(spark, data_dir, "product_messages"),
        "review_messages": raw_table(spark, data_dir, "review_messages"),
        "shop_messages": raw_table(spark, data_dir, "shop_messages"),
        "products": build_products(spark, data_dir, []),
        "reviews": build_reviews(spark, data_dir, []),
        "shops": build_shops(spark, data_dir),
        "product_shop": build_product_shop(spark, data_dir, []),
        "review_facts": build_review_facts(spark, data_dir, []),
    }
    return reports.table_counts(tables)


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct category ids of review_facts."""
    return reports.distinct_categories(build_review_facts(spark, data_dir, ["category_id"]))


def offers_named(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Offers of a product by exact name; by default the name the hot product carries.

    The default name is looked up with a one-row subquery (a join to the distinct names of
    that product id), so no value passes through the driver.
    """
    products = build_products(spark, data_dir, ["name", "all_time_quantity_sold", "seller_name"])
    if name is not None:
        return reports.offers_named(products, name)
    names = products.filter(products.id == LOOKUP_PRODUCT_ID).select("name").distinct()
    return products.join(names, "name", "left_semi") \
        .select("id", "seller_id", "all_time_quantity_sold", "seller_name")


def price_above(spark: SparkSession, data_dir: str, threshold: int = 100000) -> DataFrame:
    """review_facts rows with price above the threshold (the filter workload)."""
    return reports.price_above(
        build_review_facts(spark, data_dir, ["c_id", "category_id", "price"]), threshold)


def category_slice(spark: SparkSession, data_dir: str, value: int = 1975) -> DataFrame:
    """review_facts rows of one category, read from the table that is partitioned by category.

    The table is written first if there is none of the current input.
    """
    return reports.category_slice(saved_review_facts(spark, data_dir), value)


def price_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price column of every review_facts row (the one-column read)."""
    return reports.price_column_scan(build_review_facts(spark, data_dir, ["price"]))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Any n review_facts rows."""
    return reports.preview_rows(
        build_review_facts(spark, data_dir, ["c_id", "category_id", "price"]), n)


def benchmark_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20,000 review_facts rows from each benchmark category."""
    return reports.benchmark_sample(build_review_facts(spark, data_dir))


def category_sentiment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and share per (category, sentiment)."""
    return reports.category_sentiment_mix(build_review_facts(spark, data_dir, ["category_id", "sentiment"]))


def shop_sales_ranking(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k sellers with the highest sales value, ranked."""
    return reports.shop_sales_ranking(build_product_shop(
        spark, data_dir, ["all_time_quantity_sold", "price"]), k)


def review_counts_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review volume, mean rating and positive share per offer."""
    return reports.review_counts_by_product(build_review_facts(spark, data_dir, ["rating", "label"]))


def approx_distinct_reviewers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewing customers per category (within 5% with high probability)."""
    return sketches.approx_distinct(build_review_facts(spark, data_dir, ["category_id", "customer_id"]),
                                    "category_id",
                                    "customer_id", "reviewers")


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of offer prices per category."""
    return sketches.approx_quantiles(build_products(spark, data_dir, ["category_id", "price"]),
                                     "category_id", "price")


def approx_top_bigrams(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent bigrams over all clean review text, all sentiments together."""
    return sketches.top_words(build_bigram_counts(spark, data_dir), k)


def review_delay_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from delivery to review per category, with the share written before delivery."""
    return reports.review_delay_by_category(
        build_review_facts(spark, data_dir, ["category_id", "review_after_delivery"]))


def unigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-word counts of clean review text per sentiment, beside the bigram counts."""
    reviews = build_reviews(spark, data_dir, ["sentiment", "clean_content"])
    return ngrams.ngram_counts(reviews, 1, "sentiment").select("sentiment", "word", "count")


def shops_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shop once, as last captured, so a shop fetched twice no longer doubles offers."""
    return clean.latest_shops(raw_table(spark, data_dir, "shop_messages"))


def product_shop_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers joined to each shop's latest capture, so every offer of a known shop appears
    once however often its shop was fetched."""
    return joins.product_shop(build_products(spark, data_dir),
                              clean.latest_shops(raw_table(spark, data_dir, "shop_messages")))
