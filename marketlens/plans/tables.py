"""The batch jobs that build the clean and joined tables from the landed message tables.

Each `build_*` function declares the plan lazily from the raw tables, so Catalyst sees the
whole chain (decode, clean, join) and prunes the JSON fields and columns a report does not
use. Each `*_job` function writes its table to the workspace, as the batch pipeline does,
and returns the table read back from there.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas, workspace
from marketlens.operators import clean, joins, ngrams, reports
from marketlens.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

REVIEW_FILES = 10
OFFERS_FROM = ["product_messages", "shop_messages"]
FACTS_FROM = ["product_messages", "shop_messages", "review_messages"]


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table of the input folder, e.g. `product_messages`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def build_products(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The products table; `columns` narrows it to what a query reads."""
    return clean.clean_products(raw_table(spark, data_dir, "product_messages"), columns)


def build_reviews(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The reviews table; `columns` narrows it to what a query reads."""
    return clean.clean_reviews(raw_table(spark, data_dir, "review_messages"), columns=columns)


def build_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_shops(raw_table(spark, data_dir, "shop_messages"))


def build_product_shop(spark: SparkSession, data_dir: str,
                       columns: list[str] | None = None) -> DataFrame:
    """product_shop; `columns` (product_shop names) narrows the product side to what a query
    reads, so the offer aggregate carries no unused text."""
    product_cols = None if columns is None else joins.product_side_columns(columns)
    return joins.product_shop(build_products(spark, data_dir, product_cols),
                              build_shops(spark, data_dir))


def build_review_facts(spark: SparkSession, data_dir: str,
                       columns: list[str] | None = None) -> DataFrame:
    """review_facts; `columns` (review_facts names) narrows both sides to what a query reads."""
    ps_cols = None if columns is None else list(dict.fromkeys(list(columns) + ["p_id", "seller_id"]))
    r_cols = None if columns is None else joins.review_side_columns(columns)
    return joins.review_facts(build_product_shop(spark, data_dir, ps_cols),
                              build_reviews(spark, data_dir, r_cols))


def build_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ngrams.bigram_counts(build_reviews(spark, data_dir, ["sentiment", "clean_content"]))


def _read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    # With its schema given, the category id of the folder names keeps its 64 bits.
    return read_table(spark, path, schema=schema).select(*schemas.column_names(schema))


def clean_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the products table partitioned by category id, overwriting."""
    out = workspace.path(spark, data_dir, "tables", "products")
    write_table(build_products(spark, data_dir), out, partition_by="category_id")
    return _read_back(spark, out, schemas.PRODUCTS)


def clean_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews table as ten files, overwriting."""
    out = workspace.path(spark, data_dir, "tables", "reviews")
    build_reviews(spark, data_dir).repartition(REVIEW_FILES).write.mode("overwrite").parquet(out)
    return _read_back(spark, out, schemas.REVIEWS)


def clean_shops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shops table, overwriting."""
    out = workspace.path(spark, data_dir, "tables", "shops")
    write_table(build_shops(spark, data_dir), out)
    return _read_back(spark, out, schemas.SHOPS)


def product_shop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join products to shops, report the input counts, and write product_shop by category."""
    counts = reports.table_counts({"products": build_products(spark, data_dir, []), "shops": build_shops(spark, data_dir),
                                   "reviews": build_reviews(spark, data_dir, [])})
    for row in counts.collect():
        log.info("rows in %s: %d", row["table_name"], row["row_count"])
        print(f"rows in {row['table_name']}: {row['row_count']}")
    out = workspace.path(spark, data_dir, "tables", "product_shop")
    with workspace.noted(spark, data_dir, "product_shop", OFFERS_FROM):
        write_table(build_product_shop(spark, data_dir), out, partition_by="category_id")
    return _read_back(spark, out, schemas.PRODUCT_SHOP)


def saved_product_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product_shop table of the current input, written first if it is missing or outdated."""
    if not workspace.is_current(spark, data_dir, "product_shop", OFFERS_FROM):
        return product_shop_job(spark, data_dir)
    return _read_back(spark, workspace.path(spark, data_dir, "tables", "product_shop"), schemas.PRODUCT_SHOP)


def review_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join product_shop to reviews and write review_facts by category, overwriting.

    A saved product_shop table of the current input is read rather than built again.
    """
    out = workspace.path(spark, data_dir, "tables", "review_facts")
    with workspace.noted(spark, data_dir, "review_facts", FACTS_FROM):
        if workspace.is_current(spark, data_dir, "product_shop", OFFERS_FROM):
            facts = joins.review_facts(saved_product_shop(spark, data_dir), build_reviews(spark, data_dir))
        else:
            facts = build_review_facts(spark, data_dir)
        write_table(facts, out, partition_by="category_id")
    return _read_back(spark, out, schemas.REVIEW_FACTS)


def saved_review_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review_facts table of the current input, written first if it is missing or outdated."""
    if not workspace.is_current(spark, data_dir, "review_facts", FACTS_FROM):
        return review_facts_job(spark, data_dir)
    return _read_back(spark, workspace.path(spark, data_dir, "tables", "review_facts"), schemas.REVIEW_FACTS)


def bigram_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams of clean review text per sentiment and write the table, overwriting."""
    out = workspace.path(spark, data_dir, "tables", "bigram_counts")
    write_table(build_bigram_counts(spark, data_dir), out)
    return read_table(spark, out).select("sentiment", "word", "count")
