"""Sales and review reports over the analysis tables.

Every report is a grouped aggregate (combined map-side before the shuffle) or a top-k, which
Spark plans as a distributed `TakeOrderedAndProject`. Money sums are exact: units x price is
summed as DECIMAL(38, 0), which neither wraps nor overflows where a BIGINT sum would.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.values import text_date

EXACT = "decimal(38,0)"


def exact_product(a: Column | str, b: Column | str) -> Column:
    """a x b as an exact decimal; NULL if either is NULL."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return a.cast("decimal(20,0)") * b.cast("decimal(20,0)")


def ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in `order`, numbered 1..k as `rank`.

    The limit runs as a distributed top-k; only k rows reach the final numbering step.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def revenue_by_category(product_shop: DataFrame) -> DataFrame:
    """Units sold x price per category name, in billions, highest first."""
    agg = product_shop.groupBy("category_name").agg(
        F.sum(exact_product("all_time_quantity_sold", "price")).alias("_rev"))
    return (agg.select("category_name",
                       # As a double, since a decimal quotient keeps six places only.
                       (F.col("_rev").cast("double") / F.lit(1e9)).alias("revenue_bn"))
            .orderBy(F.col("revenue_bn").desc_nulls_last(), F.col("category_name").asc_nulls_last()))


def best_sellers(product_shop: DataFrame, k: int = 30) -> DataFrame:
    """The k product names with the most units sold, across ids and sellers."""
    agg = product_shop.groupBy("p_name").agg(F.sum("all_time_quantity_sold").alias("cnt"))
    return ranked(agg, [F.col("cnt").desc_nulls_last(), F.col("p_name").asc_nulls_last()], k) \
        .select("p_name", "cnt", "rank")


def category_price_ranking(product_shop: DataFrame, k: int = 30) -> DataFrame:
    """Ten times the summed price per category, ranked by revenue (NULL units as 0)."""
    agg = product_shop.groupBy("category_name").agg(
        F.sum(F.col("price") * F.lit(10)).alias("price_x10"),
        F.sum(exact_product(F.col("price"), F.coalesce("all_time_quantity_sold", F.lit(0))))
        .alias("_rev"))
    return ranked(agg, [F.col("_rev").desc_nulls_last(), F.col("category_name").asc_nulls_last()],
                  k).select("category_name", "price_x10", "rank")


def price_by_category(review_facts: DataFrame) -> DataFrame:
    """Sum of price per category id (a product's price counts once per joined review)."""
    return review_facts.groupBy("category_id").agg(F.sum("price").alias("total_price"))


def rows_by_category(review_facts: DataFrame) -> DataFrame:
    """Row count per category id."""
    return review_facts.groupBy("category_id").agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_categories(df: DataFrame) -> DataFrame:
    """The distinct category ids, NULL included."""
    return df.select("category_id").distinct()


def total_units(products: DataFrame, product_shop: DataFrame) -> DataFrame:
    """Units sold before and after the shop join, to see what the join loses or duplicates."""
    before = products.agg(F.sum("all_time_quantity_sold").alias("total_units")) \
        .select(F.lit("products").alias("stage"), "total_units")
    after = product_shop.agg(F.sum("all_time_quantity_sold").alias("total_units")) \
        .select(F.lit("product_shop").alias("stage"), "total_units")
    return before.unionByName(after)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row each, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def offers_named(products: DataFrame, name: str) -> DataFrame:
    """All offers whose product name equals `name` exactly, code point for code point."""
    return products.filter(F.col("name") == F.lit(name)) \
        .select("id", "seller_id", "all_time_quantity_sold", "seller_name")


def price_above(review_facts: DataFrame, threshold: int = 100000) -> DataFrame:
    """Rows whose price is strictly above the threshold (NULL price excluded)."""
    return review_facts.filter(F.col("price") > F.lit(threshold)) \
        .select("p_id", "seller_id", "c_id", "category_id", "price")


def category_slice(df: DataFrame, value: int = 1975, key: str = "category_id",
                   columns: list[str] | None = None) -> DataFrame:
    """Rows of one partition value; on a table partitioned by `key` only its folder is read."""
    cols = columns or ["p_id", "seller_id", "c_id", "category_id", "rating"]
    return df.filter(F.col(key) == F.lit(value)).select(*cols)


def price_column_scan(review_facts: DataFrame) -> DataFrame:
    """The price column alone: a one-column read that touches only that column's pages."""
    return review_facts.select("price")


def preview_rows(df: DataFrame, n: int = 100,
                 columns: list[str] | None = None) -> DataFrame:
    """Any n rows for a quick look."""
    cols = columns or ["p_id", "seller_id", "c_id", "category_id", "price"]
    return df.select(*cols).limit(n)


BENCHMARK_CATEGORIES = (1975, 6000, 4384, 2549, 27498)


def benchmark_sample(review_facts: DataFrame, categories=BENCHMARK_CATEGORIES,
                     cap: int = 20000, groups: int | None = None) -> DataFrame:
    """At most `cap` rows from each listed category, exactly min(cap, available).

    Rows are taken in the order of a hash of their content, in two rounds of
    `row_number() <= cap`: first per (category, group of input partitions), then per
    category. Each round is planned with a per-partition group limit before its shuffle, so
    with g groups over P partitions no task ranks more than about max(P / g, g) x cap rows,
    however large a category is. The first `cap` of per-group firsts are the first `cap`
    overall, so the result is the same as one ranking over the whole category.
    """
    cols = review_facts.columns
    spark = review_facts.sparkSession
    if groups is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        groups = max(1, math.isqrt(partitions))
    picked = (review_facts.filter(F.col("category_id").isin(list(categories)))
              .withColumn("_h", F.xxhash64(*[F.col(c) for c in cols]))
              .withColumn("_g", F.pmod(F.spark_partition_id(), F.lit(groups))))
    first = Window.partitionBy("category_id", "_g").orderBy("_h")
    stage = picked.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= cap)
    final = Window.partitionBy("category_id").orderBy("_h")
    return stage.withColumn("_n", F.row_number().over(final)).filter(F.col("_n") <= cap).select(*cols)


def category_sentiment_mix(review_facts: DataFrame) -> DataFrame:
    """Reviews and their share per (category, sentiment)."""
    counts = review_facts.groupBy("category_id", "sentiment").agg(F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy("category_id"))
    return counts.withColumn("share", (F.col("reviews") / total).cast("double"))


def shop_sales_ranking(product_shop: DataFrame, k: int = 100) -> DataFrame:
    """The k sellers with the highest sales value over their offers."""
    agg = product_shop.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("offers"),
        F.sum("all_time_quantity_sold").alias("units"),
        F.sum(exact_product("all_time_quantity_sold", "price")).alias("_rev"))
    return ranked(agg, [F.col("_rev").desc_nulls_last(), F.col("seller_id").asc_nulls_last()], k) \
        .select("seller_id", "offers", "units", F.col("_rev").cast("bigint").alias("revenue"), "rank")


def review_counts_by_product(review_facts: DataFrame) -> DataFrame:
    """Review volume, mean rating and positive share per offer.

    A plain grouped aggregate: partial aggregation collapses a hot offer map-side, so one
    offer holding a large share of all reviews costs no more than any other.
    """
    return review_facts.groupBy("p_id", "seller_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").cast("double").alias("avg_rating"),
        F.try_divide(F.count_if(F.col("label") == 2), F.count("label"))
        .cast("double").alias("positive_share"),
    )


def review_delay_by_category(review_facts: DataFrame) -> DataFrame:
    """How long after delivery reviews are written, per category.

    reviews = rows; dated = rows with a known delay; avg_delay_days and max_delay_days over
    the known delays; before_delivery_share = share of dated rows written before delivery.
    """
    delay = F.col("review_after_delivery")
    return review_facts.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(delay).alias("dated"),
        F.avg(delay).cast("double").alias("avg_delay_days"),
        F.max(delay).alias("max_delay_days"),
        F.try_divide(F.count_if(delay < 0), F.count(delay)).cast("double").alias("before_delivery_share"),
    )


def monthly_trend(review_facts: DataFrame) -> DataFrame:
    """Reviews and mean rating per category and month, beside the reviews of the same month a year before.

    Every category has all months from its first to its last, those without reviews too.
    """
    month = F.trunc(text_date("review_created_date"), "month")
    found = review_facts.select("category_id", month.alias("month"), "rating").where("month is not null").groupBy("category_id", "month").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"))
    calendar = found.groupBy("category_id").agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        "category_id", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    # Months without reviews are rows of nothing, so adding up keeps what is there.
    every = found.unionByName(calendar.select("category_id", "month", F.lit(0).cast("long").alias("reviews"), F.lit(None).cast("double").alias("avg_rating")))
    filled = every.groupBy("category_id", "month").agg(F.sum("reviews").alias("reviews"), F.max("avg_rating").alias("avg_rating"))
    year_before = F.lag("reviews", 12).over(Window.partitionBy("category_id").orderBy("month"))
    return filled.withColumn("reviews_year_before", year_before)


def category_report(product_shop: DataFrame, review_facts: DataFrame) -> DataFrame:
    """What each category sells, by how many shops, and how it is reviewed; NULL is a category too."""
    sold = product_shop.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("offers"), F.countDistinct("seller_id").alias("sellers"), F.sum("all_time_quantity_sold").alias("units"),
        F.sum(exact_product("all_time_quantity_sold", "price")).cast("long").alias("revenue"))
    reviewed = review_facts.groupBy(F.col("category_id").alias("_category")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"),
        F.try_divide(F.count_if(F.col("label") == 0), F.count("label")).alias("negative_share"))
    joined = sold.join(reviewed, F.col("category_id").eqNullSafe(F.col("_category")), "left")
    return joined.select("category_id", "offers", "sellers", "units", "revenue", F.coalesce("reviews", F.lit(0)).alias("reviews"),
                         "avg_rating", "negative_share")
