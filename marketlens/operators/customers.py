"""What customers do over time: which products they share, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.values import text_date
from marketlens.operators.ngrams import top_per_group

#: Products of one customer are paired in slices of about so many.
SLICE = 1_000


def also_reviewed(reviews: DataFrame, k: int = 10, slice_size: int = SLICE) -> DataFrame:
    """(product_id, rank, other_product_id, customers): the k products that most of its reviewers also reviewed.

    A customer with very many products is cut in slices, and every slice meets every other one in a
    task of its own. Counts are combined before they are shuffled, so a product that nearly all
    customers reviewed costs no more rows than it has companions.
    """
    pairs = reviews.select("customer_id", "product_id").dropna().distinct()
    large = (pairs.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / slice_size).cast("int").alias("slices"))
             .where("slices > 1"))
    cut = pairs.join(large, "customer_id", "left").fillna(1, ["slices"]).withColumn(
        "slice", F.pmod(F.xxhash64("product_id"), F.col("slices")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    one = cut.select("customer_id", "product_id", F.col("slice").alias("i"), every.alias("j"))
    two = cut.select("customer_id", F.col("product_id").alias("other_product_id"), F.col("slice").alias("j"), every.alias("i"))
    # Each pair is counted once and then listed from both sides.
    counts = (one.join(two, ["customer_id", "i", "j"]).where("product_id < other_product_id")
              .groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("customers")))
    both = counts.unionByName(counts.select(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"), "customers"))
    return top_per_group(both, "product_id", k, [F.col("customers").desc(), F.col("other_product_id").asc()],
                         ["product_id", "rank", "other_product_id", "customers"])


def retention(reviews: DataFrame) -> DataFrame:
    """(cohort, months_after, customers, share): how many of a month's new customers bought again later.

    Purchases are known as far as reviews show them; a customer's cohort is the month of the first one.
    """
    month = F.trunc(text_date("date_purchased_at"), "month")
    bought = reviews.select("customer_id", month.alias("month")).dropna().distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    counts = (bought.withColumn("cohort", first)
              .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_after"))
              .agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("customers") / size)
