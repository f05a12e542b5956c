"""Joins of the clean tables into the analysis tables.

Both joins are plain equi-joins. Spark picks broadcast-hash when adaptive execution measures a
side under `spark.sql.adaptive.autoBroadcastJoinThreshold`, and sort-merge otherwise; with
adaptive skew handling on, the partition of a hot offer (one offer may hold a large share of
all reviews) is split across tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT_SIDE = [
    ("id", "p_id"), ("master_id", None), ("price", None), ("list_price", None),
    ("original_price", None), ("discount", None), ("discount_rate", None),
    ("productset_group_name", None), ("all_time_quantity_sold", None), ("name", "p_name"),
    ("short_description", None), ("clean_name", "p_clean_name"), ("clean_description", None),
    ("clean_specifications", None), ("category_name", None), ("category_id", None),
    ("seller_id", None),
]
SHOP_SIDE = [
    ("store_id", None), ("name", "s_name"), ("icon", None), ("url", None),
    ("is_official", None), ("store_level", None), ("is_followed", None),
    ("avg_rating_point", None), ("review_count", None), ("total_follower", None),
    ("days_since_joined", None),
]
REVIEW_SIDE = [
    ("id", "c_id"), ("content", None), ("clean_content", None), ("thank_count", None),
    ("customer_id", None), ("rating", None), ("customer_full_name", None),
    ("purchased_at", None), ("date_purchased_at", None), ("review_created_date", None),
    ("delivery_date", None), ("review_after_delivery", None), ("sentiment", None),
    ("label", None),
]


def _pick(alias: str, spec: list[tuple[str, str | None]], available: list[str]):
    """The columns of `spec` present in the input, renamed; absent ones are left out, so a
    caller that built a narrow input gets a narrow output."""
    return [F.col(f"{alias}.{src}").alias(dst or src) for src, dst in spec if src in available]


def product_side_columns(product_shop_columns: list[str]) -> list[str]:
    """The products columns that the given product_shop columns come from, plus the key."""
    wanted = [src for src, dst in PRODUCT_SIDE if (dst or src) in product_shop_columns]
    return wanted + (["seller_id"] if "seller_id" not in wanted else [])


def review_side_columns(review_facts_columns: list[str]) -> list[str]:
    """The reviews columns that the given review_facts columns come from, plus the keys."""
    wanted = [src for src, dst in REVIEW_SIDE if (dst or src) in review_facts_columns]
    return wanted + [k for k in ("product_id", "seller_id") if k not in wanted]


def product_shop(products: DataFrame, shops: DataFrame) -> DataFrame:
    """Offers joined to their shops on seller id (28 columns).

    Inner join: offers of unknown shops and NULL ids drop out, and a shop listed twice
    doubles its offers. `review_count` is the shop's, not the product's.
    """
    p, s = products.alias("p"), shops.alias("s")
    joined = p.join(s, F.col("p.seller_id") == F.col("s.id"), "inner")
    return joined.select(*_pick("p", PRODUCT_SIDE, products.columns),
                         *_pick("s", SHOP_SIDE, shops.columns))


def review_facts(product_shop_df: DataFrame, reviews: DataFrame) -> DataFrame:
    """product_shop joined to reviews on product id and seller id (42 columns).

    Both keys must match, so a review of the right product from another seller drops out. Offers
    arrive dealt out by these keys; the hash as a third key makes Spark deal both sides anew, and
    only then can adaptive execution split an offer that holds a large share of all reviews.
    """
    ps, r = product_shop_df.alias("ps"), reviews.alias("r")
    cond = (F.col("r.product_id") == F.col("ps.p_id")) & (F.col("r.seller_id") == F.col("ps.seller_id"))
    cond &= F.xxhash64("r.product_id", "r.seller_id") == F.xxhash64("ps.p_id", "ps.seller_id")
    joined = ps.join(r, cond, "inner")
    return joined.select(*[F.col(f"ps.{c}") for c in product_shop_df.columns],
                         *_pick("r", REVIEW_SIDE, reviews.columns))
