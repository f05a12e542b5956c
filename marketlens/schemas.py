"""Schemas of the marketplace messages and of the tables built from them.

Messages arrive as JSON text. They are decoded against fixed schemas, so unknown keys are
ignored and missing keys become NULL. Ids, money and counts are 64-bit (product ids and
units x price exceed 32 bits); rates and averages are doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
BOOL = T.BooleanType()
INT = T.IntegerType()
STR_MAP = T.MapType(STR, STR)


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


PRODUCT_MESSAGE = _fields([
    ("id", LONG),
    ("master_id", LONG),
    ("sku", STR),
    ("name", STR),
    ("short_description", STR),
    ("price", LONG),
    ("list_price", LONG),
    ("original_price", LONG),
    ("discount", LONG),
    ("discount_rate", DOUBLE),
    ("rating_average", DOUBLE),
    ("review_count", LONG),
    ("productset_group_name", STR),
    ("all_time_quantity_sold", LONG),
    ("description", STR),
    ("current_seller", STR_MAP),
    ("other_sellers", T.ArrayType(STR_MAP)),
    ("breadcrumbs", T.ArrayType(STR_MAP)),
    ("specifications", T.ArrayType(_fields([
        ("name", STR),
        ("attributes", T.ArrayType(STR_MAP)),
    ]))),
    ("return_and_exchange_policy", STR),
])

REVIEW_MESSAGE = _fields([
    ("id", LONG),
    ("content", STR),
    ("thank_count", LONG),
    ("customer_id", LONG),
    ("rating", LONG),
    ("spid", LONG),
    ("product_id", LONG),
    ("created_by", STR_MAP),
    ("seller", STR_MAP),
    ("timeline", STR_MAP),
])

SHOP_MESSAGE = _fields([
    ("id", LONG),
    ("store_id", LONG),
    ("name", STR),
    ("icon", STR),
    ("url", STR),
    ("store_level", STR),
    ("is_official", BOOL),
    ("is_followed", BOOL),
    ("avg_rating_point", DOUBLE),
    ("review_count", LONG),
    ("total_follower", LONG),
    ("days_since_joined", LONG),
])

PRODUCTS = _fields([
    ("id", LONG), ("master_id", LONG), ("sku", STR), ("price", LONG), ("list_price", LONG),
    ("original_price", LONG), ("discount", LONG), ("discount_rate", DOUBLE),
    ("rating_average", DOUBLE), ("review_count", LONG), ("productset_group_name", STR),
    ("all_time_quantity_sold", LONG), ("name", STR), ("short_description", STR),
    ("clean_name", STR), ("clean_description", STR), ("clean_specifications", STR),
    ("category_name", STR), ("category_id", LONG), ("seller_id", LONG), ("seller_name", STR),
    ("seller_store_id", LONG), ("spid", LONG),
])

REVIEWS = _fields([
    ("id", LONG), ("content", STR), ("clean_content", STR), ("thank_count", LONG),
    ("customer_id", LONG), ("rating", LONG), ("spid", LONG), ("seller_id", LONG),
    ("product_id", LONG), ("customer_full_name", STR), ("purchased_at", STR),
    ("date_purchased_at", STR), ("review_created_date", STR), ("delivery_date", STR),
    ("review_after_delivery", INT), ("sentiment", STR), ("label", INT),
])

SHOPS = SHOP_MESSAGE

PRODUCT_SHOP = _fields([
    ("p_id", LONG), ("master_id", LONG), ("price", LONG), ("list_price", LONG),
    ("original_price", LONG), ("discount", LONG), ("discount_rate", DOUBLE),
    ("productset_group_name", STR), ("all_time_quantity_sold", LONG), ("p_name", STR),
    ("short_description", STR), ("p_clean_name", STR), ("clean_description", STR),
    ("clean_specifications", STR), ("category_name", STR), ("category_id", LONG),
    ("seller_id", LONG), ("store_id", LONG), ("s_name", STR), ("icon", STR), ("url", STR),
    ("is_official", BOOL), ("store_level", STR), ("is_followed", BOOL),
    ("avg_rating_point", DOUBLE), ("review_count", LONG), ("total_follower", LONG),
    ("days_since_joined", LONG),
])

REVIEW_FACTS = T.StructType(PRODUCT_SHOP.fields + _fields([
    ("c_id", LONG), ("content", STR), ("clean_content", STR), ("thank_count", LONG),
    ("customer_id", LONG), ("rating", LONG), ("customer_full_name", STR),
    ("purchased_at", STR), ("date_purchased_at", STR), ("review_created_date", STR),
    ("delivery_date", STR), ("review_after_delivery", INT), ("sentiment", STR),
    ("label", INT),
]).fields)

RAW_MESSAGES = _fields([("value", STR)])


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
