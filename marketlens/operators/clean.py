"""The clean layer: products (one row per offer), reviews and shops.

Products keep, per offer (product id, seller id), the snapshot that sold the most. That choice
is an aggregation (`min_by` over an ordering key), not a window: Spark combines it map-side,
so an offer captured a million times still shuffles one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.text import clean_text, spec_text
from marketlens.functions.values import (
    days_between, epoch_day_text, rating_label, rating_sentiment, to_id,
)
from marketlens.operators.decode import decode_products, decode_reviews, decode_shops

OFFER_KEY = ["id", "seller_id"]


def snapshot_order(units: Column, spid: Column, value: Column) -> Column:
    """Ascending key whose minimum is the best snapshot of an offer.

    Most units first (NULL units last), then the smallest listing id (NULL last), then the
    smallest raw message text. `bitwise_not` reverses the order of units without the
    overflow that negation would risk.
    """
    return F.struct(
        units.isNull().alias("u_null"), F.bitwise_not(units).alias("u_desc"),
        spid.isNull().alias("s_null"), spid.alias("spid"), value.alias("value"),
    )


#: Message fields behind the offer key and the ordering key.
KEY_SOURCES = ["id", "current_seller", "all_time_quantity_sold"]


def keyed_snapshots(raw_products: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Decoded product snapshots with the offer key, listing id and ordering key.

    `fields` limits what is read from the messages to these fields and those of the keys.
    """
    decoded = decode_products(raw_products, keep=["value"],
                              fields=None if fields is None else [*KEY_SOURCES, *fields])
    return (decoded
            .withColumn("seller_id", to_id(F.col("current_seller")["id"]))
            .withColumn("spid", to_id(F.col("current_seller")["product_id"]))
            .withColumn("_order", snapshot_order(F.col("all_time_quantity_sold"),
                                                 F.col("spid"), F.col("value"))))


def best_snapshots(snapshots: DataFrame, payload: list[str]) -> DataFrame:
    """One row per offer: the `payload` columns of its best snapshot.

    NULL ids group like values, as in SQL GROUP BY.
    """
    picked = snapshots.groupBy(*OFFER_KEY).agg(
        F.min_by(F.struct(*[F.col(c) for c in payload]), F.col("_order")).alias("_best"))
    return picked.select(*OFFER_KEY, *[F.col(f"_best.{c}").alias(c) for c in payload
                                       if c not in OFFER_KEY])


def best_messages(raw_products: DataFrame) -> DataFrame:
    """(id, seller_id, value): per offer, the message of its best snapshot."""
    return best_snapshots(keyed_snapshots(raw_products, []), ["value"])


def best_offer_snapshot(raw_products: DataFrame) -> DataFrame:
    """Per offer: id, seller_id, spid, units sold and price of the best-selling snapshot."""
    return best_snapshots(keyed_snapshots(raw_products, ["price"]),
                          ["spid", "all_time_quantity_sold", "price"])


# The snapshot fields each products column is computed from.
PRODUCT_SOURCES = {
    "clean_name": ["name"], "clean_description": ["description"],
    "clean_specifications": ["specifications"], "category_name": ["breadcrumbs"],
    "category_id": ["breadcrumbs"], "seller_name": ["current_seller"],
    "seller_store_id": ["current_seller"],
}


def _product_columns():
    top = F.get(F.col("breadcrumbs"), 0)
    seller = F.col("current_seller")
    return {
        "clean_name": clean_text("name"),
        "clean_description": clean_text("description"),
        "clean_specifications": spec_text("specifications"),
        "category_name": top["name"],
        "category_id": to_id(top["category_id"]),
        "seller_name": seller["name"],
        "seller_store_id": to_id(seller["store_id"]),
    }


def clean_products(raw_products: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw product messages to the products table: one row per offer, text cleaned.

    `columns` limits the output to the products columns a query needs (the offer key is
    always kept). The best-snapshot aggregate then carries only the fields those columns
    come from, so a sales report does not shuffle descriptions and specifications. Text is
    cleaned after the best snapshot is chosen, so only the kept rows pay for it.
    """
    wanted = [c for c in schemas.column_names(schemas.PRODUCTS)
              if columns is None or c in columns or c in OFFER_KEY]
    payload = []
    for c in wanted:
        for src in PRODUCT_SOURCES.get(c, [c]):
            if src not in OFFER_KEY and src not in payload:
                payload.append(src)
    best = best_snapshots(keyed_snapshots(raw_products, payload), payload or ["spid"])
    derived = _product_columns()
    return best.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in wanted])


def distinct_messages(raw: DataFrame) -> DataFrame:
    """Drop byte-identical repeats of the message text (combined map-side, then shuffled)."""
    return raw.select("value").distinct()


def message_digest(value: Column) -> Column:
    """SHA-256 of the message text as 32 bytes: equal digests mean byte-identical messages."""
    return F.unhex(F.sha2(value, 256))


def _review_columns() -> dict[str, Column]:
    created_by, timeline = F.col("created_by"), F.col("timeline")
    return {
        "id": F.col("id"),
        "content": F.col("content"),
        "clean_content": clean_text("content"),
        "thank_count": F.col("thank_count"),
        "customer_id": F.col("customer_id"),
        "rating": F.col("rating"),
        "spid": F.col("spid"),
        "seller_id": to_id(F.col("seller")["id"]),
        "product_id": F.col("product_id"),
        "customer_full_name": created_by["full_name"],
        "purchased_at": created_by["purchased_at"],
        "date_purchased_at": epoch_day_text(created_by["purchased_at"]),
        "review_created_date": timeline["review_created_date"],
        "delivery_date": timeline["delivery_date"],
        "review_after_delivery": days_between(timeline["review_created_date"],
                                              timeline["delivery_date"]),
        "sentiment": rating_sentiment("rating"),
        "label": rating_label("rating"),
    }


TEXT_COLUMNS = ("content", "clean_content")

# The message field each reviews column is computed from, where it is not the field of that name.
REVIEW_SOURCES = {
    "clean_content": "content", "seller_id": "seller", "customer_full_name": "created_by",
    "purchased_at": "created_by", "date_purchased_at": "created_by",
    "review_created_date": "timeline", "delivery_date": "timeline",
    "review_after_delivery": "timeline", "sentiment": "rating", "label": "rating",
}


def clean_reviews(raw_reviews: DataFrame, distinct: bool = True,
                  columns: list[str] | None = None) -> DataFrame:
    """Raw review messages to the reviews table.

    Byte-identical repeats are dropped. When the review text is wanted, the distinct raw
    messages are shuffled and decoded afterwards (the text has to travel anyway, and cleaning
    runs once per distinct message). When only ids, ratings and dates are wanted, rows are
    made distinct on (SHA-256 digest of the message, those columns) instead, the same thing
    since every column is a function of the message, so the shuffle carries 32 bytes and a
    few ids per review rather than its text. Two different messages of one review id stay
    two rows. Dates are computed in UTC with day arithmetic.
    """
    exprs = _review_columns()
    wanted = [c for c in exprs if columns is None or c in columns]
    fields = [REVIEW_SOURCES.get(c, c) for c in wanted]
    source = raw_reviews.select("value")
    needs_text = any(c in TEXT_COLUMNS for c in wanted)
    if not distinct or needs_text:
        messages = distinct_messages(source) if distinct else source
        return decode_reviews(messages, fields=fields).select(*[exprs[c].alias(c) for c in wanted])
    d = decode_reviews(source, keep=["value"], fields=fields)
    rows = d.select(message_digest(F.col("value")).alias("_digest"),
                    *[exprs[c].alias(c) for c in wanted])
    return rows.distinct().drop("_digest")


def clean_shops(raw_shops: DataFrame) -> DataFrame:
    """Raw shop messages to the shops table: decoded, not deduplicated, text untouched."""
    return decode_shops(raw_shops).select(*schemas.column_names(schemas.SHOPS))


def latest_shops(raw_shops: DataFrame) -> DataFrame:
    """One row per shop id: the capture published last (then the later offset).

    A `max_by` aggregate, combined map-side, so a shop captured very often costs one row
    per partition in the shuffle. Messages without an id (failed fetches) are left out.
    """
    d = decode_shops(raw_shops, keep=["published_at", "msg_offset"])
    cols = [c for c in schemas.column_names(schemas.SHOPS) if c != "id"]
    order = F.struct(F.col("published_at"), F.col("msg_offset"))
    best = d.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_s"))
    return best.select("id", *[F.col(f"_s.{c}").alias(c) for c in cols])
