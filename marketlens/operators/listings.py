"""How listings change and how sellers of one product compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.values import to_id
from marketlens.operators.clean import message_digest
from marketlens.operators.decode import decode_products


def history(raw_products: DataFrame) -> DataFrame:
    """Every capture of a listing with its price, discount and units, and their change since the last one.

    Byte-identical messages are one capture, the earliest. A change is NULL for the first capture
    and where either value is NULL.
    """
    shown = ["price", "discount_rate", "all_time_quantity_sold"]
    d = decode_products(raw_products, keep=["msg_offset", "published_at", "value"], fields=["id", "current_seller", *shown])
    each = d.select("msg_offset", "published_at", message_digest(F.col("value")).alias("_digest"), "id",
                    to_id(F.col("current_seller")["product_id"]).alias("spid"), "price", "discount_rate",
                    F.col("all_time_quantity_sold").alias("units")).where("id is not null and spid is not null")
    # All but time and offset follows from the message, so it may stand in the key.
    captures = each.groupBy("_digest", "id", "spid", "price", "discount_rate", "units").agg(
        F.min(F.struct("published_at", "msg_offset")).alias("at")).select("at.*", "id", "spid", "price", "discount_rate", "units")
    before = Window.partitionBy("id", "spid").orderBy("published_at", "msg_offset")
    changes = {f"{name}_change": F.col(column) - F.lag(column).over(before)
               for name, column in (("price", "price"), ("discount", "discount_rate"), ("units", "units"))}
    return captures.withColumns(changes).select(
        "msg_offset", "id", "spid", "published_at", "price", "discount_rate", "units", *changes)


def seller_prices(products: DataFrame) -> DataFrame:
    """Per product with several sellers: the cheapest, the price gap, and who sells most.

    Ties go to the smallest seller id; unknown units count lowest.
    """
    offers = products.select("id", "seller_id", "price", "all_time_quantity_sold").dropna(subset=["id", "seller_id", "price"])
    units = F.col("all_time_quantity_sold")
    agg = offers.groupBy("id").agg(
        F.count(F.lit(1)).alias("sellers"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.min(F.struct("price", "seller_id"))["seller_id"].alias("cheapest_seller_id"),
        F.min(F.struct(units.isNull(), F.bitwise_not(units), "seller_id"))["seller_id"].alias("top_seller_id"))
    gap = (F.col("max_price") - F.col("min_price")) / F.nullif(F.col("min_price"), F.lit(0))
    return agg.where("sellers > 1").select("id", "sellers", "min_price", "max_price", gap.cast("double").alias("price_gap"),
                                           "cheapest_seller_id", "top_seller_id")


def purchase_prices(reviews: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Each review with the price and discount that its offer showed when the customer bought.

    A capture holds from its time until the offer's next one, so a review meets one capture at most.
    All three columns are NULL if none holds, or if a key or the time of purchase is unknown.
    """
    d = decode_products(raw_products, keep=["msg_offset", "published_at"], fields=["id", "current_seller", "price", "discount_rate"])
    # Purchases are known to the second: a capture counts from the first whole second after it.
    since = F.ceil(F.unix_micros("published_at") / 1_000_000)
    captures = d.select(F.col("id").alias("_product"), to_id(F.col("current_seller")["id"]).alias("_seller"), since.alias("_since"),
                        "msg_offset", F.col("published_at").alias("captured_at"), "price", "discount_rate").dropna(subset=["_product", "_seller"])
    order = Window.partitionBy("_product", "_seller").orderBy("captured_at", "msg_offset")
    held = captures.withColumn("_until", F.lead("_since").over(order))
    bought = to_id("purchased_at")
    # The hash makes Spark deal both sides anew, so an offer with very many reviews can be split.
    same = ((F.col("product_id") == F.col("_product")) & (F.col("seller_id") == F.col("_seller"))
            & (F.xxhash64("product_id", "seller_id") == F.xxhash64("_product", "_seller")))
    joined = reviews.join(held, same & (bought >= F.col("_since")) & (F.col("_until").isNull() | (bought < F.col("_until"))), "left")
    return joined.select("id", "product_id", "seller_id", "rating", "purchased_at", "captured_at", "price", "discount_rate")
