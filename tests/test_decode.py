"""Decoding keeps to the JSON standard and to the texts as written. All messages are made up."""

import json

from pyspark.sql import functions as F

from marketlens.operators import clean, decode, reports


def _messages(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_only_complete_objects_are_decoded(spark):
    broken = ['{"id":1} xyz', '{"id":1}{"id":2}', '{"id":1},{"id":2}', "{'id':1}", '{"id":NaN}', '{"id":1', "0", "null", "", "[{}]", None]
    for decoded in (decode.decode_products, decode.decode_reviews, decode.decode_shops):
        rows = decoded(_messages(spark, *broken, '{"id":7}')).collect()
        assert [r.id for r in rows if any(v is not None for v in r)] == [7] and len(rows) == len(broken) + 1


def test_a_field_of_another_type_is_null_alone(spark):
    text = '{"id":"1","price":1.5,"discount_rate":"NaN","rating_average":"Infinity","name":"x","current_seller":3}'
    row = decode.decode_products(_messages(spark, text)).first().asDict()
    assert {k: v for k, v in row.items() if v is not None} == {"name": "x"}


def test_numbers_in_texts_stay_as_written(spark):
    nested = {"value": "2.50, \\ \"1.50\""}
    text = ('{"id":1,"sku":1e3,"name":1.50,"discount_rate":1.50,"current_seller":{"a":12345678.9,"b":{"c":1.5},"d":null,"e":true},'
            '"other_sellers":[{"price":7.00},null],"specifications":[{"name":-0.10,"attributes":[%s]},null]}' % json.dumps(nested))
    row = decode.decode_products(_messages(spark, text)).first()
    assert (row.sku, row.name, row.discount_rate) == ("1e3", "1.50", 1.5)
    assert row.current_seller == {"a": "12345678.9", "b": '{"c":1.5}', "d": None, "e": "true"}
    assert row.other_sellers == [{"price": "7.00"}, None]
    assert row.specifications[0].name == "-0.10" and row.specifications[0].attributes == [nested] and row.specifications[1] is None
    assert decode.decode_reviews(_messages(spark, '{"created_by":{"x":1.50}}')).first().created_by == {"x": "1.50"}


def test_revenue_is_not_rounded(spark):
    shop = spark.createDataFrame([("a", 1_234_567, 1), ("a", None, 5), ("b", None, 1), ("c", 3_000_000_000, 7)],
                                 "category_name string, price long, all_time_quantity_sold long")
    assert [tuple(r) for r in reports.revenue_by_category(shop).collect()] == [("c", 21.0), ("a", 0.001234567), ("b", None)]


def test_filters_on_fields_do_not_parse_the_texts_again(spark):
    # A made-up review.
    text = F.format_string('{"id":%d,"product_id":2,"seller":{"id":3}}', "id")
    reviews = clean.clean_reviews(spark.range(3).select(text.alias("value")))
    kept = reviews.where("product_id is not null and seller_id is not null")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 2
    assert kept.count() == 3
