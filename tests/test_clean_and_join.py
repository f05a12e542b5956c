"""Decoding, the clean tables and the joins on small hand-made messages."""

import json

from pyspark.sql import functions as F

from marketlens.functions.values import epoch_day_text, days_between, rating_label, training_label
from marketlens.operators import clean, joins, reports
from marketlens.operators.decode import decode_products, decode_reviews, decode_shops


def raw(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def product(pid, seller, units, spid=None, price=1000, name="P", cat=("C", 1)):
    return json.dumps({
        "id": pid, "price": price, "all_time_quantity_sold": units, "name": name,
        "current_seller": {"id": seller, "product_id": str(spid) if spid else None, "name": "S"},
        "breadcrumbs": [{"name": cat[0], "category_id": cat[1]}] if cat else [],
    })


def test_broken_messages_decode_to_null_rows(spark):
    # Made-up broken messages: a failed fetch, JSON null, empty text and a cut-off object.
    d = decode_shops(raw(spark, ["0", "null", "", '{"id": 1, "name": "x', '[{"id": 2}]'])).collect()
    assert len(d) == 5
    assert all(all(v is None for v in r) for r in d)


def test_mistyped_field_is_null_alone(spark):
    r = decode_reviews(raw(spark, ['{"id": 5, "rating": "4", "content": "ok", '
                                   '"created_by": {"purchased_at": 1625109910}}'])).first()
    assert r["id"] == 5 and r["rating"] is None and r["content"] == "ok"
    assert r["created_by"]["purchased_at"] == "1625109910"


def test_best_snapshot_takes_most_units(spark):
    msgs = [product(1, 7, 5, spid=30), product(1, 7, 9, spid=31), product(1, 7, None, spid=1)]
    best = clean.best_offer_snapshot(raw(spark, msgs)).collect()
    assert len(best) == 1 and best[0]["all_time_quantity_sold"] == 9


def test_best_snapshot_ties_go_to_smallest_listing(spark):
    msgs = [product(1, 7, 9, spid=31), product(1, 7, 9, spid=30), product(1, 7, 9, spid=None)]
    best = clean.best_offer_snapshot(raw(spark, msgs)).first()
    assert best["spid"] == 30


def test_null_offer_keys_group_together(spark):
    msgs = [product(None, "N/A", 1, spid=1), product(None, None, 2, spid=2)]
    out = clean.clean_products(raw(spark, msgs)).collect()
    assert len(out) == 1 and out[0]["all_time_quantity_sold"] == 2 and out[0]["seller_id"] is None


def test_reviews_keep_two_messages_of_one_id(spark):
    a = json.dumps({"id": 1, "thank_count": 1, "rating": 5})
    b = json.dumps({"id": 1, "thank_count": 2, "rating": 5})
    out = clean.clean_reviews(raw(spark, [a, b, a])).collect()
    assert sorted(r["thank_count"] for r in out) == [1, 2]


def test_dates_and_labels(spark):
    df = spark.createDataFrame([("1672531199", "2022-01-02 00:01:00", "2022-01-01 23:59:00", None)],
                               "e string, r string, d string, n bigint")
    r = df.select(epoch_day_text("e").alias("day"), days_between("r", "d").alias("delay"),
                  rating_label("n").alias("label"), training_label("n").alias("train")).first()
    assert r["day"] == "2022-12-31" and r["delay"] == 1
    assert r["label"] is None and r["train"] == 0


def test_joins(spark):
    products = clean.clean_products(raw(spark, [product(1, 7, 5, spid=10), product(2, 8, 3, spid=11)]))
    shops = clean.clean_shops(raw(spark, [json.dumps({"id": 7, "name": "a"}),
                                          json.dumps({"id": 7, "name": "b"})]))
    ps = joins.product_shop(products, shops)
    assert ps.count() == 2  # shop 7 twice doubles its offer; seller 8 has no shop
    reviews = clean.clean_reviews(raw(spark, [
        json.dumps({"id": 100, "product_id": 1, "seller": {"id": 7}, "rating": 5}),
        json.dumps({"id": 101, "product_id": 1, "seller": {"id": 8}, "rating": 5}),
    ]))
    facts = joins.review_facts(ps, reviews)
    assert facts.count() == 2 and {r["c_id"] for r in facts.collect()} == {100}
    assert len(facts.columns) == 42


def test_revenue_does_not_wrap(spark):
    ps = spark.createDataFrame([("A", 50000, 100000)], "category_name string, all_time_quantity_sold bigint, price bigint")
    assert reports.revenue_by_category(ps).first()["revenue_bn"] == 5.0


def test_benchmark_sample_is_exact_per_category(spark):
    # Made-up facts: category 1 has 50 rows, 30 of them identical copies; category 2 has 3.
    rows = [(1, 7, "copy")] * 30 + [(1, i, f"r{i}") for i in range(20)] \
        + [(2, i, "x") for i in range(3)] + [(3, 1, "other")]
    df = spark.createDataFrame(rows, "category_id bigint, price bigint, t string").repartition(7)
    for cap, groups in ((10, 3), (100, 2), (25, None)):
        out = reports.benchmark_sample(df, categories=(1, 2), cap=cap, groups=groups)
        got = {r[0]: r[1] for r in out.groupBy("category_id").count().collect()}
        assert got == {1: min(cap, 50), 2: min(cap, 3)}
        left = {}
        for r in rows:
            left[r] = left.get(r, 0) + 1
        for r in out.collect():
            left[tuple(r)] -= 1
        assert min(left.values()) >= 0
