"""Questions about sellers, customers and categories, against reference SQL and small made-up rows."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import customers, listings, ngrams
from marketlens.plans import insights, insights_sql
from tests import oracle

PAIRS = [
    (insights.customers_also_reviewed, insights_sql.CUSTOMERS_ALSO_REVIEWED_SQL),
    (insights.customer_retention, insights_sql.CUSTOMER_RETENTION_SQL),
    (insights.listing_history, insights_sql.LISTING_HISTORY_SQL),
    (insights.review_purchase_prices, insights_sql.REVIEW_PURCHASE_PRICES_SQL),
    (insights.seller_price_comparison, insights_sql.SELLER_PRICE_COMPARISON_SQL),
    (insights.category_monthly_trend, insights_sql.CATEGORY_MONTHLY_TREND_SQL),
    (insights.category_report_job, insights_sql.CATEGORY_REPORT_SQL),
    (insights.sql_over_tables, insights_sql.RATINGS_BY_STORE_LEVEL_SQL),
    (insights.distinctive_words, insights_sql.DISTINCTIVE_WORDS_SQL),
    (insights.ingest_audit_job, insights_sql.INGEST_AUDIT_SQL),
    (insights.review_join_audit, insights_sql.REVIEW_JOIN_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("pair", PAIRS, ids=lambda p: p[0].__name__)
def test_matches_reference_sql(spark, data_root, pair, folder):
    where = os.path.join(data_root, folder)
    if not os.path.isdir(where):
        pytest.skip("no table set with odd rows next to the test tables")
    ok, message = oracle.diff(pair[0](spark, where), pair[1], where)
    assert ok, message


def test_a_customer_with_many_products_is_cut_in_slices(spark):
    rows = [(1, p) for p in range(12)] + [(2, p) for p in range(0, 12, 2)] * 2 + [(3, 0), (None, 1), (4, None)]
    reviews = spark.createDataFrame(rows, "customer_id long, product_id long")
    whole = sorted(map(tuple, customers.also_reviewed(reviews, 3).collect()))
    assert whole == sorted(map(tuple, customers.also_reviewed(reviews, 3, slice_size=2).collect()))
    assert whole[:4] == [(0, 1, 2, 2), (0, 2, 4, 2), (0, 3, 6, 2), (1, 1, 0, 1)]


def test_changes_between_captures(spark):
    def message(offset, hour, units, note=""):
        seller = '{"id":1,"product_id":7}'
        return offset, datetime.datetime(2021, 1, 1, hour), f'{{"id":5,"all_time_quantity_sold":{units},"current_seller":{seller},"name":"{note}"}}'
    rows = [message(1, 1, 5), message(2, 2, 9), message(3, 3, 7), message(4, 0, 9), message(4, 0, 9), message(5, 5, "null")]
    got = listings.history(spark.createDataFrame(rows, "msg_offset long, published_at timestamp, value string")).orderBy("published_at").collect()
    assert [(r.msg_offset, r.units, r.units_change) for r in got] == [(4, 9, None), (1, 5, -4), (3, 7, 2), (5, None, None)]


def test_common_words_mark_no_sentiment(spark):
    counts = spark.createDataFrame([("Positive", "the", 100), ("Negative", "the", 100), ("Positive", "good", 9), ("Negative", "bad", 9), (None, "x", 5)],
                                   "sentiment string, word string, count long")
    assert {(r.sentiment, r.word) for r in ngrams.distinctive_words(counts).collect()} == {("Positive", "good"), ("Negative", "bad")}


def test_a_question_leaves_no_views_and_may_have_parts_of_its_own(spark, sf001):
    before = {t.name for t in spark.catalog.listTables()}
    own = "WITH x AS (SELECT seller_id, '{products}' AS t FROM product_shop) SELECT t, count(*) AS n FROM x GROUP BY t"
    row = insights.sql_over_tables(spark, sf001, own).first()
    assert row.t == "{products}" and row.n == insights.build_product_shop(spark, sf001).count()
    assert {t.name for t in spark.catalog.listTables()} == before


def test_quarantine_holds_each_bad_message_once(spark, sf001):
    for _ in range(2):
        total = insights.ingest_audit_job(spark, sf001).agg(F.sum("undecodable")).first()[0]
        kept = insights.quarantine(spark, sf001)
        assert total == kept.count() == kept.select("topic", "msg_offset").distinct().count() > 0
