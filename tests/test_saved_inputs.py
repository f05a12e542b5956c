"""Jobs reuse the tables that other jobs saved."""

from marketlens.plans import tables


def test_review_facts_are_joined_from_the_saved_offers(spark, sf001, monkeypatch):
    want = tables.build_review_facts(spark, sf001)
    tables.product_shop_job(spark, sf001)
    parsed = []
    monkeypatch.setattr(tables, "build_products", lambda *args: parsed.append(args))
    got = tables.review_facts_job(spark, sf001)
    assert not parsed and got.columns == want.columns
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
