"""Hand-written expected values for dates, empty reports, column types and lossless text."""

from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.values import epoch_day_text, text_date
from marketlens.plans import responses, tables
from marketlens.sources.tables import read_table, write_table


def test_only_whole_dates_are_dates(spark):
    rows = spark.createDataFrame([("2021-05-03 10:00:00",), ("2021-05",), ("2021",), ("2021-02-30",), (None,)], "t string")
    assert [str(r[0]) for r in rows.select(text_date("t")).collect()] == ["2021-05-03", "None", "None", "None", "None"]


def test_epoch_out_of_range_is_null(spark):
    rows = spark.createDataFrame([("0",), ("86400",), ("1620000000000000000",), ("x",)], "t string")
    assert [r[0] for r in rows.select(epoch_day_text("t")).collect()] == ["1970-01-01", "1970-01-02", None, None]


def test_text_like_the_null_marker_survives_csv(spark, scratch):
    texts = ["\\N", "\\\\N", "N", "", None, "a\\N"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    write_table(rows, f"{scratch}/t", "csv")
    got = read_table(spark, f"{scratch}/t", "csv", rows.schema).orderBy("i").collect()
    assert [r.t for r in got] == texts


def test_core_tables_keep_their_types(spark, sf001):
    for job, schema in ((tables.clean_products_job, schemas.PRODUCTS), (tables.product_shop_job, schemas.PRODUCT_SHOP),
                        (tables.review_facts_job, schemas.REVIEW_FACTS)):
        got = job(spark, sf001)
        assert [(f.name, f.dataType) for f in got.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
        assert got.schema["category_id"].dataType.simpleString() == "bigint"
        assert got.where(F.col("category_id").isNotNull()).count() > 0


def test_offer_groups_name_their_smallest_listing(spark, sf001):
    got = responses.offer_closure(spark, sf001)
    assert got.where("group_id > spid").isEmpty() and got.count() == got.select("spid").distinct().count()
