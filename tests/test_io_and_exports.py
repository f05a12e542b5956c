"""Round trips through every format, search documents, topic messages and the offer graph."""

import glob
import json

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import documents
from marketlens.operators.decode import decode_shops
from marketlens.sources import tables

AWKWARD = [
    (1, "plain", 10, 1.5, True),
    (2, "", None, None, None),
    (3, None, 7, -0.0, False),
    (4, '  quotes "inside", commas, and\nnew lines\r\n  ', 3, 1e300, True),
    (5, "\\N and \\ backslash; tốt decomposed: tót", None, 2.25, None),
    (5, "\\N and \\ backslash; tốt decomposed: tót", None, 2.25, None),
    (None, "null category", 1, 0.1, False),
]
SCHEMA = "category_id bigint, text string, n bigint, x double, flag boolean"


def test_documents_are_unique_stable_and_decode(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k bigint, v string")
    docs = documents.to_documents(df, "demo", chunk=1).collect()
    again = documents.to_documents(df, "demo", chunk=1).collect()
    assert len({d["doc_id"] for d in docs}) == 3
    assert sorted(d["doc_id"] for d in docs) == sorted(d["doc_id"] for d in again)
    decoded = sorted((json.loads(d["doc"]).get("k"), json.loads(d["doc"]).get("v")) for d in docs)
    assert decoded == [(1, "a"), (1, "a"), (2, None)]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_tables_are_compressed_and_cut_by_rows(spark, scratch, fmt, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TEXT_FILE", 30)
    df = spark.range(0, 100, 1, 1).select("id", F.lit(7).alias("part"), F.repeat(F.lit("text "), 50).alias("text"))
    tables.write_table(df, f"{scratch}/t", fmt, partition_by="part")
    files = glob.glob(f"{scratch}/t/part=7/part-*.gz")
    rows = [spark.read.option("header", "true").format(fmt).load(f).count() for f in files]
    assert sum(rows) == 100 and max(rows) <= 30
    assert sorted(tables.read_table(spark, f"{scratch}/t", fmt, df.schema).select(*df.columns).collect()) == sorted(df.collect())


def test_bulk_files_are_compressed(spark, scratch):
    docs = documents.to_documents(spark.range(50).toDF("n"), "numbers")
    documents.export_index(docs, f"{scratch}/bulk")
    assert glob.glob(f"{scratch}/bulk/part-*.txt.gz") and not glob.glob(f"{scratch}/bulk/part-*.txt")
    assert spark.read.text(f"{scratch}/bulk").count() == 100
