"""Text cleaning, specification text, tokens and n-grams on small hand-made values."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from marketlens.functions.text import clean_text, ngrams, spec_text, tokens, whitespace_tokens


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("raw, expected", [
    ("<p>Sách RẤT tốt!</p>", " sách rất tốt "),
    ("a1b 20 c_d", "ab c_d"),
    ("123", ""),
    ("!!!", " "),
    (None, None),
    ("<a\nb>x", " a b x"),
    ("<a\rb>x", " x"),
    ("a&amp;b", "a amp b"),
    ("1 < 2 and 3 > 2", " "),
    (unicodedata.normalize("NFD", "tốt"), "to t"),
])
def test_clean_text(spark, raw, expected):
    assert one(spark, clean_text, raw) == expected


def test_clean_text_laws(spark):
    texts = ["  Hello   World 42 ", "x\t\ty", "ĐẸP quá!!! 100%", "a__b--c", "😀 tốt 😀"]
    out = [r["o"] for r in spark.createDataFrame([(t,) for t in texts], "v string")
           .select(clean_text("v").alias("o")).collect()]
    for o in out:
        assert not any(c in "0123456789" for c in o)
        assert "  " not in o
        assert o == o.lower()


def spec_value(spark, specs_json):
    schema = "array<struct<name:string,attributes:array<map<string,string>>>>"
    df = spark.createDataFrame([(specs_json,)], "j string").select(F.from_json("j", schema).alias("s"))
    return df.select(spec_text("s").alias("o")).first()["o"]


def test_spec_text(spark):
    assert spec_value(spark, '[{"name":"a","attributes":[{"value":"Red"},{"value":"XL"}]}]') == "redxl"
    assert spec_value(spark, '[{"name":"a","attributes":[{"value":"Red"},{"code":"x"}]}]') == ""
    assert spec_value(spark, '[{"name":"a","attributes":null}]') == ""
    assert spec_value(spark, None) == ""
    assert spec_value(spark, "[]") == ""


def test_tokens_keep_empty(spark):
    assert one(spark, tokens, " a b ") == ["", "a", "b", ""]
    assert one(spark, tokens, "") == [""]
    assert one(spark, whitespace_tokens, "  a  b ") == ["a", "b"]
    assert one(spark, whitespace_tokens, " ") == []


def test_ngrams(spark):
    df = spark.createDataFrame([(["", "a", "b", ""],), (["a"],), ([],)], "t array<string>")
    out = [r["o"] for r in df.select(ngrams("t", 2).alias("o")).collect()]
    assert out == [[" a", "a b", "b "], [], []]
    tri = df.select(ngrams("t", 3).alias("o")).first()["o"]
    assert tri == [" a b", "a b "]
