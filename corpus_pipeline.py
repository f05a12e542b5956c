"""From crawled documents to a training mix: judge, deduplicate, decontaminate, mask, mix.

Every stage takes (spark, docs, folder) and returns a DataFrame; `folder` holds the tables
`labels` and `benchmark`. Stages are written out and read again in between, so each starts from
a table of known size and a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import workspace
from marketlens.llm import decontamination, mixing, quality, secrets, shingle_join

#: Documents that are less likely good than this are rejected.
LEAST_QUALITY = 0.3


def _whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns that an operator reads, and the row as it is in `document`, out of its way."""
    return docs.select(*columns, F.struct("*").alias("document"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    NULL and empty texts are judged like others; repeated rows all stay or all go.
    """
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.score(_whole_rows(docs, "text"), model).where(F.col("score") >= LEAST_QUALITY).select("document.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates; documents without words are no duplicates."""
    return shingle_join.keep_one(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; an empty benchmark drops none."""
    found = decontamination.find_benchmark(_whole_rows(docs, "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("items") == 0).select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace live-looking credentials in the texts; examples that everybody copied stay. NULL texts stay NULL."""
    found = secrets.scan(_whole_rows(docs, "doc_id", "source", "text"), keep=["document"])
    masked = secrets.mask_live(F.col("document.text"), F.col("secrets")).alias("_masked")
    changed = {"text": F.col("_masked"), "n_chars": F.length("_masked").cast("long")}
    return found.select("document", masked).select(*[
        changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the training mix, each with the number of copies to use."""
    return mixing.take(docs)


STAGES = [
    ("keep_good", keep_good),
    ("keep_distinct", keep_distinct),
    ("drop_benchmark_text", drop_benchmark_text),
    ("mask_secrets", mask_secrets),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = workspace.stage(stage(spark, docs, folder))
    return docs
