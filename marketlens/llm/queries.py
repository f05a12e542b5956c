"""Each operator applied to its whole table, with production parameters."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import workspace
from marketlens.llm import (
    decontamination, divergence, hard_negatives as negatives, labelled, lattice, mixing, quality, rotated_codes, secrets, shingle_join, toxicity, url_filter, vector_search, warc,
)
from marketlens.llm.words import remainder

URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def lattice_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under the subword lattice; one in seven is held out."""
    return lattice.score_corpus(_table(spark, folder, "documents"), remainder("doc_id", 7) != 2)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to new WARC files and describe the records that reading them gives."""
    pages = _table(spark, folder, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    where = f"{workspace.root(spark)}/marketlens/archives/{uuid.uuid4().hex}"
    warc.write_archives(pages, where)
    page = r"^urn:page:(-?[0-9]+)"
    return warc.read_archives(spark, where).select(
        F.regexp_extract("origin", page, 1).try_cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", page, 1).try_cast("bigint").alias("refers_to"), "problem")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secret candidates of every document, and which of them look live by corpus-wide ownership."""
    found = secrets.scan(_table(spark, folder, "documents"), keep=["doc_id"])

    def name(kind, start, end):
        return F.concat_ws(":", kind, start.cast("string"), end.cast("string"))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.array_join(F.transform("secrets", lambda s: name(s["kind"], s["start"], s["end"])), ",")
    live = F.transform(F.filter("secrets", lambda s: s["live"]), lambda s: F.struct(
        s["value_start"].alias("start"), F.lit(len(secrets.PATTERNS)).alias("place"), s["end"].alias("end"), F.lit(secrets.LIVE).alias("kind")))
    all_spans = F.array_distinct(F.array_sort(F.concat(
        F.transform("secrets", lambda s: F.struct(s["start"], s["place"], s["end"], s["kind"])), live)))
    return found.select("doc_id", *map(count, secrets.PATTERNS), F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        F.array_join(F.transform(all_spans, lambda s: name(s["kind"], s["start"], s["end"])), ",").alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def page_verdicts(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Allow or block every page by the URL rules, else by the list of unwanted URLs."""
    return url_filter.judge_urls(pages.select("page_id", "url"), listed, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "listed")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is good, learned from quality labels that are not held out."""
    docs = _table(spark, folder, "documents")
    model = quality.train(docs, _table(spark, folder, "labels"))
    return _predicted(quality.score(docs.select("doc_id", "text"), model), 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic, learned from labels that are not held out."""
    docs = _table(spark, folder, "documents")
    weights = toxicity.train(docs, _table(spark, folder, "labels"))
    return _predicted(toxicity.score(docs.select("doc_id", "text"), weights), 0.5)


def _predicted(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", labelled.held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that is half as large again as the corpus."""
    return mixing.mix(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark, in runs of ten words."""
    found = decontamination.find_benchmark(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    hit = decontamination.hit_words()
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its group of near duplicates."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the words that mark each source."""
    return divergence.audit(_table(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; one label in seven is moved on by one, as noisy labels are."""
    vectors = _table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its links to near duplicates of its label, and the one that is kept for all of them."""
    return rotated_codes.near_duplicates(_table(spark, folder, "embeddings"))
