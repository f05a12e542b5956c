"""Word and n-gram counts over review text.

Tokens come from splitting at single spaces (empty tokens kept), n-grams are built with
array functions in the JVM, exploded, and counted with a grouped aggregate that Spark
combines map-side, so a very frequent word costs one row per partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import ngrams, tokens


def ngram_counts(df: DataFrame, n: int, by: str | None, text: str = "clean_content") -> DataFrame:
    """Occurrences of each n-gram of `text` per value of `by` (NULL text rows skipped)."""
    keys = [by] if by else []
    grams = df.filter(F.col(text).isNotNull()).select(
        *keys, F.explode(ngrams(tokens(text), n)).alias("word"))
    return grams.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def bigram_counts(reviews: DataFrame) -> DataFrame:
    """Bigram counts of clean review text per sentiment."""
    return ngram_counts(reviews, 2, "sentiment").select("sentiment", "word", "count")


def raw_ngram_counts(reviews: DataFrame, sizes=(1, 2, 3), parts: int | None = None) -> DataFrame:
    """Counts of 1-, 2- and 3-grams of the raw review text per rating label.

    A task holds the different n-grams of all its texts. With `parts`, the texts are first dealt out
    evenly to so many tasks, which bounds what each of them holds.
    """
    texts = reviews.filter(F.col("content").isNotNull()).select("label", "content")
    if parts:
        texts = texts.repartition(parts)
    base = texts.select("label", tokens("content").alias("_t"))
    grams = base.select("label", F.explode(F.array(*[
        F.struct(F.lit(n).cast("int").alias("n"), ngrams(F.col("_t"), n).alias("g"))
        for n in sizes])).alias("_s"))
    flat = grams.select("label", F.col("_s.n").alias("n"), F.explode("_s.g").alias("word"))
    return flat.groupBy("label", "n", "word").agg(F.count(F.lit(1)).alias("count"))


def top_per_group(counts: DataFrame, group: str, k: int, order: list[Column],
                  columns: list[str]) -> DataFrame:
    """The first k rows of each group in `order`, numbered 1..k as `rank`.

    `row_number() <= k` is planned with a partial group limit before the shuffle, so each
    partition ships at most k rows per group.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k).select(*columns))


def top_bigrams_per_sentiment(bigrams: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent bigrams per sentiment, ties by word in code point order."""
    return top_per_group(bigrams, "sentiment", k, [F.col("count").desc(), F.col("word").asc()],
                         ["sentiment", "rank", "word", "count"])


def by_frequency(counts: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Sort counts by descending count (within groups if given), ties by word."""
    keys = [F.col(c).asc_nulls_first() for c in (within or [])]
    return counts.orderBy(*keys, F.col("count").desc(), F.col("word").asc())


def distinctive_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """(sentiment, rank, word, count, score): the k words that mark each sentiment most.

    `counts` has the words of each sentiment. The score is the log-likelihood ratio of the word's
    share in the sentiment against its share in all others; only words used more there qualify.
    """
    known = counts.where("sentiment is not null")
    words = known.groupBy("word").agg(F.sum("count").alias("_all"), F.collect_list(F.struct("sentiment", "count")).alias("_in"))
    each = words.select("word", "_all", F.inline("_in"))
    # One row per sentiment, of which there are three.
    sizes = known.groupBy("sentiment").agg(F.sum("count").alias("_here"))
    total = F.sum("_here").over(Window.partitionBy())
    sized = each.join(F.broadcast(sizes.withColumn("_total", total)), "sentiment")
    a, b = F.col("count"), F.col("_all") - F.col("count")
    here, there = F.col("_here"), F.col("_total") - F.col("_here")
    share = F.col("_all") / F.col("_total")

    def part(n: Column, of: Column) -> Column:
        return F.when(n > 0, n * F.ln(n / (of * share))).otherwise(0.0)

    more = a.cast("decimal(19,0)") * there.cast("decimal(19,0)") > b.cast("decimal(19,0)") * here.cast("decimal(19,0)")
    scored = sized.where(more).select("sentiment", "word", "count", (2 * (part(a, here) + part(b, there))).alias("score"))
    return top_per_group(scored, "sentiment", k, [F.col("score").desc(), F.col("word").asc()],
                         ["sentiment", "rank", "word", "count", "score"])
