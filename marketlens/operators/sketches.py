"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog++ (`approx_count_distinct`) and quantiles use Spark's
mergeable quantile summaries (`percentile_approx`); both combine map-side, so their shuffle is
a fixed-size sketch per group and partition, whatever the group's size. The frequent-bigram
report counts exactly with a combined aggregate and takes a distributed top-k, which meets
any count-error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: an error of 5% is five standard
# deviations.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group: str, col: str, alias: str,
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL values of `col` per group (0 where there are none)."""
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(alias))


def approx_quantiles(df: DataFrame, group: str, col: str, probs=(0.5, 0.9),
                     names=("p50", "p90"), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of `col` per group; each is one of the group's values."""
    return df.groupBy(group).agg(*[
        F.percentile_approx(col, p, accuracy).alias(n) for p, n in zip(probs, names)])


def top_words(counts: DataFrame, k: int = 100, word: str = "word", count: str = "count",
              alias: str = "est_count") -> DataFrame:
    """The k words with the highest total count (all if fewer)."""
    totals = counts.groupBy(word).agg(F.sum(count).cast("bigint").alias(alias))
    return totals.orderBy(F.col(alias).desc(), F.col(word)).limit(k)
