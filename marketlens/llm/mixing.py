"""Mixing sources to target weights by weighted fair queueing.

Each source queues its shuffled documents, as often as they may repeat. A queued copy gets a
virtual finish time: the words its source has queued up to and with it, divided by the source's
weight. Taking copies in the order of these times serves all sources in proportion to their
weights; a source that runs dry leaves its share to the others. The order is cut where the word
budget is spent.

Both running totals, the one of a source and the global one, are computed over range-sorted
slices: totals within a slice, plus the sum of all slices before it. So no task ever holds a
whole source, however hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens import workspace
from marketlens.llm.words import WORD

REPEATS = 2
SEED = 17


def word_count(text: Column | str) -> Column:
    """White-space separated words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def turn_of(seed: int) -> Column:
    """A document's place in the shuffle, from its id and text."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def running_total(df: DataFrame, value: str, order: list[str], within: list[str], name: str) -> DataFrame:
    """Add the sum of `value` up to and with each row, in the given order, per `within` group.

    Rows that tie in the order must be alike; which of them comes first is then no matter.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = workspace.stage(df.repartitionByRange(parts, *within, *order)
                             .withColumn("_slice", F.spark_partition_id()))
    rows = Window.partitionBy("_slice", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*within).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    keys = [F.col(k).alias(f"_{k}") for k in within]
    sums = (sliced.groupBy("_slice", *within).agg(F.sum(value).alias("_sum"))
            .withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
            .select(F.col("_slice").alias("_of"), "_before", *keys))
    same = F.col("_slice") == F.col("_of")
    for k in within:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    return (sliced.withColumn(name, F.sum(value).over(rows)).join(sums, same)
            .withColumn(name, F.col(name) + F.col("_before"))
            .drop("_slice", "_of", "_before", "_sum", *[f"_{k}" for k in within]))


def source_targets(sizes: DataFrame, budget_share: float, repeats: int = REPEATS) -> DataFrame:
    """(source, source_size, weight) to the same with `target`, the words each source should give.

    The budget is `budget_share` of all words, dealt by weight; no source gives more than
    `repeats` times its size, and what that leaves over is dealt again. With sources ordered by
    capacity per weight, those before some point are exhausted and the rest share one level of
    words per weight. One row per source passes through the windows.
    """
    capacity = F.col("source_size") * repeats
    by_level = Window.orderBy(F.col("_capacity") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    return (sizes.withColumn("_capacity", capacity)
            .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(budget_share)))
            .withColumn("_spent", F.coalesce(
                F.sum("_capacity").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("_open", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("_level", (F.col("_budget") - F.col("_spent")) / F.col("_open"))
            .withColumn("_level", F.max(F.when(F.col("_level") * F.col("weight") <= F.col("_capacity"),
                                               F.col("_level"))).over(everything))
            .withColumn("target", F.least(F.col("_capacity").cast("double"), F.coalesce(
                F.col("_level") * F.col("weight"), F.col("_capacity").cast("double"))))
            .drop("_capacity", "_budget", "_spent", "_open", "_level"))


def cycle_weights(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Give sources, in code point order with NULL last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), budget_share: float = 1.5,
        repeats: int = REPEATS, seed: int = SEED) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken, turn): how often the mix takes each document.

    `docs` needs doc_id, source and text. A NULL text has size 0; texts without words are never
    taken and cost nothing. A NULL source is a source of its own. Repeated rows are mixed each
    on its own; the shuffle depends on doc_id and text only, so reruns agree. An empty table
    gives an empty mix. `turn` is the document's place in the shuffle (see `turn_of`).
    """
    sized = workspace.stage(docs.select("doc_id", "source", word_count("text").alias("size"),
                                        turn_of(seed).alias("_turn")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = workspace.stage(source_targets(cycle_weights(sizes, weights), budget_share, repeats))
    totals = targets.agg(F.sum("source_size")).first()[0] or 0
    queued = running_total(sized, "size", ["_turn", "doc_id", "size"], ["source"], "_queued")
    facts = targets.select(F.col("source").alias("_source"), "source_size", "target", "weight")
    queued = workspace.stage(queued.join(facts, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    copies = (queued.where("size > 0").withColumn("_round", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
              .select("source", "doc_id", "size", "_turn",
                      ((F.col("_queued") + F.col("_round") * F.col("source_size")) / F.col("weight")).alias("finish")))
    served = running_total(copies, "size", ["finish", "_turn", "doc_id", "size"], [], "_served")
    cut = served.where(F.col("_served") <= F.lit(float(totals * budget_share))).agg(F.max("finish")).first()[0]
    times = F.greatest(F.lit(0), *[F.when(
        (F.col("_queued") + F.lit(k) * F.col("source_size")) / F.col("weight") <= F.lit(cut), k + 1).otherwise(0)
        for k in range(repeats)])
    return queued.select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce(times, F.lit(0))).otherwise(0).alias("copies"), F.col("_turn").alias("turn")
    ).withColumn("taken", F.col("copies") * F.col("size"))


def take(docs: DataFrame, **settings) -> DataFrame:
    """The documents that the mix takes, with all their columns and `copies`, how often each is used.

    Settings are those of `mix`. Equal rows are taken as one.
    """
    plan = mix(docs, **settings).where("copies > 0").groupBy(F.col("turn").alias("_of")).agg(F.max("copies").alias("copies"))
    own = docs.drop("copies").withColumn("_turn", turn_of(settings.get("seed", SEED)))
    return own.join(plan, F.col("_turn") == F.col("_of")).drop("_turn", "_of")
