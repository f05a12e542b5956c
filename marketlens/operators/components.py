"""Connected groups of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import workspace


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link; a component is named by its smallest node.

    Each level hooks every node to its smallest neighbour, follows the hooks to their roots,
    and replaces the graph by the links that remain between roots. The graph shrinks by a
    large factor a level, so long chains take about as many levels as their length has
    digits in base three. Links with a NULL end and self-links are ignored.
    """
    live = workspace.stage(
        links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), F.col(a).alias("_a"),
                     F.col(b).alias("_b"))
        .where("_a <> _b").select("a", "b").distinct())
    levels = []
    while not live.isEmpty():
        both = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        hooks = _to_roots(workspace.stage(hooks.select("node", F.least("node", "root").alias("root"))))
        levels.append(hooks)
        live = workspace.stage(_renamed(_renamed(live, "a", hooks), "b", hooks)
                               .where("a <> b")
                               .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                               .distinct())
    if not levels:
        node = links.select(F.col(a).alias("node"), F.col(a).alias("component"))
        return node.limit(0)
    found = levels[0].withColumnRenamed("root", "component")
    for hooks in levels[1:]:
        found = _renamed(found, "component", hooks)
    return found


def _renamed(df: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
    """Replace a column's nodes by their roots; nodes without a hook stay."""
    to = hooks.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    return (df.join(to, F.col(column) == F.col("_node"), "left")
            .withColumn(column, F.coalesce("_root", column)).drop("_node", "_root"))


def _to_roots(hooks: DataFrame) -> DataFrame:
    """Follow hooks until each points at a node that points at itself; each pass looks four ahead."""
    while True:
        ahead = _renamed(hooks, "root", hooks)
        moved = workspace.stage(_renamed(ahead.withColumn("_far", F.col("root")), "_far", ahead)
                                .select("node", F.col("_far").alias("root"), (F.col("_far") != F.col("root")).alias("moved")))
        hooks = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return hooks
