"""Near-duplicate vectors by randomly rotated binary codes.

A vector is rotated at random and kept as one sign per dimension, with a correction factor: the
inner product of the unit vector and its own code. Dividing by it makes the inner product of a
code and another vector an unbiased estimate of the true cosine, and it bounds the error. Only
pairs whose bound reaches the threshold are computed exactly.

Signs also choose what is compared. Several tables each deal out the vectors by a few signs of
their own; near duplicates agree in one table at least, up to a stated chance. Pairs are never
sent anywhere: a group of vectors reports how many links each has, and enough links to connect them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import workspace
from marketlens.operators.components import connected_components

#: Signs deal vectors out until a group has about so many; larger ones are cut in slices.
GROUP = 2_048
#: Chance that a pair right at the threshold meets in no table.
MISSED = 1e-6
#: A bound holds for the code error of so many standard deviations.
SURENESS = 6.0


@lru_cache(maxsize=8)
def rotation(dimensions: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng([dimensions, number]).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def plan(largest: int, threshold: float) -> tuple[int, int]:
    """Signs per table, and tables, for groups of `largest` vectors."""
    signs = max(0, math.ceil(math.log2(max(largest, 1) / GROUP)))
    agree = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, 1 if agree == 1 else math.ceil(math.log(MISSED) / math.log(1 - agree))


def unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of very long vectors would overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def encode(x: np.ndarray, signs: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed codes, correction factors, and the group of each vector in every table."""
    turned = x @ rotation(x.shape[1], 0)
    needed = -(-signs * tables // x.shape[1])
    bits = np.concatenate([x @ rotation(x.shape[1], i + 1) >= 0 for i in range(needed)], axis=1) if needed else np.zeros((len(x), 0), bool)
    groups = bits[:, :signs * tables].reshape(len(x), tables, signs) @ (1 << np.arange(signs))
    return np.packbits(turned >= 0, axis=1), np.abs(turned).sum(1) / math.sqrt(x.shape[1]), groups


def may_link(codes: np.ndarray, factors: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """Pairs of a coded vector and another one whose cosine may reach the threshold."""
    d = others.shape[1]
    signs = np.unpackbits(codes, axis=1, count=d).astype(np.float32) * 2 - 1
    estimate = signs @ (others @ rotation(d, 0)).T.astype(np.float32) / math.sqrt(d) / factors[:, None]
    # What the code has beside its vector meets only the part of the other one that stands apart.
    error = np.sqrt(np.maximum(1 - factors ** 2, 0)) / factors * math.sqrt(1 - threshold ** 2) * min(1, SURENESS / math.sqrt(max(d - 1, 1)))
    return estimate >= (threshold - error - 1e-4)[:, None]


def compare(threshold: float):
    """Links within a slice, or between two slices of a group, as (node, links, to) per linked vector."""
    def links(rows: pa.Table) -> pa.Table:
        i, j, table = (rows.column(c)[0].as_py() for c in ("first", "second", "table"))
        part = rows.column("slice").to_numpy()
        left, right = np.flatnonzero(part == i), np.flatnonzero(part == j)
        x = unit(rows.column("x").combine_chunks())
        codes = np.array([np.frombuffer(c, np.uint8) for c in rows.column("code").to_pylist()])
        groups = np.array(rows.column("groups").to_pylist()).reshape(len(x), -1)[:, :table]
        node, copies = rows.column("node").to_numpy(), rows.column("copies").to_numpy()
        linked = np.zeros((len(left), len(right)), bool)
        for start in range(0, len(left), 256):
            a = left[start:start + 256]
            maybe = may_link(codes[a], rows.column("factor").to_numpy()[a], x[right], threshold)
            p, q = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
            exact = (x[a[p]] @ x[right[q]].T >= threshold) & maybe[np.ix_(p, q)]
            if table:  # a pair counts in the first table where it meets
                r, s = np.nonzero(exact)
                exact[r, s] = ~(groups[a[p[r]]] == groups[right[q[s]]]).any(axis=1)
            linked[np.ix_(start + p, q)] = exact
        if i == j:
            np.fill_diagonal(linked, False)
            linked |= linked.T
        counts = np.zeros(len(x), np.int64)
        counts[left] = linked @ copies[right]
        if i != j:
            counts[right] = linked.T @ copies[left]
        # Every vector takes the smallest node that links lead to; one link to it is enough.
        root = node.copy()
        while True:
            before = root.copy()
            for r in np.flatnonzero(linked.any(axis=1)):
                to = right[linked[r]]
                root[left[r]] = least = min(root[left[r]], root[to].min())
                root[to] = np.minimum(root[to], least)
            if (before == root).all():
                break
        some = counts > 0
        return pa.table({"node": node[some], "links": counts[some], "to": root[some]})
    return links


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, id_column: str = "vec_id", vector: str = "embedding",
                    label: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) per row: vectors of one label whose cosine reaches the threshold are linked.

    A component is named by the smallest id that links lead to, and that row is kept. Vectors that
    are NULL or all zero, or hold a NULL or non-finite component, link with nothing, nor do rows
    with a NULL id or label, or vectors of different lengths. Repeated rows count as vectors of
    their own; an id that repeats with other vectors has the links of all. An empty table gives no rows.
    """
    x = F.col(vector).cast("array<double>")
    usable = (F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
              & F.col(id_column).isNotNull() & F.col(label).isNotNull())
    # Equal vectors are one node with a number of copies; two hashes stand for the vector.
    key = F.when(usable, F.struct(F.col(label).cast("string").alias("label"), F.size(x).alias("size"), F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b")))
    rows = vectors.select(F.col(id_column).alias("id"), key.alias("key"), x.alias("x"))
    nodes = workspace.stage(rows.where("key is not null").groupBy("key").agg(
        F.min("id").cast("long").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("x").alias("x")))
    # One number: the size of the largest group.
    most = nodes.groupBy("key.label", "key.size").count().agg(F.max("count")).first()[0] or 0
    signs, tables = plan(most, threshold)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for size in pc.unique(b.column("size")).to_pylist():
                same = b.filter(pc.equal(b.column("size"), size))
                codes, factors, groups = encode(unit(same.column("x")), signs, tables)
                yield pa.RecordBatch.from_arrays([*same.columns, pa.array([c.tobytes() for c in codes]), pa.array(factors), pa.array(groups.tolist(), pa.list_(pa.int32()))],
                                                 names=[*same.schema.names, "code", "factor", "groups"])

    flat = nodes.select("key.label", "key.size", "node", "copies", "x")
    dealt = workspace.stage(flat.mapInArrow(
        coded, "label string, size int, node long, copies long, x array<double>, code binary, factor double, groups array<int>")).select("*", F.posexplode("groups").alias("table", "group"))
    place = ["label", "size", "table", "group"]
    # Few groups are larger than a slice.
    large = dealt.groupBy(*place).count().where(F.col("count") > 1).select(*place, F.ceil(F.col("count") / GROUP).cast("int").alias("slices"))
    sliced = dealt.join(large, place).withColumn("slice", F.pmod(F.xxhash64("node", "x"), F.col("slices")).cast("int"))
    each = sliced.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).withColumns(
        {"first": F.least("slice", "other"), "second": F.greatest("slice", "other")})
    found = workspace.stage(each.drop("slices", "other").groupBy(*place, "first", "second").applyInArrow(
        compare(threshold), "node long, links long, to long"))
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    linked = (found.groupBy("node").agg(F.sum("links").alias("links"))
              .join(parts.select("node", "component"), "node", "left"))
    known = nodes.select("key", "node", "copies").join(linked, "node", "left")
    return rows.select("id", "key").join(known, "key", "left").select(
        F.col("id").alias(id_column), F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "node", "id").cast("long").alias("component_id")).withColumn(
        "kept", F.col(id_column) == F.col("component_id"))
