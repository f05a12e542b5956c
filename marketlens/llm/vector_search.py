"""Nearest neighbours by an inverted multi-index.

Vectors are cut in two halves, and each half is quantised to the nearest of K centroids. A pair of
centroids is a cell, so two small codebooks make K x K cells. A query orders the cells by the sum
of its two halves' nearness, with a heap that walks the two sorted centroid lists, and visits cells
until they hold the wanted share of all vectors, and enough candidates for a full result. Entries of visited cells are ranked again on the
original vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import workspace
from marketlens.llm.words import schema_with

CENTROIDS = 8
#: Rows of a cell and the queries that visit it are compared in blocks of about so many at most.
BLOCK_ROWS = 4_096


def usable(vector: str) -> F.Column:
    """Vectors that can be ranked: not NULL, all components finite, not all zero."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(v.isNotNull() & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def centroids(x: np.ndarray, k: int, rounds: int = 15, seed: int = 3) -> np.ndarray:
    """K-means in plain numpy; fewer rows than k give a centroid per row."""
    rng = np.random.default_rng(seed)
    c = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        near = np.argmin((c ** 2).sum(1) - 2 * x @ c.T, axis=1)
        for j in np.unique(near):
            c[j] = x[near == j].mean(0)
    return c


def cells_by_nearness(a: np.ndarray, b: np.ndarray, held: np.ndarray, wanted: float, named: np.ndarray, least: int) -> list[int]:
    """Visit cells by the largest sum a[i] + b[j] until they hold `wanted` entries and name `least` ids.

    A heap holds the frontier of the walk over both sorted lists; empty cells are passed.
    """
    ia, ib = np.argsort(-a, kind="stable"), np.argsort(-b, kind="stable")
    queue, seen, out, got = [(-(a[ia[0]] + b[ib[0]]), 0, 0)], {(0, 0)}, [], 0
    ids = 0
    while queue and (got < wanted or ids < least):
        _, i, j = heapq.heappop(queue)
        cell = int(ia[i]) * len(b) + int(ib[j])
        if held[cell]:
            out.append(cell)
            got += held[cell]
            ids += named[cell]
        for n in ((i + 1, j), (i, j + 1)):
            if n[0] < len(a) and n[1] < len(b) and n not in seen:
                seen.add(n)
                heapq.heappush(queue, (-(a[ia[n[0]]] + b[ib[n[1]]]), *n))
    return out


def nearest(vectors: DataFrame, queries: F.Column, k: int = 20, visit_share: float = 0.8, id_column: str = "vec_id",
            vector: str = "embedding", sample_rows: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products for every query row.

    Queries are the rows for which `queries` is true; every other row is a candidate, ties go to
    the smaller id, and fewer candidates give fewer rows. Ids that repeat with different vectors
    count as one candidate with its best score. NULL ids and unusable vectors (see `usable`) take
    no part. `visit_share` is the share of entries a query looks at: vectors without clusters need
    more than half for a recall above 0.9, clustered ones a few hundredths. The codebooks are
    fitted on at most `sample_rows` vectors, those with the smallest hashes; all rows are indexed.

    Equal vectors are indexed once with their k + 1 smallest ids, which is all that a result can
    name, so a vector that is copied a million times is one entry.
    """
    x = F.col(vector).alias("x")
    rows = vectors.where(usable(vector) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), x, F.coalesce(queries, F.lit(False)).alias("asks"))
    entries = workspace.stage(_distinct_vectors(rows, k + 1))
    asking = workspace.stage(rows.where("asks").select("id", "x").distinct())
    sample = entries.orderBy(F.xxhash64("x"), "x").limit(sample_rows).select("x").toPandas()["x"]
    if not len(sample):
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"),
                           F.lit(0.0).alias("score")).limit(0)
    known = np.array(sample.tolist())
    half = known.shape[1] // 2
    books = centroids(known[:, :half], CENTROIDS), centroids(known[:, half:], CENTROIDS)
    n_cells = len(books[0]) * len(books[1])

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v = _matrix(b.column("x"))
            near = [np.argmin((c ** 2).sum(1) - 2 * part @ c.T, axis=1)
                    for c, part in zip(books, (v[:, :half], v[:, half:]))]
            yield _with(b, "cell", pa.array(near[0] * len(books[1]) + near[1], pa.int32()))

    indexed = workspace.stage(entries.mapInArrow(quantise, schema_with(entries, "cell", T.IntegerType())))
    # One count per cell: at most CENTROIDS ** 2 rows.
    held = np.zeros(n_cells, np.int64)
    for cell, n in indexed.groupBy("cell").count().collect():
        held[cell] = n
    # An id that stands in several cells counts in one of them, so visited cells name at least as many as they count.
    named = np.zeros(n_cells, np.int64)
    once = indexed.select("cell", F.explode("ids").alias("id")).groupBy("id").agg(F.min("cell").alias("cell"))
    for cell, n in once.groupBy("cell").count().collect():
        named[cell] = n
    asked = asking.count()

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v = _matrix(b.column("x"))
            near = v[:, :half] @ books[0].T, v[:, half:] @ books[1].T
            cells = [cells_by_nearness(p, q, held, visit_share * held.sum(), named, k + 1) for p, q in zip(*near)]
            yield _with(b, "cells", pa.array(cells, pa.list_(pa.int32())))

    visits = asking.mapInArrow(visit, schema_with(asking, "cells", T.ArrayType(T.IntegerType())))
    # Large cells are cut in slices of rows, many queries in slices of queries; every slice of one
    # meets every slice of the other, so no group grows with the tables.
    slices = F.element_at(F.array(*[F.lit(int(-(-n // BLOCK_ROWS) or 1)) for n in held]), F.col("cell") + 1)
    turns = -(-asked // BLOCK_ROWS) or 1
    left = (indexed.withColumn("slice", F.pmod(F.xxhash64("x"), slices).cast("int"))
            .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))))
    right = (visits.withColumn("turn", F.pmod(F.xxhash64("id"), F.lit(turns)).cast("int"))
             .withColumn("cell", F.explode("cells")).drop("cells")
             .withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1))))

    def compare(entries: pa.Table, asking: pa.Table) -> pa.Table:
        found = {"query_id": [], "near": []}
        if entries.num_rows and asking.num_rows:
            ids = entries.column("ids").to_pylist()
            scores = _matrix(asking.column("x").combine_chunks()) @ _matrix(entries.column("x").combine_chunks()).T
            for q, row in zip(asking.column("id").to_pylist(), scores):
                found["query_id"].append(q)
                found["near"].append([{"away": -s, "vec_id": v} for s, v in best(row, ids, q, k)])
        return pa.Table.from_pydict(found, schema=NEAR)

    keys = ["cell", "slice", "turn"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        compare, "query_id long, near array<struct<away:double,vec_id:long>>")
    # An id that repeats with other vectors counts once, with its best score.
    every = near.select("query_id", F.explode("near").alias("n")).groupBy("query_id", "n.vec_id").agg(F.min("n.away").alias("away"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("away", "vec_id"))
    return every.withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", (-F.col("away")).alias("score"))


NEAR = pa.schema([("query_id", pa.int64()), ("near", pa.list_(pa.struct([("away", pa.float64()), ("vec_id", pa.int64())])))])


def best(scores: np.ndarray, ids: list[list[int]], own: int, k: int) -> list[tuple[float, int]]:
    """The k best (score, id) without the query's own id; ties go to smaller ids."""
    # One entry may hold nothing but the query itself, so k + 1 entries are enough.
    least = np.partition(scores, -(k + 1))[-(k + 1)] if len(scores) > k + 1 else -np.inf
    named = [(-scores[e], i) for e in np.flatnonzero(scores >= least) for i in ids[e] if i != own]
    return [(-s, i) for s, i in sorted(named)[:k]]


def _distinct_vectors(rows: DataFrame, most: int) -> DataFrame:
    """(x, ids): each distinct vector with its `most` smallest ids.

    Ids are first thinned in buckets by id, so no task holds all copies of one vector.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(256))
    smallest = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, most)
    once = rows.select("x", F.array("id").alias("ids"), bucket.alias("bucket"))
    return once.groupBy("x", "bucket").agg(smallest.alias("ids")).groupBy("x").agg(smallest.alias("ids"))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(np.float64)


def _with(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])
