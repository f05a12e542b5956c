"""Hard negatives for contrastive training.

For every anchor and each of its nearest rows of the same label, find the most similar rows of
other labels whose score lies within a window below the positive's score: close enough to teach
something, not so close that they may be wrongly labelled.

Vectors are scaled to whole numbers, so scores are exact and ties are true ties. Anchors meet all
rows in tiles, each one matrix product by Strassen's method: seven half-sized products instead of
eight. What a tile finds are short sorted heaps, which merge in any order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import workspace

#: Rows of a tile: anchors, and rows that they are compared with.
ANCHORS, OTHERS = 1_024, 4_096
#: Products with a side of at most so many are multiplied directly.
LEAF = 32
#: Heaps are merged in so many groups of tiles first.
MERGES = 64
NOTHING = np.iinfo(np.int64).min

HEAP = "array<struct<away:long,id:long>>"


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices by Strassen's recursion; odd sides are padded with zeros."""
    n, k, m = a.shape[0], a.shape[1], b.shape[1]
    if min(n, k, m) <= LEAF:
        # Doubles add whole numbers below 2^53 exactly, and much faster.
        largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * k
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) if largest < 2 ** 53 else a @ b
    a, b = np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, m % 2)))
    (a11, a12), (a21, a22) = (np.split(half, 2, axis=1) for half in np.split(a, 2))
    (b11, b12), (b21, b22) = (np.split(half, 2, axis=1) for half in np.split(b, 2))
    p1, p2, p3 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    p4, p5 = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    p6, p7 = multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]


def largest(scores: np.ndarray, ids: np.ndarray, k: int) -> list[list[dict]]:
    """Per row of scores the k largest with their ids; columns are in order of id, so ties go to smaller ones.

    Entries that are NOTHING don't count. `scores` is used up.
    """
    rows, out = np.arange(len(scores)), [[] for _ in scores]
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        for r, s, i in zip(range(len(out)), scores[rows, at].tolist(), ids[at].tolist()):
            if s != NOTHING:
                out[r].append({"away": -s, "id": i})
        scores[rows, at] = NOTHING
    return out


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def scored(anchors: pa.Table, others: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tile's scores, which of them are of the same label, and the ids of the other rows in order."""
    ids, labels = others.column("id").to_numpy(), others.column("label").to_numpy()
    order = np.argsort(ids)
    width = max(pc.max(pc.list_value_length(t.column("x"))).as_py() for t in (anchors, others))
    scores = multiply(_matrix(anchors.column("x"), width), _matrix(others.column("x"), width)[order].T)
    return scores, anchors.column("label").to_numpy()[:, None] == labels[order], ids[order]


def find_positives(k: int):
    """Tile to (anchor, heap): the k best other rows with the anchor's label."""
    def positives(anchors: pa.Table, others: pa.Table) -> pa.Table:
        heaps = []
        if anchors.num_rows and others.num_rows:
            scores, same, ids = scored(anchors, others)
            scores[~same | (anchors.column("id").to_numpy()[:, None] == ids)] = NOTHING
            heaps = largest(scores, ids, k)
        return _found({"anchor_id": anchors.column("id").to_pylist() if heaps else []}, heaps)
    return positives


def find_negatives(k: int, low: int, high: int):
    """Tile to (anchor, positive, heap): the k best rows of other labels within the positive's window."""
    def negatives(anchors: pa.Table, others: pa.Table) -> pa.Table:
        keys, heaps = {"anchor_id": [], "positive_id": [], "positive_score": []}, []
        if anchors.num_rows and others.num_rows:
            scores, same, ids = scored(anchors, others)
            scores[same] = NOTHING
            found = anchors.column("positives").to_pylist()
            for place in range(max(map(len, found))):
                rows = [r for r, p in enumerate(found) if len(p) > place]
                best = [-found[r][place]["away"] for r in rows]
                # Python's whole numbers don't overflow: low * s <= 100 * score <= high * s.
                least, most = (np.array(x)[:, None] for x in ([-(-low * s // 100) for s in best], [high * s // 100 for s in best]))
                part = scores[rows]
                part[(part < least) | (part > most)] = NOTHING
                heaps += largest(part, ids, k)
                keys["anchor_id"] += [anchors.column("id")[r].as_py() for r in rows]
                keys["positive_id"] += [found[r][place]["id"] for r in rows]
                keys["positive_score"] += best
        return _found(keys, heaps)
    return negatives


def _found(keys: dict[str, list], heaps: list[list[dict]]) -> pa.Table:
    kind = pa.list_(pa.struct([("away", pa.int64()), ("id", pa.int64())]))
    table = pa.table({**{k: pa.array(v, pa.int64()) for k, v in keys.items()}, "heap": pa.array(heaps, kind)})
    return table.filter(pc.greater(pc.list_value_length(table.column("heap")), 0))


def merged(heaps: DataFrame, keys: list[str], k: int) -> DataFrame:
    """One heap per key: the k smallest entries of all. Merging in two steps keeps every group short."""
    best = F.slice(F.array_sort(F.flatten(F.collect_list("heap"))), 1, k).alias("heap")
    return heaps.groupBy(*keys, "part").agg(best).groupBy(*keys).agg(best)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
         scale: int = 256, id_column: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows where `anchors` is true.

    Components are scaled and rounded down; a score is the inner product of two such vectors. An
    anchor's positives are its best `positives` rows of the same label, and each gets the best
    `negatives` rows of other labels that score within `window`, in percent of its own score. Ties
    go to the smaller id. Rows with a NULL id, label or vector, or with a component that is NULL or
    not finite, take no part; of vectors that differ in length, the shorter one ends in zeros. Of rows that repeat an id, the one with the smallest vector counts.
    Fewer rows give shorter lists; an empty table gives none.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(finite & F.col(id_column).isNotNull() & F.col(label).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.struct(
            F.transform(x, lambda v: F.floor(v * scale)).alias("x"), F.col(label).cast("long").alias("label"),
            F.coalesce(anchors, F.lit(False)).alias("asks")).alias("row"))
    rows = workspace.stage(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    slices = -(-rows.count() // OTHERS) or 1
    asking = workspace.stage(rows.where("asks").drop("asks"))
    turns = -(-asking.count() // ANCHORS) or 1
    # Every slice of rows meets every slice of anchors once.
    others = (rows.drop("asks").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int"))
              .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))))
    asking = asking.withColumn("turn", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(turns)).cast("int"))

    def tiles(asking: DataFrame, find, keys: list[str], k: int) -> DataFrame:
        each = asking.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
        heaps = each.groupBy("turn", "part").cogroup(others.groupBy("turn", "part")).applyInArrow(
            find, ", ".join(f"{c} long" for c in keys) + f", heap {HEAP}")
        return merged(heaps.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(MERGES))), keys, k)

    best = workspace.stage(tiles(asking, find_positives(positives), ["anchor_id"], positives))
    asking = asking.join(best.select(F.col("anchor_id").alias("id"), F.col("heap").alias("positives")), "id")
    found = tiles(asking, find_negatives(negatives, *window), ["anchor_id", "positive_id", "positive_score"], negatives)
    return found.select("anchor_id", "positive_id", "positive_score", F.posexplode("heap").alias("place", "n")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("n.id").alias("negative_id"),
        "positive_score", (-F.col("n.away")).alias("negative_score"))
