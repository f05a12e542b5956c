"""Groups of near-duplicate texts: an exact join on the Jaccard similarity of word shingles.

Shingles have one global order, and the order is cut into fragments. Each fragment counts its own
shingles, drops those that only one text has (they cannot overlap with anything), and keeps a
segment per text. What two texts share is counted fragment by fragment and summed per pair.

Pairs are needed only as far as they decide the groups:

1. Texts with the same set are one from the start.
2. A text less than `share` of whose shingles occur elsewhere has no partner.
3. Two partners share one of their rarest shingles, at a place that `share` fixes. Around each such
   shingle every text is compared with the one that has least of its own; this joins most copies
   of one text without listing all pairs.
4. Texts still apart from that one are compared with all others around it that are not in their
   group yet. What both share with the middle bounds what they can share with each other, which
   settles most of these pairs unseen. No two texts in different groups can then reach `share`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import workspace
from marketlens.llm.words import as_bytes, lower_words, shingle_set
from marketlens.operators.components import connected_components

SHINGLE_WORDS = 5
PERCENT = 80


def _key(shingles: np.ndarray) -> int:
    """A signed 64-bit name for a set of shingles."""
    return int(np.array(xxhash.xxh3_64_intdigest(shingles.tobytes()), np.uint64).astype(np.int64))


def _sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for b in batches:
        sets = [shingle_set(lower_words(t), length) for t in as_bytes(b.column("text"))]
        yield pa.RecordBatch.from_pydict({
            "doc_id": b.column("doc_id"), "text_hash": b.column("text_hash"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_key": pa.array([_key(s) if len(s) else None for s in sets], pa.int64())})


PACKED = pa.schema([("fragment", pa.int32()), ("keys", pa.binary()), ("sizes", pa.binary()), ("lengths", pa.binary()),
                    ("shingles", pa.binary())])
SEGMENTS = pa.schema([("set_key", pa.int64()), ("fragment", pa.int32()), ("n", pa.int64()),
                      ("shingles", pa.list_(pa.int64())), ("texts", pa.list_(pa.int32()))])


def _fragments(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """One row per batch and fragment, with the shingles of all its texts that fall there."""
    for b in batches:
        sets = {}
        for text in as_bytes(b.column("text")):
            if len(s := shingle_set(lower_words(text), length)):
                sets.setdefault(_key(s), s)
        if not sets:
            continue
        keys, sizes = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()], np.int64)
        every = np.concatenate(list(sets.values()))
        owner = np.repeat(np.arange(len(keys)), sizes)
        part = (every >> np.uint64(40)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        for p in range(parts):
            rows = order[cuts[p]:cuts[p + 1]]
            lengths = np.bincount(owner[rows], minlength=len(keys))
            has = lengths > 0
            yield pa.RecordBatch.from_pylist([{
                "fragment": p, "keys": keys[has].tobytes(), "sizes": sizes[has].tobytes(),
                "lengths": lengths[has].tobytes(), "shingles": every[rows].tobytes()}], schema=PACKED)


def _shared(group: pa.Table) -> pa.Table:
    """Segments of one fragment: per text the shingles that other texts have too, and how many do."""
    keys, sizes, lengths, shingles = (
        np.frombuffer(b"".join(group.column(c).to_pylist()), np.int64) for c in ("keys", "sizes", "lengths", "shingles"))
    starts = np.cumsum(lengths) - lengths
    _, first = np.unique(keys, return_index=True)  # equal sets from several batches count once
    once = np.zeros(len(keys), bool)
    once[first] = True
    owner = np.repeat(np.arange(len(keys)), lengths)
    rows = once[owner]
    owner, shingles = owner[rows], shingles[rows]
    _, which, count = np.unique(shingles, return_inverse=True, return_counts=True)
    texts = count[which]
    rows = texts > 1
    owner, shingles, texts = owner[rows], shingles[rows], texts[rows].astype(np.int32)
    left, begin = np.unique(owner, return_index=True)
    ends = np.append(begin, len(owner)).astype(np.int32)
    return pa.Table.from_arrays([
        pa.array(keys[left]), pa.array(np.full(len(left), group.column("fragment")[0].as_py(), np.int32)), pa.array(sizes[left]),
        pa.ListArray.from_arrays(ends, pa.array(shingles)), pa.ListArray.from_arrays(ends, pa.array(texts))], schema=SEGMENTS)


def _overlapping(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with `both`, how many shingles they share, summed over fragments, and `linked`."""
    one = texts.select(F.col("set_key").alias("a"), F.col("n").alias("n_a"), F.col("segments").alias("of_a"))
    two = texts.select(F.col("set_key").alias("b"), F.col("n").alias("n_b"), F.map_from_entries("segments").alias("of_b"))
    partial = F.transform("of_a", lambda s: F.size(F.array_intersect(
        s["shingles"], F.coalesce(F.element_at("of_b", s["fragment"]), F.array().cast("array<long>")))))
    both = F.aggregate(partial, F.lit(0), lambda total, n: total + n)
    return (pairs.join(one, "a").join(two, "b").withColumn("both", both)
            .select("a", "b", "both", (F.col("both") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("both")) * percent).alias("linked")))


def _possible_partners(segments: DataFrame, percent: int) -> DataFrame:
    """Texts that can have a partner: (set_key, n, shared, rare, segments).

    A set of n needs ceil(n * share) shingles in common with any partner. So of its shared ones,
    sorted from rare to frequent, one of the first (shared - needed + 1) must be common: `rare`.
    """
    needed = F.ceil(F.col("n") * percent / 100)
    by_texts = F.flatten(F.transform("segments", lambda s: F.arrays_zip(s["texts"].alias("texts"), s["shingles"].alias("shingles"))))
    count = (F.col("shared") - needed + 1).cast("int")
    return workspace.stage(
        segments.groupBy("set_key").agg(F.max("n").alias("n"), F.sum(F.size("shingles")).alias("shared"),
                                        F.collect_list(F.struct("fragment", "shingles", "texts")).alias("segments"))
        .where(F.col("shared") >= needed)
        .select("set_key", "n", "shared",
                F.transform(F.slice(F.array_sort(by_texts), F.lit(1), count), lambda x: x["shingles"]).alias("rare"),
                F.transform("segments", lambda s: F.struct(s["fragment"], s["shingles"])).alias("segments")))


def _linked_sets(segments: DataFrame, percent: int) -> DataFrame:
    """(node, component) for all sets that reach the similarity with another, directly or not."""
    texts = _possible_partners(segments, percent)
    around = texts.select("set_key", "n", "shared", F.posexplode("rare").alias("place", "shingle"))
    middle = (around.groupBy("shingle").agg(
        F.max(F.struct(F.col("shared") / F.col("n"), "set_key", "n")).alias("hub"), F.count(F.lit(1)).alias("texts"))
        .where("texts > 1").select("shingle", F.col("hub.set_key").alias("hub"), F.col("hub.n").alias("hub_n")))
    near = workspace.stage(around.join(middle, "shingle").select("set_key", "n", "shared", "hub", "hub_n").distinct())
    fits = F.least("n", "hub_n") * 100 >= F.greatest("n", "hub_n") * percent
    stars = near.where((F.col("set_key") != F.col("hub")) & fits).select(F.col("set_key").alias("a"), F.col("hub").alias("b"))
    compared = workspace.stage(_overlapping(stars, texts, percent))
    groups = connected_components(compared.where("linked"))
    near = near.join(compared.select(F.col("a").alias("set_key"), F.col("b").alias("hub"), "both"), ["set_key", "hub"], "left")
    for key, name in (("set_key", "own_group"), ("hub", "hub_group")):
        of = groups.select(F.col("node").alias(key), F.col("component").alias(name))
        near = near.join(of, key, "left").withColumn(name, F.coalesce(name, key))
    near = workspace.stage(near.drop("hub_n"))
    apart = near.where("own_group <> hub_group").select("hub", *[F.col(c).alias(f"x_{c}") for c in near.columns if c != "hub"])
    # What two texts share lies in the middle text or outside of it, and both parts are bounded by
    # what either has there. Without a comparison with the middle only the shared ones count.
    inside = F.least("both", "x_both")
    outside = F.least(F.col("shared") - F.col("both"), F.col("x_shared") - F.col("x_both"))
    most = F.coalesce(F.when(F.col("both").isNotNull() & F.col("x_both").isNotNull(), inside + outside), F.least("shared", "x_shared"))
    possible = ((F.col("own_group") != F.col("x_own_group"))
                & ((F.col("own_group") == F.col("hub_group")) | (F.col("set_key") < F.col("x_set_key")))
                & (F.least("n", "x_n") * 100 >= F.greatest("n", "x_n") * percent)
                & (most * (100 + percent) >= (F.col("n") + F.col("x_n")) * percent))
    rest = apart.join(near, "hub").where(possible).select(
        F.least("set_key", "x_set_key").alias("a"), F.greatest("set_key", "x_set_key").alias("b")).distinct()
    more = workspace.stage(_overlapping(rest, texts, percent).where("linked").select("a", "b"))
    if more.isEmpty():
        return groups
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, text_hash) for every row of `docs` (doc_id, text).

    Two texts are linked when their sets of `length`-word shingles have a Jaccard similarity of
    `percent` per cent or more; component_id is the smallest doc_id that links reach. Words are
    lower-cased (A-Z) and split at white space. A text of fewer words is one shingle. NULL texts
    and texts without words have no shingles and are linked with nothing. Repeated rows stay.
    Rows without doc_id take part, but never name a group. text_hash is Spark's xxhash64 of the text.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    sets = workspace.stage(narrow.mapInArrow(lambda it: _sets(it, length), "doc_id long, text_hash long, n_shingles long, set_key long"))
    parts = max(32, -(-sets.count() // 8_000))
    segments = (narrow.mapInArrow(lambda it: _fragments(it, length, parts),
                                  "fragment int, keys binary, sizes binary, lengths binary, shingles binary")
                .groupBy("fragment").applyInArrow(
                    _shared, "set_key long, fragment int, n long, shingles array<long>, texts array<int>"))
    groups = _linked_sets(segments, percent)
    # One row per distinct set. It is grouped by key but joined on key and size, so Spark deals
    # both sides anew and adaptive execution can split a text that is copied very often.
    named = (sets.where("set_key is not null").groupBy("set_key").agg(F.max("n_shingles").alias("n_shingles"), F.min("doc_id").alias("least"))
             .join(groups.withColumnRenamed("node", "set_key"), "set_key", "left"))
    smallest = (named.where("component is not null").groupBy("component").agg(F.min("least").alias("group_least")))
    named = named.join(smallest, "component", "left").select("set_key", "n_shingles", F.coalesce("group_least", "least").alias("component_id"))
    linked = sets.where("set_key is not null").join(named, ["set_key", "n_shingles"]).select(
        "doc_id", "n_shingles", "component_id", "text_hash")
    return linked.unionByName(sets.where("set_key is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "text_hash"))


def keep_one(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """`docs` with one document of each group of near duplicates: the one with the smallest doc_id.

    Of rows that share that id the text with the smallest hash stays, and of equal rows one.
    Documents without shingles, and those without doc_id and partner, all stay.
    """
    groups = workspace.stage(near_duplicates(docs, length, percent).where("component_id is not null"))
    first = (groups.where("doc_id = component_id").groupBy("component_id").agg(F.min("text_hash").alias("first_hash")))
    gone = (groups.join(first, "component_id")
            .where(~F.col("doc_id").eqNullSafe(F.col("component_id")) | (F.col("text_hash") != F.col("first_hash")))
            .select(F.col("doc_id").alias("_gone"), F.col("text_hash").alias("_gone_hash")))
    left = docs.withColumn("_hash", F.xxhash64("text")).join(
        gone, F.col("doc_id").eqNullSafe(F.col("_gone")) & (F.col("_hash") == F.col("_gone_hash")), "left_anti")
    return left.dropDuplicates(["doc_id", "_hash"]).drop("_hash")
