"""How far the sources of a language differ in their words.

Term frequencies come from one pass over the texts by in-memory indexing: every task counts terms
in a block until the block is full, and writes it as a run that is sorted by term. The runs of a
hash shard of terms are then merged through a heap into corpus-wide frequencies.

Two sources compare term by term, but most terms occur in few sources. So a pair starts from what
it would get if no term occurred in either, and is corrected for the terms of each source and for
those that both have. All arithmetic is on whole numbers.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import combinations_with_replacement, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens import workspace
from marketlens.llm.words import as_bytes

#: Probabilities are shares of so many parts.
PARTS = 1_000_000_000
#: A block is written out once it holds so many terms, repeats included.
BLOCK_TERMS = 3_000_000
#: So many terms are kept as objects before they are packed.
LOOSE_TERMS = 100_000
#: A merge takes in about so many rows of runs.
SHARD_ROWS = 250_000
#: Corrections are added up for so many sources at a time, in a square table.
SIDE = 1_024

#: A term is a run of letters A-Z or of characters beyond ASCII, which are bytes from 128 in UTF-8.
BREAKS = bytes(32 if b < 128 and not re.match(rb"[A-Za-z]", bytes([b])) else b for b in range(256))
#: Stands for "this source exists" and is no term.
PRESENT = b""

RUN = "lang string, run string, term binary, docs long, sources array<string>, counts array<long>"
PAIRS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])
FREQUENCY = "lang string, term string, source string, n long, in_lang long, first int"


def terms(text: bytes) -> list[bytes]:
    """The terms of a text, A-Z in lower case."""
    return text.translate(BREAKS).lower().split()


def _sorted_run(name: str, found: list[pa.Array], sizes: list[int], groups: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    """The postings of a block, one row per language and term, in their order.

    `found` holds the terms of all texts, `sizes` how many each text has, `groups` its language and source.
    """
    places = sorted(set(groups))
    langs = sorted({lang for lang, _ in places})
    number = {g: i for i, g in enumerate(places)}
    group = np.array([number[g] for g in groups], np.int64)
    lang_of = np.array([langs.index(lang) for lang, _ in places], np.int64)
    coded = pa.concat_arrays(found).dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    term, text = rank[coded.indices.to_numpy()], np.repeat(np.arange(len(sizes)), sizes)
    width = max(len(order), 1)
    # (language, term, group) as one number each: sorting them makes the run.
    posts, counts = np.unique((lang_of[group[text]] * width + term) * len(places) + group[text], return_counts=True)
    in_docs = np.sort(text * width + term)
    in_docs = in_docs[np.diff(in_docs, prepend=-1) > 0]
    _, docs = np.unique(lang_of[group[in_docs // width]] * width + in_docs % width, return_counts=True)
    row = posts // len(places)
    begins = np.flatnonzero(np.diff(row, prepend=-1))
    source = pa.array([s for _, s in places])
    yield pa.RecordBatch.from_pydict({
        "lang": langs, "run": [name] * len(langs), "term": [PRESENT] * len(langs), "docs": [0] * len(langs),
        "sources": [[s for at, s in places if at == lang] for lang in langs], "counts": [[0 for at, _ in places if at == lang] for lang in langs]})
    if len(begins):
        offsets = pa.array(np.append(begins, len(posts)).astype(np.int32))
        table = pa.table({
            "lang": pa.array(langs).take(pa.array(row[begins] // width)), "run": pa.repeat(name, len(begins)),
            "term": coded.dictionary.take(pa.array(order[row[begins] % width])), "docs": docs,
            "sources": pa.ListArray.from_arrays(offsets, source.take(pa.array(posts % len(places)))), "counts": pa.ListArray.from_arrays(offsets, pa.array(counts))})
        yield from table.to_batches(max_chunksize=50_000)


def write_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather terms in blocks; each full block is one run."""
    packed, found, sizes, groups, seen, held = [], [], [], [], xxhash.xxh3_128(), 0
    for b in batches:
        for text, lang, source in zip(as_bytes(b.column("text")), b.column("lang").to_pylist(), b.column("source").to_pylist()):
            own = terms(text)
            found += own
            held += len(own)
            sizes.append(len(own))
            groups.append((lang, source))
            seen.update(text)
            if len(found) >= LOOSE_TERMS or held >= BLOCK_TERMS:
                packed.append(pa.array(found, pa.binary()))
                found = []
            if held >= BLOCK_TERMS:
                yield from _sorted_run(seen.hexdigest(), packed, sizes, groups)
                packed, sizes, groups, held = [], [], [], 0
    if groups:
        yield from _sorted_run(seen.hexdigest(), [*packed, pa.array(found, pa.binary())], sizes, groups)


def merge_runs(least_docs: int):
    """Merge the runs of a shard; terms in fewer than `least_docs` documents of the language are dropped."""
    def merge(shard: pa.Table) -> pa.Table:
        # The rows of a run arrive in any order.
        shard = shard.take(pc.sort_indices(shard.select(["run", "term"]), [("run", "ascending"), ("term", "ascending")]))
        run = shard.column("run").combine_chunks().dictionary_encode().indices.to_numpy()
        ends = [*np.flatnonzero(np.diff(run, prepend=-1)), len(run)]
        named, docs = shard.column("term").to_pylist(), shard.column("docs").to_pylist()
        rows, number, kept = [], [], 0
        for term, same in groupby(heapq.merge(*[zip(named[a:b], range(a, b)) for a, b in pairwise(ends)]), key=itemgetter(0)):
            at = [i for _, i in same]
            if sum([docs[i] for i in at]) >= least_docs or term == PRESENT:
                rows += at
                number += [kept] * len(at)
                kept += 1
        chosen = shard.take(pa.array(rows, pa.int64()))
        sizes = pc.list_value_length(chosen.column("sources")).to_numpy()
        posts = pa.table({"term": np.repeat(np.array(number, np.int64), sizes), "source": pc.list_flatten(chosen.column("sources")),
                          "n": pc.list_flatten(chosen.column("counts"))}).group_by(["term", "source"]).aggregate([("n", "sum")]).sort_by("term")
        term, n = posts.column("term").to_numpy(), posts.column("n_sum").to_numpy()
        total = np.zeros(kept, np.int64)
        np.add.at(total, term, n)
        words = pa.array([named[i] for i in np.array(rows, np.int64)[np.unique(number, return_index=True)[1]]], pa.binary()).cast(pa.string())
        return pa.table({"lang": pa.repeat(shard.column("lang")[0], len(term)), "term": words.take(pa.array(term)), "source": posts.column("source"),
                         "n": n, "in_lang": total[term], "first": np.diff(term, prepend=-1).astype(np.int32)})
    return merge


def frequencies(docs: DataFrame, least_docs: int = 10) -> DataFrame:
    """(lang, term, source, n, in_lang, first): occurrences of every kept term in a source and in its language.

    `first` is 1 in one row of each term, else 0. The term '' lists all sources, those without
    terms too. NULL in text, lang or source reads as ''.
    """
    read = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    runs = workspace.stage(read.mapInArrow(write_runs, RUN))
    shards = -(-runs.count() // SHARD_ROWS) or 1
    return workspace.stage(runs.groupBy("lang", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard")).applyInArrow(merge_runs(least_docs), FREQUENCY))


def _share(n: str, total: str, kept: str) -> Column:
    """1 + floor(PARTS * (n + 2) / (total + 2 * kept)), exactly; NULL if there are no terms."""
    return F.expr(f"1 + (cast({PARTS} as decimal(20,0)) * cast({n} + 2 as decimal(18,0))) div nullif(cast({total} + 2 * {kept} as decimal(19,0)), 0)")


def _apart(p: str, q: str) -> str:
    """SQL for floor((p - q)^2 / (p + q))."""
    return f"((({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q})))"


def audit(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets the sources of each language apart.

    Part `pair` has a row for every other source of the language, with their divergence summed over
    all kept terms. Part `term` has the `top` terms that a source uses more than its language does.
    A term is kept if at least `least_docs` documents of its language have it. Without kept terms
    all pairs are 0 apart. NULL texts, languages and sources read as ''; repeated rows count again;
    an empty table gives no rows. Ranks go by falling value, then by item.
    """
    found = frequencies(docs, least_docs)
    known = found.where("term <> ''").groupBy("lang").agg(F.sum("first").alias("kept"), F.sum("n").alias("lang_total"))
    # One row per source of a language: this is as long as the list of sources.
    groups = workspace.stage(
        found.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(known, "lang", "left")
        .na.fill(0, ["kept", "lang_total"]).withColumn("absent", _share("0", "total", "kept")))
    used = found.where("term <> ''").join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", "kept"))
    marked = (used.withColumn("q", _share("in_lang", "lang_total", "kept")).where("p > q")
              .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_apart("p", "q")).alias("value")))
    return _ranked(marked).where(F.col("rank") <= top).unionByName(_ranked(pair_divergence(groups, used)))


def pair_divergence(groups: DataFrame, used: DataFrame) -> DataFrame:
    """Every ordered pair of sources of a language with its divergence over all kept terms."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other"))
    start = groups.join(other, "lang").where("source <> item").select(
        "lang", "source", "item", F.expr(f"coalesce(kept * {_apart('absent', 'other')}, 0)").alias("value"))
    # Terms of one source as if the other had none: as many rows as it has different counts.
    levels = used.groupBy("lang", "source", "p", "absent").agg(F.count(F.lit(1)).alias("times"))
    one = levels.join(other, "lang").where("source <> item").select(
        "lang", "source", "item", F.expr(f"times * ({_apart('p', 'other')} - {_apart('absent', 'other')})").alias("value"))
    shared = used.groupBy("lang", "term").agg(F.collect_list(F.struct(
        F.struct("lang", "source").alias("at"), "p", "absent")).alias("posts")).where("size(posts) > 1")
    two = shared.select("posts").mapInArrow(correct_pairs, "lang string, source string, item string, value long")
    back = one.unionByName(two).select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return (start.unionByName(one).unionByName(two).unionByName(back).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def correct_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream terms and add up, per pair of sources that share them, what the two single corrections miss."""
    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def summed() -> pa.RecordBatch:
        both = np.triu(sums + sums.T, 1)
        a, b = np.nonzero(both)
        names = list(ids)
        return pa.RecordBatch.from_pydict({"lang": [names[i][0] for i in a], "source": [names[i][1] for i in a],
                                           "item": [names[i][1] for i in b], "value": both[a, b]}, schema=PAIRS)

    ids, sums = {}, np.zeros((SIDE, SIDE), np.int64)
    for batch in batches:
        posts = batch.column("posts")
        values, ends = posts.flatten(), posts.offsets.to_numpy() - posts.offsets[0].as_py()
        at = pc.struct_field(values, "at")
        names = list(zip(pc.struct_field(at, "lang").to_pylist(), pc.struct_field(at, "source").to_pylist()))
        p, absent = (pc.struct_field(values, c).to_numpy() for c in ("p", "absent"))
        for begin, end in pairwise(ends.tolist()):
            # Two parts of a term's sources always fit into the table.
            parts = [range(i, min(i + SIDE // 2, end)) for i in range(begin, end, SIDE // 2)]
            for left, right in combinations_with_replacement(parts, 2):
                who = {names[i] for part in (left, right) for i in part}
                if len(ids.keys() | who) > SIDE:
                    yield summed()
                    ids, sums = {}, np.zeros((SIDE, SIDE), np.int64)
                rows, columns = ([ids.setdefault(names[i], len(ids)) for i in part] for part in (left, right))
                a, a0, b, b0 = p[left][:, None], absent[left][:, None], p[right], absent[right]
                missed = apart(a, b) - apart(a, b0) - apart(a0, b) + apart(a0, b0)
                sums[np.ix_(rows, columns)] += np.triu(missed, 1) if left == right else missed
    if ids:
        yield summed()
