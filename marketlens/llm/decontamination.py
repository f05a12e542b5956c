"""Benchmark decontamination with a positional inverted index.

The corpus is indexed where it lies: each task numbers the words of its documents, keeps for
every benchmark term the sorted list of its positions (the postings), and answers all benchmark
windows from these lists. A window starts from its rarest term; the lists of the other terms,
moved back by their offset in the window, are intersected with it one after another. Nothing is
shuffled, a hot term only makes one list longer, and whole texts are searched.

Benchmark texts are small next to a corpus, but have no fixed bound, so they are sent out in
blocks of at most `block_words` words; each further block is one more pass inside the same stage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import as_bytes

#: Bytes kept in words: digits, a-z and all of non-ASCII; A-Z are lower-cased, the rest separates.
KEPT = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80
             else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))

HITS = "n_words long, hits array<struct<first:int,last:int>>, items array<long>, near_items array<long>"


def index_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters and digits; every non-ASCII character counts as a letter."""
    return text.translate(KEPT).split()


def windows(words: list[bytes], length: int) -> list[list[bytes]]:
    """All runs of `length` words; fewer words are one window, none give none."""
    if not words:
        return []
    return [words[i:i + length] for i in range(max(1, len(words) - length + 1))]


def _blocks(benchmark: DataFrame, length: int, block_words: int) -> Iterator[dict]:
    """Benchmark windows in blocks: {window as a tuple of words: item ids}."""
    block, size = {}, 0
    rows = benchmark.where("item_id is not null").select("item_id", F.col("text").cast("binary"))
    for item, text in rows.toLocalIterator():
        words = index_words(bytes(text or b""))
        if size and size + len(words) > block_words:
            yield block
            block, size = {}, 0
        size += len(words)
        for w in windows(words, length):
            block.setdefault(tuple(w), set()).add(item)
    yield block


def _starts(postings: list[np.ndarray], terms: np.ndarray, slop: int) -> np.ndarray:
    """Where a window begins: its terms' positions less their offsets, met within `slop`."""
    order = sorted(range(len(terms)), key=lambda k: len(postings[terms[k]]))
    found = postings[terms[order[0]]] - order[0]
    for k in order[1:]:
        if not len(found):
            break
        there = postings[terms[k]] - k
        at = np.searchsorted(there, found - slop)
        found = found[(at < len(there)) & (there[np.minimum(at, len(there) - 1)] <= found + slop)]
    return found


def _search(texts: list[bytes], vocabulary: dict, queries: list, slop: int):
    """Per text: number of words, hit spans, items found as phrases and items found nearby."""
    numbers, begins, at = [], [], 0
    widest = max((len(t) for t, _ in queries), default=0) + slop + 1
    gap = [-1] * widest
    counts = []
    for text in texts:
        words = index_words(text)
        counts.append(len(words))
        begins.append(at)
        numbers.append(np.fromiter((vocabulary.get(w, -1) for w in words), np.int32, len(words)))
        numbers.append(np.array(gap, np.int32))
        at += len(words) + widest
    terms = np.concatenate(numbers)
    where = np.flatnonzero(terms >= 0)
    where = where[np.argsort(terms[where], kind="stable")]
    cuts = np.searchsorted(terms[where], np.arange(len(vocabulary) + 1))
    postings = [where[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    hits, exact, near = ([set() for _ in texts] for _ in range(3))
    for window, items in queries:
        if any(not len(postings[t]) for t in window):
            continue
        close = _starts(postings, window, slop)
        if not len(close):
            continue
        for doc in np.unique(np.searchsorted(begins, close + slop, "right") - 1):
            near[doc] |= items
        for start in _starts(postings, window, 0):
            doc = int(np.searchsorted(begins, start, "right")) - 1
            exact[doc] |= items
            hits[doc].add((int(start) - begins[doc], int(start) - begins[doc] + len(window) - 1))
    return counts, hits, exact, near


def find_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = 10, slop: int = 2,
                   block_words: int = 1_000_000) -> DataFrame:
    """Add what each document shares with the benchmark, keeping all its columns and rows.

    n_words: words of the text. hits: first and last word (from 0) of every occurrence of a
    benchmark window, that is `length` consecutive words of an item (a shorter item is one
    window). items: items with such an occurrence, sorted. near_items: items with a window whose
    words all stand within `slop` places of where the phrase has them, the exact ones included.

    `docs` needs `text`, `benchmark` needs `item_id` and `text`. NULL and empty texts have no
    words; items without words or without an id are never found; repeated items count once. An
    empty benchmark finds nothing. Input columns named like the added ones are replaced.
    """
    added = ["n_words", "hits", "items", "near_items"]
    docs = docs.drop(*added)
    kept = docs.columns
    out = docs.withColumns({
        "n_words": F.lit(0).cast("long"), "hits": F.array().cast("array<struct<first:int,last:int>>"),
        "items": F.array().cast("array<long>"), "near_items": F.array().cast("array<long>")})
    for block in _blocks(benchmark, length, block_words):
        out = _with_block(out, kept, block, slop)
    return out


def _with_block(df: DataFrame, kept: list[str], block: dict, slop: int) -> DataFrame:
    vocabulary = {w: k for k, w in enumerate(sorted({w for window in block for w in window}))}
    queries = [(np.array([vocabulary[w] for w in window]), items) for window, items in block.items()]
    sent = df.sparkSession.sparkContext.broadcast((vocabulary, queries))
    at = kept.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, asked = sent.value
        for batch in batches:
            if not batch.num_rows:
                continue
            n = len(kept)
            counts, hits, exact, near = _search(as_bytes(batch.column(at)), words, asked, slop)
            before = [batch.column(n + k).to_pylist() for k in (1, 2, 3)]
            hits = [h | {(x["first"], x["last"]) for x in b} for h, b in zip(hits, before[0])]
            found = [
                pa.array(counts, batch.schema.field(n).type),
                pa.array([[{"first": a, "last": b} for a, b in sorted(h)] for h in hits],
                         batch.schema.field(n + 1).type),
                pa.array([sorted(x | set(b)) for x, b in zip(exact, before[1])], batch.schema.field(n + 2).type),
                pa.array([sorted(x | set(b)) for x, b in zip(near, before[2])], batch.schema.field(n + 3).type)]
            yield pa.RecordBatch.from_arrays(batch.columns[:n] + found, schema=batch.schema)

    return df.mapInArrow(scan, df.schema)


def hit_words(hits: str = "hits") -> F.Column:
    """Number of words inside any hit; overlapping hits count once. Hits must be sorted."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("last"))
    return F.aggregate(hits, start, lambda a, h: F.struct(
        (a["n"] + F.greatest(h["last"] - F.greatest(a["last"], h["first"] - 1), F.lit(0))).cast("long").alias("n"),
        F.greatest(a["last"], h["last"]).alias("last")), lambda a: a["n"])
