"""Search documents: one JSON document per row with an id that is stable across reruns.

Identical rows must become separate documents, so the id is a hash of the row's JSON plus the
copy number among identical rows. Copies are counted with a grouped aggregate (combined
map-side), then regenerated in chunks spread over tasks, so a row repeated millions of times
is neither gathered nor numbered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 100_000


def to_documents(df: DataFrame, index_name: str, chunk: int = CHUNK, prefix: str = "", limit: int | None = None) -> DataFrame:
    """(index_name, doc_id, doc) for every row of `df`, repeats as separate documents.

    The index is named `prefix` + `index_name`; with a `limit`, any so many rows are taken, as for a demo.
    """
    df = df if limit is None else df.limit(limit)
    docs = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                               {"ignoreNullFields": "true"}).alias("doc"))
    copies = docs.groupBy("doc").agg(F.count(F.lit(1)).alias("_n"))
    # Rows repeated at most `chunk` times are numbered where they are; only larger groups are
    # cut into chunks and spread over tasks before numbering.
    small = copies.filter(F.col("_n") <= chunk).select(
        "doc", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))).alias("_k"))
    big = copies.filter(F.col("_n") > chunk)
    n_chunks = F.floor((F.col("_n") - 1) / chunk).cast("bigint")
    chunks = big.select("doc", "_n", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks)).alias("_c")) \
        .repartition("doc", "_c")
    start = F.col("_c") * chunk + 1
    stop = F.least(F.col("_n"), (F.col("_c") + 1) * chunk)
    numbered = small.unionByName(chunks.select("doc", F.explode(F.sequence(start, stop)).alias("_k")))
    doc_id = F.concat(F.substring(F.sha2(F.col("doc"), 256), 1, 32), F.lit("-"), F.col("_k").cast("string"))
    return numbered.select(F.lit(prefix + index_name).alias("index_name"), doc_id.alias("doc_id"), "doc")


def bulk_lines(documents: DataFrame) -> DataFrame:
    """Bulk-load text: an action line naming index and id, then the document, per row."""
    action = F.to_json(F.struct(F.struct(F.col("index_name").alias("_index"),
                                         F.col("doc_id").alias("_id")).alias("index")))
    return documents.select(F.concat(action, F.lit("\n"), F.col("doc")).alias("value"))


def export_index(documents: DataFrame, path: str, fmt: str = "text",
                 options: dict[str, str] | None = None) -> None:
    """Write documents for a search engine, overwriting.

    `fmt="text"` writes bulk-load files, compressed with gzip as bulk endpoints accept them; another format name (such as a search-engine
    connector) receives the documents with `doc_id` as the id column, so a rerun replaces
    documents instead of adding them.
    """
    if fmt == "text":
        bulk_lines(documents).write.mode("overwrite").text(path, compression="gzip")
    else:
        (documents.write.format(fmt).options(**(options or {}))
         .mode("overwrite").save(path))
