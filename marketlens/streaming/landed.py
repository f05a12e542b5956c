"""Compacting raw tables that a stream still appends to.

Landing leaves a small file per task and batch. `compact` writes all messages into few files and
then names them in one small log entry, along with the landed files that they replace. Readers take
the compacted files and whatever landed since. The stream's own folder and its log stay as they
are, so landing goes on from its checkpoint; a stop midway leaves the entry before in force.

Replaced files stay on disk until someone who knows that no reader needs them removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "value string"


def _entry(spark: SparkSession, path: str) -> dict:
    """The newest whole entry: where the compacted files are, and which landed files they hold."""
    try:
        entries = [json.loads(r[0]) for r in spark.read.text(f"{path}/compacted/log").select("value").collect()]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        entries = []
    return max(entries, key=lambda e: e["number"], default={"number": -1, "folder": None, "holds": []})


def _landed_files(spark: SparkSession, path: str) -> list[str]:
    """The files that the stream has committed; a batch that is being written does not count."""
    return spark.read.schema(SCHEMA).parquet(f"{path}/landed").inputFiles()


def files(spark: SparkSession, path: str) -> list[str]:
    """The data files that a reader of the table reads."""
    entry = _entry(spark, path)
    held = set(entry["holds"])
    compacted = spark.read.schema(SCHEMA).parquet(entry["folder"]).inputFiles() if entry["folder"] else []
    return compacted + [f for f in _landed_files(spark, path) if f not in held]


def read(spark: SparkSession, path: str) -> DataFrame:
    """The messages of a raw table, each as often as it was landed."""
    found = files(spark, path)
    return spark.read.schema(SCHEMA).parquet(*found) if found else spark.createDataFrame([], SCHEMA)


def landing_folder(path: str) -> str:
    """Where a stream lands the messages of the table."""
    return f"{path}/landed"


def compact(spark: SparkSession, path: str, max_files: int = 10) -> None:
    """Rewrite the table as at most `max_files` files, if it has more; an unfinished run changes nothing for readers."""
    before, landed = files(spark, path), _landed_files(spark, path)
    if len(before) <= max_files:
        return
    # Listed before reading: what lands from here on is not in the new files and is not marked as held.
    entry, held = _entry(spark, path), set(landed)
    folder = f"{path}/compacted/{uuid.uuid4().hex}"
    spark.read.schema(SCHEMA).parquet(*before).repartition(max_files).write.parquet(folder)
    new = json.dumps({"number": entry["number"] + 1, "folder": folder, "holds": sorted(held)})
    # Two places take turns, so the entry before this one stays whole while it is written.
    spark.createDataFrame([(new,)], SCHEMA).coalesce(1).write.mode("overwrite").text(f"{path}/compacted/log/turn={(entry['number'] + 1) % 2}")


def compaction_report(spark: SparkSession, tables: dict[str, str], max_files: int = 10) -> DataFrame:
    """Compact the raw table of each topic; per topic its rows, different texts, bytes, and files before and after."""
    out = None
    for topic, path in tables.items():
        before = len(files(spark, path))
        compact(spark, path, max_files)
        value = F.col("value")
        row = read(spark, path).agg(
            F.count(F.lit(1)).alias("n_rows"), F.countDistinct(F.sha2(value, 256)).alias("distinct_values"),
            F.coalesce(F.sum(F.octet_length(value)), F.lit(0)).cast("long").alias("text_bytes")).select(
            F.lit(topic).alias("topic"), "*", F.lit(before).cast("long").alias("files_before"),
            F.lit(len(files(spark, path))).cast("long").alias("files_after"))
        out = row if out is None else out.unionByName(row)
    return out
