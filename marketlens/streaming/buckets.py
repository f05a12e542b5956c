"""Tables that a stream keeps up to date by replacing only what a batch touches.

Rows are dealt into buckets by a hash of their key. A batch writes new versions of the buckets that
it changes, of several tables if need be, and then one small log entry that names the current
version of every bucket. Readers see all of a batch or nothing of it. A batch that runs again after
a stop starts from the entry before it and replaces what it wrote, so nothing is applied twice.

One stream may write to a folder at a time. Earlier versions stay on disk until someone who knows
that no reader needs them removes them.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "bucket"


def bucket(count: int, *key: Column | str) -> Column:
    """The bucket of a key; NULL parts count as values."""
    return F.pmod(F.xxhash64(*key), F.lit(count)).cast("int")


class Buckets:
    """The tables below `path` as they stood before batch `batch_id`, or as they stand now."""

    def __init__(self, spark: SparkSession, path: str, batch_id: int | None = None):
        self.spark, self.path, self.batch_id = spark, path, batch_id
        entries = [json.loads(r[0]) for r in self._log_lines()]
        known = [e for e in entries if batch_id is None or e["batch"] < batch_id]
        last = max(known, key=lambda e: e["number"], default={"number": -1, "versions": {}})
        self.number: int = last["number"]
        self.versions: dict[str, dict[str, int]] = last["versions"]

    def _log_lines(self) -> list:
        try:
            return self.spark.read.text(f"{self.path}/log").select("value").collect()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def read(self, table: str, schema: str, only: set[int] | None = None) -> DataFrame:
        """The rows of a table with their `bucket`; with `only`, those buckets alone are read."""
        folders = [f"{self.path}/{table}/version={v}/{BUCKET}={b}" for b, v in self.versions.get(table, {}).items()
                   if only is None or int(b) in only]
        whole = f"{schema}, version long, {BUCKET} int"
        if not folders:
            return self.spark.createDataFrame([], whole).drop("version")
        return self.spark.read.schema(whole).option("basePath", f"{self.path}/{table}").parquet(*folders).drop("version")

    def replace(self, table: str, rows: DataFrame, touched: set[int]) -> None:
        """Write `rows`, which have a `bucket`, in place of the touched buckets."""
        where = f"{self.path}/{table}/version={self.batch_id}"
        rows.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(where)
        # At most one value for each bucket.
        filled = {r[0] for r in self.spark.read.schema(rows.schema).parquet(where).select(BUCKET).distinct().collect()}
        kept = {b: v for b, v in self.versions.get(table, {}).items() if int(b) not in touched}
        self.versions = {**self.versions, table: kept | {str(b): self.batch_id for b in filled}}

    def commit(self) -> None:
        """Make the replaced buckets current, all at once."""
        entry = json.dumps({"number": self.number + 1, "batch": self.batch_id, "versions": self.versions})
        # Two places take turns, so the entry before this one stays whole while it is written.
        self.spark.createDataFrame([(entry,)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{self.path}/log/turn={(self.number + 1) % 2}")


def touched(rows: DataFrame) -> set[int]:
    """The buckets that rows fall in: a set no longer than there are buckets."""
    return {r[0] for r in rows.select(BUCKET).distinct().collect()}
