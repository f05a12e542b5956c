"""Where jobs put the tables, models and exports they write.

The root is the shared folder the cluster names in `spark.checkpoint.dir` (every executor can
read it, and it survives the loss of any executor). Tables written there also cut lineage
between jobs. Each input data set gets its own sub-folder, keyed by a hash of its path.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class WorkspaceNotSet(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def root(spark: SparkSession) -> str:
    """The shared folder for job outputs.

    It is the folder the cluster names in `spark.checkpoint.dir`, so tables and model
    bundles written by one application are found by the next. If only the running context
    has a checkpoint folder (set with `setCheckpointDir`), that is used. In local mode with
    neither, a new temporary folder becomes the checkpoint folder for this application; on a
    cluster that is an error, since executors need shared storage.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise WorkspaceNotSet(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
        # A single-machine session has no shared storage to name; a fresh folder of its own
        # serves for this application only.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
        d = spark.sparkContext.getCheckpointDir()
    return d


def dataset_key(data_dir: str) -> str:
    """A short stable key for an input folder."""
    name = posixpath.basename(data_dir.rstrip("/")) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{name}-{digest}"


def path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path under the workspace for one input data set."""
    return posixpath.join(root(spark), "marketlens", dataset_key(data_dir), *parts)


def new_stage(spark: SparkSession) -> str:
    """A path in the workspace that no other run uses, for an intermediate result."""
    return posixpath.join(root(spark), "marketlens", "stages", uuid.uuid4().hex)


def stage(df: DataFrame) -> DataFrame:
    """Write a table into a new folder of the workspace and read it back.

    This cuts the lineage (a lost executor costs no recomputation before this point), fixes
    row ids for good, and gives the planner the table's true size. Folders are named at
    random, so runs never meet; they live in the shared checkpoint folder and are removed
    with it.
    """
    spark = df.sparkSession
    where = new_stage(spark)
    df.write.parquet(where)
    return spark.read.schema(df.schema).parquet(where)


def fingerprint(spark: SparkSession, data_dir: str, tables: list[str]) -> str:
    """Names the files of input tables: their number and a sum of hashes of path, size and time.

    No file is opened for this, so it costs a listing even where the tables are very large.
    """
    parts = []
    for name in tables:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{data_dir.rstrip('/')}/{name}.parquet")
        one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        count, total = files.agg(F.count(F.lit(1)), F.sum(one)).first()
        parts.append(f"{name}:{count}:{total}")
    return " ".join(parts)


def _write_note(spark: SparkSession, data_dir: str, name: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path(spark, data_dir, "inputs", name))


@contextmanager
def noted(spark: SparkSession, data_dir: str, name: str, tables: list[str]) -> Iterator[None]:
    """Note which files of `tables` the enclosed job read, once it has ended well."""
    now = fingerprint(spark, data_dir, tables)
    _write_note(spark, data_dir, name, "unfinished")
    yield
    _write_note(spark, data_dir, name, now)


def is_current(spark: SparkSession, data_dir: str, name: str, tables: list[str]) -> bool:
    """Whether the last job noted under `name` ended well and read the files that `tables` have now."""
    try:
        note = spark.read.text(path(spark, data_dir, "inputs", name)).first()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return note is not None and note[0] == fingerprint(spark, data_dir, tables)
