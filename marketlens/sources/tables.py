"""Reading and writing tables in Parquet, CSV, JSON and ORC.

Writes overwrite and may be partitioned. CSV is written and read with options that make it
lossless for free text: quotes are escaped by doubling, NULL is written as a marker distinct
from '', edge spaces are kept, and multi-line values are read back whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("parquet", "csv", "json", "orc")
CSV_NULL = "\\N"
ROWS_PER_TEXT_FILE = 100_000

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": CSV_NULL,
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}
JSON_WRITE_OPTIONS = {"ignoreNullFields": "true", "encoding": "UTF-8"}
JSON_READ_OPTIONS = {"mode": "FAILFAST", "encoding": "UTF-8"}


def _texts(df: DataFrame, change) -> DataFrame:
    """Apply a change to every text column."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({n: change(F.col(f"`{n}`")) for n in names}) if names else df


def _guard_null_marker(text: Column) -> Column:
    """Texts that look like the NULL marker get one more backslash, so only NULL is written as it."""
    return F.when(text.rlike(r"^\\+N$"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unguard_null_marker(text: Column) -> Column:
    return F.when(text.rlike(r"^\\{2,}N$"), text.substr(F.lit(2), F.length(text))).otherwise(text)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Scan a table folder or file; partition folders become columns.

    Passing the schema avoids inference and keeps partition column types exact.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    elif fmt == "json":
        reader = reader.options(**JSON_READ_OPTIONS)
    df = reader.format(fmt).load(path)
    return _texts(df, _unguard_null_marker) if fmt == "csv" else df


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | str | None = None,
                mode: str = "overwrite") -> None:
    """Write a table, overwriting by default, optionally partitioned by columns.

    For a partitioned write the rows are first clustered by the partition columns
    (`rebalance`), so each task writes few folders and no single task writes them all.

    CSV and JSON files are compressed (gzip), since they repeat long texts. One task reads such a
    file whole, so each holds at most `ROWS_PER_TEXT_FILE` rows.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    if fmt == "csv":
        df = _texts(df, _guard_null_marker)
    if cols:
        df = df.hint("rebalance", *cols)
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    elif fmt == "json":
        writer = writer.options(**JSON_WRITE_OPTIONS)
    if fmt in ("csv", "json"):
        writer = writer.options(compression="gzip", maxRecordsPerFile=ROWS_PER_TEXT_FILE)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)


def rewrite_files(df: DataFrame, path: str, n_files: int, fmt: str = "parquet") -> None:
    """Overwrite `path` as exactly n files (one per partition after a round-robin shuffle)."""
    df.repartition(n_files).write.mode("overwrite").format(fmt).save(path)


HOLDOUT_CSV_SCHEMA = "review_id bigint, content string, rating int, true_label int"


def read_holdout_csv(spark: SparkSession, path: str, schema: str = HOLDOUT_CSV_SCHEMA) -> DataFrame:
    """Hand-labelled reviews kept as CSV with a header: typed on read, multi-line texts whole.

    NULL is written as in `write_table`, so an empty text stays an empty text.
    """
    return read_table(spark, path, "csv", schema)


def read_word_lists(spark: SparkSession, positive_path: str, negative_path: str) -> DataFrame:
    """Two word-list text files (one entry per line) as (list_name, word) rows.

    Words are the lines exactly: nothing is trimmed or case-folded, and an empty line is the word ''.
    """
    return union_all([spark.read.text(p).select(F.lit(name).alias("list_name"), F.col("value").alias("word"))
                      for name, p in (("positive", positive_path), ("negative", negative_path))])


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose tables to ad-hoc `spark.sql` under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
