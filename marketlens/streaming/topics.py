"""Reading a message topic as a stream, and landing it as an append-only raw table.

A topic is Kafka (when a broker is given) or a folder that publishers append message files
to. Either way the stream carries one message text per row in `value`. Landing appends each
micro-batch to a Parquet folder; the file sink's log and the checkpoint make a stop and a
restart neither lose nor double a message.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

TOPIC_FILE_SCHEMA = "msg_offset bigint, published_at timestamp, value string"


def read_topic(spark: SparkSession, topic: str, servers: str | None = None,
               path: str | None = None, file_format: str = "parquet",
               schema: str = TOPIC_FILE_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic from its earliest message.

    With `servers`, reads Kafka (the connector must be on the classpath; data loss is
    tolerated at the source, where the option belongs). With `path`, follows a folder of
    message files in `file_format`.
    """
    if servers:
        return (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", servers).option("subscribe", topic)
                .option("startingOffsets", "earliest").option("failOnDataLoss", "false").load())
    if not path:
        raise ValueError("give Kafka `servers` or a topic folder `path`")
    reader = spark.readStream.format(file_format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def message_text(stream: DataFrame) -> DataFrame:
    """Only the message text, as a string (Kafka values arrive as bytes)."""
    return stream.select(F.col("value").cast("string").alias("value"))


def run(writer, trigger: str | None = None) -> StreamingQuery:
    """Start a configured stream writer.

    With no `trigger` the query drains what the topic holds when it starts and stops
    (`availableNow`); a rerun from the same checkpoint picks up what arrived since. With a
    processing-time trigger such as '300 seconds' it keeps running.
    """
    if trigger:
        return writer.trigger(processingTime=trigger).start()
    return writer.trigger(availableNow=True).start()


def drain(query: StreamingQuery) -> list[int]:
    """Wait for a draining query to finish and report its rows per batch."""
    seen, done = {}, False
    while not done:
        # A query keeps only its latest reports, so they are gathered while it runs.
        done = query.awaitTermination(0.1)
        seen |= {p["batchId"]: int(p["numInputRows"]) for p in query.recentProgress}
    counts = [seen[batch] for batch in sorted(seen)]
    for i, n in enumerate(counts):
        log.info("%s batch %d: %d rows", query.name or query.id, i, n)
        print(f"{query.name or 'stream'} batch {i}: {n} rows")
    return counts


def land(stream: DataFrame, table_path: str, checkpoint: str, trigger: str | None = None,
         name: str | None = None) -> StreamingQuery:
    """Append the message text of each micro-batch to a raw Parquet table."""
    w = (message_text(stream).writeStream.format("parquet").outputMode("append")
         .option("path", table_path).option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    return run(w, trigger)
