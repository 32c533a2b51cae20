"""The comment log: reading it and decoding its JSON messages.

A log row is ``partition, offset, timestamp, value`` where ``value`` holds one
UTF-8 JSON object.  Spark's Kafka source gives exactly these columns, so a
topic and a Parquet copy of it are read the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.json import parse_objects
from commentlens.schemas import LOG, MESSAGE, MESSAGE_FIELDS

LOG_COLUMNS = [f.name for f in LOG.fields]


def read_log(spark: SparkSession, path: str | None = None, *, kafka_options: dict | None = None,
             file_name: str | None = None) -> DataFrame:
    """Every message of the log, earliest to latest offset, as one batch.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``, ...) the
    topic is read from its earliest to its latest offsets.  Otherwise ``path``
    is a Parquet copy with the log's columns; ``file_name`` selects one file of
    a folder.
    """
    if kafka_options is not None:
        reader = spark.read.format("kafka").option("startingOffsets", "earliest").option("endingOffsets", "latest")
        for key, value in kafka_options.items():
            reader = reader.option(key, value)
        return reader.load().select(*LOG_COLUMNS)
    reader = spark.read.schema(LOG)
    if file_name is not None:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(path).select(*LOG_COLUMNS)


def message_text(value) -> Column:
    """The message bytes as text, each invalid UTF-8 byte becoming U+FFFD."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def decode_messages(log: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode each message against the fixed seven-field schema and flatten it.

    Null, empty, truncated, non-JSON and non-object values give no row, nor
    does a value with anything after its first JSON value.  Fields match by
    exact name; a JSON number or boolean in a text field keeps its literal
    text; ``like_count`` takes a JSON integer within 32 bits, else null.

    The messages are expanded by an outer generator, which keeps later filters (such
    as the one on ``comment_id``) from being pushed under the parse and repeating it.
    """
    parsed = parse_objects(log, message_text("value"), MESSAGE, "_messages", [*keep])
    expanded = parsed.select(*keep, F.posexplode_outer("_messages").alias("_position", "_message"))
    return expanded.where(F.col("_position").isNotNull()).select(*keep, *[F.col("_message")[name].alias(name) for name in MESSAGE_FIELDS])


UNREADABLE, NO_ID = "unreadable", "no_id"


def judged_messages(log: DataFrame) -> DataFrame:
    """Every message with its decoded comment and the reason why bronze can't take it, null if it can.

    Each message is parsed once.  ``comment`` is null for unreadable ones.
    """
    parsed = parse_objects(log, message_text("value"), MESSAGE, "_messages", LOG_COLUMNS)
    expanded = parsed.select(*LOG_COLUMNS, F.posexplode_outer("_messages").alias("_position", "comment"))
    reason = F.when(F.col("_position").isNull(), UNREADABLE).when(F.col("comment.comment_id").isNull(), NO_ID)
    return expanded.select(*LOG_COLUMNS, "comment", reason.alias("reason"))


def drop_missing_ids(decoded: DataFrame) -> DataFrame:
    """Remove decoded messages whose comment id is null; empty ids stay."""
    return decoded.where(F.col("comment_id").isNotNull())


def encode_message(columns: dict[str, Column] | None = None) -> Column:
    """One JSON object per row with the seven message keys; nulls are written as null."""
    if columns is None:
        columns = {name: F.col(name) for name in MESSAGE_FIELDS}
    payload = F.struct(*[columns[name].alias(name) for name in MESSAGE_FIELDS])
    return F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary")


def publish(messages: DataFrame, *, kafka_options: dict | None = None, path: str | None = None) -> None:
    """Publish ``key``-less messages (a ``value`` column) to a topic or to files.

    Kafka writes wait for acknowledgement from all in-sync replicas.  The file
    form appends Parquet files with the log's ``value`` column.
    """
    if kafka_options is not None:
        writer = messages.select("value").write.format("kafka").option("kafka.acks", "all")
        for key, value in kafka_options.items():
            writer = writer.option(key, value)
        writer.save()
        return
    messages.write.mode("append").parquet(path)


# Equivalent SQL (DuckDB): the log as stored.
LOG_SCAN_SQL = """
SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "value" FROM comment_log
"""


# Equivalent SQL (DuckDB): unbroken runs of offsets per partition, and what is missing before each.
LOG_GAPS_SQL = """
WITH marked AS (
  SELECT "partition", "offset", min("timestamp") AS "timestamp",
         "offset" - row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS run
  FROM comment_log GROUP BY "partition", "offset"),
runs AS (
  SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset,
         arg_min("timestamp", "offset") AS first_time, arg_max("timestamp", "offset") AS last_time
  FROM marked GROUP BY "partition", run)
SELECT "partition", first_offset, last_offset, last_offset - first_offset + 1 AS messages,
       coalesce(first_offset - lag(last_offset) OVER (PARTITION BY "partition" ORDER BY first_offset) - 1, 0) AS missing_before,
       timezone('UTC', first_time) AS first_time, timezone('UTC', last_time) AS last_time
FROM runs
"""
