"""The payment topic: stream source, record codec and message ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.payloads import encode_record
from cardlens.operators.normalize import MESSAGE_KEY, decode_messages, row_ids
from cardlens.schema import MESSAGE_SCHEMA, RECORD_FIELDS

MESSAGE_COLUMNS = ["topic", "part_no", "msg_offset", "msg_time", "msg_key", "value"]


def from_kafka(frame: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the message layout used here."""
    return frame.select(
        F.col("topic"),
        F.col("partition").alias("part_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def stream_source(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    topic: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the payment topic as a streaming DataFrame.

    ``fmt="kafka"`` subscribes to ``topic`` (pass ``kafka.bootstrap.servers`` in
    ``options``) from the earliest offset. Any file format instead reads landed
    message files under ``path`` (a folder or glob) with the message schema.
    Positions reached are recorded by the query's checkpoint, so a restart
    continues where the last run stopped. No payload is parsed here.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", topic).option("startingOffsets", "earliest")
        return from_kafka(reader.options(**opts).load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**opts)
    return reader.format(fmt).load(path).select(*MESSAGE_COLUMNS)


def decode_records(messages: DataFrame) -> DataFrame:
    """Typed records, one per distinct (topic, part_no, msg_offset), with ``corrupt``."""
    return decode_messages(messages).select(
        "topic", "part_no", "msg_offset", "msg_time", "value", *RECORD_FIELDS, "corrupt"
    )


def encode_records(records: DataFrame, key: str = "1") -> DataFrame:
    """Input-topic messages (``key``, ``value``) that decode back to the same records."""
    return records.select(F.lit(key).alias("key"), encode_record().alias("value"))


def message_ids(messages: DataFrame) -> DataFrame:
    """A unique positive id per distinct message (the topic has no single-column key)."""
    distinct = messages.dropDuplicates(MESSAGE_KEY)
    return distinct.select("part_no", "msg_offset", row_ids(distinct).alias("id"))


def collapse_deliveries(messages: DataFrame) -> DataFrame:
    """One row per distinct message with the number of times it was delivered."""
    return messages.groupBy(*MESSAGE_KEY).agg(
        F.first("msg_time").alias("msg_time"),
        F.first("value").alias("value"),
        F.count(F.lit(1)).alias("deliveries"),
    )
