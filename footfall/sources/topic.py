"""The visitor topic: reading and publishing visitor messages.

A message source (Kafka) is used when connection options are given;
otherwise a folder of Parquet files with the same schema stands in for the
topic. Both give the same columns, so everything downstream is shared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.tables import TOPIC_SCHEMA

# The topic the ingest publishes to and the counting jobs subscribe to.
VISITOR_TOPIC = "apache_access_logs"
# The constant message key of the ingest.
VISITOR_KEY = "unique_visitors"


def read_topic(spark: SparkSession, *, topic: str = VISITOR_TOPIC, folder: str | None = None,
               kafka_options: dict[str, str] | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Batch read of one topic: every stored record of ``topic``.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) the Kafka
    source is used; otherwise ``folder`` holds the records as Parquet. The
    topic filter is pushed into the Parquet scan.
    """
    if kafka_options:
        return (spark.read.format("kafka").options(**kafka_options)
                .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return spark.read.schema(TOPIC_SCHEMA).parquet(folder).where(F.col("topic") == topic)


def stream_topic(spark: SparkSession, *, topic: str = VISITOR_TOPIC, folder: str | None = None,
                 kafka_options: dict[str, str] | None = None, starting_offsets: str = "earliest",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one topic from its first offset (or ``starting_offsets``).

    Offsets are tracked by the query's checkpoint, so a restart resumes where
    the last committed micro-batch ended; ``starting_offsets`` only applies to
    the first start.
    """
    if kafka_options:
        return (spark.readStream.format("kafka").options(**kafka_options)
                .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).where(F.col("topic") == topic)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text (null stays null, nothing trimmed)."""
    return messages.select(
        "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per stored record: re-delivered copies share (topic, partition, offset)."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def visits(messages: DataFrame) -> DataFrame:
    """Visits ``(ts, visitor_id)`` from visitor messages.

    The time is the message timestamp; the visitor id is the value as text,
    compared exactly; an empty value is an id and a null value is no visit.
    The key is ignored.
    """
    return (messages.where(F.col("value").isNotNull())
            .select(F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("visitor_id")))


def encode_messages(visitor_ids: DataFrame, id_col: str = "visitor_id", keyed: bool = False,
                    topic: str = VISITOR_TOPIC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Visitor messages ``(topic, key, value)``: the constant key, or the id itself when ``keyed``.

    Keying by visitor id spreads messages over topic partitions; counts are
    the same either way.
    """
    value: Column = F.col(id_col)
    key = value if keyed else F.lit(VISITOR_KEY)
    return visitor_ids.select(*keep, F.lit(topic).alias("topic"), key.alias("key"), value.alias("value"))


def copy_records(messages: DataFrame, topic: str, folder: str) -> None:
    """Writes whole records to the message folder of ``topic``; each gets a new place, as on a topic."""
    place = F.monotonically_increasing_id()  # the task in the upper bits, the row within it in the lower 33
    moved = messages.withColumns({"topic": F.lit(topic), "partition": F.shiftright(place, 33).cast("int"),
                                  "offset": place.bitwiseAND(F.lit((1 << 33) - 1))})
    moved.select(TOPIC_SCHEMA.names).write.mode("error").parquet(folder)


def publish(messages: DataFrame, *, folder: str | None = None, kafka_options: dict[str, str] | None = None,
            mode: str = "append") -> None:
    """Publish ``(topic, key, value)`` messages to the topic they name, or append them to a folder."""
    if kafka_options:
        (messages.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
         .write.format("kafka").options(**kafka_options).save())
        return
    messages.write.mode(mode).parquet(folder)
