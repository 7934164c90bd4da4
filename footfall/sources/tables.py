"""Readers for the stored tables, always with fixed schemas.

Schemas are declared, never inferred, so a batch read and a file stream over
the same folder agree, and Parquet scans only read the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw log lines as a shipper reads them: file, 1-based line number, text.
ACCESS_LINES_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# A message topic as a message source returns it.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The counts table: one row per scope, as last written.
VISIT_COUNTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("scope", T.StringType()),
    T.StructField("unq_count", T.LongType()),
    T.StructField("last_update_date", T.TimestampType()),
])

# Scope counts emitted by counting jobs.
COUNT_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("scope", T.StringType()),
    T.StructField("unq_count", T.LongType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("emitted_at", T.TimestampType()),
])

# Plain text lines, as ``spark.read.text`` gives them.
TEXT_LINES_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_access_lines(spark: SparkSession, path: str, tasks: int | None = None) -> DataFrame:
    """Raw log lines. ``tasks`` deals them over so many tasks, for a few files that can't be split."""
    lines = spark.read.schema(ACCESS_LINES_SCHEMA).parquet(path)
    return lines.repartition(tasks) if tasks else lines


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Messages stored with the message-source schema (key and value as bytes)."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_visit_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VISIT_COUNTS_SCHEMA).parquet(path)


def read_count_updates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COUNT_UPDATES_SCHEMA).parquet(path)


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Log files as plain text, one row per line, in a single ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def stream_access_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log-line files arriving in folder ``path``, as a stream with the fixed schema."""
    reader = spark.readStream.schema(ACCESS_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_log_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Plain-text log files arriving in folder ``path``, one row per line."""
    reader = spark.readStream.schema(TEXT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).withColumnRenamed("value", "line")


def stream_count_updates(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(COUNT_UPDATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
