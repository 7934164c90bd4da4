"""Streaming jobs over the stored tables, run to completion.

Each job reads its table as a stream (as files landing in a folder), runs
with the ``availableNow`` trigger until everything that has arrived is
processed, and returns what its sink holds. Checkpoints and outputs go to a
new folder under the session's checkpoint folder, or to ``run_dir``; running
again with the same ``run_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.windows import DEFAULT_RSD
from footfall.scopes import SCOPES, scope
from footfall.session import fresh_folder
from footfall.sources import counts_store, log_chunks, tables, topic
from footfall.streaming import counts as SC
from footfall.streaming import ingest as SI
from footfall.streaming import pages, runner, service
from footfall.streaming import windows as SW


def stream_path(tables_dir: str, name: str) -> str:
    """A path a file stream can watch for table ``name``: its folder, or the single file.

    The last letter is written as a one-letter glob class, which matches
    the table whether it is a folder of part files or one file.
    """
    path = tables.table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def _run_dir(spark: SparkSession, run_dir: str | None, name: str) -> str:
    return run_dir or fresh_folder(spark, name)


def topic_visits_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Visits from the visitor topic read as a stream from its first offset."""
    messages = topic.stream_topic(spark, folder=stream_path(tables_dir, "visitor_messages"),
                                  max_files_per_trigger=max_files_per_trigger)
    return topic.visits(messages)


def scan_log_lines(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Restores log files as plain text and reads every line from them as a stream of files.

    A plain read of the same files must find as many lines.
    """
    run = _run_dir(spark, run_dir, "log-files")
    chunks = spark.read.schema(log_chunks.CHUNKS).parquet(tables.table_path(tables_dir, "access_log_files"))
    log_chunks.restore_log_files(chunks, f"{run}/text")
    runner.run(runner.to_folder(tables.stream_log_text(spark, f"{run}/text").select("line"), f"{run}/lines", f"{run}/checkpoint"))
    streamed = spark.read.schema("line string").parquet(f"{run}/lines")
    if tables.read_log_text(spark, f"{run}/text").count() != streamed.count():
        raise ValueError("the stream and the table of the same log files differ")
    return streamed


def ingest_access_logs_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The log ingest as a checkpointed stream; returns the messages in the message folder."""
    run = _run_dir(spark, run_dir, "ingest-stream")
    lines = tables.stream_access_lines(spark, stream_path(tables_dir, "access_lines"))
    runner.run(SI.ingest(lines, f"{run}/checkpoint", out_dir=f"{run}/messages"))
    return spark.read.parquet(f"{run}/messages").select("topic", "key", "value")


def access_records_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Parses arriving log lines into an access-records table; returns the table."""
    run = _run_dir(spark, run_dir, "records-stream")
    lines = tables.stream_access_lines(spark, stream_path(tables_dir, "access_lines"))
    runner.run(SI.access_records(lines, f"{run}/checkpoint", f"{run}/records"))
    return spark.read.parquet(f"{run}/records")


def scope_stream(spark: SparkSession, tables_dir: str, label: str, delay_s: float = 0,
                 run_dir: str | None = None, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Closed windows of one scope from the visitor topic: window_start, window_end, unq_count."""
    run = _run_dir(spark, run_dir, "scope-stream")
    visits = SW.with_watermark(topic_visits_stream(spark, tables_dir), delay_s)
    counts = SW.windowed_counts(visits, scope(label), rsd)
    runner.run(runner.to_folder(counts, f"{run}/counts", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/counts").select("window_start", "window_end", "unq_count")


def visitors_last_5_seconds_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope_stream(spark, tables_dir, "last 5 seconds")


def visitors_last_1_minute_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope_stream(spark, tables_dir, "last 1 minute")


def visitors_last_5_minutes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope_stream(spark, tables_dir, "last 5 minutes")


def visitors_last_30_minutes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope_stream(spark, tables_dir, "last 30 minutes")


def visitors_last_1_hour_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope_stream(spark, tables_dir, "last 1 hour")


def visitors_last_1_day_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope_stream(spark, tables_dir, "last 1 day")


def visitors_all_scopes_stream(spark: SparkSession, tables_dir: str, delay_s: float = 0,
                               run_dir: str | None = None) -> DataFrame:
    """One streaming query counting all six scopes; returns the closed windows, labelled."""
    run = _run_dir(spark, run_dir, "all-scopes-stream")
    counts = SW.all_scopes_counts(topic_visits_stream(spark, tables_dir), SCOPES, delay_s)
    runner.run(runner.to_folder(counts, f"{run}/counts", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/counts").select("scope", "window_start", "window_end", "unq_count")


def visitors_every_tick_stream(spark: SparkSession, tables_dir: str, delay_s: float = 0, run_dir: str | None = None) -> DataFrame:
    """A count at every tick of every scope that the visitor topic closes, zeros included."""
    run = _run_dir(spark, run_dir, "every-tick-stream")
    counts = SW.every_tick_counts(topic_visits_stream(spark, tables_dir), SCOPES, delay_s)
    runner.run(runner.to_folder(counts, f"{run}/counts", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/counts")


def visitors_by_log_time_stream(spark: SparkSession, tables_dir: str, delay_s: float = 600,
                                run_dir: str | None = None) -> DataFrame:
    """All six scopes from arriving log files, windowed by parsed log time behind a watermark.

    Two chained streams: the first parses arriving lines into a visits
    folder, the second counts every scope from that folder, so each line is
    parsed once rather than once per scope.
    """
    run = _run_dir(spark, run_dir, "log-time-stream")
    lines = tables.stream_access_lines(spark, stream_path(tables_dir, "access_lines"))
    runner.run(SI.log_visits(lines, f"{run}/visits-checkpoint", f"{run}/visits"))
    visits = spark.readStream.schema("ts timestamp, visitor_id string").parquet(f"{run}/visits")
    counts = SW.all_scopes_counts(visits, SCOPES, delay_s)
    runner.run(runner.to_folder(counts, f"{run}/counts", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/counts").select("scope", "window_start", "window_end", "unq_count")


def top_pages_live(spark: SparkSession, tables_dir: str, delay_s: int = 600, run_dir: str | None = None) -> DataFrame:
    """The ten pages with the most visitors in the last 5 minutes, at every minute that arriving log lines close."""
    run = _run_dir(spark, run_dir, "top-pages")
    lines = tables.stream_access_lines(spark, stream_path(tables_dir, "access_lines"))
    runner.run(pages.maintain_top_pages(lines, f"{run}/ranking", f"{run}/checkpoint", delay_s=delay_s))
    return pages.read_top_pages(spark, f"{run}/ranking")


def counts_table_update_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Applies count_updates arriving as a stream to the counts table; returns the table."""
    run = _run_dir(spark, run_dir, "counts-update-stream")
    table_dir = f"{run}/visit_counts"
    counts_store.seed_counts(tables.read_visit_counts(spark, tables.table_path(tables_dir, "visit_counts")), table_dir)
    updates = tables.stream_count_updates(spark, stream_path(tables_dir, "count_updates"))
    runner.run(SC.apply_update_stream(updates, table_dir, f"{run}/checkpoint"))
    return counts_store.read_counts(spark, table_dir)


def maintain_visitor_counts_stream(spark: SparkSession, tables_dir: str, delay_s: float = 0,
                                   run_dir: str | None = None) -> DataFrame:
    """Keeps the counts table current from the visitor topic; returns the table after the run."""
    run = _run_dir(spark, run_dir, "maintain-counts-stream")
    table_dir = f"{run}/visit_counts"
    counts_store.seed_counts(tables.read_visit_counts(spark, tables.table_path(tables_dir, "visit_counts")), table_dir)
    runner.run(SC.maintain_counts(topic_visits_stream(spark, tables_dir), table_dir, f"{run}/checkpoint",
                                  SCOPES, delay_s))
    return counts_store.read_counts(spark, table_dir)


def live_visitor_counts_service(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Runs the counting service over the visitor topic and other jobs' updates; returns the table that it keeps."""
    run = _run_dir(spark, run_dir, "counts-service")
    table_dir = f"{run}/visit_counts"
    counts_store.seed_counts(tables.read_visit_counts(spark, tables.table_path(tables_dir, "visit_counts")), table_dir)
    updates = tables.stream_count_updates(spark, stream_path(tables_dir, "count_updates"))
    service.wait(service.start_service(topic_visits_stream(spark, tables_dir), updates, table_dir, run, triggers={}))
    return counts_store.read_counts(spark, table_dir)
