"""Streaming ingest: log files arriving in a folder, parsed as they land.

These are stateless, so each micro-batch is one pipelined stage from the
file scan to the sink; the checkpoint records which files were read and the
folder sink commits each batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.operators import parse as P
from footfall.sources import topic
from footfall.streaming import runner


def visitor_messages(lines: DataFrame, keyed: bool = False) -> DataFrame:
    """Visitor messages (topic, key, value) of arriving lines; null and unparseable lines are dropped."""
    records = P.with_fields(P.drop_null_lines(lines)).where("parsed")
    return topic.encode_messages(P.with_visitor_id(records), keyed=keyed)


def ingest(lines: DataFrame, checkpoint: str, out_dir: str | None = None,
           kafka_options: dict[str, str] | None = None, keyed: bool = False,
           trigger: str | None = None) -> StreamingQuery:
    """Publishes a visitor message per parsed line to the topic, or appends it to ``out_dir``."""
    messages = visitor_messages(lines, keyed)
    if kafka_options:
        return runner.to_topic(messages, kafka_options, checkpoint, trigger)
    return runner.to_folder(messages, out_dir, checkpoint, trigger=trigger)


def log_visits(lines: DataFrame, checkpoint: str, out_dir: str, trigger: str | None = None) -> StreamingQuery:
    """Appends the visits ``(ts, visitor_id)`` of arriving lines, timed by parsed log time, to ``out_dir``.

    Counting streams that need several scopes read this folder instead of
    the raw lines, so each line is parsed once however many scopes follow.
    """
    return runner.to_folder(P.visits_by_log_time(lines), out_dir, checkpoint, trigger=trigger)


def access_records(lines: DataFrame, checkpoint: str, out_dir: str, keep: tuple[str, ...] = ("log_file", "line_no"),
                   trigger: str | None = None) -> StreamingQuery:
    """Appends the parsed records of arriving lines (months numeric or named) to ``out_dir``."""
    records = P.parse_access_log(lines, keep=keep, month_names=True)
    return runner.to_folder(records, out_dir, checkpoint, trigger=trigger)
