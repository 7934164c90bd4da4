"""Jobs over the visitor topic (the ``visitor_messages`` table).

Visits are the messages of topic ``apache_access_logs``: time = message
timestamp, visitor id = value as text (empty is an id, null is no visit).
Re-delivered copies change no distinct count, so the counting jobs do not
deduplicate them first.

The ``*_SQL`` constants state, in DuckDB SQL, what the exact jobs return;
``{length}``, ``{slide}`` and similar fields are filled in by the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import lateness, recount
from footfall.operators import windows as W
from footfall.scopes import SCOPES, scope
from footfall.session import fresh_folder
from footfall.sources import tables, topic

# Defaults of the parameterised jobs.
DEFAULT_AS_OF = dt.datetime(2025, 6, 3, 12, 34, 56)
DEFAULT_FROM = dt.datetime(2025, 6, 3, 0, 0, 0)
DEFAULT_TO = dt.datetime(2025, 6, 4, 0, 0, 0)

# --- Reference SQL -----------------------------------------------------------
_VISITS_CTE = """visits AS (
  SELECT "timestamp" AS ts, decode(value) AS visitor_id FROM visitor_messages
  WHERE topic = 'apache_access_logs' AND value IS NOT NULL)"""

TOPIC_RECORDS_SQL = """SELECT DISTINCT ON ("partition", "offset") "partition", "offset",
       "timestamp"::TIMESTAMP AS "timestamp", decode(key) AS key, decode(value) AS value
FROM visitor_messages WHERE topic = 'apache_access_logs'"""

DISTINCT_VISITORS_SQL = f"""WITH {_VISITS_CTE}
SELECT count(DISTINCT visitor_id)::BIGINT AS unq_count FROM visits"""

WINDOW_ASSIGNMENTS_SQL = f"""WITH {_VISITS_CTE},
w AS (SELECT (epoch_us(ts) // ({{slide}}::BIGINT * 1000000) + k) * {{slide}} AS end_s, ts, visitor_id
      FROM visits, range(1, {{length}} // {{slide}} + 1) r(k))
SELECT make_timestamp((end_s - {{length}}) * 1000000) AS window_start, make_timestamp(end_s * 1000000) AS window_end,
       ts::TIMESTAMP AS ts, visitor_id FROM w"""

VISITORS_PER_WINDOW_SQL = f"""WITH {_VISITS_CTE},
w AS (SELECT (epoch_us(ts) // ({{slide}}::BIGINT * 1000000) + k) * {{slide}} AS end_s, visitor_id
      FROM visits, range(1, {{length}} // {{slide}} + 1) r(k))
SELECT make_timestamp((end_s - {{length}}) * 1000000) AS window_start, make_timestamp(end_s * 1000000) AS window_end,
       count(DISTINCT visitor_id)::BIGINT AS unq_count
FROM w GROUP BY end_s"""

# Windows a stream has closed by the end of the input: those ending at or
# before the greatest visit time (a watermark delay of 0).
CLOSED_VISITORS_PER_WINDOW_SQL = f"""WITH {_VISITS_CTE},
w AS (SELECT (epoch_us(ts) // ({{slide}}::BIGINT * 1000000) + k) * {{slide}} AS end_s, visitor_id
      FROM visits, range(1, {{length}} // {{slide}} + 1) r(k))
SELECT make_timestamp((end_s - {{length}}) * 1000000) AS window_start, make_timestamp(end_s * 1000000) AS window_end,
       count(DISTINCT visitor_id)::BIGINT AS unq_count
FROM w WHERE end_s * 1000000 <= (SELECT max(epoch_us(ts)) FROM visits) GROUP BY end_s"""

LATEST_EXACT_COUNTS_SQL = f"""WITH {_VISITS_CTE},
s(id, scope, length_s, slide_s) AS (VALUES (1, 'last 5 seconds', 5, 1), (2, 'last 1 minute', 60, 5),
  (3, 'last 5 minutes', 300, 60), (4, 'last 30 minutes', 1800, 60), (5, 'last 1 hour', 3600, 300),
  (6, 'last 1 day', 86400, 3600)),
t AS (SELECT id, scope, length_s::BIGINT AS length_s, ({{as_of_s}}::BIGINT // slide_s) * slide_s AS tick FROM s)
SELECT t.id::BIGINT AS id, t.scope,
       (SELECT count(DISTINCT visitor_id) FROM visits
        WHERE epoch_us(ts) >= (t.tick - t.length_s) * 1000000 AND epoch_us(ts) < t.tick * 1000000)::BIGINT AS unq_count,
       make_timestamp(t.tick * 1000000) AS window_end
FROM t"""

LATE_MESSAGES_SQL = """WITH m AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp" AS ts
  FROM visitor_messages WHERE topic = 'apache_access_logs'),
h AS (SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM m)
SELECT "partition", "offset", ts::TIMESTAMP AS "timestamp", (epoch_us(high) - epoch_us(ts)) / 1e6 AS behind_seconds
FROM h WHERE epoch_us(ts) < epoch_us(high) - {delay_us}"""


PUBLISHED_COUNTS_AUDIT_SQL = f"""WITH {_VISITS_CTE},
s(scope, length_s) AS (VALUES ('last 5 seconds', 5), ('last 1 minute', 60), ('last 5 minutes', 300),
  ('last 30 minutes', 1800), ('last 1 hour', 3600), ('last 1 day', 86400)),
p AS (SELECT scope, length_s, window_end, arg_max(unq_count, (emitted_at, update_id)) AS published_count
      FROM count_updates JOIN s USING (scope) WHERE unq_count IS NOT NULL GROUP BY ALL)
SELECT p.scope, p.window_end::TIMESTAMP AS window_end, any_value(published_count) AS published_count,
       count(DISTINCT visitor_id)::BIGINT AS exact_count
FROM p LEFT JOIN visits v ON v.ts < p.window_end AND v.ts >= p.window_end - to_seconds(length_s)
GROUP BY p.scope, p.window_end"""


# --- Jobs --------------------------------------------------------------------

def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records of the visitor topic (key and value still bytes)."""
    return topic.read_topic(spark, folder=tables.table_path(tables_dir, "visitor_messages"))


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits ``(ts, visitor_id)`` of the visitor topic."""
    return topic.visits(topic_messages(spark, tables_dir))


def visitor_topic_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as a table, once per stored record: partition, offset, timestamp, key, value."""
    return topic.decode_messages(topic.distinct_records(topic_messages(spark, tables_dir)))


def visitor_topic_write(spark: SparkSession, tables_dir: str, to_topic: str = topic.VISITOR_TOPIC) -> DataFrame:
    """Copies the stored visitor messages to an empty topic, each record once, and reads them back as text."""
    folder = fresh_folder(spark, "topic")
    stored = topic.read_topic(spark, folder=tables.table_path(tables_dir, "visitor_messages"))
    topic.copy_records(topic.distinct_records(stored), to_topic, folder)
    written = topic.decode_messages(topic.read_topic(spark, topic=to_topic, folder=folder))
    return written.select(F.lit(to_topic).alias("topic"), "partition", "offset", "key", "value")


def count_visitors_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors over all visits (0 when there are none)."""
    return visits(spark, tables_dir).agg(F.count_distinct("visitor_id").alias("unq_count"))


def count_visitors_approx(spark: SparkSession, tables_dir: str, rsd: float = W.DEFAULT_RSD) -> DataFrame:
    """Estimated distinct visitors over all visits, HyperLogLog++ at ``rsd``."""
    return visits(spark, tables_dir).agg(F.approx_count_distinct("visitor_id", rsd).alias("unq_count"))


def sliding_window(spark: SparkSession, tables_dir: str, length_s: int = 1800, slide_s: int = 60) -> DataFrame:
    """Every visit once per sliding window containing it: window_start, window_end, ts, visitor_id."""
    return W.assign_windows(visits(spark, tables_dir), length_s, slide_s)


def visitors_per_window(spark: SparkSession, tables_dir: str, label: str, exact: bool | None = None) -> DataFrame:
    """Per-window counts of one named scope."""
    return W.unique_visitors(visits(spark, tables_dir), scope(label), exact=exact)


def visitors_last_5_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors_per_window(spark, tables_dir, "last 5 seconds")


def visitors_last_1_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors_per_window(spark, tables_dir, "last 1 minute")


def visitors_last_5_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors_per_window(spark, tables_dir, "last 5 minutes")


def visitors_last_30_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors_per_window(spark, tables_dir, "last 30 minutes")


def visitors_last_1_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors_per_window(spark, tables_dir, "last 1 hour")


def visitors_last_1_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors_per_window(spark, tables_dir, "last 1 day")


def visitors_last_1_hour_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact counts of the hour scope, the yardstick for its estimate."""
    return visitors_per_window(spark, tables_dir, "last 1 hour", exact=True)


def visitors_last_1_day_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact counts of the day scope, the yardstick for its estimate."""
    return visitors_per_window(spark, tables_dir, "last 1 day", exact=True)


def visitors_custom_window(spark: SparkSession, tables_dir: str, length_s: int = 600, slide_s: int = 30) -> DataFrame:
    """Exact counts for any window length and slide (the slide must divide the length)."""
    return W.unique_visitors_exact(visits(spark, tables_dir), length_s, slide_s)


def visitors_all_scopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six scopes from one input, labelled by scope."""
    return W.unique_visitors_all_scopes(visits(spark, tables_dir), SCOPES)


def visitors_every_tick(spark: SparkSession, tables_dir: str, from_ts=DEFAULT_FROM, to_ts=DEFAULT_TO) -> DataFrame:
    """A count at every tick of every scope in ``[from_ts, to_ts]``, zeros included."""
    return W.every_tick(spark, visits(spark, tables_dir), from_ts, to_ts, SCOPES)


def approx_error_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated against exact counts per window of the hour and day scopes.

    Columns: scope, window_end, exact_count, approx_count, rel_error.
    """
    v = visits(spark, tables_dir)
    parts = []
    for label in ("last 1 hour", "last 1 day"):
        s = scope(label)
        exact = W.unique_visitors_exact(v, s.length_s, s.slide_s).select("window_end", F.col("unq_count").alias("exact_count"))
        approx = W.unique_visitors_approx(v, s.length_s, s.slide_s).select("window_end", F.col("unq_count").alias("approx_count"))
        parts.append(exact.join(approx, "window_end", "inner").select(
            F.lit(label).alias("scope"), "window_end", "exact_count", "approx_count",
            ((F.col("approx_count") - F.col("exact_count")) / F.col("exact_count")).cast("double").alias("rel_error")))
    return parts[0].unionByName(parts[1])


def published_counts_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last count published for each scope and tick, and the exact one by the visitor topic as it is now.

    They differ where messages came late or a counting job was down.
    Columns: scope, window_end, published_count, exact_count.
    """
    updates = tables.read_count_updates(spark, tables.table_path(tables_dir, "count_updates"))
    length = F.coalesce(*(F.when(F.col("scope") == s.label, F.lit(s.length_s)) for s in SCOPES))
    published = (updates.withColumn("length_s", length).where("length_s IS NOT NULL AND unq_count IS NOT NULL")
                 .groupBy("scope", "length_s", "window_end").agg(F.max(F.struct("emitted_at", "update_id", "unq_count")).alias("last"))
                 .select("scope", "length_s", "window_end", F.col("last.unq_count").alias("published_count")))
    return recount.with_exact_counts(published, visits(spark, tables_dir), tuple(s.length_s for s in SCOPES)).drop("length_s")


def latest_visitor_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The six-row table as of an instant, each scope at its own latest tick (hour and day estimated)."""
    return W.latest_counts(visits(spark, tables_dir), as_of, SCOPES)


def latest_visitor_counts_exact(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """As :func:`latest_visitor_counts`, every scope counted exactly."""
    return W.latest_counts(visits(spark, tables_dir), as_of, SCOPES, exact=True)


def late_messages(spark: SparkSession, tables_dir: str, delay_s: float = 10) -> DataFrame:
    """Messages whose timestamp lags the greatest earlier timestamp of their partition by more than ``delay_s``."""
    records = topic.distinct_records(topic_messages(spark, tables_dir)).select("partition", "offset", "timestamp")
    return (lateness.behind(records, ["partition"], "offset", "timestamp", delay_s)
            .select("partition", "offset", "timestamp", "behind_seconds"))
