"""Jobs over raw access-log lines (the ``access_lines`` table).

Each job takes a SparkSession and the folder holding the tables, and returns
a DataFrame. Jobs that publish or quarantine also write their outputs under
the session's checkpoint folder (or a folder you pass).

The ``*_SQL`` constants state, in DuckDB SQL over the same tables, what the
exact jobs return; the test suite compares each job with its statement.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators import lateness
from footfall.operators import parse as P
from footfall.operators import windows as W
from footfall.scopes import SCOPES, scope
from footfall.session import fresh_folder
from footfall.sources import tables, topic

# --- Reference SQL -----------------------------------------------------------
# The line pattern, the nine groups by name, and the log time rebuilt from its
# digits with carried-over fields. ``{named}`` selects month names.
_PATTERN_SQL = (r'''(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" '''
                r'''(\d{3}) (\S+) "(.*?)" "(.*?)"''').replace("'", "''")

_GROUPS_CTE = f"""
g AS (
  SELECT log_file, line_no, line,
         coalesce(regexp_matches(line, '{_PATTERN_SQL}'), false) AS parsed,
         regexp_extract(line, '{_PATTERN_SQL}',
           ['client_ip', 'client_identity', 'remote_user', 'time_text', 'request', 'status',
            'bytes_sent', 'referer', 'user_agent']) AS f
  FROM access_lines
),
r AS (
  SELECT log_file, line_no, line, parsed,
         nullif(f.client_ip, '') AS client_ip, f.client_identity AS client_identity,
         f.remote_user AS remote_user, f.time_text AS time_text, f.request AS request,
         f.status AS status, f.bytes_sent AS bytes_sent, f.referer AS referer, f.user_agent AS user_agent,
         CASE WHEN length(f.time_text) = 28 THEN 1 ELSE 0 END AS sh
  FROM g
)"""


def _time_sql(named: bool) -> str:
    months = "|Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec" if named else ""
    shift = "sh" if named else "0"
    month = ("CASE WHEN length(time_text) = 28 THEN list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug',"
             "'Sep','Oct','Nov','Dec'], substr(time_text, 5, 3)) ELSE try_cast(substr(time_text, 5, 2) AS INT) END"
             if named else "try_cast(substr(time_text, 5, 2) AS INT)")

    def d(pos: int, n: int) -> str:
        return f"try_cast(substr(time_text, {pos} + {shift}, {n}) AS BIGINT)"
    return f"""CASE WHEN regexp_full_match(time_text, '\\[\\d{{2}}/(\\d{{2}}{months})/\\d{{4}}:\\d{{2}}:\\d{{2}}:\\d{{2}} [+-]\\d{{4}}\\]')
        AND {d(23, 2)} <= 23 AND {d(25, 2)} <= 59
   THEN make_timestamp(CAST(
        (epoch(make_date(CAST({d(8, 4)} AS INT), 1, 1) + to_months(CAST({month} AS INT) - 1)
               + to_days(CAST(try_cast(substr(time_text, 2, 2) AS INT) - 1 AS INT)))
         + {d(13, 2)} * 3600 + {d(16, 2)} * 60 + {d(19, 2)}
         - CASE WHEN substr(time_text, 22 + {shift}, 1) = '-' THEN -1 ELSE 1 END
           * ({d(23, 2)} * 3600 + {d(25, 2)} * 60)) AS BIGINT) * 1000000) END"""


_LOG_TIME_NUMERIC_SQL = _time_sql(False)
_LOG_TIME_NAMED_SQL = _time_sql(True)

PARSED_RECORDS_SQL = f"""WITH {_GROUPS_CTE}
SELECT log_file, line_no, client_ip, client_identity, remote_user, {_LOG_TIME_NUMERIC_SQL} AS log_time,
       request, status, bytes_sent, referer, user_agent
FROM r WHERE parsed"""

PARSED_RECORDS_WITH_MONTH_NAMES_SQL = f"""WITH {_GROUPS_CTE}
SELECT log_file, line_no, client_ip, client_identity, remote_user, {_LOG_TIME_NAMED_SQL} AS log_time,
       request, status, bytes_sent, referer, user_agent
FROM r WHERE parsed"""

PARSED_OR_BLANK_RECORDS_SQL = f"""WITH {_GROUPS_CTE}
SELECT log_file, line_no,
       CASE WHEN parsed THEN client_ip ELSE '' END AS client_ip,
       coalesce(client_identity, '') AS client_identity, coalesce(remote_user, '') AS remote_user,
       CASE WHEN parsed THEN {_LOG_TIME_NUMERIC_SQL} END AS log_time,
       coalesce(request, '') AS request, coalesce(status, '') AS status, coalesce(bytes_sent, '') AS bytes_sent,
       coalesce(referer, '') AS referer, coalesce(user_agent, '') AS user_agent, parsed
FROM r WHERE line IS NOT NULL"""

VISITOR_IDS_SQL = f"""WITH {_GROUPS_CTE}
SELECT log_file, line_no, coalesce(client_ip, 'null') || remote_user || user_agent AS visitor_id
FROM r WHERE parsed"""

VISITOR_IDS_WITH_SEPARATOR_SQL = f"""WITH {_GROUPS_CTE}
SELECT log_file, line_no, coalesce(client_ip, 'null') || ' ' || remote_user || ' ' || user_agent AS visitor_id
FROM r WHERE parsed"""

LOG_TIMES_SQL = f"""WITH {_GROUPS_CTE}
SELECT log_file, line_no, time_text, {_LOG_TIME_NUMERIC_SQL} AS log_time FROM r WHERE parsed"""

LOG_TIMES_WITH_MONTH_NAMES_SQL = f"""WITH {_GROUPS_CTE}
SELECT log_file, line_no, time_text, {_LOG_TIME_NAMED_SQL} AS log_time FROM r WHERE parsed"""

REQUEST_PARTS_SQL = f"""WITH {_GROUPS_CTE},
s AS (SELECT log_file, line_no, request, rtrim(request, ' ') AS t FROM r WHERE parsed),
p AS (SELECT *, CASE WHEN t = '' THEN [] ELSE string_split(t, ' ') END AS parts FROM s)
SELECT log_file, line_no, request,
       CASE WHEN len(parts) = 3 THEN parts[1] END AS method,
       CASE WHEN len(parts) = 3 THEN parts[2] END AS uri,
       CASE WHEN len(parts) = 3 THEN parts[3] END AS protocol
FROM p"""

DEDUPLICATED_LINES_SQL = """SELECT log_file, line_no, any_value(line) AS line
FROM access_lines GROUP BY log_file, line_no"""

QUARANTINED_LINES_SQL = f"""WITH {_GROUPS_CTE}
SELECT log_file, line_no, line, CASE WHEN line IS NULL THEN 'null_line' ELSE 'no_match' END AS reason
FROM r WHERE NOT parsed"""

PARSE_OUTCOME_COUNTS_SQL = f"""WITH {_GROUPS_CTE},
o AS (SELECT CASE WHEN line IS NULL THEN 'null_line' WHEN NOT parsed THEN 'no_match'
                  WHEN ({_LOG_TIME_NAMED_SQL}) IS NULL THEN 'no_time'
                  WHEN client_ip IS NULL THEN 'no_ip' ELSE 'ok' END AS outcome FROM r),
k(outcome) AS (VALUES ('null_line'), ('no_match'), ('no_time'), ('no_ip'), ('ok'))
SELECT k.outcome, count(o.outcome)::BIGINT AS lines FROM k LEFT JOIN o USING (outcome) GROUP BY k.outcome"""

ROLLED_OVER_TIMES_SQL = f"""WITH {_GROUPS_CTE},
t AS (SELECT log_file, line_no, time_text, {_LOG_TIME_NUMERIC_SQL} AS log_time,
             try_cast(substr(time_text, 2, 2) AS INT) AS dd, try_cast(substr(time_text, 5, 2) AS INT) AS mo,
             try_cast(substr(time_text, 8, 4) AS INT) AS yy, try_cast(substr(time_text, 13, 2) AS INT) AS hh,
             try_cast(substr(time_text, 16, 2) AS INT) AS mi, try_cast(substr(time_text, 19, 2) AS INT) AS ss
      FROM r WHERE parsed AND regexp_full_match(time_text, '\\[\\d{{2}}/\\d{{2}}/\\d{{4}}:\\d{{2}}:\\d{{2}}:\\d{{2}} [+-]\\d{{4}}\\]'))
SELECT log_file, line_no, time_text, log_time FROM t
WHERE log_time IS NOT NULL AND (mo < 1 OR mo > 12 OR dd < 1
      OR dd > day(last_day(make_date(yy, CASE WHEN mo BETWEEN 1 AND 12 THEN mo ELSE 1 END, 1)))
      OR hh > 23 OR mi > 59 OR ss > 59)"""

VISITOR_ID_COLLISIONS_SQL = f"""WITH {_GROUPS_CTE},
v AS (SELECT coalesce(client_ip, 'null') || remote_user || user_agent AS visitor_id,
             coalesce(client_ip, '') || chr(10) || remote_user || chr(10) || user_agent AS triple
      FROM r WHERE parsed)
SELECT visitor_id, count(DISTINCT triple)::BIGINT AS triples, count(*)::BIGINT AS lines
FROM v GROUP BY visitor_id HAVING count(DISTINCT triple) >= 2"""

LATE_LOG_LINES_SQL = f"""WITH {_GROUPS_CTE},
u AS (SELECT DISTINCT ON (log_file, line_no) log_file, line_no, {_LOG_TIME_NAMED_SQL} AS log_time
      FROM r WHERE parsed),
t AS (SELECT * FROM u WHERE log_time IS NOT NULL),
h AS (SELECT *, max(log_time) OVER (PARTITION BY log_file ORDER BY line_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM t)
SELECT log_file, line_no, log_time, (epoch_us(high) - epoch_us(log_time)) / 1e6 AS behind_seconds
FROM h WHERE epoch_us(log_time) < epoch_us(high) - {{delay_us}}"""

VISITOR_MESSAGES_SQL = f"""WITH {_GROUPS_CTE}
SELECT 'apache_access_logs' AS topic, 'unique_visitors' AS key,
       coalesce(client_ip, 'null') || remote_user || user_agent AS value
FROM r WHERE parsed"""

KEYED_VISITOR_MESSAGES_SQL = f"""WITH {_GROUPS_CTE}
SELECT 'apache_access_logs' AS topic, coalesce(client_ip, 'null') || remote_user || user_agent AS key,
       coalesce(client_ip, 'null') || remote_user || user_agent AS value
FROM r WHERE parsed"""

VISITOR_MESSAGES_ONCE_PER_POSITION_SQL = f"""WITH {_GROUPS_CTE}
SELECT DISTINCT log_file, line_no, 'apache_access_logs' AS topic, 'unique_visitors' AS key,
       coalesce(client_ip, 'null') || remote_user || user_agent AS value
FROM r WHERE parsed"""

# Visits by log time: parsed lines with a time (month names accepted).
_LOG_VISITS_CTE = f"""{_GROUPS_CTE},
lv AS (SELECT {_LOG_TIME_NAMED_SQL} AS ts, coalesce(client_ip, 'null') || remote_user || user_agent AS visitor_id
       FROM r WHERE parsed),
visits AS (SELECT * FROM lv WHERE ts IS NOT NULL)"""

LOG_TIME_VISITORS_LAST_30_MINUTES_SQL = f"""WITH {_LOG_VISITS_CTE},
w AS (SELECT (epoch_us(ts) // 60000000 + k) * 60 AS end_s, visitor_id FROM visits, range(1, 31) r(k))
SELECT make_timestamp((end_s - 1800) * 1000000) AS window_start, make_timestamp(end_s * 1000000) AS window_end,
       count(DISTINCT visitor_id)::BIGINT AS unq_count
FROM w GROUP BY end_s"""


# --- Jobs --------------------------------------------------------------------

def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_access_lines(spark, tables.table_path(tables_dir, "access_lines"))


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that parse as combined-format records: log_file, line_no and the nine fields."""
    return P.parse_access_log(access_lines(spark, tables_dir), keep=("log_file", "line_no"))


def parse_access_log_or_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null line as a record; a line that does not parse is a blank record."""
    return P.parse_access_log_or_blank(access_lines(spark, tables_dir), keep=("log_file", "line_no"))


def visitor_id(spark: SparkSession, tables_dir: str, sep: str = "") -> DataFrame:
    """The visitor id of every parsed line: address (or ``null``), user and agent."""
    df = P.with_fields(access_lines(spark, tables_dir)).where(F.col("parsed"))
    return P.with_visitor_id(df, sep).select("log_file", "line_no", "visitor_id")


def visitor_id_with_separator(spark: SparkSession, tables_dir: str, sep: str = " ") -> DataFrame:
    """Visitor ids joined with a separator, so distinct triples never collide."""
    return visitor_id(spark, tables_dir, sep)


def parse_log_time(spark: SparkSession, tables_dir: str, month_names: bool = False) -> DataFrame:
    """The bracketed time of each parsed line and its UTC instant (numeric months unless ``month_names``)."""
    df = P.with_fields(access_lines(spark, tables_dir), month_names=month_names).where(F.col("parsed"))
    return df.select("log_file", "line_no", "time_text", "log_time")


def parse_log_time_month_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`parse_log_time`, also accepting ``Jan`` .. ``Dec``."""
    return parse_log_time(spark, tables_dir, month_names=True)


def split_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method, URI and protocol of each parsed line's request (null unless three parts)."""
    df = P.with_fields(access_lines(spark, tables_dir)).where(F.col("parsed"))
    return P.with_request_parts(df).select("log_file", "line_no", "request", "method", "uri", "protocol")


def access_lines_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file position; chunks shipped twice are dropped."""
    return P.dedup_positions(access_lines(spark, tables_dir)).select("log_file", "line_no", "line")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes good lines and quarantined lines (with a reason) side by side, in one pass.

    Output folders: ``{out_dir}/reason=good`` holds lines that parse,
    ``reason=null_line`` and ``reason=no_match`` the quarantined ones. Returns
    the quarantined rows: log_file, line_no, line, reason.
    """
    out_dir = out_dir or fresh_folder(spark, "quarantine")
    classified = P.quarantine_reason(access_lines(spark, tables_dir))
    (classified.withColumn("reason", F.coalesce(F.col("reason"), F.lit("good")))
     .write.mode("error").partitionBy("reason").parquet(out_dir))
    stored = spark.read.schema("log_file string, line_no long, line string, reason string").parquet(out_dir)
    return stored.where(F.col("reason") != "good").select("log_file", "line_no", "line", "reason")


def parse_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per parse outcome (null_line, no_match, no_time, no_ip, ok), zeros included."""
    return P.parse_failure_counts(access_lines(spark, tables_dir))


def log_time_rollover_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines whose numeric time had out-of-range fields silently carried over."""
    return P.rollover_times(access_lines(spark, tables_dir))


def visitor_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor ids shared by different (address, user, agent) triples."""
    return P.visitor_id_collisions(access_lines(spark, tables_dir))


def late_log_lines(spark: SparkSession, tables_dir: str, delay_s: float = 60) -> DataFrame:
    """Lines whose log time lags the greatest earlier time of their file by more than ``delay_s``."""
    lines = P.dedup_positions(access_lines(spark, tables_dir))
    timed = (P.with_fields(lines, month_names=True)
             .where(F.col("parsed") & F.col("log_time").isNotNull())
             .select("log_file", "line_no", "log_time"))
    return (lateness.behind(timed, ["log_file"], "line_no", "log_time", delay_s)
            .select("log_file", "line_no", "log_time", "behind_seconds"))


def visitor_messages(lines: DataFrame, keyed: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Visitor messages (topic, key, value) of the lines that parse; others are dropped."""
    records = P.with_fields(P.drop_null_lines(lines)).where(F.col("parsed"))
    return topic.encode_messages(P.with_visitor_id(records), keyed=keyed, keep=keep)


def ingest_access_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       kafka_options: dict[str, str] | None = None, keyed: bool = False) -> DataFrame:
    """Publishes one visitor message per parsed line; returns the messages published.

    Messages go to the visitor topic when ``kafka_options`` are given, else
    to a message folder; the returned frame reads them back from the folder.
    """
    messages = visitor_messages(access_lines(spark, tables_dir), keyed=keyed)
    if kafka_options:
        topic.publish(messages, kafka_options=kafka_options)
        return messages
    out_dir = out_dir or fresh_folder(spark, "visitor-messages")
    topic.publish(messages, folder=out_dir, mode="error")
    return spark.read.parquet(out_dir).select("topic", "key", "value")


def ingest_access_logs_keyed(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             kafka_options: dict[str, str] | None = None) -> DataFrame:
    """The ingest keyed by visitor id, spreading messages over topic partitions."""
    return ingest_access_logs(spark, tables_dir, out_dir, kafka_options, keyed=True)


# Published positions are kept as ranges of lines. None crosses a block, so few are compared with a line.
POSITIONS = "log_file string, block long, first_line long, last_line long, run string"
MESSAGES = "log_file string, line_no long, topic string, key string, value string, run string"
BLOCK_LINES = 4096
POSITION_FILES = 8


def publish_new_positions(lines: DataFrame, out_dir: str) -> DataFrame:
    """Publishes messages for file positions that no earlier run has published; returns all published.

    Each run writes its messages below ``out_dir/messages``, then their
    positions, as ranges, below ``out_dir/positions``. Only runs with positions
    count, so one that failed in between is published again. A run adds as many
    files as it has tasks, however many log files there are.
    """
    spark, run = lines.sparkSession, uuid.uuid4().hex
    block = F.floor(F.col("line_no") / BLOCK_LINES).alias("block")
    fresh = visitor_messages(P.dedup_positions(lines), keep=("log_file", "line_no")).select("*", block)
    known = _stored(spark, POSITIONS, f"{out_dir}/positions").drop("run")
    fresh = fresh.alias("new").join(known.alias("old"), (F.col("new.log_file") == F.col("old.log_file")) & (F.col("new.block") == F.col("old.block"))
                                    & F.col("line_no").between(F.col("first_line"), F.col("last_line")), "left_anti")
    fresh.drop("block").write.parquet(f"{out_dir}/messages/run={run}")

    written = spark.read.schema(MESSAGES).parquet(f"{out_dir}/messages/run={run}").select("log_file", "line_no", block)
    place = F.row_number().over(Window.partitionBy("log_file", "block").orderBy("line_no"))
    ranges = written.withColumn("range", F.col("line_no") - place).groupBy("log_file", "block", "range").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")).drop("range")
    ranges.repartition(POSITION_FILES, "log_file", "block").write.parquet(f"{out_dir}/positions/run={run}")

    runs = _stored(spark, POSITIONS, f"{out_dir}/positions").select("run").distinct()
    messages = _stored(spark, MESSAGES, f"{out_dir}/messages").join(runs, "run", "left_semi")
    return messages.select("log_file", "line_no", "topic", "key", "value")


def _stored(spark: SparkSession, schema: str, folder: str) -> DataFrame:
    """What earlier runs have written to ``folder``, which the first one finds missing."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def ingest_access_logs_exactly_once(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ingest publishing each file position once, across runs and double shipments."""
    out_dir = out_dir or fresh_folder(spark, "visitor-messages-once")
    return publish_new_positions(access_lines(spark, tables_dir), out_dir)


def log_visits(lines: DataFrame) -> DataFrame:
    """Visits ``(ts, visitor_id)`` by parsed log time (month names accepted), untimed lines dropped."""
    return P.visits_by_log_time(lines)


def visitors_by_log_time_last_30_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact unique visitors per 30-minute window, minute by minute, by the lines' own log time."""
    s = scope("last 30 minutes")
    return W.unique_visitors_exact(log_visits(access_lines(spark, tables_dir)), s.length_s, s.slide_s)


def visitors_by_log_time_all_scopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six scopes by log time, for replayable backfills."""
    return W.unique_visitors_all_scopes(log_visits(access_lines(spark, tables_dir)), SCOPES)
