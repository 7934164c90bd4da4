"""Traffic reports from raw access logs: days, pages and visits.

A chunk of lines that was shipped twice counts once. Requests are summed up
per visitor before anything else, so a crawler with much of the traffic is a
few rows per day, page or second by the time rows are grouped by visitor.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.pseudonym import keyed_hash
from footfall.operators import parse as P
from footfall.operators.lateness import prior_max
from footfall.plans.logs import _GROUPS_CTE, _LOG_TIME_NAMED_SQL, REQUEST_PARTS_SQL, access_lines
from footfall.session import materialize

DAY_SECONDS = 86_400
HOUR_SECONDS = 3_600

# --- Reference SQL -----------------------------------------------------------
_REQUESTS_CTE = f"""{_GROUPS_CTE},
q AS (
  SELECT DISTINCT ON (log_file, line_no) log_file, line_no, {_LOG_TIME_NAMED_SQL} AS log_time, status, bytes_sent,
         concat(coalesce(client_ip, 'null'), remote_user, user_agent) AS visitor_id
  FROM r WHERE parsed)"""

DAILY_TRAFFIC_SQL = f"""WITH {_REQUESTS_CTE},
d AS (SELECT log_time::DATE AS day, *, min(log_time::DATE) OVER (PARTITION BY visitor_id) AS first_day
      FROM q WHERE log_time IS NOT NULL)
SELECT day, count(*) AS requests, count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT CASE WHEN day = first_day THEN visitor_id END) AS new_visitors,
       count(*) FILTER (status::INT BETWEEN 400 AND 599) AS errors,
       sum(CASE WHEN regexp_full_match(bytes_sent, '[0-9]{{1,15}}') THEN bytes_sent::BIGINT ELSE 0 END)::BIGINT AS bytes_sent
FROM d GROUP BY day"""

PAGE_VISITORS_SQL = f"""WITH {_REQUESTS_CTE},
p AS (SELECT DISTINCT log_file, line_no, uri FROM ({REQUEST_PARTS_SQL}))
SELECT uri, count(*) AS requests, count(DISTINCT visitor_id) AS visitors
FROM q JOIN p ON q.log_file IS NOT DISTINCT FROM p.log_file AND q.line_no IS NOT DISTINCT FROM p.line_no
GROUP BY uri"""

VISITOR_SESSIONS_SQL = f"""WITH {_REQUESTS_CTE},
s AS (SELECT visitor_id, log_time, coalesce(date_diff('second', lag(log_time) OVER w, log_time) > {{gap}}, true) AS starts
      FROM q WHERE log_time IS NOT NULL WINDOW w AS (PARTITION BY visitor_id ORDER BY log_time)),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY visitor_id ORDER BY log_time RANGE UNBOUNDED PRECEDING) AS session FROM s)
SELECT visitor_id, min(log_time) AS session_start, max(log_time) AS session_end, count(*) AS requests
FROM n GROUP BY visitor_id, session"""

VISITOR_RETENTION_SQL = f"""WITH {_REQUESTS_CTE},
d AS (SELECT DISTINCT visitor_id, log_time::DATE AS day FROM q WHERE log_time IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY visitor_id) AS first_day FROM d)
SELECT first_day, day, count(*) AS visitors FROM f GROUP BY first_day, day"""

_PAGES_CTE = f"""{_REQUESTS_CTE},
u AS (SELECT DISTINCT log_file, line_no, uri AS page FROM ({REQUEST_PARTS_SQL})),
p AS (SELECT q.*, u.page FROM q JOIN u USING (log_file, line_no) WHERE log_time IS NOT NULL)"""

PAGE_TRANSITIONS_SQL = f"""WITH {_PAGES_CTE},
t AS (SELECT visitor_id, lag(page) OVER w AS from_page, page AS to_page, date_diff('second', lag(log_time) OVER w, log_time) AS since
      FROM p WINDOW w AS (PARTITION BY visitor_id ORDER BY log_time, log_file, line_no))
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT visitor_id) AS visitors
FROM t WHERE since <= {{gap}} GROUP BY from_page, to_page"""

# Windows that end at least the delay before the latest request.
TOP_PAGES_SQL = f"""WITH {_PAGES_CTE},
w AS (SELECT (epoch_us(log_time) // 60000000 + k) * 60 AS end_s, page, visitor_id
      FROM p, range(1, 6) r(k) WHERE page IS NOT NULL),
c AS (SELECT end_s, page, count(DISTINCT visitor_id) AS visitors, count(*) AS requests FROM w
      WHERE end_s + {{delay}} <= (SELECT max(epoch_us(log_time)) FROM p) / 1000000 GROUP BY end_s, page)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       row_number() OVER (PARTITION BY end_s ORDER BY visitors DESC, requests DESC, page)::INT AS rank, page, visitors, requests
FROM c QUALIFY rank <= 10"""


# --- Jobs --------------------------------------------------------------------

def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields and visitor id of every line that parses, one row per file position."""
    lines = P.dedup_positions(access_lines(spark, tables_dir))
    return P.with_visitor_id(P.with_fields(lines, month_names=True).where("parsed"))


def daily_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, visitors, first-time visitors, errors and bytes sent per UTC day of log time."""
    size = F.when(F.col("bytes_sent").rlike(r"\A[0-9]{1,15}\z"), F.col("bytes_sent").cast("long")).otherwise(0)
    per_visitor = (requests(spark, tables_dir).where("log_time IS NOT NULL")
                   .groupBy("visitor_id", F.to_date("log_time").alias("day"))
                   .agg(F.count("*").alias("requests"), F.count_if(F.col("status").cast("int").between(400, 599)).alias("errors"),
                        F.sum(size).alias("bytes_sent")))
    first_day = F.min("day").over(Window.partitionBy("visitor_id"))  # one row per visitor and day
    return (per_visitor.withColumn("new", F.col("day") == first_day).groupBy("day")
            .agg(F.sum("requests").alias("requests"), F.count("*").alias("visitors"), F.count_if("new").alias("new_visitors"),
                 F.sum("errors").alias("errors"), F.sum("bytes_sent").alias("bytes_sent")))


def page_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and unique visitors per requested address; requests without three parts share a null one."""
    per_visitor = (P.with_request_parts(requests(spark, tables_dir)).groupBy("uri", "visitor_id")
                   .agg(F.count("*").alias("requests")))
    return per_visitor.groupBy("uri").agg(F.sum("requests").alias("requests"), F.count("*").alias("visitors"))


def visitor_sessions(spark: SparkSession, tables_dir: str, gap_s: int = 1800) -> DataFrame:
    """Visits of each visitor: requests that follow each other within ``gap_s`` seconds.

    Log times are whole seconds, so a visitor has at most one row per second,
    and these are put in order day by day.
    """
    seconds = (requests(spark, tables_dir).where("log_time IS NOT NULL")
               .groupBy("visitor_id", F.unix_seconds("log_time").alias("second")).agg(F.count("*").alias("requests")))
    gaps = prior_max(seconds, ["visitor_id"], "second", "second", DAY_SECONDS)
    starts = F.when(F.col("high").isNull() | (F.col("second") - F.col("high") > gap_s), F.col("second"))
    placed = prior_max(gaps.withColumn("start", starts).drop("high"), ["visitor_id"], "second", "start", DAY_SECONDS)
    return (placed.groupBy("visitor_id", F.coalesce("start", "high").alias("start"))
            .agg(F.max("second").alias("end"), F.sum("requests").alias("requests"))
            .select("visitor_id", F.timestamp_seconds("start").alias("session_start"),
                    F.timestamp_seconds("end").alias("session_end"), "requests"))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the visitors who first came on a day were there on that day and on each later one."""
    days = (requests(spark, tables_dir).where("log_time IS NOT NULL")
            .select("visitor_id", F.to_date("log_time").alias("day")).distinct())
    first_day = F.min("day").over(Window.partitionBy("visitor_id"))  # one row per visitor and day
    return days.select(first_day.alias("first_day"), "day").groupBy("first_day", "day").agg(F.count("*").alias("visitors"))


def page_transitions(spark: SparkSession, tables_dir: str, gap_s: int = 1800) -> DataFrame:
    """How often a visitor requested one page right after another, at most ``gap_s`` seconds later.

    Requests are put in order by hours (or by ``gap_s``, if longer), so a busy
    crawler's are spread over many tasks. Each such block also gets the last
    request of the one before.
    """
    rows = P.with_request_parts(requests(spark, tables_dir).where("log_time IS NOT NULL"))
    rows = materialize(rows.select("visitor_id", F.unix_seconds("log_time").alias("second"), "log_file", "line_no", F.col("uri").alias("page")),
                       "page-requests")
    rows = rows.withColumn("block", F.floor(F.col("second") / max(gap_s, HOUR_SECONDS)))
    last = rows.groupBy("visitor_id", "block").agg(F.max(F.struct("second", "log_file", "line_no", "page")).alias("last"))
    last = last.select("visitor_id", "last.*", (F.col("block") + 1).alias("block"), F.lit(True).alias("earlier"))
    order = Window.partitionBy("visitor_id", "block").orderBy("second", "log_file", "line_no")
    steps = rows.withColumn("earlier", F.lit(False)).unionByName(last).select(
        "visitor_id", "earlier", F.lag("page").over(order).alias("from_page"), F.col("page").alias("to_page"),
        (F.col("second") - F.lag("second").over(order)).alias("since"))
    per_visitor = (steps.where(~F.col("earlier") & (F.col("since") <= gap_s))
                   .groupBy("from_page", "to_page", "visitor_id").agg(F.count("*").alias("transitions")))
    return per_visitor.groupBy("from_page", "to_page").agg(F.sum("transitions").alias("transitions"), F.count("*").alias("visitors"))


def pseudonymous_access_records(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Access records with a pseudonym for each visitor in place of address, user and agent.

    The same ``secret`` gives a visitor the same pseudonym in every run.
    Without one, each run makes its own and forgets it, so its visitors can
    be counted but not followed into other runs.
    """
    visitor = keyed_hash(F.col("visitor_id"), secrets.token_hex(32) if secret is None else secret)
    return requests(spark, tables_dir).select(
        "log_file", "line_no", "log_time", "request", "status", "bytes_sent", "referer", visitor.alias("visitor"))
