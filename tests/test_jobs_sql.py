"""Each exact job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from footfall.plans import counts, logs, streams, traffic, visitors
from footfall.plans.sqltext import fill

TABLES = ("access_lines", "visitor_messages", "visit_counts", "count_updates")
AS_OF_S = 1748954096  # 2025-06-03 12:34:56 UTC, the jobs' default instant

CASES = {
    "parse_access_log": (logs.parse_access_log, logs.PARSED_RECORDS_SQL),
    "parse_access_log_or_blank": (logs.parse_access_log_or_blank, logs.PARSED_OR_BLANK_RECORDS_SQL),
    "visitor_id": (logs.visitor_id, logs.VISITOR_IDS_SQL),
    "visitor_id_with_separator": (logs.visitor_id_with_separator, logs.VISITOR_IDS_WITH_SEPARATOR_SQL),
    "parse_log_time": (logs.parse_log_time, logs.LOG_TIMES_SQL),
    "parse_log_time_month_names": (logs.parse_log_time_month_names, logs.LOG_TIMES_WITH_MONTH_NAMES_SQL),
    "split_request": (logs.split_request, logs.REQUEST_PARTS_SQL),
    "access_lines_dedup": (logs.access_lines_dedup, logs.DEDUPLICATED_LINES_SQL),
    "quarantine_bad_lines": (logs.quarantine_bad_lines, logs.QUARANTINED_LINES_SQL),
    "parse_failure_report": (logs.parse_failure_report, logs.PARSE_OUTCOME_COUNTS_SQL),
    "log_time_rollover_report": (logs.log_time_rollover_report, logs.ROLLED_OVER_TIMES_SQL),
    "visitor_id_collisions": (logs.visitor_id_collisions, logs.VISITOR_ID_COLLISIONS_SQL),
    "late_log_lines": (logs.late_log_lines, fill(logs.LATE_LOG_LINES_SQL, delay_us=60_000_000)),
    "ingest_access_logs": (logs.ingest_access_logs, logs.VISITOR_MESSAGES_SQL),
    "ingest_access_logs_keyed": (logs.ingest_access_logs_keyed, logs.KEYED_VISITOR_MESSAGES_SQL),
    "ingest_access_logs_exactly_once": (logs.ingest_access_logs_exactly_once,
                                        logs.VISITOR_MESSAGES_ONCE_PER_POSITION_SQL),
    "visitors_by_log_time_last_30_minutes": (logs.visitors_by_log_time_last_30_minutes,
                                             logs.LOG_TIME_VISITORS_LAST_30_MINUTES_SQL),
    "daily_traffic_report": (traffic.daily_traffic_report, traffic.DAILY_TRAFFIC_SQL),
    "page_visitors": (traffic.page_visitors, traffic.PAGE_VISITORS_SQL),
    "visitor_sessions": (traffic.visitor_sessions, fill(traffic.VISITOR_SESSIONS_SQL, gap=1800)),
    "visitor_retention": (traffic.visitor_retention, traffic.VISITOR_RETENTION_SQL),
    "page_transitions": (traffic.page_transitions, fill(traffic.PAGE_TRANSITIONS_SQL, gap=1800)),
    "top_pages_live": (streams.top_pages_live, fill(traffic.TOP_PAGES_SQL, delay=600)),
    "published_counts_audit": (visitors.published_counts_audit, visitors.PUBLISHED_COUNTS_AUDIT_SQL),
    "counts_table_history": (counts.counts_table_history, counts.COUNTS_HISTORY_SQL),
    "visitor_topic_read": (visitors.visitor_topic_read, visitors.TOPIC_RECORDS_SQL),
    "count_visitors_exact": (visitors.count_visitors_exact, visitors.DISTINCT_VISITORS_SQL),
    "sliding_window": (visitors.sliding_window, fill(visitors.WINDOW_ASSIGNMENTS_SQL, length=1800, slide=60)),
    "visitors_last_5_seconds": (visitors.visitors_last_5_seconds,
                                fill(visitors.VISITORS_PER_WINDOW_SQL, length=5, slide=1)),
    "visitors_last_1_minute": (visitors.visitors_last_1_minute,
                               fill(visitors.VISITORS_PER_WINDOW_SQL, length=60, slide=5)),
    "visitors_last_5_minutes": (visitors.visitors_last_5_minutes,
                                fill(visitors.VISITORS_PER_WINDOW_SQL, length=300, slide=60)),
    "visitors_last_30_minutes": (visitors.visitors_last_30_minutes,
                                 fill(visitors.VISITORS_PER_WINDOW_SQL, length=1800, slide=60)),
    "visitors_last_1_hour_exact": (visitors.visitors_last_1_hour_exact,
                                   fill(visitors.VISITORS_PER_WINDOW_SQL, length=3600, slide=300)),
    "visitors_last_1_day_exact": (visitors.visitors_last_1_day_exact,
                                  fill(visitors.VISITORS_PER_WINDOW_SQL, length=86400, slide=3600)),
    "visitors_custom_window": (visitors.visitors_custom_window,
                               fill(visitors.VISITORS_PER_WINDOW_SQL, length=600, slide=30)),
    "latest_visitor_counts_exact": (visitors.latest_visitor_counts_exact,
                                    fill(visitors.LATEST_EXACT_COUNTS_SQL, as_of_s=AS_OF_S)),
    "late_messages": (visitors.late_messages, fill(visitors.LATE_MESSAGES_SQL, delay_us=10_000_000)),
    "counts_update_rows_affected": (counts.counts_update_rows_affected, counts.ROWS_AFFECTED_SQL),
    "visitors_last_1_minute_stream": (streams.visitors_last_1_minute_stream,
                                      fill(visitors.CLOSED_VISITORS_PER_WINDOW_SQL, length=60, slide=5)),
}


def _norm(rows):
    def cell(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    res = _duck(folder).execute(sql)
    expected = res.fetchall()
    df = job(spark, folder)
    assert df.columns == [d[0] for d in res.description]
    assert _norm(tuple(r) for r in df.collect()) == _norm(expected)


def test_applied_counts_match_reference_sql(spark, folder):
    got = {r.id: (r.scope, r.unq_count, r.window_end) for r in counts.counts_table_update(spark, folder).collect()}
    rows = _duck(folder).execute(counts.APPLIED_COUNTS_SQL).fetchall()
    want = {r[0]: (r[1], r[2], r[4]) for r in rows}
    assert got == want


def test_environment_names_the_data(data_dir):
    assert os.path.isdir(data_dir / "sf0.01")
