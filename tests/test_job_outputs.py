"""What the writing jobs leave behind: quarantine split, exactly-once ledger, counts table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall.operators import windows as W
from footfall.plans import counts as count_jobs
from footfall.plans import logs as log_jobs
from footfall.plans import visitors as visitor_jobs
from footfall.scopes import SCOPES, Scope


def test_quarantine_keeps_every_line(spark, sf_dir, tmp_path):
    out = str(tmp_path / "quarantine")
    bad = log_jobs.quarantine_bad_lines(spark, sf_dir, out_dir=out)
    stored = spark.read.parquet(out)
    good = stored.where(F.col("reason") == "good")
    total = log_jobs.access_lines(spark, sf_dir).count()
    assert good.count() + bad.count() == total
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"null_line", "no_match"}
    parsed = log_jobs.parse_access_log(spark, sf_dir).count()
    assert good.count() == parsed


def test_exactly_once_ingest_across_runs(spark, sf_dir, tmp_path):
    out = str(tmp_path / "messages")
    first = log_jobs.ingest_access_logs_exactly_once(spark, sf_dir, out_dir=out).count()
    again = log_jobs.ingest_access_logs_exactly_once(spark, sf_dir, out_dir=out)
    assert again.count() == first
    assert again.select("log_file", "line_no").distinct().count() == first
    # Messages of a run that failed before it recorded their positions don't count.
    spark.createDataFrame([("a", 1, "t", "k", "v")], "log_file string, line_no long, topic string, key string, value string").write.parquet(f"{out}/messages/run=failed")
    assert log_jobs.ingest_access_logs_exactly_once(spark, sf_dir, out_dir=out).count() == first


def test_counts_update_stamps_changed_rows(spark, sf_dir):
    now = dt.datetime(2030, 1, 2, 3, 4, 5)
    rows = {r.id: r for r in count_jobs.counts_table_update(spark, sf_dir, now=F.lit(now)).collect()}
    before = {r.id: r for r in count_jobs.visit_counts(spark, sf_dir).collect()}
    assert rows.keys() == before.keys()
    for key, row in rows.items():
        if row.window_end is None:
            assert (row.unq_count, row.last_update_date) == (before[key].unq_count, before[key].last_update_date)
        else:
            assert row.last_update_date == now


def test_logs_to_counts_fills_known_scopes_only(spark, sf_dir):
    rows = {r.id: r for r in count_jobs.logs_to_visitor_counts(spark, sf_dir).collect()}
    known = {"last 5 seconds", "last 1 minute", "last 5 minutes", "last 30 minutes", "last 1 hour", "last 1 day"}
    assert len(rows) == count_jobs.visit_counts(spark, sf_dir).count()
    for row in rows.values():
        assert (row.window_end is not None) == (row.scope in known)


def test_estimate_of_all_visitors_is_close(spark, sf_dir):
    exact = visitor_jobs.count_visitors_exact(spark, sf_dir).first()[0]
    estimate = visitor_jobs.count_visitors_approx(spark, sf_dir).first()[0]
    assert abs(estimate - exact) <= max(4, 0.15 * exact) and exact > 100


def test_errors_of_estimates_compare_the_right_windows(spark, sf_dir):
    exact = {(label, r.window_end): r.unq_count for label, job in (("last 1 hour", visitor_jobs.visitors_last_1_hour_exact), ("last 1 day", visitor_jobs.visitors_last_1_day_exact))
             for r in job(spark, sf_dir).collect()}
    rows = visitor_jobs.approx_error_by_window(spark, sf_dir).collect()
    assert {(r.scope, r.window_end): r.exact_count for r in rows} == exact
    for r in rows:
        assert r.rel_error == pytest.approx((r.approx_count - r.exact_count) / r.exact_count) and abs(r.approx_count - r.exact_count) <= max(4, 0.2 * r.exact_count)


def test_log_time_counts_of_all_scopes(spark, sf_dir):
    found = {(r.scope, r.window_end): r.unq_count for r in log_jobs.visitors_by_log_time_all_scopes(spark, sf_dir).collect()}
    visits = log_jobs.log_visits(log_jobs.access_lines(spark, sf_dir))
    exact = tuple(Scope(s.label, s.length_s, s.slide_s) for s in SCOPES)
    want = {(r.scope, r.window_end): r.unq_count for r in W.unique_visitors_all_scopes(visits, exact).collect()}
    estimated = {s.label for s in SCOPES if not s.exact}
    assert found.keys() == want.keys()
    assert all(abs(n - want[k]) <= (max(4, 0.2 * want[k]) if k[0] in estimated else 0) for k, n in found.items())
