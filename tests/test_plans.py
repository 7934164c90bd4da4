"""Shape of the physical plans: the properties the jobs are built for."""

from __future__ import annotations

import re

from footfall.plans import logs, visitors


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_parse_runs_the_line_regex_once(spark, sf_dir, capsys):
    plan = _plan(logs.parse_log_time_month_names(spark, sf_dir).where("log_time IS NOT NULL"), capsys)
    sections = plan.split("\n\n")
    assert "Generate" in sections[0]
    # The regex is evaluated in one generator; no filter or projection copies it.
    with_regex = [sec for sec in sections[1:] if "regexp_replace(" in sec]
    assert len(with_regex) == 1 and ") Generate" in with_regex[0]


def test_exact_windows_shuffle_twice(spark, sf_dir, capsys):
    tree = _plan(visitors.visitors_last_30_minutes(spark, sf_dir), capsys).split("\n\n")[0]
    assert len(re.findall(r"Exchange \(", tree)) == 2
    assert "Window" not in tree and "Sort" not in tree


def test_snapshot_pushes_the_time_range_into_the_scan(spark, sf_dir, capsys):
    plan = _plan(visitors.latest_visitor_counts(spark, sf_dir), capsys)
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert pushed and all("GreaterThanOrEqual(timestamp" in p and "LessThan(timestamp" in p for p in pushed)


def test_scans_read_only_needed_columns(spark, sf_dir, capsys):
    plan = _plan(visitors.count_visitors_exact(spark, sf_dir), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas == ["struct<value:binary,topic:string>"]
