"""Inputs at the edge of what jobs expect: long lines, odd file names, times between seconds, exactness limits."""

import time

import pytest

from footfall.functions.logline import line_match_groups
from footfall.operators.windows import every_tick, lg_config_k
from footfall.plans.logs import publish_new_positions
from footfall.scopes import SCOPES

LINE = '1.2.3.4 - bob [03/06/2025:12:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "agent"'


def test_long_truncated_lines_take_linear_time(spark):
    line = LINE[:50] + "a " * 8_000
    lines = spark.createDataFrame([(line,)] * 40, "line string")
    start = time.monotonic()
    assert lines.where(line_match_groups(lines.line).isNotNull()).count() == 0
    assert time.monotonic() - start < 10


def test_numeric_file_names_and_a_first_run_without_messages(spark, tmp_path):
    def ship(*rows):
        lines = spark.createDataFrame(rows, "log_file string, line_no long, line string")
        return {(r.log_file, r.line_no) for r in publish_new_positions(lines, str(tmp_path / "out")).collect()}

    assert ship(("0012", 1, "no log line")) == set()
    assert ship(("0012", 1, LINE), ("0012", 1, LINE)) == {("0012", 1)}
    assert ship(("12", 1, LINE), ("0012", 1, LINE)) == {("0012", 1), ("12", 1)}


def test_ticks_begin_after_a_start_between_seconds(spark):
    visits = spark.createDataFrame([], "ts timestamp, visitor_id string")
    found = every_tick(spark, visits, "2025-06-03T12:00:00.5", "2025-06-03T12:00:02", SCOPES[:1]).collect()
    assert sorted(r.window_end.second for r in found) == [1, 2]


def test_estimates_that_no_sketch_can_give_are_refused():
    assert lg_config_k(0.05) == 9
    with pytest.raises(ValueError):
        lg_config_k(0.0005)
