"""The one-pass rewrite of a line gives the same groups as a plain leftmost search."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.functions.logline import LINE_PATTERN, line_match_groups

# On ASCII text without carriage returns, Python's ASCII mode and Java's
# default mode agree on \d, \s, \S and '.'.
PATTERN = re.compile(LINE_PATTERN, re.ASCII)

FRAGMENTS = st.sampled_from([
    "10.1.2.3", "1234.5.6.7", "host.example.org", "::ffff:10.0.0.1", " ", "  ", "-", "bob", "a b",
    "[02/09/2019:23:46:23 +0200]", "[", "]", "[x]", '"', '"GET /a HTTP/1.1"', '"-"', '""', "200", "20",
    "5", '"r"', '"ua"', '\\"', "\t", "x", "9", '"a \\"b\\" c"',
])
LINES = st.lists(FRAGMENTS, min_size=0, max_size=24).map("".join)


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(LINES, min_size=1, max_size=60))
def test_rewrite_matches_leftmost_search(spark, lines):
    base = '10.1.2.3 - bob [02/09/2019:23:46:23 +0200] "GET /a HTTP/1.1" 200 5 "r" "ua"'
    lines = lines + [base, "x " + base, base + ' "extra"']
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: (list(r.g) if r.g is not None else None)
           for r in df.select("i", line_match_groups(F.col("line")).alias("g")).collect()}
    for i, line in enumerate(lines):
        m = PATTERN.search(line)
        want = None if m is None else [g if g is not None else "" for g in m.groups()]
        assert got[i] == want, line


def _field(options):
    return st.sampled_from(options)


STRUCTURED = st.tuples(
    _field(["", "vhost:80 ", "x"]),
    _field(["10.1.2.3", "1234.5.6.7", "host.example.org", "2001:db8::1", "", "1.1.1"]),
    _field([" - ", "  - ", " -"]),
    _field(["bob", "bob smith", "-", ""]),
    _field([" [02/09/2019:23:46:23 +0200]", " [a]b]", " []", " [x] [y]", " "]),
    _field([' "GET /a HTTP/1.1"', ' "GET  /a"', ' "a \\"b\\" c"', ' ""', ' "x']),
    _field([" 200", " 20", " 2000", " abc"]),
    _field([" 5", " -", " ", "  5"]),
    _field([' "r" "ua"', ' "r"', ' "" ""', ' "r" "a \\"b\\" c"', ' "r" "ua" "extra"', ' "r" "u"a"']),
    _field(["", " tail", '"']),
).map("".join)


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(STRUCTURED, min_size=1, max_size=80))
def test_rewrite_matches_leftmost_search_on_near_lines(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: (list(r.g) if r.g is not None else None)
           for r in df.select("i", line_match_groups(F.col("line")).alias("g")).collect()}
    for i, line in enumerate(lines):
        m = PATTERN.search(line)
        want = None if m is None else [g if g is not None else "" for g in m.groups()]
        assert got[i] == want, line
