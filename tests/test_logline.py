"""Parsing of single lines, times and requests, including malformed input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall.functions.logline import (
    calendar_overflow,
    line_match_groups,
    log_time,
    parsed_fields,
    split_request,
    visitor_id,
)
from footfall.operators import parse as P

BASE = '10.1.2.3 - bob [02/09/2019:23:46:23 +0200] "GET /a HTTP/1.1" 200 5 "r" "ua"'


def _parse(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    fields = parsed_fields(line_match_groups(F.col("line")))
    out = df.select(*[c.alias(n) for n, c in fields.items()])
    out = out.withColumn("vid", visitor_id(F.col("client_ip"), F.col("remote_user"), F.col("user_agent")))
    return out.withColumn("t", log_time(F.col("time_text"))).collect()


@pytest.mark.parametrize("line,ip,user,agent,vid", [
    (BASE, "10.1.2.3", "bob", "ua", "10.1.2.3bobua"),
    (BASE.replace("10.1.2.3", "host.example.org"), None, "bob", "ua", "nullbobua"),
    (BASE.replace("10.1.2.3", "2001:db8::1"), None, "bob", "ua", "nullbobua"),
    (BASE.replace("10.1.2.3", "::ffff:10.1.2.3"), "10.1.2.3", "bob", "ua", "10.1.2.3bobua"),
    (BASE.replace("10.1.2.3", "1234.5.6.7"), "234.5.6.7", "bob", "ua", "234.5.6.7bobua"),
    (BASE.replace("10.1.2.3", "999.999.999.999"), "999.999.999.999", "bob", "ua", "999.999.999.999bobua"),
    ("www.example.org:80 " + BASE, "10.1.2.3", "bob", "ua", "10.1.2.3bobua"),
    (BASE + ' "extra"', "10.1.2.3", "bob", "ua", "10.1.2.3bobua"),
    (BASE.replace("bob", "bob smith"), None, "smith", "ua", "nullsmithua"),
    (BASE.replace('"ua"', '"a \\"b\\" c"'), "10.1.2.3", "bob", "a \\", "10.1.2.3boba \\"),
])
def test_matching_lines(spark, line, ip, user, agent, vid):
    (row,) = _parse(spark, [line])
    assert (row.client_ip, row.remote_user, row.user_agent, row.vid) == (ip, user, agent, vid)


def test_user_with_space_moves_identity(spark):
    (row,) = _parse(spark, [BASE.replace("bob", "bob smith")])
    assert row.client_identity == "bob"


@pytest.mark.parametrize("line", [
    BASE.replace(" 200 ", " 20 "),
    BASE.replace(' "r" "ua"', ""),
    "",
    "   ",
    None,
    '{"remote":"10.0.0.1","time":"[02/06/2025:16:54:53 +0200]","status":206}',  # made-up JSON fragment
    BASE[:40],
])
def test_lines_without_match(spark, line):
    (row,) = _parse(spark, [line])
    assert row.client_identity is None and row.vid is None


def test_collision_of_plain_ids(spark):
    a = '1.1.1.1 - 1a [02/09/2019:23:46:23 +0200] "GET /a HTTP/1.1" 200 5 "r" "ua"'
    b = '1.1.1.11 - a [02/09/2019:23:46:23 +0200] "GET /a HTTP/1.1" 200 5 "r" "ua"'
    rows = _parse(spark, [a, b])
    assert rows[0].vid == rows[1].vid == "1.1.1.11aua"
    assert rows[0].client_ip != rows[1].client_ip


def test_separator_keeps_triples_apart(spark):
    df = spark.createDataFrame([("1.1.1.1", "1a", "ua"), ("1.1.1.11", "a", "ua"), (None, "a", "ua")],
                               "ip string, u string, a string")
    ids = [r[0] for r in df.select(visitor_id(F.col("ip"), F.col("u"), F.col("a"), " ")).collect()]
    assert ids == ["1.1.1.1 1a ua", "1.1.1.11 a ua", "null a ua"]


def test_missing_time_keeps_record(spark):
    (row,) = _parse(spark, [BASE.replace("[02/09/2019:23:46:23 +0200]", "[yesterday]")])
    assert row.t is None and row.vid == "10.1.2.3bobua"


@pytest.mark.parametrize("text,numeric,named", [
    ("[02/09/2019:23:46:23 +0200]", dt.datetime(2019, 9, 2, 21, 46, 23), dt.datetime(2019, 9, 2, 21, 46, 23)),
    ("[21/08/2009:02:48:13 -0700]", dt.datetime(2009, 8, 21, 9, 48, 13), dt.datetime(2009, 8, 21, 9, 48, 13)),
    ("[21/Jul/2009:02:48:13 -0700]", None, dt.datetime(2009, 7, 21, 9, 48, 13)),
    ("[21/jul/2009:02:48:13 -0700]", None, None),
    ("[31/02/2019:00:00:00 +0000]", dt.datetime(2019, 3, 3), dt.datetime(2019, 3, 3)),
    ("[31/06/2025:10:00:00 +0000]", dt.datetime(2025, 7, 1, 10), dt.datetime(2025, 7, 1, 10)),
    ("[01/13/2019:25:00:00 +0000]", dt.datetime(2020, 1, 2, 1), dt.datetime(2020, 1, 2, 1)),
    ("[00/01/2019:24:00:00 +0000]", dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 1)),
    ("[01/00/2019:00:00:00 +0000]", dt.datetime(2018, 12, 1), dt.datetime(2018, 12, 1)),
    ("[2/9/2019:23:46:23 +0200]", None, None),
    ("[02/09/2019:23:46:23]", None, None),
    ("[02/09/2019:23:46:23 +2500]", None, None),
    ("[02/09/2019:23:46:23 +0060]", None, None),
    ("[02/09/2019:23:46:23\t+0200]", None, None),
    ("[-]", None, None),
    (None, None, None),
])
def test_log_time(spark, text, numeric, named):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(log_time(F.col("t")).alias("a"), log_time(F.col("t"), True).alias("b")).first()
    assert (row.a, row.b) == (numeric, named)


@pytest.mark.parametrize("text,overflow", [
    ("[02/09/2019:23:46:23 +0200]", False),
    ("[31/06/2025:10:00:00 +0000]", True),
    ("[29/02/2024:10:00:00 +0000]", False),
    ("[29/02/2025:10:00:00 +0000]", True),
    ("[01/01/2025:24:00:00 +0000]", True),
    ("[01/01/2025:23:60:00 +0000]", True),
    ("[01/Jun/2025:23:00:00 +0000]", None),
])
def test_calendar_overflow(spark, text, overflow):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(calendar_overflow(F.col("t"))).first()[0] == overflow


@pytest.mark.parametrize("request_text,parts", [
    ("GET /a HTTP/1.1", ("GET", "/a", "HTTP/1.1")),
    ("GET /a HTTP/1.1 ", ("GET", "/a", "HTTP/1.1")),
    ("GET  /a", ("GET", "", "/a")),
    (" GET /a", ("", "GET", "/a")),
    ("GET /a", None),
    ("GET /a b HTTP/1.1", None),
    ("-", None),
    ("", None),
    ("   ", None),
])
def test_split_request(spark, request_text, parts):
    df = spark.createDataFrame([(request_text,)], "r string")
    row = df.select(split_request(F.col("r")).alias("s")).first().s
    assert (tuple(row) if row is not None else None) == parts


def test_blank_records_and_outcomes(spark):
    lines = [BASE, "garbage", None, BASE.replace("10.1.2.3", "host.example.org"),
             BASE.replace("[02/09/2019:23:46:23 +0200]", "[02/Sep/2019:23:46:23 +0200]"),
             BASE.replace("[02/09/2019:23:46:23 +0200]", "[-]")]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n int, line string")
    blank = P.parse_access_log_or_blank(df, keep=("n",)).orderBy("n").collect()
    assert [r.n for r in blank] == [0, 1, 3, 4, 5]
    assert blank[1].parsed is False and blank[1].client_ip == "" and blank[1].log_time is None
    assert blank[2].client_ip is None
    outcomes = dict(P.parse_failure_counts(df).collect())
    assert outcomes == {"null_line": 1, "no_match": 1, "no_time": 1, "no_ip": 1, "ok": 2}
