"""Page transitions across blocks of time, and live page rankings over arriving files. All log lines are made up."""

import datetime as dt

from footfall.plans import traffic
from footfall.sources import tables
from footfall.streaming import pages, runner

START = dt.datetime(2025, 6, 3, 9, 0)


def line(second, visitor, page):
    time = (START + dt.timedelta(seconds=second)).strftime("%d/%m/%Y:%H:%M:%S +0000")
    return f'10.0.0.{visitor} - - [{time}] "GET {page} HTTP/1.1" 200 5 "-" "test"'


def write_lines(spark, rows, path):
    spark.createDataFrame(rows, tables.ACCESS_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(str(path))


def test_transitions_across_hours(spark, tmp_path):
    seconds = [(10, "/a"), (10, "/b"), (3590, "/c"), (3601, "/d"), (5401, "/a"), (7202, "/b"), (20000, "/a"), (21801, "/b")]
    rows = [("log", i, line(s, 1, page)) for i, (s, page) in enumerate(seconds)]
    rows += [("log", 100, line(3599, 2, "/c")), ("other", 1, line(3600, 2, "/d")), ("other", 1, line(3600, 2, "/d"))]
    write_lines(spark, rows, tmp_path / "access_lines.parquet")
    found = {(r.from_page, r.to_page): (r.transitions, r.visitors) for r in traffic.page_transitions(spark, str(tmp_path)).collect()}
    assert found == {("/a", "/b"): (1, 1), ("/c", "/d"): (2, 2), ("/d", "/a"): (1, 1)}
    longer = {(r.from_page, r.to_page): r.transitions for r in traffic.page_transitions(spark, str(tmp_path), 20_000).collect()}
    assert longer == {("/a", "/b"): 3, ("/b", "/c"): 1, ("/c", "/d"): 2, ("/d", "/a"): 1, ("/b", "/a"): 1}


def test_ranking_resumes_and_counts_copies_once(spark, tmp_path):
    folder, out = tmp_path / "lines", str(tmp_path / "ranking")

    def rankings():
        runner.run(pages.maintain_top_pages(tables.stream_access_lines(spark, str(folder)), out, str(tmp_path / "checkpoint"), top=2, delay_s=60))
        rows = pages.read_top_pages(spark, out).collect()
        return {(int((r.window_end - START).total_seconds()), r.rank): (r.page, r.visitors, r.requests) for r in rows}

    first = [("log", i, line(s, v, page)) for i, (s, v, page) in enumerate(
        [(5, 1, "/b"), (6, 2, "/b"), (7, 1, "/a"), (8, 1, "/a"), (9, 1, "/c"), (9, 1, "/0 x"), (50, 3, "/c")])]
    write_lines(spark, first, folder)
    assert rankings() == {}
    # Copies of earlier lines come with new ones. The last request has no page, but closes windows.
    write_lines(spark, [*first, ("log", 50, line(70, 4, "/a")), ("log", 51, line(185, 5, "/d e"))], folder)
    assert rankings() == {(60, 1): ("/b", 2, 2), (60, 2): ("/c", 2, 2), (120, 1): ("/a", 2, 3), (120, 2): ("/b", 2, 2)}
    write_lines(spark, [("log", 60, line(250, 4, "/a"))], folder)
    assert set(rankings()) == {(60 * k, rank) for k in (1, 2, 3) for rank in (1, 2)}


def test_lines_are_kept_once_and_late_ones_count_in_open_windows(spark, tmp_path):
    folder, out = tmp_path / "lines", str(tmp_path / "ranking")

    def arrive(rows):
        write_lines(spark, rows, folder)
        lines = tables.stream_access_lines(spark, str(folder))
        query = runner.run(pages.maintain_top_pages(lines, out, str(tmp_path / "checkpoint"), top=1, delay_s=60))
        return max(s["numRowsTotal"] for progress in query.recentProgress for s in progress["stateOperators"])

    requests = [("log", i, line(i % 60, i % 200, "/a")) for i in range(800)]
    assert arrive([*requests, ("log", 1000, line(125, 1, "/b"))]) <= len(requests)  # each is in five windows
    # The first window is closed when this request of its time arrives; the other four aren't.
    arrive([("log", 1001, line(30, 201, "/a")), ("log", 1002, line(600, 1, "/b"))])
    found = {int((r.window_end - START).total_seconds()): (r.page, r.visitors, r.requests) for r in pages.read_top_pages(spark, out).collect()}
    assert found == {60: ("/a", 200, 800)} | {60 * k: ("/a", 201, 801) for k in range(2, 6)} | {60 * k: ("/b", 1, 1) for k in (6, 7)}
