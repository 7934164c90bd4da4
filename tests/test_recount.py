"""Exact counts of windows that end anywhere, against a count of each by hand."""

import datetime as dt
import random

from footfall.operators.recount import with_exact_counts

START = dt.datetime(2025, 6, 3, 23, 40)


def test_any_window_end(spark):
    rng = random.Random(5)
    # One visitor has half of the visits; times are on and off whole seconds.
    visits = [(START + dt.timedelta(seconds=rng.randrange(9000), microseconds=rng.choice([0, 0, 1, 999_999])),
               "busy" if rng.random() < 0.5 else f"v{rng.randrange(40)}") for _ in range(600)]
    visits += [visits[0], (START, ""), (START, None), (None, "nobody")]
    ends = {(rng.choice([5, 60, 4000]), rng.choice(visits[:600])[0] + dt.timedelta(seconds=rng.choice([0, 1, 5, 60, 4000]))) for _ in range(300)}
    ends |= {(60, START - dt.timedelta(days=3)), (4000, START + dt.timedelta(days=3)), (5, START), (5, START + dt.timedelta(microseconds=1))}
    windows = spark.createDataFrame([(n, e, "kept") for n, e in ends], "length_s int, window_end timestamp, note string")
    found = with_exact_counts(windows, spark.createDataFrame(visits, "ts timestamp, visitor_id string"), (5, 60, 4000))
    assert found.columns == ["length_s", "window_end", "note", "exact_count"]
    want = {(n, e): len({v for t, v in visits if t and v is not None and e - dt.timedelta(seconds=n) <= t < e}) for n, e in ends}
    rows = found.collect()
    assert {(r.length_s, r.window_end): r.exact_count for r in rows} == want and len(rows) == len(ends)


def test_no_visits_and_no_windows(spark):
    none = spark.createDataFrame([], "ts timestamp, visitor_id string")
    windows = spark.createDataFrame([(5, START)], "length_s int, window_end timestamp")
    assert [r.exact_count for r in with_exact_counts(windows, none, (5,)).collect()] == [0]
    assert with_exact_counts(windows.limit(0), none, (5,)).count() == 0
