"""Sliding-window counts against brute force on small inputs built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from footfall.operators import windows as W
from footfall.scopes import SCOPES, Scope

EPOCH = dt.datetime(2024, 1, 1)


def _visits(spark, rows):
    return spark.createDataFrame(
        [(EPOCH + dt.timedelta(milliseconds=ms) if ms is not None else None, vid) for ms, vid in rows],
        "ts timestamp, visitor_id string")


def _random_rows(seed, n, span_s, visitors):
    rng = random.Random(seed)
    rows = [(rng.randrange(span_s * 1000), rng.choice(visitors)) for _ in range(n)]
    # Odd rows: repeats, a null id, an empty id, a null time, exact pane edges.
    rows += rows[:5] + [(1000, None), (2000, ""), (None, "a"), (0, "edge"), (60_000, "edge"), (59_999, "edge")]
    return rows


def _brute(visits, length_s, slide_s):
    w = F.window("ts", f"{length_s} seconds", f"{slide_s} seconds")
    return (visits.where(F.col("visitor_id").isNotNull()).groupBy(w.getField("end").alias("window_end"))
            .agg(F.count_distinct("visitor_id").alias("n")))


@pytest.mark.parametrize("length_s,slide_s", [(5, 1), (60, 5), (300, 60), (1800, 60), (3600, 300), (600, 30),
                                              (60, 60)])
def test_exact_matches_brute_force(spark, length_s, slide_s):
    visits = _visits(spark, _random_rows(length_s, 400, 4 * 3600, ["a", "b", "c", "d", "1.1.1.11aua", ""]))
    got = {r.window_end: r.unq_count for r in W.unique_visitors_exact(visits, length_s, slide_s).collect()}
    want = {r.window_end: r.n for r in _brute(visits, length_s, slide_s).collect()}
    assert got == want


def test_exact_across_ordering_blocks(spark, monkeypatch):
    # Small blocks force panes that straddle two blocks and busy visitors split over many.
    monkeypatch.setattr(W, "BLOCK_SECONDS", 7)
    visits = _visits(spark, _random_rows(7, 600, 3600, ["hot"] * 8 + ["x", "y"]))
    for length_s, slide_s in [(5, 1), (60, 5), (300, 60)]:
        got = {r.window_end: r.unq_count for r in W.unique_visitors_exact(visits, length_s, slide_s).collect()}
        want = {r.window_end: r.n for r in _brute(visits, length_s, slide_s).collect()}
        assert got == want


def test_window_bounds(spark):
    visits = _visits(spark, [(1500, "a")])
    rows = W.unique_visitors_exact(visits, 5, 1).orderBy("window_end").collect()
    assert [r.window_end for r in rows] == [EPOCH + dt.timedelta(seconds=s) for s in range(2, 7)]
    assert all(r.window_end - r.window_start == dt.timedelta(seconds=5) for r in rows)


def test_duplicates_and_order_change_nothing(spark):
    rows = _random_rows(3, 300, 3600, ["a", "b", "c"])
    shuffled = rows * 2
    random.Random(1).shuffle(shuffled)
    a = W.unique_visitors_exact(_visits(spark, rows), 300, 60).collect()
    b = W.unique_visitors_exact(_visits(spark, shuffled), 300, 60).collect()
    assert sorted(a) == sorted(b)


def test_estimates_within_tolerance(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(6 * 3600 * 1000), f"v{rng.randrange(3000)}") for _ in range(20000)] + [(10, "")]
    visits = _visits(spark, rows)
    for length_s, slide_s in [(3600, 300), (86400, 3600)]:
        est = {r.window_end: r.unq_count for r in W.unique_visitors_approx(visits, length_s, slide_s).collect()}
        exact = {r.window_end: r.n for r in _brute(visits, length_s, slide_s).collect()}
        assert est.keys() == exact.keys()
        for end, n in exact.items():
            assert abs(est[end] - n) <= max(4, 0.2 * n)


def test_assign_windows_copies_each_visit(spark):
    visits = _visits(spark, [(1500, "a"), (1500, "a"), (61_000, "b")])
    rows = W.assign_windows(visits, 60, 5).collect()
    assert len(rows) == 3 * 12
    assert all(r.window_start <= r.ts < r.window_end for r in rows)


def test_every_tick_has_zeros(spark):
    visits = _visits(spark, [(1500, "a"), (1700, "b"), (9000, "a")])
    scope = Scope("s", 5, 1)
    rows = W.every_tick(spark, visits, EPOCH, EPOCH + dt.timedelta(seconds=20), (scope,)).collect()
    got = {r.window_end: r.unq_count for r in rows}
    assert len(got) == 21
    want = {EPOCH + dt.timedelta(seconds=t): 0 for t in range(21)}
    for t in range(2, 7):
        want[EPOCH + dt.timedelta(seconds=t)] = 2
    for t in range(10, 15):
        want[EPOCH + dt.timedelta(seconds=t)] = 1
    assert got == want


def test_latest_counts_match_brute_force(spark):
    rows = _random_rows(11, 3000, 2 * 86400, [f"v{i}" for i in range(200)])
    visits = _visits(spark, rows)
    as_of = EPOCH + dt.timedelta(seconds=86400 + 3723, milliseconds=400)
    got = {r.id: (r.scope, r.unq_count, r.window_end) for r in W.latest_counts(visits, as_of, SCOPES, exact=True).collect()}
    est = {r.id: r.unq_count for r in W.latest_counts(visits, as_of, SCOPES).collect()}
    t = (as_of - EPOCH).total_seconds() + EPOCH.replace(tzinfo=dt.timezone.utc).timestamp()
    for i, s in enumerate(SCOPES, start=1):
        tick = int(t // s.slide_s) * s.slide_s
        end = dt.datetime.fromtimestamp(tick, dt.timezone.utc).replace(tzinfo=None)
        start = end - dt.timedelta(seconds=s.length_s)
        n = visits.where((F.col("ts") >= start) & (F.col("ts") < end) & F.col("visitor_id").isNotNull()) \
            .select("visitor_id").distinct().count()
        assert got[i] == (s.label, n, end)
        assert abs(est[i] - n) <= max(4, 0.2 * n)


@pytest.mark.parametrize("label", ["last 1 hour", "last 1 day"])
def test_estimates_on_the_topic_table(spark, sf_dir, label):
    from footfall.plans import visitors as jobs
    from footfall.scopes import scope
    s = scope(label)
    visits = jobs.visits(spark, sf_dir)
    est = {r.window_end: r.unq_count for r in W.unique_visitors_approx(visits, s.length_s, s.slide_s).collect()}
    exact = {r.window_end: r.unq_count for r in W.unique_visitors_exact(visits, s.length_s, s.slide_s).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - n) <= max(4, 0.2 * n) for k, n in exact.items())


@pytest.mark.parametrize("length_s,slide_s,offset_s", [(5, 1, 0), (60, 5, 3), (300, 60, 17), (20, 10, 7)])
def test_offset_windows_match_brute_force(spark, length_s, slide_s, offset_s):
    visits = _visits(spark, _random_rows(offset_s + length_s, 300, 2 * 3600, ["a", "b", "c", ""]))
    got = {r.window_end: (r.window_start, r.unq_count)
           for r in W.unique_visitors_exact(visits, length_s, slide_s, offset_s=offset_s).collect()}
    w = F.window("ts", f"{length_s} seconds", f"{slide_s} seconds", f"{offset_s} seconds")
    want = {r.e: (r.s, r.n) for r in visits.where(F.col("visitor_id").isNotNull())
            .groupBy(w.getField("start").alias("s"), w.getField("end").alias("e"))
            .agg(F.count_distinct("visitor_id").alias("n")).collect()}
    assert got == want


def test_offset_scopes_in_snapshots_and_ticks(spark):
    scope = Scope("s", 60, 5, True, offset_s=3)
    visits = _visits(spark, [(1000, "a"), (4000, "b"), (9000, "a"), (64_000, "c")])
    as_of = EPOCH + dt.timedelta(seconds=66)
    (row,) = W.latest_counts(visits, as_of, (scope,)).collect()
    # The latest tick at or before 66 s on the grid 3, 8, ..., 63 is 63 s.
    assert row.window_end == EPOCH + dt.timedelta(seconds=63)
    assert row.unq_count == 2
    ticks = W.every_tick(spark, visits, EPOCH, EPOCH + dt.timedelta(seconds=30), (scope,)).collect()
    assert sorted(int((r.window_end - EPOCH).total_seconds()) for r in ticks) == list(range(3, 31, 5))
