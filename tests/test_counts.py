"""Applying emitted counts to the counts table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from footfall.operators import counts as C
from footfall.scopes import SCOPES

T0 = dt.datetime(2024, 1, 15, 12, 0, 0)
NOW = dt.datetime(2030, 1, 1)
UPDATE_SCHEMA = "update_id long, scope string, unq_count long, window_end timestamp, emitted_at timestamp"


def _table(spark):
    return C.init_counts(spark, SCOPES, now=T0)


def _updates(spark, rows):
    return spark.createDataFrame(rows, UPDATE_SCHEMA)


def _apply(current, updates):
    return {r.id: r for r in C.apply_counts(current, updates, F.lit(NOW)).collect()}


def test_seed_rows(spark):
    rows = _table(spark).orderBy("id").collect()
    assert [(r.id, r.scope, r.unq_count, r.window_end) for r in rows] == [
        (i + 1, s.label, 0, None) for i, s in enumerate(SCOPES)]


def test_known_unknown_and_zero(spark):
    cur = _table(spark).withColumn("unq_count", F.lit(7).cast("long"))
    ups = _updates(spark, [
        (1, "last 5 seconds", 0, T0, T0),
        (2, "last 2 hours", 9, T0, T0),
        (3, "Last 1 minute", 9, T0, T0),
        (4, "last 1 minute ", 9, T0, T0),
        (5, None, 9, T0, T0),
        (6, "last 5 minutes", None, T0, T0),
    ])
    out = _apply(cur, ups)
    assert len(out) == 6
    assert (out[1].unq_count, out[1].window_end, out[1].last_update_date) == (0, T0, NOW)
    for i in range(2, 7):
        assert (out[i].unq_count, out[i].window_end, out[i].last_update_date) == (7, None, T0)


def test_newest_tick_wins_and_replays_change_nothing(spark):
    later = T0 + dt.timedelta(seconds=5)
    ups = _updates(spark, [
        (1, "last 5 seconds", 3, T0, T0),
        (2, "last 5 seconds", 4, later, T0),
        (3, "last 5 seconds", 5, later, T0 + dt.timedelta(seconds=1)),
        (4, "last 5 seconds", 6, later, T0 + dt.timedelta(seconds=1)),
    ])
    out = _apply(_table(spark), ups)
    assert (out[1].unq_count, out[1].window_end) == (6, later)
    # A second application, and an older tick arriving later, change nothing.
    applied = C.apply_counts(_table(spark), ups, F.lit(NOW))
    again = _apply(applied, ups.union(_updates(spark, [(9, "last 5 seconds", 1, T0, NOW)])))
    assert (again[1].unq_count, again[1].window_end) == (6, later)


def test_batches_in_any_order_give_the_same_table(spark):
    ups = [(i, SCOPES[i % 6].label, i, T0 + dt.timedelta(seconds=i * 7), T0) for i in range(1, 40)]
    whole = _apply(_table(spark), _updates(spark, ups))
    cur = _table(spark)
    for chunk in (ups[20:], ups[:7], ups[7:20]):
        cur = C.apply_counts(cur, _updates(spark, chunk), F.lit(NOW))
    step = {r.id: r for r in cur.collect()}
    assert {k: (v.unq_count, v.window_end) for k, v in whole.items()} == \
        {k: (v.unq_count, v.window_end) for k, v in step.items()}


def test_rows_sharing_a_scope_all_update(spark):
    extra = spark.createDataFrame([(7, "last 1 day", 0, T0, None)],
                                  "id long, scope string, unq_count long, last_update_date timestamp, window_end timestamp")
    cur = _table(spark).unionByName(extra)
    ups = _updates(spark, [(1, "last 1 day", 42, T0, T0), (2, "nope", 1, T0, T0), (3, None, 1, T0, T0)])
    out = _apply(cur, ups)
    assert out[6].unq_count == out[7].unq_count == 42
    affected = dict(C.rows_affected(cur, ups).collect())
    assert affected == {1: 2, 2: 0, 3: 0}


def test_a_tick_emitted_again_gives_the_same_in_one_batch_or_two(spark):
    early, late = (1, "last 1 minute", 3, T0, T0), (2, "last 1 minute", 4, T0, NOW)
    together = _apply(_table(spark), _updates(spark, [early, late]))
    for first, second in ((early, late), (late, early)):
        apart = _apply(C.apply_counts(_table(spark), _updates(spark, [first]), F.lit(NOW)), _updates(spark, [second]))
        assert apart[2].unq_count == together[2].unq_count == 4
    # A row that shows a tick but not when it was emitted only takes newer ones.
    known = C.apply_counts(_table(spark), _updates(spark, [late])).select(*C.COUNTS_COLUMNS)
    assert _apply(known, _updates(spark, [early]))[2].unq_count == 4


def test_missing_scopes_are_added_once(spark):
    label = [s.label for s in SCOPES]
    old = spark.createDataFrame([(9, label[1], 5, T0), (4, label[1], None, None), (2, label[0].upper(), 7, T0), (12, None, 1, T0)],
                                "id long, scope string, unq_count long, last_update_date timestamp")
    seeded = C.seed_missing_scopes(old, now=NOW)
    new = [(13 + i, name, 0, NOW) for i, name in enumerate([label[0], *label[2:]])]
    assert sorted(map(tuple, seeded.collect())) == sorted([*map(tuple, old.collect()), *new])
    assert C.seed_missing_scopes(seeded).count() == seeded.count() == 9
    assert [r.id for r in C.seed_missing_scopes(old.limit(0)).orderBy("id").collect()] == [1, 2, 3, 4, 5, 6]
