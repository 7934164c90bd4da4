"""The stored counts table under several writers, late batches and repeated updates."""

import datetime as dt

from pyspark.sql import functions as F

from footfall.operators.counts import init_counts
from footfall.sources import counts_store
from footfall.sources.counts_store import CountsWriter

SCHEMA = "update_id long, scope string, unq_count long, window_end timestamp, emitted_at timestamp"


def updates(spark, *rows):
    start = dt.datetime(2025, 6, 3, 12)
    return spark.createDataFrame([(i, s, n, start + dt.timedelta(seconds=end), start + dt.timedelta(seconds=at))
                                  for i, s, n, end, at in rows], SCHEMA)


def counts(spark, table):
    return {r.scope: r.unq_count for r in counts_store.read_counts(spark, table).collect() if r.window_end}


def test_writers_with_their_own_batch_numbers_keep_each_others_ticks(spark, tmp_path):
    table = str(tmp_path)
    counts_store.seed_counts(init_counts(spark), table)
    first, second = CountsWriter(table), CountsWriter(table)
    first(updates(spark, (1, "last 5 seconds", 10, 5, 6)), 0)
    first(updates(spark, (2, "last 5 seconds", 11, 10, 11)), 1)
    second(updates(spark, (3, "last 1 day", 70, 10, 11), (4, "unknown", 1, 10, 11)), 0)
    second(updates(spark, (5, "last 5 seconds", 12, 15, 16)), 0)
    first(updates(spark, (6, "last 5 seconds", 9, 5, 99)), 2)
    assert counts(spark, table) == {"last 5 seconds": 12, "last 1 day": 70}


def test_a_tick_emitted_again_later_gives_the_same_in_one_batch_or_two(spark, tmp_path):
    early, late = (1, "last 1 minute", 3, 5, 6), (2, "last 1 minute", 4, 5, 9)
    for name, batches in {"together": [(early, late)], "apart": [(early,), (late,)], "reversed": [(late,), (early,), (early,)]}.items():
        table = str(tmp_path / name)
        counts_store.seed_counts(init_counts(spark), table)
        for i, rows in enumerate(batches):
            CountsWriter(table)(updates(spark, *rows), i)
        assert counts(spark, table) == {"last 1 minute": 4}


def test_snapshots_keep_reading_short_and_change_nothing(spark, tmp_path):
    table, now = str(tmp_path), [1_750_000_000.0]
    counts_store.seed_counts(init_counts(spark), table)
    first, second = (CountsWriter(table, clock=lambda: now[0]) for _ in range(2))
    for i in range(12):
        first(updates(spark, (i, "last 5 seconds", i, i, i)), i)
        second(updates(spark, (i, "last 1 day", i * 10, 3, i), (i, "last 1 hour", 1, -i, i)), i)
        now[0] += 45
    assert counts(spark, table) == {"last 5 seconds": 11, "last 1 day": 110, "last 1 hour": 1}
    last, minutes = counts_store._history(spark, table)
    assert last and len(minutes) <= 5 < len(list((tmp_path / "updates").glob("*/*")))
    # A snapshot that a writer left unfinished is passed over.
    (tmp_path / "snapshots" / "20990101" / "0000" / "half").mkdir(parents=True)
    assert counts_store._history(spark, table) == (last, minutes)


def test_a_write_that_outlasts_its_minute_is_repeated(spark, tmp_path):
    times = iter([0, 500, 500, 501, 501, 501, 501])
    counts_store.seed_counts(init_counts(spark), str(tmp_path))
    CountsWriter(str(tmp_path), clock=lambda: next(times))(updates(spark, (1, "last 1 day", 7, 1, 1)))
    assert sorted(p.name for p in (tmp_path / "updates" / "19700101").iterdir()) == ["0000", "0008"]
    assert counts(spark, str(tmp_path)) == {"last 1 day": 7}


def test_own_counts_go_before_updates_of_the_same_tick(spark, tmp_path):
    table = str(tmp_path)
    counts_store.seed_counts(init_counts(spark), table)
    own = updates(spark, (1, "last 1 minute", 5, 5, 0)).withColumn("own", F.lit(True))
    for batch in (own, updates(spark, (2, "last 1 minute", 6, 5, 99)), updates(spark, (3, "last 1 day", 8, 5, 99))):
        CountsWriter(table)(batch)
    assert counts(spark, table) == {"last 1 minute": 5, "last 1 day": 8}
