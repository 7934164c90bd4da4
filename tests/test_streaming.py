"""Streaming jobs: closed windows only, late rows dropped, restarts from checkpoints."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall.operators import windows as W
from footfall.plans import counts as counts_jobs
from footfall.plans import logs as log_jobs
from footfall.plans import streams
from footfall.scopes import SCOPES, Scope
from footfall.sources import counts_store, tables
from footfall.streaming import counts as SC
from footfall.streaming import ingest as SI
from footfall.streaming import runner, service
from footfall.streaming import windows as SW

EPOCH = dt.datetime(2024, 1, 1)
FIVE_SECONDS = Scope("last 5 seconds", 5, 1)
# Four micro-batches of (second, visitor); "late" arrives after its windows closed.
SMALL_STREAM = [
    [(0, "a"), (1, "a"), (1, "b"), (4, "c")],
    [(5, "a"), (12, "d")],
    [(30, "e")],
    [(2, "late"), (31, "e")],
]


def _write_files(folder, batches, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=start):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        table = pa.table({"ts": pa.array([EPOCH + dt.timedelta(seconds=s) for s, _ in rows], pa.timestamp("us", "UTC")),
                          "visitor_id": [v for _, v in rows]})
        pq.write_table(table, path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def _small_stream_counts(spark, folder, run):
    visits = spark.readStream.schema("ts timestamp, visitor_id string").option("maxFilesPerTrigger", 1).parquet(folder)
    counts = SW.windowed_counts(SW.with_watermark(visits, 0), FIVE_SECONDS)
    runner.run(runner.to_folder(counts, f"{run}/out", f"{run}/cp"))
    return {int((r.window_end - EPOCH).total_seconds()): r.unq_count for r in spark.read.parquet(f"{run}/out").collect()}


EXPECTED_SMALL = {1: 1, 2: 2, 3: 2, 4: 2, 5: 3, 6: 3, 7: 2, 8: 2, 9: 2, 10: 1,
                  13: 1, 14: 1, 15: 1, 16: 1, 17: 1, 31: 1}


def test_small_stream(spark, tmp_path):
    _write_files(str(tmp_path / "in"), SMALL_STREAM)
    assert _small_stream_counts(spark, str(tmp_path / "in"), str(tmp_path / "run")) == EXPECTED_SMALL


def test_small_stream_restart(spark, tmp_path):
    folder = str(tmp_path / "in")
    _write_files(folder, SMALL_STREAM[:2])
    first = _small_stream_counts(spark, folder, str(tmp_path / "run"))
    assert max(first) <= 12
    _write_files(folder, SMALL_STREAM[2:], start=2)
    assert _small_stream_counts(spark, folder, str(tmp_path / "run")) == EXPECTED_SMALL


def test_small_stream_equals_batch_without_late_rows(spark):
    rows = [(s, v) for batch in SMALL_STREAM for s, v in batch if v != "late"]
    visits = spark.createDataFrame([(EPOCH + dt.timedelta(seconds=s), v) for s, v in rows], "ts timestamp, visitor_id string")
    batch = {int((r.window_end - EPOCH).total_seconds()): r.unq_count
             for r in W.unique_visitors_exact(visits, 5, 1).collect()}
    assert {k: v for k, v in batch.items() if k <= 31} == EXPECTED_SMALL


def test_last_windows_are_given_when_empty(spark, tmp_path):
    _write_files(str(tmp_path / "in"), SMALL_STREAM[:3])
    visits = spark.readStream.schema("ts timestamp, visitor_id string").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    counts = SW.all_scopes_counts(visits, (FIVE_SECONDS,), last_ticks=True)
    runner.run(runner.to_folder(counts, str(tmp_path / "out"), str(tmp_path / "cp")))
    got = {int((r.window_end - EPOCH).total_seconds()): r.unq_count for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got[30] == 0 and got[12] == 0 and got[10] == 1


def test_quiet_window_before_the_watermark_counts_zero(spark, tmp_path):
    _write_files(str(tmp_path / "in"), [[(0, "a"), (100, "b")]])
    visits = spark.readStream.schema("ts timestamp, visitor_id string").parquet(str(tmp_path / "in"))
    counts = SW.all_scopes_counts(visits, (FIVE_SECONDS,), delay_s=10, last_ticks=True)
    runner.run(runner.to_folder(counts, str(tmp_path / "out"), str(tmp_path / "cp")))
    got = {int((r.window_end - EPOCH).total_seconds()): r.unq_count for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert max(got) == 90 and got[90] == 0


def test_all_scopes_stream_equals_batch(spark, sf_dir, tmp_path):
    stream = streams.visitors_all_scopes_stream(spark, sf_dir, run_dir=str(tmp_path / "run"))
    from footfall.plans import visitors as visitor_jobs
    v = visitor_jobs.visits(spark, sf_dir)
    last = v.agg(F.max("ts")).first()[0]
    batch = W.unique_visitors_all_scopes(v, SCOPES).where(F.col("window_end") <= F.lit(last))
    got = {(r.scope, r.window_end): r.unq_count for r in stream.collect()}
    want = {(r.scope, r.window_end): r.unq_count for r in batch.collect()}
    assert got.keys() == want.keys()
    exact_labels = {s.label for s in SCOPES if s.exact}
    exact = {(r.scope, r.window_end): r.unq_count for r in
             W.unique_visitors_all_scopes(v, tuple(Scope(s.label, s.length_s, s.slide_s) for s in SCOPES)).collect()}
    for key, n in got.items():
        if key[0] in exact_labels:
            assert n == exact[key]
        else:
            assert abs(n - exact[key]) <= max(4, 0.2 * exact[key])


def _split_table(source, folder, parts):
    table = pq.read_table(source)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def test_ingest_stream_restart(spark, sf_dir, tmp_path):
    staged = str(tmp_path / "lines")
    _split_table(tables.table_path(sf_dir, "access_lines"), str(tmp_path / "all"), 4)
    os.makedirs(staged)
    names = sorted(os.listdir(tmp_path / "all"))
    for name in names[:2]:
        os.link(tmp_path / "all" / name, os.path.join(staged, name))
    run = str(tmp_path / "run")
    lines = tables.stream_access_lines(spark, staged, max_files_per_trigger=1)
    runner.run(SI.ingest(lines, f"{run}/cp", out_dir=f"{run}/out"))
    for name in names[2:]:
        os.link(tmp_path / "all" / name, os.path.join(staged, name))
    lines = tables.stream_access_lines(spark, staged, max_files_per_trigger=1)
    runner.run(SI.ingest(lines, f"{run}/cp", out_dir=f"{run}/out"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{run}/out").collect())
    want = sorted(tuple(r) for r in log_jobs.visitor_messages(log_jobs.access_lines(spark, sf_dir)).collect())
    assert got == want


def test_counts_update_stream_restart_equals_batch(spark, sf_dir, tmp_path):
    _split_table(tables.table_path(sf_dir, "count_updates"), str(tmp_path / "all"), 5)
    staged = str(tmp_path / "updates")
    os.makedirs(staged)
    names = sorted(os.listdir(tmp_path / "all"))
    table_dir = str(tmp_path / "table")
    counts_store.seed_counts(counts_jobs.visit_counts(spark, sf_dir), table_dir)
    for chunk in (names[:3], names[3:]):
        for name in chunk:
            os.link(tmp_path / "all" / name, os.path.join(staged, name))
        ups = tables.stream_count_updates(spark, staged, max_files_per_trigger=2)
        runner.run(SC.apply_update_stream(ups, table_dir, str(tmp_path / "cp")))
    got = {r.id: (r.scope, r.unq_count, r.window_end) for r in counts_store.read_counts(spark, table_dir).collect()}
    batch = counts_jobs.counts_table_update(spark, sf_dir)
    want = {r.id: (r.scope, r.unq_count, r.window_end) for r in batch.collect()}
    assert got == want
    # Replaying every update from a fresh checkpoint changes nothing.
    ups = tables.stream_count_updates(spark, staged)
    runner.run(SC.apply_update_stream(ups, table_dir, str(tmp_path / "cp2")))
    again = {r.id: (r.scope, r.unq_count, r.window_end) for r in counts_store.read_counts(spark, table_dir).collect()}
    assert again == want


def test_maintain_counts_stream_matches_latest_counts(spark, sf_dir, tmp_path):
    table = streams.maintain_visitor_counts_stream(spark, sf_dir, run_dir=str(tmp_path / "run"))
    from footfall.plans import visitors as visitor_jobs
    v = visitor_jobs.visits(spark, sf_dir)
    last = v.agg(F.max("ts")).first()[0]
    exact = {r.scope: (r.unq_count, r.window_end) for r in W.latest_counts(v, last, SCOPES, exact=True).collect()}
    rows = {r.id: r for r in table.collect()}
    assert len(rows) == 8
    for r in rows.values():
        if r.scope in exact:
            n, end = exact[r.scope]
            assert r.window_end == end
            assert abs(r.unq_count - n) <= (0 if r.scope in {s.label for s in SCOPES if s.exact} else max(4, 0.2 * n))
        else:
            assert r.window_end is None


@pytest.mark.parametrize("name", ["access_records_stream", "ingest_access_logs_stream"])
def test_ingest_style_streams_equal_batch(spark, sf_dir, name):
    got = sorted(tuple(r) for r in getattr(streams, name)(spark, sf_dir).collect())
    if name == "access_records_stream":
        from footfall.operators import parse as P
        batch = P.parse_access_log(log_jobs.access_lines(spark, sf_dir), keep=("log_file", "line_no"), month_names=True)
    else:
        batch = log_jobs.visitor_messages(log_jobs.access_lines(spark, sf_dir))
    assert got == sorted(tuple(r) for r in batch.collect())


def test_a_late_visit_counts_in_windows_that_are_still_open(spark, tmp_path):
    _write_files(str(tmp_path / "in"), [[(0, "a"), (10, "a")], [(7, "late"), (20, "a")]])
    visits = spark.readStream.schema("ts timestamp, visitor_id string").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    counts = SW.windowed_counts(SW.with_watermark(visits, 0), FIVE_SECONDS)
    runner.run(runner.to_folder(counts, str(tmp_path / "out"), str(tmp_path / "cp")))
    got = {int((r.window_end - EPOCH).total_seconds()): r.unq_count for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 11: 2, 12: 2, 13: 1, 14: 1, 15: 1}


def test_offset_stream_agrees_with_batch(spark, tmp_path):
    batches = [[(0, "a"), (7, "a"), (3, "b")], [(9, "a"), (16, "c")], [(41, "a")]]
    _write_files(str(tmp_path / "in"), batches)
    scope = Scope("s", 10, 5, True, offset_s=2)
    visits = spark.readStream.schema("ts timestamp, visitor_id string").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    runner.run(runner.to_folder(SW.windowed_counts(SW.with_watermark(visits, 0), scope), str(tmp_path / "out"), str(tmp_path / "cp")))
    streamed = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    rows = [(EPOCH + dt.timedelta(seconds=s), v) for batch in batches for s, v in batch]
    visits = spark.createDataFrame(rows, "ts timestamp, visitor_id string")
    batch = sorted(tuple(r) for r in W.unique_visitors_exact(visits, 10, 5, offset_s=2).collect()
                   if r.window_end <= EPOCH + dt.timedelta(seconds=41))
    assert streamed == batch


def test_maintain_counts_restart_equals_one_run(spark, sf_dir, tmp_path):
    from footfall.sources import topic
    _split_table(tables.table_path(sf_dir, "visitor_messages"), str(tmp_path / "all"), 4)
    names = sorted(os.listdir(tmp_path / "all"))
    seed = counts_jobs.visit_counts(spark, sf_dir)
    # One exact and one estimated scope keep the run short.
    two_scopes = (SCOPES[1], SCOPES[4])

    def run(folder, table_dir, checkpoint):
        messages = topic.stream_topic(spark, folder=folder, max_files_per_trigger=1)
        runner.run(SC.maintain_counts(topic.visits(messages), table_dir, checkpoint, scopes=two_scopes))

    # One uninterrupted run over every file.
    whole = tmp_path / "whole"
    counts_store.seed_counts(seed, str(whole / "table"))
    run(str(tmp_path / "all"), str(whole / "table"), str(whole / "cp"))
    # The same files, stopped halfway and restarted from the checkpoint.
    staged, parts = tmp_path / "staged", tmp_path / "parts"
    os.makedirs(staged)
    counts_store.seed_counts(seed, str(parts / "table"))
    for chunk in (names[:2], names[2:]):
        for name in chunk:
            os.link(tmp_path / "all" / name, staged / name)
        run(str(staged), str(parts / "table"), str(parts / "cp"))

    def table(path):
        return {r.id: (r.scope, r.unq_count, r.window_end) for r in counts_store.read_counts(spark, path).collect()}
    assert table(str(parts / "table")) == table(str(whole / "table"))


def test_every_tick_stream_equals_batch(spark, sf_dir, tmp_path):
    from footfall.plans import visitors as visitor_jobs
    v = visitor_jobs.visits(spark, sf_dir)
    first, last = v.agg(F.min("ts"), F.max("ts")).first()
    stream = streams.visitors_every_tick_stream(spark, sf_dir, run_dir=str(tmp_path / "run"))
    got = {(r.scope, r.window_end): r.unq_count for r in stream.collect() if r.window_end > first}
    exact = tuple(Scope(s.label, s.length_s, s.slide_s) for s in SCOPES)
    want = {(r.scope, r.window_end): r.unq_count for r in W.every_tick(spark, v, first, last, exact).collect() if r.window_end > first}
    assert got.keys() == want.keys() and min(got.values()) == 0
    estimated = {s.label for s in SCOPES if not s.exact}
    assert all(abs(n - want[k]) <= (max(4, 0.2 * want[k]) if k[0] in estimated else 0) for k, n in got.items())


def test_gaps_are_filled_across_micro_batches(spark, tmp_path):
    _write_files(str(tmp_path / "in"), [[(0, "a"), (8, "b")], [(20, "c")], [(90, "d")]])
    visits = spark.readStream.schema("ts timestamp, visitor_id string").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    runner.run(runner.to_folder(SW.every_tick_counts(visits, (FIVE_SECONDS,)), str(tmp_path / "out"), str(tmp_path / "cp")))
    got = [(int((r.window_end - EPOCH).total_seconds()), r.unq_count) for r in spark.read.parquet(str(tmp_path / "out")).orderBy("window_end").collect()]
    assert got == [(s, int(s <= 5 or 8 < s <= 13 or 20 < s <= 25)) for s in range(1, 91)]


def test_service_shows_the_newest_of_own_counts_and_updates(spark, sf_dir, tmp_path):
    from footfall.plans import visitors as visitor_jobs
    rows = streams.live_visitor_counts_service(spark, sf_dir, run_dir=str(tmp_path / "run")).collect()
    v = visitor_jobs.visits(spark, sf_dir)
    own = {r.scope: r for r in W.latest_counts(v, v.agg(F.max("ts")).first()[0], SCOPES, exact=True).collect()}
    updates = {r.scope: r for r in counts_jobs.counts_table_update(spark, sf_dir).collect() if r.window_end}
    assert len(rows) == 8
    for r in rows:
        mine, other = own.get(r.scope), updates.get(r.scope)
        if mine and (not other or mine.window_end >= other.window_end):
            allowed = 0 if next(s for s in SCOPES if s.label == r.scope).exact else max(4, 0.2 * mine.unq_count)
            assert r.window_end == mine.window_end and abs(r.unq_count - mine.unq_count) <= allowed
        else:
            assert (r.window_end, r.unq_count) == ((other.window_end, other.unq_count) if other else (None, r.unq_count))


def test_service_stops_when_one_query_fails(spark, sf_dir, tmp_path):
    counts_store.seed_counts(counts_jobs.visit_counts(spark, sf_dir), str(tmp_path / "table"))
    _write_files(str(tmp_path / "in"), SMALL_STREAM)
    visits = spark.readStream.schema("ts timestamp, visitor_id string").parquet(str(tmp_path / "in"))
    broken = tables.stream_count_updates(spark, streams.stream_path(sf_dir, "count_updates")).withColumn("unq_count", F.raise_error(F.lit("broken")).cast("long"))
    queries = service.start_service(visits, broken, str(tmp_path / "table"), str(tmp_path / "run"), SCOPES[:1])
    with pytest.raises(Exception, match="broken"):
        service.wait(queries)
    assert not any(q.isActive for q in queries.values())
