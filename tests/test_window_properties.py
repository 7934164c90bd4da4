"""Generated inputs: exact window counts equal brute force, whatever the order or repeats."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.operators import windows as W

EPOCH = dt.datetime(2024, 1, 1)

visits_strategy = st.lists(
    st.tuples(st.integers(min_value=0, max_value=600_000), st.sampled_from(["a", "b", "c", "", "1.1.1.11aua"])),
    min_size=1, max_size=40)
shape_strategy = st.sampled_from([(5, 1), (60, 5), (300, 60), (20, 10), (7, 7)])


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=visits_strategy, shape=shape_strategy, repeat=st.integers(min_value=1, max_value=3))
def test_exact_counts_equal_brute_force(spark, rows, shape, repeat):
    length_s, slide_s = shape
    data = [(EPOCH + dt.timedelta(milliseconds=ms), v) for ms, v in rows] * repeat
    data.reverse()
    visits = spark.createDataFrame(data, "ts timestamp, visitor_id string")
    got = {r.window_end: r.unq_count for r in W.unique_visitors_exact(visits, length_s, slide_s).collect()}
    w = F.window("ts", f"{length_s} seconds", f"{slide_s} seconds")
    want = {r.e: r.n for r in visits.groupBy(w.getField("end").alias("e"))
            .agg(F.count_distinct("visitor_id").alias("n")).collect()}
    assert got == want
