"""Running maximum of earlier times, in blocks, against a direct computation."""

from __future__ import annotations

import datetime as dt
import random

from footfall.operators import lateness

EPOCH = dt.datetime(2025, 6, 2)


def test_behind_matches_direct_scan(spark):
    rng = random.Random(2)
    rows = []
    for group in ("a", "b"):
        t = 0
        for pos in range(300):
            t += rng.randrange(5)
            late = rng.random() < 0.1
            rows.append((group, pos, EPOCH + dt.timedelta(seconds=t - (rng.randrange(200) if late else 0))))
    df = spark.createDataFrame(rows, "g string, pos long, ts timestamp")
    got = {(r.g, r.pos): r.behind_seconds for r in lateness.behind(df, ["g"], "pos", "ts", 10, block_rows=16).collect()}
    want = {}
    for group in ("a", "b"):
        high = None
        for g, pos, ts in [r for r in rows if r[0] == group]:
            if high is not None and (high - ts).total_seconds() > 10:
                want[(g, pos)] = (high - ts).total_seconds()
            high = ts if high is None else max(high, ts)
    assert got == want
