"""Exact unique visitors of several sliding windows at once, from when each visitor was last seen.

A visitor counts in the window ending at a tick if the last visit before the
tick isn't older than the window. So one list of recent visits serves windows
of every length, and after a tick only each visitor's last visit is kept.

Visitors are dealt into buckets by a hash. A bucket's visits are one value in
the state store, as an array of visitor hashes and seconds, so a micro-batch
reads and writes each bucket once, however many visitors it holds. Visitors are
told apart by 128 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from footfall.scopes import Scope

# Number of buckets. Each is held in memory while its visits are counted.
BUCKETS = 32
CLOSED_TICKS = "number int, last_second timestamp, visitors long"


def closed_counts(visits: DataFrame, scopes: tuple[Scope, ...], buckets: int = BUCKETS, time_col: str = "ts", id_col: str = "visitor_id") -> DataFrame:
    """Counts of the windows that the watermark of ``visits`` closes: scope, window_start, window_end, unq_count.

    A micro-batch that closes windows also gives the last one of every scope,
    with 0 if it is empty. Rows without a visitor only move the watermark on.
    """
    visitor = F.col(id_col)
    rows = visits.select(
        F.coalesce(F.pmod(F.xxhash64(visitor), F.lit(buckets)), F.lit(0)).cast("int").alias("bucket"),
        F.xxhash64(visitor).alias("low"), F.xxhash64(F.lit("visitor"), visitor).alias("high"),
        F.floor(F.unix_micros(F.col(time_col)) / 1_000_000).alias("second"), visitor.isNotNull().alias("visited")).where("second IS NOT NULL")
    ticks = rows.groupBy("bucket").transformWithStateInPandas(RecentVisits(scopes), CLOSED_TICKS, "append", "EventTime", eventTimeColumnName="last_second")
    # A tick's row lies in the second before it, so that second's window ends at the tick.
    counts = ticks.groupBy("number", F.window("last_second", "1 second").alias("second")).agg(F.sum("visitors").alias("unq_count"))
    place = lambda values: F.get(F.array(*map(F.lit, values)), F.col("number"))
    end = F.col("second.end")
    start = F.timestamp_seconds(F.unix_seconds(end) - place([s.length_s for s in scopes]))
    return counts.select(place([s.label for s in scopes]).alias("scope"), start.alias("window_start"), end.alias("window_end"), "unq_count")


class RecentVisits(StatefulProcessor):
    """State per bucket: its recent visits, and up to which second windows are closed."""

    def __init__(self, scopes: tuple[Scope, ...]) -> None:
        self.scopes = scopes

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("visits", "visits binary, closed long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = np.concatenate([batch.loc[batch["visited"], ["low", "high", "second"]].to_numpy(np.int64).T for batch in rows], axis=1)
        yield from self._close(new, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._close(np.zeros((3, 0), np.int64), timerValues)

    def _close(self, new: np.ndarray, timer_values) -> Iterator[pd.DataFrame]:
        stored = self.state.get()
        held, closed = (np.frombuffer(stored[0], np.int64).reshape(3, -1), stored[1]) if stored else (new[:, :0], None)
        visits = distinct_visits(np.concatenate([held, new], axis=1))
        now = timer_values.getCurrentWatermarkInMs() // 1000
        if now > 0 and now != closed:
            counts = [closed_ticks(visits, s, now if closed is None else closed, now) for s in self.scopes]
            visits, closed = still_needed(visits, now, max(s.length_s for s in self.scopes)), now
            ends = np.concatenate([ticks for ticks, _ in counts])
            if len(ends):
                yield pd.DataFrame({"number": np.repeat(np.arange(len(counts), dtype=np.int32), [len(t) for t, _ in counts]),
                                    "last_second": pd.to_datetime(ends * 1_000_000 - 1, unit="us", utc=True),
                                    "visitors": np.concatenate([n for _, n in counts])})
        if closed is None and visits.shape[1]:
            closed = int(visits[2].min()) - max(s.length_s for s in self.scopes)
        self.state.update((visits.tobytes(), closed or 0))
        for timer in self.handle.listTimers():
            self.handle.deleteTimer(timer)
        self.handle.registerTimer((max(now, closed or 0) + 1) * 1000)

    def close(self) -> None:
        pass


def distinct_visits(visits: np.ndarray) -> np.ndarray:
    """``visits`` (rows: both hashes, second) by visitor and second, each once."""
    visits = visits[:, np.lexsort(visits[::-1])]
    again = np.zeros(visits.shape[1], bool)
    again[1:] = (visits[:, 1:] == visits[:, :-1]).all(axis=0)
    return visits[:, ~again]


def _next_second(visits: np.ndarray) -> np.ndarray:
    """When each visit's visitor comes again."""
    after = np.full(visits.shape[1], np.iinfo(np.int64).max)
    same = (visits[:2, 1:] == visits[:2, :-1]).all(axis=0)
    after[:-1][same] = visits[2, 1:][same]
    return after


def closed_ticks(visits: np.ndarray, scope: Scope, after: int, until: int) -> tuple[np.ndarray, np.ndarray]:
    """Ticks of ``scope`` later than ``after`` up to ``until`` with visitors, and the last one; and their numbers of visitors."""
    slide, offset = scope.slide_s, scope.offset_s
    first, last = (after - offset) // slide + 1, (until - offset) // slide
    if first > last:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Each visit counts at the ticks after it, until the visitor's next visit or the window's length has passed.
    begin = np.maximum((visits[2] - offset) // slide + 1, first) - first
    end = np.minimum((np.minimum(visits[2] + scope.length_s, _next_second(visits)) - offset) // slide, last) - first + 1
    counted = begin < end
    ticks, change = np.unique(np.concatenate([begin[counted], end[counted]]), return_inverse=True)
    change = np.bincount(change[:counted.sum()], minlength=len(ticks)) - np.bincount(change[counted.sum():], minlength=len(ticks))
    visitors, steps = np.cumsum(change), np.diff(ticks, append=ticks[-1:])
    found = np.repeat(ticks - np.cumsum(steps) + steps, steps) + np.arange(steps.sum())
    counts = np.repeat(visitors, steps)
    found, counts = found[counts > 0], counts[counts > 0]
    if not len(found) or found[-1] != last - first:
        found, counts = np.append(found, last - first), np.append(counts, 0)
    return (found + first) * slide + offset, counts


def still_needed(visits: np.ndarray, closed: int, longest: int) -> np.ndarray:
    """The visits that windows ending after ``closed`` depend on."""
    return visits[:, (_next_second(visits) > closed) & (visits[2] + longest > closed)]
