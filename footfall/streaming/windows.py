"""Unique visitors per sliding window on streams (Structured Streaming, append mode).

A window is emitted once, when the watermark (greatest event time seen
minus the delay) passes its end; its state is then dropped.

Exact counts of all scopes come from one list of recent visits per bucket of
visitors (:mod:`footfall.streaming.recent`). Estimates keep one HyperLogLog
sketch per slide-sized pane and merge the panes of each window in a second
aggregate, so visits are never copied into every window they belong to.

Rows with a null visitor id (heartbeats) and rows flagged ``marker`` count
as no visitor but still make the window that ends right after them appear,
with a count of zero when it holds no visit.

The RocksDB state store keeps large state off the JVM heap; exact counts
require it. Queries started with :mod:`footfall.streaming.runner`
use it; :func:`use_rocksdb_state` selects it for a whole session.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from footfall.operators.windows import DEFAULT_RSD, MICROS, lg_config_k, pane_index
from footfall.scopes import SCOPES, Scope
from footfall.streaming import recent

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Selects the RocksDB state store for queries started from now on."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, "") != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def with_watermark(visits: DataFrame, delay_s: float, time_col: str = "ts") -> DataFrame:
    return visits.withWatermark(time_col, f"{int(delay_s * 1000)} milliseconds")


def _bounds(window: Column) -> list[Column]:
    return [window.getField("start").alias("window_start"), window.getField("end").alias("window_end")]


def _markers(visits: DataFrame, id_col: str) -> Column:
    marker = F.col(id_col).isNull()
    if "marker" in visits.columns:
        marker = marker | F.coalesce(F.col("marker"), F.lit(False))
    return marker


def windowed_counts(visits: DataFrame, scope: Scope, rsd: float = DEFAULT_RSD, exact: bool | None = None,
                    time_col: str = "ts", id_col: str = "visitor_id") -> DataFrame:
    """Streaming counts of one scope from watermarked visits, empty windows left out: window_start, window_end, unq_count."""
    if scope.exact if exact is None else exact:
        counts = recent.closed_counts(visits, (scope,), time_col=time_col, id_col=id_col).where("unq_count > 0")
        return counts.select("window_start", "window_end", "unq_count")
    return _estimates(visits, scope, rsd, time_col, id_col)


def _estimates(visits: DataFrame, scope: Scope, rsd: float, time_col: str, id_col: str) -> DataFrame:
    length, slide, start = (f"{s} seconds" for s in (scope.length_s, scope.slide_s, scope.offset_s))
    ids = F.when(~_markers(visits, id_col), F.concat(F.lit("v"), F.col(id_col)))
    panes = (visits.groupBy(F.window(time_col, slide, None, start).alias("pane"))
             .agg(F.hll_sketch_agg(ids, lg_config_k(rsd)).alias("sketch")))
    counts = (panes.groupBy(F.window(F.window_time("pane"), length, slide, start).alias("window"))
              .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("unq_count")))
    return counts.select(*_bounds(F.col("window")), F.col("unq_count").cast("long"))


def with_tick_markers(visits: DataFrame, scope: Scope, delay_s: float = 0, time_col: str = "ts", id_col: str = "visitor_id") -> DataFrame:
    """Adds, for every visit, a marker row just before the last tick that the visit closes.

    That is the last tick at least ``delay_s``, the watermark's delay, before
    the visit. The marker lies in the window ending there, so that window is emitted (possibly with a count of 0) once the
    watermark passes it, even when it holds no visit. This keeps a
    latest-count table falling to zero after quiet periods that later
    traffic closes. Markers keep the visitor id as key (so they spread like
    the visits) and are flagged in a ``marker`` column.
    """
    size = F.lit(scope.slide_s * MICROS)
    us = F.unix_micros(F.col(time_col)) - F.lit(scope.offset_s * MICROS + int(delay_s * 1000) * 1000)
    marker_ts = F.timestamp_micros(us - F.pmod(us, size) + F.lit(scope.offset_s * MICROS - 1))
    both = F.array(
        F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("v"), F.lit(False).alias("m")),
        F.struct(marker_ts.alias("t"), F.col(id_col).alias("v"), F.lit(True).alias("m")),
    )
    return visits.select(F.inline(both)).select(F.col("t").alias(time_col), F.col("v").alias(id_col),
                                               F.col("m").alias("marker"))


def all_scopes_counts(visits: DataFrame, scopes: tuple[Scope, ...] = SCOPES, delay_s: float = 0,
                      rsd: float = DEFAULT_RSD, last_ticks: bool = False, time_col: str = "ts",
                      id_col: str = "visitor_id", buckets: int = recent.BUCKETS) -> DataFrame:
    """One streaming query's worth of counts for every scope, labelled by scope.

    Columns: scope, window_start, window_end, unq_count. With ``last_ticks``
    each scope also gives the last window that a micro-batch closes, with 0
    when it holds no visit; other empty windows are left out.
    """
    parts, exact = [], tuple(s for s in scopes if s.exact)
    if exact:
        counts = recent.closed_counts(with_watermark(visits, delay_s, time_col), exact, buckets, time_col, id_col)
        parts.append(counts if last_ticks else counts.where("unq_count > 0"))
    for s in scopes:
        if not s.exact:
            branch = with_tick_markers(visits, s, delay_s, time_col, id_col) if last_ticks else visits
            parts.append(_estimates(with_watermark(branch, delay_s, time_col), s, rsd, time_col, id_col).select(F.lit(s.label).alias("scope"), "*"))
    return reduce(DataFrame.unionByName, parts)


def every_tick_counts(visits: DataFrame, scopes: tuple[Scope, ...] = SCOPES, delay_s: float = 0, rsd: float = DEFAULT_RSD,
                      time_col: str = "ts", id_col: str = "visitor_id") -> DataFrame:
    """A count at every tick of every scope from the first visit on, 0 where a window is empty.

    Zeros come from the gaps between closed windows. Traffic closes windows; to
    see counts fall while there is none, add :func:`rate_heartbeats` to the
    visits. Columns: scope, window_start, window_end, unq_count.
    """
    counts = all_scopes_counts(visits, scopes, delay_s, rsd, True, time_col, id_col)
    return counts.groupBy("scope").transformWithStateInPandas(FillGaps(scopes), COUNTS, "append", "None")


COUNTS = "scope string, window_start timestamp, window_end timestamp, unq_count long"


class FillGaps(StatefulProcessor):
    """Passes the closed windows of a scope on, with an empty one at each tick that was left out since the last."""

    def __init__(self, scopes: tuple[Scope, ...]) -> None:
        self.scopes = {s.label: s for s in scopes}

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "second long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        scope, ends = self.scopes[key[0]], []
        for batch in rows:
            ends.append(batch["window_end"].to_numpy("datetime64[s]").astype(np.int64))
            yield batch
        ends = np.concatenate(ends)
        stored = self.last.get()
        first, last = stored[0] if stored else ends.min(), ends.max()
        empty = np.setdiff1d(np.arange(first + scope.slide_s, last, scope.slide_s), ends)
        self.last.update((int(max(first, last)),))
        time = lambda seconds: pd.to_datetime(seconds, unit="s", utc=True)
        yield pd.DataFrame({"scope": scope.label, "window_start": time(empty - scope.length_s), "window_end": time(empty), "unq_count": 0})

    def close(self) -> None:
        pass


def rate_heartbeats(spark, rows_per_second: int = 1) -> DataFrame:
    """Wall-clock heartbeats for live input: one row per second from the ``rate`` source."""
    return (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
            .select(F.col("timestamp").alias("ts")))
