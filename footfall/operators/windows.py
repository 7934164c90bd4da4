"""Unique visitors per sliding window, in batch.

Windows are ``[end - L, end)`` with ``end`` a multiple of the slide ``S``
(epoch seconds, UTC). Time is cut into slide-sized *panes*; pane ``p`` covers
``[p*S, (p+1)*S)`` and belongs to the windows ending at ticks ``p+1 .. p+k``
with ``k = L / S``.

Exact counts avoid copying every visit into ``k`` windows. Visits are first
reduced to the distinct panes of each visitor. For one visitor, pane ``p``
*owns* the ticks from ``p+1`` to ``min(p+k, next pane)``; these ranges never
overlap, so the count at a tick is the number of owned (visitor, tick)
pairs, and the owned ticks are expanded and pre-aggregated inside the same
task before the only wide step on ticks. Panes are gathered per visitor
within time blocks of a bounded number of ticks, so one very busy visitor is
spread over many tasks instead of one.

Estimates merge one HyperLogLog sketch per pane into each window, so only
sketches, never visits, are copied ``k`` times.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.scopes import SCOPES, Scope
from footfall.session import materialize as materialize_table

MICROS = 1_000_000
# Ticks per ordering block are at least this many seconds' worth, and at
# least four windows long, so few panes straddle two blocks.
BLOCK_SECONDS = 86_400
# HyperLogLog relative standard deviation used for estimates.
DEFAULT_RSD = 0.05


def lg_config_k(rsd: float) -> int:
    """Smallest sketch size (log2 of buckets) whose standard error 1.04/sqrt(2^k) is at most ``rsd``.

    Raises ``ValueError`` if no sketch is that exact.
    """
    size = max(4, math.ceil(math.log2((1.04 / rsd) ** 2)))
    if size > 21:
        raise ValueError(f"the least possible error of an estimate is {1.04 / 2**10.5:.5f}, not {rsd}; count exactly instead")
    return size


def pane_index(ts: Column, slide_s: int, offset_s: int = 0) -> Column:
    """Floor of the time, less ``offset_s``, in units of ``slide_s`` seconds since the epoch, as a long."""
    us = F.unix_micros(ts) - F.lit(offset_s * MICROS)
    size = F.lit(slide_s * MICROS)
    return ((us - F.pmod(us, size)) / size).cast("long")


def tick_time(tick: Column, slide_s: int, offset_s: int = 0) -> Column:
    return F.timestamp_micros(tick * F.lit(slide_s * MICROS) + F.lit(offset_s * MICROS))


def _window_bounds(tick: Column, length_s: int, slide_s: int, offset_s: int = 0) -> list[Column]:
    end = tick_time(tick, slide_s, offset_s)
    start = F.timestamp_micros(tick * F.lit(slide_s * MICROS) + F.lit((offset_s - length_s) * MICROS))
    return [start.alias("window_start"), end.alias("window_end")]


def assign_windows(visits: DataFrame, length_s: int, slide_s: int, time_col: str = "ts",
                   id_col: str = "visitor_id", offset_s: int = 0) -> DataFrame:
    """One row per visit and window containing it (``L / S`` rows per visit)."""
    if length_s % slide_s:
        raise ValueError("the slide must divide the length")
    w = F.window(F.col(time_col), f"{length_s} seconds", f"{slide_s} seconds", f"{offset_s % slide_s} seconds")
    return visits.select(
        w.getField("start").alias("window_start"),
        w.getField("end").alias("window_end"),
        F.col(time_col).alias("ts"),
        F.col(id_col).alias("visitor_id"),
    )


def owned_ticks(visits: DataFrame, length_s: int, slide_s: int, time_col: str = "ts",
                id_col: str = "visitor_id", offset_s: int = 0) -> DataFrame:
    """Non-overlapping tick ranges ``[lo, hi]`` per visitor whose union is every
    tick whose window holds a visit of that visitor. Columns: visitor_id, lo, hi.

    Panes are gathered per (visitor, time block) with a set aggregate that
    combines map-side, so the one shuffle carries distinct panes only; a set
    holds at most one block of panes (plus one window), however busy the
    visitor. Sorted, each pane's successor bounds the ticks it owns.
    """
    if length_s % slide_s:
        raise ValueError("the slide must divide the length")
    k = length_s // slide_s
    block = max(4 * k, -(-BLOCK_SECONDS // slide_s))
    pane = F.col("pane")
    # A pane's ticks fall in one block, or two when they straddle a boundary.
    blocks = F.sequence(F.floor((pane + 1) / block), F.floor((pane + k) / block))
    per_block = (visits.where(F.col(id_col).isNotNull() & F.col(time_col).isNotNull())
                 .select(F.col(id_col).alias("visitor_id"),
                         pane_index(F.col(time_col), slide_s, offset_s).alias("pane"))
                 .withColumn("blk", F.explode(blocks))
                 .groupBy("visitor_id", "blk").agg(F.array_sort(F.collect_set("pane")).alias("panes")))
    with_next = F.transform("panes", lambda p, i: F.struct(p.alias("pane"), F.get(F.col("panes"), i + 1).alias("nxt")))
    pairs = per_block.select("visitor_id", "blk", F.inline(with_next))
    lo = F.greatest(F.col("pane") + 1, F.col("blk") * block)
    hi = F.least(F.col("pane") + k, F.coalesce(F.col("nxt"), F.col("pane") + k), F.col("blk") * block + (block - 1))
    return (pairs.select("visitor_id", lo.alias("lo"), hi.alias("hi"))
            .where(F.col("lo") <= F.col("hi")))


def unique_visitors_exact(visits: DataFrame, length_s: int, slide_s: int, time_col: str = "ts",
                          id_col: str = "visitor_id", offset_s: int = 0) -> DataFrame:
    """Exact distinct visitors per non-empty window: window_start, window_end, unq_count."""
    ranges = owned_ticks(visits, length_s, slide_s, time_col, id_col, offset_s)
    counts = (ranges.select(F.explode(F.sequence("lo", "hi")).alias("tick"))
              .groupBy("tick").agg(F.count(F.lit(1)).alias("unq_count")))
    return counts.select(*_window_bounds(F.col("tick"), length_s, slide_s, offset_s), "unq_count")


def pane_sketches(visits: DataFrame, slide_s: int, rsd: float = DEFAULT_RSD, time_col: str = "ts",
                  id_col: str = "visitor_id", offset_s: int = 0) -> DataFrame:
    """One HyperLogLog sketch of the visitor ids of each pane: pane, sketch.

    Ids are prefixed with one character before hashing because the sketch
    ignores empty strings, and an empty id is still a visitor.
    """
    return (visits.where(F.col(id_col).isNotNull() & F.col(time_col).isNotNull())
            .groupBy(pane_index(F.col(time_col), slide_s, offset_s).alias("pane"))
            .agg(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(id_col)), lg_config_k(rsd)).alias("sketch")))


def unique_visitors_approx(visits: DataFrame, length_s: int, slide_s: int, rsd: float = DEFAULT_RSD,
                           time_col: str = "ts", id_col: str = "visitor_id", offset_s: int = 0) -> DataFrame:
    """Estimated distinct visitors per non-empty window: window_start, window_end, unq_count."""
    if length_s % slide_s:
        raise ValueError("the slide must divide the length")
    k = length_s // slide_s
    sketches = pane_sketches(visits, slide_s, rsd, time_col, id_col, offset_s)
    per_tick = (sketches.select(F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + k)).alias("tick"), "sketch")
                .groupBy("tick").agg(F.hll_union_agg("sketch", True).alias("sketch")))
    return per_tick.select(*_window_bounds(F.col("tick"), length_s, slide_s, offset_s),
                           F.hll_sketch_estimate("sketch").alias("unq_count"))


def unique_visitors(visits: DataFrame, scope: Scope, rsd: float = DEFAULT_RSD, time_col: str = "ts",
                    id_col: str = "visitor_id", exact: bool | None = None) -> DataFrame:
    """Per-window counts for one scope, exact or estimated as the scope says (or ``exact``)."""
    use_exact = scope.exact if exact is None else exact
    if use_exact:
        return unique_visitors_exact(visits, scope.length_s, scope.slide_s, time_col, id_col, scope.offset_s)
    return unique_visitors_approx(visits, scope.length_s, scope.slide_s, rsd, time_col, id_col, scope.offset_s)


def visit_seconds(visits: DataFrame, time_col: str = "ts", id_col: str = "visitor_id") -> DataFrame:
    """Distinct (visitor, whole second) of the visits, as ``(ts, visitor_id)``.

    Every slide is a whole number of seconds, so this changes no window's
    distinct count, and it is a smaller input than the visits for every
    scope.
    """
    second = F.floor(F.unix_micros(F.col(time_col)) / F.lit(MICROS))
    return (visits.where(F.col(id_col).isNotNull() & F.col(time_col).isNotNull())
            .select(F.col(id_col).alias("visitor_id"), second.alias("_sec"))
            .distinct()
            .select(F.timestamp_seconds("_sec").alias("ts"), "visitor_id"))


def unique_visitors_all_scopes(visits: DataFrame, scopes: tuple[Scope, ...] = SCOPES, rsd: float = DEFAULT_RSD,
                               time_col: str = "ts", id_col: str = "visitor_id", materialize: bool = True) -> DataFrame:
    """Every scope's per-window counts from one input, labelled: scope, window_start, window_end, unq_count.

    The scopes share the distinct (visitor, second) of the input. With
    ``materialize`` (the default) it is computed once and written as Parquet
    to the session's checkpoint folder, since the branches of a union would
    otherwise each read and parse the input again.
    """
    shared = visit_seconds(visits, time_col, id_col)
    if materialize:
        shared = materialize_table(shared, "visit-seconds")
    parts = [unique_visitors(shared, s, rsd).select(F.lit(s.label).alias("scope"), "*")
             for s in scopes]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def epoch_seconds(value, whole=math.floor) -> int:
    """Epoch seconds of a ``datetime`` (naive means UTC) or an ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return whole(value.timestamp())


def every_tick(spark: SparkSession, visits: DataFrame, from_ts, to_ts, scopes: tuple[Scope, ...] = SCOPES,
               rsd: float = DEFAULT_RSD, time_col: str = "ts", id_col: str = "visitor_id", materialize: bool = True) -> DataFrame:
    """A count at every tick in ``[from_ts, to_ts]`` of every scope, zero for empty windows.

    The tick grid comes from ``spark.range`` (distributed, sized by the time
    range, not by the data); visits are cut to the span the grid can see
    before counting, and counts are joined onto the grid. With ``materialize``
    the span's distinct (visitor, second) are written once for all scopes.
    Columns: scope, window_end, unq_count.
    """
    lo_s, hi_s = epoch_seconds(from_ts, math.ceil), epoch_seconds(to_ts)
    if materialize:
        reach = F.timestamp_seconds(F.lit(lo_s - max(s.length_s for s in scopes)))
        visits = materialize_table(visit_seconds(visits.where((F.col(time_col) >= reach) & (F.col(time_col) < F.timestamp_seconds(F.lit(hi_s)))),
                                                 time_col, id_col), "visit-seconds")
        time_col, id_col = "ts", "visitor_id"
    parts = []
    for s in scopes:
        off = s.offset_s
        first_tick = -(-(lo_s - off) // s.slide_s)
        last_tick = (hi_s - off) // s.slide_s
        span = visits.where(
            (F.col(time_col) >= F.timestamp_seconds(F.lit(first_tick * s.slide_s + off - s.length_s)))
            & (F.col(time_col) < F.timestamp_seconds(F.lit(last_tick * s.slide_s + off))))
        counts = unique_visitors(span, s, rsd, time_col, id_col)
        counts = counts.select(pane_index(F.col("window_end"), s.slide_s, off).alias("tick"), "unq_count")
        grid = spark.range(first_tick, last_tick + 1).withColumnRenamed("id", "tick")
        part = (grid.join(counts, "tick", "left")
                .select(F.lit(s.label).alias("scope"), tick_time(F.col("tick"), s.slide_s, off).alias("window_end"),
                        F.coalesce(F.col("unq_count"), F.lit(0)).cast("long").alias("unq_count")))
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def latest_ticks(as_of, scopes: tuple[Scope, ...] = SCOPES) -> list[int]:
    """Each scope's latest tick at or before ``as_of``, in epoch seconds."""
    t = epoch_seconds(as_of)
    return [((t - s.offset_s) // s.slide_s) * s.slide_s + s.offset_s for s in scopes]


def latest_counts(visits: DataFrame, as_of, scopes: tuple[Scope, ...] = SCOPES, rsd: float = DEFAULT_RSD,
                  exact: bool = False, time_col: str = "ts", id_col: str = "visitor_id",
                  materialize: bool = False) -> DataFrame:
    """One row per scope as of an instant, each at its own latest tick.

    Columns: id (1-based scope position), scope, unq_count, window_end.
    Exact scopes (all of them with ``exact``) mark each visit with a bit per
    window containing it, OR the bits per visitor (combined map-side) and
    count visitors per bit. Estimated scopes use one global sketch aggregate.
    Only visits inside the longest window are read. With ``materialize``
    those visits are written once to the checkpoint folder first, so an
    expensive input (such as parsed log lines) is computed once for both
    aggregates.
    """
    ticks = latest_ticks(as_of, scopes)
    bounds = [(t - s.length_s, t) for s, t in zip(scopes, ticks)]
    start = min(b[0] for b in bounds)
    end = max(b[1] for b in bounds)
    ts = F.col(time_col)
    recent = visits.where(F.col(id_col).isNotNull()
                          & (ts >= F.timestamp_seconds(F.lit(start))) & (ts < F.timestamp_seconds(F.lit(end))))
    if materialize:
        recent = materialize_table(recent.select(F.col(time_col), F.col(id_col)), "recent-visits")

    def inside(i: int) -> Column:
        lo, hi = bounds[i]
        return (ts >= F.timestamp_seconds(F.lit(lo))) & (ts < F.timestamp_seconds(F.lit(hi)))

    exact_idx = [i for i, s in enumerate(scopes) if exact or s.exact]
    approx_idx = [i for i in range(len(scopes)) if i not in exact_idx]
    frames = []
    if exact_idx:
        mask = sum((F.when(inside(i), F.lit(1 << i)).otherwise(F.lit(0)) for i in exact_idx), F.lit(0))
        exact_lo = min(bounds[i][0] for i in exact_idx)
        exact_hi = max(bounds[i][1] for i in exact_idx)
        per_visitor = (recent.where((ts >= F.timestamp_seconds(F.lit(exact_lo)))
                                    & (ts < F.timestamp_seconds(F.lit(exact_hi))))
                       .select(F.col(id_col).alias("vid"), mask.cast("int").alias("mask"))
                       .where(F.col("mask") != 0)
                       .groupBy("vid").agg(F.bit_or("mask").alias("mask")))
        frames.append((exact_idx, per_visitor.agg(*[
            F.count(F.when(F.col("mask").bitwiseAND(1 << i) != 0, 1)).alias(f"c{i}") for i in exact_idx])))
    if approx_idx:
        k = lg_config_k(rsd)
        frames.append((approx_idx, recent.agg(*[
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(
                F.when(inside(i), F.concat(F.lit("v"), F.col(id_col))), k)), F.lit(0)).alias(f"c{i}")
            for i in approx_idx])))
    out = None
    for idx, frame in frames:
        stack = "stack({}, {}) as (id, scope, unq_count, window_end)".format(
            len(idx), ", ".join(f"{i + 1}L, '{scopes[i].label}', c{i}, timestamp_seconds({ticks[i]})" for i in idx))
        rows = frame.selectExpr(stack).select("id", "scope", F.col("unq_count").cast("long"), "window_end")
        out = rows if out is None else out.unionByName(rows)
    return out
