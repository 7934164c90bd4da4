"""The counts table: one row per scope with its latest count.

The table is tiny (one row per scope) while the stream of emitted updates is
not, so updates are reduced to one winner per scope with a map-side combined
aggregate before they meet the table. Updates never insert rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.operators.lateness import prior_max
from footfall.scopes import SCOPES, Scope

COUNTS_COLUMNS = ("id", "scope", "unq_count", "last_update_date", "window_end")
# What decides between two updates of a scope, most important first. ``own`` marks counts
# of the table's own counting jobs, which go before other jobs' updates for the same tick.
UPDATE_ORDER = ("window_end", "own", "emitted_at", "update_id")
DAY_MICROS = 86_400_000_000
_ORDER_TYPES = {"window_end": "timestamp", "own": "boolean", "emitted_at": "timestamp", "update_id": "long"}


def init_counts(spark: SparkSession, scopes: tuple[Scope, ...] = SCOPES, now: dt.datetime | None = None) -> DataFrame:
    """The seed table: one zero row per scope, ids from 1 in scope order, no tick yet."""
    now = now or dt.datetime.now(dt.timezone.utc)
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("scope", T.StringType()),
        T.StructField("unq_count", T.LongType()), T.StructField("last_update_date", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
    ])
    return spark.createDataFrame([(i + 1, s.label, 0, now, None) for i, s in enumerate(scopes)], schema)


def seed_missing_scopes(current: DataFrame, scopes: tuple[Scope, ...] = SCOPES, now: dt.datetime | None = None) -> DataFrame:
    """``current`` (id, scope, unq_count, last_update_date) with a zero row for each scope that has none.

    New rows take the ids after the greatest one, in scope order. Labels are
    compared exactly.
    """
    labels = [s.label for s in scopes]
    known = {r.scope for r in current.where(F.col("scope").isin(labels)).select("scope").distinct().collect()}
    last = current.agg(F.max("id")).first()[0] or 0
    missing = tuple(s for s in scopes if s.label not in known)
    new = init_counts(current.sparkSession, missing, now).withColumn("id", F.col("id") + last)
    columns = ["id", "scope", "unq_count", "last_update_date"]
    return current.select(columns).union(new.select(columns))


def with_order_columns(rows: DataFrame) -> DataFrame:
    """``rows`` with those columns of ``UPDATE_ORDER`` that it lacks, as nulls."""
    return rows.withColumns({c: F.lit(None).cast(t) for c, t in _ORDER_TYPES.items() if c not in rows.columns})


def newest_per_scope(updates: DataFrame) -> DataFrame:
    """The winning update of each scope: the greatest in ``UPDATE_ORDER``, null scopes and counts left out.

    Columns: scope, those of ``UPDATE_ORDER``, unq_count, and applied_at if ``updates`` has it.
    """
    usable = with_order_columns(updates.where(F.col("scope").isNotNull() & F.col("unq_count").isNotNull()))
    usable = usable.withColumn("own", F.coalesce("own", F.lit(False)))
    values = [*UPDATE_ORDER, "unq_count", *(c for c in ("applied_at",) if c in updates.columns)]
    return usable.groupBy("scope").agg(F.max(F.struct(*values)).alias("best")).select("scope", "best.*")


def apply_counts(current: DataFrame, updates: DataFrame, now: Column | None = None) -> DataFrame:
    """The counts table after applying ``updates`` (scope, unq_count, window_end, emitted_at, update_id).

    A row whose scope equals an update's scope exactly takes the winner's
    count and tick, unless it already shows one as new; rows sharing a scope
    all do. Unknown scopes insert nothing. ``now`` stamps ``last_update_date``
    of changed rows (default: the current time).

    Besides ``COUNTS_COLUMNS`` the result has the rest of ``UPDATE_ORDER``,
    which tells updates of one tick apart: keep these columns between calls,
    and the same updates give the same table in any order and batching. A row
    that has a tick but not these takes newer ticks only.
    """
    now = F.current_timestamp() if now is None else now
    new = newest_per_scope(updates).withColumn("applied_at", now)
    cur, best = with_order_columns(current), F.struct(*(F.col(f"new.{c}") for c in UPDATE_ORDER))
    shown = F.struct(*(F.col(f"cur.{c}") for c in UPDATE_ORDER))
    unknown = F.col("cur.window_end").isNotNull() & F.col("cur.emitted_at").isNull()
    newer = F.when(unknown, F.col("new.window_end") > F.col("cur.window_end")).otherwise(best > shown)
    newer = F.col("new.scope").isNotNull() & newer
    taken = {"unq_count": "unq_count", "last_update_date": "applied_at"} | {c: c for c in UPDATE_ORDER}
    return cur.alias("cur").join(new.alias("new"), F.col("cur.scope") == F.col("new.scope"), "left").select(
        "id", "cur.scope", *(F.when(newer, F.col(f"new.{of}")).otherwise(F.col(f"cur.{c}")).alias(c) for c, of in taken.items())
    ).select(*COUNTS_COLUMNS, *UPDATE_ORDER[1:])


def counts_history(current: DataFrame, updates: DataFrame) -> DataFrame:
    """What each row of ``current`` showed over time, if ``updates`` came in as they were emitted.

    Columns: id, scope, unq_count, window_end, shown_from, shown_until. A row
    first shows its own count, from an unknown time on; the count with no end
    is the one it shows after all updates. An update for an older tick than
    the one shown never shows. One scope may have any number of updates: they
    are put in order day by day.
    """
    at = F.unix_micros("emitted_at")
    usable = updates.where(F.col("scope").isNotNull() & F.col("unq_count").isNotNull())
    emitted = (usable.groupBy("scope", "emitted_at").agg(F.max(F.struct("window_end", "update_id", "unq_count")).alias("best"))
               .select("scope", "emitted_at", "best.window_end", "best.unq_count", at.alias("at"), (-at).alias("back")))
    shown = prior_max(emitted, ["scope"], "at", "window_end", DAY_MICROS).where("high IS NULL OR window_end >= high")
    shown = shown.withColumn("first", F.col("high").isNull()).drop("high")
    # The next one is the greatest earlier one when time runs backwards.
    shown = prior_max(shown, ["scope"], "back", "back", DAY_MICROS).alias("new")

    none = F.lit(None).cast("timestamp")
    row = lambda count, end, start, until: F.struct(
        F.col(count).alias("unq_count"), end.alias("window_end"), start.alias("shown_from"), until.alias("shown_until"))
    own = row("cur.unq_count", none, none, F.col("new.emitted_at"))
    update = row("new.unq_count", F.col("new.window_end"), F.col("new.emitted_at"), F.timestamp_micros(-F.col("new.high")))
    rows = F.when(F.col("new.scope").isNull(), F.array(own)).when(F.col("new.first"), F.array(own, update)).otherwise(F.array(update))
    return current.alias("cur").join(shown, F.col("cur.scope") == F.col("new.scope"), "left").select("id", "cur.scope", F.inline(rows))


def rows_affected(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Per update, how many table rows an update-only sink would change: the rows
    with exactly its scope, or 0 when its scope or count is null.
    Columns: update_id, rows_affected."""
    per_scope = current.where(F.col("scope").isNotNull()).groupBy("scope").agg(F.count(F.lit(1)).alias("n"))
    joined = updates.join(per_scope, "scope", "left")
    usable = F.col("scope").isNotNull() & F.col("unq_count").isNotNull()
    return joined.select("update_id",
                         F.when(usable, F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0))
                         .cast("int").alias("rows_affected"))


def counts_as_updates(counts: DataFrame, emitted_at: Column | None = None) -> DataFrame:
    """Per-window counts (scope, window_end, unq_count) of the table's own jobs in the shape of emitted updates."""
    emitted_at = F.current_timestamp() if emitted_at is None else emitted_at
    return counts.select(
        F.lit(0).cast("long").alias("update_id"), "scope", "unq_count", "window_end",
        emitted_at.alias("emitted_at"), F.lit(True).alias("own"))
