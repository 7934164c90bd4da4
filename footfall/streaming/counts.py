"""Streaming jobs that keep the counts table current.

Both jobs end in ``foreachBatch``: each micro-batch is reduced to at most
one winning update per scope, which the table's log takes in. A batch replayed
after a failure changes nothing more, and several streams may keep one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.counts import counts_as_updates
from footfall.operators.windows import DEFAULT_RSD
from footfall.scopes import SCOPES, Scope
from footfall.sources import counts_store
from footfall.streaming import recent, runner
from footfall.streaming.windows import all_scopes_counts


def apply_update_stream(updates: DataFrame, table_dir: str, checkpoint: str,
                        trigger: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Applies a stream of emitted updates (scope, unq_count, window_end,
    emitted_at, update_id) to the counts table, checkpointed."""
    return runner.for_each_batch(updates, counts_store.CountsWriter(table_dir), checkpoint, "append", trigger, state_partitions)


def maintain_counts(visits: DataFrame, table_dir: str, checkpoint: str, scopes: tuple[Scope, ...] = SCOPES,
                    delay_s: float = 0, rsd: float = DEFAULT_RSD, trigger: str | None = None,
                    heartbeats: DataFrame | None = None, state_partitions: int | None = None, buckets: int = recent.BUCKETS) -> StreamingQuery:
    """Keeps the counts table current from a stream of visits ``(ts, visitor_id)``.

    Every scope's windows are counted as they close; each micro-batch's
    newest tick per scope is applied to the table, also when its window is
    empty, so counts fall to zero after quiet periods; ``heartbeats`` (e.g. the
    ``rate`` source) do the same while no traffic arrives at all.
    """
    source = visits.select("ts", "visitor_id")
    if heartbeats is not None:
        source = source.unionByName(heartbeats.select("ts", F.lit(None).cast("string").alias("visitor_id")))
    counts = all_scopes_counts(source, scopes, delay_s, rsd, last_ticks=True, buckets=buckets)
    updates = counts_as_updates(counts.select("scope", "window_end", "unq_count"))
    return apply_update_stream(updates, table_dir, checkpoint, trigger, state_partitions)
