"""The live counting service: several streaming queries that keep one counts table.

Scopes that are refreshed every second must not wait for those that gather a
day, so short and long scopes are counted by queries of their own. Another one
takes in the updates of other jobs. Each has its own checkpoint and can be
stopped and restarted alone; the table's log takes their updates in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.scopes import SCOPES, Scope
from footfall.streaming import runner
from footfall.streaming.counts import apply_update_stream, maintain_counts

# Scopes refreshed at least once in so many seconds are short ones.
SHORT_SLIDE_S = 5
# State partitions and buckets of visitors of the short scopes' query: each costs time in every
# micro-batch, and the state is small.
SHORT_STATE = {"state_partitions": 2, "buckets": 4}
# How often live queries look for new input.
LIVE_TRIGGERS = {"short": "1 second", "long": "1 minute", "updates": "1 second"}


def start_service(visits: DataFrame, updates: DataFrame, table_dir: str, run_dir: str, scopes: tuple[Scope, ...] = SCOPES,
                  delay_s: float = 0, triggers: dict[str, str] = LIVE_TRIGGERS, heartbeats: DataFrame | None = None) -> dict[str, StreamingQuery]:
    """Starts the queries ``short``, ``long`` and ``updates`` on the seeded table in ``table_dir``.

    ``visits`` (ts, visitor_id) and ``updates`` (scope, unq_count, window_end,
    emitted_at, update_id) are streams. Checkpoints go below ``run_dir``;
    starting again with the same one resumes. ``triggers`` maps a query's name
    to its trigger; with none it stops after what has arrived. Own counts go
    before updates for the same tick.
    """
    groups = {"short": tuple(s for s in scopes if s.slide_s <= SHORT_SLIDE_S), "long": tuple(s for s in scopes if s.slide_s > SHORT_SLIDE_S)}
    queries = {name: maintain_counts(visits, table_dir, f"{run_dir}/{name}", group, delay_s, trigger=triggers.get(name), heartbeats=heartbeats,
                                     **(SHORT_STATE if name == "short" else {}))
               for name, group in groups.items() if group}
    return queries | {"updates": apply_update_stream(updates, table_dir, f"{run_dir}/updates", triggers.get("updates"))}


def wait(queries: dict[str, StreamingQuery]) -> None:
    """Waits until all queries end; if one fails, stops the others and raises its error."""
    try:
        for query in queries.values():
            while not query.awaitTermination(1):
                for other in queries.values():
                    if other.exception():
                        raise other.exception()
    finally:
        for query in queries.values():
            query.stop()
