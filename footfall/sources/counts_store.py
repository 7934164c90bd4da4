"""The counts table kept as Parquet that any number of writers can update.

``{table_dir}/seed`` holds the rows the table began with. A batch that brings
something adds one small file with its newest update of each scope, under the
minute it was written in: ``{table_dir}/updates/20250603/1234/...``. Nothing is
read before writing and nothing is ever rewritten, so writers can't undo each
other's work, and neither batching nor order nor repetition changes the result.

Once a minute is over, some writer sums up everything so far in
``{table_dir}/snapshots/20250603/1234``: the newest update of each scope up to
and including that minute. Readers take the last snapshot and the few minutes
after it. Both writing and reading cost the same however long the history is.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.counts import COUNTS_COLUMNS, apply_counts, newest_per_scope, with_order_columns

UPDATES = "scope string, window_end timestamp, own boolean, emitted_at timestamp, update_id long, unq_count long, applied_at timestamp"
# A minute is summed up so many seconds after its start. A write that took longer is repeated in
# the current minute. The clocks of the writers' machines must agree to well within this time.
CLOSED_AFTER_S = 180


def seed_counts(current: DataFrame, table_dir: str) -> None:
    """Stores ``current`` as the table's rows unless it has some already."""
    rows = with_order_columns(current).select(*COUNTS_COLUMNS)
    rows.coalesce(1).write.mode("ignore").parquet(f"{table_dir.rstrip('/')}/seed")


def read_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The counts table with every stored update applied."""
    table_dir = table_dir.rstrip("/")
    seed = spark.read.parquet(f"{table_dir}/seed")
    return apply_counts(seed, _stored_updates(spark, table_dir), F.col("applied_at")).select(*COUNTS_COLUMNS)


class CountsWriter:
    """Applies batches of updates to the table in ``table_dir``; may be called by ``foreachBatch``."""

    def __init__(self, table_dir: str, clock: Callable[[], float] = time.time):
        self.table_dir, self.clock = table_dir.rstrip("/"), clock
        self.scopes: list[str] | None = None
        self.minute = ""

    def __call__(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Stores the newest of ``updates`` for each scope that the table has."""
        spark = updates.sparkSession
        if self.scopes is None:  # rows are never added, so they stay the same
            self.scopes = [r.scope for r in spark.read.parquet(f"{self.table_dir}/seed").select("scope").distinct().collect() if r.scope is not None]
        newest = newest_per_scope(updates.where(F.col("scope").isin(self.scopes))).withColumn("applied_at", F.current_timestamp())
        rows = newest.select(*(c.split()[0] for c in UPDATES.split(", "))).toArrow()  # one for each scope at most
        while rows.num_rows:
            began = self.clock()
            spark.createDataFrame(rows).coalesce(1).write.parquet(f"{self.table_dir}/updates/{_minute(began)}/{uuid.uuid4().hex}")
            if self.clock() - began < CLOSED_AFTER_S - 60:
                break
        if self.minute != _minute(self.clock()):
            self.minute = _minute(self.clock())
            self._sum_up(spark)

    def _sum_up(self, spark: SparkSession) -> None:
        """Writes a snapshot of everything up to the last minute that is over, unless there is one."""
        over = _minute(self.clock() - CLOSED_AFTER_S)
        last, minutes = _history(spark, self.table_dir)
        minutes = [m for m in minutes if m <= over]
        if minutes:
            newest = newest_per_scope(_read(spark, self.table_dir, last, minutes)).coalesce(1)
            newest.write.parquet(f"{self.table_dir}/snapshots/{minutes[-1]}/{uuid.uuid4().hex}")


def _minute(seconds: float) -> str:
    return time.strftime("%Y%m%d/%H%M", time.gmtime(seconds))


def _stored_updates(spark: SparkSession, table_dir: str) -> DataFrame:
    return _read(spark, table_dir, *_history(spark, table_dir))


def _read(spark: SparkSession, table_dir: str, snapshot: str | None, minutes: list[str]) -> DataFrame:
    folders = [f"{table_dir}/snapshots/{snapshot}"] * (snapshot is not None) + [f"{table_dir}/updates/{m}" for m in minutes]
    if not folders:
        return spark.createDataFrame([], UPDATES)
    return spark.read.schema(UPDATES).option("recursiveFileLookup", "true").parquet(*folders)


def _history(spark: SparkSession, table_dir: str) -> tuple[str | None, list[str]]:
    """The minute of the last complete snapshot, and the minutes with updates after it, in order."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(folder: str) -> list[str]:
        path = jvm.org.apache.hadoop.fs.Path(root, folder)
        return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []

    def complete(minute: str) -> bool:
        return any("_SUCCESS" in names(f"snapshots/{minute}/{one}") for one in names(f"snapshots/{minute}"))

    snapshots = (f"{day}/{minute}" for day in reversed(names("snapshots")) for minute in reversed(names(f"snapshots/{day}")))
    last = next((minute for minute in snapshots if complete(minute)), None)
    days = [day for day in names("updates") if last is None or day >= last.split("/")[0]]
    return last, [m for day in days for minute in names(f"updates/{day}") if (m := f"{day}/{minute}") > (last or "")]
