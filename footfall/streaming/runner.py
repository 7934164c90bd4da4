"""Starting streaming queries with a checkpoint and a folder or topic sink.

A stateful query fixes its number of state partitions and its state store
when it first starts, and keeps both in its checkpoint. New queries started
here use as many state partitions as the cluster has cores (rather than
whatever the session's batch shuffles use) and the RocksDB state store,
which keeps large window state off the JVM heap, unless told otherwise; the
session's own settings are restored once the query has started.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_PARTITIONS = "spark.sql.shuffle.partitions"
_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_partitions(df: DataFrame, partitions: int | None, state_store: str | None = ROCKSDB):
    spark = df.sparkSession
    if partitions is None:
        try:
            partitions = spark.sparkContext.defaultParallelism
        except (AttributeError, NotImplementedError):
            partitions = None
    previous = {key: spark.conf.get(key) for key in (_PARTITIONS, _STORE)}
    if partitions:
        spark.conf.set(_PARTITIONS, str(partitions))
    if state_store:
        spark.conf.set(_STORE, state_store)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def _trigger(writer, trigger: str | None):
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def to_folder(df: DataFrame, out_dir: str, checkpoint: str, output_mode: str = "append",
              trigger: str | None = None, name: str | None = None,
              state_partitions: int | None = None, state_store: str | None = ROCKSDB) -> StreamingQuery:
    """Appends a stream to a Parquet folder, exactly once per checkpointed micro-batch.

    ``trigger`` is ``None``/``"available_now"`` (process what has arrived,
    then stop), ``"once"`` or a processing-time interval such as ``"1 second"``.
    """
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    with _state_partitions(df, state_partitions, state_store):
        return _trigger(writer, trigger).start(out_dir)


def to_topic(df: DataFrame, kafka_options: dict[str, str], checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Publishes ``(topic, key, value)`` rows to the topics they name (at least once)."""
    from pyspark.sql import functions as F
    out = df.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    writer = out.writeStream.format("kafka").options(**kafka_options).option("checkpointLocation", checkpoint)
    with _state_partitions(df, None):
        return _trigger(writer, trigger).start()


def for_each_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append", trigger: str | None = None,
                   state_partitions: int | None = None, state_store: str | None = ROCKSDB) -> StreamingQuery:
    """Hands every micro-batch to ``fn(batch, batch_id)``; a replayed batch keeps its id."""
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(output_mode)
    with _state_partitions(df, state_partitions, state_store):
        return _trigger(writer, trigger).start()


def run(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Waits for a query with a finite trigger; raises if it failed."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
    return query
