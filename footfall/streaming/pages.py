"""Live ranking of pages by unique visitors, from arriving log lines.

A line counts in several overlapping windows, but is kept only once, until the
last of them closes. Requests are dealt into buckets by a hash of page and
visitor, so the visitors of a page add up over the buckets. A bucket's requests
are one value in the state store. Visitors are told apart by 128 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from footfall.operators import parse as P
from footfall.streaming import runner

RANKING = "window_end timestamp, rank int, page string, visitors long, requests long"
PAGE_COUNTS = "window_end timestamp, page string, visitors long, requests long"
# Number of buckets. Each is held in memory while its requests are counted.
BUCKETS = 128
REQUESTS = pa.schema({"page": pa.string(), "low": pa.int64(), "high": pa.int64(), "line": pa.int64(), "second": pa.int64()})
OUTPUT_ROWS = 50_000


def closed_page_counts(lines: DataFrame, length_s: int, slide_s: int, delay_s: int, buckets: int = BUCKETS) -> DataFrame:
    """Visitors and requests of each page in each window that closes, in parts to be added up: see ``PAGE_COUNTS``.

    Copies of a line count once. Requests without a page only move the watermark on.
    """
    records = P.with_fields(P.drop_null_lines(lines), month_names=True).where("parsed AND log_time IS NOT NULL")
    requests = P.with_request_parts(P.with_visitor_id(records)).withWatermark("log_time", f"{delay_s} seconds")
    rows = requests.select(
        F.pmod(F.xxhash64("uri", "visitor_id"), F.lit(buckets)).cast("int").alias("bucket"), F.col("uri").alias("page"),
        F.xxhash64("visitor_id").alias("low"), F.xxhash64(F.lit("visitor"), "visitor_id").alias("high"),
        F.xxhash64("log_file", "line_no").alias("line"), F.unix_seconds("log_time").alias("second"))
    return rows.groupBy("bucket").transformWithStateInPandas(RecentRequests(length_s, slide_s), PAGE_COUNTS, "append", "EventTime")


class RecentRequests(StatefulProcessor):
    """State per bucket: the requests of windows that are still open, and up to which second windows are closed."""

    def __init__(self, length_s: int, slide_s: int) -> None:
        self.length_s, self.slide_s = length_s, slide_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("requests", "requests binary, closed long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = [pa.Table.from_pandas(batch[REQUESTS.names], REQUESTS, preserve_index=False) for batch in rows]
        yield from self._close(pa.concat_tables(new), timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._close(REQUESTS.empty_table(), timerValues)

    def _close(self, new: pa.Table, timer_values) -> Iterator[pd.DataFrame]:
        """Counts the windows that have closed since the last call; ``new`` requests count in later ones only."""
        now = timer_values.getCurrentWatermarkInMs() // 1000
        requests = new.filter(pc.is_valid(new["page"]))
        if stored := self.state.get():
            held = pa.ipc.open_stream(stored[0]).read_all()
            yield from page_counts(held, self.length_s, self.slide_s, stored[1], now)
            requests = pa.concat_tables([held, requests])
        if now > 0:
            requests = requests.filter(pc.greater(last_end(requests["second"].to_numpy(), self.length_s, self.slide_s), now))
        for timer in self.handle.listTimers():
            self.handle.deleteTimer(timer)
        if not requests.num_rows:
            self.state.clear()
            return
        requests = requests.group_by(REQUESTS.names, use_threads=False).aggregate([]).select(REQUESTS.names)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, REQUESTS) as writer:
            writer.write_table(requests)
        # Before the first watermark, no window is closed.
        self.state.update((sink.getvalue().to_pybytes(), now if now > 0 else np.iinfo(np.int64).min))
        self.handle.registerTimer((now // self.slide_s + 1) * self.slide_s * 1000 - 1)

    def close(self) -> None:
        pass


def last_end(seconds: np.ndarray, length_s: int, slide_s: int) -> np.ndarray:
    """The end of the last window that holds each of ``seconds``."""
    return (seconds + length_s) // slide_s * slide_s


def page_counts(requests: pa.Table, length_s: int, slide_s: int, after: int, until: int) -> Iterator[pd.DataFrame]:
    """``PAGE_COUNTS`` of distinct ``requests`` for the windows that end later than ``after``, up to ``until``."""
    seconds = requests["second"].to_numpy()
    first = np.maximum(seconds // slide_s, after // slide_s) + 1
    number = np.maximum(np.minimum(last_end(seconds, length_s, slide_s), until) // slide_s - first + 1, 0)
    if not number.any():
        return
    row = np.repeat(np.arange(len(seconds)), number)
    end = first[row] + np.arange(len(row)) - (np.cumsum(number) - number)[row]
    pages = requests["page"].combine_chunks().dictionary_encode()
    visits = pa.table({"end": end, "page": pages.indices.take(row), "low": requests["low"].take(row), "high": requests["high"].take(row)})
    visitors = visits.group_by(["end", "page", "low", "high"], use_threads=False).aggregate([([], "count_all")])
    counts = visitors.group_by(["end", "page"], use_threads=False).aggregate([([], "count_all"), ("count_all", "sum")])
    for start in range(0, counts.num_rows, OUTPUT_ROWS):
        part = counts.slice(start, OUTPUT_ROWS)
        yield pd.DataFrame({"window_end": pd.to_datetime(part["end"].to_numpy() * slide_s, unit="s", utc=True),
                            "page": pages.dictionary.take(part["page"]).to_pandas(),
                            "visitors": part["count_all"].to_numpy(), "requests": part["count_all_sum"].to_numpy()})


def rank_pages(counts: DataFrame, top: int) -> DataFrame:
    """The ``top`` pages of each window by visitors, then requests, then name, from parts of their counts."""
    counts = counts.groupBy("window_end", "page").agg(F.sum("visitors").alias("visitors"), F.sum("requests").alias("requests"))
    order = Window.partitionBy("window_end").orderBy(F.desc("visitors"), F.desc("requests"), "page")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("window_end", "rank", "page", "visitors", "requests")


def maintain_top_pages(lines: DataFrame, out_dir: str, checkpoint: str, top: int = 10, length_s: int = 300, slide_s: int = 60,
                       delay_s: int = 600, trigger: str | None = None) -> StreamingQuery:
    """Adds the ranking of each window to ``out_dir`` once lines ``delay_s`` later than its end have arrived.

    A window closes in all buckets in the same micro-batch, which ranks the pages. A
    batch that is repeated after a failure writes the same rows again;
    :func:`read_top_pages` leaves repetitions out.
    """
    lines.sparkSession.createDataFrame([], RANKING).write.mode("ignore").parquet(out_dir)

    def write(counts: DataFrame, batch_id: int) -> None:
        rank_pages(counts, top).write.mode("append").parquet(out_dir)

    return runner.for_each_batch(closed_page_counts(lines, length_s, slide_s, delay_s), write, checkpoint, trigger=trigger)


def read_top_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rankings so far: window_end, rank, page, visitors, requests."""
    return spark.read.schema(RANKING).parquet(out_dir).dropDuplicates(["window_end", "rank"])
