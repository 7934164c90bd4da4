"""Adds columns that Python computes from a text column, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 19
BATCH_BYTES = 1 << 22


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` one after another, and where each begins, with the end; nulls are empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: int = 0, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of whole rows with about ``size`` bytes of text each; a longer text stands alone."""
    bounds = utf8(batch.column(text))[1]
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow(run, schema)`` in batches of about ``BATCH_BYTES``, as several tasks hold theirs beside Spark's memory.

    Spark's own limit is 64 MB for each. The lower one holds for the session
    from now on, unless it has a limit of its own.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if df.sparkSession.conf.get(key, None) is None:
        df.sparkSession.conf.set(key, str(BATCH_BYTES))
    return df.mapInArrow(run, schema)


def with_text_columns(docs: DataFrame, text: str, fields: list[T.StructField],
                      worker: Callable[[], Callable[[pa.Array], list[pa.Array]]],
                      keep_text: bool = True) -> DataFrame:
    """``docs`` with ``fields`` added, which a function makes from column ``text``.

    ``worker`` runs once per task and returns that function; it gets some
    rows' texts and returns one array per field. Columns of ``docs`` that are
    named like a new field are replaced.
    """
    new = {f.name for f in fields}
    kept = [c for c in docs.columns if c not in new and (keep_text or c != text)]
    source = docs.select(F.col(f"`{text}`").cast("string").alias("_text"), *(F.col(f"`{c}`") for c in kept))
    schema = T.StructType([*source.schema.fields[1:], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = None
        for batch in batches:
            make = make or worker()
            for piece in slices(batch):
                yield pa.RecordBatch.from_arrays([*piece.columns[1:], *make(piece.column(0))], names=schema.names)

    return map_batches(source, run, schema)
