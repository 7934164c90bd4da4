"""Removes passages that occur more than once in a corpus, byte by byte.

A byte goes if some string of ``length`` bytes that covers it also starts
anywhere else. Sorting the suffixes of all positions would find these
strings; most positions can be ruled out first:

1. Each string is represented by its anchor, the piece of half its length with
   the smallest hash. Neighbouring strings mostly share one. Equal strings
   have equal anchors, so strings whose anchor occurs once are unique.
2. Where all strings of an anchor lie in the same surroundings as elsewhere,
   they are all repeated. This settles the inside of copied passages.
3. The suffixes that remain, at the edges of passages, are cut into tokens of
   half the length, range-partitioned by their leading tokens with sampled
   splitters, sorted in each partition one token after another, and compared
   with their neighbours, also across the partitions' boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.llm.arrow import slices, utf8
from footfall.llm.hashing import BASE, RangeHash, mix
from footfall.llm.row_ids import with_row_ids
from footfall.session import materialize

TOKENS = 2
SURROUNDINGS = 0xD1342543DE82EF95


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same anchor: text, first start, number of strings, hashes of anchor and surroundings."""
    piece = length // TOKENS
    width = length - piece + 1
    starts = np.arange(max(len(data) - length + 1, 0))
    text = np.searchsorted(bounds, starts, "right") - 1
    starts = starts[ok := starts + length <= bounds[text + 1]]
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(len(data) - piece + 1)
    hashes = RangeHash(data)(at, at + piece)
    places = np.uint64((1 << len(data).bit_length()) - 1)
    least, span = hashes & ~places | at.astype(np.uint64), 1  # of equal hashes, the leftmost is least
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    anchor = (np.minimum(least[starts], least[starts + width - span]) & places).astype(np.int64)

    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)))
    count = np.diff(np.append(new, len(starts)))
    first, anchor = starts[new], anchor[new]
    around = RangeHash(data, SURROUNDINGS)(first, first + count - 1 + length)
    return text[ok][new], first, count, hashes[anchor], mix(around + (anchor - first).astype(np.uint64))


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                data, bounds = utf8(part.column(1))
                text, first, count, anchor, around = anchors(data, bounds, length)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(text)), pa.array((first - bounds[text]).astype(np.int64)),
                    pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64)),
                ], names=["id", "start", "n", "anchor", "around"])

    return docs.mapInArrow(run, "id long, start long, n int, anchor long, around long")


def _suffixes(docs: DataFrame, length: int) -> DataFrame:
    """The tokens of the strings that begin in the ``runs`` (``start``, ``n``, ``open``) of each document."""
    piece = length // TOKENS
    names = [f"t{k}" for k in range(TOKENS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                data, bounds = utf8(part.column(1))
                lists = part.column(2)
                row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
                first, n, open_ = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
                run_of = np.repeat(np.arange(len(row)), n)
                start = first[run_of] + np.arange(len(run_of)) - np.repeat(np.cumsum(n) - n, n)
                at, hashed = start + bounds[row[run_of]], RangeHash(data)
                ends = [at + piece * k for k in range(TOKENS)] + [at + length]
                yield pa.RecordBatch.from_arrays([
                    *(pa.array(hashed(i, j).view(np.int64)) for i, j in zip(ends, ends[1:])),
                    part.column(0).take(pa.array(row[run_of])), pa.array(start), pa.array(open_[run_of]),
                ], names=[*names, "id", "start", "open"])

    return docs.mapInArrow(run, ", ".join(f"{t} long" for t in names) + ", id long, start long, open boolean")


def sort_by_tokens(tokens: list[np.ndarray]) -> np.ndarray:
    """The order of rows by their ``tokens``; each token only sorts those that the ones before left equal."""
    order = np.argsort(tokens[0], kind="stable")
    tied = np.append(False, tokens[0][order[1:]] == tokens[0][order[:-1]])
    for token in tokens[1:]:
        rows = np.flatnonzero(tied | np.append(tied[1:], False))
        group = np.cumsum(~tied[rows])
        order[rows] = order[rows][np.lexsort((token[order[rows]], group))]
        tied[1:] &= token[order[1:]] == token[order[:-1]]
    return order


def _repeated(suffixes: DataFrame) -> DataFrame:
    """``id`` and ``start`` of the ``open`` suffixes that equal another one."""
    names = suffixes.columns
    tokens = names[:TOKENS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        values = [table.column(t).to_numpy() for t in tokens]
        order = sort_by_tokens(values)
        same = np.logical_and.reduce([v[order[1:]] == v[order[:-1]] for v in values])
        again = np.append(False, same) | np.append(same, False)
        edge = np.zeros(len(order), np.int32)
        edge[0], edge[-1] = 1, 2
        if len(order) == 1:
            edge[0] = 3
        kept = again & table.column("open").to_numpy()[order] | (edge > 0)
        out = table.take(pa.array(order[kept])).append_column("again", pa.array(again[kept])).append_column("edge", pa.array(edge[kept]))
        place = np.full(len(out), TaskContext.get().partitionId(), np.int32)
        yield from out.append_column("place", pa.array(place)).to_batches()

    schema = T.StructType([*suffixes.schema, T.StructField("again", T.BooleanType()),
                           T.StructField("edge", T.IntegerType()), T.StructField("place", T.IntegerType())])
    # The id and start as last keys let the splitters cut through a suffix that very many documents share.
    parts = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(suffixes.repartitionByRange(parts, *tokens, "id", "start").mapInArrow(run, schema), "repeated")
    # Two rows per partition at most.
    edges = found.where("edge > 0").withColumn("key", F.array(*tokens))
    order = Window.orderBy("place", F.col("edge") == 2)
    edges = edges.withColumns({"before": F.lag("key").over(order), "after": F.lead("key").over(order)})
    across = edges.where("NOT again AND open AND (key = before OR key = after)")
    return found.where("again AND open").select("id", "start").union(across.select("id", "start"))


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """``id``, ``start``, ``end`` of byte ranges that repeated strings of ``length`` bytes cover, of ``id``, ``text``.

    ``length`` is even. Ranges of a document may overlap.
    """
    rows = _anchor_rows(docs, length)
    shared = materialize(rows.groupBy("anchor").agg(F.count("*").alias("c")).where("c > 1").select("anchor"), "anchors")
    rows = materialize(rows.join(shared, "anchor"), "anchored")
    places = rows.groupBy("anchor", "around").agg(
        F.count("*").alias("c"), F.min(F.struct("id", "start", "n")).alias("one"))
    places = materialize(places, "surroundings")
    copied = rows.join(places.where("c > 1").select("anchor", "around"), ["anchor", "around"])
    end = F.col("start") + F.col("n") - 1 + length

    several = materialize(places.groupBy("anchor").agg(F.count("*").alias("k")).where("k > 1").select("anchor"), "edges")
    edges = places.join(several, "anchor").select("one.*", (F.col("c") == 1).alias("open"))
    edges = edges.groupBy("id").agg(F.collect_list(F.struct("start", "n", "open")).alias("runs"))
    suffixes = _suffixes(docs.join(edges, "id").select("id", "text", "runs"), length)
    single = _repeated(suffixes)
    return copied.select("id", "start", end.alias("end")).union(
        single.select("id", "start", (F.col("start") + length).alias("end")))


def drop_repeats(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and, in UTF-8 bytes, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes left as ``kept``.

    All copies of a repeated passage go. What is repeated is judged on the
    texts as they are, not on what is left of them. Null texts count as
    empty, and texts may be of any length. Each row gives one, also where ids
    repeat; repeated rows are copies of each other. Rows without an id keep
    their text, and nothing counts as a repetition of it.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    docs = with_row_ids(docs, "doc_id", "text", "id", "repeated").select("id", "text", "doc_id")
    spans = repeated_spans(docs.where("id IS NOT NULL").select("id", "text"), length)
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                data, bounds = utf8(part.column(1))
                edge = np.zeros(len(data) + 1, np.int64)
                lists = part.column(2)
                row = np.repeat(np.arange(len(lists)), np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
                start, end = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in lists.flatten().flatten())
                np.add.at(edge, start + bounds[row], 1)
                np.add.at(edge, end + bounds[row], -1)
                gone = np.cumsum(edge)[:-1] > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                heads = bounds[:-1][bounds[:-1] < len(data)]
                begins[heads] = gone[heads]
                total, spans = (np.append(0, np.cumsum(x))[bounds] for x in (gone, begins))
                left = [data[i:j][~gone[i:j]].tobytes() for i, j in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), *(pa.array(np.diff(x)) for x in (bounds, total, spans)), pa.array(left, pa.binary()),
                ], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "id", "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
