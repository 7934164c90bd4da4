"""Token ids of a corpus in compressed blocks, in the order of document ids.

The store is a Parquet table with one row per block: the ids of some whole
documents, compressed by :mod:`footfall.llm.range_coder`, with the documents'
ids and lengths. ``part`` and ``before`` say where a block's ids begin: after
those of all smaller parts, and after ``before`` ids of its own part.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.arrow import slices
from footfall.llm.range_coder import compress, decompress

BLOCK_IDS = 2_000_000
SLICE_BYTES = 1 << 22
CACHED_PIECES = 600_000
# Letters that have one code point in every normal form, and one letter as their lower case.
LETTERS, SIGNS = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]", r"[!-/:-@\[-`{-~]"
LATIN = re.compile(f"{LETTERS}+")
SPACE = "\u0120"  # how byte-level tokenizers spell a space
COLUMNS = "part int, before long, doc_ids array<long>, lengths array<long>, block binary"


class Words:
    """Ids of texts by a word-level tokenizer, which never joins what white space separates.

    Texts are cut at spaces and line ends. Most words are Latin letters with
    or without ASCII signs after them, which the tokenizer cuts in two and
    puts in lower case. The ids of recent pieces are remembered, so that a
    frequent one is only encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path))
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.spell = ByteLevel(add_prefix_space=False, use_regex=False)
        self.symbols = self.tokenizer.get_vocab_size()
        self.packed = [n.to_bytes(4, "little") for n in range(self.symbols)]
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        packed, model = self.packed, self.tokenizer.model
        latin, other = [], []
        for piece in pieces:
            (latin if LATIN.fullmatch(piece) else other).append(piece)
        if latin:
            spelled = self.spell.pre_tokenize_str(" ".join(latin))[0][0].split(SPACE)
            for piece, letters in zip(latin, spelled, strict=True):
                self.known[piece] = b"".join([packed[t.id] for t in model.tokenize(letters)])
        for piece, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[piece] = b"".join([packed[i] for i in found.ids])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` one after another, with ``end_id`` after each, and how many each text has."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        first = words.offsets.to_numpy().astype(np.int64)
        words = words.flatten().dictionary_encode()
        cut = pc.extract_regex(words.dictionary, f"^(?P<letters>{LETTERS}*)(?P<signs>{SIGNS}*)$")
        letters, signs = (pc.struct_field(cut, n) for n in ("letters", "signs"))
        whole = pc.is_null(cut)
        pieces = pa.concat_arrays([pc.if_else(whole, words.dictionary, pc.utf8_lower(letters)), pc.if_else(whole, "", signs)])
        pieces = pieces.dictionary_encode()
        keys = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) + len(keys) > CACHED_PIECES:
            self.known.clear()
        if new := [k for k in keys if k not in self.known]:
            self._learn(new)

        found = [*(self.known[k] for k in keys), self.packed[end_id]]
        ids = np.frombuffer(b"".join(found), "<u4")
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begin = np.cumsum(size) - size
        of_word = pieces.indices.to_numpy().reshape(2, -1).T[words.indices.to_numpy()]
        order = np.insert(of_word.ravel(), 2 * (first[1:] - first[0]), len(keys))
        sizes = size[order]
        ends = np.cumsum(sizes)
        at = np.repeat(begin[order] - (ends - sizes), sizes) + np.arange(sizes.sum())
        last = ends[2 * (first[1:] - first[0]) + np.arange(len(texts))]
        return ids[at], np.diff(last, prepend=0)


@lru_cache(maxsize=1)
def encoder(path: str) -> Words:
    """One per worker process, which keeps what it remembers from task to task."""
    return Words(path)


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encodes all of ``docs`` into a new store at ``path``; ``end_id`` follows each document.

    Null texts count as empty. Documents without an id come first; the order
    of rows with the same id is arbitrary.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        part, before, waiting = TaskContext.get().partitionId(), 0, 0
        keys: list[pa.Array] = []
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            ids, lengths = (np.concatenate(x) for x in zip(*found))
            doc_ids = pa.concat_arrays(keys)
            every = pa.array([0, len(doc_ids)], pa.int32())
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.ListArray.from_arrays(every, doc_ids),
                pa.ListArray.from_arrays(every, pa.array(lengths)), pa.array([compress(ids, words.symbols)], pa.binary())],
                names=["part", "before", "doc_ids", "lengths", "block"])

        for batch in batches:
            for piece in slices(batch, 1, SLICE_BYTES):
                keys.append(piece.column(0))
                found.append(words.encode(piece.column(1), end_id))
                waiting += len(found[-1][0])
                if waiting >= BLOCK_IDS:
                    yield block()
                    before, waiting, keys, found = before + waiting, 0, [], []
        if keys:
            yield block()

    docs.repartitionByRange(parts, "id").sortWithinPartitions("id").mapInArrow(run, COLUMNS).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before) and ``ids`` of each document of a store.

    ``ids`` are little-endian unsigned 32-bit integers. A damaged block
    raises an error.
    """
    blocks = spark.read.schema(COLUMNS).parquet(path)
    # One row per part: as many as the store was written with, however large it is.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    first = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, keys, lengths, block in zip(*batch.columns):
                ids = decompress(block.as_py())
                ends = np.append(0, np.cumsum(lengths.values.to_numpy()))
                yield pa.RecordBatch.from_arrays([
                    keys.values, pa.array(start.as_py() + ends[:-1]),
                    pa.array([ids[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary())],
                    names=["doc_id", "start", "ids"])

    placed = blocks.join(F.broadcast(first), "part").select((F.col("first") + F.col("before")).alias("start"), "doc_ids", "lengths", "block")
    return placed.mapInArrow(run, "doc_id long, start long, ids binary")
