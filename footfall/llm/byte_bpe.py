"""Byte-level BPE: texts to token ids and back, with a local rank file.

Null texts count as empty. Every row gives one row and keeps its columns,
so repeated rows, extra columns and empty tables need no special care.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from footfall.llm.arrow import map_batches, with_text_columns

# How the ranks' authors cut a text into pieces before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No piece holds white space after another character, so a text can be cut there.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")

LONG_TEXT = 200_000  # characters; longer texts are encoded in parts of about this size


@lru_cache(maxsize=4)
def encoding(rank_file: str):
    """The tiktoken encoding of ``rank_file``; a relative path is looked up in ``TOKENIZER_DIR``."""
    import tiktoken

    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), rank_file), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """``text`` in parts of at least ``size`` characters whose ids, joined, are the ids of the whole."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of column ``text`` in a new column, in place of the text."""

    def worker():
        bpe = encoding(rank_file)

        def run(texts: pa.Array) -> list[pa.Array]:
            found = [[i for part in parts(value or "") for i in bpe.encode_ordinary(part)]
                     for value in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            flat = np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1]))
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]

        return run

    return with_text_columns(docs, text, [T.StructField(ids, T.ArrayType(T.IntegerType()))], worker, keep_text=False)


def decode(encoded: DataFrame, rank_file: str, ids: str = "ids", data: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes its ``ids`` stand for in a new column; they need not be valid UTF-8."""
    schema = T.StructType([*(f for f in encoded.schema if f.name != data), T.StructField(data, T.BinaryType())])
    at = encoded.drop(data).columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(rank_file)
        for batch in batches:
            lists = batch.column(at)
            texts = [None if row is None else bpe.decode_bytes(row) for row in (x.as_py() for x in lists)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=schema.names)

    return map_batches(encoded.drop(data), run, schema)
