"""Quality rules for documents: fixed limits, and outliers among documents of the same language and source.

Five figures of each document form a vector. For every language and source,
the minimum-covariance-determinant estimate gives the centre and spread of
the most typical half of documents, whatever the rest looks like.
Documents too far from the centre, measured by that spread, are rejected.
Where a source has too few documents for an estimate of its own, that of the
language decides, and where the language has too few, that of all documents.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.llm.arrow import utf8, with_text_columns
from footfall.llm.hashing import WHITE, RangeHash, by_text, runs, windows, words
from footfall.session import materialize

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

# Share of a group's documents that its centre and spread are taken from. Junk must stay below the remaining share.
TYPICAL = 0.5
STEPS = 4
MIN_DOCS = 100  # smaller groups give no usable spread; their documents are judged by a wider group
LEVEL = ["_level", "_lang", "_source"]  # 0: a source in a language, 1: a language, 2: all documents
# Share of a group's variance that its typical half is taken to have. In a five-dimensional normal sample it is 0.52;
# figures of real texts have longer tails.
SHRINK = 0.38
# Added to the variance of each figure, so that one that hardly varies doesn't reject what differs a little.
FLOOR = 0.1
# Squared distance beyond which a document is rejected: 1 of 10 million in a normal sample of five dimensions.
MAX_DISTANCE = 41.0


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of true ``flags`` of each text; ``first``: where each text begins, with the end."""
    total = np.append(0, np.cumsum(flags, dtype=np.int64))
    return total[first[1:]] - total[first[:-1]]


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """The ``COUNTS`` of each text."""
    data, bounds = utf8(texts)
    n, ranges = len(texts), RangeHash(data)
    starts, ends, first = words(data, bounds)
    in_words = ~WHITE[data]

    line_starts, line_ends = runs(data != 10, bounds)
    solid = np.append(0, np.cumsum(in_words))
    with_word = solid[line_ends] > solid[line_starts]
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_text = np.searchsorted(bounds, line_starts, "right") - 1
    order, again = by_text(ranges(line_starts, line_ends), line_text, n)
    dup_lines = np.bincount(line_text[order[again]], minlength=n)

    hashed, text, at = windows(ranges(starts, ends), first, 3)
    order, again = by_text(hashed, text, n)
    twice = again.copy()
    twice[:-1] |= again[1:]
    repeated = np.zeros(len(starts), bool)
    for k in range(3):
        repeated[at[order[twice]] + k] = True
    code_points = in_words & ((data & 0xC0) != 0x80)
    return [np.diff(first), _per_text(code_points, bounds), _per_text(SYMBOLS[data], bounds), dup_lines,
            _per_text(repeated, first)]


def _figures() -> list[Column]:
    """The vector's parts: length, mean word length, and shares of symbols, repeated lines and repeated words."""
    n = F.greatest("n_words", F.lit(1))
    return [F.log1p("n_words"), 3 * F.log1p(F.col("word_chars") / n),
            *(F.log1p(20 * F.col(c) / n) for c in COUNTS[2:])]


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre``; ``precision`` holds the upper triangle by rows."""
    off = [F.get("x", F.lit(i)) - F.get("centre", F.lit(i)) for i in range(size)]
    pairs = combinations_with_replacement(range(size), 2)
    return reduce(add, [(1 if i == j else 2) * F.get("precision", F.lit(k)) * off[i] * off[j]
                        for k, (i, j) in enumerate(pairs)])


def _estimate(rows: DataFrame, keys: list[str], size: int, share: float) -> DataFrame:
    """Centre and precision of ``x`` in each group, from the sums of its parts and of their products."""
    triangle = list(combinations_with_replacement(range(size), 2))
    part = [F.get("x", F.lit(i)) for i in range(size)]
    sums = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.array(*(F.sum(p) for p in part)).alias("s"),
                                   F.array(*(F.sum(part[i] * part[j]) for i, j in triangle)).alias("p"))

    def invert(batches):
        for found in batches:
            centres, precisions = [], []
            for n, s, p in zip(found.pop("n"), found.pop("s"), found.pop("p")):
                centre, spread = np.array(s) / n, np.zeros((size, size))
                for (i, j), total in zip(triangle, p):
                    spread[i, j] = spread[j, i] = total / n - centre[i] * centre[j]
                inverse = np.linalg.inv(spread / share + FLOOR * np.eye(size))
                centres.append(centre.tolist())
                precisions.append([float(inverse[i, j]) for i, j in triangle])
            yield found.assign(centre=pd.Series(centres, dtype=object), precision=pd.Series(precisions, dtype=object))

    schema = T.StructType([*(rows.schema[k] for k in keys), T.StructField("centre", T.ArrayType(T.DoubleType())),
                           T.StructField("precision", T.ArrayType(T.DoubleType()))])
    return sums.mapInPandas(invert, schema)


def typical_documents(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Centre and precision per group of ``keys`` of the vectors ``x``: minimum covariance determinant.

    It starts from the documents nearest to the group's medians. Each step
    takes the mean and covariance of the nearest ``TYPICAL`` share, which
    never makes the determinant larger.
    """
    middle = [F.percentile_approx(F.get("x", F.lit(i)), [0.25, 0.5, 0.75], 1000) for i in range(size)]
    start = rows.groupBy(*keys).agg(F.array(*middle).alias("q"))
    triangle = combinations_with_replacement(range(size), 2)
    width = lambda i: (F.get(F.get("q", F.lit(i)), F.lit(2)) - F.get(F.get("q", F.lit(i)), F.lit(0))) / 1.35
    found = start.select(*keys, F.transform("q", lambda q: F.get(q, F.lit(1))).alias("centre"), F.array(*(
        1 / (width(i) * width(i) + FLOOR) if i == j else F.lit(0.0) for i, j in triangle)).alias("precision"))
    for _ in range(STEPS):
        found = materialize(found, "estimates")
        near = rows.join(found, keys).withColumn("far", _distance(size))
        # Written out, its size is known before the join, and a small one doesn't move the vectors.
        limit = materialize(near.groupBy(*keys).agg(F.percentile_approx("far", TYPICAL, 1000).alias("limit")), "limits")
        found = _estimate(near.select(*keys, "x", "far").join(limit, keys).where("far <= limit"), keys, size, SHRINK)
    return materialize(found, "estimates")


def estimates_by_source(rows: DataFrame) -> DataFrame:
    """Centre and precision for every ``_lang`` and ``_source`` of the vectors ``x``.

    They are those of the narrowest group with ``MIN_DOCS`` rows: the source in
    its language, the language, or all rows, however few.
    """
    keys = LEVEL[1:]
    sizes = materialize(rows.groupBy(*keys).agg(F.count("*").alias("n")), "sizes")
    level = F.when(F.col("n") >= MIN_DOCS, 0).when(F.col("n_lang") >= MIN_DOCS, 1).otherwise(2)
    sizes = sizes.join(sizes.groupBy("_lang").agg(F.sum("n").alias("n_lang")), "_lang")
    judged = materialize(sizes.select(*keys, level.alias("level")), "levels")

    def group(level: Column) -> Column:
        return F.struct(level.alias("_level"), F.when(level < 2, F.col("_lang")).otherwise("").alias("_lang"),
                        F.when(level < 1, F.col("_source")).otherwise("").alias("_source"))

    judged = judged.select(F.struct(*keys).alias("of"), group(F.col("level")).alias("by")).select("of", "by.*")
    members = rows.select("x", F.explode(F.array(*(group(F.lit(k)) for k in range(3)))).alias("by")).select("by.*", "x")
    members = materialize(members.join(judged.select(*LEVEL).distinct(), LEVEL, "left_semi"), "vectors")
    found = typical_documents(members, LEVEL, len(COUNTS))
    return materialize(judged.join(found, LEVEL).select("of.*", "centre", "precision"), "estimates")


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_words: int = 50,
                  max_repeat_percent: int = 50) -> DataFrame:
    """``docs``, without the text, with ``COUNTS``, ``base_failed`` and ``kept``.

    A document fails the base rules if it has under ``min_words`` words, or
    if over ``max_repeat_percent`` of them lie in three-word sequences that
    it holds twice or more. Of the rest, outliers of their language and
    source aren't kept; see :func:`estimates_by_source` for small ones. Null languages and sources are groups like any other;
    a null text has no words.
    """

    def worker():
        return lambda texts: [pa.array(c.astype(np.int64)) for c in text_counts(texts)]

    names = {*COUNTS, "base_failed", "kept"}
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in names or c == text))
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    counted = with_text_columns(docs, text, [T.StructField(c, T.LongType()) for c in COUNTS], worker, keep_text=False)
    n = F.col("n_words")
    failed = (n < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * n)
    counted = materialize(counted.withColumn("base_failed", failed), "counts").withColumns({
        "_lang": F.coalesce(F.col(lang).cast("string"), F.lit("")), "_source": F.coalesce(F.col(source).cast("string"), F.lit("")),
        "x": F.array(*_figures())})
    found = estimates_by_source(counted.where("NOT base_failed").select("_lang", "_source", "x"))
    outlier = F.coalesce(_distance(len(COUNTS)) > MAX_DISTANCE, F.lit(False))
    return counted.join(found, ["_lang", "_source"], "left").select(*rest, *COUNTS, "base_failed", (~F.col("base_failed") & ~outlier).alias("kept"))
