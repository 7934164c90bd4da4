"""Which sources of a language write differently, and in which words.

Every source gets a word distribution, with ``SMOOTHING`` added to each
count. Two distributions differ by the sum of the absolute differences of
their terms' shares. All shares are whole parts per ``SHARE``, so results are
exact and don't depend on the order of work.

Comparing all sources of a language over all terms is a cube: source by
source by term. It is cut into cells of two source blocks and one term block.
A task owns a cell, gets the slices of both source blocks, and sums up the
differences inside it; the sums of the cells along the term axis give the
result. No task holds a whole source, a whole language or a whole vocabulary.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.hashing import FOLD
from footfall.session import materialize

SHARE = 1_000_000_000
SMOOTHING = 5
# Sources and terms per block: a cell has two source blocks and one term block.
BLOCK_SOURCES = 32
BLOCK_TERMS = 4096
# Terms that a task counts before it hands the counts on.
HELD_TERMS = 200_000

# ASCII letters in lower case and all bytes of other letters; anything else parts terms.
_TERM_BYTES = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in FOLD.tolist())

# What source_differences() returns for documents(text, lang, source), in DuckDB's dialect.
SOURCE_DIFFERENCES_SQL = r"""WITH d AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
w AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM w GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
langs AS (SELECT lang, sum(n)::HUGEINT AS total, count(*)::HUGEINT AS v FROM kept GROUP BY lang),
own AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM w GROUP BY ALL),
cells AS (SELECT g.lang, g.source, k.term, k.n AS lang_n, coalesce(o.n, 0)::HUGEINT AS n
          FROM (SELECT DISTINCT lang, source FROM d) g JOIN kept k USING (lang) LEFT JOIN own o USING (lang, source, term)),
shares AS (SELECT c.lang, c.source, c.term, c.n,
                  1 + (1000000000 * (c.n + 5)) // (sum(c.n) OVER (PARTITION BY c.lang, c.source)::HUGEINT + 5 * v) AS p,
                  1 + (1000000000 * (c.lang_n + 5)) // (total + 5 * v) AS q
           FROM cells c JOIN langs USING (lang)),
pairs AS (SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
          FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM d),
all_pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
              FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
              LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source),
terms AS (SELECT lang, source, 'term' AS part, term AS item, p - q AS value FROM shares WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
           FROM (FROM all_pairs UNION ALL FROM terms))
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 50"""


def source_differences(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """How far each source of ``docs`` (``text``, ``lang``, ``source``) is from the others of its language.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.
    Part ``pair`` has each other source of the language and the difference to
    it, largest first. Part ``term`` has the ``top_terms`` terms that the
    source uses most beyond its language's share. Equal values are ranked by
    the item's UTF-8 bytes. A language keeps the terms (runs of letters, ASCII
    ones in lower case) that at least ``min_docs`` of its documents use.

    Null texts, languages and sources count as empty ones. A source without
    terms has the same share of each. Repeated rows count as often as they
    stand there; texts may be of any length; other columns are ignored. An
    empty table gives an empty result, a source alone in its language no pair.
    """
    counts = materialize(_kept_terms(_count_terms(docs), min_docs), "source-terms")
    groups, langs = _totals(counts)
    shares = materialize(_shares(counts.where("term IS NOT NULL"), groups, langs), "source-shares")
    terms = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    ranked = _ranked(terms).where(F.col("rank") <= top_terms)
    return _ranked(_pairs(shares, groups)).unionByName(ranked)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, how often it occurs (``n``) and in how many documents, summed up in part.

    Every source also has a row with a null term.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    names = ["lang", "source", "term", "n", "docs"]

    def table(held: dict) -> pa.RecordBatch:
        rows = [(lang, source, term, n, in_docs[term]) for (lang, source), (uses, in_docs) in held.items() for term, n in uses.items()]
        lang, source, term, n, in_docs = zip(*rows)
        text = lambda values: pa.array([v and v.decode() for v in values], pa.string())
        return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(source, pa.string()), text(term), pa.array(n, pa.int64()), pa.array(in_docs, pa.int64())], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(lambda: (Counter({None: 0}), Counter())), 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                uses, in_docs = held[lang, source]
                terms = text.encode().translate(_TERM_BYTES).split()
                size -= len(uses)
                uses.update(terms)
                in_docs.update(set(terms))
                size += len(uses)
                if size > HELD_TERMS:
                    yield table(held)
                    held.clear()
                    size = 0
        if held:
            yield table(held)

    return texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _kept_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """The counts of terms that enough documents of their language use, with the language's own count."""
    per_source = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    return per_source.select(
        "lang", "source", "term", "n", F.sum("docs").over(of_term).alias("lang_docs"), F.sum("n").over(of_term).alias("lang_n"),
        (F.col("source") == F.min("source").over(of_term)).alias("first"),
    ).where(F.col("term").isNull() | (F.col("lang_docs") >= min_docs)).drop("lang_docs")


def _share(count: Column, total: Column, n_terms: Column) -> Column:
    """One more than the whole part of a term's smoothed share, in parts per ``SHARE``."""
    number = "decimal(19,0)"
    above = F.lit(SHARE).cast("decimal(10,0)") * (count + SMOOTHING).cast(number)
    below = (total + SMOOTHING * n_terms).cast(number)
    return F.call_function("div", above, below) + 1


def _totals(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per source: its total, its language's number of terms, its block, and the share of a term that it never uses; and totals per language."""
    is_term = F.col("term").isNotNull()
    per_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.when(is_term & F.col("first"), 1)).alias("firsts"))
    langs = per_source.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("firsts").alias("n_terms"), F.count("*").alias("n_sources"))
    blocks = F.ceil(F.col("n_sources") / BLOCK_SOURCES)
    unused = F.when(F.col("n_terms") > 0, _share(F.lit(0), F.col("total"), F.col("n_terms"))).otherwise(0)
    groups = per_source.join(langs, "lang").select(
        "lang", "source", "total", "n_terms", unused.alias("unused"), blocks.alias("source_blocks"),
        F.pmod(F.xxhash64("source"), blocks).alias("block"), F.ceil(F.greatest("n_terms", F.lit(1)) / BLOCK_TERMS).alias("term_blocks"))
    return materialize(groups, "source-totals"), langs


def _shares(counts: DataFrame, groups: DataFrame, langs: DataFrame) -> DataFrame:
    """Share of each term in its source and in its language."""
    known = counts.join(groups, ["lang", "source"]).join(langs.select("lang", "lang_total"), "lang")
    return known.select("lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("share"),
                        _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("lang_share"))


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The difference of every two sources of a language, by cells of the cube."""
    place = groups.select("lang", "source", "unused", "block", "source_blocks", "term_blocks")
    used = shares.join(place, ["lang", "source"]).select(
        *place.columns, F.pmod(F.xxhash64("term"), "term_blocks").alias("term_block"), "term", "share")
    # A source stands in all its cells, also where it uses none of their terms.
    present = place.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)).alias("term_block"),
                           F.lit(None).cast("string").alias("term"), F.col("unused").alias("share"))
    slices = used.unionByName(present)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("source_blocks") - 1)).alias("other")
    cells = slices.select("*", other).select(
        "lang", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "term_block", "block", "source", "term", "share")
    partial = cells.groupBy("lang", "low", "high", "term_block").applyInArrow(_cell_differences, "lang string, a string, b string, known long, value long")

    summed = partial.groupBy("lang", "a", "b").agg(F.sum("known").alias("known"), F.sum("value").alias("value"))
    side = lambda name: groups.select("lang", F.col("source").alias(name), F.col("unused").alias(f"unused_{name}"), "n_terms")
    both = summed.join(side("a"), ["lang", "a"]).join(side("b").drop("n_terms"), ["lang", "b"])
    # Terms that no source of either block uses differ by what both give to unused terms.
    value = F.col("value") + (F.col("n_terms") - F.col("known")) * F.abs(F.col("unused_a") - F.col("unused_b"))
    ends = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    return both.select("lang", value.alias("value"), F.inline(ends)).select("lang", "source", F.lit("pair").alias("part"), "item", "value")


def _cell_differences(cell: pa.Table) -> pa.Table:
    """Sums of absolute differences between the sources of a cell's two blocks, over the terms found in it."""
    sources, terms = (cell[c].combine_chunks().dictionary_encode() for c in ("source", "term"))
    source, share = sources.indices.to_numpy(), cell["share"].to_numpy()
    held = cell["term"].is_valid().to_numpy()
    table = np.zeros((len(sources.dictionary), len(terms.dictionary)), np.int64)
    table[source[~held]] = share[~held][:, None]
    table[source[held], terms.indices.fill_null(0).to_numpy()[held]] = share[held]

    rank = np.argsort(np.argsort(sources.dictionary.to_numpy(False)))  # the same of two sources comes first in every cell
    block = np.zeros(len(table), np.int64)
    block[source] = cell["block"].to_numpy()
    low, high = cell["low"][0].as_py(), cell["high"][0].as_py()
    pairs, values = [], []
    for i in np.flatnonzero(block == low):
        others = np.flatnonzero(block == high)
        others = others[rank[others] > rank[i]] if low == high else others
        pairs += [(i, j) for j in others]
        values.append(np.abs(table[others] - table[i]).sum(axis=1))
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    name = lambda of: sources.dictionary.take(pa.array(of)).cast(pa.string())
    return pa.table({"lang": pa.array([cell["lang"][0].as_py()] * len(a), pa.string()), "a": name(a), "b": name(b),
                     "known": np.full(len(a), table.shape[1]), "value": np.concatenate([np.zeros(0, np.int64), *values])})
