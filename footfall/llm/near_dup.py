"""Groups of near-duplicate documents by HyperMinHash sketches and exact checks.

A document is its set of word shingles. Its sketch has 128 registers: the
shingle hashes are dealt into as many buckets, and a register keeps the
number of leading zeros of its bucket's smallest hash and the ten bits that
follow them. Documents that agree in all four registers of one of 32 bands
are candidates. A pair whose sketches differ too much is dropped, and the
rest is decided on the full sets.

Exact copies are joined first and have one representative, so large groups
of copies give no pairs at all. In each band, documents are first compared
with one leader per bucket. Those of a bucket that are still in different
groups then form a cluster, and each is described by how it differs from the
cluster's usual shingles. Two documents can only be linked if both differ
little, which one comparison with the most usual document settles, or if they
share some of their differences, by which they are joined. So thousands of
variants of one text don't have to be compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrow import map_batches, slices, utf8
from footfall.llm.components import connected_components
from footfall.llm.hashing import BASE, FOLD, RangeHash, by_text, mix, windows, words
from footfall.session import materialize

BUCKETS, PER_BAND, MANTISSA = 128, 4, 10
# Two registers of unrelated sets agree with about this chance: equal zeros (1/3) and equal mantissas.
CHANCE = 2.0**-MANTISSA / 3
# The estimate from 128 registers has a standard error of at most 0.044; pairs more than this below the limit are dropped.
MARGIN = 0.2
CLUSTER_PARTS = 64

_borrow = np.argsort(np.random.default_rng(11).random((BUCKETS, BUCKETS)), axis=1)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts by text and hash, each one's text, and how many each text has."""
    data, bounds = utf8(texts)
    data = FOLD[data]
    starts, ends, first = words(data, bounds)
    hashes = RangeHash(data)(starts, ends)
    found, text, _ = windows(hashes, first, size)
    for n in range(1, size):  # texts with fewer words are one shingle
        short = np.flatnonzero(np.diff(first) == n)
        whole = np.zeros(len(short), np.uint64)
        for k in range(n):
            whole = whole * np.uint64(BASE) + hashes[first[short] + k]
        found, text = np.append(found, mix(whole + np.uint64(n))), np.append(text, short)
    order, again = by_text(found, text, len(texts))
    order = order[~again]
    return found[order], text[order], np.bincount(text[order], minlength=len(texts))


def registers(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """The sketch of each text as 16-bit registers; all zeros without shingles."""
    least = np.full(n_texts * BUCKETS, np.uint64(2**57), np.uint64)
    bucket = (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)
    # Hashes ascend within a text, so in reverse order the smallest of a bucket is assigned last.
    least[(text * BUCKETS + bucket)[::-1]] = (hashes >> np.uint64(7))[::-1]
    least = least.reshape(n_texts, BUCKETS)

    full = least < np.uint64(2**57)
    empty_text, empty = np.nonzero(~full & full.any(axis=1, keepdims=True))
    filled = least.copy()
    for step in range(BUCKETS):  # an empty bucket takes the value of the first full one in an order of its own
        if not len(empty):
            break
        lender = _borrow[empty, step]
        ok = full[empty_text, lender]
        filled[empty_text[ok], empty[ok]] = least[empty_text[ok], lender[ok]]
        empty_text, empty = empty_text[~ok], empty[~ok]

    value = (filled & np.uint64(2**57 - 1)) >> np.uint64(5)  # 52 bits, exact as a float
    length = np.frexp(value.astype(np.float64))[1].astype(np.uint64)
    zeros = np.uint64(52) - length
    mantissa = ((value << (zeros + np.uint64(1))) & np.uint64(2**52 - 1)) >> np.uint64(52 - MANTISSA)
    return np.where(full.any(axis=1, keepdims=True), zeros << np.uint64(MANTISSA) | mantissa, 0).astype(np.uint16)


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sketches, corrected for registers that agree by chance."""
    agree = (a == b).mean(axis=1)
    return (agree - CHANCE) / (1 - CHANCE)


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """``id``, set size ``n``, 128-bit set hash ``h1``, ``h2`` and the sketch as one long per band, of ``id``, ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 1):
                hashes, text, count = shingles(piece.column(1), size)
                ends = np.append(0, np.cumsum(count))
                sums = [np.append(np.uint64(0), np.cumsum(h)) for h in (hashes, mix(hashes ^ np.uint64(BASE)))]
                bands = registers(hashes, text, len(count)).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(count) + 1) * bands.shape[1], pa.int32()), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays([
                    piece.column(0), pa.array(count), *(pa.array((s[ends[1:]] - s[ends[:-1]]).view(np.int64)) for s in sums), lists,
                ], names=["id", "n", "h1", "h2", "bands"])

    return map_batches(docs, run, "id long, n long, h1 long, h2 long, bands array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """The full shingle set of each row of ``id``, ``text``, as hashes in ascending order, taken as unsigned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 1):
                hashes, _, count = shingles(piece.column(1), size)
                ends = pa.array(np.append(0, np.cumsum(count)), pa.int32())
                items = pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([piece.column(0), items], names=["id", "items"])

    return map_batches(docs, run, "id long, items array<long>")


def _alike(pairs: DataFrame, sketches: DataFrame, min_percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sketches don't rule out that they are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (c.flatten().to_numpy().view(np.uint16).reshape(-1, BUCKETS) for c in batch.columns[2:])
            ok = similarity(a, b) >= min_percent / 100 - MARGIN
            yield batch.select([0, 1]).filter(pa.array(ok))

    both = (pairs.join(sketches.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("bands").alias("ra")), "a")
            .join(sketches.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("bands").alias("rb")), "b")
            .where(100 * F.least("na", "nb") >= min_percent * F.greatest("na", "nb")))
    return map_batches(both.select("a", "b", "ra", "rb"), run, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The ``pairs`` whose full sets are similar enough. Spark compares them, so no batch of full sets is sent to Python."""
    both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    both = both.select("a", "b", F.expr("size(sa) + size(sb)").alias("sizes"), F.size(F.array_intersect("sa", "sb")).alias("shared"))
    return both.where(f"100L * shared >= {min_percent}L * (sizes - shared)").select("a", "b")


def _with_cluster(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """``rows`` (``row``, ``cluster``, ...) with the columns of ``clusters``, which has at most one row per cluster.

    Rows of a large cluster are dealt over many tasks; each gets a copy of the cluster's row.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(CLUSTER_PARTS)))
    parts = rows.select("cluster", "part").distinct().join(clusters, "cluster")
    return rows.join(parts, ["cluster", "part"], "left").drop("part")


def _differences(sets: DataFrame, min_percent: int) -> DataFrame:
    """How each of ``sets`` (``row``, ``cluster``, ``id``, ``label``, ``items``) differs from its cluster's usual items.

    Usual are the items of more than half of a cluster's sets. ``shared`` has
    the differences that others of the cluster may have as well, rare ones
    first, in an order that holds for the whole cluster; ``alone`` is the
    number of the others. With ``excess`` = (100 + min_percent) * differences
    - (100 - min_percent) * items, two sets are similar enough if and only if
    their excesses add up to at most 2 * (100 + min_percent) * the number of
    differences that they share.
    """
    items = sets.select("cluster", "row", F.explode("items").alias("item"))
    sizes = sets.groupBy("cluster").agg(F.count("*").alias("sets"))
    counts = items.groupBy("cluster", "item").agg(F.count("*").alias("holders")).where("holders > 1")
    counts = materialize(counts.join(sizes, "cluster"), "holders")

    def listed(rarity: str):
        return F.sort_array(F.collect_list(F.struct(F.expr(rarity).alias("rarity"), "item")))["item"]

    # At most twice as long as the cluster's average set.
    usual = counts.where("2 * holders > sets").groupBy("cluster").agg(listed("sets - holders").alias("usual"))
    extra = (items.join(counts.where("2 * holders <= sets"), ["cluster", "item"])
             .groupBy("row").agg(listed("holders").alias("extra")))
    none = F.array().cast("array<long>")
    found = (_with_cluster(sets, usual).join(extra, "row", "left")
             .withColumns({"extra": F.coalesce("extra", none), "usual": F.coalesce("usual", none)})
             .withColumn("missing", F.array_except("usual", "items"))
             .withColumn("alone", F.expr("size(items) - size(extra) - (size(usual) - size(missing))"))
             .withColumn("shared", F.concat("extra", "missing")))
    excess = F.expr(f"{100 + min_percent}L * (alone + size(shared)) - {100 - min_percent}L * size(items)")
    return found.select("row", "cluster", "id", "label", "alone", "shared", excess.alias("excess"))


def _links_within(sets: DataFrame, min_percent: int) -> tuple[DataFrame, DataFrame]:
    """Certain links and pairs to check, between ``sets`` of one cluster and different labels.

    Every link that is in neither joins two sets that the certain links join too.
    """
    apart = materialize(_differences(sets, min_percent), "differences")
    nearest = apart.groupBy("cluster").agg(F.min(F.struct("excess", "id")).alias("nearest"))
    apart = _with_cluster(apart, nearest).withColumn("near", F.expr("excess + nearest.excess <= 0"))
    certain = apart.where("near AND id != nearest.id").select(F.col("nearest.id").alias("a"), F.col("id").alias("b"))

    # Of two sets that must share k differences, each has one of these among all but its last k - 1. The one with
    # the smaller excess knows a higher k, as the other's excess is no smaller than its own.
    unit = 100 + min_percent
    few = F.expr(f"alone + size(shared) + 1 - greatest(1, ceil(excess / {unit}))")
    many = F.expr(f"alone + size(shared) + 1 - greatest(1, ceil((excess + nearest.excess) / {2 * unit}))")
    rows = apart.withColumns({"few": few - F.col("alone"), "many": F.greatest(many - F.col("alone"), F.lit(0)).cast("int")})
    rows = rows.select("row", "cluster", "id", "label", "near", "excess", "few", F.size("shared").alias("size"),
                       F.posexplode(F.slice("shared", F.lit(1), F.col("many"))).alias("place", "item"))
    rows = materialize(rows, "shared-differences")
    own = ("row", "id", "label", "near", "excess", "size", "place")
    lower = rows.where("place < few").select("cluster", "item", *(F.col(c).alias(f"{c}2") for c in own))
    # All sets of a cluster list their differences in one order, so what two share stands before or after in both.
    after = "least(size - place, size2 - place2)"
    pairs = rows.join(lower, ["cluster", "item"]).where(
        "label != label2 AND NOT (near AND near2) AND (excess2 < excess OR excess2 = excess AND id2 < id) "
        f"AND {2 * unit}L * (least(place, place2) + {after}) >= excess + excess2")
    pairs = pairs.groupBy("row", "row2", "id", "id2", (F.col("excess") + F.col("excess2")).alias("excess")).agg(
        F.count("*").alias("found"), F.min(F.expr(after)).alias("after")).where(f"{2 * unit}L * (found + after - 1) >= excess")
    return certain, pairs.select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and whether it is ``kept``.

    Two documents are linked if ``100 * shared >= min_percent * all`` holds
    for their sets of ``shingle_words`` consecutive words, with A-Z in lower
    case. A document belongs with all it reaches over links, and the smallest
    id of a group is kept. One with fewer words is a single shingle; null
    texts and those without a word are linked with nothing. Rows without an
    id are kept, with a null component. Rows that repeat an id are one
    document.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    rows = materialize(sketch(docs, shingle_words), "sketches")
    some = rows.where("n > 0 AND id IS NOT NULL")
    copies = materialize(some.groupBy("h1", "h2", "n").agg(F.min("id").alias("first")), "copies")
    sketches = materialize(some.join(copies.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
                           .dropDuplicates(["id", "h1", "h2"]), "distinct-sketches")

    bands = sketches.select("id", F.posexplode("bands").alias("band", "key"))
    shared = bands.groupBy("band", "key").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
    shared = materialize(shared.where("leader < last").drop("last"), "buckets")
    members = materialize(bands.join(shared, ["band", "key"]), "members")

    led = members.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    led = materialize(_alike(led, sketches, min_percent), "pairs")
    ids = led.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = materialize(_sets(docs.join(ids, "id", "left_semi"), shingle_words), "sets")
    links = materialize(_confirmed(led, sets, min_percent), "confirmed")
    groups = connected_components(links)

    label = F.coalesce("component", "id").alias("label")
    labelled = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select("band", "key", "leader", "id", label)
    mixed = labelled.groupBy("band", "key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    rest = materialize(labelled.join(mixed.select("band", "key"), ["band", "key"]).select("leader", "id", "label").distinct(), "rest")
    if not rest.isEmpty():
        clusters = connected_components(rest.select(F.col("leader").alias("a"), F.col("id").alias("b"))).toDF("id", "cluster")
        apart = rest.select("id", "label").distinct().join(clusters, "id")
        sets = _sets(docs.join(apart, "id", "left_semi"), shingle_words).join(apart, "id")
        sets = materialize(sets.withColumn("row", F.monotonically_increasing_id()), "sets")  # ids may repeat
        certain, pairs = _links_within(sets, min_percent)
        pairs = materialize(_alike(pairs, sketches, min_percent), "pairs").join(led, ["a", "b"], "left_anti")
        links = links.union(certain).union(_confirmed(pairs, sets.select("id", "items"), min_percent))
        groups = connected_components(links)

    groups = groups.withColumnRenamed("node", "first")
    return (rows.join(copies.join(groups, "first", "left"), ["h1", "h2", "n"], "left")
            .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")))
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))
