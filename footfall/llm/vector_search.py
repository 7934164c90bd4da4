"""Nearest vectors by inner product, through an index of pivot orders.

Some vectors of the table serve as pivots. Each vector is represented by the
order in which its nearest pivots follow each other; vectors that lie close
together see the pivots in nearly the same order. An inverted file posts each
vector under each of its pivots, with the pivot's place in its order. A search
walks the postings of the pivots nearest to the query, adds up how far each
stands from its place in the query's order (Spearman's footrule), and reranks
the closest orders by the true inner product.

The table is dealt into blocks with an inverted file each, the queries into
blocks as well. A task searches one block of queries in one block of vectors;
the best of all blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Pivots are chosen from a sample of so many vectors at most, and none from near another one.
SAMPLE = 2048
PIVOTS = 256
PIVOT_COSINE = 0.9
# Pivots of a query that are looked up, and the place from which on all places count as one.
QUERY_ORDER = 48
ORDER = 128
# Share of each block that is reranked. Vectors without clear neighbours need much of it:
# among 51,000 vectors of 64 components in ten loose clusters, 0.1 finds about 94 % of the true neighbours.
RERANKED = 0.1
# Most vectors and most queries in a block. Small tables are dealt into a few blocks as well.
BLOCK_VECTORS = 32_768
BLOCK_QUERIES = 16_384
FEW_BLOCKS = 4
SMALL_BLOCK = 512

FOUND = "query_id long, vec_id long, score double"


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that have an id and a finite vector other than zero."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), vector.alias("vector"))
    return rows.where("vec_id IS NOT NULL AND vector IS NOT NULL").where(
        F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, reranked: float = RERANKED) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query that the index finds.

    Both tables have ``vec_id`` and ``vector``, as :func:`usable_vectors` gives
    them; a query never finds rows with its own id. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores are ranked by
    ``vec_id``. Raises ``ValueError`` if vectors differ in length.

    Equal orders are reranked together, so copies of one vector are found or
    missed together. Rows with one id count as rows of their own. A block with
    few vectors is reranked whole. An empty table on either side gives an
    empty result.
    """
    sizes = vectors.agg(F.count("*"), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    n_queries = queries.count()
    if not sizes[0] or not n_queries:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if sizes[1] != sizes[2]:
        raise ValueError(f"vectors have {sizes[1]} to {sizes[2]} components")

    pivots = _pivots(vectors)
    vector_blocks, query_blocks = _blocks(sizes[0], BLOCK_VECTORS), _blocks(n_queries, BLOCK_QUERIES)
    own = lambda blocks: F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    data = vectors.select(own(vector_blocks).cast("int").alias("part"), every(query_blocks).alias("query_part"), "vec_id", "vector")
    asked = queries.select(every(vector_blocks).alias("part"), own(query_blocks).cast("int").alias("query_part"), "vec_id", "vector")

    def search(asked: pa.Table, data: pa.Table) -> pa.Table:
        if not asked.num_rows or not data.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        index = PivotIndex(*_arrays(data), pivots)
        return index.search(*_arrays(asked), k, reranked)

    cell = ["part", "query_part"]
    found = asked.groupBy(cell).cogroup(data.groupBy(cell)).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(rows: int, most: int) -> int:
    return max(-(-rows // most), min(FEW_BLOCKS, -(-rows // SMALL_BLOCK)))


def _arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("vec_id").combine_chunks()
    flat = np.concatenate([c.flatten().to_numpy() for c in rows["vector"].chunks])
    return rows["vec_id"].to_numpy(), flat.reshape(rows.num_rows, -1)


def _pivots(vectors: DataFrame) -> np.ndarray:
    """Directions of ``PIVOTS`` vectors at most, chosen by a hash of their components."""
    rows = vectors.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE).collect()
    sample = np.array([r.vector for r in rows])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    chosen = sample[:1]
    for vector in sample[1:]:
        if len(chosen) < PIVOTS and (chosen @ vector).max() < PIVOT_COSINE:
            chosen = np.vstack([chosen, vector])
    return chosen


class PivotIndex:
    """An inverted file over the pivot orders of some vectors: under each pivot, its place in the order of every vector."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        self.ids, self.vectors, self.pivots = ids, vectors, pivots
        order = np.argsort(self._orders(vectors), axis=1)  # the place of each pivot
        self.places = np.ascontiguousarray(np.minimum(order, ORDER).astype(np.int16).T)

    def _orders(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, reranked: float) -> pa.Table:
        """The best ``k`` vectors for each query: ``query_id``, ``vec_id``, ``score``."""
        n = max(int(len(self.ids) * reranked), 10 * k)
        found = []
        for query_id, query, order in zip(ids, queries, self._orders(queries)[:, :QUERY_ORDER]):
            rows = np.flatnonzero(self.ids != query_id)
            if n < len(rows):
                footrule = np.zeros(len(self.ids), np.int16)
                for place, pivot in enumerate(order):
                    apart = self.places[pivot] - np.int16(place)
                    footrule += np.abs(apart, out=apart)
                rows = rows[footrule[rows] <= np.partition(footrule[rows], n)[n]]
            score = self.vectors[rows] @ query
            if len(rows) > k:  # the sums below may differ from these in their last bits
                rows = rows[score >= np.partition(score, -k)[-k] - 1e-9 * np.abs(score).max()]
            score = (self.vectors[rows] * query).sum(axis=1)
            best = np.lexsort((self.ids[rows], -score))[:k]
            found.append((np.full(len(best), query_id), self.ids[rows[best]], score[best]))
        query_id, vec_id, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
