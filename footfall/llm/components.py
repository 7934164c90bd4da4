"""Connected components of a graph given as an edge table, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import materialize

PARTS = 64  # tasks that may share the links of one node


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) can reach, as ``node``, ``component``.

    Each pass links the larger neighbours of every node to its smallest one,
    then does the same for the smaller neighbours; long chains halve, so the
    passes grow with the logarithm of the longest path. Minima are combined
    before rows are shuffled, and no task gets all links of a busy node.
    Every pass is written out. Edges with a null end are ignored; a node whose
    only link is to itself has no row.
    """
    high = F.greatest("a", "b").alias("high")
    low = F.least("a", "b").alias("low")
    links = materialize(edges.where("a IS NOT NULL AND b IS NOT NULL AND a != b").select(high, low).distinct(), "links")
    before = None
    while (now := _digest(links)) != before:
        before = now
        links = materialize(_shorten(links), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())


def _digest(links: DataFrame):
    hashed = F.xxhash64("high", "low").cast("decimal(38,0)")
    return links.agg(F.count("*"), F.sum(hashed)).first()


def _shorten(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    larger = _with_least(both).where("other > node").select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
    high = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(F.col("other"))
    return _with_least(larger).select(high.alias("high"), F.col("least").alias("low")).distinct()


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` (``node``, ``other``) with the ``least`` other of each node; a node's links are dealt over ``PARTS`` tasks."""
    dealt = links.withColumn("part", F.pmod(F.xxhash64("other"), F.lit(PARTS)))
    least = dealt.groupBy("node", "part").agg(F.min("other").alias("least"))
    least = least.groupBy("node").agg(F.min("least").alias("least"), F.collect_set("part").alias("parts"))
    return dealt.join(least.select("node", "least", F.explode("parts").alias("part")), ["node", "part"]).drop("part")
