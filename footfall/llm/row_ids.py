"""Keeps rows apart that share a document id but not a text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import materialize


def with_row_ids(docs: DataFrame, doc_id: str, text: str, name: str, repeated: str) -> DataFrame:
    """``docs`` with a long column ``name`` that differs between rows of different texts.

    It is the document id, or where several rows have that, a hash of id and
    text, and ``repeated`` is true. Null ids stay null.
    """
    several = docs.groupBy(F.col(doc_id).cast("long").alias(name)).agg(F.count("*").alias("n")).where(f"n > 1 AND {name} IS NOT NULL")
    several = materialize(several.select(name, F.lit(True).alias(repeated)), "repeated-ids")  # few, if any: Spark then broadcasts them
    found = docs.withColumn(name, F.col(doc_id).cast("long")).join(several, name, "left").withColumn(repeated, F.coalesce(repeated, F.lit(False)))
    return found.withColumn(name, F.when(F.col(repeated), F.xxhash64(name, text)).otherwise(F.col(name)))
