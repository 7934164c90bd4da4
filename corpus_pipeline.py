"""Prepares the ``documents`` table for language-model training, stage by stage.

Each stage takes what the one before kept. All but the last return the columns
of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import byte_bpe
from footfall.llm.benchmark_leaks import find_leaks
from footfall.llm.language import UNKNOWN, identify_language, learn_languages
from footfall.llm.line_dedup import drop_shared_lines
from footfall.llm.near_dup import near_duplicates
from footfall.llm.queries import BYTE_BPE_RANKS
from footfall.llm.row_ids import with_row_ids
from footfall.session import materialize
from footfall.sources.tables import table_path

LEAK_CHARS = 20  # shorter items, of a word or a few, also occur in documents that never saw the benchmark


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in one of the languages that the table's own ``lang`` values teach."""
    found = identify_language(docs.withColumnRenamed("lang", "own_lang"), learn_languages(docs))
    found = found.where(F.col("lang_pred") != UNKNOWN)
    return found.withColumnRenamed("own_lang", "lang").select(docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long lines that many of them share."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Of rows that repeat an id, those with other texts stay."""
    rows = with_row_ids(docs, "doc_id", "text", "row_id", "repeated")
    extra = near_duplicates(rows, doc_id="row_id").where(~F.col("kept")).select(F.col("doc_id").alias("row_id")).distinct()
    kept = rows.join(extra, "row_id", "left_anti")
    return kept.where("NOT repeated").union(kept.where("repeated").dropDuplicates(["row_id"])).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item of ``LEAK_CHARS`` characters or more."""
    leaks = find_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    leaks = leaks.where(F.col("item_chars") >= LEAK_CHARS).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``ids``, their number, and the bytes that they decode to."""
    # Written first: encoding and decoding in one task would take two Python processes, which keep their memory for later stages.
    encoded = materialize(byte_bpe.encode(docs.select("doc_id", "text"), BYTE_BPE_RANKS), "encoded")
    decoded = byte_bpe.decode(encoded, BYTE_BPE_RANKS)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.octet_length("decoded").alias("n_bytes"))


STAGES = [
    ("language", known_language),
    ("shared lines", without_shared_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each one's result is written before the next begins."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
