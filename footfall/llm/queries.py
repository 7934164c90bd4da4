"""Named jobs over the tables of a text corpus: ``(spark, tables_dir) -> DataFrame``.

Each applies an operator of this package to its whole table and sums up what
it did to every document in a few numbers and hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import byte_bpe, id_store, language, line_dedup, near_dup, outliers, repeats, source_audit, toxicity, vector_search
from footfall.llm.benchmark_leaks import find_leaks
from footfall.session import fresh_folder
from footfall.sources.tables import table_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "documents")).select(*columns)


def fold(key: str, folds: int) -> Column:
    """Number from 0 to ``folds - 1`` that depends on the digits of column ``key`` alone."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as byte-level BPE ids and back: counts, and digests of ids and decoded bytes."""
    ids = byte_bpe.encode(documents(spark, tables, "doc_id", "text"), BYTE_BPE_RANKS)
    decoded = byte_bpe.decode(ids, BYTE_BPE_RANKS)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the long lines that five or more documents share."""
    kept = line_dedup.drop_shared_lines(documents(spark, tables, "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; one of three folds is held out from learning."""
    docs = documents(spark, tables, "doc_id", "text", "lang")
    languages = language.learn_languages(docs.where(fold("doc_id", 3) != 1))
    found = language.identify_language(docs.drop("lang"), languages)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_dup.near_duplicates(documents(spark, tables, "doc_id", "text"), shingle_words=4)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    found = outliers.judge_quality(documents(spark, tables, "doc_id", "text", "lang", "source"))
    return found.select("doc_id", *outliers.COUNTS, "base_failed", "kept")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that occur more than once."""
    found = repeats.drop_repeats(documents(spark, tables, "doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_ids(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as word-level token ids, written to a compressed store and read back from it."""
    path = fresh_folder(spark, "ids")
    id_store.write_ids(documents(spark, tables, "doc_id", "text"), path, WORD_BPE, end_id=1)
    found = id_store.read_ids(spark, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items that each document contains, exactly or with up to 5 % of their characters changed."""
    items = spark.read.parquet(table_path(tables, "benchmark"))
    return find_leaks(documents(spark, tables, "doc_id", "text"), items)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document; labels of one of four folds are held out from learning."""
    docs = documents(spark, tables, "doc_id", "text")
    labels = spark.read.parquet(table_path(tables, "labels")).where(fold("doc_id", 4) != 2)
    score = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return score.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_differences(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language are apart, and the words in which each stands out."""
    return source_audit.source_differences(documents(spark, tables, "text", "lang", "source"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of one in 20 embeddings, among all of them."""
    vectors = vector_search.usable_vectors(spark.read.parquet(table_path(tables, "embeddings")))
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))
