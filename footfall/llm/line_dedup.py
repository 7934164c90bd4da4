"""Removes lines that many documents share, such as menus, notices and licence headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import materialize

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40,
                      min_docs: int = 5) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines are compared without white space at their ends and without regard
    to the case of A-Z; those under ``min_chars`` characters always stay. The
    document with the largest id keeps its lines, so one copy of each is left
    in the corpus. Columns ``n_lines`` and ``n_dropped`` are added.

    A null text counts as one empty line. Rows without an id keep all lines.
    Rows that repeat an id are one document for the count, and lose the lines
    at the positions that any of them loses.
    """
    line = F.btrim("line", F.lit(WHITE))
    lines = docs.where(F.col(doc_id).isNotNull())
    lines = lines.select(F.col(doc_id).alias("doc"), F.posexplode(F.split(F.col(text), "\n")).alias("pos", "line"))
    lines = lines.select("doc", "pos", line.alias("line")).where(F.char_length("line") >= min_chars)
    lines = lines.select("doc", "pos", lower_ascii(F.col("line")).alias("line"))
    # Two hashes with different seeds: 128 bits tell lines apart at any size of corpus.
    lines = lines.select("doc", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))

    shared = (lines.groupBy("h1", "h2", "doc").agg(F.lit(1).alias("one"))
              .groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.max("doc").alias("keeper"))
              .where(F.col("docs") >= min_docs).select("h1", "h2", "keeper"))
    # As a table of its own, its size is known and a very frequent line's rows can be split in the join.
    shared = materialize(shared, "shared-lines")
    dropped = (lines.join(shared, ["h1", "h2"]).where("doc != keeper")
               .groupBy("doc").agg(F.sort_array(F.collect_set("pos")).alias("at")))
    # One byte per line up to the last dropped one, so that looking up a line takes no search.
    marks = F.transform("at", lambda p, k: F.concat(
        F.repeat(F.lit("0"), p - F.when(k == 0, 0).otherwise(F.get("at", k - 1) + 1)), F.lit("1")))
    dropped = dropped.select(F.col("doc").alias("_doc"), F.size("at").alias("_dropped"),
                             F.encode(F.array_join(marks, ""), "UTF-8").alias("_marks"))

    kept_lines = F.filter(F.split(F.col(text), "\n"),
                          lambda line, i: F.substring("_marks", i + 1, F.lit(1)) != F.lit(b"1"))
    kept = F.when(F.col("_marks").isNull(), F.col(text)).otherwise(F.array_join(kept_lines, "\n"))
    n_lines = F.size(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).cast("long")
    rest = [F.col(f"`{c}`") if c != text else kept.alias(text) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return (docs.join(dropped, F.col(doc_id) == F.col("_doc"), "left")
            .select(*rest, n_lines.alias("n_lines"), F.coalesce("_dropped", F.lit(0)).cast("long").alias("n_dropped")))
