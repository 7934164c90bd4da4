"""Log files restored as plain text from the chunks in which a shipper stored them.

Chunks are cut anywhere, mostly within a line. The whole lines inside a chunk
are written from where the chunk lies; only the pieces at its ends are joined
with those of its neighbours. So a file of any size is restored by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNKS = "log_file string, chunk_no long, content string"
# Neighbouring chunks that are written into one text file.
CHUNKS_PER_FILE = 4096


def restore_log_files(chunks: DataFrame, folder: str) -> None:
    """Writes the lines of each log file below ``folder``, each ended by LF, in order within a text file.

    A line ends at LF, CR or CR LF, also where a chunk is cut between the two.
    Repeated chunks count once; null and empty ones hold nothing.
    """
    held = chunks.where("content != ''").dropDuplicates(["log_file", "chunk_no"])
    in_order = Window.partitionBy("log_file").orderBy("chunk_no")
    # Only what the order of chunks decides is worked out per file, without the text.
    line_end = F.col("content").rlike("[\r\n]")
    after_lf = F.when(F.startswith("content", F.lit("\n")), F.col("content").rlike("^\n[^\r\n]*[\r\n]")).otherwise(line_end)
    ends = held.select("log_file", "chunk_no", F.right("content", F.lit(1)).alias("last"), line_end.alias("line_end"), after_lf.alias("after_lf"))
    ends = ends.withColumn("after_cr", F.coalesce(F.lag("last").over(in_order) == "\r", F.lit(False)))
    ends_lines = F.when(F.col("after_cr"), F.col("after_lf")).otherwise(F.col("line_end"))
    ends = ends.select("log_file", "chunk_no", "after_cr", F.count_if(ends_lines).over(in_order).alias("lines_begun"))

    # The LF of a CR LF that was cut apart ended its line in the chunk before.
    text = F.when(F.col("after_cr"), F.regexp_replace("content", "^\n", "")).otherwise(F.col("content"))
    texts = held.join(ends, ["log_file", "chunk_no"]).withColumn("text", F.regexp_replace(text, "\r\n?", "\n"))
    first, last, whole = F.substring_index("text", "\n", 1), F.substring_index("text", "\n", -1), F.col("text").contains("\n")
    size = F.length("text") - F.length(first) - F.length(last) - 2

    piece = lambda line, text, ended: F.struct(line.cast("long").alias("line"), text.alias("text"), ended.alias("ended"))
    begun, no = F.col("lines_begun"), F.lit(False)
    pieces = F.when(whole, F.array(piece(begun - 1, first, F.lit(True)), piece(begun, last, no))).otherwise(F.array(piece(begun, F.col("text"), no)))
    cut = texts.select("log_file", "chunk_no", F.inline(pieces)).groupBy("log_file", "line").agg(
        F.min("chunk_no").alias("chunk_no"), F.max("ended").alias("ended"), F.array_sort(F.collect_list(F.struct("chunk_no", "line", "text"))).alias("parts"))
    cut = cut.select("log_file", "chunk_no", F.lit(1).alias("place"), F.array_join("parts.text", "").alias("value"), "ended").where("ended OR value != ''")
    inside = texts.where(whole & (size >= 0)).select("log_file", "chunk_no", F.lit(0).alias("place"), F.substring("text", F.length(first) + 2, size).alias("value"))

    lines = inside.unionByName(cut.drop("ended")).withColumn("part", F.floor(F.col("chunk_no") / CHUNKS_PER_FILE))
    lines = lines.repartition("log_file", "part").sortWithinPartitions("log_file", "chunk_no", "place")
    lines.select("log_file", "value").write.partitionBy("log_file").text(folder)
