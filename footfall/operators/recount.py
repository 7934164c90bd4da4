"""Exact unique visitors of windows that end at any instant, however many are asked for.

A visit counts in the windows that end after it, until the visitor's next
visit or until the window's length has passed. So the visitors of a window
are the visits that began to count before its end, less those that stopped:
two running totals, and no visit is copied into the windows that hold it.
Totals run over short blocks of time first, then inside each block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.lateness import prior_max
from footfall.session import materialize

HOUR_MICROS = 3_600_000_000
BLOCK_MICROS = 600_000_000


def with_exact_counts(windows: DataFrame, visits: DataFrame, lengths_s: tuple[int, ...], time_col: str = "ts",
                      id_col: str = "visitor_id") -> DataFrame:
    """``windows`` (length_s, window_end and others) with ``exact_count``, the distinct visitors of ``visits`` in each.

    A window reaches from ``length_s``, one of ``lengths_s``, before its end up to its end, which is outside.
    Visits without a time or visitor don't count.
    """
    seen = (visits.select(F.col(id_col).alias("visitor_id"), F.unix_micros(time_col).alias("at"))
            .where("visitor_id IS NOT NULL AND at IS NOT NULL").distinct())
    # The next visit is the greatest earlier one when time runs backwards.
    seen = prior_max(seen.withColumn("back", -F.col("at")), ["visitor_id"], "back", "back", HOUR_MICROS)
    length = lambda s: F.lit(s).cast("long").alias("length_s")
    one = F.lit(1).cast("long")
    changes = seen.select(F.inline(F.array(*(change for s in lengths_s for change in (
        F.struct(length(s), F.col("at").alias("at"), one.alias("change")),
        F.struct(length(s), F.least(F.col("at") + s * 1_000_000, -F.col("high")).alias("at"), (-one).alias("change")))))))
    changes = materialize(changes.groupBy("length_s", "at").agg(F.sum("change").alias("change")), "visitor-changes")

    block = F.floor(F.col("at") / BLOCK_MICROS)
    asked = windows.withColumns({"length_s": F.col("length_s").cast("long"), "at": F.unix_micros("window_end"), "asked": F.lit(True)})
    rows = changes.unionByName(asked, allowMissingColumns=True).withColumn("block", block)
    inside = Window.partitionBy("length_s", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.sum("change").over(inside)).where("asked")

    # One row per block and length. The last change before a window's block may lie many blocks back.
    blocks = changes.select("length_s", block.alias("block"), "change").unionByName(
        asked.select("length_s", block.alias("block"), F.lit(0).cast("long").alias("change")))
    before = Window.partitionBy("length_s").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.groupBy("length_s", "block").agg(F.sum("change").alias("change")).select(
        "length_s", "block", F.sum("change").over(before).alias("before"))
    total = F.coalesce("inside", F.lit(0)) + F.coalesce("before", F.lit(0))
    return rows.join(blocks, ["length_s", "block"]).select(*windows.columns, total.cast("long").alias("exact_count"))
