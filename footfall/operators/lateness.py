"""Out-of-order rows: how far a row's time lags the greatest time seen before it.

Used to size watermarks. "Before" is the sequence order within a group (a
topic partition's offsets, a log file's line numbers). A single group may be
huge, so the running maximum is computed in two levels: a maximum per block
of consecutive positions, a running maximum over the (few) blocks, then a
running maximum inside each block. No task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Consecutive positions per block of the two-level running maximum.
BLOCK_ROWS = 1 << 20


def prior_max(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
              block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``high``: the greatest ``value_col`` among rows of the same group with
    a smaller ``order_col`` (null for the first). Positions must be distinct."""
    blk = F.floor(F.col(order_col) / F.lit(block_rows)).alias("_blk")
    rows = df.select("*", blk)
    before_block = (rows.groupBy(*group_cols, "_blk").agg(F.max(value_col).alias("_bmax"))
                    .select(*group_cols, "_blk", F.max("_bmax").over(
                        Window.partitionBy(*group_cols).orderBy("_blk")
                        .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")))
    inside = Window.partitionBy(*group_cols, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(before_block, [*group_cols, "_blk"], "left")
            .withColumn("high", F.greatest(F.max(value_col).over(inside), F.col("_carry")))
            .drop("_blk", "_carry"))


def behind(df: DataFrame, group_cols: list[str], order_col: str, time_col: str, delay_s: float,
           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows whose time is more than ``delay_s`` seconds behind the greatest earlier
    time of their group, with ``behind_seconds`` (double)."""
    with_high = prior_max(df, group_cols, order_col, time_col, block_rows)
    lag = (F.unix_micros(F.col("high")) - F.unix_micros(F.col(time_col))) / F.lit(1_000_000.0)
    return (with_high.where(F.unix_micros(F.col(time_col))
                            < F.unix_micros(F.col("high")) - F.lit(int(round(delay_s * 1_000_000))))
            .withColumn("behind_seconds", lag.cast("double"))
            .drop("high"))
