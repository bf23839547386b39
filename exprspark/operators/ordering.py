"""Order-dependent helpers that stay distributed.

Spark's ``row_number`` over an unpartitioned window moves every row into one
task.  The helpers here number rows with a sort plus per-partition offsets (the
DataFrame form of ``zipWithIndex``) or with a two-level prefix count, so no task
ever holds more than one sorted partition or one block of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exprspark.session import written_with_size

# Rows per block in ``ordinal_within``; bounds the rows one window task sorts per group.
BLOCK_ROWS = 1 << 16
# Largest written size of a table that joins send to every executor; facts about some 400,000 files.
BROADCAST_BYTES = 32 << 20


def global_rank(df: DataFrame, order_cols: list[str], name: str = "rank") -> DataFrame:
    """Add a 1-based rank in the order of ``order_cols`` (ties broken arbitrarily).

    The sorted rows are checkpointed so that partition membership, and hence the
    rank, is fixed even if a task is re-run after an executor loss.
    """
    tagged = (df.orderBy(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    parts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", "_base", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition of the sorted table: bounded by the partition count.
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_base") + 1).cast("long"))
            .drop("_pid", "_mid", "_base", "_off"))


def ordinal_within(df: DataFrame, keys: list[str], order_col: str, name: str,
                   block: int = BLOCK_ROWS) -> DataFrame:
    """Add the 0-based position of each row within ``keys`` in ``order_col`` order.

    ``order_col`` must be an integer column (a line number).  Rows are cut into
    blocks of ``block`` consecutive values; a window numbers rows inside a block
    and a second, much smaller window sums block sizes, so even a group holding a
    large share of all rows is never sorted in one task.
    """
    d = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)).cast("long"))
    counts = d.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_blk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    local = Window.partitionBy(*keys, "_blk").orderBy(order_col)
    d = d.withColumn("_loc", F.row_number().over(local) - 1)
    return (d.join(offsets, [*keys, "_blk"])
            .withColumn(name, (F.col("_off") + F.col("_loc")).cast("int"))
            .drop("_blk", "_off", "_loc"))


def measured(df: DataFrame) -> DataFrame:
    """Write a small, reused table (a gene axis, a split) to the checkpoint folder, so that its size is known.

    Joins broadcast it up to ``BROADCAST_BYTES``, so that the rows it meets stay where they were read.
    Beyond that Spark chooses.  Plans that use it start from the written table, and so stay short.
    """
    table, size = written_with_size(df, "measured")
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def value_list(df: DataFrame, col: str) -> Column:
    """All values of ``col`` as one array, computed by the job that uses it and absent from its plan."""
    return df.agg(F.collect_list(col)).scalar()


def rank_within(df: DataFrame, keys: list[str], order_cols: list[str], name: str,
                bucket_col: str) -> DataFrame:
    """Add the 1-based rank of each row within ``keys`` in ``order_cols`` order.

    ``bucket_col`` must be a coarse, monotone function of the order (for example
    a hash prefix when ordering by hash).  Ranks are block offsets plus a rank
    inside the block, so a key holding a large share of the rows is split over
    many tasks instead of being sorted in one.
    """
    counts = df.groupBy(*keys, bucket_col).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, bucket_col, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    local = Window.partitionBy(*keys, bucket_col).orderBy(*order_cols)
    return (df.withColumn("_loc", F.row_number().over(local))
            .join(offsets, [*keys, bucket_col], "left")
            .withColumn(name, (F.col("_off") + F.col("_loc")).cast("long"))
            .drop("_off", "_loc"))
