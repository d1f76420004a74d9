"""Row keys from line position.

Position keys number lines 0, 1, 2, ... in file order (shard, then line_no)
across all shards of a stem.  The numbering is exact and distributed: lines
are counted per (shard, block of 65,536 line numbers).  A shard without gaps
in its line numbers, the normal case, then needs one offset, and a line's
position is plain arithmetic: the lines themselves are not shuffled.  In a
shard with gaps each block has an offset and lines are ranked within their
block, so no task ever ranks a whole shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 16


def block_of(line_no) -> F.Column:
    return F.shiftright(line_no.cast("long"), BLOCK_BITS)


def block_stats(lines: DataFrame, extra_aggs: tuple = ()) -> DataFrame:
    """Per (shard, block): line count, first and last line_no, plus extras."""
    return lines.groupBy("shard", block_of(F.col("line_no")).alias("_block")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("line_no").alias("_lo"),
        F.max("line_no").alias("_hi"),
        *extra_aggs,
    )


def shard_offsets(stats: DataFrame) -> DataFrame:
    """Per shard: its first position and line number, and whether it has no gaps.

    The frame is cached and filled, so Spark knows its size when it chooses
    how to join it; the caller releases it.
    """
    shards = stats.groupBy("shard").agg(
        F.sum("_n").alias("_total"), F.min("_lo").alias("_first"), F.max("_hi").alias("_last"))
    # One row per shard: the only unpartitioned window, over a small frame.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select(
        "shard", "_first",
        (F.col("_total") == F.col("_last").cast("long") - F.col("_first") + 1).alias("_dense"),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"),
    ).cache()
    offsets.count()
    return offsets


def attach_ordinal(lines: DataFrame, stats: DataFrame, offsets: DataFrame, out: str = "_ordinal") -> DataFrame:
    """Add the 0-based file-order position of every line."""
    columns = lines.columns
    dense = lines.join(offsets.where("_dense"), "shard").select(
        *columns, (F.col("_base") + F.col("line_no") - F.col("_first")).alias(out))
    gaps = offsets.where("not _dense")
    if gaps.isEmpty():
        return dense
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stats.join(gaps, "shard").select(
        "shard", "_block", (F.col("_base") + F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("_start"))
    in_block = Window.partitionBy("shard", "_block").orderBy("line_no")
    sparse = lines.withColumn("_block", block_of(F.col("line_no"))).join(blocks, ["shard", "_block"]).select(
        *columns, (F.col("_start") + F.row_number().over(in_block) - 1).alias(out))
    return dense.unionByName(sparse)
