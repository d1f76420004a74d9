"""Exact global ranks without a single-partition window.

Rows are range-partitioned on the sort key and sorted inside each
partition; a row's rank is the number of rows in earlier partitions plus
its index inside its own partition.  The per-partition counts form a frame
of one row per partition, which is always small enough to broadcast.  The
sorted frame is checkpointed first, so both uses see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one under the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    sc.setCheckpointDir(f"{base}/_checkpoints")
    return sc.getCheckpointDir()


def global_rank(df: DataFrame, order: list[str], out: str = "_rank", partitions: int | None = None) -> DataFrame:
    """Add the 0-based rank of every row in ``order`` (ascending, ties by position)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .withColumn(out, F.col("_base") + F.col("_mid") - F.col("_first"))
        .drop("_pid", "_mid", "_first", "_base")
    )
