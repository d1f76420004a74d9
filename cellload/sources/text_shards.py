"""Raw text shards: ``<root>/<stem>/<stem>_NN.dat``, one record per line.

The scan returns the same frame as a line table (``shard, line_no, line``),
so every operator works on either input.  Spark's text source has no line
numbers, so they are rebuilt exactly: count lines per file split, add up the
counts of the splits before, and add each row's offset within its split.  No single task
sees a whole file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sinks.small_files import SmallFiles


def shard_path(root: str, stem: str, shard: int) -> str:
    return f"{root.rstrip('/')}/{stem}/{stem}_{shard:02d}.dat"


def _read(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    # By default a carriage return would end a line too.
    return spark.read.text(paths, lineSep="\n")


def scan_shard(spark: SparkSession, path: str, shard: int = 1) -> DataFrame:
    """One text file of any name, a row per line (blank lines included)."""
    return _with_line_numbers(_read(spark, path), F.lit(shard))


def scan_shard_range(
    spark: SparkSession, root: str, stem: str, shards: list[int] | tuple[int, ...] | range
) -> DataFrame:
    """Exactly the numbered shards of ``stem``; a missing shard is an error.

    Files other than the requested ones are never listed or read.
    """
    paths = [shard_path(root, stem, s) for s in shards]
    if not paths:
        raise ValueError(f"no shards of {stem} requested")
    number = F.regexp_extract(F.col("_metadata.file_name"), r"_(\d+)\.dat$", 1).cast("int")
    return _with_line_numbers(_read(spark, paths), number)


def shard_numbers(spark: SparkSession, root: str, stem: str) -> list[int]:
    """Numbers of all shards that ``stem``'s folder holds; other files are ignored."""
    names = SmallFiles(spark).names(f"{root.rstrip('/')}/{stem}")
    found = (re.fullmatch(rf"{re.escape(stem)}_(\d\d+)\.dat", n) for n in names)
    return sorted(int(m[1]) for m in found if m)


def _with_line_numbers(text: DataFrame, shard: Column) -> DataFrame:
    rows = text.select(
        F.col("value").alias("line"),
        shard.alias("shard"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = rows.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row for each split of the scan, a list that the driver holds anyway.  Spark doesn't know
    # the size of a frame made from rows, and without the hint it would shuffle or broadcast the lines.
    splits = splits.select("_file", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    splits = text.sparkSession.createDataFrame(splits.collect(), "_file string, _block long, _shift long")
    return rows.join(F.broadcast(splits), ["_file", "_block"]).select(
        "shard", (F.col("_mid") + F.col("_shift") + 1).cast("int").alias("line_no"), "line")
