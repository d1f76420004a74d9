"""Region planning and bulk-load files for the sorted store.

Row keys compare as bytes, so a region is a byte range of keys.  Ranks are
computed with an exact distributed sort (no single-partition window).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.merge import CELL_KEY
from ..operators.ranks import checkpoint_dir, global_rank
from ..sinks.cell_store import CellStore
from ..tables import spec
from .load import column_keyed_cells
from ..sources.line_tables import read_stem_lines

CLICK_SPLITS = ("0b1001", "0b101", "0b1011", "0b11", "0b1101", "0b111", "0b1111")
REGION_CELLS = "region int, seq long, row_key string, family string, qualifier string, value binary"
#: Cells that one task sorts, and regions that are written at the same time.
SORTED_AT_ONCE, WRITTEN_AT_ONCE = 500_000, 8


def click_cells(spark: SparkSession, root: str) -> DataFrame:
    s = spec("web_clickstreams")
    return column_keyed_cells(read_stem_lines(spark, root, s.stem, s.shards), s)


def split_points(cells: DataFrame, regions: int = 16) -> DataFrame:
    """``regions - 1`` row keys that cut the cells into regions of near-equal size.

    Split r is the key of rank round(r * keys / regions) in byte order; a
    key's cells never span two regions.
    """
    per_key = cells.groupBy("row_key").agg(F.count(F.lit(1)).alias("_cells"))
    ranked = global_rank(per_key, ["row_key"])
    # A load writes the same cell set for every row, so cutting at key ranks
    # cuts the cells evenly too.
    totals = ranked.agg(F.count(F.lit(1)).alias("keys"), F.sum("_cells").alias("cells")).first()
    n_keys = int(totals["keys"])
    if n_keys == 0:
        return cells.sparkSession.createDataFrame([], "region int, split string")
    wanted = sorted({min(n_keys - 1, max(1, round(r * n_keys / regions))) for r in range(1, regions)})
    picks = ranked.where(F.col("_rank").isin(wanted)).select("row_key", "_rank")
    order = Window.orderBy("_rank")
    return picks.select(F.row_number().over(order).cast("int").alias("region"), F.col("row_key").alias("split"))


def region_split_points(spark: SparkSession, root: str, regions: int = 16) -> DataFrame:
    """Split points for pre-splitting web_clickstreams into ``regions`` regions."""
    return split_points(click_cells(spark, root), regions)


def region_of(row_key, splits: tuple[str, ...]):
    """Region index of a key: the number of split points at or below it."""
    expr = F.lit(0)
    for s in splits:
        expr = expr + F.when(row_key >= F.lit(s), 1).otherwise(0)
    return expr.cast("int")


def sorted_cell_files(cells: DataFrame, splits: tuple[str, ...], path: str | None = None) -> DataFrame:
    """Cells numbered per region in (row_key, family, qualifier) byte order.

    With ``path``, also writes one sorted file per non-empty region under
    ``path/region=<i>/``; the result is read from them.
    """
    splits = tuple(sorted(splits))
    tagged = cells.withColumn("region", region_of(F.col("row_key"), splits))
    if path is not None:
        return _write_regions(tagged, path)
    ranked = global_rank(tagged, ["region", *CELL_KEY])
    starts = ranked.groupBy("region").agg(F.min("_rank").alias("_start"))
    return ranked.join(F.broadcast(starts), "region").select(
        "region", (F.col("_rank") - F.col("_start")).alias("seq"), *CELL_KEY, "value")


def _write_regions(tagged: DataFrame, path: str) -> DataFrame:
    """Write one sorted file for each region of ``tagged``.

    A region is sorted in many tasks, each a range of its keys.  One task then
    appends the ranges to the region's file in their order, so it holds no more than the rows at hand.
    """
    spark = tagged.sparkSession
    spark.createDataFrame([], REGION_CELLS).write.mode("overwrite").partitionBy("region").parquet(path)
    # Ranges of keys keep a region's cells together, so that reading a region skips the others.
    kept = f"{checkpoint_dir(spark)}/region-cells-{uuid.uuid4().hex}"
    tagged.repartitionByRange("region", "row_key").write.parquet(kept)
    kept = spark.read.schema(tagged.schema).parquet(kept)

    def write(region: int, n: int) -> None:
        own = kept.where(F.col("region") == region).select(*CELL_KEY, "value")
        ranked = global_rank(own, list(CELL_KEY), "seq", -(-n // SORTED_AT_ONCE))
        ranked.select("seq", *CELL_KEY, "value").coalesce(1).write.parquet(f"{path}/region={region}")

    sizes = kept.groupBy("region").count().collect()  # one row a region
    with ThreadPoolExecutor(WRITTEN_AT_ONCE) as pool:
        list(pool.map(lambda r: write(r["region"], r["count"]), sizes))
    return spark.read.schema(REGION_CELLS).parquet(path).select("region", "seq", *CELL_KEY, "value")


def write_sorted_cell_files(spark: SparkSession, root: str, path: str | None = None,
                            splits: tuple[str, ...] = CLICK_SPLITS) -> DataFrame:
    """Write web_clickstreams cells as one sorted bulk-load file per region of ``splits``.

    The files go to ``path``, by default a new folder in the warehouse; the
    result is read from them.
    """
    path = path or f"{CellStore.fresh(spark).root}/regions"
    return sorted_cell_files(click_cells(spark, root), splits, path)
