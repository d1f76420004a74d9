"""Structured Streaming loads: shard files are loaded as they arrive.

The landing folder receives one Parquet file per shard (``shard, line_no,
line``), in shard order.  Each micro-batch takes the files that have arrived since the
last one, up to ``BATCH_BYTES``, so a backlog of thousands of small files takes few batches.  It checks
them, keeps the last line per row key in file order, and writes the cells to the
cell store as one load, named after the stream and the batch id.  A
micro-batch replayed after a restart replaces its own load, so a
restart neither loses nor repeats a file; the stream's checkpoint records
which files are done.  Because the store shows each cell's newest version,
a later file's line replaces an earlier file's line with the same key, as
in the batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.parse import REASON, parse_lines
from ..plans.load import cells_in_order, last_lines
from ..sinks.cell_store import CellStore
from ..spec import TableSpec

LINE_SCHEMA = "shard int, line_no int, line string"
#: Size of the files that one micro-batch takes; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30
#: Most tasks that look up the files of a batch; by default Spark starts one for every file.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_landing(spark: SparkSession, landing: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(landing)
    )


def stream_load(spark: SparkSession, landing: str, spec: TableSpec, store: CellStore,
                checkpoint: str, name: str, quarantine: str | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Start loading arriving shard files of ``spec`` into ``store``.

    Without ``quarantine`` a file holding a bad line stops the stream before
    any of its cells are written; the files before it are loaded.  With it, bad lines go to that folder with
    their reason and the valid ones load.

    The session looks up files in no more tasks than it has cores from then on: a stream
    reads that setting again for every batch.
    """
    if spec.position_keyed:
        raise ValueError("streamed loads need a column row key")
    store.create_table(spec.name, spec.families)
    spark.conf.set(LISTING_TASKS, min(int(spark.conf.get(LISTING_TASKS)), spark.sparkContext.defaultParallelism))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        if quarantine is None:
            load_lines(batch, batch_id)
            return
        batch.persist()  # read for the quarantine and for the store, and opening many small files is slow
        try:
            load_lines(batch, batch_id)
        finally:
            batch.unpersist()

    def load_lines(batch: DataFrame, batch_id: int) -> None:
        load = f"{name}-{batch_id:012d}"
        if quarantine is not None:
            flawed = parse_lines(batch, spec).where(F.col(REASON).isNotNull())
            bad = flawed.select("shard", "line_no", "line", F.col(REASON).alias("reason"), F.lit(load).alias("load"))
            (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("load").parquet(quarantine))

        def write(lines: DataFrame) -> None:
            cells = cells_in_order(last_lines(lines, spec, validate=quarantine is None), spec)
            store.write_cells(cells, spec.name, load, in_order=True)

        try:
            write(batch)
        except Exception:
            first_bad = parse_lines(batch, spec).where(F.col(REASON).isNotNull()).agg(F.min("shard")).first()[0]
            if quarantine is None and first_bad is not None:
                write(batch.where(F.col("shard") < first_bad))
            raise

    writer = (
        read_landing(spark, landing)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.schema(
        "shard int, line_no int, line string, reason string, load string"
    ).parquet(quarantine).drop("load")
