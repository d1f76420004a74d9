"""Batched puts to an external wide-column store.

``put_rows`` sends one put per row (all of its cells) through a client
opened once per task, in batches of ``batch_size`` puts.  The caller
supplies ``connect()``, returning an object with ``put_batch(table, rows, version)``
(rows: a list of ``(row_key, {"family:qualifier": value})``) and
``close()``; any store client can be adapted to it.

``version`` is the number of the load.  Clients pass it on as the cells' version (stores
of this kind call it a timestamp), and the store shows a cell's highest one.  So
a task that is repeated changes nothing, even long after a newer load has
written the same cells.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def wide_rows(cells: DataFrame) -> DataFrame:
    """Cells → ``row_key, cells map<"family:qualifier", value>``, one row per key.

    A row has a fixed, small number of cells, so gathering them per key is
    bounded whatever the number of rows.
    """
    entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v"))
    return cells.groupBy("row_key").agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))


def put_rows(wide: DataFrame, connect: Callable[[], object], table: str, version: int, batch_size: int = 1000) -> None:
    """Send every row of ``wide`` as one put of that version, batched per task."""

    def send(rows):
        client = connect()
        try:
            batch = []
            for r in rows:
                batch.append((r["row_key"], dict(r["cells"])))
                if len(batch) >= batch_size:
                    client.put_batch(table, batch, version)
                    batch = []
            if batch:
                client.put_batch(table, batch, version)
        finally:
            client.close()

    wide.foreachPartition(send)
