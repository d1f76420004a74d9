"""Jobs over cells already in the store (``prior_cells``: timestamped versions).

A cell is ``(tbl, row_key, family, qualifier)``; its versions carry ``ts``.
Repeated identical rows are one version.  All newest-version reads are
partial aggregations keyed by the cell, so a hot row is combined in every
map task before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import codec
from ..functions.keys import key_value
from ..sources.line_tables import read_table
from ..spec import TableSpec
from ..tables import spec

CELL = ("tbl", "row_key", "family", "qualifier")


def prior_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prior_cells")


def newest(versions: DataFrame, key=CELL) -> DataFrame:
    """Per cell, ``ts`` and ``value`` of its newest version."""
    return versions.groupBy(*key).agg(
        F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value")
    )


def latest_cells(spark: SparkSession, root: str) -> DataFrame:
    """Compaction: every cell at its newest version."""
    return newest(prior_cells(spark, root)).select(*CELL, "ts", "value")


DEFAULT_AS_OF = _dt.datetime(2005, 2, 15)


def cells_as_of(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The store as it stood at ``as_of``: per cell, the newest version at or before it."""
    v = prior_cells(spark, root).where(F.col("ts") <= F.lit(as_of).cast("timestamp_ntz"))
    return newest(v).select(*CELL, "ts", "value")


def prune_old_versions(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    """History trim: the ``keep`` newest distinct versions of each cell.

    Spark drops lower ranks in every map task before it shuffles, so a cell
    with very many versions sends only a few.
    """
    versions = prior_cells(spark, root).dropDuplicates([*CELL, "ts"])
    newest_first = Window.partitionBy(*CELL).orderBy(F.desc("ts"))
    ranked = versions.withColumn("_rank", F.row_number().over(newest_first))
    return ranked.where(F.col("_rank") <= keep).select(*CELL, "ts", "value")


def find_partial_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose newest load day lacks some of the row's qualifiers."""
    v = prior_cells(spark, root)
    per_cell = v.groupBy(*CELL).agg(F.max(F.to_date("ts")).alias("_day"))
    per_row = per_cell.groupBy("tbl", "row_key").agg(F.max("_day").alias("load_day"))
    return (
        per_cell.join(per_row, ["tbl", "row_key"])
        .groupBy("tbl", "row_key", "load_day")
        .agg(F.count_if(F.col("_day") < F.col("load_day")).alias("missing"))
        .where(F.col("missing") > 0)
    )


def family_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per table and family: rows, cells, empty cells and value bytes, at newest versions."""
    cur = newest(prior_cells(spark, root))
    return cur.groupBy("tbl", "family").agg(
        F.count_distinct("row_key").alias("n_rows"),
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(F.length("value") == 0).alias("n_empty"),
        F.sum(F.length("value")).cast("long").alias("value_bytes"),
    )


def table_cells(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Newest versions of one table's cells: ``row_key, family, qualifier, value, ts``."""
    v = prior_cells(spark, root).where(F.col("tbl") == table)
    return newest(v).select("row_key", "family", "qualifier", "value", "ts")


DECODERS = {
    "BIGINT": codec.decode_long,
    "INT": codec.decode_int,
    "FLOAT": codec.decode_float,
    "DOUBLE": codec.decode_double,
    "STRING": codec.decode_text,
    "DATE": lambda v: F.try_to_date(codec.decode_text(v), "yyyy-MM-dd"),
}


def read_back(cells: DataFrame, s: TableSpec) -> DataFrame:
    """Cells (``row_key, qualifier, value, ts``) → one typed row per row key.

    Each column comes from the newest cell whose qualifier is its name, in
    whatever family; a missing or wrongly sized value gives NULL.
    """
    others = [c for c in s.columns if c.name != s.key]
    pivot = cells.groupBy("row_key").agg(
        *[
            F.max_by(
                F.when(F.col("qualifier") == c.name, F.col("value")),
                F.when(F.col("qualifier") == c.name, F.col("ts")),
            ).alias(c.name)
            for c in others
        ]
    )
    typed = [DECODERS[c.type](F.col(c.name)).cast(_spark_type(c.type)).alias(c.name) for c in others]
    return pivot.select(key_value(F.col("row_key")).alias(s.key), *typed).select(
        *[c.name for c in s.columns]
    )


def _spark_type(t: str) -> str:
    return {"BIGINT": "bigint", "INT": "int", "FLOAT": "float", "DOUBLE": "double",
            "STRING": "string", "DATE": "date"}[t]


def read_back_item(spark: SparkSession, root: str) -> DataFrame:
    """Export the store's current item rows, decoded into typed columns."""
    return read_back(table_cells(spark, root, "item"), spec("item"))


def scan_key_range(spark: SparkSession, root: str, start: str = "0b10", stop: str = "0b11",
                   table: str = "item") -> DataFrame:
    """Visible cells with ``start <= row_key < stop`` in byte order."""
    v = prior_cells(spark, root).where(
        (F.col("tbl") == table) & (F.col("row_key") >= start) & (F.col("row_key") < stop)
    )
    return newest(v).select("row_key", "family", "qualifier", "value")


# Reference SQL (DuckDB dialect, one view per input table) stating what the
# version jobs above return; the tests compare each job with it.
LATEST_CELLS_SQL = """
SELECT tbl, row_key, family, qualifier, max(ts) AS ts, arg_max(value, ts) AS value
FROM prior_cells GROUP BY tbl, row_key, family, qualifier
"""

CELLS_AS_OF_SQL = """
SELECT tbl, row_key, family, qualifier, max(ts) AS ts, arg_max(value, ts) AS value
FROM prior_cells WHERE ts <= TIMESTAMP '2005-02-15 00:00:00'
GROUP BY tbl, row_key, family, qualifier
"""

FAMILY_CELL_COUNTS_SQL = """
WITH cur AS (
  SELECT tbl, row_key, family, qualifier, arg_max(value, ts) AS value
  FROM prior_cells GROUP BY tbl, row_key, family, qualifier)
SELECT tbl, family, count(DISTINCT row_key) AS n_rows, count(*) AS n_cells,
       count(*) FILTER (WHERE octet_length(value) = 0) AS n_empty,
       CAST(sum(octet_length(value)) AS BIGINT) AS value_bytes
FROM cur GROUP BY tbl, family
"""

SCAN_KEY_RANGE_SQL = """
SELECT row_key, family, qualifier, arg_max(value, ts) AS value
FROM prior_cells
WHERE tbl = 'item' AND row_key >= '0b10' AND row_key < '0b11'
GROUP BY row_key, family, qualifier
"""
