"""Tables and files that every executor can read.

Intermediate results go to a new folder inside the session's checkpoint
folder, the one place a cluster promises to share, so they outlive any
executor.  Nothing is removed: the caller clears the checkpoint folder when
the results that read from it are no longer needed.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (or set on the context).

    Where neither is set, one below the warehouse folder is used and set.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shared"
        context.setCheckpointDir(root)
    elif not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def mounted(path: str) -> str:
    """The path as tasks open it; files that tasks map need a mounted folder."""
    parts = urlparse(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped files need a mounted shared folder, not {path}")
    return unquote(parts.path) if parts.scheme else path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    This cuts the lineage, keeps a costly step from running twice, and tells
    the optimiser the table's true size, so it broadcasts only what is small.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
