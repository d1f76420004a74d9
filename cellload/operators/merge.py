"""Last-write-wins: what a store shows after many writes of the same key.

All of these aggregate with partial (map-side) aggregation, so a key held by
a third of all rows is collapsed inside every map task before the shuffle
and never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ("row_key", "family", "qualifier")


def collapse_last_write(df: DataFrame, key: str, order: str, keep: tuple[str, ...]) -> DataFrame:
    """Per ``key``, the ``keep`` columns of the row with the largest ``order``."""
    agg = [F.max_by(F.col(c), F.col(order)).alias(c) for c in keep]
    return df.groupBy(key).agg(*agg, F.max(order).alias(order))
