"""Run a function of text blocks over a column, keeping other columns as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def map_texts(df: DataFrame, text: str, keep: list[str | Column], schema: str,
              make: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """``keep`` columns plus those of ``schema``, computed from the ``text`` column.

    ``make`` runs once a task and returns a function from an Arrow array of
    texts to one array or list for each new column.
    """
    columns = df.select(*keep, F.col(text).cast("string").alias("_mapped_text"))
    kept = columns.schema.fields[:-1]
    made_fields = df.sparkSession.createDataFrame([], schema).schema.fields
    new = [f.name for f in made_fields]

    def run(batches):
        step = make()
        for batch in batches:
            if batch.num_rows:
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in step(batch.column(len(kept)))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *made],
                                                 [*batch.schema.names[:len(kept)], *new])

    return columns.mapInArrow(run, StructType([*kept, *made_fields]))


def map_rows(df: DataFrame, text: str, schema: str, make: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """Whole rows as ``_row``, with the columns of ``schema`` computed from their ``text``.

    Only texts go to Python and only new columns come back.  Nothing of the
    caller's can clash with a new column.
    """
    kind = df.sparkSession.createDataFrame([], schema).schema

    @F.arrow_udf(kind)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        step = make()
        for texts in batches:
            made = [x if isinstance(x, pa.Array) else pa.array(x) for x in step(texts)]
            yield pa.StructArray.from_arrays(made, kind.names)

    # Taken as deterministic, it would run again for every filter on its results.
    run = run.asNondeterministic()
    rows = df.select(F.struct("*").alias("_row"), run(F.col(text).cast("string")).alias("_made"))
    return rows.select("_row", *[F.col("_made").getField(c).alias(c) for c in kind.names])


def joined(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Columns of consecutive blocks, each put together."""
    return [np.concatenate(p) for p in zip(*parts, strict=True)]
