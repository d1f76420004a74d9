"""Typed rows → cells: one row per (row_key, family, qualifier, value).

Each stored column goes to the family named after its type; the qualifier is
the column name.  NULL becomes a zero-length value unless the spec names a
text to store instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions import codec
from ..spec import TableSpec

CELL_COLUMNS = ("row_key", "family", "qualifier", "value")


def to_cells(typed: DataFrame, spec: TableSpec) -> DataFrame:
    """Explode each typed row (with ``row_key``) into its cells, in the order of family and qualifier."""
    stored = sorted(spec.cell_columns, key=lambda c: (c.family, c.name))
    encoded = codec.encode_columns(
        typed.select("row_key", *[c.name for c in stored]), [(c.name, c.type) for c in stored], keep=["row_key"])
    cells = ", ".join(
        f"struct('{c.family}' AS family, '{c.name}' AS qualifier, coalesce(`_v_{c.name}`,"
        f" X'{(spec.null_text_of(c.name) or '').encode().hex()}') AS value)" for c in stored)
    return encoded.selectExpr("row_key", f"inline(array({cells}))")
