"""Outputs: the Parquet cell store and batched puts to an external store."""

from .cell_store import CellStore

__all__ = ["CellStore"]
