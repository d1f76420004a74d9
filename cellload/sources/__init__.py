"""Inputs: line tables in Parquet and raw pipe-delimited text shards."""

from .line_tables import STEM_TABLES, read_all_lines, read_stem_lines, read_table
from .text_shards import scan_shard, scan_shard_range, shard_numbers

__all__ = [
    "STEM_TABLES",
    "read_all_lines",
    "read_stem_lines",
    "read_table",
    "scan_shard",
    "scan_shard_range",
    "shard_numbers",
]
