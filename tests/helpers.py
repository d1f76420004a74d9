"""Small line tables built inside tests, and a plain-Python model of a load."""

from __future__ import annotations

import datetime as dt
import os
import struct

from cellload.spec import TableSpec


def write_line_table(spark, root, table, rows, with_stem=False):
    """rows: (shard, line_no, line) or (stem, shard, line_no, line)."""
    schema = ("stem string, " if with_stem else "") + "shard int, line_no int, line string"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(root, f"{table}.parquet"))


def binkey(v: int) -> str:
    return "-0b" + bin(-v)[2:] if v < 0 else "0b" + bin(v)[2:]


def _encode(v, typ):
    if v is None:
        return b""
    return {
        "BIGINT": lambda x: struct.pack("<q", x),
        "INT": lambda x: struct.pack("<i", x),
        "DOUBLE": lambda x: struct.pack("<d", x),
        "FLOAT": lambda x: struct.pack("<f", x),
        "STRING": lambda x: x.encode("utf-8"),
        "DATE": lambda x: x.isoformat().encode(),
    }[typ](v)


def _convert(raw, col, spec):
    if col.numeric:
        if raw == "":
            return None if col.name in spec.keep_null else (0.0 if col.type in ("DOUBLE", "FLOAT") else 0)
        return float(raw) if col.type in ("DOUBLE", "FLOAT") else int(raw)
    if col.type == "DATE":
        return dt.date.fromisoformat(raw) if raw else None
    return raw if raw != "" else None


def expected_cells(spec: TableSpec, lines):
    """Brute-force model of a load: lines are (shard, line_no, line), all valid."""
    ordered = sorted(lines, key=lambda r: (r[0], r[1]))
    rows = {}
    for pos, (_, _, line) in enumerate(ordered):
        fields = line.split("|")
        values = {c.name: _convert(f, c, spec) for c, f in zip(spec.columns, fields)}
        key = binkey(pos if spec.key is None else values[spec.key])
        rows[key] = values  # the last line per key wins whole
    out = set()
    for key, values in rows.items():
        for c in spec.cell_columns:
            v = values[c.name]
            text = spec.null_text_of(c.name)
            b = text.encode() if (v is None and text is not None) else _encode(v, c.type)
            out.add((key, c.family, c.name, b))
    return out
