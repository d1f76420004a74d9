"""Spans found in texts: offsets in characters, the end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ``rank`` orders kinds that start together; ``base`` marks what the plain patterns found.
SPANS = "spans array<struct<start:int,`end`:int,rank:int,kind:string,base:boolean>>"


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start, then rank, comma-joined."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, one), ",")


def span_report(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Counts of the base kinds, a digest of the base spans, and all spans as text."""
    base = F.filter(spans, lambda s: s["base"])
    count = lambda k: F.size(F.filter(base, lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return [*[count(k) for k in kinds], F.sha2(span_text(base), 256).alias("base_sha256"), span_text(spans).alias("spans")]


def overlaps(start: int, end: int, taken: list[dict]) -> bool:
    return any(start < s["end"] and s["start"] < end for s in taken)


def span(start: int, end: int, rank: int, kind: str, base: bool) -> dict:
    return {"start": start, "end": end, "rank": rank, "kind": kind, "base": base}
