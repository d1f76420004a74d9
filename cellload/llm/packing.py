"""Pack tokenized documents into training sequences of a fixed length.

The packing is planned over counts instead of documents: best fit needs only
how many pieces there are of each length, at most one number for each token of
a sequence.  The plan says which slots each length fills; pieces then take
their slots by their rank within their length.  Ranks are counted in parts, as
one length may hold a third of all pieces.

A document is its token ids and an end id.  Documents longer than a sequence
are cut into whole sequences, the first piece taking what is left over.  A null
or empty text is the end id alone.  Ids need not be unique.
"""

from __future__ import annotations

import os
from array import array
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import stored
from .unit_cache import UnitCache, small_batches

CAPACITY = 2048
END_ID = 0
PARTS = 256


@lru_cache(maxsize=1)
def _cache(path: str) -> UnitCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode_many(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    return UnitCache(encode_many)


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids`` (little-endian 32-bit numbers) of all documents."""

    def run(batches):
        cache = _cache(tokenizer_file)
        for batch in batches:
            at = 0
            for texts in small_batches(batch.column(1)):
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, found in enumerate(cache.encode(texts), at):
                    found += END_ID.to_bytes(4, "little")
                    size = len(found) // 4
                    edges = [0, *range(size % capacity or capacity, size + 1, capacity)] if size > capacity else [0, size]
                    for piece, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(a)
                        lengths.append(b - a)
                        ids.append(found[4 * a:4 * b])
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary")


@dataclass(frozen=True)
class Slots:
    """Pieces of one length, from rank ``first`` on, fill sequences from ``sequence`` on, ``each`` to a sequence."""

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


def plan_slots(counts: dict[int, int], capacity: int = CAPACITY) -> list[Slots]:
    """Best fit, longest pieces first, over counts of lengths.

    Sequences with equal room are handled together.  Each time a group is
    used its room more than halves, so the plan stays within some ten entries
    for every possible length, whatever the number of pieces.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free tokens: first sequence, how many
    slots, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        free = length
        while left:
            while free <= capacity and not room[free]:
                free += 1
            if free > capacity:
                each = capacity // length
                room[capacity].append((opened, -(-left // each)))
                opened += -(-left // each)
                free = capacity
            sequence, many = room[free].pop()
            each = free // length
            full = min(many, left // each)
            rest = left - full * each if full < many else 0
            if full:
                slots.append(Slots(length, rank, full * each, each, sequence, capacity - free))
                room[free - each * length].append((sequence, full))
            if rest:
                slots.append(Slots(length, rank + full * each, rest, rest, sequence + full, capacity - free))
                room[free - rest * length].append((sequence + full, 1))
            if (used := full + bool(rest)) < many:
                room[free].append((sequence + used, many - used))
            left -= full * each + rest
            rank += full * each + rest
            free = length
    return slots


def assign_slots(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which have ``doc_id, piece, length``."""
    spark = pieces.sparkSession
    parted = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)))
    sizes = stored(parted.groupBy("length", "_part").count(), "length-counts")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_slots(counts, capacity)
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = parted.withColumn("_own", F.row_number().over(own)).join(
        stored(sizes, "length-ranks"), ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_own") - 1)
    table = spark.createDataFrame(
        [(s.length, s.first, s.count, s.each, s.sequence, s.offset) for s in plan],
        "length long, _first long, _count long, _each long, _sequence long, _offset long")
    # The plan is a few MB at most, whatever the input (see plan_slots).
    placed = ranked.join(F.broadcast(table), "length").where("_rank >= _first and _rank < _first + _count")
    turn = F.col("_rank") - F.col("_first")
    return placed.select(
        *pieces.columns, (F.col("_sequence") + F.floor(turn / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + turn % F.col("_each") * F.col("length")).alias("offset"))


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes; ``ids_crc32`` is a checksum of its ids."""
    pieces = token_pieces(documents, tokenizer_file, capacity)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return assign_slots(stored(pieces, "pieces"), capacity)
