"""Byte-level BPE with the merges done by Spark's higher-order functions.

Only distinct words are encoded.  A word is written as its bytes in hex, each
in angle brackets; a fold then looks up the ranks of neighbouring pairs in
a literal map, and merges the lowest-ranked one, until no pair
has a rank.  The words' ids go to sorted hash arrays that tasks map into memory
to put documents together (:mod:`hash_arrays`).  Decoding looks up each id's
bytes in a literal array and joins them.

In long words all places of a pair are merged at once.  That gives what merging one at a time gives,
for any vocabulary whose entries encode to themselves.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_maps import map_texts
from .hash_arrays import HashArrays, shard_of, write_array
from .shared import mounted, new_folder, stored
from .unit_cache import text_blocks, unit_table

#: How texts are cut into words before any merge.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Units that are one word for certain.
ONE_WORD = r"^ ?([A-Za-z]+|[0-9]+)$"
#: Places of the rank map; a vocabulary may fill half of them.
SLOTS = 1 << 17
PLACES = 2**32
SHARD_WORDS = 2_000_000
#: Words that one task merges.
TASK_WORDS = 50_000
#: Bytes of a word that is merged one place at a time.
SHORT_WORD = 1000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Ranks by bytes from a file of lines ``base64 rank``."""
    rows = spark.read.text(path).where("value <> ''").collect()  # one row for each vocabulary entry
    return {base64.b64decode(a): int(b) for a, b in (r.value.split() for r in rows)}


def rank_map(ranks: dict[bytes, int]) -> Column:
    """Literal map from a piece's hash to its rank.

    Spark searches a map from its start, so this is an array in which every
    hash has one of two places (cuckoo hashing); the ranks follow the hashes.
    """
    keys, values = [0] * SLOTS, [0] * SLOTS
    for piece, rank in ranks.items():
        key, turn = xxhash.xxh64_intdigest(piece.hex().upper(), 42), 0
        entry = (key, rank)
        for _ in range(500):
            at = (entry[0] >> 20 * turn) % SLOTS
            (keys[at], values[at]), entry = entry, (keys[at], values[at])
            if not entry[0]:
                break
            turn = int(entry[0] % SLOTS == at)  # the one pushed out goes to its other place
        else:
            raise ValueError(f"more than {SLOTS // 2} entries don't fit the rank map")
    signed = (k - 2**64 if k >= 2**63 else k for k in keys)
    return F.split(F.lit(" ".join(map(str, [*signed, *values]))), " ").cast("array<bigint>")


def rank_of(key: Column, ranks: Column) -> Column:
    """Rank of the piece with this hash, null if it has none."""
    places = [F.shiftrightunsigned(key, 20 * turn).bitwiseAND(F.lit(SLOTS - 1)).cast("int") for turn in (0, 1)]
    found = F.when(F.get(ranks, places[0]) == key, F.get(ranks, places[0] + SLOTS))
    return found.when(F.get(ranks, places[1]) == key, F.get(ranks, places[1] + SLOTS))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out, and stands in the plan, only once."""
    return F.get(F.transform(F.array(value), use), 0)


def word_ids(word: Column, ranks: Column) -> Column:
    """Token ids of a word, given the literal rank map."""
    hashes = lambda pieces: F.transform(pieces, lambda p: F.xxhash64(p))
    return bound(ranks, lambda table: F.transform(hashes(merged_pieces(word, table)), lambda h: rank_of(h, table).cast("int")))


def merged_pieces(word: Column, ranks: Column) -> Column:
    """Pieces (hex) that the merges leave of a word."""
    whole = F.hex(word.cast("binary"))
    merged = F.when(F.octet_length(word) <= SHORT_WORD, _merged_by_place(whole, ranks)).otherwise(_merged_by_pair(whole, ranks))
    return F.when(rank_of(F.xxhash64(whole), ranks).isNotNull(), F.array(whole)).otherwise(merged)


def _bytes(whole: Column) -> Column:
    return F.regexp_replace(whole, "(..)", "<$1>")


def _pieces(text: Column) -> Column:
    return F.split(F.substring(text, F.lit(2), F.length(text) - 2), "><")


def _turns(whole: Column) -> Column:
    return F.sequence(F.lit(1), F.greatest((F.length(whole) / 2).cast("int") - 1, F.lit(1)))


def _merged_by_place(whole: Column, ranks: Column) -> Column:
    """One place a turn.  The ranks of pairs are kept, and only those beside the merge looked up anew.

    ``ranked`` holds for each part the rank of the pair that ends with it, and one null more.
    """
    rank = lambda left, right: rank_of(F.xxhash64(F.concat(left, right)), ranks)

    def begin(parts: Column) -> Column:
        ranked = F.transform(parts, lambda part, i: rank(F.get(parts, i - 1), part))
        return F.struct(parts.alias("parts"), F.concat(ranked, F.array(F.lit(None).cast("long"))).alias("ranked"))

    def merge(state: Column, _: Column) -> Column:
        parts, ranked = state["parts"], state["ranked"]

        def apply(at: Column) -> Column:  # the right part's place, from 1
            return bound(F.concat(F.get(parts, at - 2), F.get(parts, at - 1)), lambda new: F.struct(
                F.concat(F.slice(parts, F.lit(1), at - 2), F.array(new), F.slice(parts, at + 1, F.size(parts))).alias("parts"),
                F.concat(F.slice(ranked, F.lit(1), at - 2), F.array(rank(F.get(parts, at - 3), new), rank(new, F.get(parts, at))),
                         F.slice(ranked, at + 2, F.size(parts))).alias("ranked")))

        first = F.array_position(ranked, F.array_min(ranked)).cast("int")
        return bound(first, lambda at: F.when(at.isNull(), state).otherwise(apply(at)))

    return F.aggregate(_turns(whole), bound(_pieces(_bytes(whole)), begin), merge)["parts"]


def _merged_by_pair(whole: Column, ranks: Column) -> Column:
    """All places of a pair a turn, which takes few turns for a long run of one character."""

    def best(parts: Column) -> Column:
        pairs = F.zip_with(parts, F.slice(parts, F.lit(2), F.size(parts)), lambda a, b: F.xxhash64(F.concat(a, b)))
        # Rank and place in one number: the least is the leftmost of the lowest rank; pairs without a rank are null.
        ranked = F.transform(pairs, lambda h, i: rank_of(h, ranks) * F.lit(PLACES) + i)
        return F.struct(F.array_min(ranked).alias("first"), parts.alias("parts"))

    def merge(state: Column, _: Column) -> Column:
        def apply(found: Column) -> Column:
            at = (found["first"] % PLACES).cast("int")
            left, right = F.get(found["parts"], at), F.get(found["parts"], at + 1)
            old = F.concat(F.lit("<"), left, F.lit("><"), right, F.lit(">"))
            new = F.concat(F.lit("<"), left, right, F.lit(">"))
            return F.struct(F.when(found["first"].isNull(), state["text"]).otherwise(
                F.replace(state["text"], old, new)).alias("text"), found["first"].isNotNull().alias("open"))

        return F.when(state["open"], bound(bound(_pieces(state["text"]), best), apply)).otherwise(state)

    start = F.struct(_bytes(whole).alias("text"), F.lit(True).alias("open"))
    return _pieces(F.aggregate(_turns(whole), start, merge)["text"])


def distinct_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """``word``: every different word of all texts."""

    def run(batches):
        import regex

        find = regex.compile(WORD_PATTERN).findall
        for batch in batches:
            for texts in text_blocks(batch.column(0)):
                found = unit_table(texts)[0]
                one = pc.match_substring_regex(found, ONE_WORD)
                more = {w for u in found.filter(pc.invert(one)).to_pylist() for w in find(u)}
                for words in (found.filter(one), pa.array(list(more), pa.string())):
                    yield pa.RecordBatch.from_arrays([words], ["word"])

    return documents.select(F.col(text).cast("string")).mapInArrow(run, "word string").distinct()


def write_word_ids(words: DataFrame) -> tuple[str, int]:
    """Write ``word, ids`` to sorted hash arrays; the folder and its number of shard bits."""
    folder = mounted(new_folder(words.sparkSession, "word-ids"))
    bits = max(0, math.ceil(math.log2(max(words.count(), 1) / SHARD_WORDS)))
    shard = F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")
    rows = words.select(F.xxhash64("word").alias("key"), "ids").select(shard.alias("shard"), "key", "ids")

    def write(batches):
        now, held = None, []

        def flush():
            keys = np.concatenate([k for k, _, _ in held])
            sizes = np.concatenate([s for _, s, _ in held])
            flat = np.concatenate([f for _, _, f in held])
            order = np.argsort(keys)
            if (np.diff(keys[order].view(np.int64)) == 0).any():
                raise ValueError("two words share a 64-bit hash")
            for name, values in (("keys", keys[order]), ("size", sizes[order].astype(np.int32)),
                                 ("start", (np.cumsum(sizes) - sizes)[order]), ("ids", flat)):
                write_array(folder, now, name, values)
            return pa.RecordBatch.from_arrays([pa.array([len(keys)], pa.int64())], ["words"])

        for batch in batches:
            shards = batch.column(0).to_numpy()
            edges = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
            for lo, hi in zip(edges[:-1], edges[1:], strict=True):
                if shards[lo] != now and held:
                    yield flush()
                    held = []
                now, ids = int(shards[lo]), batch.column(2).slice(lo, hi - lo)
                held.append((batch.column(1).to_numpy()[lo:hi].view(np.uint64), ids.value_lengths().to_numpy(),
                             ids.flatten().to_numpy().astype(np.uint32)))
        if held:
            yield flush()

    rows.repartition("shard").sortWithinPartitions("shard").mapInArrow(write, "words long").collect()  # one row a shard
    return folder, bits


@lru_cache(maxsize=1)
def _word_ids(folder: str, bits: int) -> HashArrays:
    return HashArrays(folder, bits)


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of consecutive spans."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _unit_ids(found: pa.Array, arrays: HashArrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids, and where those of each unit start and how many there are."""
    import regex

    find = regex.compile(WORD_PATTERN).findall
    one = pc.match_substring_regex(found, ONE_WORD).to_pylist()
    words = [(u,) if single else find(u) for u, single in zip(found.to_pylist(), one, strict=True)]
    keys = np.array([xxhash.xxh64_intdigest(w, 42) for ws in words for w in ws], np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    there, spans = arrays.look_up(keys, {"start": np.int64, "size": np.int64})
    if not there.all():
        raise KeyError(f"{[w for ws in words for w in ws][order[np.argmin(there)]]!r} isn't among the encoded words")
    edges = np.searchsorted(shard_of(keys, arrays.bits), np.arange((1 << arrays.bits) + 1))
    ids = [arrays.array(s, "ids")[_spans(spans["start"][a:b], spans["size"][a:b])]
           for s, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b]
    starts, sizes = np.empty((2, len(keys)), np.int64)
    starts[order], sizes[order] = np.cumsum(spans["size"]) - spans["size"], spans["size"]
    ids = np.concatenate([np.empty(0, np.uint32), *ids])[_spans(starts, sizes)]
    ends = np.concatenate(([0], np.cumsum(sizes)))[np.cumsum([len(ws) for ws in words])]
    starts = np.concatenate(([0], ends[:-1]))
    return ids, starts, ends - starts


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], keep: list[str | Column], text: str = "text") -> DataFrame:
    """``keep`` columns and each text's token ids (``ids``)."""
    words = stored(distinct_words(documents, text), "words")
    # Words are small and merges slow: parts of equal number, not size.
    words = words.repartition(max(documents.sparkSession.sparkContext.defaultParallelism, words.count() // TASK_WORDS))
    encoded = stored(words.select("word", word_ids(F.col("word"), rank_map(ranks)).alias("ids")), "word-ids")
    folder, bits = write_word_ids(encoded)

    def step(texts):
        encoded = []
        for block in text_blocks(texts):
            found, places, ends = unit_table(block)
            ids, starts, sizes = _unit_ids(found, _word_ids(folder, bits))
            sizes = sizes[places]
            offsets = np.concatenate(([0], np.cumsum(sizes)[ends - 1])).astype(np.int32)
            encoded.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[_spans(starts[places], sizes)].view(np.int32))))
        return [pa.concat_arrays(encoded)]

    return map_texts(documents, text, keep, "ids array<int>", lambda: step)


def decoded(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex()
    table = F.split(F.lit(" ".join(pieces)), " ")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def round_trip(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Encode and decode every document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    ranks = read_ranks(documents.sparkSession, ranks_file)
    encoded = encode_texts(documents, ranks, ["doc_id"])
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))
