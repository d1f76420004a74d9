"""Language-model scores from an interpolated, modified Kneser-Ney bigram model.

Every training text is counted.  Words are hashed, and each task adds up its
counts before they are shuffled, so a frequent word costs one entry a task.
The model is a folder of sorted hash arrays that scoring tasks map into memory
(:mod:`hash_arrays`); neither the driver nor a task ever holds it whole.

A text is its words, lower-cased in A-Z, and one end token.  With c the count
of a pair and D1, D2, D3+ the discounts estimated from the counts of counts,

    p(w | v) = (c(v w) - D(c)) / c(v) + left(v) * p(w)

where left(v) is the mass that the discounts free and p(w) is built the same
way from the number of different words seen before w, with the rest spread
evenly over the vocabulary and one unknown word.

Null and empty texts are the end token alone.  An empty training set gives
every token the same probability.  Other columns of the input are ignored,
whatever their names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hash_arrays import HashArrays, map_array, shard_of, write_array
from .shared import mounted, new_folder, stored
from .words import WordBlock, mix, word_blocks

_U64 = np.uint64
END, BEGIN = mix(np.array([101, 202], np.uint64))
#: Tokens whose counts a task gathers before it hands them on.
GATHER = 6_000_000
MAX_WORDS = 2**32
BLOCKS = "shard int, keys binary, others binary, counts binary"


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays lie, and the few numbers that hold for all of them."""

    folder: str
    bits: int
    firsts: tuple[int, ...]      # id of each word shard's first word
    tokens: int                  # training tokens, ends included
    words: int                   # distinct ones
    texts: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    pairs: int                   # distinct pairs
    spread: float                # mass of p(w) that is spread evenly


def _planes(values: np.ndarray) -> bytes:
    """Numbers as byte planes: high bytes, mostly zero, lie together and compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, len(data) // width).T).view(kind).ravel()


def _tokens(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts of a block with an end after each; offsets of the texts."""
    ends = block.offsets[1:]
    return np.insert(block.hashes, ends, END), block.offsets + np.arange(len(block.offsets))


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first)


def _distinct(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    return keys[first], np.diff(np.append(first, len(keys))).astype(np.uint32)


def _block_rows(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray, split: bool) -> Iterator[pa.RecordBatch]:
    """One row a shard; ``split`` sends the two halves of a pair as two columns."""
    order = np.argsort(shards.astype(np.uint16), kind="stable")
    keys, counts, shards = keys[order], counts[order], shards[order]
    edges = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
    for lo, hi in zip(edges[:-1], edges[1:], strict=True):
        part = keys[lo:hi]
        high, low = ((part >> _U64(32)).astype(np.uint32), part.astype(np.uint32)) if split else (part, part[:0])
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(shards[lo])], pa.int32()), pa.array([_planes(high)]), pa.array([_planes(low)]),
             pa.array([_planes(counts[lo:hi])])], ["shard", "keys", "others", "counts"])


def _merge_groups(batches, kind, merge):
    """Feed ``merge`` the (keys, others, counts) of one shard at a time; rows come sorted by shard."""
    shard, parts = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["shard"] != shard and parts:
                yield from merge(shard, parts)
                parts = []
            shard = row["shard"]
            parts.append((_from_planes(row["keys"], kind), _from_planes(row["others"], np.uint32),
                          _from_planes(row["counts"], np.uint32)))
    if parts:
        yield from merge(shard, parts)


def _shards(df: DataFrame, name: str) -> DataFrame:
    """Blocks dealt out by shard, those of one shard together."""
    return df.repartition(F.col("shard")).sortWithinPartitions("shard")


def _row(names: list[str], values: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in values], names)


def _word_ids(arrays: HashArrays, firsts: np.ndarray, tokens: np.ndarray):
    """Id of each token (-1: unknown) and the distinct known ids' place for each token."""
    unique, back = np.unique(tokens, return_inverse=True)
    ids = np.full(len(unique), -1, np.int64)
    shards = shard_of(unique, arrays.bits)
    edges = np.searchsorted(shards, np.arange((1 << arrays.bits) + 1))
    for shard in np.flatnonzero(np.diff(edges)):
        part = slice(edges[shard], edges[shard + 1])
        keys = arrays.array(shard, "keys")
        at = np.minimum(np.searchsorted(keys, unique[part]), max(len(keys) - 1, 0))
        if len(keys):
            ids[part] = np.where(keys[at] == unique[part], at + firsts[shard], -1)
    return ids, back


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Chen and Goodman's estimates; a small fixed discount where counts are too few."""
    if not (n1 and n2):
        return 0.5, 0.5, 0.5
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in
                 ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / max(n3, 1))))


def fit_ngram_model(texts: DataFrame, text: str = "text") -> NgramModel:
    """Count all of ``texts`` and write the model to a new shared folder."""
    spark = texts.sparkSession
    folder = mounted(new_folder(spark, "ngram-model"))
    texts = texts.select(F.col(text).cast("string").alias("text"))
    # One shard for each task that reads, so that a shard's share never outgrows a task's.
    bits = min(14, max(2, math.ceil(math.log2(max(texts.rdd.getNumPartitions(), 1)))))

    def count_words(batches):
        held, size = [], 0
        for batch in batches:
            for block in word_blocks(batch.column(0), lower=True):
                held.append(_tokens(block)[0])
                size += len(held[-1])
                if size >= GATHER:
                    keys, counts = _distinct(held)
                    yield from _block_rows(shard_of(keys, bits), keys, counts, False)
                    held, size = [], 0
        keys, counts = _distinct(held)
        yield from _block_rows(shard_of(keys, bits), keys, counts, False)

    def write_words(batches):
        def merge(shard, parts):
            keys, counts = _add_up(np.concatenate([p[0] for p in parts]),
                                   np.concatenate([p[2] for p in parts]).astype(np.int64))
            write_array(folder, shard, "keys", keys)
            write_array(folder, shard, "count", counts)
            ends = counts[keys == END]
            yield _row(["shard", "words", "tokens", "texts"],
                       [shard, len(keys), int(counts.sum()), int(ends[0]) if len(ends) else 0])
        yield from _merge_groups(batches, np.uint64, merge)

    sizes = _shards(texts.mapInArrow(count_words, BLOCKS), "words").mapInArrow(
        write_words, "shard long, words long, tokens long, texts long").collect()  # one row a shard
    for shard in set(range(1 << bits)) - {r.shard for r in sizes}:
        write_array(folder, shard, "keys", np.zeros(0, np.uint64))
        write_array(folder, shard, "count", np.zeros(0, np.int64))
    by_shard = {r.shard: r.words for r in sizes}
    firsts = np.concatenate(([0], np.cumsum([by_shard.get(s, 0) for s in range(1 << bits)])))
    words, tokens, n_texts = int(firsts[-1]), sum(r.tokens for r in sizes), sum(r.texts for r in sizes)
    if words + 1 >= MAX_WORDS:
        raise ValueError(f"{words} distinct words; the model numbers them in 32 bits")

    def count_pairs(batches):
        arrays, held, size = HashArrays(folder, bits), [], 0

        def flush():
            keys, counts = _distinct(held)
            yield from _block_rows(shard_of(mix(keys), bits), keys, counts, True)

        for batch in batches:
            for block in word_blocks(batch.column(0), lower=True):
                tokens, offsets = _tokens(block)
                ids, back = _word_ids(arrays, firsts, tokens)
                now = ids[back]
                before = np.empty_like(now)
                before[1:] = now[:-1]
                before[offsets[:-1]] = words  # the id after the last stands for a text's beginning
                held.append(before.astype(np.uint64) << _U64(32) | now.astype(np.uint64))
                size += len(now)
                if size >= GATHER:
                    yield from flush()
                    held, size = [], 0
        yield from flush()

    first_ids = firsts[:-1]

    def write_pairs(batches):
        def merge(shard, parts):
            pairs, counts = _add_up(
                np.concatenate([p[0].astype(np.uint64) << _U64(32) | p[1] for p in parts]),
                np.concatenate([p[2] for p in parts]).astype(np.int64))
            keys = mix(pairs)
            order = np.argsort(keys)
            write_array(folder, shard, "pair", keys[order])
            write_array(folder, shard, "pair_count", np.minimum(counts[order], 2**32 - 1).astype(np.uint32))
            # What the pairs tell of their words: after v, how many came once, twice, more; how many before w.
            v, w = (pairs >> _U64(32)).astype(np.int64), (pairs & _U64(2**32 - 1)).astype(np.int64)
            told, times = _distinct([(v * 4 + np.minimum(counts, 3)).astype(np.uint64), (w * 4).astype(np.uint64)])
            owner = np.searchsorted(first_ids, (told >> _U64(2)).astype(np.int64), "right") - 1
            for part in _block_rows(owner, told, times, False):
                yield part
            tally = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1], pa.int32()), pa.array([_planes(np.array([len(pairs)], np.uint64))]), pa.array([b""]),
                 pa.array([_planes(tally)])], ["shard", "keys", "others", "counts"])
        yield from _merge_groups(batches, np.uint32, merge)

    told = stored(_shards(texts.mapInArrow(count_pairs, BLOCKS), "pairs").mapInArrow(write_pairs, BLOCKS), "pair-tallies")
    tallies, pairs = np.zeros(4, np.int64), 0
    for row in told.where("shard = -1").select("keys", "counts").collect():  # one row a shard
        pairs += int(_from_planes(bytes(row["keys"]), np.uint64)[0])
        tallies += _from_planes(bytes(row["counts"]), np.uint32)

    def write_tallies(batches):
        def merge(shard, parts):
            keys, counts = _add_up(np.concatenate([p[0] for p in parts]),
                                   np.concatenate([p[2] for p in parts]).astype(np.int64))
            size = int(firsts[shard + 1] - firsts[shard]) + (shard == len(first_ids) - 1)
            table = np.zeros((size, 4), np.uint32)
            place = (keys >> _U64(2)).astype(np.int64) - int(firsts[shard])
            table[place, (keys & _U64(3)).astype(np.int64)] = np.minimum(counts, 2**32 - 1)
            write_array(folder, shard, "tally", table)
            yield _row(["n1", "n2", "n3", "n4"], np.bincount(np.minimum(table[:, 0], 5), minlength=6)[1:5].tolist())
        yield from _merge_groups(batches, np.uint64, merge)

    before = _shards(told.where("shard >= 0"), "tallies").mapInArrow(
        write_tallies, "n1 long, n2 long, n3 long, n4 long").collect()  # one row a shard
    n = np.sum([tuple(r) for r in before], axis=0) if before else np.zeros(4, int)
    word_discounts = _discounts(*map(int, n))
    more = words - int(n[0]) - int(n[1])
    spread = (word_discounts[0] * n[0] + word_discounts[1] * n[1] + word_discounts[2] * more) / pairs if pairs else 1.0
    return NgramModel(folder, bits, tuple(map(int, firsts)), int(tokens), words, int(n_texts),
                      _discounts(*map(int, tallies)), word_discounts, pairs, float(spread))


SCORES = "n_tokens long, n_known long, base_score double, score double"


def _score_block(block: WordBlock, arrays: HashArrays, m: NgramModel, firsts: np.ndarray) -> list[np.ndarray]:
    tokens, offsets = _tokens(block)
    ids, back = _word_ids(arrays, firsts, tokens)
    known = ids >= 0
    count, tally = np.zeros(len(ids)), np.zeros((len(ids), 4))
    shards = np.searchsorted(firsts[1:], ids, "right")
    for shard in np.unique(shards[known]):
        here = known & (shards == shard)
        at = ids[here] - firsts[shard]
        count[here] = arrays.array(shard, "count")[at]
        tally[here] = arrays.array(shard, "tally")[at]
    base = np.log10((count + 1) / (m.tokens + m.words + 1))

    def discount(c, d):
        return np.choose(np.minimum(c, 3).astype(np.int64), (0.0, *d))

    lower = (tally[:, 0] - discount(tally[:, 0], m.word_discounts)) / max(m.pairs, 1) + m.spread / (m.words + 1)
    freed = tally[:, 1:] @ np.array(m.pair_discounts)
    starts = offsets[:-1]
    # The row after the last word stands for a text's beginning.
    start_tally = np.zeros(4)
    if m.words:
        last = max(s for s in range(len(firsts) - 1) if firsts[s + 1] > firsts[s] or s == len(firsts) - 2)
        start_tally = np.asarray(arrays.array(last, "tally")[-1], float)
    count_v = np.append(np.where(ids >= 0, count, 0), m.texts)
    freed_v = np.append(freed, start_tally[1:] @ np.array(m.pair_discounts))
    id_v = np.append(ids, m.words)
    before = np.empty_like(back)
    before[1:] = back[:-1]
    before[starts] = len(ids)
    # An end is never followed by anything, so only texts' beginnings cross from one text to the next.
    pair = np.where((id_v[before] >= 0) & (ids[back] >= 0),
                    id_v[before].astype(np.uint64) << _U64(32) | ids[back].astype(np.uint64), _U64(2**64 - 1))
    unique, of = np.unique(mix(pair), return_inverse=True)
    found = np.zeros(len(unique))
    shard = shard_of(unique, arrays.bits)
    edges = np.searchsorted(shard, np.arange((1 << arrays.bits) + 1))
    for s in np.flatnonzero(np.diff(edges)) if m.pairs else ():
        part = slice(edges[s], edges[s + 1])
        keys = arrays.array(s, "pair")
        at = np.minimum(np.searchsorted(keys, unique[part]), len(keys) - 1)
        found[part] = np.where(keys[at] == unique[part], arrays.array(s, "pair_count")[at], 0)
    c = found[of]
    total, left = count_v[before], freed_v[before]
    seen = total > 0
    p = np.where(seen, (c - discount(c, m.pair_discounts) + left * lower[back]) / np.maximum(total, 1), lower[back])
    add = lambda x: np.add.reduceat(x, starts)
    return [np.diff(offsets), add(known[back].astype(np.int64)), add(base[back]), add(np.log10(p))]


def score_texts(texts: DataFrame, model: NgramModel, keep: list[str | Column], text: str = "text") -> DataFrame:
    """``keep`` columns of every text with its token counts and log10 probabilities.

    ``base_score`` is that of single words with one added to every count.
    """
    columns = texts.select(*keep, F.col(text).cast("string").alias("_scored_text"))
    kept = len(columns.columns) - 1

    def score(batches):
        arrays, firsts = HashArrays(model.folder, model.bits), np.array(model.firsts)
        for batch in batches:
            parts = [_score_block(b, arrays, model, firsts) for b in word_blocks(batch.column(kept), lower=True)]
            if parts:
                new = [pa.array(np.concatenate(p)) for p in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:kept], *new],
                    [*batch.schema.names[:kept], "n_tokens", "n_known", "base_score", "score"])

    head = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema.fields[:kept])
    return columns.mapInArrow(score, f"{head}, {SCORES}")


def score_held_out(documents: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Score every document with a model of those outside one fold.

    A document's fold is the CRC-32 of its id as text, modulo ``folds``.
    Returns one row per row of ``documents``: ``doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score, score``.
    """
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out
    model = fit_ngram_model(documents.where(~F.coalesce(out, F.lit(False))))
    scored = score_texts(documents, model, ["doc_id", F.coalesce(out, F.lit(False)).alias("held_out")])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
