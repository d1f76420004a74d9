"""Phrases of two to four words that keep together, mined for each language.

Texts are lower-cased in A-Z and split into pieces at ``. , ; : ! ?`` and line ends;
phrases never cross pieces.  A phrase is as strong as its weakest cut: with a its own
count and l and r those of the parts, the score is floor(2000000 * a / (l + r)).

Counting goes by length.  A phrase can only be frequent if all parts of it are, so phrases
of n words are only counted where both runs of n - 1 words are frequent.  A phrase is
packed into one number: the id of its first n - 1 words and that of the last word.
Tasks count these numbers in quotient filters (:mod:`quotient_filter`), which are merged
shard by shard; a frequent phrase costs one counter a task.  The merged filters lie
in shared files that the next pass maps into memory, and give the phrases back.

Null texts are empty; a null language is ``und``.  Repeated rows count as often as
they occur.  An empty table, or one without frequent phrases, gives an empty result.
Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .quotient_filter import QuotientFilter, ShardedFilter, add_up, split, spread
from .shared import mounted, new_folder, stored
from .words import WordBlock, mix, word_blocks

LONGEST = 4
LEAST = 30
BEST = 2000
SCORE_UNIT = 2_000_000
#: A phrase is dropped if a longer one holds at least this percentage of its occurrences.
COVERED_PERCENT = 80
#: Phrases whose counts a task gathers before it hands them on.
GATHER = 2_500_000
BLOCK_BYTES = 1 << 22
FILTERS = "shard int, filter binary"

_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAP = _BREAK.copy()
_GAP[list(b" \t")] = True


def _language_key(language: str) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(language))


def _keyed_words(texts: pa.Array, languages: pa.Array):
    """Blocks of texts, each with a key for every word that tells word and language."""
    coded = languages.dictionary_encode()
    of_language = np.array([_language_key(x) for x in coded.dictionary.to_pylist()], np.uint64)
    row_keys = of_language[coded.indices.to_numpy()] if len(of_language) else of_language
    for block in word_blocks(texts, lower=True, gaps=_GAP, block_bytes=BLOCK_BYTES):
        rows = np.repeat(np.arange(len(block)), np.diff(block.offsets)) + block.first
        yield block, mix(block.hashes ^ row_keys[rows]), rows


def _texts_of(block: WordBlock, words: np.ndarray) -> pa.Array:
    """The words numbered in ``words`` as text."""
    starts, sizes = block.starts[words], (block.ends - block.starts)[words]
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.large_string(), len(words), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(block.data[places]))])


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, word, n`` for frequent words; a null word stands for all others of its language.

    ``texts`` has the columns ``text`` and ``lang``, the latter never null.
    """
    def count(batches):
        for batch in batches:
            for block, keys, rows in _keyed_words(batch.column(0), batch.column(1)):
                _, first, counts = np.unique(keys, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(pa.array(rows[first])), _texts_of(block, first).cast(pa.string()), pa.array(counts)],
                    ["lang", "word", "n"])

    words = texts.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    frequent = F.when(F.col("n") >= LEAST, F.col("word")).alias("word")
    return words.groupBy("lang", frequent).agg(F.sum("n").alias("n"))


def with_keys(words: DataFrame) -> DataFrame:
    """Add ``key``, by which passes over the texts know a word."""
    def add(batches):
        for batch in batches:
            keys = [k for _, k, _ in _keyed_words(batch.column(1), batch.column(0))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64))],
                                             [*batch.schema.names, "key"])

    return words.select("lang", "word", "n").mapInArrow(add, "lang string, word string, n long, key long")


def _filter_rows(keys: np.ndarray, counts: np.ndarray, width: int, bits: int):
    """One filter a shard from sorted, distinct, spread numbers."""
    for number, part, local in split(keys, width, bits):
        data = QuotientFilter.build(local, counts[part], width - bits).to_bytes()
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([data], pa.binary())], ["shard", "filter"])


def merge_filters(filters: DataFrame, width: int, bits: int, name: str) -> ShardedFilter:
    """Merge the filters of all tasks and write what is frequent to shared files."""
    folder = mounted(new_folder(filters.sparkSession, name))

    def merge(batches):
        shard, held = None, []

        def finish():
            merged = QuotientFilter.merge(held).at_least(LEAST)
            merged.write(folder, shard)
            return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([len(merged)], pa.int64())], ["shard", "n"])

        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if number != shard and held:
                    yield finish()
                    held = []
                shard = number
                held.append(QuotientFilter.from_bytes(data, width - bits))
                if sum(map(len, held[1:])) > max(GATHER, len(held[0])):
                    held = [QuotientFilter.merge(held)]
        if held:
            yield finish()

    rows = filters.repartition(F.col("shard")).sortWithinPartitions("shard")
    sizes = {r.shard: r.n for r in rows.mapInArrow(merge, "shard int, n long").collect()}  # one row a shard
    return ShardedFilter(folder, bits, width, np.concatenate(([0], np.cumsum([sizes.get(s, 0) for s in range(1 << bits)]))))


@dataclass(frozen=True)
class PhraseCounts:
    """``levels[n - 1]`` counts the frequent phrases of n words.

    Words are counted by key.  Longer phrases are packed from two ids:
    ``(id of all but the last word) << word_bits | id of the last word``.
    """

    levels: tuple[ShardedFilter, ...]
    word_bits: int

    def pack(self, heads: np.ndarray, last: np.ndarray) -> np.ndarray:
        return heads.astype(np.uint64) << np.uint64(self.word_bits) | last.astype(np.uint64)

    def unpack(self, length: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all but the last word, and of the last word, of phrases of ``length`` words."""
        keys = self.levels[length - 1].keys(ids)
        return (keys >> np.uint64(self.word_bits)).astype(np.int64), (keys & np.uint64((1 << self.word_bits) - 1)).astype(np.int64)

    def extend(self, length: int, heads: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Ids of the phrases of ``length`` words made of ``heads`` and ``last``, -1 where not frequent."""
        ids = np.full(len(heads), -1, np.int64)
        here = np.flatnonzero((heads >= 0) & (last >= 0))
        ids[here] = self.levels[length - 1].ids(self.pack(heads[here], last[here]))
        return ids


def _phrases_in(block: WordBlock, keys: np.ndarray, rows: np.ndarray, known: PhraseCounts) -> np.ndarray:
    """Packed phrases one word longer than those known, where both shorter runs are frequent."""
    breaks = np.concatenate(([0], np.cumsum(_BREAK[block.data])))
    joined = (rows[1:] == rows[:-1]) & (breaks[block.starts[1:]] == breaks[block.ends[:-1]])
    words = known.levels[0].ids(keys)
    runs = words  # runs[i]: the frequent phrase that starts at word i
    for length in range(2, len(known.levels) + 1):
        last = np.where(joined[length - 2:], words[length - 1:], -1)
        runs = known.extend(length, np.where(runs[1:] >= 0, runs[:-1], -1)[:len(last)], last)
    length = len(known.levels) + 1
    last = np.where(joined[length - 2:], words[length - 1:], -1)
    heads = runs[:len(last)]
    here = (heads >= 0) & (last >= 0) & (runs[1:len(last) + 1] >= 0)
    return known.pack(heads[here], last[here])


def count_phrases(texts: DataFrame, words: DataFrame) -> PhraseCounts:
    """Count all frequent phrases of ``texts``, given the frequent ``words`` with their keys."""
    # One shard for each task that reads, so that a shard's share never outgrows a task's.
    shard_bits = min(14, math.ceil(math.log2(max(texts.rdd.getNumPartitions(), 1))))

    def word_filters(batches):
        for batch in batches:
            keys, counts = spread(batch.column(0).to_numpy().view(np.uint64), 64), batch.column(1).to_numpy()
            distinct, summed = add_up(keys, counts)
            if len(distinct) < len(keys):
                raise ValueError("two words share a 64-bit key")
            yield from _filter_rows(distinct, summed, 64, shard_bits)

    level = merge_filters(words.select("key", "n").mapInArrow(word_filters, FILTERS), 64, shard_bits, "words")
    known = PhraseCounts((level,), max(len(level) - 1, 1).bit_length())
    for length in range(2, LONGEST + 1):
        width = known.word_bits + max(len(known.levels[-1]) - 1, 1).bit_length()
        if width > 64:
            raise ValueError(f"{len(known.levels[-1])} phrases of {length - 1} words are too many to extend")
        bits = min(shard_bits, width)

        def phrase_filters(batches, known=known, width=width, bits=bits):
            held, size = [], 0

            def flush():
                keys, counts = np.unique(spread(np.concatenate(held), width), return_counts=True)
                return _filter_rows(keys, counts, width, bits)

            for batch in batches:
                for block, keys, rows in _keyed_words(batch.column(0), batch.column(1)):
                    held.append(_phrases_in(block, keys, rows, known))
                    size += len(held[-1])
                    if size >= GATHER:
                        yield from flush()
                        held, size = [], 0
            if size:
                yield from flush()

        level = merge_filters(texts.mapInArrow(phrase_filters, FILTERS), width, bits, f"phrases-{length}")
        known = PhraseCounts((*known.levels, level), known.word_bits)
    return known


def weakest_cut(whole: np.ndarray, heads: list[np.ndarray], tails: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Counts of both parts and score at the lowest-scoring cut, the first of equal ones."""
    scores = []
    for left, right in zip(heads, tails, strict=True):
        # In two steps, as 2000000 * count may pass 64 bits.
        quotient, rest = np.divmod(whole * 1000, left + right)
        scores.append(quotient * (SCORE_UNIT // 1000) + rest * (SCORE_UNIT // 1000) // (left + right))
    cut = np.argmin(scores, 0)
    pick = lambda options: np.choose(cut, options)
    return pick(heads), pick(tails), pick(scores)


def score_phrases(counts: PhraseCounts, spark) -> DataFrame:
    """One row for each frequent phrase of two words or more.

    ``length, id``, the ids of its two runs that are one word shorter (``inside``),
    the keys of its words (``words``), and its counts ``a, l, r`` and ``score``.
    """
    shards = spark.createDataFrame([(n, s) for n in range(2, LONGEST + 1) for s in range(1 << counts.levels[n - 1].bits)],
                                   "length int, shard int")

    def score(batches):
        for batch in batches:
            for n, shard in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                firsts = counts.levels[n - 1].firsts
                for at in range(int(firsts[shard]), int(firsts[shard + 1]), GATHER // 10):
                    ids = np.arange(at, min(at + GATHER // 10, int(firsts[shard + 1])))
                    # Take words off the end: heads[k - 1] are the first k words.
                    heads, words = [ids], []
                    for length in range(n, 1, -1):
                        head, last = counts.unpack(length, heads[0])
                        heads.insert(0, head)
                        words.insert(0, last)
                    words.insert(0, heads[0])
                    tails = []
                    for k in range(1, n):
                        tail = words[k]
                        for length, word in enumerate(words[k + 1:], 2):
                            tail = counts.extend(length, tail, word)
                        tails.append(tail)
                    a = counts.levels[n - 1].counts(ids)
                    left, right, value = weakest_cut(
                        a, [counts.levels[k - 1].counts(heads[k - 1]) for k in range(1, n)],
                        [counts.levels[n - k - 1].counts(tails[k - 1]) for k in range(1, n)])
                    keys = np.stack([counts.levels[0].keys(w).view(np.int64) for w in words], 1)
                    lists = lambda values: pa.ListArray.from_arrays(
                        pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)), pa.array(values.ravel()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), n, np.int32)), pa.array(ids), lists(np.stack([heads[n - 2], tails[0]], 1)),
                         lists(keys), *map(pa.array, (a, left, right, value))],
                        ["length", "id", "inside", "words", "a", "l", "r", "score"])

    return shards.repartition(min(len(counts.levels) << counts.levels[0].bits, 4096)).mapInArrow(
        score, "length int, id long, inside array<long>, words array<long>, a long, l long, r long, score long")


def drop_covered(phrases: DataFrame) -> DataFrame:
    """Leave out phrases that mostly occur inside a longer one.

    Looking one word further is enough: a run in between is at least as frequent as the longer phrase.
    """
    longer = phrases.where("length > 2").select((F.col("length") - 1).alias("length"), F.explode("inside").alias("id"), "a")
    longer = longer.groupBy("length", "id").agg(F.max("a").alias("_longer"))
    covered = 100 * F.col("_longer") >= COVERED_PERCENT * F.col("a")
    return phrases.join(longer, ["length", "id"], "left").where(~F.coalesce(covered, F.lit(False))).drop("_longer")


def find_collocations(documents: DataFrame, text: str = "text", lang: str = "lang", best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language.

    Returns ``lang, rank, phrase, a, l, r, n, score``: a phrase's count, those of its
    parts at the weakest cut and that of all words of the language.
    """
    texts = documents.select(F.col(text).cast("string").alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    words = stored(count_words(texts), "word-counts")
    keyed = stored(with_keys(words.where("word is not null")), "frequent-words")
    phrases = drop_covered(stored(score_phrases(count_phrases(texts, keyed), documents.sparkSession), "phrases"))
    named = phrases.join(keyed.select("lang", "key"), F.get("words", 0) == F.col("key"))
    # Spark keeps only the best of each task before it ranks; equal ones stay until their words are known.
    order = [F.desc("score"), F.desc("a")]
    top = named.withColumn("_place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("_place") <= best)
    top = stored(top.select("lang", "length", "id", "words", "a", "l", "r", "score"), "best-phrases")
    spelled = (
        top.select("length", "id", F.posexplode("words").alias("at", "key")).join(keyed.select("key", "word"), "key")
        .groupBy("length", "id").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
        .select("length", "id", F.array_join(F.col("spelled.word"), " ").alias("phrase")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = top.join(spelled, ["length", "id"]).join(totals, "lang").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
