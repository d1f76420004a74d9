"""Language identification by known words, with shorter and shorter letter runs for the rest.

A word seen in training adds its log frequency in each language.  An unseen
word is judged by its runs of four letters, or else three, two, one: the
longest length of which any run is known.  The language with the largest sum
wins.

The model is fitted on a bounded sample, about ``documents_per_language`` different
labelled texts of each language, and is small enough to travel with every task.

Words are runs of letters (any byte outside ASCII counts as one), in lower
case for A-Z.  A null text, or one without a letter, is ``und`` with score 0.
If nothing in a text is known, the most frequent language wins with its share
as the score.  Ties go to the language that sorts first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow_maps import joined, map_rows, map_texts
from .hash_arrays import find
from .words import WordBlock, mix, word_blocks

UNKNOWN = "und"
RUNS = (4, 3, 2, 1)
DOCUMENTS_PER_LANGUAGE = 1500
PREDICTION = "lang_pred string, score double"

_GAPS = np.ones(256, bool)
_GAPS[65:91] = _GAPS[97:123] = _GAPS[128:] = False


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    shares: np.ndarray            # of the labelled documents
    keys: dict[int, np.ndarray]   # by run length, 0 for whole words; sorted hashes
    logs: dict[int, np.ndarray]   # a row for each key, a column for each language


def _runs(block: WordBlock, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` characters in the given words, and each one's place in ``words``."""
    letters = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(block.data))
    low, high = np.searchsorted(letters, block.starts[words]), np.searchsorted(letters, block.ends[words])
    counts = np.maximum(high - low - size + 1, 0)
    owner = np.repeat(np.arange(len(words)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[owner]
    return block.span_hashes(letters[at], letters[at + size]), owner


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on a sample of rows whose text and language aren't null.

    Texts are drawn by their hash, so the same table gives the same model.  Copies of a text
    count once, however many rows they fill.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    found = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("text").alias("texts")).collect()
    sizes, different = ({r["lang"]: r[c] for r in found} for c in ("rows", "texts"))  # one row a language
    languages = tuple(sorted(sizes))
    number = {x: i for i, x in enumerate(languages)}
    share = F.lit(0.0)
    for x in languages:
        share = F.when(F.col("lang") == x, min(1.0, documents_per_language / different[x])).otherwise(share)
    sample = rows.where(F.pmod(F.xxhash64("text", F.lit(11)), F.lit(1_000_003)) < share * 1_000_003).distinct()

    def count(batches):
        held = {}
        for batch in batches:
            langs = np.array([number[x] for x in batch.column(1).to_pylist()], np.int64)
            for block in word_blocks(batch.column(0), lower=True, gaps=_GAPS):
                owner = np.repeat(langs[block.first:block.first + len(block)], np.diff(block.offsets))
                found = {0: (block.hashes, owner)}
                for size in RUNS:
                    hashes, word = _runs(block, np.arange(len(block.hashes)), size)
                    found[size] = (hashes, owner[word])
                for size, (hashes, langs_of) in found.items():
                    for i in np.unique(langs_of):
                        keys, times = np.unique(hashes[langs_of == i], return_counts=True)
                        held.setdefault((size, int(i)), []).append((keys, times))
        for (size, i), parts in held.items():
            keys, back = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            times = np.bincount(back, np.concatenate([p[1] for p in parts]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([size]), pa.array([i]), pa.array([keys.tobytes()]), pa.array([times.tobytes()])],
                ["size", "lang", "keys", "times"])

    parts = sample.coalesce(8).mapInArrow(count, "size long, lang long, keys binary, times binary").collect()
    keys, logs = {}, {}
    for size in (0, *RUNS):
        own = [(r["lang"], np.frombuffer(r["keys"], np.uint64), np.frombuffer(r["times"], float))
               for r in parts if r["size"] == size]
        keys[size] = np.unique(np.concatenate([x[1] for x in own])) if own else np.zeros(0, np.uint64)
        table = np.full((len(keys[size]), len(languages)), 0.1)
        for i, k, times in own:
            table[np.searchsorted(keys[size], k), i] += times
        logs[size] = np.log(table / np.maximum(table.sum(0), 1)).astype(np.float32)
    shares = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, shares / max(shares.sum(), 1), keys, logs)


def _scores(block: WordBlock, model: LanguageModel) -> np.ndarray:
    """Per text and language, the sum over its words."""
    _, first, back = np.unique(block.hashes, return_index=True, return_inverse=True)
    at = find(model.keys[0], block.hashes[first])
    values = np.zeros((len(first), len(model.languages)))
    values[at >= 0] = model.logs[0][at[at >= 0]]
    open_ = np.flatnonzero(at < 0)
    for size in RUNS:
        hashes, word = _runs(block, first[open_], size)
        at = find(model.keys[size], hashes)
        word, at = word[at >= 0], at[at >= 0]
        times = np.bincount(word, minlength=len(open_))
        for i in range(len(model.languages)):
            sums = np.bincount(word, model.logs[size][at, i], minlength=len(open_))
            values[open_, i] = np.where(times > 0, sums / np.maximum(times, 1), values[open_, i])
        open_ = open_[times == 0]
    sums = np.concatenate((np.zeros((1, values.shape[1])), np.cumsum(values[back], axis=0)))
    return sums[block.offsets[1:]] - sums[block.offsets[:-1]]


def _predictor(model: LanguageModel):
    """Makes the function that tasks apply to texts: their languages and how likely those are."""

    def make():
        names = np.array([*model.languages, UNKNOWN], object)

        def step(texts):
            parts = []
            for block in word_blocks(texts, lower=True, gaps=_GAPS):
                ascii_letters = block.per_text((block.data >= 97) & (block.data <= 122)) > 0
                for i in np.flatnonzero(~ascii_letters & (np.diff(block.offsets) > 0)):
                    ascii_letters[i] = any(c.isalpha() for c in texts[block.first + int(i)].as_py())
                if not model.languages:
                    parts.append([np.full(len(block), UNKNOWN, object), np.zeros(len(block))])
                    continue
                sums = _scores(block, model) + np.log(model.shares)
                best = np.where(ascii_letters, sums.argmax(1), len(model.languages))
                chance = 1 / np.exp(np.minimum(sums - sums.max(1, keepdims=True), 0)).sum(1)
                parts.append([names[best], np.where(ascii_letters, chance, 0.0)])
            names_, scores = joined(parts)
            return [pa.array(names_, pa.string()), pa.array(scores, pa.float64())]
        return step

    return make


def predict_languages(df: DataFrame, model: LanguageModel, keep: list[str | Column], text: str = "text") -> DataFrame:
    """``keep`` columns with ``lang_pred`` and its probability, ``score``, for every row."""
    return map_texts(df, text, keep, PREDICTION, _predictor(model))


def predict_held_out(documents: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Predict every document's language, learning only from those outside one fold.

    A document's fold is the CRC-32 of its id as text, modulo ``folds``.
    Returns ``doc_id, held_out, lang_pred, score``.
    """
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out, F.lit(False))
    return predict_languages(documents, fit_language_model(documents.where(~out)), ["doc_id", out.alias("held_out")])


def keep_identified(documents: DataFrame) -> DataFrame:
    """Documents with a letter in their text; those without one are in no language.

    ``lang`` is filled in where it was null.  It stays null if no document has one to learn from.
    """
    model = fit_language_model(documents)
    written = documents.where(F.col("text").cast("string").rlike(r"\p{L}"))
    if not model.languages:
        return written
    found = map_rows(written, "text", PREDICTION, _predictor(model))
    own = {c: F.col("_row").getField(c) for c in documents.columns}
    own["lang"] = F.coalesce(own["lang"], F.expr(f"nullif(lang_pred, '{UNKNOWN}')"))
    return found.select(*[value.alias(c) for c, value in own.items()])
