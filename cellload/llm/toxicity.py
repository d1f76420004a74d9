"""Toxicity scores from gradient-boosted trees over a few dense features.

The features say how often and how closely a text uses words that mark toxic texts
(also near a "you"), and how much it shouts, punctuates and disguises words.  The
marking words aren't given but learned from the labelled texts, as whole words and as
beginnings of four to seven letters, so that inflected forms count too; a word is
taken if it is more frequent in toxic texts than chance explains among so many
words.  The trees are fitted on three quarters of the labelled texts; isotonic
regression on the rest turns their output into probabilities.

The fit takes at most ``SAMPLE`` labelled texts, drawn by a hash of their ids, equal
texts once.  Every text is scored whole.  Null and empty texts have no words and are
scored like others.  Without labels of both kinds, every score is the share of
toxic labels (0 if there are none).  Repeated rows are scored alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow_maps import map_texts
from .shared import stored
from .words import WordBlock, mix, word_blocks

SAMPLE = 20_000
#: Words and beginnings that the lexicon keeps.
LEXICON = 4_000
BEGINNINGS = (4, 5, 6, 7)
#: Log odds from which a word counts as strong.
STRONG = 3.0
NEAR = 5
PASSAGE = 25

# Second-person words of English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur du dich dir dein deine deiner deinem deinen deines euch euer eure ihr "
    "tu te toi ton ta tes tien tienne vous votre vos vôtre tú ti tuyo tuya usted ustedes vosotros vosotras"
).split()

_U64 = np.uint64
_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_LETTER = _UPPER | (_BYTE >= 97) & (_BYTE <= 122) | (_BYTE >= 128)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_GAP = ~(_LETTER | _DIGIT)
_WHITE = np.isin(_BYTE, (9, 10, 11, 12, 13, 32))
_MARK = _GAP & ~_WHITE & (_BYTE > 32)


def _blocks(texts: pa.Array):
    return word_blocks(texts, lower=True, gaps=_GAP)


def _terms(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and their beginnings, and the word of each."""
    letters = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(block.data))
    first = np.searchsorted(letters, block.starts)
    size = np.searchsorted(letters, block.ends) - first
    terms, words = [block.hashes], [np.arange(len(block.hashes))]
    for n in BEGINNINGS:
        longer = np.flatnonzero(size > n)
        terms.append(mix(block.span_hashes(block.starts[longer], letters[first[longer] + n]) ^ _U64(1)))
        words.append(longer)
    return np.concatenate(terms), np.concatenate(words)


@dataclass(frozen=True)
class Lexicon:
    """``keys``: sorted hashes of words and beginnings; ``weights``: log odds of toxic texts using them."""

    keys: np.ndarray
    weights: np.ndarray

    def word_weights(self, block: WordBlock) -> np.ndarray:
        """The highest weight of each word or its beginnings, 0 if it isn't in the lexicon."""
        found = np.zeros(len(block.hashes))
        if len(self.keys):
            terms, words = _terms(block)
            at = np.minimum(np.searchsorted(self.keys, terms), len(self.keys) - 1)
            hit = np.flatnonzero(self.keys[at] == terms)
            np.maximum.at(found, words[hit], self.weights[at[hit]])
        return found


def fit_lexicon(labelled: DataFrame, size: int = LEXICON) -> Lexicon:
    """Words that mark toxic texts, from ``text, toxic``."""
    def count(batches):
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for block in _blocks(batch.column(0)):
                terms, words = _terms(block)
                text = np.searchsorted(block.offsets, words, "right") - 1
                _, once = np.unique(terms ^ mix(text.astype(np.uint64) + _U64(1)), return_index=True)
                keys, of = np.unique(terms[once], return_inverse=True)
                marked = np.bincount(of, toxic[text[once] + block.first], len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(marked), pa.array(np.bincount(of, minlength=len(keys)) - marked)],
                    ["term", "toxic", "clean"])

    totals = labelled.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")).first()
    used = labelled.select("text", "toxic").mapInArrow(count, "term long, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic + clean > 2")
    used = stored(used, "toxic-terms")

    n, share = totals.toxic + totals.clean, totals.toxic / max(totals.toxic + totals.clean, 1)
    seen = F.col("toxic") + F.col("clean")
    part = lambda count, expected: F.when(count > 0, count * F.ln(count / expected)).otherwise(0.0)
    # The likelihood-ratio test of whether a text's label depends on its using the word.
    surprise = 2 * (part(F.col("toxic"), seen * share) + part(F.col("clean"), seen * (1 - share))
                    + part(totals.toxic - F.col("toxic"), (n - seen) * share)
                    + part(totals.clean - F.col("clean"), (n - seen) * (1 - share)))
    weight = F.ln((F.col("toxic") + 0.5) / (totals.toxic + 1)) - F.ln((F.col("clean") + 0.5) / (totals.clean + 1))
    tested = max(used.count(), 2)
    rows = used.select("term", surprise.alias("surprise"), weight.alias("weight")).where(
        (F.col("weight") > 1) & (F.col("surprise") > 2 * math.log(tested))).orderBy(F.desc("surprise"), "term").limit(size).collect()
    keys = np.array([r.term for r in rows], np.int64).view(np.uint64)
    order = np.argsort(keys)
    return Lexicon(keys[order], np.array([r.weight for r in rows], float)[order])


def _near(flags: np.ndarray, text: np.ndarray, reach: int) -> np.ndarray:
    """Words with a flagged word of the same text at most ``reach`` words away."""
    at = np.flatnonzero(flags)
    if not len(at):
        return np.zeros(len(flags), bool)
    after = np.searchsorted(at, np.arange(len(flags)))
    near = np.zeros(len(flags), bool)
    for other in (at[np.minimum(after, len(at) - 1)], at[np.maximum(after - 1, 0)]):
        near |= (np.abs(other - np.arange(len(flags))) <= reach) & (text[other] == text)
    return near


def _features(block: WordBlock, lexicon: Lexicon, you: np.ndarray) -> np.ndarray:
    n, raw = len(block), block.raw
    words = np.diff(block.offsets)
    text = np.repeat(np.arange(n), words)
    weights = lexicon.word_weights(block)
    strong, second = weights >= STRONG, np.isin(block.hashes, you)
    total = lambda x: np.bincount(text, x, n)
    # Strong words in the passage that begins at each word.
    sums = np.concatenate(([0], np.cumsum(strong)))
    stop = np.minimum(np.arange(len(text)) + PASSAGE, block.offsets[1:][text])
    peak = np.zeros(n)
    np.maximum.at(peak, text, sums[stop] - sums[:-1])

    upper, letter = _UPPER[raw], _LETTER[raw]
    upper_sums = np.concatenate(([0], np.cumsum(upper)))
    size = block.ends - block.starts
    shouted = (upper_sums[block.ends] - upper_sums[block.starts] == size) & (size > 2)
    # Disguised: a letter, then a digit or mark, then a letter; or one letter three times.
    inner = np.zeros(len(raw), bool)
    inner[1:-1] = letter[:-2] & letter[2:] & (_DIGIT | _MARK)[raw[1:-1]] & ~np.isin(raw[1:-1], (39, 45))
    drawn = np.zeros(len(raw), bool)
    drawn[2:] = letter[2:] & (block.data[2:] == block.data[1:-1]) & (block.data[2:] == block.data[:-2])
    per_word, per_char = 1 / np.maximum(words, 1), 1 / np.maximum(np.diff(block.bounds), 1)
    hits, close = total(strong), total(strong & _near(second, text, NEAR))
    return np.stack([
        np.log1p(words), hits * per_word, np.log1p(hits), total(weights) * per_word, peak,
        total(second) * per_word, close * per_word, np.log1p(close),
        block.per_text(upper) / np.maximum(block.per_text(letter), 1), total(shouted) * per_word,
        block.per_text(_MARK[raw]) * per_char, block.per_text(raw == 33) * per_char, block.per_text(raw == 63) * per_char,
        block.per_text(inner) * per_word, block.per_text(drawn) * per_word,
    ], 1)


def with_features(texts: DataFrame, lexicon: Lexicon, keep: list[str | Column], text: str = "text") -> DataFrame:
    """``keep`` columns and each whole text's ``features``."""
    def make():
        you = np.concatenate([b.hashes for b in _blocks(pa.array(SECOND_PERSON))])

        def step(texts):
            found = np.concatenate([_features(b, lexicon, you) for b in _blocks(texts)])
            return [pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)), pa.array(found.ravel()))]

        return step

    return map_texts(texts, text, keep, "features array<double>", make).withColumn("features", array_to_vector("features"))


@dataclass(frozen=True)
class ToxicityModel:
    """``share`` stands for the trees where there was nothing to tell apart."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit to ``text, toxic`` (boolean, not null); the caller bounds the number of rows."""
    labelled = stored(labelled.select("text", "toxic", (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("spare")), "labelled")
    tally = {(r.spare, r.toxic): r["count"] for r in labelled.groupBy("spare", "toxic").count().collect()}
    toxic = tally.get((True, True), 0) + tally.get((False, True), 0)
    share = toxic / max(sum(tally.values()), 1)
    lexicon = fit_lexicon(labelled)
    if not (tally.get((False, True)) and tally.get((False, False))):
        return ToxicityModel(lexicon, None, None, share)
    rows = stored(with_features(labelled, lexicon, ["spare", F.col("toxic").cast("double").alias("label")]), "toxic-features")
    trees = GBTClassifier(maxIter=30, maxDepth=4, stepSize=0.2, subsamplingRate=0.8, minInstancesPerNode=5, seed=1).fit(
        rows.where("not spare"))
    calibration = None
    if tally.get((True, True)) and tally.get((True, False)):
        held = trees.transform(rows.where("spare")).select("label", _output().alias("output"))
        calibration = IsotonicRegression(featuresCol="output").fit(held)
    return ToxicityModel(lexicon, trees, calibration, share)


def _output() -> Column:
    return vector_to_array(F.col("probability")).getItem(1)


def score_toxicity(texts: DataFrame, model: ToxicityModel, keep: list[str | Column], text: str = "text") -> DataFrame:
    """``keep`` columns and ``score``, the probability that a text is toxic."""
    if model.trees is None:
        return texts.select(*keep, F.lit(float(model.share)).alias("score"))
    # The caller's columns travel as one, so that none clashes with those that the trees add.
    rows = with_features(texts, model.lexicon, [F.struct(*keep).alias("_kept")], text)
    scored = model.trees.transform(rows).select("_kept", _output().alias("output"))
    score = F.col("output")
    if model.calibration is not None:
        # Isotonic steps tie; a thousandth of the trees' own output keeps their order.
        scored = model.calibration.transform(scored)
        score = 0.999 * F.col("prediction") + 0.001 * score
    return scored.select("_kept.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)).alias("score"))


def score_held_out(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, sample: int = SAMPLE) -> DataFrame:
    """Score every document with a model fitted outside one fold.

    A document's fold is the CRC-32 of its id as text, modulo ``folds``.
    ``labels`` holds ``doc_id, toxic`` (0 or 1).  Returns ``doc_id, held_out,
    score, predicted`` for every row of ``documents``.
    """
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out, F.lit(False))
    drawn = labels.where(~out & F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    # At most ``sample`` rows, so small enough to send to every task.
    drawn = stored(drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "drawn-labels")
    labelled = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(
        F.broadcast(drawn), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    scored = score_toxicity(documents, fit_toxicity(labelled), ["doc_id", out.alias("held_out")])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
