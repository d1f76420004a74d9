"""Quality rules that judge a document together with its host.

Hard rules reject a document wherever it comes from: too few words, or too
many of them in repeated passages.  Soft rules (symbols, repeated lines, some
repetition, odd word lengths) reject it only if its host fails that rule
unusually often, since one odd page on a good site is no reason to drop it.

A host's failure rate is shrunk towards that of all hosts with a beta prior
fitted to the hosts' own rates, so a host with three pages isn't condemned by
one of them.  Hosts are counted with partial sums in every task; one host may
hold most of the documents.

Null text has no words and is rejected.  A null host is one host of its own.
Repeated rows count as often as they occur.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow_maps import joined, map_rows, map_texts
from .shared import stored
from .words import WordBlock, mix, windows, word_blocks

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A host is strict for a rule once its shrunk failure rate passes this.
HOST_LIMIT = 0.2

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

SOFT_RULES = {
    "symbols": "10 * n_symbols > word_chars",
    "lines": "n_dup_lines > 2",
    "repetition": "100 * n_repeat_words > 20 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_NEWLINE = 10


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Flags of the keys that occur twice or more."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags


def _measure(block: WordBlock) -> list[np.ndarray]:
    n, data, bounds = len(block), block.data, block.bounds
    begins = np.unique(np.concatenate((bounds[:-1], np.flatnonzero(data == _NEWLINE) + 1)))
    begins = begins[begins < len(data)]
    stops = np.append(begins[1:], len(data))
    stops = stops - (data[stops - 1] == _NEWLINE) if len(stops) else stops
    words_before = np.concatenate(([0], np.cumsum(block.in_word)))
    real = words_before[stops] > words_before[begins]
    begins, stops = begins[real], stops[real]
    owner = np.searchsorted(bounds, begins, "right") - 1
    lines = block.span_hashes(begins, stops)
    _, first = np.unique(lines ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)
    repeated_lines = np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n)

    hashes, text, at = windows(block, 3)
    twice = at[_repeats(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))]
    covered = np.zeros(len(block.hashes) + 2, np.int64)
    for i in range(3):
        covered[twice + i] = 1
    covered = np.concatenate(([0], np.cumsum(covered)))
    return [
        np.diff(block.offsets),
        block.per_text(block.in_word & ((data & 0xC0) != 0x80)),
        block.per_text(_SYMBOLS[data]),
        repeated_lines,
        covered[block.offsets[1:]] - covered[block.offsets[:-1]],
    ]


def _measures():
    return lambda texts: joined([_measure(b) for b in word_blocks(texts)])


def measure_texts(df: DataFrame, keep: list[str | Column], text: str = "text") -> DataFrame:
    """``keep`` columns with the counts that the rules use, from whole texts.

    ``word_chars``: characters in words; ``n_symbols``: those among
    ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier
    line; ``n_repeat_words``: words in some run of three that occurs twice.
    """
    return map_texts(df, text, keep, MEASURES, _measures)


def host_of(source: Column) -> Column:
    """The host of an address; anything else stands for itself."""
    host = F.regexp_extract(source, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)
    return F.when(host != "", F.lower(host)).otherwise(source)


def base_failed() -> Column:
    return F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")


def judge_hosts(measured: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """Per host (``_host``), for which soft rules it is strict (``strict_<rule>``)."""
    hosts = stored(measured.groupBy("_host").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.expr(rule)).alias(name) for name, rule in SOFT_RULES.items()]), "hosts")
    # The prior's mean and weight from the mean and variance of the hosts' rates, less what
    # chance alone would add to the variance.
    moments = hosts.agg(
        F.avg(1 / F.col("n")).alias("inverse"),
        *[f(F.col(r) / F.col("n")).alias(f"{r}_{k}") for r in SOFT_RULES for k, f in (("m", F.avg), ("v", F.var_pop))],
    ).first()
    verdicts = []
    for rule in SOFT_RULES:
        mean, variance = moments[f"{rule}_m"] or 0.0, moments[f"{rule}_v"] or 0.0
        chance = mean * (1 - mean)
        between = max(variance - chance * (moments["inverse"] or 0.0), chance / 1000, 1e-9)
        weight = max(chance / between - 1, 1.0)
        rate = (F.col(rule) + mean * weight) / (F.col("n") + weight)
        verdicts.append((rate > limit).alias(f"strict_{rule}"))
    return stored(hosts.select("_host", *verdicts), "host-verdicts")


def with_verdicts(measured: DataFrame, hosts: DataFrame) -> DataFrame:
    """Join host verdicts to measured documents: adds ``base_failed`` and ``kept``."""
    hosts = hosts.withColumnRenamed("_host", "_judged_host")
    soft = F.lit(False)
    for name, rule in SOFT_RULES.items():
        soft = soft | (F.expr(rule) & F.coalesce(F.col(f"strict_{name}"), F.lit(False)))
    return (
        measured.join(hosts, F.col("_host").eqNullSafe(F.col("_judged_host")), "left")
        .withColumn("base_failed", base_failed()).withColumn("kept", ~base_failed() & ~soft)
        .drop("_host", "_judged_host", *[f"strict_{r}" for r in SOFT_RULES])
    )


def quality_report(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` and ``kept`` for every document."""
    measured = stored(measure_texts(documents, ["doc_id", host_of(F.col("source")).alias("_host")]), "measures")
    return with_verdicts(measured, judge_hosts(measured))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    Texts are measured twice instead of being shuffled to join their verdicts.
    """
    hosts = judge_hosts(measure_texts(documents, [host_of(F.col("source")).alias("_host")]))
    measured = map_rows(documents, "text", MEASURES, _measures).withColumn("_host", host_of(F.col("_row.source")))
    return with_verdicts(measured, hosts).where("kept").select("_row.*")
