"""Secrets in texts: known forms, and strings too random to be words.

Known forms are assignments to names such as ``password``, access key ids and
long hex strings.  Any other unbroken string of 20 characters or more goes
through three tests: are its characters spread evenly over the alphabet of its
encoding (chi-squared), do letters, capitals and digits alternate (runs), and
do neighbours correlate (serial correlation)?  Each test asks how likely
ordinary text of that length is to look so random.

Their joint p-value passes if it stays within a false-discovery rate worked out
over the whole collection, for short, medium and long strings apart, since
short ones are many and give weak evidence.

Null and empty texts have no spans.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow_maps import map_rows, map_texts
from .spans import SPANS, overlaps, span, span_report

KINDS = ("assign", "access", "hex")
FALSE_DISCOVERIES = 0.001
LENGTH_CLASSES = (20, 32, 64)
MASK = "[secret]"

_NAME = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_NAME_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Alphabets by encoding, narrowest first, with their sizes.
_ENCODINGS = ((re.compile(r"(?:[0-9a-f]+|[0-9A-F]+)"), 16), (re.compile(r"[A-Z2-7]+=*"), 32),
              (re.compile(r"[A-Za-z0-9]+"), 62), (re.compile(r"[A-Za-z0-9+/_-]+=*"), 64))
#: What ordinary text shows: uneven letters (chi-squared surplus for each character), the share
#: of neighbours of different classes, and the correlation of neighbours.
_UNEVEN, _CHANGES, _CORRELATION = 1.2, 0.15, 0.35


def known_secrets(text: str) -> list[dict]:
    found = []
    lower = text.lower()
    if any(hint in lower for hint in _NAME_HINTS):
        found += [span(*m.span(), 0, "assign", True) for m in _NAME.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [span(*m.span(), 1, "access", True) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [span(*m.span(), 2, "hex", True) for m in _HEX.finditer(text)]


def _below(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


def text_likeness(string: str) -> float:
    """p-value: how likely ordinary text of this length is to look as random as ``string``."""
    n = len(string)
    size = next((k for pattern, k in _ENCODINGS if pattern.fullmatch(string)), 66)
    counts = np.array(list(Counter(string).values()), float)
    spread = (counts**2).sum() * size / n - n
    surplus = n * _UNEVEN
    even = (spread - (size - 1 + surplus)) / math.sqrt(2 * (size - 1 + 2 * surplus))
    codes = np.frombuffer(string.encode(), np.uint8).astype(float)
    classes = np.searchsorted([48, 65, 97], codes, "right")
    changes = (classes[1:] != classes[:-1]).sum()
    runs = ((n - 1) * _CHANGES - changes) / math.sqrt((n - 1) * _CHANGES * (1 - _CHANGES))
    deviation = codes - codes.mean()
    total = (deviation**2).sum()
    serial = abs((deviation[1:] * deviation[:-1]).sum() / total) if total else 1.0
    correlated = (serial - _CORRELATION) * math.sqrt(n)
    # The joint value can't rest on one test alone: a long word passes the last one.
    return _below((even + runs + correlated) / math.sqrt(3)) if runs < 0 else 1.0


def _class_of(length: int) -> int:
    return sum(length >= x for x in LENGTH_CLASSES) - 1


def discovery_limits(texts: DataFrame, text: str = "text", rate: float = FALSE_DISCOVERIES) -> tuple[float, ...]:
    """Largest p-value to accept in each length class (Benjamini and Hochberg), over all texts."""

    def count(batches):
        tally = Counter()
        for batch in batches:
            for t in batch.column(0):
                for m in _STRING.finditer(t.as_py() or ""):
                    tally[_class_of(len(m[0])), min(400, int(-10 * math.log10(max(text_likeness(m[0]), 1e-40))))] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in tally], pa.int64()), pa.array([k[1] for k in tally], pa.int64()),
             pa.array(list(tally.values()), pa.int64())], ["size", "bin", "n"])

    rows = texts.select(F.col(text).cast("string")).mapInArrow(count, "size long, bin long, n long")
    rows = rows.groupBy("size", "bin").agg(F.sum("n").alias("n")).collect()  # at most 401 bins a class
    limits = []
    for size in range(len(LENGTH_CLASSES)):
        bins = sorted(((r["bin"], r["n"]) for r in rows if r["size"] == size), reverse=True)
        total, seen, limit = sum(n for _, n in bins), 0, 0.0
        for at, n in bins:
            seen += n
            if total * 10 ** (-at / 10) <= rate * seen:
                limit = 10 ** (-at / 10)
        limits.append(limit)
    return tuple(limits)


def all_secrets(text: str, limits: tuple[float, ...]) -> list[dict]:
    found = known_secrets(text)
    known = list(found)
    for m in _STRING.finditer(text):
        if not overlaps(*m.span(), known) and text_likeness(m[0]) <= limits[_class_of(len(m[0]))]:
            found.append(span(*m.span(), 3, "random", False))
    return found


def find_secrets(texts: DataFrame, keep: list[str | Column], text: str = "text") -> DataFrame:
    """``keep`` columns and the ``spans`` of secrets in every text."""
    limits = discovery_limits(texts, text)
    kind = texts.sparkSession.createDataFrame([], SPANS).schema["spans"].dataType

    def step(column):
        from pyspark.sql.pandas.types import to_arrow_type
        return [pa.array([all_secrets(t.as_py() or "", limits) for t in column], to_arrow_type(kind))]

    return map_texts(texts, text, keep, SPANS, lambda: step)


def secret_report(documents: DataFrame) -> DataFrame:
    """``doc_id``, counts and a digest of the known forms, and all spans as text."""
    found = find_secrets(documents, ["doc_id"])
    return found.select("doc_id", *span_report(F.col("spans"), KINDS))


def mask_secrets(documents: DataFrame) -> DataFrame:
    """All documents, each secret in their texts replaced by ``[secret]``; ``n_chars`` follows."""
    limits = discovery_limits(documents)

    def masked(text: str | None) -> str | None:
        if not text:
            return text
        parts, at = [], 0
        for s in sorted(all_secrets(text, limits), key=lambda s: s["start"]):
            if s["start"] >= at:
                parts += [text[at:s["start"]], MASK]
            at = max(at, s["end"])
        return "".join([*parts, text[at:]])

    clean = map_rows(documents, "text", "clean string",
                     lambda: lambda column: [pa.array([masked(t.as_py()) for t in column], pa.string())])
    own = {c: F.col("_row").getField(c) for c in documents.columns}
    changed = ~F.col("clean").eqNullSafe(own["text"])
    own |= {"text": F.col("clean"), "n_chars": F.when(changed, F.length("clean").cast("long")).otherwise(own["n_chars"])}
    return clean.select(*[value.alias(c) for c, value in own.items()])
