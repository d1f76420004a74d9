"""Personal data in texts: patterns first, then a skip-chain random field for what they miss.

Patterns find e-mail and IP addresses, card numbers and international phone
numbers.  Every string that could be such a thing is then a node of a
conditional random field.  Its own potentials come from its shape and from the
words beside it, fitted to the patterns' findings in a bounded sample.  Each string is
chained to the next one in the text, with potentials for what tends to follow what,
from the same sample.  Skip edges join mentions of the same number or address, however far
apart, and favour equal labels.  Chain and skip edges form loops; messages pass along both
until they settle.  So a phone number
written once with its country code is also found where it stands without it.

The patterns only know phone numbers with a country code, so a number without one
isn't proof of the contrary: in the fit, a mention of something that the patterns
found elsewhere in the text has that finding's label.

All mentions of a string are joined to one of them, which the patterns found if
they found any, so a string that fills a document costs one edge an occurrence.
Null and empty texts have no spans.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow_maps import map_texts
from .spans import SPANS, overlaps, span, span_report

KINDS = ("email", "ip", "card", "phone")
#: Texts whose candidates the shape weights are fitted to.
SAMPLE_TEXTS = 2000
#: Last digits that mentions of the same number share: as many as the shortest phone number has.
SAME_DIGITS = 7
#: Different numbers agree in these digits by chance once in ten million times.
AGREEMENT = SAME_DIGITS * math.log(10)
CERTAIN, SURE = 0.9, 30.0
#: Passes of messages at most, passes before messages are damped, and the change at which they have settled.
ROUNDS, UNDAMPED, SETTLED = 40, 8, 1e-3
#: So many more neighbours with the usual labels steady the chain's potentials.
CHAIN_PRIOR = 50.0
#: Neighbouring words are counted in so many hashed groups; ``WORD_PRIOR`` more counts with the usual labels steady them.
WORD_GROUPS, WORD_PRIOR = 4096, 10.0

_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CANDIDATE = re.compile(r"[^\s@,;:<>]{1,64}@[^\s@,;:<>]{1,255}|(?<![0-9A-Za-z])\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,24}(?![0-9A-Za-z])")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        x = int(c) * (1 + i % 2)
        total += x - 9 * (x > 9)
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches, found from each @ so that long runs of letters cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL_END.match(text[start - 1]):
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    return found


def patterned(text: str) -> list[dict]:
    """What the patterns find, each kind from left to right without overlaps."""
    found = [span(*x, 0, "email", True) for x in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(span(*m.span(), 1, "ip", True))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append(span(*m.span(), 2, "card", True))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                found.append(span(*m.span(), 3, "phone", True))
    return found


def _shape(string: str) -> list[float]:
    digits = _digits(string)
    n = len(digits)
    return [1, "@" in string, string.startswith("+"), string.count(".") == 3, "." in string, " " in string, "-" in string,
            "(" in string, n < 9, 9 <= n <= 11, 12 <= n <= 15, 16 <= n <= 19, n > 19, n >= 12 and passes_luhn(digits)]


def _possible(string: str) -> list[bool]:
    """Which labels a string can have at all: none, then the kinds in order."""
    n = len(_digits(string))
    return [True, "@" in string, string.count(".") == 3 and 4 <= n <= 12, 12 <= n <= 19 and passes_luhn(_digits(string)), 7 <= n <= 15]


def _labels(nodes: list[re.Match], known: list[dict]) -> np.ndarray:
    """The pattern kind that covers each node (1 to 4), or 0."""
    known = sorted(known, key=lambda s: s["start"])
    starts = np.array([s["start"] for s in known])
    out = np.zeros(len(nodes), int)
    for i, m in enumerate(nodes):
        for s in known[max(0, int(np.searchsorted(starts, m.end())) - 4):int(np.searchsorted(starts, m.end()))] if known else ():
            if s["end"] > m.start():
                out[i] = s["rank"] + 1
    return out


def _mention_key(string: str) -> str:
    """Equal for mentions of the same address or number; a number may lack its leading digits."""
    return string.lower() if "@" in string else _digits(string)[-SAME_DIGITS:]


def _shared_labels(strings: list[str], labels: np.ndarray) -> np.ndarray:
    """``labels``, with those of the patterns' findings given to other mentions that can have them."""
    known = {_mention_key(s): k for s, k in zip(strings, labels, strict=True) if k}
    out = labels.copy()
    for i in np.flatnonzero(labels == 0) if known else ():
        label = known.get(_mention_key(strings[i]), 0)
        if _possible(strings[i])[label]:
            out[i] = label
    return out


def _word_groups(text: str, node: re.Match) -> list[int]:
    """Groups of the words before and after a string."""
    before, after = text[max(0, node.start() - 40):node.start()].split(), text[node.end():node.end() + 40].split()
    return [zlib.crc32(side + w.strip(".,:;()").lower().encode()) % WORD_GROUPS
            for side, w in ((b"<", before[-1] if before else ""), (b">", after[0] if after else ""))]


def _against_chance(counts: np.ndarray, usual: np.ndarray, prior: float) -> np.ndarray:
    """Per row of label counts, how much likelier each label is there than usual, as a logarithm."""
    return np.log((counts + prior * usual) / (counts.sum(1, keepdims=True) + prior) / usual)


def fit_potentials(texts: DataFrame, text: str = "text", sample_texts: int = SAMPLE_TEXTS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Softmax weights of the shapes and potentials of word groups and of neighbours in the chain.

    They come from all candidates in at most ``sample_texts`` texts; each kind of potential is fitted on its own.

    The sample holds the texts of smallest hash, so a table always gives the same weights.
    Copies of a text count once, however many rows they fill.
    """
    rows = texts.select(F.col(text).cast("string").alias("text")).where(F.col("text").rlike("[0-9]{3}|@"))

    def candidates(batches):
        times = Counter()
        for batch in batches:
            for t in batch.column(0).to_pylist():
                nodes = list(_CANDIDATE.finditer(t))
                labels = _shared_labels([m[0] for m in nodes], _labels(nodes, patterned(t))).tolist()
                for m, label in zip(nodes, labels, strict=True):
                    times.update((x, label) for x in (tuple(map(float, _shape(m[0]))), *[(float(g),) for g in _word_groups(t, m)]))
                times.update(((float(a), 0.0), b) for a, b in zip(labels, labels[1:]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([x for x, _ in times], pa.list_(pa.float64())), pa.array([y for _, y in times], pa.int64()),
             pa.array(times.values(), pa.int64())], ["x", "y", "times"])

    hashed = rows.select("text", F.xxhash64("text").alias("_order"))
    least = hashed.select("_order").distinct().orderBy("_order").limit(sample_texts).agg(F.max("_order")).first()[0]
    sample = hashed.where(F.col("_order") <= (least if least is not None else 0)).select("text").distinct().coalesce(8)
    # A list of one number is a word group, of two a neighbour's label, and longer ones are shapes.
    # All are few; equal ones are added up before they reach the driver.
    found = sample.mapInArrow(candidates, "x array<double>, y long, times long").groupBy("x", "y").agg(
        F.sum("times").alias("count")).collect()
    words = np.zeros((WORD_GROUPS, 1 + len(KINDS)))
    chain = np.zeros((1 + len(KINDS), 1 + len(KINDS)))
    for row in found:
        if len(row["x"]) <= 2:
            (words if len(row["x"]) == 1 else chain)[int(row["x"][0]), row["y"]] += row["count"]
    usual = (words.sum(0) + 1) / (words.sum() + words.shape[1])
    # Half of each: the words on both sides tell much the same.
    words = 0.5 * _against_chance(words, usual, WORD_PRIOR)
    chain = _against_chance(chain, (chain.sum(0) + 1) / (chain.sum() + len(chain)), CHAIN_PRIOR)
    found = [row for row in found if len(row["x"]) > 2]
    weights = np.zeros((len(_shape("")), 1 + len(KINDS)))
    if not found:
        weights[0, 0] = 5.0
        return weights, words, chain
    x, y = np.array([r["x"] for r in found]), np.eye(1 + len(KINDS))[[r["y"] for r in found]]
    n = np.array([r["count"] for r in found], float)[:, None]
    for _ in range(2000):
        p = np.exp(x @ weights - (x @ weights).max(1, keepdims=True))
        weights += 0.5 * (x.T @ (n * (y - p / p.sum(1, keepdims=True))) / n.sum() - 1e-4 * weights)
    return weights, words, chain


def _skip_edges(strings: list[str], labels: np.ndarray) -> list[tuple[int, int]]:
    """Joins every mention to one of the same address or number, to a pattern's finding where there is one."""
    keys, hubs = [_mention_key(s) for s in strings], {}
    for i in (*np.flatnonzero(labels), *range(len(strings))):
        hubs.setdefault(keys[i], int(i))
    return [(hubs[key], i) for i, key in enumerate(keys) if hubs[key] != i]


def _beliefs(own: np.ndarray, skips: list[tuple[int, int]], chain: np.ndarray | None = None) -> np.ndarray:
    """Label probabilities of all nodes after messages have passed along the chain and the skip edges.

    Exact where edges form no loop.  ``chain`` has a row for each label of a node and a column for each of the next.
    """
    n = len(own)
    following = np.arange(n - 1 if chain is not None else 0)
    skips = np.array(skips, int).reshape(-1, 2)
    first, second = np.concatenate((following, skips[:, 0])), np.concatenate((following + 1, skips[:, 1]))
    source, target, edges = np.concatenate((first, second)), np.concatenate((second, first)), len(first)
    if edges:
        back = np.concatenate((np.arange(edges) + edges, np.arange(edges)))
        alike = np.exp(AGREEMENT * np.eye(own.shape[1]))
        on_chain = np.exp(chain) if chain is not None else alike
        potentials = ((slice(0, len(following)), on_chain), (slice(len(following), edges), alike),
                      (slice(edges, edges + len(following)), on_chain.T), (slice(edges + len(following), None), alike))
        messages = np.zeros((2 * edges, own.shape[1]))
        for turn in range(ROUNDS):
            total = own.copy()
            np.add.at(total, target, messages)
            out = total[source] - messages[back]
            out = np.exp(out - out.max(1, keepdims=True))
            for part, potential in potentials:
                out[part] = out[part] @ potential
            out = np.log(out)
            out -= out.max(1, keepdims=True)
            if turn >= UNDAMPED:
                out = 0.5 * (messages + out)
            change, messages = np.abs(out - messages).max(), out
            if change < SETTLED:
                break
        own = own.copy()
        np.add.at(own, target, messages)
    p = np.exp(own - own.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def personal_spans(text: str, weights: np.ndarray, words: np.ndarray | None = None, chain: np.ndarray | None = None) -> list[dict]:
    """All spans of a text, by the weights of shapes and, if given, the potentials of word groups and of the chain."""
    known = patterned(text)
    nodes = list(_CANDIDATE.finditer(text))
    if not nodes:
        return known
    labels = _labels(nodes, known)
    if (labels > 0).all():
        return known
    own = np.array([_shape(m[0]) for m in nodes], float) @ weights
    if words is not None:
        own += words[np.array([_word_groups(text, m) for m in nodes])].sum(1)
    own -= own.max(1, keepdims=True)
    own[~np.array([_possible(m[0]) for m in nodes])] = -SURE
    own[labels > 0] = 0
    own[np.flatnonzero(labels), labels[labels > 0]] = SURE  # the patterns' findings stand
    beliefs = _beliefs(own, _skip_edges([m[0] for m in nodes], labels), chain)
    best = beliefs.argmax(1)
    for i in np.flatnonzero((labels == 0) & (best > 0) & (beliefs.max(1) >= CERTAIN)):
        if not overlaps(*nodes[i].span(), known):
            known.append(span(*nodes[i].span(), int(best[i]) - 1, KINDS[best[i] - 1], False))
    return known


def find_personal_data(texts: DataFrame, keep: list[str | Column], text: str = "text") -> DataFrame:
    """``keep`` columns and the ``spans`` of personal data in every text."""
    potentials = fit_potentials(texts, text)
    kind = texts.sparkSession.createDataFrame([], SPANS).schema["spans"].dataType

    def step(column):
        from pyspark.sql.pandas.types import to_arrow_type
        return [pa.array([personal_spans(t.as_py() or "", *potentials) for t in column], to_arrow_type(kind))]

    return map_texts(texts, text, keep, SPANS, lambda: step)


def personal_data_report(documents: DataFrame) -> DataFrame:
    """``doc_id``, counts and a digest of the patterns' findings, and all spans as text."""
    found = find_personal_data(documents, ["doc_id"])
    return found.select("doc_id", *span_report(F.col("spans"), KINDS))
