import collections
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cellload.llm import collocations
from cellload.llm.quotient_filter import QuotientFilter, add_up, gather, spread

from .helpers import ODD, table


def _plain(rows, best):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= 30}
        covered = {p[i:i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                   if 100 * a >= 80 * count[p[i:i + n]]}
        ranked = []
        for p in frequent.keys() - covered:
            a = count[p]
            score, k = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            out.append((lang, i, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def _texts(seed, n):
    r = random.Random(seed)
    words = ["the", "The", "of", "a", "new", "york", "city", "ü", "中文", "x-1", "$5", "w" * 300]
    return ["".join(r.choice(words) + r.choice([" "] * 9 + ["\t", "  ", ". ", ",", "\n", "\r", "!?"]) for _ in range(r.randrange(60)))
            for _ in range(n)]


def test_phrases_match_plain_counting(spark):
    texts = _texts(1, 400) + ODD + ["a b c d e f " * 40, "one two three\x0bone two"] * 31
    langs = [[None, "en", "und", "de"][i % 4] for i in range(len(texts))]
    df = table(spark, texts, langs).repartition(5)
    for best in (2000, 7):
        got = sorted(tuple(r) for r in collocations.find_collocations(df, best=best).collect())
        assert got == _plain(list(zip(texts, langs)), best) and got


def test_nothing_frequent_gives_nothing(spark):
    for texts in ([], ODD[:-1], ["once only"]):
        assert collocations.find_collocations(table(spark, texts)).count() == 0


def test_scores_beyond_64_bits():
    a, left, right = 3 * 10**14, 4 * 10**14, 10**15
    found = collocations.weakest_cut(*(np.array([a]), [np.array([left])], [np.array([right])]))
    assert [int(x[0]) for x in found] == [left, right, 2000000 * a // (left + right)]


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 64), st.integers(0, 2000), st.integers(0, 2**32))
def test_filters_lose_nothing(width, n, seed):
    numbers = np.random.default_rng(seed).integers(0, 2**width - 1, n, dtype=np.uint64, endpoint=True)
    assert (gather(spread(numbers, width), width) == numbers).all()
    halves = []
    for half in (numbers[::2], numbers[1::2]):
        keys, counts = add_up(spread(half, width), np.ones(len(half), np.int64))
        halves.append(QuotientFilter.from_bytes(QuotientFilter.build(keys, counts, width).to_bytes(), width))
    merged = QuotientFilter.merge(halves)
    want = collections.Counter(numbers.tolist())
    assert dict(zip(gather(merged.keys(), width).tolist(), merged.counts.tolist())) == want
    asked = spread(np.arange(min(2**width, 500), dtype=np.uint64), width)
    assert [i >= 0 for i in merged.find(asked)] == [k in want for k in range(len(asked))]
