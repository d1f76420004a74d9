import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellload.llm import vector_codes


def _plain(rows):
    """Codes by comparing every part with every entry."""
    usable = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    usable.sort(key=lambda r: r[0])
    parts = np.floor(np.array([r[1] for r in usable]) * 1024).astype(int).reshape(len(usable), 4, -1)
    books = parts[:256].transpose(1, 0, 2).copy()
    apart = lambda p: ((parts[:, p, None] - books[p]) ** 2).sum(2)
    for _ in range(4):
        for p in range(4):
            nearest = apart(p).argmin(1)
            for e in np.unique(nearest):
                books[p, e] = parts[nearest == e, p].sum(0) // (nearest == e).sum()
    codes = np.stack([apart(p).argmin(1) for p in range(4)], 1)
    errors = sum(apart(p).min(1) for p in range(4))
    of_label = {}
    for (_, _, label), error in zip(usable, errors):
        of_label[label] = of_label.get(label, 0) + int(error)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return {(r[0], "".join(f"{c:02x}" for c in code), int(error), of_label[r[2]], digest)
            for r, code, error in zip(usable, codes, errors)}


SCHEMA = "vec_id long, embedding array<float>, label int, code string, v string"


def _codes(spark, rows):
    found = vector_codes.compress_vectors(spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA)).collect()
    return {tuple(r) for r in found}, len(found)


def test_codes_match_full_comparison(spark):
    rng = np.random.default_rng(3)
    # Few different values, so that many entries tie.
    rows = [(i, [float(x) / 4 for x in rng.integers(-3, 4, 8)], int(i % 3) if i % 5 else None) for i in range(700)]
    rows += [(900, None, 1), (901, [1.0] * 7 + [None], 1), (902, [float("nan")] * 8, 1), (903, [float("-inf")] * 8, None)]
    got, n = _codes(spark, rows)
    assert got == _plain(rows) and n == 700


def test_small_and_empty_tables(spark):
    assert _codes(spark, [])[1] == 0
    assert _codes(spark, [(1, None, 1)])[1] == 0
    few = [(i, [0.5, -0.5, 0.25, i / 8], None) for i in range(5)]
    assert _codes(spark, few)[0] == _plain(few)


def test_lengths_that_cannot_share_codebooks_are_an_error(spark):
    with pytest.raises(Exception, match="can't share codebooks"):
        _codes(spark, [(1, [1.0] * 4, 1), (2, [1.0] * 8, 1)])


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 300), st.integers(1, 5), st.sampled_from([2, 50, 10**6, 10**8]))
def test_tree_finds_the_nearest_entry_of_lowest_number(seed, entries, width, reach):
    rng = np.random.default_rng(seed)
    entries, queries = rng.integers(-reach, reach, (entries, width)), rng.integers(-reach, reach, (50, width))
    number, distance = vector_codes.NearestEntry(entries).find(queries)
    apart = ((queries[:, None] - entries) ** 2).sum(2)
    assert (number == apart.argmin(1)).all() and (distance == apart.min(1)).all()
