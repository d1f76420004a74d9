"""Small document tables; every text in them is made up for these tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, shard string"


def words(seed, n, pool=400):
    """``n`` words drawn from ``pool`` invented ones."""
    spell = random.Random(0)
    known = ["".join(spell.choices("abcdefgiklmnoprstu", k=2 + i % 7)) for i in range(pool)]
    return " ".join(random.Random(seed).choices(known, k=n))


def table(spark, texts, langs=None):
    """Documents with two more columns whose names clash with those that operators add."""
    rows = [(i, t, langs[i] if langs else "en", f"site{i % 3}", len(t or ""), "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "one", "one", "a b c d e f g", "é　ü  x\n\n  y \U0001f600", "z" * 3000, "same line\nsame line\n" * 40]
