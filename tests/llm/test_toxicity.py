import random
import zlib

import pytest

from cellload.llm import toxicity

from .helpers import ODD, table, words

# Invented insults with endings, as no real ones are needed here.
RUDE = ["glorp", "snivvet", "murkel"]


def _text(i):
    r = random.Random(i)
    text = words(i, r.randrange(20, 120)).split()
    if i % 4 == 0:
        for _ in range(4):
            text.insert(r.randrange(len(text)), "you " + r.choice(RUDE) + r.choice(["", "s", "ish", "ery"]))
    return " ".join(text)


def test_held_out_texts_are_told_apart(spark):
    texts = [_text(i) for i in range(600)] + ODD
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(600)] + [(600, None, 1)], "doc_id long, toxic int, quality int")
    rows = toxicity.score_held_out(table(spark, texts), labels).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)
    assert not any(r.predicted for r in rows if r.doc_id >= 600)


@pytest.mark.parametrize(("labels", "share"), [([], 0.0), ([(0, 0), (1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)])
def test_without_both_labels_scores_are_their_share(spark, labels, share):
    rows = toxicity.score_held_out(table(spark, ["a b", None, ""]), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert [r.score for r in rows] == [share] * 3


def test_own_columns_survive(spark):
    df = table(spark, ["you glorp", None]).selectExpr("doc_id AS label", "text", "n_words AS features", "shard AS prediction")
    model = toxicity.fit_toxicity(spark.createDataFrame([(_text(i), i % 4 == 0) for i in range(200)], "text string, toxic boolean"))
    rows = toxicity.score_toxicity(df, model, ["label", "features", "prediction"]).collect()
    assert [tuple(r)[:3] for r in rows] == [(0, "x", None), (1, "x", None)]


def test_an_empty_table_has_no_scores(spark):
    assert toxicity.score_held_out(table(spark, []), spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")).count() == 0
