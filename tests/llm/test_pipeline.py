"""All stages in a row, and each on columns named like those that it adds."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .helpers import ODD, words

CLASHING = ["_row", "_host", "kept", "n_words", "lang_pred", "score", "_found_lang", "_clean", "clean", "_mapped_text", "row",
            "document", "spans", "component_id", "features", "length"]


def _documents(spark, texts):
    rows = [(i, t, [None, "en"][i % 2], f"http://host{i % 3}.example/{i}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


# The password is made up for this test.
TEXTS = [words(i, 90) for i in range(12)] + [words(3, 90), words(4, 90) + " password = hunter2hunter2"] + ODD


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_keep_own_columns(spark, name, stage):
    documents = _documents(spark, TEXTS)
    documents = documents.unionByName(documents.where("doc_id < 3"))
    more = documents.select("*", *[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in CLASHING])
    plain, wide = stage(spark, documents, ""), stage(spark, more, "")
    assert wide.columns == more.columns and plain.columns == documents.columns
    rows = wide.collect()
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING)
    assert sorted(map(repr, (r[:5] for r in rows))) == sorted(map(repr, map(tuple, plain.collect()))) and rows
    assert stage(spark, more.where("false"), "").count() == 0


def test_whole_pipeline(spark, tmp_root):
    _documents(spark, TEXTS).write.parquet(os.path.join(tmp_root, "documents.parquet"))
    packed = corpus_pipeline.run(spark, tmp_root)
    found = {r.doc_id for r in packed.collect()}
    assert found >= set(range(12)) - {4} and 12 not in found and len(found & {4, 13}) == 1
    assert not found & {14, 15, 16}
