"""Each operator applied to its whole table: ``root`` holds the tables as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import (
    byte_bpe,
    collocations,
    host_rules,
    language,
    near_duplicates,
    ngram_model,
    packing,
    personal_data,
    secret_scan,
    toxicity,
    vector_codes,
    vector_links,
    warc,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents, learned outside the held-out fold."""
    return ngram_model.score_held_out(_table(spark, root, "documents"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return host_rules.quality_report(_table(spark, root, "documents"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_scan.secret_report(_table(spark, root, "documents"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents' token ids and of what they decode to."""
    return byte_bpe.round_trip(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return vector_links.link_vectors(_table(spark, root, "embeddings"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data.personal_data_report(_table(spark, root, "documents"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document goes in the packed sequences."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted languages of all documents, learned outside the held-out fold."""
    return language.predict_held_out(_table(spark, root, "documents"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """What a WARC archive of all pages holds, read back from it."""
    return warc.archive_round_trip(_table(spark, root, "pages"))


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the error that they leave."""
    return vector_codes.compress_vectors(_table(spark, root, "embeddings"))


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language that keep together best."""
    return collocations.find_collocations(_table(spark, root, "documents"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out fold."""
    return toxicity.score_held_out(_table(spark, root, "documents"), _table(spark, root, "labels"))
