"""From raw documents to encoded training text, in five stages.

Each stage takes the documents its predecessor kept and is written as Parquet
before the next one reads it, so a lost executor or a restart repeats one stage at
most. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careops.llm import bpe, mixing, neardup, quality, secrets
from careops.llm.plans import tokenizer_file
from careops.llm.tables import read_table, store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return neardup.drop_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return secrets.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out sources until each gives its share of words."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token IDs of every document, one row per repetition in the mix."""
    return bpe.encode_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``; returns the encoded documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
