"""Named jobs over a folder of tables: each runs one operator on whole tables.

Every job takes ``(spark, tables_folder)``; settings have the operators'
defaults. The vocabulary file is found in the folder named by the environment
variable TOKENIZER_DIR, which must exist on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.llm import bpe, html, linededup, mixing, neardup, quality, resampling, secrets, tokencounts, tokenfile, topk, toxicity
from careops.llm.tables import read_table


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the encoded and decoded text of every document."""
    return bpe.encoding_digests(read_table(spark, folder, "documents"), tokenizer_file())


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    return secrets.scan_documents(read_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept, given its host's record."""
    return quality.judge_documents(read_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from clause patterns weighted on the labelled ones."""
    return toxicity.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html.extract_text(read_table(spark, folder, "pages"))


def plan_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from every document."""
    return mixing.plan_mix(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return topk.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def write_and_read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in a token file of the whole table."""
    return tokenfile.round_trip(read_table(spark, folder, "documents"), tokenizer_file())


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups by shared pairs of neighbouring words."""
    return neardup.find_duplicates(read_table(spark, folder, "documents"), shingle_words=2)


def count_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its sentences; these also end with a line."""
    return tokencounts.count_by_section(read_table(spark, folder, "documents"), tokenizer_file(), boundary=r"[.!?\n]")


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of all documents by their likeness to the benchmark texts, and the 5% drawn by them."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document before and after dropping those that five documents share, and a digest of the rest."""
    kept = linededup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
