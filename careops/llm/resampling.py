"""Importance resampling: draw the documents that look most like a target collection.

Features are runs of one to three neighbouring words, hashed into a fixed number of
buckets by CRC-32. A bucket's gain compares its share in the target with its share in
all documents; a document's weight sums the gains of its features. Noise from a
seeded hash of its ID makes taking the highest scores a draw without replacement, in
proportion to the weights' exponentials.

Separators collapse to single spaces, so that one overlapped regular expression finds
every run of words as it stands in the text. Each text is scanned once: its buckets are
stored at two bytes each, then counted and weighed from there. Only the bucket counts,
whose number is a parameter, pass through Spark's driver.

Null texts and texts without words have no features, weight 0, and are never drawn. A
document without an ID has the noise of an empty ID. Repeated rows are documents of
their own. An empty table gives an empty result; an empty target makes every gain rest
on the documents alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.llm.tables import per_text, store
from careops.operators.ids import positions

BUCKETS = 10_000

# A-Z in lower case; other ASCII characters than letters and digits separate words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# A word from its first byte on, and the one or two words that follow it.
_RUNS = regex.compile(rb"(?<![^ ])([^ ]++)(?:( [^ ]++)( [^ ]++)?)?(?![^ ])")


def feature_buckets(text: str, buckets: int = BUCKETS) -> tuple[int, bytes]:
    """Number of words, and the bucket of every run of one to three words as 16-bit integers."""
    spaced = b" ".join(text.encode("utf-8", "surrogatepass").translate(_FOLD).split())
    hashes, n_words = [], 0
    for run in _RUNS.finditer(spaced, overlapped=True):
        n_words += 1
        crc = 0
        for piece in run.groups():
            if piece is None:
                break
            crc = zlib.crc32(piece, crc)
            hashes.append(crc)
    return n_words, (np.array(hashes, np.uint32) % np.uint32(buckets)).astype("<u2").tobytes()


def scan(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_words and features (buckets as 16-bit integers) of every whole text."""
    if not 0 < buckets <= 2**16:
        raise ValueError("buckets must be between 1 and 65536")
    return per_text(docs, lambda text: feature_buckets(text, buckets), "n_words bigint, features binary",
                    keep=[c for c in ("doc_id",) if c in docs.columns])


def bucket_counts(scanned: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features per bucket over all texts; every task sends one row per bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch.column(0):
                total += np.bincount(np.frombuffer(features.as_buffer(), "<u2"), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])
    rows = (scanned.select("features").mapInArrow(count, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its share in the target over its share in the source, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(scanned: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight (the sum of its features' gains) per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(f.as_buffer(), "<u2") for f in batch.column("features")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(map(len, found), pa.int64()),
                 pa.array((int(gains[f].sum()) for f in found), pa.int64())], ["doc_id", "n_words", "n_features", "weight"])
    return scanned.select("doc_id", "n_words", "features").mapInArrow(
        run, f"doc_id {scanned.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
             buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_features, weight, score and rank; rank is null for documents that are not drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, highest
    score first, ties to the smaller ID. ``target`` needs a text column only.
    """
    scanned = store(scan(docs, buckets), "document-features")
    source_counts = bucket_counts(scanned, buckets)
    target_counts = bucket_counts(scan(target.select("text"), buckets), buckets)
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = store(weigh(scanned, bucket_gains(source_counts, target_counts))
                   .withColumn("score", F.col("weight") + noise), "document-scores")
    long_enough = F.col("n_words") >= min_words
    wanted = percent * scored.where(long_enough).count() // 100
    placed = positions(scored.where(long_enough), [F.col("score").desc(), F.col("doc_id").asc()], "place")
    rank = F.when(F.col("place") < wanted, F.col("place") + 1)
    return (placed.withColumn("rank", rank).drop("place")
            .unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", "rank"))
