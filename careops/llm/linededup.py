"""Repeated lines: drop lines that many documents share from all but the last one that holds them.

A line's key is the line without white space at its ends, A-Z in lower case. Keys found
in enough documents go into an index: shards of at most some hundred thousand keys, each
with a minimal perfect hash, which gives every key of the shard a place of its own in
arrays of fingerprints, document counts and last holders. A document's lines look up their
place and compare fingerprints, so neither lines nor keys are joined, and a shard takes
less than 40 bytes a key.

The index is one row per shard. Spark sends it whole to every executor only while its size
allows that, and otherwise brings lines and shards together by shard number.

Null and empty texts are one empty line. Documents without an ID count as having the
smallest ID. Rows that repeat an ID are documents of their own when counting, and keep the
line together if theirs is the last ID. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.llm.tables import store, texts

MIN_CHARS = 40
MIN_DOCUMENTS = 5
SHARD_KEYS = 100_000

INDEX = ("shard bigint, seeds array<int>, fingerprints array<bigint>, counts array<bigint>, holders array<bigint>")
# A prime below 2**31, so that products of two remainders fit 64 bits.
PRIME = 2**31 - 1
NO_ID = -(2**63)

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = b" \t\n\r\v\f"


def line_keys(text: str, min_chars: int = MIN_CHARS) -> list[bytes | None]:
    """A 16-byte hash of each line's key, None for keys of fewer than ``min_chars`` characters."""
    keys = []
    for line in text.encode("utf-8", "surrogatepass").translate(_LOWER).split(b"\n"):
        line = line.strip(_SPACE)
        long = len(line) >= min_chars and (line.isascii() or len(line.decode("utf-8", "surrogatepass")) >= min_chars)
        keys.append(blake2b(line, digest_size=16).digest() if long else None)
    return keys


def _halves(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit numbers per key: one that finds its place (not negative), and its fingerprint."""
    pairs = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
    return pairs[:, 0] & np.int64(2**63 - 1), pairs[:, 1]


def document_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """id, place and fingerprint of every distinct key of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({key for key in line_keys(text, min_chars) if key}) for text in texts(batch.column("text"))]
            ids = np.repeat(batch.column("id").to_numpy(), [len(keys) for keys in found])
            place, fingerprint = _halves([key for keys in found for key in keys])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(place), pa.array(fingerprint)],
                                             ["id", "place", "fingerprint"])
    return docs.select(_id().alias("id"), "text").mapInArrow(run, "id bigint, place bigint, fingerprint bigint")


def _id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def perfect_hash(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds per bucket and each key's slot: all slots from 0 to the number of keys less one, each used once.

    Keys fall into as many buckets as there are keys. Starting with the fullest bucket, a seed is
    sought that moves its keys to free slots. A bucket of one key names a free slot itself, as the
    slot's negative less one.
    """
    n = len(place)
    high, low = place // PRIME % PRIME, place % PRIME
    bucket = place % n
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    sizes = np.diff(starts, append=n)
    seeds, slots, free = np.zeros(n, np.int32), np.empty(n, np.int64), np.ones(n, bool)
    for i in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())].tolist():
        keys = order[starts[i]: starts[i] + sizes[i]]
        a, b, seed = high[keys], low[keys], 1
        while True:
            found = (a * seed + b) % PRIME % n
            if free[found].all() and len(set(found.tolist())) == len(found):
                break
            seed += 1
            if seed == PRIME:
                raise ValueError("two keys of one shard cannot be told apart")
        free[found], slots[keys], seeds[bucket[keys[0]]] = False, found, seed
    single = order[starts[sizes == 1]]
    slots[single] = np.flatnonzero(free)
    seeds[bucket[single]] = -slots[single] - 1
    return seeds, slots


def build_index(lines: DataFrame, min_documents: int = MIN_DOCUMENTS, shard_keys: int = SHARD_KEYS) -> DataFrame:
    """One row per shard (``INDEX``) over the keys of ``lines`` (id, place, fingerprint) that enough documents hold."""
    frequent = store(lines.groupBy("place", "fingerprint").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("holder"))
                     .where(F.col("n") >= min_documents), "frequent-lines")
    shards = frequent.count() // shard_keys + 1

    def close(shard: int, rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        place, fingerprint, n, holder = (np.concatenate([r.column(c).to_numpy() for r in rows])
                                         for c in ("place", "fingerprint", "n", "holder"))
        seeds, slots = perfect_hash(place)
        by_slot = np.argsort(slots)
        columns = [seeds, fingerprint[by_slot], n[by_slot], holder[by_slot]]
        return pa.RecordBatch.from_arrays([pa.array([shard], pa.int64()), *(pa.array([c]) for c in columns)],
                                          ["shard", "seeds", "fingerprints", "counts", "holders"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            numbers = batch.column("shard").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if numbers[start] != current and rows:
                    yield close(current, rows)
                    rows = []
                current = int(numbers[start])
                rows.append(batch.slice(start, end - start))
        if rows:
            yield close(current, rows)
    # The shard comes from the fingerprint, so that it says nothing about places within the shard.
    sharded = frequent.withColumn("shard", _shard(shards))
    return store(sharded.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, INDEX)
                 .withColumn("shards", F.lit(shards)), "line-index")


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("fingerprint"), F.lit(shards))


def probe(lines: DataFrame, index: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """id and fingerprint of the lines that documents lose."""
    first = index.select("shards").first()
    if first is None:
        return lines.select("id", "fingerprint").limit(0)
    size = F.size("seeds")
    seed = F.get("seeds", (F.col("place") % size).cast("int"))
    moved = (F.expr(f"place div {PRIME}") % PRIME * seed + F.col("place") % PRIME) % PRIME % size
    slot = F.when(seed < 0, -seed - 1).otherwise(moved).cast("int")
    return (lines.withColumn("shard", _shard(first["shards"])).join(index.drop("shards"), "shard")
            .where((F.get("fingerprints", slot) == F.col("fingerprint")) & (F.get("counts", slot) >= min_documents)
                   & (F.get("holders", slot) != F.col("id")))
            .select("id", "fingerprint"))


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, n_lines (before), n_dropped and text (the lines that stay) of every document."""
    lines = store(document_lines(docs, min_chars), "document-lines")
    lost = (probe(lines, build_index(lines, min_documents), min_documents)
            .groupBy("id").agg(F.collect_set("fingerprint").alias("lost")))

    def keep(text: str, lost: set[int]) -> tuple[int, int, str]:
        if not lost:
            return text.count("\n") + 1, 0, text
        lines, keys = text.split("\n"), line_keys(text, min_chars)
        prints = [int.from_bytes(key[8:], "little", signed=True) if key else None for key in keys]
        kept = [line for line, fingerprint in zip(lines, prints) if fingerprint not in lost]
        return len(lines), len(lines) - len(kept), "\n".join(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [keep(text, set(gone or ())) for text, gone in
                    zip(texts(batch.column("text")), batch.column("lost").to_pylist())]
            n_lines, n_dropped, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                 pa.array(kept, pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])
    return (docs.select("doc_id", "text", _id().alias("id")).join(lost, "id", "left").select("doc_id", "text", "lost")
            .mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_lines bigint, n_dropped bigint, text string"))
