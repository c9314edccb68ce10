"""Compact token files: documents' token IDs in ID order, entropy-coded for parallel reading.

Documents are range-partitioned by doc_id, encoded, and cut into segments of a
few million tokens. A segment has one frequency table, shared by its blocks. Each
block is coded on its own by a range asymmetric numeral system (rANS) with many
interleaved lanes: lane j holds tokens j, j + LANES, ..., so one numpy step codes
a token of every lane. Inside a block, checkpoints record all lanes' states, so a
reader can start in the middle; a checksum guards each block.

A token file is a Parquet folder with one row per segment, written by Spark's own
committer: a lost executor leaves no partial segment behind.

Every document ends with the end ID, so null and empty texts have one token.
Repeated rows are written each; documents without an ID come first. An empty
table gives a file without segments.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careops.llm.bpe import load_bpe
from careops.llm.tables import texts
from careops.session import scratch_path

LANES = 1024
BLOCK_STEPS = 256
CHECKPOINT_STEPS = 128
SEGMENT_TOKENS = 4_000_000
SCALE_BITS = 20
LOW = np.uint64(1 << 32)
WORD_BITS = np.uint64(32)

SEGMENTS = ("part int, segment int, doc_ids array<bigint>, n_tokens array<bigint>, symbols binary, shares binary, "
            "blocks array<binary>, checksums array<bigint>")


class Table(NamedTuple):
    """Shares of 2**SCALE_BITS per symbol, and what coding and decoding look up."""

    symbols: np.ndarray
    shares: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, shares: np.ndarray) -> Table:
        shares = shares.astype(np.uint64)
        return cls(symbols, shares, np.cumsum(shares) - shares)

    @classmethod
    def count(cls, tokens: np.ndarray) -> Table:
        counts = np.bincount(tokens)
        symbols = np.flatnonzero(counts)
        counts = counts[symbols]
        shares = 1 + counts * ((1 << SCALE_BITS) - len(symbols)) // counts.sum()
        shares[counts.argmax()] += (1 << SCALE_BITS) - shares.sum()
        return cls.of(symbols, shares)


def encode_block(places: np.ndarray, table: Table) -> bytes:
    """Code one block, given each token's place in the table.

    Layout (little-endian): token count, word count, checkpoints (word position and
    lane states at every CHECKPOINT_STEPS-th step), then the words.
    """
    steps = -(-len(places) // LANES)
    rows = np.zeros(steps * LANES, np.int64)
    rows[: len(places)] = places
    shares, before = table.shares[rows].reshape(steps, LANES), table.before[rows].reshape(steps, LANES)
    state = np.full(LANES, LOW, np.uint64)
    words, checkpoints = [], []
    scale = np.uint64(SCALE_BITS)
    most = shares << np.uint64(64 - SCALE_BITS)
    # A share of everything would shift out; such a lane never needs to write.
    full = shares == np.uint64(1 << SCALE_BITS)
    for step in range(steps - 1, -1, -1):
        spill = (state >= most[step]) & ~full[step]
        words.append(state[spill].astype(np.uint32))
        state = np.where(spill, state >> WORD_BITS, state)
        quotient, rest = np.divmod(state, shares[step])
        state = (quotient << scale) + rest + before[step]
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append((sum(map(len, words)), state))
    total = sum(map(len, words))
    parts = [np.array([len(places), total], np.uint64)]
    for written, states in reversed(checkpoints):
        parts += [np.array([total - written], np.uint64), states]
    return b"".join(p.tobytes() for p in (*parts, *reversed(words)))


def decode_block(block: bytes, table: Table, slots: np.ndarray, checkpoint: int = 0) -> np.ndarray:
    """Tokens of a block from its ``checkpoint``-th checkpoint on; ``slots`` maps each share to its place in the table."""
    count, total = np.frombuffer(block, np.uint64, 2).tolist()
    steps = -(-count // LANES)
    saved = -(-steps // CHECKPOINT_STEPS)
    marks = np.frombuffer(block, np.uint64, saved * (LANES + 1), 16).reshape(saved, LANES + 1)
    words = np.frombuffer(block, np.uint32, total, 16 + marks.nbytes)
    at, state = int(marks[checkpoint, 0]), marks[checkpoint, 1:].copy()
    first = checkpoint * CHECKPOINT_STEPS
    places = np.empty((steps - first, LANES), np.int64)
    mask, scale = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
    for step in range(steps - first):
        slot = state & mask
        place = places[step] = slots[slot]
        state = table.shares[place] * (state >> scale) + slot - table.before[place]
        low = np.flatnonzero(state < LOW)
        state[low] = (state[low] << WORD_BITS) | words[at: at + len(low)]
        at += len(low)
    return table.symbols[places.ravel()[: count - first * LANES]]


def encode_segment(tokens: np.ndarray) -> tuple[Table, list[bytes]]:
    table = Table.count(tokens)
    place_of = np.zeros(int(table.symbols[-1]) + 1, np.int64)
    place_of[table.symbols] = np.arange(len(table.symbols))
    size = LANES * BLOCK_STEPS
    return table, [encode_block(place_of[tokens[i: i + size]], table) for i in range(0, len(tokens), size)]


def decode_segment(table: Table, blocks: list[bytes], checksums: list[int]) -> np.ndarray:
    # Every token is a random read from this array, so it is kept small.
    places = np.arange(len(table.symbols), dtype=np.min_scalar_type(len(table.symbols)))
    slots = np.repeat(places, table.shares.astype(np.int64))
    for i, (block, checksum) in enumerate(zip(blocks, checksums)):
        if zlib.crc32(block) != checksum:
            raise ValueError(f"block {i} of the segment is damaged")
    return np.concatenate([decode_block(block, table, slots) for block in blocks])


def write_token_file(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2) -> None:
    """Encode every document of ``docs`` and write the token file ``path``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, segment = load_bpe(tokenizer_file), TaskContext.get().partitionId(), 0
        doc_ids, tokens, size = [], [], 0

        def close() -> pa.RecordBatch:
            table, blocks = encode_segment(np.concatenate(tokens))
            row = {"part": part, "segment": segment, "doc_ids": doc_ids, "n_tokens": list(map(len, tokens)),
                   "symbols": table.symbols.astype("<u4").tobytes(), "shares": table.shares.astype("<u4").tobytes(),
                   "blocks": blocks, "checksums": list(map(zlib.crc32, blocks))}
            return pa.RecordBatch.from_pylist([row], schema=schema)
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), bpe.encode_texts(texts(batch.column("text")))):
                doc_ids.append(doc_id)
                tokens.append(np.append(ids, np.int32(end_id)))
                size += len(ids) + 1
                if size >= SEGMENT_TOKENS:
                    yield close()
                    doc_ids, tokens, size, segment = [], [], 0, segment + 1
        if tokens:
            yield close()
    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("n_tokens", pa.list_(pa.int64())), ("symbols", pa.binary()), ("shares", pa.binary()),
                        ("blocks", pa.list_(pa.binary())), ("checksums", pa.list_(pa.int64()))])
    # Partitioned before encoding, so that sampling the IDs' range encodes nothing.
    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    ordered.mapInArrow(run, SEGMENTS).write.parquet(path)


def read_token_file(spark: SparkSession, path: str, digests_only: bool = False) -> DataFrame:
    """Documents of a token file: doc_id, start, n_tokens, ids_crc32, and token_ids unless ``digests_only``.

    start counts the tokens of all documents before; ids_crc32 is the unsigned
    CRC-32 of the IDs as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    sizes = segments.select("part", "segment", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("size"))
    # Two small running sums: over the parts, then over each part's segments.
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier.orderBy("part")), F.lit(0)).alias("part_start"))
    inside = F.coalesce(F.sum("size").over(earlier.partitionBy("part").orderBy("segment")), F.lit(0))
    offsets = sizes.withColumn("inside", inside).join(parts, "part").select(
        "part", "segment", (F.col("part_start") + F.col("inside")).alias("offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table = Table.of(np.frombuffer(row["symbols"], "<u4").astype(np.int64), np.frombuffer(row["shares"], "<u4"))
                tokens = decode_segment(table, row["blocks"], row["checksums"]).astype("<u4")
                counts = np.array(row["n_tokens"])
                starts = np.cumsum(counts) - counts
                own = [tokens[a: a + n] for a, n in zip(starts.tolist(), counts.tolist())]
                columns = {"part": pa.array([row["part"]] * len(own), pa.int32()),
                           "segment": pa.array([row["segment"]] * len(own), pa.int32()),
                           "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(starts),
                           "n_tokens": pa.array(counts), "ids_crc32": pa.array([zlib.crc32(ids) for ids in own], pa.int64())}
                if not digests_only:
                    columns["token_ids"] = pa.array([ids.astype(np.int32) for ids in own], pa.list_(pa.int32()))
                yield pa.record_batch(columns)
    result = "part int, segment int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    decoded = segments.mapInArrow(run, result if digests_only else f"{result}, token_ids array<int>")
    return (decoded.join(offsets, ["part", "segment"]).withColumn("start", F.col("start") + F.col("offset"))
            .drop("part", "segment", "offset"))


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` to a new token file in the shared folder and return what is read back, without the IDs."""
    path = scratch_path(docs.sparkSession, "tokens")
    write_token_file(docs, tokenizer_file, path)
    return read_token_file(docs.sparkSession, path, digests_only=True)
