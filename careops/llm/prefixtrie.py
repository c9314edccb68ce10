"""Prefix trie of conversations: what they share from the first turn on, and what caching it saves.

Conversations are cut into blocks of a fixed number of turns. They are grouped by the
digest of everything up to the end of each block first. Where all members of a group
share the whole next block, the turns inside it need no grouping. Only blocks inside
which members part ways are grouped again, turn by turn. A conversation that no other one
follows any further is never grouped: the rest of it is its own.

Texts are digested where they are read; from then on a turn is 16 bytes and a length. A
conversation's digests are held together in one task, its texts are not.

A group may hold any share of all conversations. Every count is a sum over members that
combines before the exchange, and lists of conversation IDs are put in order and into text
in parallel, then hashed as a stream.

Turns follow each other by number, null first, then by digest; null roles and texts are
empty. Turns that are repeated exactly each count. Turns without a conversation ID are left
out. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careops.llm.tables import store

BLOCK_TURNS = 4
ROOT = b""
# Conversation IDs per piece of a list that is hashed as a stream.
PIECE_IDS = 50_000
NO_MEMBERS = sha256(b"").hexdigest()

KEYS = "conv_id bigint, depth int, key binary, n_turns int"
NODES = ("key binary, conv_id bigint, depth int, parent_conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_tokens bigint, inside array<bigint>, ends boolean, member bigint")


class Group(NamedTuple):
    """The conversations that share a prefix: how many, the smallest ID, and the turns of the longest."""

    n: int
    owner: int
    longest: int


def digest_turns(turns: DataFrame) -> DataFrame:
    """conv_id and its turns in order: number, digest of role and text, and bytes of the text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    return (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("long").alias("conv_id"),
                    F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("t"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
            .select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.size").alias("sizes")))


def block_keys(digests: list[bytes], block: int) -> list[bytes]:
    """A key per block for all turns up to its end, the last block being as short as it comes; the root's first."""
    keys = [ROOT]
    for start in range(0, len(digests), block):
        keys.append(turn_key(keys[-1], digests[start: start + block]))
    return keys


def turn_key(before: bytes, digests: list[bytes]) -> bytes:
    """The key of a prefix that ends ``digests`` after the block end with the key ``before``."""
    return blake2b(before + b"".join(digests), digest_size=16).digest()


def parted_blocks(groups: list[Group | None]) -> Iterator[int]:
    """Numbers of the blocks inside which a conversation leaves others, given the groups at block ends."""
    for i in range(1, len(groups)):
        if groups[i - 1] is None:
            return
        if groups[i] is None or groups[i].n != groups[i - 1].n:
            yield i - 1


def _map(conversations: DataFrame, function, schema: str) -> DataFrame:
    """The rows (tuples) that ``function`` gives for each conversation's row."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [out for row in batch.to_pylist() for out in function(**row)]
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows) if rows else [()] * len(arrow), arrow)],
                                             schema=arrow)
    return conversations.mapInArrow(run, schema)


def _shared(keys: DataFrame) -> DataFrame:
    """conv_id, depth and its group for every key that several conversations have."""
    groups = (keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("owner"), F.max("n_turns").alias("longest"))
              .where("n > 1"))
    return keys.select("conv_id", "depth", "key").join(groups, "key").select("conv_id", "depth", "n", "owner", "longest")


def _with_groups(conversations: DataFrame, shared: DataFrame, name: str) -> DataFrame:
    found = shared.groupBy("conv_id").agg(F.collect_list(F.struct("depth", "n", "owner", "longest")).alias(name))
    return conversations.join(found, "conv_id", "left")


def _list_hashes(ends: DataFrame) -> DataFrame:
    """key and the SHA-256 of its conversation IDs in ascending order, joined by commas."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, key, ids = [], None, []
            for next_key, member in [*zip(batch.column("key").to_pylist(), batch.column("member").to_pylist()), (None, None)]:
                if ids and (next_key != key or len(ids) == PIECE_IDS):
                    rows.append((key, ids[0], ",".join(map(str, ids))))
                    ids = []
                key = next_key
                ids.append(member)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(
                zip(*rows) if rows else [()] * 3, (pa.binary(), pa.int64(), pa.string()))], ["key", "first", "piece"])

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None

        def rows(done: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())],
                                              ["key", "ends_sha256"])
        for batch in batches:
            done = []
            for next_key, piece in zip(batch.column("key").to_pylist(), batch.column("piece").to_pylist()):
                if state is not None and next_key == key:
                    state.update(b",")
                else:
                    if state is not None:
                        done.append((key, state.hexdigest()))
                    key, state = next_key, sha256()
                state.update(piece.encode())
            yield rows(done)
        if state is not None:
            yield rows([(key, state.hexdigest())])
    ordered = ends.repartitionByRange("key", "member").sortWithinPartitions("key", "member")
    return (ordered.mapInArrow(pieces, "key binary, first bigint, piece string")
            .repartition("key").sortWithinPartitions("key", "first").mapInArrow(hashes, "key binary, ends_sha256 string"))


def build_trie(turns: DataFrame, conv_ids: DataFrame | None = None, block: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conv_ids`` may name further
    conversations, which have no turns. conv_id is a node's smallest member, n_leaves
    counts the nodes without children in its subtree, and saved_tokens sums, over its
    subtree, the bytes of each node's last text times the members that repeat it.
    ends_sha256 identifies the members that end at the node.
    """
    digested = digest_turns(turns)
    if conv_ids is not None:
        named = conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        none = F.array().cast("array<binary>"), F.array().cast("array<bigint>")
        digested = named.join(digested, "conv_id", "full").select(
            "conv_id", F.coalesce("digests", none[0]).alias("digests"), F.coalesce("sizes", none[1]).alias("sizes"))
    conversations = store(digested, "turn-digests")
    total = conversations.agg(F.count(F.lit(1)), F.min("conv_id"), F.max(F.size("digests"))).first()
    root = Group(*total) if total[0] > 1 else None

    def at_block_ends(conv_id, digests, sizes):
        for i, key in enumerate(block_keys(digests, block)[1:], 1):
            yield conv_id, min(i * block, len(digests)), key, len(digests)

    def by_depth(found) -> dict[int, Group]:
        return {m["depth"]: Group(m["n"], m["owner"], m["longest"]) for m in found or ()}

    def at_ends(found, n_turns) -> list[Group | None]:
        return [root, *(by_depth(found).get(min(i * block, n_turns)) for i in range(1, -(-n_turns // block) + 1))]

    def inside_parted_blocks(conv_id, digests, sizes, found):
        before = block_keys(digests, block)
        for i in parted_blocks(at_ends(found, len(digests))):
            # The last turn counts as inside, since other members may go on within the block.
            for depth in range(i * block + 1, min((i + 1) * block - 1, len(digests)) + 1):
                yield conv_id, depth, turn_key(before[i], digests[i * block: depth]), len(digests)

    def nodes(conv_id, digests, sizes, found, more):
        n_turns, known = len(digests), {0: root} | by_depth(found) | by_depth(more)
        groups, skipped = [known.get(depth) for depth in range(n_turns + 1)], set()
        ends = at_ends(found, n_turns)
        parted = set(parted_blocks(ends))
        for i, group in enumerate(ends[1:]):
            if group and i not in parted:
                inside = range(i * block + 1, min((i + 1) * block, n_turns))
                skipped.update(inside)
                for depth in inside:
                    groups[depth] = group
        alone = next((depth for depth, group in enumerate(groups) if group is None), n_turns + 1)
        owned = next((depth for depth, group in enumerate(groups[:alone]) if group.owner == conv_id), alone)
        leaf = owned <= n_turns and (alone <= n_turns or groups[n_turns].longest == n_turns)
        before = block_keys(digests, block)
        repeated = [0]  # bytes of the turns down to each depth that an earlier conversation has too
        for depth in range(1, n_turns + 1):
            repeated.append(repeated[-1] + (sizes[depth - 1] if depth < owned else 0))
        for depth in range(alone):
            if depth in skipped:
                continue
            start = (depth - 1) // block
            key = turn_key(before[start], digests[start * block: depth]) if depth else ROOT
            group, inside, size = groups[depth], [0], 0
            while depth - len(inside) in skipped:
                size += sizes[depth - len(inside) - 1]
                inside.append(size)
            yield (key, group.owner, depth, groups[depth - 1].owner if depth else None, group.n, int(owned <= depth + 1 <= n_turns),
                   int(leaf), repeated[-1] - (repeated[depth - 1] if depth else 0), inside, depth == n_turns, conv_id)
        for depth in range(alone, n_turns + 1):
            parent = None if not depth else conv_id if depth > alone else groups[depth - 1].owner
            yield None, conv_id, depth, parent, 1, int(depth < n_turns), 1, 0, [0], depth == n_turns, conv_id

    blocks = _shared(_map(conversations, at_block_ends, KEYS))
    first = store(_with_groups(conversations, blocks, "found"), "shared-blocks")
    inner = _shared(_map(first, inside_parted_blocks, KEYS))
    found = store(_map(_with_groups(first, inner, "more"), nodes, NODES), "trie-members")

    own = found.where("key is null").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.when(F.col("ends"), F.sha2(F.col("member").cast("string"), 256)).otherwise(NO_MEMBERS).alias("ends_sha256"))
    grouped = (found.where("key is not null").groupBy("key", "conv_id", "depth", "parent_conv_id", "n_convs")
               .agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")), F.first("inside").alias("inside")))
    hashes = _list_hashes(found.where("key is not null and ends").select("key", "member"))
    # Turns inside a block that all members share have the counts of the block's end, and save more by their own bytes.
    up = F.col("up")
    shared = (grouped.join(hashes, "key", "left").select("*", F.posexplode("inside").alias("up", "size"))
              .select("conv_id", (F.col("depth") - up).alias("depth"), F.when(up < F.size("inside") - 1, F.col("conv_id"))
                      .otherwise(F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
                      F.when(up == 0, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
                      (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
                      F.when(up == 0, F.coalesce("ends_sha256", F.lit(NO_MEMBERS))).otherwise(NO_MEMBERS).alias("ends_sha256")))
    return own.unionByName(shared).withColumn("depth", F.col("depth").cast("long"))
