"""Groups of near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Two documents are linked when their sets of word shingles overlap by at least 80%
(intersection over union). Each set gets a signature of K symbols, of which two
linked sets differ in about a fifth. A signature is split into so many chunks that,
by the pigeonhole principle, two signatures within the distance limit differ in at
most one symbol of some chunk. One key per chunk and left-out symbol therefore
brings every such pair together.

Groups of any size are handled without comparing all their pairs. Equal sets are
one node. Among the nodes that share a key, each is first compared with one centre
only, another one for other keys. Then the few nodes still outside a key's largest
component are compared with the others of that key, each pair under the first key it
shares. A parity map of each set, whose differing bits never outnumber the differing
shingles, rules out most of those pairs inside the join. Every link is confirmed on the
full sets.

A text with fewer words than a shingle has one shingle, its whole sequence. Null and
empty texts have none and are linked with nothing. Rows that repeat an ID belong
together. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.llm.tables import per_text, store

PERCENT = 80
SYMBOLS = 96
# Signatures of sets at the similarity limit differ in 19 symbols on average; more than 37 is a chance of about 1 in 100,000.
MAX_DISTANCE = 37
CHUNKS = MAX_DISTANCE // 2 + 1
# First symbol of each chunk. Keys read this many bits of a symbol, so that a chunk fits one number.
STARTS = np.linspace(0, SYMBOLS, CHUNKS + 1).round().astype(int)
KEY_BITS = 10
CENTRES = 4
# A parity map has one bit per group of shingles: whether the set holds an odd number of them.
PARITY_BITS = 512
PARITY = [f"parity_{i}" for i in range(PARITY_BITS // 64)]
DIGEST = ("n_shingles int, set_low bigint, set_high bigint, signature array<int>, chunks array<bigint>, "
          + "".join(f"{name} bigint, " for name in PARITY) + "hashes array<int>")

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


@lru_cache(maxsize=1)
def _constants() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values per byte, and a mask and an odd factor per signature symbol; the seed makes every worker agree."""
    rng = np.random.default_rng(20240229)
    return (rng.integers(1, 2**63, 256, np.uint64), rng.integers(0, 2**32, SYMBOLS, np.uint32),
            rng.integers(0, 2**31, SYMBOLS, np.uint32) * np.uint32(2) + np.uint32(1))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """64-bit hashes of the distinct shingles of ``size`` words, A-Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(_LOWER), np.uint8)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    if not len(starts):
        return np.zeros(0, np.uint64)
    # A word's hash adds its bytes' values, each mixed with its place in the word.
    place = np.arange(len(data))
    begins = np.zeros(len(data), np.int64)
    begins[starts] = starts
    place -= np.maximum.accumulate(begins)
    values = _constants()[0][data] * (np.uint64(2) * place.astype(np.uint64) + np.uint64(1))
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    values[_SPACE[data]] = 0
    words = _mix(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))
    count = max(len(words) - size + 1, 1)
    shingles = np.zeros(count, np.uint64)
    for k in range(min(size, len(words))):
        shingles = _mix(shingles + words[k: k + count] * np.uint64(2 * k + 3))
    return np.unique(shingles)


def digest(text: str, size: int) -> tuple:
    """The values named in ``DIGEST``: set size, a 128-bit hash of the set, its signature, whole and in chunks, parity map and 32-bit shingle hashes."""
    shingles = shingle_hashes(text, size)
    if not len(shingles):
        return 0, 0, 0, [], [], *[0] * len(PARITY), []
    _, masks, factors = _constants()
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(SYMBOLS, 2**32 - 1, np.uint32)
    for block in np.array_split(short, len(short) // 2048 + 1):
        lowest = np.minimum(lowest, ((block[:, None] ^ masks) * factors).min(axis=0))
    parity = np.bincount((short % np.uint32(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) % 2
    place = np.arange(SYMBOLS) - np.repeat(STARTS[:-1], np.diff(STARTS))
    chunks = np.add.reduceat((lowest & np.uint32(2**KEY_BITS - 1)).astype(np.int64) << (KEY_BITS * place), STARTS[:-1])
    low, high = shingles.sum(dtype=np.uint64), _mix(shingles).sum(dtype=np.uint64)
    return (len(shingles), int(low.astype(np.int64)), int(high.astype(np.int64)), (lowest & np.uint32(0xFFFF)).astype(np.int32), chunks,
            *np.packbits(parity.astype(bool)).view(np.int64).tolist(), short.view(np.int32))


def _keys() -> Column:
    """One key per chunk and left-out symbol: a hash of both places and of the chunk's other symbols."""
    places = [(chunk, out, ~((2**KEY_BITS - 1) << (KEY_BITS * out))) for chunk, size in enumerate(np.diff(STARTS).tolist()) for out in range(size)]
    return F.transform(
        F.array(*(F.struct(F.lit(c).alias("chunk"), F.lit(o).alias("out"), F.lit(m).cast("long").alias("others")) for c, o, m in places)),
        lambda p: F.struct(p["chunk"].alias("chunk"), p["out"].alias("out"), F.xxhash64(
            p["chunk"], p["out"], F.get("chunks", p["chunk"]).bitwiseAND(p["others"])).alias("key")))


def _under_first_key() -> Column:
    """Whether sides a and b meet under the first of the keys they share, so that each pair counts once."""
    def differing(chunk: Column | int) -> Column:
        return F.get("chunks_a", chunk).bitwiseXOR(F.get("chunks_b", chunk))

    def shares(bits: Column) -> Column:
        # At most one symbol differs: nothing is left above the lowest symbol with a differing bit.
        below = F.bit_count(bits.bitwiseAND(-bits) - 1)
        return F.call_function("shiftright", bits, (F.floor(below / KEY_BITS) * KEY_BITS).cast("int")) < 2**KEY_BITS
    first = (differing(F.col("chunk_a")) != 0) | (F.col("out_a") == 0)
    for chunk in range(CHUNKS - 1):
        first = first & ((F.col("chunk_a") <= chunk) | ~shares(differing(F.lit(chunk))))
    return first


def _similar_size(a: str, b: str) -> Column:
    return (100 * F.least(a, b) >= PERCENT * F.greatest(a, b))


def _differing_bits(parts: list[str]) -> Column:
    return sum(F.bit_count(F.col(f"{part}_a").bitwiseXOR(F.col(f"{part}_b"))) for part in parts)


def _may_link() -> Column:
    """Whether sizes and parity maps of sides a and b leave a link possible."""
    # At the similarity limit the sets differ in this share of the sum of their sizes.
    parity = (100 + PERCENT) * _differing_bits(PARITY) <= (100 - PERCENT) * (F.col("size_a") + F.col("size_b"))
    return _similar_size("size_a", "size_b") & parity


def confirm_links(pairs: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough. Signatures are compared first, as they are far smaller."""
    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in frame.columns if c != "node"))
    differ = F.aggregate(F.zip_with("signature_a", "signature_b", lambda x, y: (x != y).cast("int")), F.lit(0), lambda n, d: n + d)
    near = (pairs.join(side(nodes, "a"), "a").join(side(nodes, "b"), "b")
            .where(_may_link()).where(differ <= MAX_DISTANCE).select("a", "b", "size_a", "size_b"))
    near = store(near, "duplicate-candidates")
    common = F.size(F.array_intersect("hashes_a", "hashes_b"))
    full = near.join(side(sets, "a"), "a").join(side(sets, "b"), "b").withColumn("common", common)
    linked = 100 * F.col("common") >= PERCENT * (F.col("size_a") + F.col("size_b") - F.col("common"))
    return store(full.where(linked).select("a", "b"), "duplicate-links")


def connected(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (a, b)."""
    both = store(links.union(links.select("b", "a")).toDF("node", "other").distinct(), "link-ends")
    labels = store(both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("component")), "components")
    while True:
        # Take the smallest label among the neighbours, then that label's own label, so paths halve.
        heard = both.join(labels.toDF("other", "heard"), "other").groupBy("node").agg(F.min("heard").alias("heard"))
        nearer = labels.join(heard, "node").select("node", "component", F.least("component", "heard").alias("nearer"))
        jump = labels.toDF("nearer", "jump")
        new = store(nearer.join(jump, "nearer").select("node", F.least("nearer", "jump").alias("component"),
                                                       (F.least("nearer", "jump") < F.col("component")).alias("changed")), "components")
        labels = new.select("node", "component")
        if new.where("changed").isEmpty():
            return labels


def find_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept (whether it is its own)."""
    digests = store(per_text(docs, lambda text: digest(text, shingle_words), DIGEST), "shingle-sets")
    members = digests.select("doc_id", "n_shingles", "set_low", "set_high")
    filled = digests.where("n_shingles > 0")
    # Equal sets become one node, named by its smallest ID.
    one = filled.groupBy("n_shingles", "set_low", "set_high").agg(F.min("doc_id").alias("node"), *(
        F.first(c).alias(c) for c in ["signature", "chunks", *PARITY]))
    named = store(one.where("node is not null"), "set-nodes")
    nodes = named.select("node", F.col("n_shingles").alias("size"), "signature", *PARITY)
    sets = filled.select(F.col("doc_id").alias("node"), "hashes")

    keyed = named.select("node", F.explode(_keys()).alias("k")).select("node", "k.*")
    # A mask per key orders the nodes by their distance from it, so different keys have different centres.
    mask = F.xxhash64(F.pmod("key", F.lit(CENTRES))).bitwiseAND(F.lit(2**63 - 1))
    shared = store(keyed.groupBy("key").agg(F.min(F.col("node").bitwiseXOR(mask)).alias("nearest"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select("key", "n", F.col("nearest").bitwiseXOR(mask).alias("centre")), "shared-keys")
    meeting = store(keyed.join(shared, "key"), "key-members")
    stars = (meeting.where("node <> centre")
             .select(F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct())
    links = confirm_links(stars, nodes, sets)
    components = connected(links)

    # Keys with two members are settled. In the others, nodes outside the largest component still need comparing.
    labelled = (meeting.where("n > 2").select("key", "chunk", "out", "node").join(components, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    mixed = (labelled.groupBy("key", "component").count()
             .groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("components"))
             .where("components > 1").select("key", "largest"))
    looks = named.select("node", F.col("n_shingles").alias("size"), "chunks", *PARITY)
    labelled = store(labelled.join(mixed, "key").join(looks, "node").withColumn("apart", F.col("component") != F.col("largest")), "open-keys")
    left, right = (labelled.select("key", *(F.col(c).alias(f"{c}_{side}") for c in labelled.columns if c != "key")) for side in "ab")
    once = ~F.col("apart_b") | (F.col("component_a") < F.col("component_b"))
    across = (left.where("apart_a").join(right, "key").where((F.col("component_a") != F.col("component_b")) & once & _may_link() & _under_first_key())
              .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")))
    more = confirm_links(across.join(stars, ["a", "b"], "left_anti"), nodes, sets)
    groups = (named.join(components, "node", "left")
              .select("n_shingles", "set_low", "set_high", F.coalesce("component", "node").alias("component_id")))
    if not more.isEmpty():
        # The new links join whole components, so only those are searched again.
        of = components.toDF("a", "of_a"), components.toDF("b", "of_b")
        between = (more.join(of[0], "a", "left").join(of[1], "b", "left")
                   .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")).distinct())
        merged = connected(between).toDF("component_id", "merged")
        groups = (groups.join(merged, "component_id", "left")
                  .withColumn("component_id", F.coalesce("merged", "component_id")).drop("merged"))
    found = members.join(groups, ["n_shingles", "set_low", "set_high"], "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def drop_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ID; documents without an ID stay.

    Different texts under one ID are different documents here, so none is dropped for its ID alone.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").alias("number"), F.xxhash64("text").alias("wording"),
                                                   F.struct(*docs.columns).alias("doc"))
    if not rows.groupBy("number").agg(F.min("wording").alias("low"), F.max("wording").alias("high")).where("low <> high").isEmpty():
        # Number the texts in the order of their IDs.
        numbers = store(rows.select("number", "wording").distinct().orderBy("number", "wording")
                        .withColumn("place", F.monotonically_increasing_id()), "text-numbers")
        rows = store(rows.join(numbers, ["number", "wording"]).select(F.col("place").alias("number"), "doc"), "numbered-documents")
    found = find_duplicates(rows.select(F.col("number").alias("doc_id"), F.col("doc.text").alias("text")), shingle_words)
    kept = store(found.where("kept").select(F.col("doc_id").alias("number")).distinct(), "kept-ids")
    one = rows.join(kept, "number", "left_semi").dropDuplicates(["number"]).select("doc.*")
    return one.unionByName(docs.where("doc_id is null")).select(*docs.columns)
