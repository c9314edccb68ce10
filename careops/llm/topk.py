"""Exact top-k search by inner product over buckets of vectors of similar length.

Vectors are sorted by length into buckets. Each query first meets the bucket of
the longest vectors, which gives it k scores and so a threshold. With the longest
vector of another bucket, that threshold becomes a local cosine a candidate must
reach. If it is above 1, the whole bucket is skipped. If it is high, a good
candidate must point the query's way, so its largest coordinates are compared
first and the rest of the product is bounded by the lengths of what is left
(coordinate pruning); if it is low, only the vectors' own lengths prune. Products
of the surviving candidates are then computed in full with integers, so results
are exact.

Components are turned into integers first: floor(scale * x). Vectors that are null
or hold null or non-finite components take no part; neither do those without an
ID. Shorter vectors count as if they went on with zeros. Rows that repeat an ID and vector count once. Ties go to the smaller ID. A
query with fewer candidates than k gets all of them; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.llm.tables import store
from careops.operators.ids import positions

BUCKET_ROWS = 4096
BLOCK_QUERIES = 1024
# From this local cosine on, coordinates prune more than lengths.
COORDINATE_COSINE = 0.5
FOCUS = 8


def _unpack(blob: bytes, count: int) -> np.ndarray:
    return np.frombuffer(blob, np.int64).reshape(count, -1).astype(np.float64)


def _pack(rows: DataFrame, group: str) -> DataFrame:
    """One row per value of ``group``: its vectors as one binary matrix, their IDs, and the greatest length."""
    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id")
        return pd.DataFrame({group: [frame[group].iloc[0]], "ids": [frame["vec_id"].to_numpy(np.int64).tobytes()],
                             "vectors": [np.stack(frame["vector"].to_list()).astype(np.int64).tobytes()],
                             "longest": [float(frame["norm"].max())]})
    return rows.groupBy(group).applyInPandas(pack, f"{group} bigint, ids binary, vectors binary, longest double")


def best_in_bucket(queries: np.ndarray, vectors: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query, vector, score) that reach each query's threshold.

    Queries and vectors hold integers as floats; products stay below 2**53 and are exact.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    query_lengths = np.linalg.norm(queries, axis=1)
    reach = query_lengths * lengths.max(initial=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(reach > 0, thresholds / reach, np.where(thresholds > 0, np.inf, -np.inf))
    pairs = []
    for narrow in (True, False):
        some = np.flatnonzero((cosine <= 1 + 1e-9) & ((cosine >= COORDINATE_COSINE) == narrow))
        if not some.size:
            continue
        if narrow:
            # Coordinates on which these queries weigh most, and what the others can add at the very most.
            focus = np.argsort(-np.abs(queries[some]).sum(axis=0))[:FOCUS]
            known = queries[some][:, focus] @ vectors[:, focus].T
            rest = np.delete(queries[some], focus, axis=1), np.delete(vectors, focus, axis=1)
            bound = known + np.outer(*(np.linalg.norm(r, axis=1) for r in rest))
        else:
            bound = np.outer(query_lengths[some], lengths)
        open_pairs = bound * (1 + 1e-9) + 1e-6 >= thresholds[some][:, None]
        columns = np.flatnonzero(open_pairs.any(axis=0))
        scores = queries[some] @ vectors[columns].T
        q, v = np.nonzero(open_pairs[:, columns] & (scores >= thresholds[some][:, None]))
        pairs.append((some[q], columns[v], scores[q, v]))
    if not pairs:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    return tuple(np.concatenate(part) for part in zip(*pairs))


def _first_k(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best pairs, ties to the smaller ID."""
    order = np.lexsort((ids, -scores, query))
    sorted_query = query[order]
    place = np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query)
    return order[place < k]


def _search(pairs: DataFrame, k: int) -> DataFrame:
    """Per row of ``pairs`` (a bucket with a block of queries and their thresholds) each query's k best vectors."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids, query_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.query_ids, np.int64)
                vectors, queries = _unpack(row.vectors, len(ids)), _unpack(row.queries, len(query_ids))
                thresholds = np.frombuffer(row.thresholds, np.float64)
                q, v, scores = best_in_bucket(queries, vectors, thresholds)
                other = query_ids[q] != ids[v]
                q, v, scores = q[other], v[other], scores[other]
                best = _first_k(q, ids[v], scores, k)
                yield pd.DataFrame({"query_id": query_ids[q[best]], "vec_id": ids[v[best]], "score": scores[best].astype(np.int64)})
    return pairs.select("ids", "vectors", "query_ids", "queries", "thresholds").mapInPandas(
        run, "query_id bigint, vec_id bigint, score bigint")


def search(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k best other vectors of every query: query_id, rank, vec_id, score.

    Queries are the rows of ``vectors`` (vec_id, embedding) where ``is_query`` holds. Both sides
    travel as packed blocks: every block of queries meets every bucket it is not pruned from.
    """
    numbers = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = (vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
             .select("vec_id", numbers.alias("vector")))
    longest = clean.agg(F.max(F.size("vector"))).first()[0] or 0
    clean = clean.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("vector")))).distinct()
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    placed = positions(clean.withColumn("norm", norm), [F.desc("norm"), F.asc("vec_id"), F.asc("vector")], "place")
    placed = placed.withColumn("bucket", F.floor(F.col("place") / BUCKET_ROWS))
    buckets = store(_pack(placed, "bucket"), "topk-buckets")
    asked = positions(placed.where(is_query).select("vec_id", "vector", "norm"),
                      [F.desc("norm"), F.asc("vec_id"), F.asc("vector")], "number")
    blocks = store(_pack(asked.withColumn("block", F.floor(F.col("number") / BLOCK_QUERIES)), "block")
                   .select("block", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                           F.col("longest").alias("longest_query")), "topk-queries")

    # The bucket of the longest vectors gives every query its first scores and a floor for the others.
    free = F.udf(lambda ids: np.full(len(ids) // 8, -np.inf).tobytes(), "binary")
    start = blocks.withColumns({"bucket": F.lit(0).cast("long"), "thresholds": free("query_ids")})
    first = store(_search(start.join(buckets, "bucket"), k), "topk-first")
    floors = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("floor"))
    block_of = asked.select(F.col("vec_id").alias("query_id"), F.floor(F.col("number") / BLOCK_QUERIES).alias("block"))
    floors = (block_of.join(floors, "query_id", "left").groupBy("block")
              .agg(F.collect_list(F.struct("query_id", "floor")).alias("floors"),
                   F.min(F.coalesce("floor", F.lit(-(2**62)))).alias("least")))

    def thresholds(ids: bytes, floors: list) -> bytes:
        known = {row["query_id"]: -np.inf if row["floor"] is None else float(row["floor"]) for row in floors}
        return np.array([known[i] for i in np.frombuffer(ids, np.int64).tolist()]).tobytes()

    ready = store(blocks.join(floors, "block").withColumn(
        "thresholds", F.udf(thresholds, "binary")("query_ids", "floors")).drop("floors"), "topk-ready")
    # Which bucket each block must still visit is settled on small rows, before any vectors move.
    last = buckets.agg(F.max("bucket")).first()[0] or 0
    visits = ready.select("block", "least", "longest_query", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("bucket"))
    visits = visits.where("bucket > 0").join(buckets.select("bucket", "longest"), "bucket").where(
        F.col("least") <= F.col("longest") * F.col("longest_query") * (1 + 1e-9)).select("block", "bucket")
    later = _search(visits.join(ready, "block").join(buckets, "bucket"), k)
    both = first.unionByName(later)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id", "score"))), 1, k)
    return (both.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score"))
