"""Search results against all inner products."""

import random

import pytest
from pyspark.sql import functions as F

from careops.llm import topk


def brute(rows, k=5):
    clean = {(i, tuple(int(256 * x // 1) for x in v)) for i, v in rows
             if i is not None and v is not None and all(x is not None and x == x and abs(x) != float("inf") for x in v)}
    result = []
    for i, q in clean:
        if i % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in clean if j != i)[:k]
            result += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scores)]
    return sorted(result)


@pytest.mark.parametrize("count", [0, 3, 900])
def test_equals_all_products(spark, monkeypatch, count):
    monkeypatch.setattr(topk, "BUCKET_ROWS", 64)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 4)
    rnd = random.Random(4)
    rows = [(i, [rnd.gauss(0, 1) * (1 + i % 7 * (i % 3)) for _ in range(12)]) for i in range(count)]
    if count > 3:
        rows += [(i + 1000, rows[i][1]) for i in range(0, 100, 7)]  # ties
        rows += [rows[50], (None, rows[1][1]), (2000, None), (2050, [None] * 12), (2100, [float("nan")] * 12),
                 (2150, [float("inf")] * 12), (2200, [0.0] * 12),
                 (2250, [3.5] * 5), (2300, []), (2301, [4.0] * 20)]  # of other lengths
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    found = topk.search(vectors, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == brute(rows)
