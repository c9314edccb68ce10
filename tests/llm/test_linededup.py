"""Dropped lines against a plain count of all lines."""

import random
from collections import defaultdict

import numpy as np
import pytest

from careops.llm.linededup import build_index, document_lines, drop_repeated_lines, perfect_hash

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def key(line):
    return line.strip(" \t\n\r\v\f").translate(LOWER)


def brute(rows, min_documents=5):
    holders = defaultdict(list)
    for number, (doc_id, text) in enumerate(rows):
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(-2**63 if doc_id is None else doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(k := key(line)) < 40 or len(holders[k]) < min_documents
                or max(holders[k]) == (-2**63 if doc_id is None else doc_id)]
        result.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(4)
    pool = ["".join(rnd.choices("abcdé ÀZ", k=rnd.choice([5, 38, 39, 40, 41, 90]))) for _ in range(60)]
    texts = []
    for _ in range(150):
        lines = [rnd.choice([str.upper, str, lambda x: f" \t{x}\r"])(rnd.choice(pool)) for _ in range(rnd.randint(0, 12))]
        texts.append("\n".join(lines))
    texts += [None, "", "\n", "\n\n", " " * 60, "x" * 40, *["y" * 100_000] * 4, *["only these " * 9] * 7]
    return [*enumerate(texts), (3, texts[3]), (3, texts[4]), (None, texts[5]), (None, None), (999, "last " * 20)]


def test_equals_counting_all_lines(spark, rows):
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, id string")
    assert sorted(map(tuple, drop_repeated_lines(docs).collect()), key=str) == brute(rows)


def test_many_shards_find_the_same_lines(spark, rows):
    lines = document_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    index = build_index(lines, 2, shard_keys=3)
    found = {f: n for row in index.collect() for f, n in zip(row.fingerprints, row.counts)}
    counts = {r.fingerprint: r["count"] for r in lines.groupBy("fingerprint").count().collect() if r["count"] > 1}
    assert index.count() > 3 and found == counts


@pytest.mark.parametrize("n", [1, 2, 3, 100, 20_000])
def test_every_key_has_a_slot_of_its_own(n):
    place = np.random.default_rng(n).integers(0, 2**63 - 1, n, np.int64)
    seeds, slots = perfect_hash(place)
    assert sorted(slots.tolist()) == list(range(n)) and len(seeds) == n


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
