"""Draws against features counted one by one."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from careops.llm.resampling import feature_buckets, resample

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def brute(rows, target, percent):
    found = [(i, *features(text)) for i, text in rows]
    source, wanted = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    s_all, t_all = sum(source.values()) + 10000, sum(wanted.values()) + 10000
    result = []
    for doc_id, n_words, buckets in found:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        result.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    enough = sorted((r for r in result if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(enough[: percent * len(enough) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in result), key=str)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(2)
    words = ["".join(rnd.choices("abcXYZ09é漢", k=rnd.randint(1, 5))) for _ in range(300)]
    texts = ["".join(rnd.choice(words) + rnd.choice([" ", "  ", "\n", "-", "\x00", ", "]) for _ in range(rnd.choice([3, 19, 20, 60, 400])))
             for _ in range(120)]
    return [*enumerate([*texts, None, "", " .,", "One", "a" * 50_000, texts[0]]), (7, texts[7])]


@pytest.mark.parametrize("percent", [0, 5, 100])
def test_equals_counting_one_by_one(spark, rows, percent):
    target = [rows[3][1], "abc abc X", None, ""]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, weight int")
    drawn = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert sorted(map(tuple, drawn.collect()), key=str) == brute(rows, target, percent)


def test_runs_cross_any_separator():
    n_words, buckets = feature_buckets("One,  TWO\nthree-4")
    wanted = ["one", "one two", "one two three", "two", "two three", "two three 4", "three", "three 4", "4"]
    assert n_words == 4 and memoryview(buckets).cast("H").tolist() == [zlib.crc32(w.encode()) % 10000 for w in wanted]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(None, "word " * 30)], "doc_id long, text string")
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0), 100).first()["rank"] == 1
