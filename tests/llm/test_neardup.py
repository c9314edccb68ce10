"""Groups against a brute-force comparison of all shingle sets."""

import random
import re

import pytest

from careops.llm import neardup
from careops.llm.neardup import drop_duplicates, find_duplicates


def brute(rows, size):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for i, text in rows:
        words = re.findall(r"[^ \t-\r]+", (text or "").translate(lower))
        sets.append((i, {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()))
    parent = {i: i for i, _ in rows}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                parent[y] = x
    return sorted((i, len(s), find(i), i == find(i)) for i, s in sets)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(8)
    vocabulary = ["".join(rnd.choices("abcdeé", k=rnd.randint(1, 6))) for _ in range(900)]
    texts = []
    for _ in range(60):
        words = rnd.choices(vocabulary, k=rnd.choice([3, 30, 120, 500]))
        texts.append(" ".join(words))
        for _ in range(rnd.choice([0, 1, 5, 25])):  # copies that drift apart
            copy = list(words)
            for _ in range(rnd.randint(0, max(1, len(words) // 12))):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            texts.append(" ".join(copy))
            if rnd.random() < 0.3:
                words = copy
    texts += ["", None, " \n", "one", "One", "ONE\n", "É é", "é é", texts[0].upper(), texts[3], texts[3]]
    rnd.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size", [2, 5])
def test_equals_comparing_all_pairs(spark, rows, size):
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, size int")
    assert sorted(map(tuple, find_duplicates(docs, size).collect())) == brute(rows, size)


def test_one_document_of_each_group_stays(spark, rows):
    odd = [*rows, rows[0], (None, "no id"), (None, None)]
    docs = spark.createDataFrame([(*r, "en", 1) for r in odd], "doc_id long, text string, kept string, n int")
    left = drop_duplicates(docs)
    assert left.columns == docs.columns
    expected = [i for i, _, _, kept in brute(rows, 5) if kept]
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == expected
    assert left.where("doc_id is null").count() == 2


def test_different_texts_under_one_id_are_judged_apart(spark):
    one, other, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(7, one), (7, other), (7, other), (7, None), (3, third), (9, other + " more"), (9, third), (12, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted(map(tuple, drop_duplicates(docs).collect()), key=str)
    assert left == sorted([(7, one), (7, other), (7, None), (3, third)], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_duplicates(docs).count() == drop_duplicates(docs).count() == 0


def test_pairs_of_a_large_group_are_compared_once(spark, monkeypatch):
    rnd, pairs = random.Random(9), []
    words = [str(rnd.randrange(10**6)) for _ in range(60)]
    texts = [" ".join("common words" if rnd.random() < 0.1 else w for w in words) for _ in range(250)]
    confirm = neardup.confirm_links

    def counted(found, *rest):
        pairs.append([tuple(r) for r in found.collect()])
        return confirm(found, *rest)
    monkeypatch.setattr(neardup, "confirm_links", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, find_duplicates(docs, 2).collect())) == brute(list(enumerate(texts)), 2)
    assert len(pairs) == 2 and pairs[1] and len(set(pairs[1])) == len(pairs[1]) and not set(pairs[0]) & set(pairs[1])


def test_parity_maps_never_differ_more_than_the_sets():
    rng = random.Random(5)
    names = [field.split()[0] for field in neardup.DIGEST.split(", ")]
    for length in (1, 30, 300, 3000):
        words = [str(rng.randrange(1000)) for _ in range(length)]
        changed = [word if rng.random() < 0.9 else "new" + word for word in words]
        one, other = (dict(zip(names, neardup.digest(" ".join(text), 2))) for text in (words, changed))
        bits = sum(((one[p] ^ other[p]) & (2**64 - 1)).bit_count() for p in neardup.PARITY)
        sets = [set(neardup.shingle_hashes(" ".join(text), 2).tolist()) for text in (words, changed)]
        assert bits <= len(sets[0] ^ sets[1])
