"""The trie against one that is built prefix by prefix."""

import hashlib
import random

import pytest

from careops.llm import prefixtrie
from careops.llm.prefixtrie import build_trie


def brute(conversations):
    """``conversations``: ID -> list of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    rows = []
    for prefix, ids in members.items():
        under = [p for p in members if p[:len(prefix)] == prefix]
        leaves = [p for p in under if not any(len(q) == len(p) + 1 and q[:-1] == p for q in under)]
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(prefix))
        rows.append((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids),
                     sum(len(q) == len(prefix) + 1 for q in under), len(leaves),
                     sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(conversations):
    # Made-up chat turns.
    return [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def found(spark, conversations, **options):
    turns = spark.createDataFrame(rows_of(conversations), "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    return sorted(map(tuple, build_trie(turns.withColumn("depth", turns.turn), ids, **options).collect()), key=str)


@pytest.fixture(scope="module")
def conversations():
    rnd = random.Random(6)
    turns = [("user", "hé"), ("assistant", "hé"), ("", ""), ("user", "a long answer"), ("us", "er")]
    made = [[rnd.choice(turns[:2]) for _ in range(rnd.randint(0, 12))] for _ in range(60)]
    trunk = [rnd.choice(turns) for _ in range(11)]
    made += [trunk[:rnd.randint(6, 11)] + [rnd.choice(turns)] * rnd.randint(0, 3) for _ in range(40)]
    made += [trunk] * 20 + [[]] * 3 + [[("user", str(i))] * 5 for i in range(5)]
    rnd.shuffle(made)
    return dict(enumerate(made, 95))


@pytest.mark.parametrize("block", [1, 3, 4, 50])
def test_equals_building_by_prefix(spark, conversations, block):
    assert found(spark, conversations, block=block) == brute(conversations)


@pytest.mark.parametrize("conversations", [
    {}, {7: []}, {7: [("user", "x")] * 9}, {7: [], 8: []}, {9: [("u", "x")] * 4, 10: [("u", "x")] * 4, -100: [("u", "x")] * 8}])
def test_few_conversations(spark, conversations):
    assert found(spark, conversations) == brute(conversations)


def test_long_member_lists_are_hashed_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(prefixtrie, "PIECE_IDS", 7)
    conversations = {c: [("user", "same")] * (1 + c % 2) for c in range(200)}
    assert found(spark, conversations) == brute(conversations)


def test_turns_are_ordered_by_number_with_null_first(spark):
    turns = spark.createDataFrame([(1, 10, "b"), (1, None, "a"), (1, 9, "c"), (2, 1, "a"), (2, 2, "c"), (2, 3, "b"), (None, 1, "a")],
                                  "conv_id long, turn long, text string").selectExpr("*", "'user' role")
    assert sorted((r.depth, r.n_convs) for r in build_trie(turns).collect()) == [(0, 2), (1, 2), (2, 2), (3, 2)]
