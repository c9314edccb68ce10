"""Targets against a plain water-filling, and what documents give against their source's target."""

import pytest

from careops.llm.mixing import mix_documents, plan_mix


def targets(sizes, weights=(1, 2, 3), epochs=3):
    """Sizes by source in order; clamp the worst source until all fit."""
    total, free, result = sum(sizes), dict(enumerate(sizes)), {}
    while free:
        share = {i: total * weights[i % 3] / sum(weights[j % 3] for j in free) for i in free}
        over = [i for i in free if share[i] > epochs * sizes[i]]
        if not over:
            return {**result, **share}
        for i in over:
            result[i] = epochs * sizes[i]
            total -= result[i]
            del free[i]
    return result


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (i % 23), "s" + str(min(i % 40, 5))) for i in range(900)]
    rows += [(1000, None, "s1"), (1001, "", "empty"), (1002, "a b c", None), (1003, "long " * 4000, "s0"), (5, "w " * 5, "s5")]
    return spark.createDataFrame([(*r, len(r[1] or ""), 1) for r in rows],
                                 "doc_id long, text string, source string, n_chars long, size int")


def test_sources_meet_their_targets_to_the_word(docs):
    plan = plan_mix(docs).toPandas()
    own = docs.toPandas()[["doc_id", "source"]].drop_duplicates()
    plan = plan.merge(own, on="doc_id")
    by_source = {s: g for s, g in plan.groupby(plan.source.fillna("~"))}
    names = sorted(by_source)
    expected = targets([int(by_source[n]["size"].sum()) for n in names])
    for i, name in enumerate(names):
        group = by_source[name]
        assert group.target.iloc[0] == pytest.approx(expected[i])
        assert group.source_size.nunique() == 1
        assert abs(group.taken.sum() - expected[i]) <= 1
        assert (group.taken <= 3 * group["size"]).all()


def test_mixed_documents_carry_what_the_plan_takes_and_reruns_agree(docs):
    plan, mixed = plan_mix(docs), mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(tuple, plan.collect())) == sorted(map(tuple, plan_mix(docs.repartition(5)).collect()))
    words = sum(len(r.text.split()) for r in mixed.collect())
    assert words == sum(r.taken for r in plan.collect())


def test_empty_table(docs):
    assert plan_mix(docs.limit(0)).count() == mix_documents(docs.limit(0)).count() == 0


def test_a_document_in_part_keeps_its_line_breaks(spark):
    text = "\n ".join(f"line {i}\tends" for i in range(60)) + " \n"
    docs = spark.createDataFrame([(i, text, "ab"[i > 0]) for i in range(2)], "doc_id long, text string, source string")
    parts = [r.text for r in mix_documents(docs, weights=(1, 2)).collect()]
    assert any(part != text for part in parts) and all(text.startswith(part) for part in parts)
