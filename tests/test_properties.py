"""Property tests: operators against plain Python versions on generated inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from careops.operators import anomaly as anomaly_op
from careops.operators import ingest as ingest_op
from careops.sources.tables import SCHEMAS

BASE = dt.datetime(2025, 3, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

grams = st.integers(min_value=1, max_value=20_000).map(lambda g: Decimal(g) / 1000)
events = st.lists(st.tuples(st.sampled_from(["F1", "F2"]), st.sampled_from(["add", "take"]),
                            st.integers(min_value=0, max_value=500), grams), min_size=1, max_size=40)


@SETTINGS
@given(opening=st.tuples(grams, grams), evs=events)
def test_admission_equals_sequential_fold(spark, opening, evs):
    rows = [(i + 1, BASE + dt.timedelta(minutes=m), f, a) for i, (f, kind, m, a) in enumerate(evs)]
    kinds = {i + 1: kind for i, (_, kind, _, _) in enumerate(evs)}
    schema = "request_id bigint, received_at timestamp_ntz, f_id string, amount decimal(18,3)"
    takes = spark.createDataFrame([r for r in rows if kinds[r[0]] == "take"], schema)
    adds = spark.createDataFrame([r for r in rows if kinds[r[0]] == "add"], schema)
    ledger = spark.createDataFrame([("1", "F1", opening[0], BASE, "purchase", None),
                                    ("2", "F2", opening[1], BASE, "purchase", None)], SCHEMAS["feeding_inventory"])
    got = {r["request_id"]: (r["accepted"], r["balance_after"]) for r in
           ingest_op.admit_feedings(takes, adds, ledger).collect()}
    stock = {"F1": opening[0], "F2": opening[1]}
    for rid, t, f, a in sorted(rows, key=lambda r: (r[1], r[0])):
        if kinds[rid] == "add":
            stock[f] += a
            continue
        ok = stock[f] >= a
        if ok:
            stock[f] -= a
        assert got[rid] == (ok, stock[f])
        assert stock[f] >= 0


series = st.lists(st.tuples(st.sampled_from(["A1", "A2"]), st.integers(min_value=0, max_value=3000),
                            st.one_of(st.none(), st.integers(min_value=0, max_value=300))), min_size=1, max_size=40)


@SETTINGS
@given(rows=series, width=st.sampled_from(["10 minutes", "1 hour", "1 day"]), copies=st.integers(0, 3))
def test_history_check_equals_brute_force(spark, rows, width, copies):
    data = [(str(i + 1), a, None if w is None else Decimal(w), BASE + dt.timedelta(minutes=m * 7), "E1", 1)
            for i, (a, m, w) in enumerate(rows)]
    data += data[:copies]
    df = spark.createDataFrame(data, SCHEMAS["animal_state_record"])
    got = {r["record_id"]: (r["verdict"], r["baseline"]) for r in
           anomaly_op.history_check(df, anomaly_op.WEIGHT_RULE, width=width).collect()}
    want = {}
    distinct = {r[0]: r for r in data}.values()
    for animal in {r[1] for r in distinct}:
        s = sorted((r for r in distinct if r[1] == animal and r[2] is not None), key=lambda r: (r[3], int(r[0])))
        for i, r in enumerate(s):
            prev = s[max(0, i - 5):i]
            if len(prev) < 2:
                want[r[0]] = ("insufficient_data", None)
                continue
            base = float(sum(p[2] for p in prev)) / len(prev)
            cur = float(r[2])
            verdict = "zero_baseline" if base == 0 else ("anomaly" if abs((cur - base) / base * 100) > 10
                                                         else "normal")
            want[r[0]] = (verdict, base)
    assert set(got) == set(want)
    for k, (verdict, base) in want.items():
        assert got[k][0] == verdict
        assert (got[k][1] is None) == (base is None) and (base is None or abs(got[k][1] - base) < 1e-9)


gaps = st.lists(st.tuples(st.integers(min_value=0, max_value=25), st.sampled_from(["{}", '{"a": 1}'])),
                min_size=1, max_size=40)
