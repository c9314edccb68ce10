"""Write-request jobs: SQL comparisons, a brute-force admission fold and hand-made requests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from careops.operators import ids
from careops.operators import ingest as op
from careops.plans import ingest as plans
from careops.sources.requests import parsed_requests
from careops.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same

CASES = [
    (plans.unauthorized_activity, plans.UNAUTHORIZED_ACTIVITY_SQL),
    (plans.ingest_restocks, plans.INGEST_RESTOCKS_SQL),
    (plans.ingest_weights, plans.INGEST_WEIGHTS_SQL),
    (plans.shift_permission, plans.SHIFT_PERMISSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_medium_tables(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).selectExpr("id", "(id * 7919) % 5000 AS k")
    out = ids.positions(df, [df.k.asc()], "pos").collect()
    assert sorted(r["pos"] for r in out) == list(range(5000))
    assert all(r["pos"] == r["k"] for r in out)


def test_admission_matches_brute_force(spark, medium):
    decided = {r["request_id"]: r for r in plans.ingest_feedings(spark, medium).collect()}
    reqs = parsed_requests(read_table(spark, medium, "action_requests"), "add_feeding")
    restock_reqs = parsed_requests(read_table(spark, medium, "action_requests"), "add_inventory_stock")
    shifts, animal, species, skills = (read_table(spark, medium, n) for n in
                                       ("employee_shift", "animal", "species", "employee_skills"))
    pre = op.feeding_checks(reqs, shifts, animal, species, skills).collect()
    restocks = op.restock_decisions(restock_reqs, read_table(spark, medium, "feeds")).where("accepted").collect()
    stock = {}
    for r in read_table(spark, medium, "feeding_inventory").dropDuplicates(["stock_entry_id"]).collect():
        stock[r["f_id"]] = stock.get(r["f_id"], Decimal(0)) + r["quantity_delta_kg"]
    events = [(r["received_at"], r["request_id"], "take", r["f_id"], r["amount"]) for r in pre
              if r["pre_reason"] is None]
    events += [(r["received_at"], r["request_id"], "add", r["f_id"], r["amount"]) for r in restocks]
    accepted = []
    for t, rid, kind, f_id, amount in sorted(events, key=lambda e: (e[0], e[1])):
        bal = stock.get(f_id, Decimal(0))
        if kind == "add":
            stock[f_id] = bal + amount
            continue
        ok = bal >= amount
        if ok:
            stock[f_id] = bal - amount
            accepted.append(rid)
        got = decided[rid]
        assert got["accepted"] == ok and got["balance_after"] == stock.get(f_id, Decimal(0)), rid
        assert got["reason"] == (None if ok else "insufficient_stock")
    for r in pre:
        if r["pre_reason"] is not None:
            assert decided[r["request_id"]]["reason"] == r["pre_reason"]
            assert decided[r["request_id"]]["balance_after"] is None
    ids_f = [int(decided[rid]["feeding_id"]) for rid in accepted]
    ids_s = [int(decided[rid]["stock_entry_id"]) for rid in accepted]
    assert ids_f == list(range(ids_f[0], ids_f[0] + len(ids_f)))
    assert ids_s == list(range(ids_s[0], ids_s[0] + len(ids_s)))


def requests_df(spark, action, payloads):
    """Payloads are made up for the test; request i arrives i minutes after a base time."""
    base = dt.datetime(2025, 12, 5, 8, 0, 0)
    data = [(i + 1, base + dt.timedelta(minutes=i), action, p if isinstance(p, str) else json.dumps(p))
            for i, p in enumerate(payloads)]
    return parsed_requests(spark.createDataFrame(data, SCHEMAS["action_requests"]))


def test_admission_refuses_then_accepts_smaller(spark):
    ledger = spark.createDataFrame([("1", "F1", Decimal("10.000"), dt.datetime(2025, 1, 1), "purchase", None)],
                                   SCHEMAS["feeding_inventory"])
    cand = spark.createDataFrame(
        [(1, dt.datetime(2025, 12, 1, 1), "F1", Decimal("6")), (2, dt.datetime(2025, 12, 1, 2), "F1", Decimal("6")),
         (3, dt.datetime(2025, 12, 1, 3), "F1", Decimal("3")), (5, dt.datetime(2025, 12, 1, 5), "F1", Decimal("5"))],
        "request_id bigint, received_at timestamp_ntz, f_id string, amount decimal(18,3)")
    restock = spark.createDataFrame([(4, dt.datetime(2025, 12, 1, 4), "F1", Decimal("4"))],
                                    "request_id bigint, received_at timestamp_ntz, f_id string, amount decimal(18,3)")
    got = {r["request_id"]: (r["accepted"], r["balance_after"]) for r in
           op.admit_feedings(cand, restock, ledger).collect()}
    assert got == {1: (True, Decimal("4.000")), 2: (False, Decimal("4.000")), 3: (True, Decimal("1.000")),
                   5: (True, Decimal("0.000"))}


def test_assign_shift_checks(spark):
    employee = spark.createDataFrame([("E2", "Kim", "User", "active", None, "F"), ("E3", "Lee", "User", "active",
                                                                                   None, "M")], SCHEMAS["employee"])
    animal = spark.createDataFrame([("A1", "Leo", "Lion", "In_Zoo"), ("A2", "Pip", "Penguin", "In_Zoo"),
                                    ("A3", "Odd", "Mystery", "In_Zoo")], SCHEMAS["animal"])
    species = spark.createDataFrame([("Lion", "Carnivore"), ("Penguin", None)], SCHEMAS["species"])
    skills = spark.createDataFrame([(1, "E2", "Carnivore")], SCHEMAS["employee_skills"])
    shifts = spark.createDataFrame([("S0009", "E2", "T001", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 8), None),
                                    ("DMO25010101", "E2", "T001", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2),
                                     None)], SCHEMAS["employee_shift"])
    ok = {"e_id": "E2", "t_id": "T001", "start_time": "2025-12-6 8:0:0", "end_time": "2025-12-06 16:00:00"}
    payloads = [ok, {**ok, "start_time": "tomorrow"}, {**ok, "end_time": "2025-12-6 8:0:0"}, {**ok, "t_id": "T9"},
                {**ok, "e_id": "E404"}, {**ok, "e_id": "E3", "a_id": "A1"}, {**ok, "a_id": "A2"},
                {**ok, "a_id": "A404"}, {**ok, "a_id": "A3"}, {**ok, "a_id": "A1"}, "[]"]
    out = {r["request_id"]: r for r in
           op.assign_shifts(requests_df(spark, "assign_task", payloads), shifts, employee, animal, species,
                            skills).collect()}
    reasons = [out[i + 1]["reason"] for i in range(len(payloads))]
    assert reasons == [None, "bad_time", "end_before_start", "unknown_task", "unknown_employee", "missing_skill",
                       "missing_skill", "unknown_animal", None, None, "malformed"]
    assert [out[i]["shift_id"] for i in (1, 9, 10)] == ["S0010", "S0011", "S0012"]
    assert out[1]["shift_start"] == dt.datetime(2025, 12, 6, 8, 0, 0)
