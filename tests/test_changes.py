"""Change requests: DuckDB comparisons and hand-made request sequences."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from careops.operators import changes as op
from careops.plans import changes as plans
from careops.sources.documents import documents, with_ids
from careops.sources.requests import parsed_requests
from careops.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same

CASES = [
    (plans.add_diets, plans.ADD_DIETS_SQL),
    (plans.remove_diets, plans.REMOVE_DIETS_SQL),
    (plans.add_employees, plans.ADD_EMPLOYEES_SQL),
    (plans.update_employee_status, plans.UPDATE_EMPLOYEE_STATUS_SQL),
    (plans.update_employee_role, plans.UPDATE_EMPLOYEE_ROLE_SQL),
    (plans.grant_skills, plans.GRANT_SKILLS_SQL),
    (plans.triage_alerts, plans.TRIAGE_ALERTS_SQL),
    (plans.correct_records, plans.CORRECT_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_medium_tables(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def requests_df(spark, action, payloads):
    """Payloads are made up for the test; request i arrives i minutes after a base time."""
    base = dt.datetime(2025, 12, 5, 8, 0, 0)
    data = [(i + 1, base + dt.timedelta(minutes=i), action, p if isinstance(p, str) else json.dumps(p))
            for i, p in enumerate(payloads)]
    return parsed_requests(spark.createDataFrame(data, SCHEMAS["action_requests"]))


def test_corrections_chain_old_values(spark):
    feedings = spark.createDataFrame([("7", "A1", "F1", Decimal("2.000"), dt.datetime(2025, 1, 1), "E5")],
                                     SCHEMAS["feeding_records"])
    states = spark.createDataFrame([("9", "A1", Decimal("50.000"), dt.datetime(2025, 1, 1), "E6", 1)],
                                   SCHEMAS["animal_state_record"])
    feeds = spark.createDataFrame([("F1", "Fish", "Meat"), ("F2", "Krill", "Meat")], SCHEMAS["feeds"])
    base = {"user_id": "E1", "table": "feeding_records", "record_id": "7"}
    payloads = [{**base, "col_name": "feeding_amount_kg", "new_val": "2.5"},
                {**base, "col_name": "feeding_amount_kg", "new_val": 3},
                {**base, "col_name": "f_id", "new_val": "F2"},
                {**base, "col_name": "f_id", "new_val": "F404"},
                {**base, "col_name": "fed_by", "new_val": "E2"},
                {**base, "col_name": "feeding_amount_kg", "new_val": "-1"},
                {**base, "col_name": "feeding_amount_kg", "new_val": "nan"},
                {**base, "record_id": "404", "col_name": "feeding_amount_kg", "new_val": "1"},
                {"user_id": "E1", "table": "animal_state_record", "record_id": "9", "col_name": "weight",
                 "new_val": "0"}]
    d = op.correct_records(requests_df(spark, "correct_record", payloads), feedings, states, feeds)
    got = {r["request_id"]: r for r in d.collect()}
    assert [got[i]["reason"] for i in range(1, 10)] == [None, None, None, "unknown_feed", "bad_field", "negative",
                                                        "not_numeric", "unknown_record", None]
    assert (got[1]["old_value"], got[1]["new_value"]) == ("2.000", "2.500")
    assert (got[2]["old_value"], got[2]["new_value"]) == ("2.500", "3.000")
    assert (got[3]["old_value"], got[3]["new_value"], got[3]["original_creator"]) == ("F1", "F2", "E5")
    assert got[9]["old_value"] == "50.000" and got[9]["new_value"] == "0.000"
    snap = op.corrected_snapshot(feedings, d, "feeding_records", "feeding_id",
                                 {"feeding_amount_kg": "decimal(18,3)", "f_id": "string"}).collect()[0]
    assert snap["feeding_amount_kg"] == Decimal("3.000") and snap["f_id"] == "F2"


def alert_docs(spark, rows):
    """rows: (_id, dict); alert documents made up for the test."""
    data = [(i, "health_alerts", json.dumps(d)) for i, d in rows]
    return documents(spark.createDataFrame(data, SCHEMAS["care_documents"]))


def test_triage_sequence(spark):
    docs = alert_docs(spark, [("h1", {"animal_id": "A1", "alert_type": "weight_anomaly", "recorded_by": "E3",
                                      "status": "pending"}),
                              ("h2", {"animal_id": "A2", "alert_type": "food_anomaly", "input_by": "E4",
                                      "status": "pending"})])
    payloads = [{"alert_id": "h1", "status": "CONFIRMED"}, {"alert_id": "h1", "status": "maybe"},
                {"alert_id": "h2", "status": "INPUT_ERROR"}, {"alert_id": "h2", "status": "CONFIRMED"},
                {"alert_id": "h404", "status": "CONFIRMED"}, "null"]
    got = {r["request_id"]: r for r in
           op.triage_alerts(requests_df(spark, "confirm_health_alert", payloads), docs).collect()}
    assert [got[i]["reason"] for i in range(1, 7)] == [None, "bad_decision", None, "unknown_alert", "unknown_alert",
                                                       "malformed"]
    assert got[3]["careless_employee"] == "E4" and got[1]["careless_employee"] is None


def test_refresh_roster(spark, small):
    shifts = read_table(spark, small, "employee_shift")
    nxt = op.refresh_roster(spark, shifts, days=2)
    generated = nxt.where("shift_id LIKE 'DMO%'").collect()
    assert len(generated) == 2 * len(op.ROSTER_TEMPLATE)
    assert {r["shift_id"] for r in generated} >= {"DMO25120101", "DMO25120204"}
    first = [r for r in generated if r["shift_id"] == "DMO25120101"][0]
    assert first["shift_end"] - first["shift_start"] == dt.timedelta(hours=23, minutes=59, seconds=59)
    kept_ids = {r["shift_id"] for r in nxt.collect()}
    assert nxt.select("shift_id").distinct().count() == nxt.count() == len(kept_ids)


def test_retractions_pair_nth_correction_with_nth_oldest_open_alert(spark, medium):
    from careops.operators.logs import OPEN_STATUSES, normalize_alerts
    got = {r["alert_id"] for r in plans.retract_alerts(spark, medium).collect()}
    feedings = read_table(spark, medium, "feeding_records")
    states = read_table(spark, medium, "animal_state_record")
    reqs = parsed_requests(read_table(spark, medium, "action_requests"), "correct_record")
    d = op.correct_records(reqs, feedings, states, read_table(spark, medium, "feeds"))
    weights = sorted((r["a_id"], r["received_at"], r["request_id"]) for r in
                     d.where("accepted AND field = 'weight'").collect())
    alerts = normalize_alerts(with_ids(documents(read_table(spark, medium, "care_documents"), "health_alerts"))).collect()
    open_by_animal = {}
    for a in alerts:
        if a["status"] in OPEN_STATUSES:
            open_by_animal.setdefault(a["animal_id"], []).append(a)
    want, used = set(), {}
    for a_id, _, _ in weights:
        queue = sorted(open_by_animal.get(a_id, []), key=lambda a: (a["created_at"] is None,
                                                                    a["created_at"] or dt.datetime.min, a["alert_id"]))
        n = used.get(a_id, 0)
        if n < len(queue):
            want.add(queue[n]["alert_id"])
        used[a_id] = n + 1
    assert got == want
