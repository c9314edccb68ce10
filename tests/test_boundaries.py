"""Boundary cases of the service's rules on small hand-made tables (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from careops.operators import access, changes, ingest, inventory
from careops.sources.documents import documents
from careops.sources.requests import parsed_requests
from careops.sources.tables import SCHEMAS

DAY = dt.datetime(2025, 6, 1, 8, 0, 0)
REQ_SCHEMA = "request_id bigint, received_at timestamp_ntz, a_id string, {v} decimal(18,3)"


def feedings(spark, amounts):
    return spark.createDataFrame(
        [(str(i + 1), "A1", "F1", None if a is None else Decimal(str(a)), DAY + dt.timedelta(hours=i), "E1")
         for i, a in enumerate(amounts)], SCHEMAS["feeding_records"])


def states(spark, weights):
    return spark.createDataFrame(
        [(str(i + 1), "A1", None if w is None else Decimal(str(w)), DAY + dt.timedelta(hours=i), "E1", 1)
         for i, w in enumerate(weights)], SCHEMAS["animal_state_record"])


def probes(spark, column, values):
    at = DAY + dt.timedelta(days=1)
    return spark.createDataFrame([(i + 1, at, "A1", Decimal(str(v))) for i, v in enumerate(values)],
                                 REQ_SCHEMA.format(v=column))


def test_permission_at_shift_end_overlaps_and_null_skill(spark):
    end = DAY + dt.timedelta(hours=8)
    shifts = spark.createDataFrame([("S1", "E2", "T001", DAY, end, "A1"), ("S2", "E2", "T001", DAY, end, "A1"),
                                    ("S3", "E2", "T001", DAY, end, "A2")], SCHEMAS["employee_shift"])
    animal = spark.createDataFrame([("A1", "Leo", "Lion", "In_Zoo"), ("A2", "Pip", "Odd", "In_Zoo")],
                                   SCHEMAS["animal"])
    species = spark.createDataFrame([("Lion", "General"), ("Odd", None)], SCHEMAS["species"])
    skills = spark.createDataFrame([], SCHEMAS["employee_skills"])
    events = spark.createDataFrame(
        [(1, "E2", "A1", end), (2, "E2", "A1", end + dt.timedelta(seconds=1)), (3, "E2", "A2", DAY)],
        "k bigint, e_id string, a_id string, ts timestamp_ntz")
    got = {r["k"]: r["permission_reason"] for r in
           access.permission(events, shifts, animal, species, skills).collect()}
    assert got == {1: None, 2: "no_shift", 3: "missing_skill"}


def test_stock_of_exactly_fifty_is_not_low_and_no_entries_is_low(spark):
    feeds = spark.createDataFrame([("F1", "Fish", "Meat"), ("F2", "Krill", "Meat")], SCHEMAS["feeds"])
    ledger = spark.createDataFrame([("1", "F1", Decimal("50.000"), DAY, "purchase", None)],
                                   SCHEMAS["feeding_inventory"])
    low = {r["f_id"]: (r["current_stock"], r["is_low"]) for r in
           inventory.low_stock(inventory.inventory_report(feeds, ledger)).collect()}
    assert low == {"F1": (Decimal("50.000"), False), "F2": (Decimal("0.000"), True)}


def test_five_feedings_of_three_on_fifteen_all_pass(spark):
    ledger = spark.createDataFrame([("1", "F1", Decimal("15.000"), DAY, "purchase", None)],
                                   SCHEMAS["feeding_inventory"])
    cand = spark.createDataFrame([(i, DAY + dt.timedelta(minutes=i), "F1", Decimal("3")) for i in range(1, 6)],
                                 "request_id bigint, received_at timestamp_ntz, f_id string, amount decimal(18,3)")
    none = cand.limit(0)
    got = sorted((r["request_id"], r["accepted"], r["balance_after"]) for r in
                 ingest.admit_feedings(cand, none, ledger).collect())
    assert all(ok for _, ok, _ in got) and got[-1][2] == Decimal("0.000")


def requests_df(spark, action, payloads):
    data = [(i + 1, DAY + dt.timedelta(minutes=i), action, json.dumps(p)) for i, p in enumerate(payloads)]
    return parsed_requests(spark.createDataFrame(data, SCHEMAS["action_requests"]))


def test_correction_chain_five_seven_zero_then_negative(spark):
    base = {"user_id": "E1", "table": "feeding_records", "record_id": "1", "col_name": "feeding_amount_kg"}
    payloads = [{**base, "new_val": 7}, {**base, "new_val": "0"}, {**base, "new_val": -1}]
    feeds = spark.createDataFrame([("F1", "Fish", "Meat")], SCHEMAS["feeds"])
    d = changes.correct_records(requests_df(spark, "correct_record", payloads), feedings(spark, [5]),
                                states(spark, []), feeds)
    got = {r["request_id"]: (r["reason"], r["old_value"], r["new_value"]) for r in d.collect()}
    assert got == {1: (None, "5.000", "7.000"), 2: (None, "7.000", "0.000"), 3: ("negative", None, None)}
    audits = changes.correction_audits(d).collect()
    assert len(audits) == 2


def test_input_error_then_confirm_on_a_scan_alert(spark):
    docs = documents(spark.createDataFrame(
        [("x1", "health_alerts", json.dumps({"animal_id": "A1", "alert_type": "weight_anomaly",
                                             "status": "pending"}))], SCHEMAS["care_documents"]))
    payloads = [{"alert_id": "x1", "status": "INPUT_ERROR"}, {"alert_id": "x1", "status": "CONFIRMED"}]
    got = {r["request_id"]: (r["reason"], r["careless_employee"]) for r in
           changes.triage_alerts(requests_df(spark, "confirm_health_alert", payloads), docs).collect()}
    assert got == {1: (None, "UNKNOWN"), 2: ("unknown_alert", None)}


def test_roster_refresh_adds_twenty_eight_shifts_for_a_week(spark):
    shifts = spark.createDataFrame([("DMO25120101", "E009", "T001", DAY, DAY, None),
                                    ("S0001", "E003", "T001", dt.datetime(2025, 12, 3, 8), dt.datetime(2025, 12, 3, 9),
                                     "A9"),
                                    ("S0002", "E005", "T001", dt.datetime(2025, 12, 3, 8), dt.datetime(2025, 12, 3, 9),
                                     "A9")], SCHEMAS["employee_shift"])
    nxt = changes.refresh_roster(spark, shifts)
    ids = {r["shift_id"] for r in nxt.collect()}
    assert len([i for i in ids if i.startswith("DMO")]) == 28
    assert "S0001" not in ids and "S0002" in ids
