"""The audit trail check on made-up corrections, each with the status it should get."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from careops.operators.logs import audit_trail
from careops.plans import logs
from careops.sources.documents import documents
from careops.sources.tables import SCHEMAS


def change(i, record, old, new, field="feeding_amount_kg", table="feeding_records", time=None):
    return f"d{i}", "audit_logs", json.dumps({"event_type": "DATA_CORRECTION", "target_table": table, "record_id": record,
                                              "timestamp": time or f"2025-01-01 10:00:{i:02}", "change": {"field": field, "old_value": old, "new_value": new}})


def test_trails_are_followed_to_the_record(spark):
    docs = [change(2, "1", "2.50", "3"), change(1, "1", "9", "2.5"), change(3, "2", "1", "2"), change(4, "2", "5", "6.0004"),
            change(5, "3", "F1", "F2", "f_id"), change(6, "3", "1", "none"), change(7, "9", "1", None), change(8, "9", "1", "2", "fed_by"),
            change(9, "1", "7", "8", "weight", "animal_state_record"), change(10, "2", "6", "7", time="unknown")]
    day = dt.datetime(2025, 1, 1)
    fed = [("1", "A1", "F1", Decimal("3.000"), day, "E1"), ("2", "A1", "F1", Decimal("6.000"), day, "E1"), ("3", "A1", "F3", None, day, "E1")]
    tables = {"feeding_records": spark.createDataFrame(fed + fed[:1], SCHEMAS["feeding_records"]),
              "animal_state_record": spark.createDataFrame([("1", "A1", None, day, "E1", 1)], SCHEMAS["animal_state_record"])}
    found = audit_trail(documents(spark.createDataFrame(docs + docs[:2], SCHEMAS["care_documents"]), "audit_logs"), tables)
    assert sorted(map(tuple, found.collect())) == [
        ("animal_state_record", "1", "weight", 1, 0, "8", None, "differs"),
        ("feeding_records", "1", "feeding_amount_kg", 2, 0, "3", "3.000", "agrees"),
        ("feeding_records", "2", "feeding_amount_kg", 3, 2, "6.0004", "6.000", "agrees"),
        ("feeding_records", "3", "f_id", 1, 0, "F2", "F3", "differs"),
        ("feeding_records", "3", "feeding_amount_kg", 1, 0, None, None, "agrees"),
        ("feeding_records", "9", "feeding_amount_kg", 1, 0, None, None, "unknown_record")]


def test_given_tables(spark, medium):
    statuses = {r.status for r in logs.audit_trail_check(spark, medium).select("status").distinct().collect()}
    assert "agrees" in statuses or "differs" in statuses
