"""Log normalization and reports: DuckDB comparisons and hand-made documents."""

from __future__ import annotations

import json
import os

import pytest

from careops.operators import logs as op
from careops.plans import logs as plans
from careops.sources.documents import documents
from careops.sources.tables import SCHEMAS
from tests.compare import assert_same

CASES = [
    (plans.high_risk_animals, plans.HIGH_RISK_ANIMALS_SQL),
    (plans.careless_error_counts, plans.CARELESS_ERROR_COUNTS_SQL),
    (plans.careless_employees, plans.CARELESS_EMPLOYEES_SQL),
    (plans.normalize_alerts, plans.NORMALIZE_ALERTS_SQL),
    (plans.normalize_careless_logs, plans.NORMALIZE_CARELESS_LOGS_SQL),
    (plans.data_health_report, plans.DATA_HEALTH_REPORT_SQL),
    (plans.normalize_audit_logs, plans.NORMALIZE_AUDIT_LOGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_medium_tables(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def docs_df(spark, collection, rows):
    """rows: (_id, dict or raw text); the documents are made up for the test."""
    data = [(i, collection, d if isinstance(d, str) else json.dumps(d, ensure_ascii=False)) for i, d in rows]
    return documents(spark.createDataFrame(data, SCHEMAS["care_documents"]))


def test_audit_shapes(spark):
    df = docs_df(spark, "audit_logs", [
        ("a1", {"event_type": "DATA_CORRECTION", "timestamp": "2025-01-02T10:26:20.775091",
                "operator_id": "E010", "target_table": "feeding_records", "record_id": "7",
                "change": {"field": "f_id", "old_value": "F001"}}),
        ("a2", {"admin_id": "E002", "action": "UPDATE", "description": "Role change", "target_id": "E005",
                "old_value": "User", "new_value": "Admin", "created_at": "2025-03-01 08:00:00"}),
        ("a3", {"admin_id": "E003", "action": "DELETE", "target_id": "E006", "old_value": "x",
                "created_at": "2025-03-02T08:00:00"}),
        ("a4", {"admin_id": "E004", "created_at": "2025-03-03 08:00:00", "details": "{\"k\": 1}"}),
        ("a5", {"timestamp": "not a time"}),
    ])
    got = {r["audit_id"]: r for r in op.normalize_audit_logs(df).collect()}
    assert got["a1"]["action_type"] == "DATA_CORRECTION"
    assert got["a1"]["target"] == "feeding_records / 7"
    assert got["a1"]["change_text"] == "f_id: F001 -> "
    assert (got["a2"]["action_type"], got["a2"]["target"], got["a2"]["change_text"]) == \
        ("Role change", "E005", "User -> Admin")
    assert (got["a3"]["action_type"], got["a3"]["change_text"]) == ("DELETE", "-")
    assert (got["a4"]["action_type"], got["a4"]["target"], got["a4"]["change_text"]) == \
        ("N/A", "N/A", "{\"k\": 1}")
    assert got["a4"]["operator"] == "E004" and got["a5"]["operator"] == "N/A"
    assert got["a5"]["ts"] is None


def test_latest_audit_logs_puts_undated_last(spark):
    rows = [(f"t{i}", {"timestamp": f"2025-01-{i + 1:02d} 00:00:00", "operator_id": "E1"}) for i in range(5)]
    rows += [("legacy", {"admin_id": "E2", "created_at": "2025-12-31 00:00:00", "action": "X"})]
    out = op.latest_audit_logs(docs_df(spark, "audit_logs", rows), k=4).orderBy("rank").collect()
    assert [r["audit_id"] for r in out] == ["t4", "t3", "t2", "t1"]
    out = op.latest_audit_logs(docs_df(spark, "audit_logs", rows), k=6).orderBy("rank").collect()
    assert out[-1]["audit_id"] == "legacy" and out[-1]["rank"] == 6


def test_pending_alerts_open_statuses_and_names(spark):
    rows = [
        ("x1", {"animal_id": "A1", "status": "pending", "created_at": "2025-02-01 00:00:00",
                "animal_name": "old name"}),
        ("x2", {"animal_id": "A9", "status": "UNREAD", "created_at": "2025-02-02 00:00:00"}),
        ("x3", {"animal_id": "A1", "status": "Pending ", "created_at": "2025-02-03 00:00:00"}),
        ("x4", {"animal_id": "A1", "status": "confirmed", "created_at": "2025-02-04 00:00:00"}),
        ("x5", {"animal_id": "A1", "status": "PENDING", "timestamp": "2025-02-05 00:00:00"}),
    ]
    animal = spark.createDataFrame([("A1", "Lulu", "Panda", "In_Zoo")], SCHEMAS["animal"])
    out = op.pending_alerts(docs_df(spark, "health_alerts", rows), animal).orderBy("rank").collect()
    assert [r["alert_id"] for r in out] == ["x2", "x1", "x5"]
    assert [r["animal_name"] for r in out] == ["", "Lulu", "Lulu"]
    assert out[2]["created_at"] is None


def test_legacy_alert_types_and_values(spark):
    rows = [
        ("l1", {"animal_id": "A1", "input_value": "12.5", "message": "體重異常", "input_by": "E7",
                "status": "unread", "timestamp": "2025-01-01T01:02:03"}),
        ("l2", {"animal_id": "A1", "detected_value": 0, "input_value": 4, "message": "食量偏低"}),
        ("l3", {"animal_id": "A1", "message": "其他"}),
        (None, "[1, 2]"),
    ]
    got = {r["alert_id"]: r for r in op.normalize_alerts(docs_df(spark, "health_alerts", rows)).collect()}
    assert (got["l1"]["alert_type"], got["l1"]["kind"], got["l1"]["detected_value"]) == \
        ("WEIGHT_ANOMALY", "weight", 12.5)
    assert got["l1"]["recorded_by"] == "E7" and got["l1"]["created_at"] is not None
    assert (got["l2"]["alert_type"], got["l2"]["detected_value"]) == ("FEEDING_ANOMALY", 4.0)
    assert got["l3"]["alert_type"] is None and got["l3"]["kind"] is None
    assert got[None]["animal_id"] is None


def test_employee_corrections_keeps_k_per_source(spark, medium):
    out = plans.employee_corrections(spark, medium, k=3)
    counts = out.groupBy("e_id", "source").count().collect()
    assert counts and max(r["count"] for r in counts) <= 3


def test_import_document_backup(spark, odd, tmp_path):
    out = str(tmp_path / "backup")
    counts = {r["collection"]: r for r in plans.import_document_backup(spark, odd, out).collect()}
    again = {r["collection"]: r for r in plans.import_document_backup(spark, odd, out).collect()}
    assert counts == again
    alerts = spark.read.parquet(f"{out}/health_alerts")
    assert alerts.count() == counts["health_alerts"]["documents"]
    assert alerts.where("_id IS NULL").count() == 0
    derived = alerts.where("_id LIKE 'd-%'")
    assert derived.count() == counts["health_alerts"]["derived_ids"]
    assert derived.select("_id").distinct().count() == derived.count()
    assert dict(alerts.dtypes)["created_at"] == "timestamp_ntz"


def test_publish_reports_json(spark, small, tmp_path):
    out = str(tmp_path / "json")
    rows = {r["report"]: r["rows"] for r in plans.publish_reports_json(spark, small, out).collect()}
    assert rows["inventory_report"] == plans.inv.inventory_report(
        plans.read_table(spark, small, "feeds"), plans.read_table(spark, small, "feeding_inventory")).count()
    first = json.loads(open(next(os.path.join(out, "inventory_report", f)
                                 for f in sorted(os.listdir(os.path.join(out, "inventory_report")))
                                 if f.endswith(".json") and os.path.getsize(os.path.join(out, "inventory_report", f)))
                            ).readline())
    assert isinstance(first["current_stock"], str) and first["unit"] == "kg"


def _doc_time(v):
    import datetime as dt
    import re
    if not isinstance(v, str) or not re.match(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$", v):
        return None
    return dt.datetime.fromisoformat(v)


def _corrections(docs, k=20):
    """Every column of the newest entries, from documents read one by one."""
    found = {}
    for _id, collection, raw in set(docs):
        try:
            d = json.loads(raw)
        except ValueError:
            continue
        if not isinstance(d, dict):
            continue

        def value(*names, of=d):
            return next((str(of[n]) for n in names if of.get(n) not in (None, "")), None)
        if collection == "careless_logs":
            created = _doc_time(d.get("created_at"))
            ts = created or _doc_time(d.get("original_timestamp")) or _doc_time(d.get("timestamp"))
            row = value("employee_id"), "careless", _id, ts, value("original_value", "wrong_value"), value("corrected_value")
        elif collection == "audit_logs" and d.get("event_type") == "DATA_CORRECTION":
            change = d.get("change") or {}
            created = ts = _doc_time(d.get("timestamp"))
            row = value("original_creator_id"), "audit", _id, ts, value("old_value", of=change), value("new_value", of=change)
        else:
            continue
        legacy = row[1] == "careless" and created is None
        if row[0]:
            found.setdefault(row[:2], []).append(((legacy, ts is None, -(ts.timestamp() if ts else 0)), row))
    return {key: sorted(rows, key=lambda r: r[0])[:k] for key, rows in found.items()}, {r for rows in found.values() for _, r in rows}


def _same_corrections(spark, docs):
    got = {}
    rows = list(map(tuple, op.employee_corrections(
        *(documents(spark.createDataFrame(docs, SCHEMAS["care_documents"]), c) for c in ("careless_logs", "audit_logs"))).collect()))
    for row in rows:
        got.setdefault(row[:2], []).append(row[3])
    newest, every = _corrections(docs)
    assert set(rows) <= every
    # Entries of equal rank at the cut-off may be either.
    assert {k: sorted(v, key=str) for k, v in got.items()} == {k: sorted((r[3] for _, r in v), key=str) for k, v in newest.items()}


def test_employee_corrections_match_brute_force(spark, medium):
    _same_corrections(spark, [tuple(r) for r in plans.read_table(spark, medium, "care_documents").collect()])


def test_older_careless_entries_come_last(spark):
    def entry(i, **fields):
        return f"d{i}", "careless_logs", json.dumps({"employee_id": "E2", **fields})
    # Made-up entries: 25 of the older form, newer than the five current ones.
    docs = [entry(i, wrong_value=i + 0.5, timestamp=f"2025-06-{i + 1:02} 10:00:00") for i in range(25)]
    docs += [entry(30 + i, original_value=i, corrected_value=2, created_at=f"2025-01-0{i + 1}T10:00:00") for i in range(5)]
    _same_corrections(spark, docs + docs[:3])


def test_outputs_never_replace_folders_written_by_others(spark, small, tmp_path):
    foreign = tmp_path / "backup"
    foreign.mkdir()
    (foreign / "notes.txt").write_text("kept")  # a folder this library did not write
    with pytest.raises(ValueError):
        plans.write_snapshot(spark.range(1), str(foreign))
    assert (foreign / "notes.txt").read_text() == "kept"
    ours = str(tmp_path / "ours")
    plans.write_snapshot(spark.range(3), ours)
    plans.write_snapshot(spark.range(2), ours)
    assert spark.read.parquet(ours).count() == 2


def test_backup_quarantines_exactly_the_non_objects(spark, odd, tmp_path):
    out = str(tmp_path / "backup")
    counts = plans.import_document_backup(spark, odd, out).collect()
    rows = {(r["_id"], r["collection"], r["doc"]) for r in plans.read_table(spark, odd, "care_documents").collect()}

    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    bad = sum(1 for _, _, d in rows if not is_object(d))
    assert spark.read.parquet(f"{out}/quarantine").count() == bad
    assert sum(r["documents"] for r in counts) == len(rows) - bad
