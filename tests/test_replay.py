"""The cross-action replay against a plain sequential simulation of the service's rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import random
import re
import time
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from careops.operators import replay as op
from careops.operators.logs import ALERT_COLUMNS, normalize_alerts
from careops.plans import replay
from careops.sources.tables import read_table

NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
WALL = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$")
OPEN = {"PENDING", "UNREAD", "pending", "unread"}
SKILLS = {"Carnivore", "Penguin", "Endangered"}
TASKS = {f"T00{i}" for i in range(1, 7)}
KNOWN = {"add_feeding", "add_animal_state", "add_inventory_stock", "assign_task", "correct_record",
         "confirm_health_alert", "log_input_warning", "login", "add_employee", "update_employee_status",
         "update_employee_role", "add_employee_skill", "add_diet", "remove_diet"}
READ_ONLY = {"get_inventory_report", "batch_check_anomalies"}


def text(p, k):
    v = p.get(k)
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def nonempty(p, k):
    v = text(p, k)
    return None if v == "" else v


def kg(p, k):
    v = text(p, k)
    if v is None or isinstance(p.get(k), bool):
        return None
    t = v.strip()
    if not NUM.match(t):
        return None
    d = Decimal(t).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 15 else None


def wall(v):
    m = WALL.match(v) if isinstance(v, str) else None
    if not m:
        return None
    try:
        return dt.datetime(*[int(x) for x in m.groups()])
    except ValueError:
        return None


def doc_field(doc, k):
    v = doc.get(k)
    return None if v is None or v == "" else v


def simulate(spark, root):
    """Decisions {request_id: (accepted, reason)} from applying every request in order, and the tables after it."""
    rows = {n: [r.asDict() for r in read_table(spark, root, n).collect()] for n in replay.TABLES}
    employees = {r["e_id"]: dict(r) for r in rows["employee"]}
    skills = {(r["e_id"], r["skill_name"]) for r in rows["employee_skills"]}
    shifts = [(r["e_id"], r["a_id"], r["shift_start"], r["shift_end"]) for r in rows["employee_shift"]]
    animals = {r["a_id"]: r["species"] for r in rows["animal"]}
    species = {r["s_name"]: r["required_skill"] for r in rows["species"]}
    feeds = {r["f_id"] for r in rows["feeds"]}
    diet = {(r["species"], r["f_id"]) for r in rows["animal_diet"]}
    states = {r["record_id"]: dict(r) for r in rows["animal_state_record"]}
    feedings = {r["feeding_id"]: dict(r) for r in rows["feeding_records"]}
    stock, seen = {}, set()
    for r in rows["feeding_inventory"]:
        if r["stock_entry_id"] not in seen:
            seen.add(r["stock_entry_id"])
            stock[r["f_id"]] = stock.get(r["f_id"], Decimal(0)) + r["quantity_delta_kg"]
    max_state = max(int(k) for k in states if k.isdigit())
    max_feed = max(int(k) for k in feedings if k.isdigit())
    alerts, seq = [], 0
    docs = {(r["_id"], r["collection"], r["doc"]) for r in read_table(spark, root, "care_documents").collect()}
    for _id, coll, raw in docs:
        if coll != "health_alerts":
            continue
        try:
            d = json.loads(raw)
        except ValueError:
            d = None
        d = d if isinstance(d, dict) else {}
        seq += 1
        created = doc_field(d, "created_at") or doc_field(d, "timestamp")
        alerts.append({"id": _id, "animal": doc_field(d, "animal_id"), "status": doc_field(d, "status"),
                       "created": created, "exists": True, "seq": seq})

    def permitted(user, a_id, t):
        if user == "E001":
            return None
        if not any(e == user and a == a_id and s <= t <= f for e, a, s, f in shifts):
            return "no_shift"
        sp = animals.get(a_id)
        if sp is None or sp not in species:
            return None
        need = species[sp]
        if need == "General":
            return None
        return None if need is not None and (user, need) in skills else "missing_skill"

    def weight_check(a_id, record_id):
        series = sorted((r for r in states.values() if r["a_id"] == a_id and r["weight"] is not None),
                        key=lambda r: (r["datetime"], int(r["record_id"])))
        idx = [r["record_id"] for r in series].index(record_id)
        prev = series[max(0, idx - 5):idx]
        if len(prev) < 2:
            return False
        base = float(sum(r["weight"] for r in prev)) / len(prev)
        cur = float(series[idx]["weight"])
        return base != 0 and abs((cur - base) / base * 100.0) > 10

    reqs = {r["request_id"]: r for r in read_table(spark, root, "action_requests").collect()}
    out = {}
    for rid in sorted(reqs, key=lambda k: (reqs[k]["received_at"], k)):
        r = reqs[rid]
        action, t = r["action"], r["received_at"]
        try:
            p = json.loads(r["payload"])
        except ValueError:
            p = None
        obj = isinstance(p, dict)
        p = p if obj else {}
        reason = None
        if action in READ_ONLY:
            out[rid] = (True, None)
            continue
        if action not in KNOWN:
            out[rid] = (False, "unknown_action")
            continue
        if not obj:
            out[rid] = (False, "malformed")
            continue
        if action == "add_employee":
            e_id, name = nonempty(p, "e_id"), nonempty(p, "name")
            reason = "missing_field" if e_id is None or name is None else ("duplicate_id" if e_id in employees else None)
            if reason is None:
                employees[e_id] = {"e_id": e_id, "status": "active", "password_hash": text(p, "password_hash")}
        elif action in ("update_employee_status", "update_employee_role"):
            key = "status" if action == "update_employee_status" else "role"
            allowed = {"active", "inactive"} if key == "status" else {"Admin", "User"}
            e_id, v = text(p, "e_id"), text(p, key)
            reason = "bad_value" if v not in allowed else ("unknown_employee" if e_id not in employees else None)
            if reason is None:
                employees[e_id][key] = v
        elif action == "login":
            e = employees.get(text(p, "e_id"))
            pw = nonempty(p, "password")
            if e is None:
                reason = "unknown_employee"
            elif e.get("status") != "active":
                reason = "inactive"
            elif pw is None:
                reason = "no_credential"
            elif e.get("password_hash") is None or hashlib.sha256(pw.encode()).hexdigest() != e["password_hash"]:
                reason = "wrong_password"
        elif action == "add_employee_skill":
            e_id, skill = nonempty(p, "target_e_id"), nonempty(p, "skill_name")
            if e_id is None or skill is None:
                reason = "missing_field"
            elif skill not in SKILLS:
                reason = "bad_skill"
            elif e_id not in employees:
                reason = "unknown_employee"
            elif (e_id, skill) in skills:
                reason = "already_held"
            else:
                skills.add((e_id, skill))
        elif action == "assign_task":
            e_id, t_id, a_id = text(p, "e_id"), text(p, "t_id"), nonempty(p, "a_id")
            start, end = wall(text(p, "start_time")), wall(text(p, "end_time"))
            sp = animals.get(a_id) if a_id is not None else None
            need_row = a_id is not None and sp is not None and sp in species
            need = species.get(sp) if need_row else None
            if start is None or end is None:
                reason = "bad_time"
            elif end <= start:
                reason = "end_before_start"
            elif t_id not in TASKS:
                reason = "unknown_task"
            elif e_id not in employees:
                reason = "unknown_employee"
            elif need_row and need != "General" and (need is None or (e_id, need) not in skills):
                reason = "missing_skill"
            elif a_id is not None and a_id not in animals:
                reason = "unknown_animal"
            else:
                shifts.append((e_id, a_id, start, end))
        elif action == "add_animal_state":
            w, user, a_id = kg(p, "weight"), text(p, "user_id"), text(p, "a_id")
            reason = ("not_numeric" if w is None else "not_positive" if w <= 0 else permitted(user, a_id, t)
                      or ("unknown_animal" if a_id not in animals else None))
            if reason is None:
                max_state += 1
                states[str(max_state)] = {"record_id": str(max_state), "a_id": a_id, "weight": w, "datetime": t}
                if weight_check(a_id, str(max_state)):
                    seq += 1
                    new_id = hashlib.sha256(f"weight_anomaly|{max_state}".encode()).hexdigest()[:24]
                    alerts.append({"id": new_id, "animal": a_id, "status": "pending",
                                   "created": t.isoformat(sep=" "), "exists": True, "seq": seq})
        elif action == "add_inventory_stock":
            a, f_id = kg(p, "amount"), text(p, "f_id")
            reason = "not_numeric" if a is None else "not_positive" if a <= 0 else (
                "unknown_feed" if f_id not in feeds else None)
            if reason is None:
                stock[f_id] = stock.get(f_id, Decimal(0)) + a
        elif action == "add_feeding":
            a, user, a_id, f_id = kg(p, "amount"), text(p, "user_id"), text(p, "a_id"), text(p, "f_id")
            reason = ("not_numeric" if a is None else "not_positive" if a <= 0 else permitted(user, a_id, t)
                      or ("unknown_animal" if a_id not in animals else None))
            if reason is None:
                if stock.get(f_id, Decimal(0)) >= a:
                    stock[f_id] = stock.get(f_id, Decimal(0)) - a
                    max_feed += 1
                    feedings[str(max_feed)] = {"feeding_id": str(max_feed), "a_id": a_id, "f_id": f_id,
                                               "feeding_amount_kg": a}
                else:
                    reason = "insufficient_stock"
        elif action == "correct_record":
            table, rec, col, raw = text(p, "table"), text(p, "record_id"), text(p, "col_name"), p.get("new_val")
            allowed = (table, col) in {("feeding_records", "feeding_amount_kg"), ("feeding_records", "f_id"),
                                       ("animal_state_record", "weight")}
            numeric = col in ("feeding_amount_kg", "weight")
            v = kg(p, "new_val") if numeric else text(p, "new_val")
            store = feedings if table == "feeding_records" else states
            if not allowed:
                reason = "bad_field"
            elif numeric and v is None:
                reason = "not_numeric"
            elif numeric and v < 0:
                reason = "negative"
            elif col == "f_id" and (raw is None or text(p, "new_val") not in feeds):
                reason = "unknown_feed"
            elif rec not in store:
                reason = "unknown_record"
            else:
                store[rec][col] = v
                if col == "weight":
                    live = [x for x in alerts if x["exists"] and x["animal"] == store[rec]["a_id"]
                            and x["status"] in OPEN]
                    if live:
                        min(live, key=lambda x: (x["created"] is None, x["created"] or "", x["id"] is None,
                                                 x["id"] or "", x["seq"]))["exists"] = False
        elif action == "confirm_health_alert":
            live = [x for x in alerts if x["exists"] and x["id"] is not None and x["id"] == text(p, "alert_id")]
            decision = text(p, "status")
            if not live:
                reason = "unknown_alert"
            elif decision not in ("CONFIRMED", "INPUT_ERROR"):
                reason = "bad_decision"
            else:
                for x in live:
                    if decision == "CONFIRMED":
                        x["status"] = "CONFIRMED"
                    else:
                        x["exists"] = False
        elif action == "log_input_warning":
            if p.get("confirmed") is True:
                seq += 1
                alerts.append({"id": f"warning-{rid}", "animal": text(p, "animal_id"), "status": "pending",
                               "created": t.isoformat(sep=" "), "exists": True, "seq": seq})
        elif action in ("add_diet", "remove_diet"):
            pair = (text(p, "species"), text(p, "f_id"))
            if action == "add_diet":
                reason = ("unknown_species" if pair[0] not in species else "unknown_feed" if pair[1] not in feeds
                          else "duplicate_pair" if pair in diet else None)
                if reason is None:
                    diet.add(pair)
            else:
                reason = "absent_pair" if pair not in diet else None
                if reason is None:
                    diet.discard(pair)
        out[rid] = (reason is None, reason)
    return out, {
        "health_alerts": Counter((a["id"], a["animal"], a["status"]) for a in alerts if a["exists"]),
        "animal_state_record": Counter((k, r["a_id"], r["weight"]) for k, r in states.items()),
        "feeding_records": Counter((k, r["f_id"], r["feeding_amount_kg"]) for k, r in feedings.items()),
        "animal_diet": Counter(diet)}


COMPARED = {"health_alerts": ("alert_id", "animal_id", "status"), "animal_state_record": ("record_id", "a_id", "weight"),
            "feeding_records": ("feeding_id", "f_id", "feeding_amount_kg"), "animal_diet": ("species", "f_id")}


def check_tables(spark, out, want):
    for table, columns in COMPARED.items():
        got = Counter(tuple(r) for r in spark.read.parquet(f"{out}/{table}").select(*columns).collect())
        assert got == want[table], (table, list((got - want[table]).items())[:5], list((want[table] - got).items())[:5])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_replay_matches_sequential_simulation(spark, data_dir, folder, tmp_path):
    root = os.path.join(data_dir, folder)
    got = {r["request_id"]: (r["accepted"], r["reason"]) for r in
           replay.replay_requests(spark, root, str(tmp_path / "replay")).collect()}
    want, tables = simulate(spark, root)
    assert set(got) == set(want)
    diff = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not diff, dict(list(diff.items())[:10])
    check_tables(spark, str(tmp_path / "replay"), tables)
    # Alerts that were there before keep everything but their status and confirmation.
    fields = [c for c in ALERT_COLUMNS if c not in ("status", "confirmed_at")]
    before = normalize_alerts(replay.replay_tables(spark, root)["alert_docs"])
    after = spark.read.parquet(str(tmp_path / "replay/health_alerts")).join(before.select("alert_id").distinct(), "alert_id")
    assert after.select(*fields).exceptAll(before.select(*fields)).isEmpty()


def test_weights_filled_in_by_corrections_count_for_later_checks(spark, data_dir, tmp_path):
    """Made-up log: most records lose their weight, some get one back by correction, between weighings of their animals."""
    source, root = os.path.join(data_dir, "sf0.001"), tmp_path / "tables"
    for name in (*replay.TABLES, "care_documents"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "animal_state_record":
            states = table = table.withColumn("weight", F.when(F.xxhash64("record_id") % 4 == 0, F.col("weight")))
        table.write.parquet(f"{root}/{name}.parquet")
    newest = Window.partitionBy("a_id").orderBy(F.desc("datetime"), F.desc("record_id"))
    recent = states.dropDuplicates(["record_id"]).withColumn("n", F.row_number().over(newest)).where("n <= 12")
    rnd, start = random.Random(4), dt.datetime(2030, 1, 1)
    by_animal = {}
    for r in recent.orderBy("record_id").collect():
        by_animal.setdefault(r["a_id"], []).append(r)
    rows = []
    for a_id, records in list(by_animal.items())[:25]:
        blank = [r["record_id"] for r in records if r["weight"] is None]
        for _ in range(14):
            weight = str(rnd.choice([80, 100, 100, 125]))
            if blank and rnd.random() < 0.6:
                action, payload = "correct_record", {"user_id": "E001", "table": "animal_state_record", "col_name": "weight",
                                                     "record_id": rnd.choice(blank), "new_val": weight}
            else:
                action, payload = "add_animal_state", {"user_id": "E001", "a_id": a_id, "weight": weight}
            rows.append((len(rows), start + dt.timedelta(minutes=7 * len(rows)), action, json.dumps(payload)))
    log = spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, action string, payload string")
    log.write.parquet(f"{root}/action_requests.parquet")
    replay.replay_requests(spark, str(root), str(tmp_path / "replay"))
    _, tables = simulate(spark, str(root))
    check_tables(spark, str(tmp_path / "replay"), tables)
    raised = spark.read.parquet(str(tmp_path / "replay/health_alert_log")).count()
    assert raised > 20
    replay.replay_requests(spark, str(root), str(tmp_path / "replay"))
    assert spark.read.parquet(str(tmp_path / "replay/health_alert_log")).count() == raised


def test_replay_rerun_gives_same_tables_and_ids(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    first, second = str(tmp_path / "one"), str(tmp_path / "two")
    replay.replay_requests(spark, root, first)
    replay.replay_requests(spark, root, second)
    for table in ("decisions", "feeding_inventory", "feeding_records", "animal_state_record", "employee_shift",
                  "employee_skills", "health_alerts"):
        a = {tuple(r) for r in spark.read.parquet(f"{first}/{table}").collect()}
        b = {tuple(r) for r in spark.read.parquet(f"{second}/{table}").collect()}
        assert a == b, table
    ledger = spark.read.parquet(f"{first}/feeding_inventory")
    assert ledger.select("stock_entry_id").distinct().count() == ledger.dropDuplicates().count()


def test_many_alerts_of_one_animal():
    # Made up for the test: each decision and each corrected weight meets all alerts of its animal.
    n, start = 30_000, pd.Timestamp("2025-11-01")
    columns = [c.split(" ")[0] for c in op.ALERT_EVENT_SCHEMA.split(", ")]
    made = [{"etype": "init", "alert_id": f"a{i:05}", "status": "pending", "created_at": start + pd.Timedelta(minutes=i),
             "alert_type": "weight_anomaly"} for i in range(n)]
    triage = [{"etype": "triage", "request_id": i, "alert_id": f"a{2 * i:05}", "decision": "INPUT_ERROR"} for i in range(n // 2)]
    retract = [{"etype": "retract", "request_id": n + i} for i in range(n // 3)]
    events = pd.DataFrame([{"animal_id": "A1"} | e for e in made + triage + retract], columns=columns).astype(object)
    events = events.where(events.notna(), None)
    began = time.monotonic()
    out = pd.concat(op._fold_alerts(iter([events])))
    assert time.monotonic() - began < 15
    assert out[out.etype == "triage"].accepted.all()
    # Odd alerts are left by the decisions; corrections then take the oldest of them, one each.
    odd = [f"a{i:05}" for i in range(1, n, 2)]
    assert list(out[out.etype == "retract"].alert_id) == odd[:n // 3]
    assert list(out[out.etype == "final"].alert_id) == odd[n // 3:]
