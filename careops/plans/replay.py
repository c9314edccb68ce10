"""The replay job: apply every write request of the log to the current tables, across all actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.operators import changes as ch
from careops.operators import replay as op
from careops.operators.logs import ALERT_COLUMNS, alert_kind
from careops.plans.ingest import job_folder
from careops.sources.documents import documents
from careops.sources.requests import parsed_requests
from careops.sources.sinks import append_alerts, append_log, write_snapshot
from careops.sources.tables import read_table

TABLES = ("animal", "species", "feeds", "animal_diet", "employee", "employee_skills", "employee_shift",
          "animal_state_record", "feeding_records", "feeding_inventory")


def replay_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    tables = {n: read_table(spark, root, n) for n in TABLES}
    tables["alert_docs"] = documents(read_table(spark, root, "care_documents"), "health_alerts")
    return tables


def replay_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decisions for every request (request_id, action, accepted, reason); writes the next tables and logs.

    Tables under ``out``: decisions, rejected, employee, employee_skills,
    employee_shift, animal_diet, animal_state_record, feeding_records,
    feeding_inventory, health_alerts. Logs there only grow: health_alert_log (alerts
    that requests raised), careless_log, audit_log, login_log. A rerun on the same
    input writes the same tables and IDs and adds nothing to the logs.
    """
    out = job_folder(spark, "replay_requests", root, out)
    tables = replay_tables(spark, root)
    r = op.replay(parsed_requests(read_table(spark, root, "action_requests")), tables)
    write_snapshot(r["decisions"], f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    write_snapshot(decisions.where("NOT accepted"), f"{out}/rejected")

    staff, shifts, records, corrections = r["staff"], r["shifts"], r["records"], r["corrections"]
    employees = (tables["employee"].unionByName(staff["new_employees"].select(
        "e_id", "e_name", "role", F.lit("active").alias("status"), "password_hash", "sex")))
    for name, changes in (("status", staff["status_changes"]), ("role", staff["role_changes"])):
        last = changes.groupBy("e_id").agg(F.max_by("value", F.struct("received_at", "request_id")).alias("_v"))
        employees = (employees.join(last, "e_id", "left").withColumn(name, F.coalesce("_v", F.col(name)))
                     .drop("_v").select(*tables["employee"].columns))
    write_snapshot(employees, f"{out}/employee")
    write_snapshot(tables["employee_skills"].unionByName(staff["new_skills"].drop("_from")), f"{out}/employee_skills")
    write_snapshot(shifts["all_shifts"].drop("_from"), f"{out}/employee_shift")
    write_snapshot(r["diets"]["next_diet"], f"{out}/animal_diet")

    states = tables["animal_state_record"].unionByName(records["new_states"].drop("_from"))
    write_snapshot(ch.corrected_snapshot(states, corrections, "animal_state_record", "record_id",
                                         {"weight": "decimal(18,3)"}), f"{out}/animal_state_record")
    feedings = tables["feeding_records"].unionByName(records["new_feedings"].drop("_from"))
    write_snapshot(ch.corrected_snapshot(feedings, corrections, "feeding_records", "feeding_id",
                                         {"feeding_amount_kg": "decimal(18,3)", "f_id": "string"}),
                   f"{out}/feeding_records")
    write_snapshot(tables["feeding_inventory"].unionByName(records["new_ledger"]), f"{out}/feeding_inventory")

    alerts = r["alerts"]
    write_snapshot(alerts["alerts"].withColumnsRenamed({"alert_kind": "kind", "employee_id": "recorded_by"})
                   .select(*ALERT_COLUMNS), f"{out}/health_alerts")
    for raised in (r["weight_alerts"], r["warning_alerts"]):
        append_alerts(spark, raised.withColumn("status", F.lit("pending")).withColumn("kind", alert_kind(F.col("alert_type"))),
                      f"{out}/health_alert_log", "replay")
    append_log(spark, alerts["careless"].select(
        F.concat(F.lit("replay-"), F.col("etype"), F.lit("-"), F.col("request_id").cast("string")).alias("careless_id"),
        "employee_id", "animal_id", "record_type", "original_value", "corrected_value", "corrected_by",
        F.col("at").alias("created_at")), f"{out}/careless_log", "careless_id", "replay")
    append_log(spark, ch.correction_audits(corrections), f"{out}/audit_log", "_id", "replay")
    append_log(spark, staff["login_entries"].withColumn("log_id", F.concat(F.lit("login-"), F.col("request_id").cast("string"))),
               f"{out}/login_log", "log_id", "replay")
    return decisions
