"""Jobs applying change requests to code lists, staff, records and alerts, writing next snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.operators import changes as op
from careops.operators.logs import normalize_alerts
from careops.session import output_root
from careops.sources.documents import documents, with_ids
from careops.sources.requests import parsed_requests
from careops.sources.sinks import append_log, write_snapshot
from careops.sources.tables import read_table


def _requests(spark: SparkSession, root: str, action: str) -> DataFrame:
    return parsed_requests(read_table(spark, root, "action_requests"), action)


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out or f"{output_root(spark)}/{name}"


def _store(spark: SparkSession, decisions: DataFrame, out: str) -> DataFrame:
    write_snapshot(decisions, f"{out}/decisions")
    stored = spark.read.parquet(f"{out}/decisions")
    write_snapshot(stored.where("NOT accepted"), f"{out}/rejected")
    return stored


def add_diets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add permitted species and feed pairs; writes the next diet table."""
    out = _out(spark, "add_diets", out)
    diet = read_table(spark, root, "animal_diet")
    d = _store(spark, op.add_diets(_requests(spark, root, "add_diet"), read_table(spark, root, "species"),
                                   read_table(spark, root, "feeds"), diet), out)
    write_snapshot(op.next_diet(diet, d, d.limit(0)), f"{out}/animal_diet")
    return d


def remove_diets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove species and feed pairs; writes the next diet table."""
    out = _out(spark, "remove_diets", out)
    diet = read_table(spark, root, "animal_diet")
    d = _store(spark, op.remove_diets(_requests(spark, root, "remove_diet"), diet), out)
    write_snapshot(op.next_diet(diet, d.limit(0), d), f"{out}/animal_diet")
    return d


def grant_skills(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Grant certificates; appends accepted grants to the next employee_skills table."""
    out = _out(spark, "grant_skills", out)
    skills = read_table(spark, root, "employee_skills")
    d = _store(spark, op.grant_skills(_requests(spark, root, "add_employee_skill"),
                                      read_table(spark, root, "employee"), skills), out)
    write_snapshot(skills.unionByName(d.where("accepted").select("skill_id", "e_id", "skill_name")),
                   f"{out}/employee_skills")
    return d.select("request_id", "e_id", "skill_name", "accepted", "reason", "skill_id")


def add_employees(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add staff as active employees; writes the next employee table."""
    out = _out(spark, "add_employees", out)
    employee = read_table(spark, root, "employee")
    d = _store(spark, op.add_employees(_requests(spark, root, "add_employee"), employee), out)
    write_snapshot(op.next_employees_after_adds(employee, d), f"{out}/employee")
    return d.select("request_id", "accepted", "reason", "e_id", "role", "sex")


def _set_field(spark: SparkSession, root: str, out: str | None, action: str, name: str,
               allowed: tuple[str, ...]) -> DataFrame:
    out = _out(spark, action, out)
    employee = read_table(spark, root, "employee")
    d = _store(spark, op.set_employee_field(_requests(spark, root, action), employee, name, allowed), out)
    write_snapshot(op.apply_last(employee, d, name), f"{out}/employee")
    return d.select("request_id", "e_id", name, "accepted", "reason")


def update_employee_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply staff status changes; writes the next employee table."""
    return _set_field(spark, root, out, "update_employee_status", "status", ("active", "inactive"))


def update_employee_role(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply staff role changes; writes the next employee table."""
    return _set_field(spark, root, out, "update_employee_role", "role", ("Admin", "User"))


def correct_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply field corrections in order.

    Writes corrected snapshots of both record tables, appends one audit
    document per accepted change, and for each accepted weight correction
    removes the animal's oldest open alert (``<out>/health_alerts``) and logs
    a careless entry.
    """
    out = _out(spark, "correct_records", out)
    feedings = read_table(spark, root, "feeding_records")
    states = read_table(spark, root, "animal_state_record")
    d = _store(spark, op.correct_records(_requests(spark, root, "correct_record"), feedings, states,
                                         read_table(spark, root, "feeds")), out)
    write_snapshot(op.corrected_snapshot(feedings, d, "feeding_records", "feeding_id",
                                         {"feeding_amount_kg": "decimal(18,3)", "f_id": "string"}),
                   f"{out}/feeding_records")
    write_snapshot(op.corrected_snapshot(states, d, "animal_state_record", "record_id",
                                         {"weight": "decimal(18,3)"}), f"{out}/animal_state_record")
    append_log(spark, op.correction_audits(d), f"{out}/audit_log", "_id", "corrections")
    alerts = normalize_alerts(with_ids(documents(read_table(spark, root, "care_documents"), "health_alerts")))
    retracted = op.retract_alerts(d, alerts)
    write_snapshot(retracted, f"{out}/retractions")
    stored = spark.read.parquet(f"{out}/retractions")
    write_snapshot(alerts.join(stored.select("alert_id"), "alert_id", "left_anti"), f"{out}/health_alerts")
    careless = stored.withColumn("careless_id", F.concat(F.lit("retract-"), F.col("alert_id")))
    append_log(spark, careless.drop("alert_id"), f"{out}/careless_log", "careless_id", "corrections")
    return d.select("request_id", "accepted", "reason", "table", "record_id", "field", "old_value", "new_value",
                    "original_creator")


def retract_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts accepted weight corrections retract, each with the careless entry it logs."""
    feedings = read_table(spark, root, "feeding_records")
    states = read_table(spark, root, "animal_state_record")
    d = op.correct_records(_requests(spark, root, "correct_record"), feedings, states,
                           read_table(spark, root, "feeds"))
    alerts = normalize_alerts(with_ids(documents(read_table(spark, root, "care_documents"), "health_alerts")))
    return op.retract_alerts(d, alerts)


def triage_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Confirm alerts or drop them as input errors with a careless entry; writes the next alert table."""
    out = _out(spark, "triage_alerts", out)
    docs = documents(read_table(spark, root, "care_documents"), "health_alerts")
    d = _store(spark, op.triage_alerts(_requests(spark, root, "confirm_health_alert"), docs), out)
    alerts = normalize_alerts(docs)
    write_snapshot(op.next_alerts(alerts, d), f"{out}/health_alerts")
    dropped = d.where(F.col("careless_employee").isNotNull())
    info = (alerts.where(F.col("alert_id").isNotNull()).groupBy("alert_id")
            .agg(F.min("animal_id").alias("animal_id"), F.min("alert_type").alias("alert_type"),
                 F.min("detected_value").alias("original_value")))
    careless = dropped.join(info, "alert_id", "left").select(
        F.concat(F.lit("triage-"), F.col("request_id").cast("string")).alias("careless_id"),
        F.col("careless_employee").alias("employee_id"), "animal_id",
        F.when(F.lower("alert_type").contains("weight"), F.lit("weighing")).otherwise(F.lit("feeding"))
        .alias("record_type"), "original_value", F.col("received_at").alias("created_at"))
    append_log(spark, careless, f"{out}/careless_log", "careless_id", "triage")
    return d.select("request_id", "alert_id", "decision", "accepted", "reason", "careless_employee")


def refresh_roster(spark: SparkSession, root: str, start_day: str | date = "2025-12-01", days: int = 7,
                   out: str | None = None) -> DataFrame:
    """Replace generated roster shifts for a run of days; writes the next roster and the count added."""
    out = _out(spark, "refresh_roster", out)
    nxt = op.refresh_roster(spark, read_table(spark, root, "employee_shift"), start_day=start_day, days=days)
    write_snapshot(nxt, f"{out}/employee_shift")
    stored = spark.read.parquet(f"{out}/employee_shift")
    added = len(op.ROSTER_TEMPLATE) * days
    write_snapshot(spark.createDataFrame([(added,)], "shifts_added bigint"), f"{out}/report")
    return stored


# Reference SQL (DuckDB).
_OBJ = "coalesce(json_type(payload) = 'OBJECT', FALSE)"


def _req(action: str) -> str:
    return (f"(SELECT request_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS payload "
            f"FROM (SELECT DISTINCT * FROM action_requests) WHERE action = '{action}')")


def _first(keys: str, eligible: str) -> str:
    return (f"coalesce({eligible}, FALSE) AND (received_at, request_id) = min((received_at, request_id)) "
            f"FILTER (WHERE coalesce({eligible}, FALSE)) OVER (PARTITION BY {keys})")


ADD_DIETS_SQL = f"""
WITH r AS (SELECT request_id, received_at, {_OBJ} AS obj, payload ->> '$.species' AS species,
                  payload ->> '$.f_id' AS f_id FROM {_req('add_diet')}),
j AS (SELECT r.*, EXISTS (SELECT 1 FROM species s WHERE s.s_name = r.species) AS sp,
             EXISTS (SELECT 1 FROM feeds f WHERE f.f_id = r.f_id) AS fd,
             EXISTS (SELECT 1 FROM animal_diet d WHERE d.species = r.species AND d.f_id = r.f_id) AS have FROM r),
k AS (SELECT *, {_first('species, f_id', 'obj AND sp AND fd AND NOT have')} AS first FROM j)
SELECT request_id, species, f_id, reason IS NULL AS accepted, reason FROM (
  SELECT *, CASE WHEN NOT obj THEN 'malformed' WHEN NOT sp THEN 'unknown_species' WHEN NOT fd THEN 'unknown_feed'
                 WHEN NOT first THEN 'duplicate_pair' END AS reason FROM k)
"""
REMOVE_DIETS_SQL = f"""
WITH r AS (SELECT request_id, received_at, {_OBJ} AS obj, payload ->> '$.species' AS species,
                  payload ->> '$.f_id' AS f_id FROM {_req('remove_diet')}),
j AS (SELECT r.*, EXISTS (SELECT 1 FROM animal_diet d WHERE d.species = r.species AND d.f_id = r.f_id) AS have FROM r),
k AS (SELECT *, {_first('species, f_id', 'obj AND have')} AS first FROM j)
SELECT request_id, species, f_id, reason IS NULL AS accepted, reason FROM (
  SELECT *, CASE WHEN NOT obj THEN 'malformed' WHEN NOT first THEN 'absent_pair' END AS reason FROM k)
"""
ADD_EMPLOYEES_SQL = f"""
WITH r AS (SELECT request_id, received_at, {_OBJ} AS obj, nullif(payload ->> '$.e_id', '') AS e_id,
                  payload ->> '$.e_id' AS e_given, nullif(payload ->> '$.name', '') AS nm, coalesce(nullif(payload ->> '$.role', ''), 'User') AS rl,
                  coalesce(nullif(payload ->> '$.sex', ''), 'M') AS sx FROM {_req('add_employee')}),
j AS (SELECT r.*, EXISTS (SELECT 1 FROM employee e WHERE e.e_id = r.e_id) AS have FROM r),
k AS (SELECT *, {_first('e_id', 'obj AND e_id IS NOT NULL AND nm IS NOT NULL AND NOT have')} AS first FROM j),
d AS (SELECT *, CASE WHEN NOT obj THEN 'malformed' WHEN e_id IS NULL OR nm IS NULL THEN 'missing_field'
                     WHEN NOT first THEN 'duplicate_id' END AS reason FROM k)
SELECT request_id, reason IS NULL AS accepted, reason, e_given AS e_id, CASE WHEN reason IS NULL THEN rl END AS role,
       CASE WHEN reason IS NULL THEN sx END AS sex FROM d
"""


def _set_sql(action: str, name: str, allowed: tuple[str, ...]) -> str:
    vals = ", ".join(f"'{v}'" for v in allowed)
    return f"""
WITH r AS (SELECT request_id, {_OBJ} AS obj, payload ->> '$.e_id' AS e_id, payload ->> '$.{name}' AS {name}
           FROM {_req(action)})
SELECT request_id, e_id, {name}, reason IS NULL AS accepted, reason FROM (
  SELECT r.*, CASE WHEN NOT obj THEN 'malformed' WHEN {name} IS NULL OR {name} NOT IN ({vals}) THEN 'bad_value'
                   WHEN NOT EXISTS (SELECT 1 FROM employee e WHERE e.e_id = r.e_id) THEN 'unknown_employee'
              END AS reason FROM r)
"""


UPDATE_EMPLOYEE_STATUS_SQL = _set_sql("update_employee_status", "status", ("active", "inactive"))
UPDATE_EMPLOYEE_ROLE_SQL = _set_sql("update_employee_role", "role", ("Admin", "User"))

GRANT_SKILLS_SQL = f"""
WITH r AS (SELECT request_id, received_at, {_OBJ} AS obj, nullif(payload ->> '$.target_e_id', '') AS e_id,
                  nullif(payload ->> '$.skill_name', '') AS skill_name, payload ->> '$.target_e_id' AS e_given,
                  payload ->> '$.skill_name' AS skill_given FROM {_req('add_employee_skill')}),
j AS (SELECT r.*, EXISTS (SELECT 1 FROM employee e WHERE e.e_id = r.e_id) AS staff,
             EXISTS (SELECT 1 FROM employee_skills k WHERE k.e_id = r.e_id AND k.skill_name = r.skill_name) AS held FROM r),
k AS (SELECT *, {_first('e_id, skill_name', "obj AND e_id IS NOT NULL AND skill_name IN ('Carnivore', 'Penguin', 'Endangered') AND staff AND NOT held")} AS first FROM j),
d AS (SELECT *, CASE WHEN NOT obj THEN 'malformed' WHEN e_id IS NULL OR skill_name IS NULL THEN 'missing_field'
                     WHEN skill_name NOT IN ('Carnivore', 'Penguin', 'Endangered') THEN 'bad_skill'
                     WHEN NOT staff THEN 'unknown_employee' WHEN NOT first THEN 'already_held' END AS reason FROM k)
SELECT request_id, e_given AS e_id, skill_given AS skill_name, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(skill_id), 0) FROM employee_skills)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY received_at, request_id) END AS skill_id
FROM d
"""

TRIAGE_ALERTS_SQL = f"""
WITH r AS (SELECT request_id, received_at, {_OBJ} AS obj, payload ->> '$.alert_id' AS alert_id,
                  payload ->> '$.status' AS decision FROM {_req('confirm_health_alert')}),
a AS (SELECT _id AS alert_id, min(coalesce(nullif(CASE WHEN json_valid(doc) THEN doc ->> '$.recorded_by' END, ''),
                                            nullif(CASE WHEN json_valid(doc) THEN doc ->> '$.input_by' END, ''),
                                            'UNKNOWN')) AS who
      FROM (SELECT DISTINCT * FROM care_documents WHERE collection = 'health_alerts' AND _id IS NOT NULL) GROUP BY _id),
j AS (SELECT r.*, a.who, a.alert_id IS NOT NULL AS ex FROM r LEFT JOIN a USING (alert_id)),
g AS (SELECT alert_id, min((received_at, request_id)) AS gone FROM j WHERE obj AND ex AND decision = 'INPUT_ERROR'
      GROUP BY alert_id),
d AS (SELECT j.*, CASE WHEN NOT obj THEN 'malformed'
                       WHEN NOT ex OR (g.gone IS NOT NULL AND (received_at, request_id) > g.gone) THEN 'unknown_alert'
                       WHEN decision IS NULL OR decision NOT IN ('CONFIRMED', 'INPUT_ERROR') THEN 'bad_decision'
                  END AS reason FROM j LEFT JOIN g USING (alert_id))
SELECT request_id, alert_id, decision, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL AND decision = 'INPUT_ERROR' THEN who END AS careless_employee FROM d
"""

_NUM = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
CORRECT_RECORDS_SQL = f"""
WITH r AS (SELECT request_id, received_at, {_OBJ} AS obj, payload ->> '$.table' AS tbl,
                  payload ->> '$.record_id' AS record_id, payload ->> '$.col_name' AS field,
                  payload ->> '$.new_val' AS raw FROM {_req('correct_record')}),
rec AS (SELECT DISTINCT 'feeding_records' AS tbl, feeding_id AS record_id, fed_by AS creator,
               feeding_amount_kg::VARCHAR AS amt, f_id AS fid, NULL::VARCHAR AS wt FROM feeding_records
        UNION ALL SELECT DISTINCT 'animal_state_record', record_id, recorded_by, NULL, NULL, weight::VARCHAR
        FROM animal_state_record),
j AS (SELECT r.*, rec.creator, rec.amt, rec.fid, rec.wt, rec.record_id IS NOT NULL AS ex,
             CASE WHEN regexp_matches(trim(raw), '{_NUM}') THEN
                  TRY_CAST(round(TRY_CAST(trim(raw) AS DECIMAL(38,10)), 3) AS DECIMAL(18,3)) END AS num,
             field IN ('feeding_amount_kg', 'weight') AS numeric
      FROM r LEFT JOIN rec ON rec.tbl = r.tbl AND rec.record_id = r.record_id),
d AS (SELECT *, CASE WHEN NOT obj THEN 'malformed'
                     WHEN NOT coalesce((tbl = 'feeding_records' AND field IN ('feeding_amount_kg', 'f_id'))
                                       OR (tbl = 'animal_state_record' AND field = 'weight'), FALSE) THEN 'bad_field'
                     WHEN numeric AND num IS NULL THEN 'not_numeric' WHEN numeric AND num < 0 THEN 'negative'
                     WHEN field = 'f_id' AND (raw IS NULL OR raw NOT IN (SELECT f_id FROM feeds)) THEN 'unknown_feed'
                     WHEN NOT ex THEN 'unknown_record' END AS reason,
             CASE WHEN numeric THEN num::VARCHAR ELSE raw END AS nv,
             CASE field WHEN 'feeding_amount_kg' THEN amt WHEN 'f_id' THEN fid ELSE wt END AS orig FROM j),
c AS (SELECT *, coalesce(lag(nv) OVER (PARTITION BY tbl, record_id, field ORDER BY received_at, request_id), orig) AS ov
      FROM d WHERE reason IS NULL)
SELECT request_id, TRUE AS accepted, NULL AS reason, tbl AS "table", record_id, field, ov AS old_value,
       nv AS new_value, creator AS original_creator FROM c
UNION ALL
SELECT request_id, FALSE, reason, tbl, record_id, field, NULL, NULL, NULL FROM d WHERE reason IS NOT NULL
"""
