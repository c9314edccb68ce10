"""Jobs applying write requests: restocks, weighings, feedings and shift assignments.

Every job keeps a home folder in which its decisions add up. A run decides only
requests that no earlier run has decided, against the tables as those runs left
them (``current_table``), and numbers new rows on from there. Its decisions are
published in one step, and every table that it adds to is read from them, so a
feeding and its ledger debit appear together or not at all. Running a log again
changes nothing and returns the same decisions.

The home folder is ``out``, or else one folder per job and tables folder. To apply
the next log to the same tables, name its folder in ``log``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.operators import access
from careops.operators import anomaly as anomaly_op
from careops.operators import ingest as op
from careops.session import output_root
from careops.sources.requests import field, parsed_requests
from careops.sources.sinks import append_alerts, publish, published, write_snapshot
from careops.sources.tables import read_table

KG = "decimal(18,3)"


def _requests(spark: SparkSession, root: str, action: str) -> DataFrame:
    return parsed_requests(read_table(spark, root, "action_requests"), action)


def _dims(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in ("employee_shift", "animal", "species", "employee_skills")]


def job_folder(spark: SparkSession, job: str, root: str, out: str | None) -> str:
    return out or f"{output_root(spark)}/{job}/{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"


def _ledger_rows(decisions: DataFrame) -> DataFrame:
    """Ledger entries of accepted feedings and restocks. Restocks that only feedings counted have no number of their own."""
    fed = F.col("feeding_id").isNotNull()
    return decisions.select(
        F.coalesce("stock_entry_id", F.concat(F.lit("request-"), F.col("request_id").cast("string"))).alias("stock_entry_id"), "f_id",
        F.when(fed, -F.col("amount")).otherwise(F.col("amount")).cast(KG).alias("quantity_delta_kg"),
        F.col("received_at").alias("datetime"), F.when(fed, "feeding").otherwise("purchase").alias("reason"), "feeding_id")


# How accepted decisions read as rows of the tables they add to.
ADDED_ROWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "animal_state_record": lambda d: d.select("record_id", "a_id", "weight", F.col("received_at").alias("datetime"),
                                              F.col("user_id").alias("recorded_by"), "state_id"),
    "feeding_records": lambda d: d.where("feeding_id IS NOT NULL").select(
        "feeding_id", "a_id", "f_id", F.col("amount").alias("feeding_amount_kg"), F.col("received_at").alias("feed_date"),
        F.col("user_id").alias("fed_by")),
    "feeding_inventory": _ledger_rows,
    "employee_shift": lambda d: d.select("shift_id", "e_id", "t_id", "shift_start", "shift_end", "a_id"),
}


def current_table(spark: SparkSession, root: str, name: str, home: str) -> DataFrame:
    """Table ``name`` with the rows that all runs of the job with this home folder have added."""
    table, decisions = read_table(spark, root, name), published(spark, f"{home}/decisions")
    return table if decisions is None else table.unionByName(ADDED_ROWS[name](decisions.where("accepted")))


def _decide(spark: SparkSession, home: str, requests: list[DataFrame], decide: Callable[..., DataFrame]) -> DataFrame:
    """Publish what ``decide`` says of the requests not decided before; returns the decisions on all of ``requests``."""
    path = f"{home}/decisions"
    earlier = published(spark, path)
    new = requests if earlier is None else [r.join(earlier.select("request_id"), "request_id", "left_anti") for r in requests]
    if earlier is None or not all(r.isEmpty() for r in new):
        publish(decide(*new), path)
    decisions = published(spark, path)
    write_snapshot(decisions.where("NOT accepted"), f"{home}/rejected")
    return decisions.join(requests[0].select("request_id"), "request_id", "left_semi")


def ingest_restocks(spark: SparkSession, root: str, out: str | None = None, log: str | None = None) -> DataFrame:
    """Validate restocks and append purchase entries to the stock ledger."""
    home = job_folder(spark, "ingest_restocks", root, out)

    def decide(requests: DataFrame) -> DataFrame:
        ledger = current_table(spark, root, "feeding_inventory", home)
        return op.ingest_restocks(requests, read_table(spark, root, "feeds"), ledger).withColumn("feeding_id", F.lit(None).cast("string"))
    decided = _decide(spark, home, [_requests(spark, log or root, "add_inventory_stock")], decide)
    return decided.select("request_id", "accepted", "reason", "f_id", "amount", "stock_entry_id")


def ingest_weights(spark: SparkSession, root: str, out: str | None = None, alert_log: str | None = None,
                   log: str | None = None) -> DataFrame:
    """Validate weighings, append body records and raise alerts for new records failing the weight check."""
    home = job_folder(spark, "ingest_weights", root, out)

    def decide(requests: DataFrame) -> DataFrame:
        return op.ingest_weights(requests, current_table(spark, root, "animal_state_record", home), *_dims(spark, root))
    decided = _decide(spark, home, [_requests(spark, log or root, "add_animal_state")], decide)
    # All accepted weighings of this log, so that a run that stopped before its alerts makes up for them.
    added = decided.where("accepted").select("record_id", "a_id")
    touched = current_table(spark, root, "animal_state_record", home).join(added.select("a_id").distinct(), "a_id", "left_semi")
    verdicts = anomaly_op.history_check(touched, anomaly_op.WEIGHT_RULE)
    alerts = (verdicts.join(added.select("record_id"), "record_id", "left_semi")
              .where(F.col("verdict") == "anomaly")
              .select(anomaly_op.alert_identity(F.lit("weight_anomaly"), F.col("record_id")).alias("alert_id"),
                      F.col("a_id").alias("animal_id"), F.lit("weight_anomaly").alias("alert_type"),
                      F.col("current").alias("detected_value"),
                      (F.col("baseline") * 0.9).alias("expected_low"), (F.col("baseline") * 1.1).alias("expected_high"),
                      F.lit("pending").alias("status"), F.col("datetime").alias("created_at"), "record_id"))
    append_alerts(spark, alerts, alert_log or f"{output_root(spark)}/health_alert_log", "ingest-weights")
    return decided.select("request_id", "accepted", "reason", "a_id", "weight", "state_id", "record_id")


def ingest_feedings(spark: SparkSession, root: str, out: str | None = None, log: str | None = None) -> DataFrame:
    """Validate feedings, check permission and stock in arrival order, write feedings with their debits."""
    home = job_folder(spark, "ingest_feedings", root, out)

    def decide(requests: DataFrame, restocks: DataFrame) -> DataFrame:
        feeds = read_table(spark, root, "feeds")
        ledger, feedings = (current_table(spark, root, n, home) for n in ("feeding_inventory", "feeding_records"))
        decided = op.ingest_feedings(requests, restocks, feeds, ledger, feedings, *_dims(spark, root))
        # The restocks counted here belong to the balances that the next run starts from.
        return decided.unionByName(op.restock_decisions(restocks, feeds).where("accepted"), allowMissingColumns=True)
    decided = _decide(spark, home, [_requests(spark, log or root, a) for a in ("add_feeding", "add_inventory_stock")], decide)
    return decided.select("request_id", "accepted", "reason", "a_id", "f_id", "amount", "balance_after", "feeding_id", "stock_entry_id")


def assign_shifts(spark: SparkSession, root: str, out: str | None = None, log: str | None = None) -> DataFrame:
    """Validate shift assignments and append accepted shifts to the roster."""
    home = job_folder(spark, "assign_shifts", root, out)

    def decide(requests: DataFrame) -> DataFrame:
        _, animal, species, skills = _dims(spark, root)
        return op.assign_shifts(requests, current_table(spark, root, "employee_shift", home), read_table(spark, root, "employee"),
                                animal, species, skills)
    decided = _decide(spark, home, [_requests(spark, log or root, "assign_task")], decide)
    return decided.select("request_id", "accepted", "reason", "e_id", "t_id", "shift_start", "shift_end", "a_id", "shift_id")


def shift_permission(spark: SparkSession, root: str) -> DataFrame:
    """The permission verdict of every feeding and weighing request: 'ok', 'no_shift' or 'missing_skill'.

    The requesting user, the named animal and the request time are checked
    against the roster and certificates as the service checks them.
    """
    reqs = parsed_requests(read_table(spark, root, "action_requests")).where(
        F.col("action").isin("add_feeding", "add_animal_state") & F.col("is_object"))
    events = reqs.select("request_id", "action", field("user_id").alias("e_id"),
                         field("a_id").alias("a_id"), F.col("received_at").alias("ts"))
    checked = access.permission(events, *_dims(spark, root))
    return checked.select("request_id", "action", "e_id", "a_id", "ts",
                          F.coalesce("permission_reason", F.lit("ok")).alias("verdict"))


def admit_feedings(spark: SparkSession, root: str) -> DataFrame:
    """Stock admission alone: feeding requests that passed every other check, admitted per feed in order.

    Output: request_id, f_id, amount, accepted, balance_after.
    """
    pre = op.feeding_checks(_requests(spark, root, "add_feeding"), *_dims(spark, root))
    restocks = op.restock_decisions(_requests(spark, root, "add_inventory_stock"),
                                    read_table(spark, root, "feeds")).where("accepted")
    candidates = pre.where(F.col("pre_reason").isNull())
    admitted = op.admit_feedings(candidates, restocks, read_table(spark, root, "feeding_inventory"))
    return candidates.select("request_id", "f_id", "amount").join(admitted, "request_id")


def unauthorized_activity(spark: SparkSession, root: str) -> DataFrame:
    """Recorded feedings and weighings by staff not permitted to handle that animal then."""
    return access.unauthorized_activity(read_table(spark, root, "feeding_records"),
                                        read_table(spark, root, "animal_state_record"), *_dims(spark, root))


# Reference SQL (DuckDB). The permission rule over events e(e_id, a_id, ts).
def _permission_sql(events: str) -> str:
    return f"""
pe AS (SELECT *, EXISTS (SELECT 1 FROM employee_shift s WHERE s.e_id = e.e_id AND s.a_id = e.a_id
                         AND s.shift_start <= e.ts AND e.ts <= s.shift_end) AS covered FROM {events} e),
pn AS (SELECT pe.*, CASE WHEN sp.s_name IS NULL THEN 'General' ELSE sp.required_skill END AS need
       FROM pe LEFT JOIN animal a ON a.a_id = pe.a_id LEFT JOIN species sp ON sp.s_name = a.species),
pr AS (SELECT pn.*, CASE WHEN e_id = 'E001' THEN NULL WHEN NOT covered THEN 'no_shift'
                         WHEN need = 'General' THEN NULL
                         WHEN need IS NULL OR NOT EXISTS (SELECT 1 FROM employee_skills k WHERE k.e_id = pn.e_id
                              AND k.skill_name = pn.need) THEN 'missing_skill' END AS permission_reason FROM pn)"""


UNAUTHORIZED_ACTIVITY_SQL = f"""
WITH ev AS (SELECT DISTINCT 'feeding' AS kind, feeding_id AS source_id, a_id, fed_by AS e_id, feed_date AS ts
            FROM feeding_records
            UNION ALL SELECT DISTINCT 'weight', record_id, a_id, recorded_by, datetime FROM animal_state_record),
{_permission_sql('ev')}
SELECT kind, source_id, a_id, e_id, ts, permission_reason AS reason FROM pr WHERE permission_reason IS NOT NULL
"""

_OBJ = "coalesce(json_type(payload) = 'OBJECT', FALSE)"
_REQ = ("(SELECT request_id, received_at, action, CASE WHEN json_valid(payload) THEN payload END AS payload "
        "FROM (SELECT DISTINCT * FROM action_requests))")
_NUM = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _kg(name: str) -> str:
    t = f"trim(payload ->> '$.{name}')"
    return (f"CASE WHEN regexp_matches({t}, '{_NUM}') THEN "
            f"TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,10)), 3) AS DECIMAL(18,3)) END")


INGEST_RESTOCKS_SQL = f"""
WITH r AS (SELECT request_id, received_at, {_OBJ} AS obj, payload ->> '$.f_id' AS f_id, {_kg('amount')} AS amount
           FROM {_REQ} WHERE action = 'add_inventory_stock'),
d AS (SELECT r.*, CASE WHEN NOT obj THEN 'malformed' WHEN amount IS NULL THEN 'not_numeric'
                       WHEN amount <= 0 THEN 'not_positive'
                       WHEN f_id NOT IN (SELECT f_id FROM feeds) OR f_id IS NULL THEN 'unknown_feed' END AS reason FROM r),
m AS (SELECT coalesce(max(TRY_CAST(stock_entry_id AS DECIMAL(38,0))), 0) AS mx FROM feeding_inventory
      WHERE regexp_matches(stock_entry_id, '^[0-9]+$'))
SELECT request_id, reason IS NULL AS accepted, reason, f_id, amount,
       CASE WHEN reason IS NULL THEN ((SELECT mx FROM m) + row_number() OVER (PARTITION BY reason IS NULL
            ORDER BY received_at, request_id))::DECIMAL(38,0)::VARCHAR END AS stock_entry_id
FROM d
"""

INGEST_WEIGHTS_SQL = f"""
WITH r AS (SELECT request_id, received_at, {_OBJ} AS obj, payload ->> '$.a_id' AS a_id, {_kg('weight')} AS weight,
                  payload ->> '$.user_id' AS e_id,
                  coalesce(TRY_CAST(CASE WHEN regexp_matches(trim(payload ->> '$.state_id'), '{_NUM}')
                           THEN TRY_CAST(trim(payload ->> '$.state_id') AS DOUBLE) END AS INTEGER), 1) AS state_id,
                  received_at AS ts
           FROM {_REQ} WHERE action = 'add_animal_state'),
{_permission_sql('r')},
d AS (SELECT *, CASE WHEN NOT obj THEN 'malformed' WHEN weight IS NULL THEN 'not_numeric'
                     WHEN weight <= 0 THEN 'not_positive' WHEN permission_reason IS NOT NULL THEN permission_reason
                     WHEN a_id NOT IN (SELECT a_id FROM animal) OR a_id IS NULL THEN 'unknown_animal' END AS reason FROM pr),
m AS (SELECT coalesce(max(TRY_CAST(record_id AS DECIMAL(38,0))), 0) AS mx FROM animal_state_record
      WHERE regexp_matches(record_id, '^[0-9]+$'))
SELECT request_id, reason IS NULL AS accepted, reason, a_id, weight, state_id,
       CASE WHEN reason IS NULL THEN ((SELECT mx FROM m) + row_number() OVER (PARTITION BY reason IS NULL
            ORDER BY received_at, request_id))::DECIMAL(38,0)::VARCHAR END AS record_id
FROM d
"""

SHIFT_PERMISSION_SQL = f"""
WITH r AS (SELECT request_id, action, payload ->> '$.user_id' AS e_id, payload ->> '$.a_id' AS a_id, received_at AS ts
           FROM {_REQ} WHERE action IN ('add_feeding', 'add_animal_state') AND {_OBJ}),
{_permission_sql('r')}
SELECT request_id, action, e_id, a_id, ts, coalesce(permission_reason, 'ok') AS verdict FROM pr
"""
