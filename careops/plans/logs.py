"""Jobs over the document-store export: canonical logs, reports, backup import, JSON publishing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.operators import inventory as inv
from careops.operators import logs as op
from careops.session import output_root
from careops.sources.documents import COLLECTIONS, documents, typed_fields, with_ids
from careops.sources.sinks import PART, write_parts, write_snapshot
from careops.sources.tables import read_table


def _docs(spark: SparkSession, root: str, collection: str | None = None) -> DataFrame:
    return documents(read_table(spark, root, "care_documents"), collection)


def normalize_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current and legacy health-alert documents as one canonical alert table."""
    return op.normalize_alerts(_docs(spark, root, "health_alerts"))


def normalize_audit_logs(spark: SparkSession, root: str) -> DataFrame:
    """The three audit document shapes as one readable audit trail."""
    return op.normalize_audit_logs(_docs(spark, root, "audit_logs"))


def normalize_careless_logs(spark: SparkSession, root: str) -> DataFrame:
    """Current and legacy careless entries as one table of staff input errors."""
    return op.normalize_careless_logs(_docs(spark, root, "careless_logs"))


def high_risk_animals(spark: SparkSession, root: str, min_alerts: int = 3) -> DataFrame:
    """Animals with at least three health alerts of any status or age, most first."""
    return op.high_risk_animals(_docs(spark, root, "health_alerts"), min_alerts)


def careless_error_counts(spark: SparkSession, root: str, min_errors: int = 5) -> DataFrame:
    """Employees with at least five careless entries, most first."""
    return op.careless_error_counts(_docs(spark, root, "careless_logs"), min_errors)


def careless_employees(spark: SparkSession, root: str) -> DataFrame:
    """Staff ranked by corrections of their records, with names."""
    return op.careless_employees(_docs(spark, root, "audit_logs"), read_table(spark, root, "employee"))


def latest_audit_logs(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The fifty newest audit documents by time, undated legacy documents last."""
    return op.latest_audit_logs(_docs(spark, root, "audit_logs"), k)


def pending_alerts(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The fifty newest open health alerts with the animal's current name."""
    return op.pending_alerts(_docs(spark, root, "health_alerts"), read_table(spark, root, "animal"), k)


def employee_corrections(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per employee, the newest careless entries and corrections of their records."""
    return op.employee_corrections(_docs(spark, root, "careless_logs"), _docs(spark, root, "audit_logs"), k)


def audit_trail_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether the corrections in the document store lead to the values that the corrected records hold."""
    return op.audit_trail(_docs(spark, root, "audit_logs"), {n: read_table(spark, root, n) for n in ("feeding_records", "animal_state_record")})


def data_health_report(spark: SparkSession, root: str,
                       as_of: str | datetime = "2025-12-01 00:00:00") -> DataFrame:
    """Ledger and log sizes, an active admin and a current shift, as pass/fail rows."""
    return op.data_health_report(read_table(spark, root, "feeding_inventory"),
                                 read_table(spark, root, "care_documents").dropDuplicates(),
                                 read_table(spark, root, "employee"),
                                 read_table(spark, root, "employee_shift"), as_of)


def import_document_backup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the export into typed collection tables; returns per-collection counts.

    Documents are deduplicated once and written to ``<out>/staged``, split by
    collection; every table reads its own part of that copy. A document without ``_id`` gets a derived ID,
    the SHA-256 of its collection and text, so reruns give the same IDs. Each
    collection table (``<out>/<collection>``) holds the superset schema of its
    shapes with typed numbers and parsed times; documents of other
    collections go to ``<out>/other_collections`` as text, and documents that
    are not JSON objects to ``<out>/quarantine``. Every folder is replaced.
    """
    out = out or f"{output_root(spark)}/document_backup"
    raw = read_table(spark, root, "care_documents").dropDuplicates()
    staged = (with_ids(documents(raw).withColumn("derived_id", F.col("_id").isNull()))
              .withColumn("v", F.col("v").cast("string")))
    target = (F.when(~F.col("is_object"), "quarantine").when(F.col("collection").isin(*COLLECTIONS), F.col("collection"))
              .otherwise("other_collections"))
    read = write_parts(staged, f"{out}/staged", target)
    for name in COLLECTIONS:
        write_snapshot(read(F.col(PART) == name).withColumn("v", F.try_parse_json("v")).select("_id", *typed_fields(name)), f"{out}/{name}")
    for name in ("other_collections", "quarantine"):
        write_snapshot(read(F.col(PART) == name).select("_id", "collection", "doc"), f"{out}/{name}")
    stored = read()
    imported = F.col("is_object")
    return (stored.groupBy("collection")
            .agg(F.count_if(imported).cast("bigint").alias("documents"),
                 F.count_if(imported & F.col("derived_id")).cast("bigint").alias("derived_ids")))


def _json_ready(df: DataFrame) -> DataFrame:
    """Decimals and timestamps as text, the way the service encoded its replies."""
    cols = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        c = F.col(f.name)
        if t.startswith("decimal"):
            c = c.cast("string")
        elif t.startswith("timestamp"):
            whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
            c = F.when(F.date_format(c, "SSSSSS") == "000000", whole).otherwise(
                F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def publish_reports_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the standard reports as JSON-lines folders; returns (report, rows) per report."""
    out = out or f"{output_root(spark)}/reports_json"
    report = inv.inventory_report(read_table(spark, root, "feeds"), read_table(spark, root, "feeding_inventory"))
    reports = {
        "inventory_report": report,
        "low_stock": inv.low_stock(report),
        "high_risk_animals": high_risk_animals(spark, root),
        "pending_alerts": pending_alerts(spark, root),
        "careless_employees": careless_employees(spark, root),
    }
    counts = []
    for name, df in reports.items():
        path = f"{out}/{name}"
        write_snapshot(_json_ready(df), path, "json", {"ignoreNullFields": "false"})
        counts.append((name, spark.read.text(path).count()))
    return spark.createDataFrame(counts, "report string, rows bigint")


# Reference SQL (DuckDB): a document field as text, missing when absent, null or empty.
def _field(name: str) -> str:
    return (f"nullif(CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' "
            f"THEN json_extract_string(doc, '$.{name}') END, '')")


_NUM = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?$"


def _number(name: str) -> str:
    f = _field(name)
    return f"CASE WHEN regexp_matches(trim({f}), '{_NUM}') THEN TRY_CAST(trim({f}) AS DOUBLE) END"


def _time(name: str) -> str:
    f = _field(name)
    return f"CASE WHEN regexp_matches({f}, '{_TIME}') THEN TRY_CAST({f} AS TIMESTAMP) END"


def _docs_sql(collection: str) -> str:
    return f"(SELECT DISTINCT * FROM care_documents WHERE collection = '{collection}')"


HIGH_RISK_ANIMALS_SQL = f"""
SELECT animal_id, count(*) AS alert_count FROM (SELECT {_field('animal_id')} AS animal_id
FROM {_docs_sql('health_alerts')}) WHERE animal_id IS NOT NULL GROUP BY animal_id
HAVING count(*) >= 3 ORDER BY alert_count DESC, animal_id
"""
CARELESS_ERROR_COUNTS_SQL = f"""
SELECT employee_id, count(*) AS error_count FROM (SELECT {_field('employee_id')} AS employee_id
FROM {_docs_sql('careless_logs')}) WHERE employee_id IS NOT NULL GROUP BY employee_id
HAVING count(*) >= 5 ORDER BY error_count DESC
"""
CARELESS_EMPLOYEES_SQL = f"""
WITH c AS (SELECT {_field('original_creator_id')} AS id FROM {_docs_sql('audit_logs')}
           WHERE {_field('event_type')} = 'DATA_CORRECTION')
SELECT c.id, coalesce(any_value(e.e_name), 'Unknown') AS name, count(*) AS corrections
FROM c LEFT JOIN employee e ON e.e_id = c.id WHERE c.id IS NOT NULL GROUP BY c.id
ORDER BY corrections DESC, c.id
"""
NORMALIZE_ALERTS_SQL = f"""
WITH d AS (SELECT *, {_field('message')} AS msg, {_field('expected_range')} AS rng,
           coalesce({_field('alert_type')},
                    CASE WHEN {_field('message')} LIKE '%體重%' THEN 'WEIGHT_ANOMALY'
                         WHEN {_field('message')} LIKE '%食量%' THEN 'FEEDING_ANOMALY' END) AS atype
           FROM {_docs_sql('health_alerts')}),
r AS (SELECT *, regexp_matches(rng, '^\\s*(-?[0-9]+(?:\\.[0-9]+)?)\\s*-\\s*(-?[0-9]+(?:\\.[0-9]+)?)\\s*$') AS ok FROM d)
SELECT _id AS alert_id, {_field('animal_id')} AS animal_id, atype AS alert_type,
       CASE WHEN lower(atype) LIKE '%weight%' THEN 'weight'
            WHEN lower(atype) LIKE '%food%' OR lower(atype) LIKE '%feeding%' THEN 'feeding' END AS kind,
       coalesce({_field('description')}, msg) AS description,
       coalesce(nullif({_number('detected_value')}, 0), nullif({_number('input_value')}, 0)) AS detected_value,
       CASE WHEN ok THEN regexp_extract(rng, '^\\s*(-?[0-9]+(?:\\.[0-9]+)?)\\s*-', 1)::DOUBLE END AS expected_low,
       CASE WHEN ok THEN regexp_extract(rng, '-\\s*(-?[0-9]+(?:\\.[0-9]+)?)\\s*$', 1)::DOUBLE END AS expected_high,
       coalesce({_field('recorded_by')}, {_field('input_by')}) AS recorded_by,
       {_field('status')} AS status,
       coalesce({_time('created_at')}, {_time('timestamp')}) AS created_at,
       {_time('confirmed_at')} AS confirmed_at
FROM r
"""
NORMALIZE_CARELESS_LOGS_SQL = f"""
SELECT _id AS careless_id, {_field('employee_id')} AS employee_id, {_field('animal_id')} AS animal_id,
       coalesce({_field('record_type')}, {_field('error_type')}) AS record_type,
       coalesce(nullif({_number('original_value')}, 0), nullif({_number('wrong_value')}, 0)) AS original_value,
       {_number('corrected_value')} AS corrected_value, {_field('corrected_by')} AS corrected_by,
       coalesce({_time('created_at')}, {_time('original_timestamp')}, {_time('timestamp')}) AS created_at
FROM {_docs_sql('careless_logs')}
"""
DATA_HEALTH_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM care_documents),
c AS (
  SELECT 'ledger_rows' AS "check", (SELECT count(DISTINCT stock_entry_id) FROM feeding_inventory) AS observed
  UNION ALL SELECT 'health_alerts', (SELECT count(*) FROM d WHERE collection = 'health_alerts')
  UNION ALL SELECT 'careless_logs', (SELECT count(*) FROM d WHERE collection = 'careless_logs')
  UNION ALL SELECT 'audit_logs', (SELECT count(*) FROM d WHERE collection = 'audit_logs')
  UNION ALL SELECT 'login_logs', (SELECT count(*) FROM d WHERE collection = 'login_logs')
  UNION ALL SELECT 'active_admins', (SELECT count(*) FROM employee WHERE role = 'Admin' AND status = 'active')
  UNION ALL SELECT 'current_shifts', (SELECT count(*) FROM employee_shift
       WHERE shift_start <= TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2025-12-01 00:00:00' <= shift_end))
SELECT "check", observed::BIGINT AS observed, observed > 0 AS passed FROM c
"""

NORMALIZE_AUDIT_LOGS_SQL = f"""
WITH d AS (SELECT *, coalesce(CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT'
                                   THEN json_type(doc, '$.change') = 'OBJECT' END, FALSE) AS has_change,
                  {_field('action')} AS act, {_field('old_value')} AS ov, {_field('new_value')} AS nv
           FROM {_docs_sql('audit_logs')})
SELECT _id AS audit_id, coalesce({_time('timestamp')}, {_time('created_at')}) AS ts,
       coalesce({_field('operator_id')}, {_field('admin_id')}, 'N/A') AS operator,
       CASE WHEN has_change THEN coalesce({_field('event_type')}, 'DATA_CORRECTION')
            WHEN act IS NOT NULL THEN coalesce({_field('description')}, act)
            ELSE coalesce({_field('event_type')}, 'N/A') END AS action_type,
       CASE WHEN has_change THEN coalesce({_field('target_table')}, '') || ' / ' || coalesce({_field('record_id')}, '')
            WHEN act IS NOT NULL THEN {_field('target_id')}
            ELSE coalesce({_field('target_id')}, 'N/A') END AS target,
       CASE WHEN has_change THEN coalesce({_field('change.field')}, '') || ': ' || coalesce({_field('change.old_value')}, '')
                                 || ' -> ' || coalesce({_field('change.new_value')}, '')
            WHEN act IS NOT NULL THEN CASE WHEN ov IS NOT NULL AND nv IS NOT NULL THEN ov || ' -> ' || nv ELSE '-' END
            ELSE coalesce({_field('details')}, '-') END AS change_text
FROM d
"""
