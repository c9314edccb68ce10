"""Jobs of the anomaly checks: latest verdicts, history back-fill and the daily scan."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.operators import anomaly as op
from careops.session import materialize, output_root
from careops.sources.sinks import append_alerts
from careops.sources.tables import read_table

LATEST_COLUMNS = ["a_id", "current", "baseline", "pct", "verdict"]


def weight_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Each animal's newest weight against the mean of up to five earlier weights."""
    states = read_table(spark, root, "animal_state_record")
    return op.latest_check(states, op.WEIGHT_RULE).select(*LATEST_COLUMNS)


def feeding_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Each animal's newest feeding against the mean of up to seven earlier feedings."""
    feedings = read_table(spark, root, "feeding_records")
    return op.latest_check(feedings, op.FEEDING_RULE).select(*LATEST_COLUMNS)


def weight_anomaly_history(spark: SparkSession, root: str) -> DataFrame:
    """The weight verdict at every body record, as computed right after it was written."""
    states = read_table(spark, root, "animal_state_record")
    return op.history_check(states, op.WEIGHT_RULE)


def feeding_anomaly_history(spark: SparkSession, root: str) -> DataFrame:
    """The feeding verdict at every feeding, for back-filling alerts."""
    feedings = read_table(spark, root, "feeding_records")
    return op.history_check(feedings, op.FEEDING_RULE)


def anomaly_scan(spark: SparkSession, root: str) -> DataFrame:
    """Weight and feeding anomalies of every resident animal, as pending alerts."""
    animal = read_table(spark, root, "animal")
    states = read_table(spark, root, "animal_state_record")
    feedings = read_table(spark, root, "feeding_records")
    return op.anomaly_scan(animal, op.latest_check(states, op.WEIGHT_RULE),
                           op.latest_check(feedings, op.FEEDING_RULE))


def anomaly_alerts(spark: SparkSession, root: str, scan_time: datetime | str = "2025-12-01 00:00:00") -> DataFrame:
    """The scan's anomalies as pending health-alert rows, as the scan appends them to the alert log.

    The expected range is kept both as numbers and as the service's 'low-high' text with one decimal.
    """
    return alert_rows(anomaly_scan(spark, root), scan_time)


def alert_rows(alerts: DataFrame, scan_time: datetime | str) -> DataFrame:
    """Scan results as alert-log rows created at ``scan_time``."""
    return alerts.select(
        "alert_id", F.col("a_id").alias("animal_id"), "alert_type", "kind",
        F.col("current").alias("detected_value"), "expected_low", "expected_high",
        F.format_string("%.1f-%.1f", "expected_low", "expected_high").alias("expected_range"),
        "status", F.lit(None).cast("string").alias("recorded_by"),
        F.lit(scan_time).cast("timestamp_ntz").alias("created_at"))


def daily_anomaly_scan(spark: SparkSession, root: str, scan_time: datetime | None = None,
                       log_path: str | None = None) -> DataFrame:
    """Run the scan and append one pending alert per anomaly to the health alert log.

    The alert ID hashes the alert type and the newest source record, so running
    the scan again over unchanged data adds nothing. Returns the scan's alerts.
    """
    scan_time = scan_time or datetime.now().replace(microsecond=0)
    alerts = materialize(anomaly_scan(spark, root))
    log_rows = alert_rows(alerts, scan_time)
    path = log_path or f"{output_root(spark)}/health_alert_log"
    append_alerts(spark, log_rows, path, "scan-" + scan_time.strftime("%Y%m%dT%H%M%S"))
    return alerts


# Reference SQL (DuckDB) for the latest-value checks, over the raw tables.
_WEIGHT_LATEST_SQL = """
WITH s AS (SELECT DISTINCT record_id, a_id, weight, datetime FROM animal_state_record
           WHERE weight IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY a_id ORDER BY datetime DESC,
             TRY_CAST(record_id AS DECIMAL(38,0)) DESC, record_id DESC) AS rn FROM s),
t AS (SELECT a_id, count(*) AS n, max(CASE WHEN rn = 1 THEN weight END)::DOUBLE AS cur,
             (sum(CASE WHEN rn > 1 THEN weight END))::DOUBLE / (count(*) - 1) AS base,
             max(CASE WHEN rn = 1 THEN record_id END) AS src
      FROM r WHERE rn <= 6 GROUP BY a_id)
SELECT a_id, cur AS current, CASE WHEN n < 3 THEN NULL ELSE base END AS baseline,
       CASE WHEN n < 3 OR base = 0 THEN 0.0 ELSE (cur - base) / base * 100 END AS pct,
       CASE WHEN n < 3 THEN 'insufficient_data' WHEN base = 0 THEN 'zero_baseline'
            WHEN abs((cur - base) / base * 100) > 10 THEN 'anomaly' ELSE 'normal' END AS verdict,
       src
FROM t
"""

_FEEDING_LATEST_SQL = """
WITH s AS (SELECT DISTINCT feeding_id, a_id, feeding_amount_kg AS v, feed_date FROM feeding_records
           WHERE feeding_amount_kg IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY a_id ORDER BY feed_date DESC,
             TRY_CAST(feeding_id AS DECIMAL(38,0)) DESC, feeding_id DESC) AS rn FROM s),
t AS (SELECT a_id, count(*) AS n, max(CASE WHEN rn = 1 THEN v END)::DOUBLE AS cur,
             (sum(CASE WHEN rn > 1 THEN v END))::DOUBLE / (count(*) - 1) AS base,
             max(CASE WHEN rn = 1 THEN feeding_id END) AS src
      FROM r WHERE rn <= 8 GROUP BY a_id)
SELECT a_id, cur AS current, CASE WHEN n < 2 THEN NULL ELSE base END AS baseline,
       CASE WHEN n < 2 OR base = 0 THEN 0.0 ELSE (cur - base) / base * 100 END AS pct,
       CASE WHEN n < 2 THEN 'insufficient_data' WHEN base = 0 THEN 'zero_baseline'
            WHEN abs((cur - base) / base * 100) > 40 THEN 'anomaly' ELSE 'normal' END AS verdict,
       src
FROM t
"""

WEIGHT_ANOMALY_SQL = f"SELECT a_id, current, baseline, pct, verdict FROM ({_WEIGHT_LATEST_SQL})"
FEEDING_ANOMALY_SQL = f"SELECT a_id, current, baseline, pct, verdict FROM ({_FEEDING_LATEST_SQL})"

WEIGHT_ANOMALY_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT record_id, a_id, weight, datetime FROM animal_state_record
           WHERE weight IS NOT NULL),
w AS (SELECT *, count(weight) OVER f AS n, sum(weight) OVER f AS tot FROM s
      WINDOW f AS (PARTITION BY a_id ORDER BY datetime, TRY_CAST(record_id AS DECIMAL(38,0)), record_id
                   ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
b AS (SELECT *, weight::DOUBLE AS cur, tot::DOUBLE / n AS base FROM w)
SELECT record_id, a_id, datetime, cur AS current, CASE WHEN n >= 2 THEN base END AS baseline,
       CASE WHEN n < 2 OR base = 0 THEN 0.0 ELSE (cur - base) / base * 100 END AS pct,
       CASE WHEN n < 2 THEN 'insufficient_data' WHEN base = 0 THEN 'zero_baseline'
            WHEN abs((cur - base) / base * 100) > 10 THEN 'anomaly' ELSE 'normal' END AS verdict
FROM b
"""

FEEDING_ANOMALY_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT feeding_id, a_id, feeding_amount_kg AS v, feed_date FROM feeding_records
           WHERE feeding_amount_kg IS NOT NULL),
w AS (SELECT *, count(v) OVER f AS n, sum(v) OVER f AS tot FROM s
      WINDOW f AS (PARTITION BY a_id ORDER BY feed_date, TRY_CAST(feeding_id AS DECIMAL(38,0)), feeding_id
                   ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
b AS (SELECT *, v::DOUBLE AS cur, tot::DOUBLE / n AS base FROM w)
SELECT feeding_id, a_id, feed_date, cur AS current, CASE WHEN n >= 1 THEN base END AS baseline,
       CASE WHEN n < 1 OR base = 0 THEN 0.0 ELSE (cur - base) / base * 100 END AS pct,
       CASE WHEN n < 1 THEN 'insufficient_data' WHEN base = 0 THEN 'zero_baseline'
            WHEN abs((cur - base) / base * 100) > 40 THEN 'anomaly' ELSE 'normal' END AS verdict
FROM b
"""

DAILY_ANOMALY_SCAN_SQL = f"""
WITH wa AS ({_WEIGHT_LATEST_SQL}), fa AS ({_FEEDING_LATEST_SQL}),
hits AS (
  SELECT a_id, 'weight' AS kind, current, baseline, pct, 'weight_anomaly' AS alert_type,
         baseline * 0.9 AS expected_low, baseline * 1.1 AS expected_high, src FROM wa WHERE verdict = 'anomaly'
  UNION ALL
  SELECT a_id, 'feeding', current, baseline, pct, 'food_anomaly',
         baseline * 0.6, baseline * 1.4, src FROM fa WHERE verdict = 'anomaly')
SELECT h.a_id, a.a_name, h.kind, h.current, h.baseline, h.pct, h.alert_type,
       h.expected_low, h.expected_high, 'pending' AS status,
       substr(sha256(h.alert_type || '|' || h.src), 1, 24) AS alert_id
FROM hits h JOIN animal a ON a.a_id = h.a_id AND a.life_status = 'In_Zoo'
"""

# The scan's rows are the daily scan's result without the log sink.
ANOMALY_SCAN_SQL = DAILY_ANOMALY_SCAN_SQL
