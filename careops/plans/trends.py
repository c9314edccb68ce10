"""Jobs of the day-based trend rules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from careops.operators import trends as op
from careops.sources.tables import read_table


def weight_deviation_7d(spark: SparkSession, root: str, as_of: str | datetime = "2025-12-01 00:00:00",
                        threshold: float = 5.0, fallback: bool = False) -> DataFrame:
    """Animals whose latest weight is more than 5% from their 7-day mean."""
    return op.weight_deviation_7d(read_table(spark, root, "animal_state_record"), as_of, threshold, fallback)


def feeding_deviation_7d(spark: SparkSession, root: str, as_of: str | datetime = "2025-12-01 00:00:00",
                         threshold: float = 30.0) -> DataFrame:
    """Animals whose latest feeding is more than 30% from their 7-day mean."""
    return op.feeding_deviation_7d(read_table(spark, root, "feeding_records"), as_of, threshold)


def feeding_trend_streaks(spark: SparkSession, root: str, threshold: float = 0.20,
                          min_days: int = 3) -> DataFrame:
    """Runs of three or more consecutive days of feedings off their trailing 7-day mean."""
    return op.trend_streaks(op.deviating_days(read_table(spark, root, "feeding_records"), threshold), min_days)


def tiered_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Newest weight and feeding against a recent or a fallback baseline."""
    return op.tiered_anomaly(read_table(spark, root, "animal_state_record"),
                             read_table(spark, root, "feeding_records"))


def risk_factors(spark: SparkSession, root: str, as_of: str | datetime = "2025-12-01 00:00:00") -> DataFrame:
    """Animals with any risk factor and their highest risk level."""
    return op.risk_factors(read_table(spark, root, "animal_state_record"),
                           read_table(spark, root, "feeding_records"), as_of)


def species_weight_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per species the 10th, 50th and 90th percentile of the animals' latest weights."""
    return op.species_weight_quantiles(read_table(spark, root, "animal"),
                                       read_table(spark, root, "animal_state_record"))


def weight_deviation_by_species(spark: SparkSession, root: str, as_of: str | datetime = "2025-12-01 00:00:00",
                                large_kg: float = 500) -> DataFrame:
    """Animals whose latest weight is further from their recent mean than their species allows."""
    return op.weight_deviation_by_species(read_table(spark, root, "animal"), read_table(spark, root, "animal_state_record"),
                                          as_of, large_kg)


def backtest_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """How many records each suggested threshold of the 7-day rules would have flagged, per species."""
    return op.backtest_thresholds(*(read_table(spark, root, n) for n in ("animal", "animal_state_record", "feeding_records")))


# Reference SQL (DuckDB).
def _deviation_sql(table: str, ts: str, id_: str, val: str, threshold: float, names: tuple[str, str]) -> str:
    return f"""
WITH f AS (SELECT DISTINCT {id_} AS id, a_id, {ts} AS ts, {val} AS v FROM {table}
           WHERE {ts} <= TIMESTAMP '2025-12-01 00:00:00' AND {ts} > TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 7 DAY),
g AS (SELECT a_id, count(*) AS n, sum(v)::DOUBLE / nullif(count(v), 0) AS av,
             arg_max(v, (ts, TRY_CAST(id AS DECIMAL(38,0)), id))::DOUBLE AS cur FROM f GROUP BY a_id)
SELECT a_id, cur AS {names[0]}, av AS {names[1]}, abs(cur - av) / av * 100 AS deviation_pct FROM g
WHERE n >= 3 AND cur IS NOT NULL AND av <> 0 AND abs(cur - av) / av * 100 > {threshold}
"""


WEIGHT_DEVIATION_7D_SQL = _deviation_sql("animal_state_record", "datetime", "record_id", "weight", 5,
                                         ("current_weight", "avg_weight"))
FEEDING_DEVIATION_7D_SQL = _deviation_sql("feeding_records", "feed_date", "feeding_id", "feeding_amount_kg", 30,
                                          ("current_amount", "avg_amount"))

_DAYS_SQL = """
f AS (SELECT DISTINCT feeding_id, a_id, feed_date, feeding_amount_kg AS v FROM feeding_records
      WHERE feeding_amount_kg IS NOT NULL {where}),
m AS (SELECT *, avg(v::DOUBLE) OVER (PARTITION BY a_id ORDER BY feed_date
                 RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS mean FROM f),
d AS (SELECT a_id, feed_date::DATE AS day,
             arg_max((v::DOUBLE, mean), (feed_date, TRY_CAST(feeding_id AS DECIMAL(38,0)), feeding_id)) AS l
      FROM m GROUP BY a_id, day),
x AS (SELECT a_id, day FROM d WHERE l[2] > 0 AND abs(l[1] - l[2]) / l[2] > 0.2),
i AS (SELECT a_id, day, day - (row_number() OVER (PARTITION BY a_id ORDER BY day))::INT AS island FROM x),
r AS (SELECT a_id, min(day) AS start_day, max(day) AS end_day, count(*)::INT AS days FROM i
      GROUP BY a_id, island HAVING count(*) >= 3)
"""
FEEDING_TREND_STREAKS_SQL = "WITH " + _DAYS_SQL.format(where="") + "SELECT * FROM r"

_TIERED = """
SELECT c.a_id, '{kind}' AS kind,
  CASE WHEN coalesce(s.rn, 0) >= 3 THEN 'recent' WHEN coalesce(s.n, 0) > 0 THEN 'fallback' ELSE 'none' END AS tier,
  c.cur::DOUBLE AS current,
  CASE WHEN coalesce(s.rn, 0) >= 3 THEN s.rs::DOUBLE / s.rn WHEN coalesce(s.n, 0) > 0 THEN {fallback} END AS baseline
FROM (SELECT a_id, arg_max(v, k) AS cur, max(k) AS ck FROM f GROUP BY a_id) c
LEFT JOIN (SELECT f.a_id, count(*) FILTER (WHERE f.ts >= c2.ck[1] - INTERVAL 7 DAY) AS rn,
                  sum(f.v) FILTER (WHERE f.ts >= c2.ck[1] - INTERVAL 7 DAY) AS rs, count(*) AS n, sum(f.v) AS s,
                  arg_max(f.v, f.k) AS prev
           FROM f JOIN (SELECT a_id, max(k) AS ck FROM f GROUP BY a_id) c2 ON c2.a_id = f.a_id
           WHERE f.k < c2.ck GROUP BY f.a_id) s ON s.a_id = c.a_id
"""


def _tiered(kind: str, table: str, ts: str, id_: str, val: str, fallback: str, rlim: int, flim: int) -> str:
    base = _TIERED.format(kind=kind, fallback=fallback)
    return f"""(WITH f AS (SELECT DISTINCT {id_} AS id, a_id, {ts} AS ts, {val} AS v,
                 ({ts}, TRY_CAST({id_} AS DECIMAL(38,0)), {id_}) AS k FROM {table} WHERE {val} IS NOT NULL),
b AS ({base})
SELECT *, CASE WHEN baseline <> 0 THEN (current - baseline) / baseline * 100 END AS pct,
       coalesce(abs(CASE WHEN baseline <> 0 THEN (current - baseline) / baseline * 100 END)
                > CASE WHEN tier = 'recent' THEN {rlim} ELSE {flim} END, FALSE) AS is_anomaly FROM b)"""


TIERED_ANOMALY_SQL = (_tiered("weight", "animal_state_record", "datetime", "record_id", "weight",
                              "s.prev::DOUBLE", 15, 20)
                      + " UNION ALL " +
                      _tiered("feeding", "feeding_records", "feed_date", "feeding_id", "feeding_amount_kg",
                              "s.s::DOUBLE / s.n", 50, 50))

RISK_FACTORS_SQL = f"""
WITH {_DAYS_SQL.format(where="AND feed_date <= TIMESTAMP '2025-12-01 00:00:00'")},
st AS (SELECT DISTINCT a_id FROM r WHERE end_day >= DATE '2025-11-24'),
wf AS (SELECT a_id FROM ({WEIGHT_DEVIATION_7D_SQL})),
ff AS (SELECT a_id FROM ({FEEDING_DEVIATION_7D_SQL})),
sf AS (SELECT a_id FROM (SELECT a_id, arg_max(state_id, (datetime, TRY_CAST(record_id AS DECIMAL(38,0)), record_id)) AS s
       FROM animal_state_record WHERE datetime <= TIMESTAMP '2025-12-01 00:00:00' GROUP BY a_id) WHERE s <> 1),
ids AS (SELECT a_id FROM st UNION SELECT a_id FROM wf UNION SELECT a_id FROM ff UNION SELECT a_id FROM sf),
fl AS (SELECT a_id, a_id IN (SELECT a_id FROM st) AS streak_flag, a_id IN (SELECT a_id FROM wf) AS weight_flag,
              a_id IN (SELECT a_id FROM sf) AS state_flag, a_id IN (SELECT a_id FROM ff) AS feeding_flag FROM ids)
SELECT *, CASE WHEN streak_flag THEN 'highest' WHEN weight_flag OR state_flag THEN 'high' ELSE 'medium' END AS level
FROM fl
"""

WEIGHT_DEVIATION_BY_SPECIES_SQL = """
WITH r AS (SELECT DISTINCT record_id, a_id, weight, datetime AS ts FROM animal_state_record WHERE datetime <= TIMESTAMP '2025-12-01 00:00:00'),
g AS (SELECT a_id, arg_max(struct_pack(w := weight), (ts, TRY_CAST(record_id AS DECIMAL(38,0)))).w::DOUBLE AS cur,
             arg_max(weight, (ts, TRY_CAST(record_id AS DECIMAL(38,0)))) FILTER (weight IS NOT NULL)::DOUBLE AS known,
             count(*) FILTER (ts > TIMESTAMP '2025-11-24 00:00:00') AS n,
             avg(weight) FILTER (ts > TIMESTAMP '2025-11-24 00:00:00')::DOUBLE AS av7,
             avg(weight) FILTER (ts > TIMESTAMP '2025-11-01 00:00:00')::DOUBLE AS av30 FROM r GROUP BY a_id),
large AS (SELECT species FROM g JOIN animal USING (a_id) WHERE known IS NOT NULL GROUP BY species HAVING median(known) >= 500),
d AS (SELECT a_id, species, CASE WHEN species IN (FROM large) THEN 8 ELSE 5 END AS threshold, cur AS current_weight,
             CASE WHEN n >= 3 THEN av7 ELSE av30 END AS avg_weight FROM g LEFT JOIN animal USING (a_id))
SELECT *, abs(current_weight - avg_weight) / nullif(avg_weight, 0) * 100 AS deviation_pct FROM d
WHERE abs(current_weight - avg_weight) / nullif(avg_weight, 0) * 100 > threshold
"""

BACKTEST_THRESHOLDS_SQL = """
WITH facts AS (SELECT DISTINCT 'weight' AS kind, record_id AS id, a_id, datetime AS ts, weight AS v FROM animal_state_record
               UNION ALL SELECT DISTINCT 'feeding', feeding_id, a_id, feed_date, feeding_amount_kg FROM feeding_records),
w AS (SELECT *, count(*) OVER win AS n, count(v) OVER win AS nv, sum(v) OVER win AS s FROM facts
      WINDOW win AS (PARTITION BY kind, a_id ORDER BY ts RANGE BETWEEN INTERVAL 604799999999 MICROSECOND PRECEDING AND CURRENT ROW)),
d AS (SELECT kind, species, round(abs(v * nv - s)::DOUBLE / s::DOUBLE * 100, 6) AS deviation FROM w JOIN animal USING (a_id)
      WHERE v IS NOT NULL AND n >= 3 AND s > 0),
t AS (SELECT 'weight' AS kind, unnest([3, 4, 5, 6, 7, 8, 9, 10]) AS threshold UNION ALL SELECT 'feeding', unnest([20, 25, 30, 35, 40]))
SELECT kind, species, threshold, count(*) AS checked, count(*) FILTER (deviation > threshold) AS flagged
FROM d JOIN t USING (kind) GROUP BY ALL
"""
