"""Jobs that watch over care: shifts without a keeper, spells of ill health, runs of failed logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careops.operators import access, runs
from careops.session import output_root
from careops.sources.sinks import write_snapshot
from careops.sources.tables import read_table


def care_coverage_gaps(spark: SparkSession, root: str, start: str = "2025-12-01 00:00:00", end: str = "2026-01-01 00:00:00",
                       min_hours: float = 24) -> DataFrame:
    """Stretches of a month in which no keeper who may handle a resident animal is on shift."""
    tables = (read_table(spark, root, n) for n in ("employee_shift", "employee", "animal", "species", "employee_skills"))
    return access.coverage_gaps(*tables, start, end, min_hours)


def validate_roster(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recheck every rostered shift; writes the readable roster and, apart from it, the shifts with a problem."""
    out = out or f"{output_root(spark)}/validate_roster"
    tables = (read_table(spark, root, n) for n in ("employee_shift", "employee", "animal", "species", "employee_skills", "task"))
    write_snapshot(access.roster_problems(*tables), f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    write_snapshot(checked.where("problem IS NULL").drop("problem"), f"{out}/roster")
    write_snapshot(checked.where("problem IS NOT NULL"), f"{out}/problems")
    return checked


def abnormal_state_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each animal's spells of abnormal health, from the first abnormal record to the next normal one."""
    return runs.abnormal_episodes(read_table(spark, root, "animal_state_record"), read_table(spark, root, "status_type"))


def failed_login_runs(spark: SparkSession, root: str, min_failures: int = 3) -> DataFrame:
    """Runs of failed logins per employee ID and whether a success followed, which may mean a guessed password."""
    return runs.failed_logins(read_table(spark, root, "care_documents"), min_failures)


# Reference SQL (DuckDB).
CARE_COVERAGE_GAPS_SQL = """
WITH resident AS (SELECT a_id, species FROM animal WHERE life_status = 'In_Zoo'),
covers AS (SELECT s.a_id, greatest(shift_start, TIMESTAMP '2025-12-01') AS b, least(shift_end, TIMESTAMP '2026-01-01') AS e
           FROM employee_shift s JOIN employee m ON m.e_id = s.e_id AND m.status = 'active'
           JOIN resident r ON r.a_id = s.a_id LEFT JOIN species p ON p.s_name = r.species
           WHERE shift_end > shift_start AND shift_start < TIMESTAMP '2026-01-01' AND shift_end > TIMESTAMP '2025-12-01'
           AND (s.e_id = 'E001' OR p.s_name IS NULL OR p.required_skill = 'General'
                OR EXISTS (FROM employee_skills k WHERE k.e_id = s.e_id AND k.skill_name = p.required_skill))),
points AS (SELECT * FROM covers UNION ALL SELECT a_id, TIMESTAMP '2026-01-01', TIMESTAMP '2026-01-01' FROM resident),
g AS (SELECT a_id, b AS gap_end, coalesce(max(e) OVER (PARTITION BY a_id ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                          TIMESTAMP '2025-12-01') AS gap_start FROM points)
SELECT a_id, gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) / 3.6e9 AS hours FROM g
WHERE gap_end > gap_start AND date_diff('microsecond', gap_start, gap_end) / 3.6e9 >= 24
"""

ABNORMAL_STATE_EPISODES_SQL = """
WITH r AS (SELECT DISTINCT record_id, a_id, datetime AS ts, state_id, TRY_CAST(record_id AS DECIMAL(38,0)) AS n FROM animal_state_record),
o AS (SELECT *, count(*) FILTER (state_id = 1) OVER (PARTITION BY a_id ORDER BY ts, n) AS spell,
             min(ts) FILTER (state_id = 1) OVER (PARTITION BY a_id ORDER BY ts, n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later FROM r)
SELECT arg_min(record_id, (ts, n)) AS first_record_id, a_id, min(ts) AS started, max(ts) AS last_seen, min(later) AS ended,
       count(*) AS records, (SELECT list(coalesce(s_name, x::VARCHAR) ORDER BY x) FROM unnest(list_distinct(list(state_id))) u(x)
                             LEFT JOIN status_type ON s_id = x) AS states
FROM o WHERE state_id <> 1 GROUP BY a_id, spell
"""

FAILED_LOGIN_RUNS_SQL = """
WITH d AS (SELECT DISTINCT _id, doc::JSON AS j FROM care_documents WHERE collection = 'login_logs' AND json_valid(doc)),
a AS (SELECT j->>'employee_id' AS employee_id, TRY_CAST(j->>'timestamp' AS TIMESTAMP) AS ts, (j->>'status') = 'success' AS ok FROM d
      WHERE (j->>'status') IN ('failed', 'success')),
o AS (SELECT *, count(*) FILTER (ok) OVER (PARTITION BY employee_id ORDER BY ts, ok ROWS UNBOUNDED PRECEDING) AS run,
             min(ts) FILTER (ok) OVER (PARTITION BY employee_id ORDER BY ts, ok ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
      FROM a WHERE employee_id <> '' AND ts IS NOT NULL)
SELECT employee_id, min(ts) AS first_failed, max(ts) AS last_failed, count(*) AS failures, min(later) AS succeeded_at
FROM o WHERE NOT ok GROUP BY employee_id, run HAVING count(*) >= 3
"""

VALIDATE_ROSTER_SQL = """
SELECT shift_id, shift_start, shift_end, s.e_id, e_name, t_name, s.a_id, a_name,
       CASE WHEN shift_end <= shift_start THEN 'end_before_start' WHEN t.t_id IS NULL THEN 'unknown_task' WHEN e.e_id IS NULL THEN 'unknown_employee'
            WHEN e.status <> 'active' THEN 'inactive_employee' WHEN s.a_id IS NOT NULL AND a.a_id IS NULL THEN 'unknown_animal'
            WHEN p.s_name IS NOT NULL AND p.required_skill IS DISTINCT FROM 'General'
                 AND NOT EXISTS (FROM employee_skills k WHERE k.e_id = s.e_id AND k.skill_name = p.required_skill) THEN 'missing_skill' END AS problem
FROM employee_shift s LEFT JOIN employee e ON e.e_id = s.e_id LEFT JOIN task t ON t.t_id = s.t_id
LEFT JOIN animal a ON a.a_id = s.a_id LEFT JOIN species p ON p.s_name = a.species
"""
