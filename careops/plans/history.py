"""Jobs listing recent records per animal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careops.operators import history as op
from careops.sources.documents import documents
from careops.sources.tables import read_table


def recent_feedings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each animal's ten newest feedings with feed names."""
    return op.recent_feedings(read_table(spark, root, "feeding_records"),
                              read_table(spark, root, "feeds"), k)


def recent_weights(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each animal's ten newest body records, null weights included."""
    return op.recent_weights(read_table(spark, root, "animal_state_record"), k)


def animal_daily_history(spark: SparkSession, root: str) -> DataFrame:
    """The table behind long-term health charts: weight, state, food and alerts per animal and day."""
    return op.daily_history(read_table(spark, root, "animal_state_record"), read_table(spark, root, "feeding_records"),
                            documents(read_table(spark, root, "care_documents"), "health_alerts"))


def off_diet_feedings(spark: SparkSession, root: str) -> DataFrame:
    """Recorded feedings whose feed the animal's species may not eat."""
    return op.off_diet_feedings(*(read_table(spark, root, name) for name in ("feeding_records", "animal", "animal_diet", "feeds")))


def animal_trends(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five newest weights and feedings per animal as one series table."""
    return op.animal_trends(read_table(spark, root, "animal_state_record"),
                            read_table(spark, root, "feeding_records"),
                            read_table(spark, root, "feeds"), k)


# Reference SQL (DuckDB).
_NEWEST_FEEDINGS = """
SELECT *, row_number() OVER (PARTITION BY a_id ORDER BY feed_date DESC,
          TRY_CAST(feeding_id AS DECIMAL(38,0)) DESC, feeding_id DESC)::INT AS rank
FROM (SELECT DISTINCT r.*, f.feed_name FROM feeding_records r JOIN feeds f ON r.f_id = f.f_id)
"""
_NEWEST_WEIGHTS = """
SELECT *, row_number() OVER (PARTITION BY a_id ORDER BY datetime DESC,
          TRY_CAST(record_id AS DECIMAL(38,0)) DESC, record_id DESC)::INT AS rank
FROM (SELECT DISTINCT * FROM animal_state_record)
"""
RECENT_FEEDINGS_SQL = f"""
SELECT a_id, feeding_id, feed_date, feed_name, feeding_amount_kg, rank
FROM ({_NEWEST_FEEDINGS}) WHERE rank <= 10
"""
RECENT_WEIGHTS_SQL = f"""
SELECT a_id, record_id, datetime, weight, rank FROM ({_NEWEST_WEIGHTS}) WHERE rank <= 10
"""
OFF_DIET_FEEDINGS_SQL = """
SELECT DISTINCT r.feeding_id, r.a_id, a.species, r.f_id, f.feed_name, r.feeding_amount_kg, r.feed_date, r.fed_by
FROM feeding_records r JOIN animal a ON a.a_id = r.a_id LEFT JOIN feeds f ON f.f_id = r.f_id
WHERE NOT EXISTS (SELECT 1 FROM animal_diet d WHERE d.species = a.species AND d.f_id = f.f_id)
"""
ANIMAL_TRENDS_SQL = f"""
SELECT a_id, 'weight' AS series, record_id AS source_id, datetime AS ts,
       NULL::VARCHAR AS feed_name, weight AS value
FROM ({_NEWEST_WEIGHTS}) WHERE rank <= 5
UNION ALL
SELECT a_id, 'feeding', feeding_id, feed_date, feed_name, feeding_amount_kg
FROM ({_NEWEST_FEEDINGS}) WHERE rank <= 5
"""

ANIMAL_DAILY_HISTORY_SQL = r"""
WITH b AS (SELECT a_id, datetime::DATE AS day, arg_max(weight, (datetime, TRY_CAST(record_id AS DECIMAL(38,0)))) FILTER (weight IS NOT NULL) AS weight,
                  arg_max(state_id, (datetime, TRY_CAST(record_id AS DECIMAL(38,0)))) AS state_id
           FROM (SELECT DISTINCT * FROM animal_state_record) GROUP BY ALL),
f AS (SELECT a_id, feed_date::DATE AS day, coalesce(sum(feeding_amount_kg), 0) AS fed_kg, count(*) AS feedings
      FROM (SELECT DISTINCT * FROM feeding_records) GROUP BY ALL),
d AS (SELECT DISTINCT _id, doc::JSON AS j FROM care_documents WHERE collection = 'health_alerts' AND json_valid(doc)),
t AS (SELECT nullif(j->>'animal_id', '') AS a_id, TRY_CAST(coalesce(nullif(j->>'created_at', ''), nullif(j->>'timestamp', '')) AS TIMESTAMP)::DATE AS day FROM d),
a AS (SELECT a_id, day, count(*) AS alerts FROM t WHERE a_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT a_id, day, weight, state_id, coalesce(fed_kg, 0) AS fed_kg, coalesce(feedings, 0) AS feedings, coalesce(alerts, 0) AS alerts
FROM b FULL JOIN f USING (a_id, day) FULL JOIN a USING (a_id, day)
"""
