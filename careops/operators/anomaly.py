"""Anomaly checks on weight and feeding series.

The service compares an animal's newest value with the mean of the values just
before it: weight against up to five earlier weights (10% band, three values
needed), feeding against up to seven earlier feedings of any feed (40% band,
two values needed). These functions run that check for every animal at once,
and at every record for back-filling.

Plan notes: the latest-value check keeps only the newest ``take`` distinct
records per animal with a ``dense_rank`` filter, which Spark turns into a
partial per-key limit before the shuffle, so a hot animal never sends its whole
history to one task. Exact copies share a rank and are dropped after the limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.ordering import id_number, newest_first
from careops.operators.series import DEFAULT_BUCKET, HALO, timeline


@dataclass(frozen=True)
class SeriesRule:
    """How one kind of series is checked."""

    kind: str            # 'weight' or 'feeding'
    time_col: str
    id_col: str
    value_col: str
    take: int            # newest values looked at, the current one included
    min_taken: int       # fewer values than this: insufficient data
    threshold: float     # percent; strictly above is an anomaly
    alert_type: str
    band: tuple[float, float]   # expected range as multiples of the baseline


WEIGHT_RULE = SeriesRule("weight", "datetime", "record_id", "weight", 6, 3, 10.0,
                         "weight_anomaly", (0.9, 1.1))
FEEDING_RULE = SeriesRule("feeding", "feed_date", "feeding_id", "feeding_amount_kg", 8, 2, 40.0,
                          "food_anomaly", (0.6, 1.4))


def verdict_columns(current: Column, baseline: Column, enough: Column,
                    threshold: float) -> list[Column]:
    """baseline, pct and verdict of a current value against a baseline mean."""
    zero = baseline == 0
    pct = (current - baseline) / baseline * 100.0
    return [
        F.when(enough, baseline).alias("baseline"),
        F.when(~enough | zero, F.lit(0.0)).otherwise(pct).alias("pct"),
        F.when(~enough, F.lit("insufficient_data"))
         .when(zero, F.lit("zero_baseline"))
         .when(F.abs(pct) > threshold, F.lit("anomaly"))
         .otherwise(F.lit("normal")).alias("verdict"),
    ]


def latest_check(facts: DataFrame, rule: SeriesRule, key: str = "a_id") -> DataFrame:
    """The rule's verdict on each animal's newest value.

    Output: a_id, current, baseline, pct, verdict, source_id (the newest record).
    """
    w = Window.partitionBy(key).orderBy(*newest_first(rule.time_col, rule.id_col))
    newest = (facts.where(F.col(rule.value_col).isNotNull())
              .select(key, rule.time_col, rule.id_col, rule.value_col)
              .withColumn("_rank", F.dense_rank().over(w))
              .where(F.col("_rank") <= rule.take)
              .dropDuplicates([key, rule.id_col]))
    is_current = F.col("_rank") == 1
    value = F.col(rule.value_col)
    agg = newest.groupBy(key).agg(
        F.count(F.lit(1)).alias("_taken"),
        F.max(F.when(is_current, value)).cast("double").alias("current"),
        F.sum(F.when(~is_current, value)).alias("_rest"),
        F.max(F.when(is_current, F.col(rule.id_col))).alias("source_id"),
    )
    baseline = F.col("_rest").cast("double") / (F.col("_taken") - 1)
    enough = F.col("_taken") >= rule.min_taken
    return agg.select(key, "current", *verdict_columns(F.col("current"), baseline, enough,
                                                       rule.threshold), "source_id")


def history_check(facts: DataFrame, rule: SeriesRule, key: str = "a_id",
                  width: str = DEFAULT_BUCKET) -> DataFrame:
    """The rule's verdict at every record, as computed right after it was written.

    Each record is compared with the mean of up to ``take - 1`` earlier non-null
    values of its animal. The look-back runs per (animal, time bucket) with a
    halo of earlier rows (``careops.operators.series``), so a hot animal is
    spread over many tasks. Output: id, a_id, time, current, baseline, pct, verdict.
    """
    earlier = rule.take - 1
    min_prior = rule.min_taken - 1
    series = (facts.where(F.col(rule.value_col).isNotNull())
              .select(rule.id_col, key, rule.time_col, rule.value_col))
    rows, w = timeline(series, key, rule.time_col, rule.id_col, earlier, width=width)
    frame = w.rowsBetween(-earlier, -1)
    value = F.col(rule.value_col)
    scored = (rows
              .withColumn("_n", F.count(value).over(frame))
              .withColumn("_sum", F.sum(value).over(frame))
              .where(~F.col(HALO)))
    current = value.cast("double")
    baseline = F.col("_sum").cast("double") / F.col("_n")
    enough = F.col("_n") >= F.lit(max(min_prior, 1))
    return scored.select(rule.id_col, key, rule.time_col, current.alias("current"),
                         *verdict_columns(current, baseline, enough, rule.threshold))


def alert_identity(alert_type: Column, source_id: Column) -> Column:
    """A stable alert ID: the same alert type on the same source record gives the same ID."""
    return F.sha2(F.concat_ws("|", alert_type, source_id), 256).substr(1, 24)


def anomaly_scan(animal: DataFrame, weight_latest: DataFrame,
                 feeding_latest: DataFrame) -> DataFrame:
    """Anomalies of resident animals (life_status 'In_Zoo'), at most one per kind.

    Output: a_id, a_name, kind, current, baseline, pct, alert_type,
    expected_low, expected_high, status, alert_id.
    """
    parts = []
    for rule, latest in ((WEIGHT_RULE, weight_latest), (FEEDING_RULE, feeding_latest)):
        lo, hi = rule.band
        parts.append(latest.where(F.col("verdict") == "anomaly").select(
            "a_id", F.lit(rule.kind).alias("kind"), "current", "baseline", "pct",
            F.lit(rule.alert_type).alias("alert_type"),
            (F.col("baseline") * lo).alias("expected_low"),
            (F.col("baseline") * hi).alias("expected_high"),
            F.lit("pending").alias("status"),
            alert_identity(F.lit(rule.alert_type), F.col("source_id")).alias("alert_id")))
    resident = animal.where(F.col("life_status") == "In_Zoo").select("a_id", "a_name")
    hits = parts[0].unionByName(parts[1])
    return hits.join(resident, "a_id", "inner").select(
        "a_id", "a_name", "kind", "current", "baseline", "pct", "alert_type",
        "expected_low", "expected_high", "status", "alert_id")


__all__ = ["SeriesRule", "WEIGHT_RULE", "FEEDING_RULE", "latest_check", "history_check",
           "anomaly_scan", "alert_identity", "verdict_columns", "id_number"]
