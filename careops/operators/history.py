"""Recent records per animal: newest feedings, newest body records, trend series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.operators.topk import newest_per_key
from careops.operators.trends import newest_key
from careops.sources.documents import text, time


def recent_feedings(feedings: DataFrame, feeds: DataFrame, k: int = 10) -> DataFrame:
    """Each animal's ``k`` newest feedings of known feeds, with feed names."""
    named = feedings.join(feeds.select("f_id", "feed_name"), "f_id", "inner")
    top = newest_per_key(named, "a_id", "feed_date", "feeding_id", k)
    return top.select("a_id", "feeding_id", "feed_date", "feed_name", "feeding_amount_kg", "rank")


def recent_weights(states: DataFrame, k: int = 10) -> DataFrame:
    """Each animal's ``k`` newest body records, null weights included."""
    top = newest_per_key(states, "a_id", "datetime", "record_id", k)
    return top.select("a_id", "record_id", "datetime", "weight", "rank")


def off_diet_feedings(feedings: DataFrame, animal: DataFrame, diet: DataFrame, feeds: DataFrame) -> DataFrame:
    """Feedings of known animals with a feed that their species may not eat.

    A species without any diet entry may eat nothing. Copies of a record count once;
    they are dropped last, when only the few wrong feedings are left to shuffle.
    """
    allowed = diet.join(feeds, "f_id", "left_semi").select("species", "f_id")
    wrong = (feedings.join(animal.select("a_id", "species").distinct(), "a_id")
             .join(allowed, ["species", "f_id"], "left_anti").dropDuplicates(["feeding_id"]))
    return (wrong.join(feeds.select("f_id", "feed_name").dropDuplicates(["f_id"]), "f_id", "left")
            .select("feeding_id", "a_id", "species", "f_id", "feed_name", "feeding_amount_kg", "feed_date", "fed_by"))


def animal_trends(states: DataFrame, feedings: DataFrame, feeds: DataFrame, k: int = 5) -> DataFrame:
    """Each animal's ``k`` newest weights and feedings as one series table."""
    w = recent_weights(states, k).select(
        "a_id", F.lit("weight").alias("series"), F.col("record_id").alias("source_id"),
        F.col("datetime").alias("ts"), F.lit(None).cast("string").alias("feed_name"),
        F.col("weight").alias("value"))
    f = recent_feedings(feedings, feeds, k).select(
        "a_id", F.lit("feeding").alias("series"), F.col("feeding_id").alias("source_id"),
        F.col("feed_date").alias("ts"), "feed_name", F.col("feeding_amount_kg").alias("value"))
    return w.unionByName(f)


def daily_history(states: DataFrame, feedings: DataFrame, alert_docs: DataFrame) -> DataFrame:
    """One row per animal and day with a body record, a feeding or an alert: last weight and state, food, alerts.

    All three kinds meet in one aggregate, which Spark combines before the shuffle.
    """
    body = states.dropDuplicates(["record_id"]).select(
        "a_id", F.to_date("datetime").alias("day"), newest_key("datetime", "record_id").alias("key"), "weight", "state_id")
    fed = feedings.dropDuplicates(["feeding_id"]).select(
        "a_id", F.to_date("feed_date").alias("day"), F.col("feeding_amount_kg").alias("amount"), F.lit(1).alias("feeding"))
    alerts = alert_docs.select(text("animal_id").alias("a_id"), F.to_date(F.coalesce(time("created_at"), time("timestamp"))).alias("day"),
                               F.lit(1).alias("alert")).where("a_id IS NOT NULL AND day IS NOT NULL")
    rows = body.unionByName(fed, allowMissingColumns=True).unionByName(alerts, allowMissingColumns=True)
    return rows.groupBy("a_id", "day").agg(
        F.max_by("weight", F.when(F.col("weight").isNotNull(), F.col("key"))).alias("weight"), F.max_by("state_id", "key").alias("state_id"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,3)").alias("fed_kg"), F.count("feeding").alias("feedings"),
        F.count("alert").alias("alerts"))
