"""Runs of like events in a row: spells of abnormal health, failed logins.

A run ends with the next event of the other kind. Every event is tagged with the
last such closing event before it, which runs across time buckets as a small
summary, so a run and the event that ends it form one group that Spark aggregates
partially, however long the run is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.functions.ordering import oldest_first
from careops.functions.parsing import doc_time
from careops.operators.running import highest_before
from careops.operators.trends import newest_key
from careops.sources.documents import documents, text
from careops.sources.tables import distinct_facts

NORMAL = 1


def abnormal_episodes(states: DataFrame, status_types: DataFrame) -> DataFrame:
    """Each animal's runs of records in another state than normal, with the states seen and the record that ended it."""
    order = newest_key("datetime", "record_id")
    abnormal = F.coalesce(F.col("state_id") != NORMAL, F.lit(True))
    names = status_types.select(F.col("s_id").alias("state_id"), "s_name")
    records = (distinct_facts(states.select("record_id", "a_id", "datetime", "state_id"), "record_id")
               .join(names, "state_id", "left")
               .select("record_id", "a_id", "datetime", abnormal.alias("abnormal"),
                       F.struct("state_id", F.coalesce("s_name", F.col("state_id").cast("string")).alias("name")).alias("state")))
    since = highest_before(records, "a_id", "datetime", oldest_first("datetime", "record_id"), F.when(~F.col("abnormal"), order), "since")

    def seen(value):
        return F.when(F.col("abnormal"), value)
    return (since.groupBy("a_id", "since").agg(
        F.min_by("record_id", seen(order)).alias("first_record_id"), F.min(seen(F.col("datetime"))).alias("started"),
        F.max(seen(F.col("datetime"))).alias("last_seen"), F.min(F.when(~F.col("abnormal"), F.col("datetime"))).alias("ended"),
        F.count_if("abnormal").alias("records"), F.sort_array(F.collect_set(seen(F.col("state")))).alias("states"))
        .where("records > 0")
        .select("first_record_id", "a_id", "started", "last_seen", "ended", "records", F.col("states.name").alias("states")))


def failed_logins(raw_documents: DataFrame, min_failures: int = 3) -> DataFrame:
    """Runs of at least ``min_failures`` failed logins per employee ID, and the success that ended each.

    At equal times failures count as first. IDs need not belong to known staff.
    """
    attempts = (documents(raw_documents, "login_logs")
                .select(text("employee_id").alias("employee_id"), doc_time(text("timestamp")).alias("at"), text("status").alias("status"))
                .where(F.col("status").isin("failed", "success") & F.col("employee_id").isNotNull() & F.col("at").isNotNull())
                .groupBy("employee_id", "at", (F.col("status") == "success").alias("success")).agg(F.count(F.lit(1)).alias("n")))
    since = highest_before(attempts, "employee_id", "at", [F.col("at"), F.col("success")], F.when(F.col("success"), F.col("at")), "since")
    failed = F.when(~F.col("success"), F.col("at"))
    return (since.groupBy("employee_id", "since").agg(
        F.min(failed).alias("first_failed"), F.max(failed).alias("last_failed"),
        F.sum(F.when(~F.col("success"), F.col("n")).otherwise(0)).alias("failures"),
        F.max(F.when(F.col("success"), F.col("at"))).alias("succeeded_at"))
        .where(F.col("failures") >= min_failures).drop("since"))
