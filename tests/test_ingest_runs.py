"""Runs of the ingestion jobs one after another: every log adds to the tables that the last one left."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from careops.plans import ingest
from careops.sources.sinks import publish, published
from careops.sources.tables import read_table
from tests.compare import rows_of


@pytest.fixture(scope="module")
def logs(spark, small, tmp_path_factory):
    """The request log cut into two folders by time."""
    log = read_table(spark, small, "action_requests")
    folders = []
    for name, condition in (("first", "received_at < '2025-12-16'"), ("second", "received_at >= '2025-12-16'")):
        folders.append(str(tmp_path_factory.mktemp(name)))
        log.where(condition).write.parquet(f"{folders[-1]}/action_requests.parquet")
    return folders


JOBS = [(ingest.ingest_feedings, ["feeding_records", "feeding_inventory"]), (ingest.ingest_restocks, ["feeding_inventory"]),
        (ingest.assign_shifts, ["employee_shift"]), (ingest.ingest_weights, ["animal_state_record"])]


@pytest.mark.parametrize("job,tables", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_two_logs_in_turn_equal_one(spark, small, logs, tmp_path, job, tables):
    apart, whole = str(tmp_path / "apart"), str(tmp_path / "whole")
    alerts = {"alert_log": str(tmp_path / "alerts")} if job is ingest.ingest_weights else {}
    first, second = (job(spark, small, apart, log=log, **alerts) for log in logs)
    once = job(spark, small, whole, **({"alert_log": str(tmp_path / "all")} if alerts else {}))
    assert rows_of(first.unionByName(second)) == rows_of(once)
    assert rows_of(job(spark, small, apart, log=logs[0], **alerts)) == rows_of(first)
    for name in tables:
        table = ingest.current_table(spark, small, name, apart)
        assert rows_of(table) == rows_of(ingest.current_table(spark, small, name, whole))
        added = table.count() - read_table(spark, small, name).count()
        assert added >= once.where("accepted").count() > 0
    if alerts:
        read = [spark.read.parquet(str(tmp_path / name)) for name in ("alerts", "all")]
        assert rows_of(read[0]) == rows_of(read[1]) and read[0].count()


def test_a_stopped_write_is_not_seen(spark, tmp_path):
    path = str(tmp_path / "rows")
    assert published(spark, path) is None
    publish(spark.range(3), path)
    spark.range(5).write.parquet(f"{path}/part-stopped")  # written, but never marked
    publish(spark.range(3).withColumn("id", F.col("id") + 3), path)
    assert sorted(r.id for r in published(spark, path).collect()) == list(range(6))
