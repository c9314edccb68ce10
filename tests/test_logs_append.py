"""Logs keep every entry of every run, and requests with missing fields are refused. All rows are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from careops.functions.parsing import to_kg
from careops.operators import changes as op
from careops.sources.requests import parsed_requests
from careops.sources.sinks import append_alerts, append_log

REQUESTS = "request_id long, received_at timestamp_ntz, action string, payload string"


def requests(spark, action, *payloads):
    rows = spark.createDataFrame([(i, action, json.dumps(p)) for i, p in enumerate(payloads)], "request_id long, action string, payload string")
    timed = rows.withColumn("received_at", F.lit("2025-12-01 08:00:00").cast("timestamp_ntz"))
    return parsed_requests(timed.select("request_id", "received_at", "action", "payload"), action)


def test_a_log_keeps_all_inputs_and_takes_each_entry_once(spark, tmp_path):
    path = str(tmp_path / "log")
    first = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "log_id string, text string")
    second = spark.createDataFrame([("3", "c"), ("100", "d"), ("101", None)], "log_id string, text string")
    for rows in (first, second, second, first):
        append_log(spark, rows, path, "log_id", "logins")
    log = spark.read.parquet(path).select("log_id", "text").collect()
    assert sorted(map(tuple, log), key=str) == sorted([("1", "a"), ("2", "b"), ("3", "c"), ("100", "d"), ("101", None)], key=str)


def test_alert_writers_share_one_schema(spark, tmp_path):
    path = str(tmp_path / "alerts")
    append_alerts(spark, spark.createDataFrame([("a", 1.5, "weight")], "alert_id string, detected_value double, kind string"), path, "scan")
    append_alerts(spark, spark.createDataFrame([("b", "E001")], "alert_id string, recorded_by string"), path, "warnings")
    rows = {r.alert_id: r for r in spark.read.parquet(path).collect()}
    assert rows["a"].kind == "weight" and rows["b"].recorded_by == "E001" and rows["b"].kind is None


def test_decisions_without_a_status_are_refused(spark):
    docs = spark.createDataFrame([("x", "{}")], "_id string, doc string").withColumn("v", F.parse_json("doc"))
    decided = op.triage_alerts(requests(spark, "confirm_health_alert", {"alert_id": "x"}, {"alert_id": "x", "status": None},
                                        {"alert_id": "x", "status": "CONFIRMED"}), docs)
    assert [r.reason for r in decided.orderBy("request_id").collect()] == ["bad_decision", "bad_decision", None]


def test_corrections_without_table_or_field_are_refused(spark):
    feedings = spark.createDataFrame([("1", "A001", "F001", None, None)], "feeding_id string, a_id string, f_id string, "
                                     "feeding_amount_kg decimal(18,3), fed_by string").withColumn("feed_date", F.lit(None).cast("timestamp_ntz"))
    states = spark.createDataFrame([("1", "A001", None, None, 1)], "record_id string, a_id string, weight decimal(18,3), "
                                   "recorded_by string, state_id int").withColumn("datetime", F.lit(None).cast("timestamp_ntz"))
    feeds = spark.createDataFrame([("F001",)], "f_id string")
    whole = {"user_id": "E001", "table": "animal_state_record", "record_id": "1", "col_name": "weight", "new_val": 3}
    partial = [{k: v for k, v in whole.items() if k != gone} for gone in ("table", "col_name")]
    decided = op.correct_records(requests(spark, "correct_record", *partial, {**whole, "col_name": None}, whole), feedings, states, feeds)
    assert [r.reason for r in decided.orderBy("request_id").collect()] == ["bad_field"] * 3 + [None]


@pytest.mark.parametrize("typed, grams", [("0.00149999999999", "0.001"), ("0.0015", "0.002"), ("\t 7.25\n", "7.250"),
                                          ("-1.2345000000001", "-1.235"), ("1e3", "1000.000"), ("7,5", None), ("nan", None)])
def test_kilograms_are_rounded_once(spark, typed, grams):
    value = spark.createDataFrame([(typed,)], "t string").select(to_kg(F.col("t"))).first()[0]
    assert (None if value is None else str(value)) == grams
