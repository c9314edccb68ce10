"""Latest-value and history anomaly checks, against DuckDB and hand-made series."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from careops.operators import anomaly as op
from careops.plans import anomaly as plans
from careops.sources.tables import SCHEMAS
from tests.compare import assert_same


def states_df(spark, rows):
    """rows: (record_id, a_id, weight, day) with one record per day from 2025-01-01."""
    data = [(rid, a, None if w is None else Decimal(str(w)), dt.datetime(2025, 1, 1) + dt.timedelta(days=d),
             "E001", 1) for rid, a, w, d in rows]
    return spark.createDataFrame(data, SCHEMAS["animal_state_record"])


def series(spark, a_id, values, start_id=1):
    return states_df(spark, [(str(start_id + i), a_id, v, i) for i, v in enumerate(values)])


@pytest.mark.parametrize("values,verdict,pct", [
    ([100, 100], "insufficient_data", 0.0),
    ([100, 100, 110], "normal", 10.0),
    ([100, 100, None, 80], "anomaly", -20.0),
    ([1000, 100, 100, 100, 100, 100, 100], "normal", 0.0),
    ([0, 0, 5], "zero_baseline", 0.0),
    ([1.0, 1.0, 1.1], "anomaly", None),
])
def test_weight_boundaries(spark, values, verdict, pct):
    out = op.latest_check(series(spark, "A1", values), op.WEIGHT_RULE).collect()
    assert len(out) == 1 and out[0]["verdict"] == verdict
    if pct is not None:
        assert out[0]["pct"] == pytest.approx(pct)


@pytest.mark.parametrize("values,verdict,pct", [
    ([10], "insufficient_data", 0.0),
    ([10, 14], "normal", 40.0),
    ([10, 5], "anomaly", -50.0),
])
def test_feeding_boundaries(spark, values, verdict, pct):
    df = series(spark, "A1", values).withColumnRenamed("record_id", "feeding_id") \
        .withColumnRenamed("weight", "feeding_amount_kg").withColumnRenamed("datetime", "feed_date")
    out = op.latest_check(df, op.FEEDING_RULE).collect()
    assert out[0]["verdict"] == verdict and out[0]["pct"] == pytest.approx(pct)


def test_copies_count_once_and_ids_sort_as_numbers(spark):
    # Same day for all, so the numeric ID decides; '10' is newer than '9'.
    rows = [("9", "A1", 100, 0), ("10", "A1", 150, 0), ("10", "A1", 150, 0), ("8", "A1", 100, 0)]
    out = op.latest_check(states_df(spark, rows), op.WEIGHT_RULE).collect()[0]
    assert out["current"] == 150.0 and out["baseline"] == 100.0 and out["verdict"] == "anomaly"


def test_history_newest_row_equals_latest(spark):
    values = [100, 104, None, 98, 130, 101, 99, 150]
    df = series(spark, "A1", values)
    hist = {r["record_id"]: r for r in op.history_check(df, op.WEIGHT_RULE).collect()}
    latest = op.latest_check(df, op.WEIGHT_RULE).collect()[0]
    newest = hist[latest["source_id"]]
    assert (newest["verdict"], newest["pct"]) == (latest["verdict"], latest["pct"])
    assert hist["1"]["verdict"] == "insufficient_data" and hist["2"]["verdict"] == "insufficient_data"
    assert "3" not in hist


def test_weight_anomaly_matches_sql(spark, medium):
    assert_same(plans.weight_anomaly(spark, medium), medium, plans.WEIGHT_ANOMALY_SQL)


def test_feeding_anomaly_matches_sql(spark, medium):
    assert_same(plans.feeding_anomaly(spark, medium), medium, plans.FEEDING_ANOMALY_SQL)


def test_histories_match_sql(spark, medium):
    assert_same(plans.weight_anomaly_history(spark, medium), medium, plans.WEIGHT_ANOMALY_HISTORY_SQL)
    assert_same(plans.feeding_anomaly_history(spark, medium), medium, plans.FEEDING_ANOMALY_HISTORY_SQL)


def test_daily_scan_matches_sql_and_reruns_add_nothing(spark, small):
    when = dt.datetime(2025, 12, 1, 6, 0, 0)
    out = plans.daily_anomaly_scan(spark, small, scan_time=when)
    assert_same(out, small, plans.DAILY_ANOMALY_SCAN_SQL,
                ["a_id", "a_name", "kind", "current", "baseline", "pct", "alert_type",
                 "expected_low", "expected_high", "status", "alert_id"])
    log = spark.conf.get("careops.output.dir") + "/health_alert_log"
    first = spark.read.parquet(log).count()
    plans.daily_anomaly_scan(spark, small, scan_time=when)
    plans.daily_anomaly_scan(spark, small, scan_time=when + dt.timedelta(days=1))
    assert spark.read.parquet(log).count() == first == out.count()


@pytest.mark.parametrize("width", ["1 minute", "7 days", "3650 days"])
def test_history_does_not_depend_on_bucket_width(spark, small, width):
    from careops.sources.tables import read_table
    states = read_table(spark, small, "animal_state_record")
    assert_same(op.history_check(states, op.WEIGHT_RULE, width=width), small, plans.WEIGHT_ANOMALY_HISTORY_SQL)
