"""Day-based trend rules against DuckDB, and the quantile error bound."""

from __future__ import annotations

import datetime as dt
import math
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from careops.operators import trends as op
from careops.plans import trends as plans
from careops.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same

CASES = [
    (plans.weight_deviation_7d, plans.WEIGHT_DEVIATION_7D_SQL),
    (plans.feeding_deviation_7d, plans.FEEDING_DEVIATION_7D_SQL),
    (plans.feeding_trend_streaks, plans.FEEDING_TREND_STREAKS_SQL),
    (plans.tiered_anomaly, plans.TIERED_ANOMALY_SQL),
    (plans.risk_factors, plans.RISK_FACTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_medium_tables(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def feedings_df(spark, rows):
    """rows: (feeding_id, a_id, amount, day, hour); made up for the test."""
    data = [(fid, a, "F001", Decimal(str(v)), dt.datetime(2025, 3, 1) + dt.timedelta(days=d, hours=h), "E001")
            for fid, a, v, d, h in rows]
    return spark.createDataFrame(data, SCHEMAS["feeding_records"])


def test_streak_needs_three_consecutive_days(spark):
    # Ten steady days, then three jumping days, a quiet day, and two more jumps.
    rows = [(str(i), "A1", 10, i, 8) for i in range(10)]
    rows += [("20", "A1", 20, 10, 8), ("21", "A1", 30, 11, 8), ("22", "A1", 45, 12, 8)]
    rows += [("24", "A1", 70, 14, 8), ("25", "A1", 110, 15, 8)]
    out = op.trend_streaks(op.deviating_days(feedings_df(spark, rows))).collect()
    assert [(r["start_day"], r["end_day"], r["days"]) for r in out] == \
        [(dt.date(2025, 3, 11), dt.date(2025, 3, 13), 3)]


def test_week_before_the_last_feeding_at_its_edges(spark):
    # The day's last feeding is at 8:00 on day 7. Of day 0 only what was fed from 8:00 on counts, of day 7 what came before 8:00.
    early = [("1", "A1", 900, 0, 7), ("2", "A1", 10, 0, 8), ("3", "A1", 10, 7, 7)]
    for amount, deviates in ((12, False), (13, True)):
        rows = early + [("4", "A1", 500, 7, 8), ("5", "A1", amount, 7, 8)]
        days = {r["day"]: r["deviates"] for r in op.deviating_days(feedings_df(spark, rows)).collect()}
        assert days == {dt.date(2025, 3, 1): True, dt.date(2025, 3, 8): deviates}


def busy_animal(spark, feedings=60_000):
    """One animal fed 10 kg every ten seconds for a week, and 20 kg at the end of its last three days; made up for the test."""
    n = spark.range(feedings).withColumn("at", F.expr("timestamp_ntz'2025-11-23 00:00:00' + make_dt_interval(0, 0, 0, id * 10)"))
    last = F.expr("day(at) IN (27, 28) AND date_format(at, 'HH:mm:ss') = '23:59:50' OR id = %d" % (feedings - 1))
    return n.select(F.col("id").cast("string").alias("feeding_id"), F.lit("A1").alias("a_id"), F.lit("F001").alias("f_id"),
                    F.when(last, 20).otherwise(10).cast("decimal(18,3)").alias("feeding_amount_kg"), F.col("at").alias("feed_date"),
                    F.lit("E001").alias("fed_by"))


def test_streaks_of_an_animal_fed_very_often(spark):
    # Summing the week anew for each feeding takes minutes here.
    began = time.monotonic()
    out = op.trend_streaks(op.deviating_days(busy_animal(spark))).collect()
    assert [(r["start_day"], r["end_day"]) for r in out] == [(dt.date(2025, 11, 27), dt.date(2025, 11, 29))]
    assert time.monotonic() - began < 60


def test_quantiles_within_rank_error(spark, medium):
    got = {r["species"]: r for r in plans.species_weight_quantiles(spark, medium).collect()}
    states = read_table(spark, medium, "animal_state_record").where("weight IS NOT NULL")
    per_animal = {}
    for r in states.select("a_id", "datetime", "record_id", "weight").collect():
        k = (r["datetime"], int(r["record_id"]))
        if r["a_id"] not in per_animal or k > per_animal[r["a_id"]][0]:
            per_animal[r["a_id"]] = (k, float(r["weight"]))
    groups = {}
    for r in read_table(spark, medium, "animal").collect():
        if r["a_id"] in per_animal:
            groups.setdefault(r["species"], []).append(per_animal[r["a_id"]][1])
    assert set(got) == set(groups)
    for species, values in groups.items():
        values.sort()
        n = len(values)
        assert got[species]["animals"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[species][col]]
            assert any(abs(rk - target) <= 0.01 * n + 1 for rk in ranks), (species, col)


def test_risk_of_an_animal_fed_very_often(spark):
    # Its streak makes the highest level; summing the week anew for each feeding takes minutes here.
    began = time.monotonic()
    states = spark.createDataFrame([], SCHEMAS["animal_state_record"])
    out = op.risk_factors(states, busy_animal(spark)).collect()
    assert [(r["a_id"], r["streak_flag"], r["level"]) for r in out] == [("A1", True, "highest")]
    assert time.monotonic() - began < 60
