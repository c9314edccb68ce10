"""Running highs, sliding sums, medians and coverage gaps against plain Python, over buckets of any width."""

import datetime as dt
import random
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from careops.operators.access import coverage_gaps
from careops.operators.running import highest_before, sliding_sums
from careops.operators.runs import abnormal_episodes, failed_logins
from careops.operators.trends import backtest_thresholds, exact_median
from careops.sources.tables import SCHEMAS

BASE = dt.datetime(2025, 12, 1)


@pytest.fixture(scope="module")
def events():
    rnd = random.Random(3)
    return [(i, rnd.choice("aaab"), BASE + dt.timedelta(hours=rnd.randrange(80)), rnd.choice([None, *range(50)])) for i in range(150)]


@pytest.mark.parametrize("width", ["1 hour", "7 hours", "30 days"])
def test_values_cross_buckets(spark, events, width):
    df = spark.createDataFrame(events, "id int, key string, at timestamp_ntz, v int")
    high = highest_before(df, "key", "at", [F.col("at"), F.col("id")], F.col("v"), "high", width)
    for i, key, at, _, value in high.collect():
        assert value == max((v for j, k, t, v in events if k == key and (t, j) < (at, i) and v is not None), default=None)
    sums = sliding_sums(df, "key", "at", "5 HOURS", ["v"], width).collect()
    assert len(sums) == len(events)
    for _, key, at, _, value in sums:
        assert value == sum(v or 0 for _, k, t, v in events if k == key and at - dt.timedelta(hours=5) < t <= at)


def test_exact_median(spark):
    rnd = random.Random(1)
    groups = {f"g{n}": [Decimal(rnd.randrange(-3000, 3000)) / 1000 for _ in range(n)] for n in (1, 2, 3, 4, 51, 200)}
    groups["same"] = [Decimal(7)] * 9
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v decimal(18,3)")
    assert {r.g: r["median"] for r in exact_median(rows, "g", "v").collect()} == pytest.approx({g: float(median(v)) for g, v in groups.items()})


def test_gaps_between_touching_nested_and_endless_shifts(spark):
    def at(day):
        return BASE + dt.timedelta(days=day)
    # Made-up shifts: a has nested, touching, repeated and backward ones, b an endless one, c one by unfit staff.
    shifts = [("E2", "a", at(-5), at(2)), ("E2", "a", at(0), at(1)), ("E3", "a", at(2), at(4)), ("E3", "a", at(2), at(4)),
              ("E2", "a", at(6), at(5)), ("E2", "a", at(6), at(6.5)), ("E2", "b", at(9), dt.datetime(9999, 1, 1)),
              ("E3", "c", at(0), at(30)), ("E4", "c", at(0), at(30)), ("E001", "c", at(29), at(40)), ("E2", None, at(0), at(9))]
    tables = [spark.createDataFrame([(str(i), e, "T001", s, t, a) for i, (e, a, s, t) in enumerate(shifts)], SCHEMAS["employee_shift"]),
              spark.createDataFrame([(e, e, "User", "active" if e != "E4" else "inactive", "", "F") for e in ("E001", "E2", "E3", "E4")],
                                    SCHEMAS["employee"]),
              spark.createDataFrame([(a, a, "cat" if a == "c" else "ant", "In_Zoo" if a != "x" else None) for a in "abcdx"], SCHEMAS["animal"]),
              spark.createDataFrame([("cat", "Carnivore")], SCHEMAS["species"]), spark.createDataFrame([(1, "E4", "Carnivore")], SCHEMAS["employee_skills"])]
    found = coverage_gaps(*tables, "2025-12-01 00:00:00", "2025-12-31 00:00:00", min_hours=36)
    assert sorted(map(tuple, found.collect())) == [
        ("a", at(4), at(6), 48.0), ("a", at(6.5), at(30), 564.0), ("b", at(0), at(9), 216.0), ("c", at(0), at(29), 696.0), ("d", at(0), at(30), 720.0)]
    assert coverage_gaps(*(t.limit(0) for t in tables), "2025-12-01", "2025-12-31").count() == 0


def test_empty_tables(spark):
    states, feedings, docs, status, animal = (spark.createDataFrame([], SCHEMAS[n]) for n in (
        "animal_state_record", "feeding_records", "care_documents", "status_type", "animal"))
    assert (abnormal_episodes(states, status).count(), failed_logins(docs).count(), backtest_thresholds(animal, states, feedings).count()) == (0, 0, 0)
