"""Trend rules over days rather than rows: 7-day deviations, deviation streaks, tiered
baselines, risk levels and per-species weight quantiles.

Most rules here read a bounded slice of history (the last 7 or 30 days before
``as_of``), so the date filter reaches the Parquet scan and the work is an
aggregate per animal, which Spark combines partially in every split before
the shuffle; a hot animal costs one partial row per split.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.ordering import id_number
from careops.operators.running import sliding_sums

EPOCH = datetime(1970, 1, 1)


def _ts(value: str | datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def micros(col: str | Column) -> Column:
    """A zone-less timestamp as microseconds since 1970-01-01 (for range frames)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), c)


def newest_key(time_col: str, id_col: str) -> Column:
    """Sort key of a fact; the largest is the newest (time, then numeric ID, then text)."""
    return F.struct(F.col(time_col), id_number(id_col), F.col(id_col))


def deviation_7d(facts: DataFrame, time_col: str, id_col: str, value_col: str,
                 as_of: str | datetime, threshold: float, fallback: bool = False, min_fallback: int = 3) -> DataFrame:
    """Animals whose latest value deviates more than ``threshold`` % from the recent mean.

    The window is the facts in (as_of - 7 days, as_of], latest included; it
    needs 3 facts (null values counted). With ``fallback`` a window with fewer
    uses 30 days instead, if these hold ``min_fallback`` facts. Output: a_id, current, avg, deviation_pct.
    """
    t = _ts(as_of)
    start = t - F.expr("INTERVAL 30 DAYS" if fallback else "INTERVAL 7 DAYS")
    recent = (facts.where((F.col(time_col) <= t) & (F.col(time_col) > start))
              .select("a_id", time_col, id_col, value_col).dropDuplicates([id_col]))
    in7 = F.col(time_col) > t - F.expr("INTERVAL 7 DAYS")
    v = F.col(value_col)
    agg = recent.groupBy("a_id").agg(
        F.count_if(in7).alias("_n7"),
        F.sum(F.when(in7, v)).alias("_s7"), F.count(F.when(in7, v)).alias("_c7"),
        F.count(F.lit(1)).alias("_n30"), F.sum(v).alias("_s30"), F.count(v).alias("_c30"),
        F.max_by(v, newest_key(time_col, id_col)).alias("_current"))
    use7 = F.col("_n7") >= 3
    ok = use7 | (F.lit(fallback) & (F.col("_n30") >= min_fallback))
    avg = F.when(use7, F.try_divide(F.col("_s7").cast("double"), F.col("_c7"))).otherwise(
        F.try_divide(F.col("_s30").cast("double"), F.col("_c30")))
    current = F.col("_current").cast("double")
    dev = F.try_divide(F.abs(current - F.col("_avg")), F.col("_avg")) * 100.0
    return (agg.where(ok).withColumn("_avg", avg)
            .select("a_id", current.alias("current"), F.col("_avg").alias("avg"), dev.alias("deviation_pct"))
            .where(F.col("current").isNotNull() & (F.col("deviation_pct") > threshold)))


def weight_deviation_7d(states: DataFrame, as_of: str | datetime = "2025-12-01 00:00:00",
                        threshold: float = 5.0, fallback: bool = False) -> DataFrame:
    out = deviation_7d(states, "datetime", "record_id", "weight", as_of, threshold, fallback)
    return out.select("a_id", F.col("current").alias("current_weight"), F.col("avg").alias("avg_weight"),
                      "deviation_pct")


def feeding_deviation_7d(feedings: DataFrame, as_of: str | datetime = "2025-12-01 00:00:00",
                         threshold: float = 30.0) -> DataFrame:
    out = deviation_7d(feedings, "feed_date", "feeding_id", "feeding_amount_kg", as_of, threshold)
    return out.select("a_id", F.col("current").alias("current_amount"), F.col("avg").alias("avg_amount"),
                      "deviation_pct")


def deviating_days(feedings: DataFrame, threshold: float = 0.20) -> DataFrame:
    """Per animal and day with a feeding: whether the day's last feeding deviates from its 7-day mean.

    The mean covers [t - 7 days, t) before the day's last feeding at t: six whole
    days, the day's own feedings before t, and those from seven days earlier that
    are no older than t - 7 days. So each feeding is looked at twice, however many
    an animal has a week, and only day totals are ordered. Output: a_id, day, deviates.
    """
    v, own = F.col("feeding_amount_kg"), F.col("_own")
    fed = (feedings.where(v.isNotNull()).select("a_id", "feed_date", "feeding_id", "feeding_amount_kg")
           .dropDuplicates(["feeding_id"]).withColumn("day", F.to_date("feed_date")))
    rows = (fed.withColumn("_own", F.lit(True))
            .unionByName(fed.withColumn("day", F.date_add("day", 7)).withColumn("_own", F.lit(False))))
    last = F.max(F.when(own, F.col("feed_date"))).over(Window.partitionBy("a_id", "day"))
    at_edge = F.when(own, F.col("feed_date") < F.col("_at")).otherwise(
        F.col("feed_date") >= F.col("_at") - F.expr("INTERVAL 7 DAYS"))
    per_day = (rows.withColumn("_at", last).where(F.col("_at").isNotNull()).groupBy("a_id", "day").agg(
        F.max_by(v, F.when(own, newest_key("feed_date", "feeding_id"))).cast("double").alias("_value"),
        F.sum(F.when(own, v)).alias("_total"), F.count_if(own).alias("_n"),
        F.sum(F.when(at_edge, v)).alias("_edge_total"), F.count_if(at_edge).alias("_edge_n")))
    whole = Window.partitionBy("a_id").orderBy(F.unix_date("day")).rangeBetween(-6, -1)
    total, n = (F.coalesce(F.col(f"_edge{c}"), F.lit(0)) + F.coalesce(F.sum(c).over(whole), F.lit(0)) for c in ("_total", "_n"))
    per_day = per_day.withColumn("_mean", F.try_divide(total.cast("double"), n))
    mean, value = F.col("_mean"), F.col("_value")
    deviates = F.coalesce((mean > 0) & (F.abs(value - mean) / mean > threshold), F.lit(False))
    return per_day.select("a_id", "day", deviates.alias("deviates"))


def trend_streaks(days: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive calendar days that all deviate.

    Gaps-and-islands over one row per animal and day: consecutive days share
    ``day - rank``. Output: a_id, start_day, end_day, days.
    """
    d = days.where(F.col("deviates"))
    w = Window.partitionBy("a_id").orderBy("day")
    island = F.date_sub(F.col("day"), F.row_number().over(w))
    return (d.withColumn("_island", island).groupBy("a_id", "_island")
            .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .where(F.col("days") >= min_days).select("a_id", "start_day", "end_day", "days"))


def tiered_check(facts: DataFrame, kind: str, time_col: str, id_col: str, value_col: str) -> DataFrame:
    """Newest value against a 7-day mean when 3 earlier values are recent, else a fallback baseline.

    Two aggregates and one join: the newest fact per animal, then the earlier
    facts' recent sum and count, overall sum and count and the previous value.
    Output: a_id, kind, tier, current, baseline, pct, is_anomaly.
    """
    f = (facts.where(F.col(value_col).isNotNull()).select("a_id", time_col, id_col, value_col)
         .dropDuplicates([id_col]).withColumn("_k", newest_key(time_col, id_col)))
    latest = f.groupBy("a_id").agg(F.max("_k").alias("_cur_k"),
                                   F.max_by(F.col(value_col), F.col("_k")).alias("_cur"))
    earlier = f.join(latest, "a_id").where(F.col("_k") < F.col("_cur_k"))
    v = F.col(value_col)
    recent = F.col(time_col) >= F.col("_cur_k")[time_col] - F.expr("INTERVAL 7 DAYS")
    stats = earlier.groupBy("a_id").agg(
        F.count_if(recent).alias("_rn"), F.sum(F.when(recent, v)).alias("_rs"),
        F.count(F.lit(1)).alias("_n"), F.sum(v).alias("_s"), F.max_by(v, F.col("_k")).alias("_prev"))
    j = latest.join(stats, "a_id", "left")
    rlimit, flimit = (15.0, 20.0) if kind == "weight" else (50.0, 50.0)
    fallback_base = F.col("_prev").cast("double") if kind == "weight" else F.col("_s").cast("double") / F.col("_n")
    tier = (F.when(F.coalesce(F.col("_rn"), F.lit(0)) >= 3, F.lit("recent"))
            .when(F.coalesce(F.col("_n"), F.lit(0)) > 0, F.lit("fallback")).otherwise(F.lit("none")))
    baseline = (F.when(tier == "recent", F.col("_rs").cast("double") / F.col("_rn"))
                .when(tier == "fallback", fallback_base))
    limit = F.when(tier == "recent", F.lit(rlimit)).otherwise(F.lit(flimit))
    current = F.col("_cur").cast("double")
    pct = F.when(F.col("_base") != 0, (current - F.col("_base")) / F.col("_base") * 100.0)
    return (j.withColumn("_base", baseline)
            .select("a_id", F.lit(kind).alias("kind"), tier.alias("tier"), current.alias("current"),
                    F.col("_base").alias("baseline"), pct.alias("pct"),
                    F.coalesce(F.abs(pct) > limit, F.lit(False)).alias("is_anomaly")))


def tiered_anomaly(states: DataFrame, feedings: DataFrame) -> DataFrame:
    return (tiered_check(states, "weight", "datetime", "record_id", "weight")
            .unionByName(tiered_check(feedings, "feeding", "feed_date", "feeding_id", "feeding_amount_kg")))


def risk_factors(states: DataFrame, feedings: DataFrame,
                 as_of: str | datetime = "2025-12-01 00:00:00") -> DataFrame:
    """Animals with any documented risk factor and the highest risk level among them."""
    t = _ts(as_of)
    fed = feedings.where(F.col("feed_date") <= t)
    streak = (trend_streaks(deviating_days(fed)).where(F.col("end_day") >= F.to_date(t - F.expr("INTERVAL 7 DAYS")))
              .select("a_id").distinct().withColumn("streak_flag", F.lit(True)))
    weight = weight_deviation_7d(states, as_of).select("a_id", F.lit(True).alias("weight_flag"))
    feeding = feeding_deviation_7d(feedings, as_of).select("a_id", F.lit(True).alias("feeding_flag"))
    newest_state = (states.where(F.col("datetime") <= t).groupBy("a_id")
                    .agg(F.max_by("state_id", newest_key("datetime", "record_id")).alias("_state"))
                    .where(F.col("_state") != 1).select("a_id", F.lit(True).alias("state_flag")))
    flags = (streak.join(weight, "a_id", "full").join(newest_state, "a_id", "full")
             .join(feeding, "a_id", "full"))
    names = ["streak_flag", "weight_flag", "state_flag", "feeding_flag"]
    out = flags.select("a_id", *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in names])
    level = (F.when(F.col("streak_flag"), F.lit("highest"))
             .when(F.col("weight_flag") | F.col("state_flag"), F.lit("high")).otherwise(F.lit("medium")))
    return out.withColumn("level", level)


def species_weight_quantiles(animal: DataFrame, states: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per species the 10th, 50th and 90th percentile of animals' latest weights.

    ``percentile_approx`` keeps a bounded sketch per species and merges the
    sketches across splits, so a species with very many animals is still one
    small aggregate; with ``accuracy`` 10000 the rank error is at most n/10000.
    """
    latest = (states.where(F.col("weight").isNotNull()).groupBy("a_id")
              .agg(F.max_by("weight", newest_key("datetime", "record_id")).cast("double").alias("w")))
    j = latest.join(animal.select("a_id", "species"), "a_id", "inner")
    q = F.percentile_approx("w", [0.1, 0.5, 0.9], accuracy)
    return (j.groupBy("species").agg(F.count(F.lit(1)).alias("animals"), q.alias("_q"))
            .select("species", "animals", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def exact_median(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``group`` and the exact ``median`` of its values (even number: the mean of the middle two).

    Equal values are counted before anything is put in order. Whole numbers
    then split a group into ranges whose counts say where its middle lies, so a
    group is never in one task.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", F.floor(value))
    ranges = counts.groupBy(group, "_range").agg(F.sum("_n").alias("_n"))
    upto = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    all_ = ranges.groupBy(group).agg(F.sum("_n").alias("_total"))
    low, high = F.expr("(_total + 1) div 2"), F.expr("_total div 2 + 1")
    middle = (ranges.withColumn("_before", F.coalesce(F.sum("_n").over(upto), F.lit(0))).join(all_, group)
              .where((F.col("_before") < high) & (F.col("_before") + F.col("_n") >= low)).drop("_n"))
    inside = Window.partitionBy(group, "_range").orderBy(value)
    last = F.col("_before") + F.sum("_n").over(inside)
    placed = counts.join(middle, [group, "_range"]).withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_n") + 1)

    def at(rank: Column) -> Column:
        return F.min(F.when((F.col("_first") <= rank) & (rank <= F.col("_last")), F.col(value))).cast("double")
    return placed.groupBy(group).agg(((at(low) + at(high)) / 2).alias("median"))


def weight_deviation_by_species(animal: DataFrame, states: DataFrame, as_of: str | datetime = "2025-12-01 00:00:00",
                                large_kg: float = 500, threshold: int = 5, large_threshold: int = 8) -> DataFrame:
    """Animals whose latest weight strays from their recent mean by more than their species' threshold.

    Species whose animals' median weight is at least ``large_kg`` have the wider one.
    """
    past = states.where(F.col("datetime") <= _ts(as_of))
    off = deviation_7d(past, "datetime", "record_id", "weight", as_of, min(threshold, large_threshold), True, min_fallback=1)
    newest = (past.where("weight IS NOT NULL").groupBy("a_id")
              .agg(F.max_by("weight", newest_key("datetime", "record_id")).alias("weight")))
    of = animal.select("a_id", "species")
    large = (exact_median(newest.join(of, "a_id").where("species IS NOT NULL"), "species", "weight")
             .where(F.col("median") >= large_kg).select("species", F.lit(True).alias("_large")))
    limit = F.when(F.col("_large"), F.lit(large_threshold)).otherwise(threshold)
    return (off.join(of, "a_id", "left").join(large, "species", "left").withColumn("threshold", limit)
            .where(F.col("deviation_pct") > F.col("threshold"))
            .select("a_id", "species", "threshold", F.col("current").alias("current_weight"), F.col("avg").alias("avg_weight"),
                    "deviation_pct"))


WEIGHT_THRESHOLDS = (3, 4, 5, 6, 7, 8, 9, 10)
FEEDING_THRESHOLDS = (20, 25, 30, 35, 40)


def threshold_counts(facts: DataFrame, time_col: str, id_col: str, value_col: str, animal: DataFrame,
                     thresholds: tuple[int, ...]) -> DataFrame:
    """Per species and threshold: records checked against their 7-day mean, and those further from it than that.

    A record is checked if its last 7 days hold 3 records and a positive mean.
    Every record is compared once; one aggregate counts all thresholds.
    """
    rows = (facts.select("a_id", time_col, id_col, value_col).dropDuplicates([id_col])
            .select("a_id", time_col, F.col(value_col).alias("value"), F.lit(1).alias("records"),
                    F.coalesce(value_col, F.lit(0)).alias("total"), F.col(value_col).isNotNull().cast("int").alias("filled")))
    means = sliding_sums(rows, "a_id", time_col, "7 DAYS", ["records", "total", "filled"])
    total = F.col("total_sum").cast("double")
    deviation = F.round(F.abs(F.col("value") * F.col("filled_sum") - F.col("total_sum")).cast("double") / total * 100, 6)
    checked = (means.where("value IS NOT NULL AND records_sum >= 3 AND total_sum > 0")
               .select("a_id", deviation.alias("deviation")).join(animal.select("a_id", "species"), "a_id"))
    counts = checked.groupBy("species").agg(
        F.count(F.lit(1)).alias("checked"), *(F.count_if(F.col("deviation") > t).alias(f"over_{t}") for t in thresholds))
    flagged = F.explode(F.array(*(F.struct(F.lit(t).alias("threshold"), F.col(f"over_{t}").alias("flagged")) for t in thresholds)))
    return counts.select("species", "checked", flagged.alias("f")).select("species", "f.threshold", "checked", "f.flagged")


def backtest_thresholds(animal: DataFrame, states: DataFrame, feedings: DataFrame) -> DataFrame:
    """The 7-day deviation rules replayed over all weights and feedings at every suggested threshold."""
    parts = [("weight", states, "datetime", "record_id", "weight", WEIGHT_THRESHOLDS),
             ("feeding", feedings, "feed_date", "feeding_id", "feeding_amount_kg", FEEDING_THRESHOLDS)]
    weights, fed = (threshold_counts(facts, at, id_col, value, animal, thresholds).select(F.lit(kind).alias("kind"), "*")
                    for kind, facts, at, id_col, value, thresholds in parts)
    return weights.unionByName(fed)
