"""The feed stock ledger: balances, reconciliation with feedings, validation.

The ledger is signed: purchases add stock, feedings debit it with a link to the
feeding. Stock is never stored; it is the sum of a feed's entries. Aggregates
run as partial plus final aggregation, so a busy feed's entries are summed in
every input partition before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careops.operators.ids import max_numeric_id_value
from careops.operators.running import bucket_sums, merge_buckets
from careops.sources.tables import distinct_facts

STOCK = "decimal(28,3)"


def stock_per_feed(ledger: DataFrame) -> DataFrame:
    """f_id, current_stock: the sum of each feed's distinct ledger entries."""
    return (distinct_facts(ledger, "stock_entry_id").groupBy("f_id")
            .agg(F.sum("quantity_delta_kg").cast(STOCK).alias("current_stock")))


def inventory_report(feeds: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stock of every known feed (0 without entries), lowest first."""
    stock = stock_per_feed(ledger)
    return (feeds.join(stock, "f_id", "left")
            .select("f_id", F.col("feed_name").alias("f_name"), F.lit("kg").alias("unit"),
                    F.coalesce("current_stock", F.lit(0).cast(STOCK)).alias("current_stock"))
            .orderBy("current_stock", "f_id"))


def low_stock(report: DataFrame, threshold: float = 50) -> DataFrame:
    """Report rows with is_low: stock strictly below ``threshold``."""
    return report.select("f_id", "f_name", "current_stock",
                         (F.col("current_stock") < F.lit(threshold)).alias("is_low"))


def stock_sufficiency(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each request (request_id, f_id, amount) against its feed's stock, consuming nothing."""
    stock = stock_per_feed(ledger)
    return (requests.join(stock, "f_id", "left")
            .select("request_id", "f_id", "amount",
                    F.coalesce("current_stock", F.lit(0).cast(STOCK)).alias("current_stock"))
            .withColumn("sufficient", F.col("current_stock") >= F.col("amount")))


def ledger_reconciliation(feedings: DataFrame, ledger: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per feed: food fed, stock debited for feedings, the gap and whether it is within tolerance."""
    fed = (distinct_facts(feedings, "feeding_id")
           .select("f_id", F.col("feeding_amount_kg").alias("fed"), F.lit(None).cast("decimal(18,3)").alias("debit")))
    debits = (distinct_facts(ledger, "stock_entry_id")
              .select("f_id", F.lit(None).cast("decimal(18,3)").alias("fed"),
                      F.when(F.col("reason") == "feeding", F.col("quantity_delta_kg")).alias("debit")))
    zero = F.lit(0).cast(STOCK)
    sums = fed.unionByName(debits).groupBy("f_id").agg(
        F.coalesce(F.sum("fed").cast(STOCK), zero).alias("fed"),
        F.coalesce((-F.sum("debit")).cast(STOCK), zero).alias("debited"))
    gap = (F.col("debited") - F.col("fed")).cast(STOCK)
    return sums.select("f_id", "fed", "debited", gap.alias("gap"),
                       (F.abs(gap) <= F.lit(tolerance)).alias("balanced"))


def ledger_orphans(feedings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Feedings and debits that do not pair one to one, one row per issue and record."""
    feeds_ = distinct_facts(feedings, "feeding_id").select(
        "feeding_id", F.col("f_id").alias("fed_f_id"), F.col("feeding_amount_kg").alias("fed"))
    debits = (distinct_facts(ledger, "stock_entry_id").where(F.col("reason") == "feeding")
              .select("stock_entry_id", "feeding_id", "f_id",
                      (-F.col("quantity_delta_kg")).cast("decimal(18,3)").alias("debited")))
    paired = debits.join(feeds_, "feeding_id", "left").withColumn("_matched", F.col("fed_f_id").isNotNull())
    issue = F.explode(F.array_compact(F.array(
        F.when(~F.col("_matched"), F.lit("orphan_debit")),
        F.when(F.col("_matched") & (F.col("fed").isNull() | (F.col("fed") != F.col("debited"))),
               F.lit("amount_mismatch")),
        F.when(F.col("_matched") & (F.col("fed_f_id") != F.col("f_id")), F.lit("feed_mismatch")))))
    debit_issues = paired.select(issue.alias("issue"), "feeding_id", "stock_entry_id", "f_id",
                                 F.when(F.col("_matched"), F.col("fed")).alias("fed"), "debited")
    missing = (feeds_.where(F.col("fed").isNotNull())
               .join(debits.select("feeding_id").where(F.col("feeding_id").isNotNull()).distinct(),
                     "feeding_id", "left_anti")
               .select(F.lit("missing_debit").alias("issue"), "feeding_id",
                       F.lit(None).cast("string").alias("stock_entry_id"),
                       F.col("fed_f_id").alias("f_id"), "fed",
                       F.lit(None).cast("decimal(18,3)").alias("debited")))
    return debit_issues.unionByName(missing)


def ledger_problems(ledger: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per distinct entry with its number of copies and first problem (null if clean)."""
    entries = ledger.groupBy("stock_entry_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("f_id", "quantity_delta_kg", "datetime", "reason", "feeding_id")])
    known = feeds.select("f_id", F.lit(True).alias("_known"))
    q = F.col("quantity_delta_kg")
    reason = F.col("reason")
    problem = (F.when(F.col("_known").isNull(), F.lit("unknown_feed"))
               .when(reason.isNull(), F.lit("missing_reason"))
               .when(reason == "purchase",
                     F.when((q <= 0) | F.col("feeding_id").isNotNull(), F.lit("bad_purchase")))
               .when(reason == "feeding",
                     F.when((q >= 0) | F.col("feeding_id").isNull(), F.lit("bad_debit")))
               .otherwise(F.lit("unknown_reason")))
    return entries.join(known, "f_id", "left").withColumn("problem", problem).drop("_known")


def daily_stock_balance(ledger: DataFrame, end_day: str | date = "2025-11-30",
                        threshold: float = 50) -> DataFrame:
    """Each feed's closing stock for every day from its first entry to ``end_day``.

    Entries are summed per feed and day first (partial aggregation), so the
    per-feed running sum only walks one row per day, whatever the volume.
    """
    end = F.lit(end_day).cast("date")
    entries = distinct_facts(ledger, "stock_entry_id").withColumn("day", F.to_date("datetime"))
    daily = entries.groupBy("f_id", "day").agg(F.sum("quantity_delta_kg").alias("delta"))
    first = daily.groupBy("f_id").agg(F.min("day").alias("first_day")).where(F.col("first_day") <= end)
    calendar = first.select("f_id", F.explode(F.sequence("first_day", end)).alias("day"))
    w = Window.partitionBy("f_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = calendar.join(daily, ["f_id", "day"], "left")
    closing = F.sum(F.coalesce("delta", F.lit(0))).over(w).cast(STOCK)
    return (filled.withColumn("closing_balance", closing)
            .select("f_id", "day", "closing_balance",
                    (F.col("closing_balance") < F.lit(threshold)).alias("is_low")))


def feed_usage_monthly(feedings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Food fed per feed and month: kilograms, feedings and distinct animals."""
    f = distinct_facts(feedings, "feeding_id").withColumn(
        "month", F.trunc(F.to_date("feed_date"), "month"))
    usage = f.groupBy("f_id", "month").agg(
        F.coalesce(F.sum("feeding_amount_kg"), F.lit(0)).cast(STOCK).alias("fed_kg"),
        F.count(F.lit(1)).alias("feedings"),
        F.countDistinct("a_id").alias("animals"))
    return (usage.join(feeds.select("f_id", "category"), "f_id", "left")
            .select("f_id", "category", "month", "fed_kg", "feedings", "animals"))


def repair_ledger(ledger: DataFrame, feedings: DataFrame) -> DataFrame:
    """The next ledger: debits rebuilt from the recorded feedings, and no stock below zero at any time.

    Entries other than debits stay. Every feeding with an amount gets one debit.
    A feed whose balance was ever negative gets one purchase, dated as its first
    entry, that lifts its lowest balance to zero. New entries have numbers above
    all that stay, which differ from run to run: write the result before using it.
    """
    debit = (F.col("reason") == "feeding") | (F.col("reason").isNull() & F.col("feeding_id").isNotNull())
    kept = distinct_facts(ledger, "stock_entry_id").where(~F.coalesce(debit, F.lit(False)))
    debits = distinct_facts(feedings, "feeding_id").where("feeding_amount_kg IS NOT NULL").select(
        "f_id", (-F.col("feeding_amount_kg")).cast("decimal(18,3)").alias("quantity_delta_kg"),
        F.col("feed_date").alias("datetime"), F.lit("feeding").alias("reason"), "feeding_id")
    moves = kept.select("f_id", "datetime", "quantity_delta_kg").unionByName(debits.select("f_id", "datetime", "quantity_delta_kg"))
    sums = bucket_sums(moves, "f_id", "datetime", [F.col("datetime")], "quantity_delta_kg")
    lowest = merge_buckets(sums, "f_id", "quantity_delta_kg").groupBy("f_id").agg(F.min("lowest").alias("lowest"))
    first = moves.groupBy("f_id").agg(F.min("datetime").alias("datetime"))
    purchases = lowest.where("lowest < 0").join(first, "f_id").select(
        "f_id", (-F.col("lowest")).cast("decimal(18,3)").alias("quantity_delta_kg"), "datetime",
        F.lit("purchase").alias("reason"), F.lit(None).cast("string").alias("feeding_id"))
    top = max_numeric_id_value(kept, "stock_entry_id").first()["_max_id"]
    number = F.lit(top).cast("decimal(38,0)") + 1 + F.monotonically_increasing_id()
    added = debits.unionByName(purchases).withColumn("stock_entry_id", number.cast("decimal(38,0)").cast("string"))
    return kept.unionByName(added.select(*kept.columns))
