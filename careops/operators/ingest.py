"""Validation and admission of write requests: restocks, weighings, feedings, shifts.

Each function takes the parsed requests of one action (``parsed_requests``)
and returns one decision row per request. Checks are evaluated in the
service's order; the first failing check names the reason. IDs of accepted
rows continue the numbering of the target table in request order
(``careops.operators.ids``).

Feeding admission is a running sum per feed until the feed first runs short.
From there on it is a true sequential fold: with stock 10 and requests 6, 6, 3
the service accepts, refuses, accepts, which no running sum reproduces. The fold
runs per feed over rows sorted by arrival, inside ``mapInPandas``, carrying the
balance across Arrow batches in integer grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.parsing import to_double, wall_time
from careops.operators.access import permission
from careops.operators.running import INSIDE, bucket_sums, merge_buckets
from careops.operators.ids import assign_after_max, max_numeric_id_value, positions
from careops.operators.series import BUCKET
from careops.session import materialize
from careops.sources.requests import ARRIVAL, field, first_failure, kg, nonempty
from careops.sources.tables import TASK_IDS

KG = "decimal(18,3)"


def arrival_order() -> list[Column]:
    """Sort keys of the order in which the service applied requests."""
    return [F.col(c).asc() for c in ARRIVAL]


def _malformed() -> Column:
    return ~F.col("is_object")


def restock_decisions(requests: DataFrame, feeds: DataFrame) -> DataFrame:
    """Restock requests: request_id, received_at, accepted, reason, f_id, amount (no IDs yet)."""
    r = requests.select("request_id", "received_at", "is_object", field("f_id").alias("f_id"),
                        kg("amount").alias("amount"))
    known = feeds.select("f_id", F.lit(True).alias("_known_feed"))
    j = r.join(known, "f_id", "left")
    reason = first_failure([
        (_malformed(), "malformed"),
        (F.col("amount").isNull(), "not_numeric"),
        (F.col("amount") <= 0, "not_positive"),
        (F.col("_known_feed").isNull(), "unknown_feed"),
    ])
    return j.select("request_id", "received_at", reason.isNull().alias("accepted"), reason.alias("reason"),
                    "f_id", "amount")


def ingest_restocks(requests: DataFrame, feeds: DataFrame, ledger: DataFrame) -> DataFrame:
    """Restock decisions with stock_entry_id for accepted rows (after the ledger's largest number)."""
    d = materialize(restock_decisions(requests, feeds))
    accepted = assign_after_max(d.where("accepted"), arrival_order(), ledger, "stock_entry_id", "stock_entry_id")
    rejected = d.where("NOT accepted").withColumn("stock_entry_id", F.lit(None).cast("string"))
    return accepted.unionByName(rejected)


def weight_decisions(requests: DataFrame, shifts: DataFrame, animal: DataFrame, species: DataFrame,
                     skills: DataFrame) -> DataFrame:
    """Weighing requests: validation, permission, known animal (no IDs yet)."""
    r = requests.select("request_id", "received_at", "is_object", field("a_id").alias("a_id"),
                        kg("weight").alias("weight"), field("user_id").alias("user_id"),
                        F.coalesce(to_double(field("state_id")).try_cast("int"), F.lit(1)).alias("state_id"))
    checked = permission(r, shifts, animal, species, skills, who="user_id", at="received_at")
    known = animal.select("a_id", F.lit(True).alias("_known_animal"))
    j = checked.join(known, "a_id", "left")
    reason = first_failure([
        (_malformed(), "malformed"),
        (F.col("weight").isNull(), "not_numeric"),
        (F.col("weight") <= 0, "not_positive"),
        (F.col("permission_reason") == "no_shift", "no_shift"),
        (F.col("permission_reason") == "missing_skill", "missing_skill"),
        (F.col("_known_animal").isNull(), "unknown_animal"),
    ])
    return j.select("request_id", "received_at", reason.isNull().alias("accepted"), reason.alias("reason"),
                    "a_id", "weight", "state_id", "user_id")


def ingest_weights(requests: DataFrame, states: DataFrame, shifts: DataFrame, animal: DataFrame,
                   species: DataFrame, skills: DataFrame) -> DataFrame:
    """Weighing decisions with record_id for accepted rows (after the table's largest number)."""
    d = materialize(weight_decisions(requests, shifts, animal, species, skills))
    accepted = assign_after_max(d.where("accepted"), arrival_order(), states, "record_id", "record_id")
    rejected = d.where("NOT accepted").withColumn("record_id", F.lit(None).cast("string"))
    return accepted.unionByName(rejected)


def feeding_checks(requests: DataFrame, shifts: DataFrame, animal: DataFrame, species: DataFrame,
                   skills: DataFrame) -> DataFrame:
    """Feeding requests with the reason of the first failing check before the stock check."""
    r = requests.select("request_id", "received_at", "is_object", field("a_id").alias("a_id"),
                        field("f_id").alias("f_id"), kg("amount").alias("amount"),
                        field("user_id").alias("user_id"))
    checked = permission(r, shifts, animal, species, skills, who="user_id", at="received_at")
    known = animal.select("a_id", F.lit(True).alias("_known_animal"))
    j = checked.join(known, "a_id", "left")
    reason = first_failure([
        (_malformed(), "malformed"),
        (F.col("amount").isNull(), "not_numeric"),
        (F.col("amount") <= 0, "not_positive"),
        (F.col("permission_reason") == "no_shift", "no_shift"),
        (F.col("permission_reason") == "missing_skill", "missing_skill"),
        (F.col("_known_animal").isNull(), "unknown_animal"),
    ])
    return j.select("request_id", "received_at", "a_id", "f_id", "amount", "user_id",
                    reason.alias("pre_reason"))


FOLD_SCHEMA = "request_id bigint, accepted boolean, balance_grams bigint"

# Event kinds of the admission fold, in their order at equal keys.
OPENING, RESTOCK, FEEDING = 0, 1, 2


def _fold_feeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Admit feedings in order per feed; rows arrive sorted by (f_id, kind 0 first, time, request_id)."""
    current, balance = object(), 0
    for pdf in batches:
        ids, oks, bals = [], [], []
        for f_id, kind, rid, grams in zip(pdf["f_id"], pdf["kind"], pdf["request_id"], pdf["grams"]):
            if f_id != current:
                current, balance = f_id, 0
            if kind == FEEDING:
                ok = balance >= grams
                if ok:
                    balance -= grams
                ids.append(int(rid))
                oks.append(bool(ok))
                bals.append(int(balance))
            else:
                balance += int(grams)
        yield pd.DataFrame({"request_id": pd.array(ids, dtype="int64"), "accepted": pd.array(oks, dtype="bool"),
                            "balance_grams": pd.array(bals, dtype="int64")})


def _grams(col: str) -> Column:
    """Kilograms (3 decimals) as integer grams."""
    return (F.col(col) * 1000).cast("long")


def opening_grams(ledger: DataFrame) -> DataFrame:
    """f_id, grams: each feed's stock as the sum of its distinct ledger entries, in integer grams."""
    return (ledger.dropDuplicates(["stock_entry_id"]).groupBy("f_id")
            .agg((F.sum("quantity_delta_kg") * 1000).cast("long").alias("grams")))


def admit_feedings(candidates: DataFrame, restocks: DataFrame, ledger: DataFrame | None = None,
                   opening: DataFrame | None = None) -> DataFrame:
    """Stock admission: request_id, accepted, balance_after for feedings that passed every other check.

    ``candidates``: request_id, received_at, f_id, amount; ``restocks``:
    accepted restocks with request_id, received_at, f_id, amount. A feed opens
    at ``opening`` (f_id, grams) when given, else at the sum of its distinct
    ledger entries. While a feed has never run short, every feeding is accepted
    and its balance is a running sum, merged from sums per time bucket. Only
    the events from the bucket of the first shortfall on are folded in order.
    """
    feeds_used = candidates.select("f_id").distinct()
    start = opening if opening is not None else opening_grams(ledger)
    adds = restocks.join(feeds_used, "f_id", "left_semi").select(
        "f_id", F.lit(RESTOCK).alias("kind"), "received_at", "request_id", _grams("amount").alias("grams"))
    takes = candidates.where("f_id IS NOT NULL").select(
        "f_id", F.lit(FEEDING).alias("kind"), "received_at", "request_id", (-_grams("amount")).alias("grams"))
    sums = bucket_sums(adds.unionByName(takes), "f_id", "received_at", arrival_order(), "grams")
    short = F.min(F.when(F.col("lowest") < 0, F.col(BUCKET))).over(Window.partitionBy("f_id"))
    buckets = merge_buckets(sums, "f_id", "grams", start).withColumn("short", short)
    placed = sums.join(buckets, ["f_id", BUCKET])
    before_short = F.col("short").isNull() | (F.col(BUCKET) < F.col("short"))
    supplied = placed.where(before_short & (F.col("kind") == FEEDING)).select(
        "request_id", F.lit(True).alias("accepted"), (F.col("start") + F.col(INSIDE)).alias("balance_grams"))

    opening_rows = buckets.where(F.col(BUCKET) == F.col("short")).select(
        "f_id", F.lit(OPENING).alias("kind"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("bigint").alias("request_id"), F.col("start").alias("grams"))
    rest = placed.where(~before_short).select("f_id", "kind", "received_at", "request_id", F.abs("grams").alias("grams"))
    folded = (opening_rows.unionByName(rest).repartition("f_id")
              .sortWithinPartitions("f_id", F.col("kind") != OPENING, "received_at", "request_id")
              .mapInPandas(_fold_feeds, FOLD_SCHEMA))
    # A request that names no feed meets an empty stock.
    unnamed = candidates.where("f_id IS NULL").select("request_id", F.lit(False).alias("accepted"),
                                                      F.lit(0).cast("bigint").alias("balance_grams"))
    return supplied.unionByName(folded).unionByName(unnamed).select(
        "request_id", "accepted", (F.col("balance_grams").cast("decimal(28,0)") / 1000).cast(KG).alias("balance_after"))


def ingest_feedings(requests: DataFrame, restock_requests: DataFrame, feeds: DataFrame, ledger: DataFrame,
                    feedings: DataFrame, shifts: DataFrame, animal: DataFrame, species: DataFrame,
                    skills: DataFrame) -> DataFrame:
    """Feeding decisions with linked feeding_id and stock_entry_id for accepted rows.

    Output: request_id, received_at, accepted, reason, a_id, f_id, amount,
    user_id, balance_after, feeding_id, stock_entry_id.
    """
    pre = materialize(feeding_checks(requests, shifts, animal, species, skills))
    restocks = materialize(restock_decisions(restock_requests, feeds).where("accepted"))
    admitted = admit_feedings(pre.where(F.col("pre_reason").isNull()), restocks, ledger)
    decided = (pre.join(admitted, "request_id", "left")
               .withColumn("reason", F.coalesce("pre_reason", F.when(~F.col("accepted"), F.lit("insufficient_stock"))))
               .withColumn("accepted", F.col("reason").isNull())
               .drop("pre_reason"))
    decided = materialize(decided)
    accepted = positions(decided.where("accepted"), arrival_order(), "_pos")
    top_f = max_numeric_id_value(feedings, "feeding_id").first()["_max_id"]
    top_s = max_numeric_id_value(ledger, "stock_entry_id").first()["_max_id"]
    pos = F.col("_pos").cast("decimal(38,0)")
    accepted = (accepted
                .withColumn("feeding_id", (F.lit(top_f) + 1 + pos).cast("decimal(38,0)").cast("string"))
                .withColumn("stock_entry_id", (F.lit(top_s) + 1 + pos).cast("decimal(38,0)").cast("string"))
                .drop("_pos"))
    rejected = (decided.where("NOT accepted").withColumn("feeding_id", F.lit(None).cast("string"))
                .withColumn("stock_entry_id", F.lit(None).cast("string")))
    return accepted.unionByName(rejected)


def shift_decisions(requests: DataFrame, employee: DataFrame, animal: DataFrame, species: DataFrame,
                    skills: DataFrame) -> DataFrame:
    """Shift assignment requests: validation, known task, staff, certificate and animal (no IDs yet)."""
    start_text, end_text = field("start_time"), field("end_time")
    r = requests.select("request_id", "received_at", "is_object", field("e_id").alias("e_id"),
                        field("t_id").alias("t_id"), nonempty("a_id").alias("a_id"),
                        wall_time(start_text).alias("shift_start"), wall_time(end_text).alias("shift_end"))
    staff = employee.select("e_id", F.lit(True).alias("_known_employee"))
    known = animal.select("a_id", F.lit(True).alias("_known_animal"))
    j = lacks_for_shift(r.join(staff, "e_id", "left").join(known, "a_id", "left"), animal, species, skills)
    reason = first_failure([
        (_malformed(), "malformed"),
        (F.col("shift_start").isNull() | F.col("shift_end").isNull(), "bad_time"),
        (F.col("shift_end") <= F.col("shift_start"), "end_before_start"),
        (~F.coalesce(F.col("t_id").isin(*TASK_IDS), F.lit(False)), "unknown_task"),
        (F.col("_known_employee").isNull(), "unknown_employee"),
        (F.col("_lacks"), "missing_skill"),
        (F.col("a_id").isNotNull() & F.col("_known_animal").isNull(), "unknown_animal"),
    ])
    return j.select("request_id", "received_at", reason.isNull().alias("accepted"), reason.alias("reason"),
                    "e_id", "t_id", "shift_start", "shift_end", "a_id")


def lacks_for_shift(requests: DataFrame, animal: DataFrame, species: DataFrame, skills: DataFrame) -> DataFrame:
    """``_lacks``: a named animal's species row needs a certificate (not 'General') the employee lacks.

    No species row passes; a null requirement fails; there is no superuser bypass.
    """
    from careops.operators.access import GENERAL

    a = animal.select("a_id", F.col("species").alias("_species"))
    s = species.select(F.col("s_name").alias("_species"), F.col("required_skill").alias("_need"),
                       F.lit(True).alias("_has_row"))
    held = skills.select("e_id", F.col("skill_name").alias("_need")).distinct().withColumn("_held", F.lit(True))
    j = (requests.join(a, "a_id", "left").join(s, "_species", "left").join(held, ["e_id", "_need"], "left"))
    lacks = (F.col("a_id").isNotNull() & F.col("_has_row").isNotNull()
             & F.coalesce(F.col("_need") != GENERAL, F.lit(True)) & F.col("_held").isNull())
    return j.withColumn("_lacks", lacks).drop("_species", "_need", "_has_row", "_held")


def assign_shifts(requests: DataFrame, shifts: DataFrame, employee: DataFrame, animal: DataFrame,
                  species: DataFrame, skills: DataFrame) -> DataFrame:
    """Shift decisions with shift_id 'S' + next number (4 digits at least) for accepted rows."""
    d = materialize(shift_decisions(requests, employee, animal, species, skills))
    accepted = assign_after_max(d.where("accepted"), arrival_order(), shifts, "shift_id", "shift_id",
                                prefix="S", pad=4)
    rejected = d.where("NOT accepted").withColumn("shift_id", F.lit(None).cast("string"))
    return accepted.unionByName(rejected)
