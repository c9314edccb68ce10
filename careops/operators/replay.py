"""Replaying the whole request log: every write action in arrival order, each check seeing the
effects of all earlier accepted requests of any action.

A row-by-row replay would be one sequential task. Here each dependency is an
"as of" lookup that Spark can partition:

- things that only ever start to exist (new employees, certificates, shifts,
  records) get a ``since`` per key (always, or from the arrival key of the
  request that created them), and a check compares it with the request's own
  arrival key: an equi-join, no pairs;
- values that change (an employee's status, a diet pair's presence) are the
  last change before the request: a window per key over changes and probes;
- stock stays the per-feed fold of ``careops.operators.ingest``;
- alerts have a life cycle that several actions touch (weighings and warnings
  create them, triage confirms or deletes them, weight corrections retract an
  animal's oldest open one), folded per animal in arrival order.

The dependency order is acyclic: employees -> certificates -> shifts ->
permission -> weighings, feedings -> corrections -> weight alerts -> alert fold.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.ordering import newest_first, oldest_first
from careops.functions.parsing import to_double, wall_time
from careops.operators import anomaly as anomaly_op
from careops.operators import changes as ch
from careops.operators import ingest as ing
from careops.operators.access import GENERAL, SUPERUSERS, covered_by_shift, required_skill
from careops.operators.ids import max_numeric_id_value, positions
from careops.operators.logs import OPEN_STATUSES, alert_kind, normalize_alerts
from careops.operators.requests import warning_alerts
from careops.operators.running import INSIDE, bucket_sums, merge_buckets
from careops.operators.series import BUCKET, HALO, timeline
from careops.session import materialize
from careops.sources.requests import ACTION_FIELDS, READ_ONLY_ACTIONS, field, first_failure, kg, nonempty
from careops.sources.tables import TASK_IDS

ARRIVAL_TYPE = "struct<received_at:timestamp_ntz,request_id:bigint>"
DECISION_COLUMNS = ["request_id", "action", "accepted", "reason"]


def _o() -> Column:
    return F.struct(F.col("received_at"), F.col("request_id"))


def _never() -> Column:
    return F.lit(None).cast(ARRIVAL_TYPE)


def _since(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``_always`` (present from the start) and ``_since`` (earliest creating request)."""
    return rows.groupBy(*keys).agg(F.max(F.col("_from").isNull()).alias("_always"), F.min("_from").alias("_since"))


def _known(df: DataFrame, since: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``df`` with ``name``: the key exists before the row's own arrival key ``_o``."""
    j = df.join(since, keys, "left")
    flag = F.coalesce(F.col("_always"), F.lit(False)) | F.coalesce(F.col("_since") < F.col("_o"), F.lit(False))
    return j.withColumn(name, flag).drop("_always", "_since")


def _decisions(df: DataFrame, action: str, reason: Column) -> DataFrame:
    return df.select("request_id", F.lit(action).alias("action"), reason.isNull().alias("accepted"),
                     reason.alias("reason"))


def _ordered_ids(accepted: DataFrame, existing: DataFrame, id_col: str, new_col: str) -> DataFrame:
    top = max_numeric_id_value(existing, id_col).first()["_max_id"]
    return (positions(accepted, [F.col("received_at").asc(), F.col("request_id").asc()], "_pos")
            .withColumn(new_col, (F.lit(top) + 1 + F.col("_pos").cast("decimal(38,0)")).cast("decimal(38,0)")
                        .cast("string")).drop("_pos"))


# Staff -----------------------------------------------------------------------------------------------

def staff_phase(reqs: DataFrame, employee: DataFrame, skills: DataFrame) -> dict[str, DataFrame]:
    """New employees, status and role changes, logins and certificate grants, each as of its arrival."""
    adds = materialize(ch.add_employees(reqs.where(F.col("action") == "add_employee"), employee))
    arrivals = reqs.select("request_id", "received_at", "_o")
    new_emp = (adds.where("accepted").join(arrivals, "request_id")
               .select("e_id", "e_name", "role", "sex", "password_hash", F.col("_o").alias("_from"),
                       "received_at", "request_id"))
    emp_since = materialize(_since(employee.select("e_id", _never().alias("_from"))
                                   .unionByName(new_emp.select("e_id", "_from")), ["e_id"]))
    out = {"add_employee": adds.select("request_id", F.lit("add_employee").alias("action"), "accepted", "reason"),
           "new_employees": new_emp, "employee_since": emp_since}

    changes = {}
    for action, name, allowed in (("update_employee_status", "status", ("active", "inactive")),
                                  ("update_employee_role", "role", ("Admin", "User"))):
        u = reqs.where(F.col("action") == action).select(
            "request_id", "received_at", "_o", "is_object", field("e_id").alias("e_id"), field(name).alias("value"))
        u = _known(u, emp_since, ["e_id"], "_emp")
        reason = first_failure([(~F.col("is_object"), "malformed"),
                                (~F.coalesce(F.col("value").isin(*allowed), F.lit(False)), "bad_value"),
                                (~F.col("_emp"), "unknown_employee")])
        decided = materialize(u.withColumn("reason", reason))
        out[action] = _decisions(decided, action, F.col("reason"))
        changes[name] = decided.where(F.col("reason").isNull()).select("e_id", "value", "received_at", "request_id")
    out["status_changes"], out["role_changes"] = changes["status"], changes["role"]

    # Logins: status as of the attempt is the last status fact before it.
    logins = reqs.where(F.col("action") == "login").select(
        "request_id", "received_at", "_o", "is_object", field("e_id").alias("e_id"),
        nonempty("password").alias("_pw"))
    logins = _known(logins, emp_since, ["e_id"], "_emp")
    facts = (employee.select("e_id", "status", F.lit(None).cast("timestamp_ntz").alias("received_at"),
                             F.lit(None).cast("bigint").alias("request_id"))
             .unionByName(new_emp.select("e_id", F.lit("active").alias("status"), "received_at", "request_id"))
             .unionByName(changes["status"].select("e_id", F.col("value").alias("status"), "received_at",
                                                   "request_id"))
             .withColumn("_probe", F.lit(False)))
    probes = logins.select("e_id", F.lit(None).cast("string").alias("status"), "received_at", "request_id",
                           F.lit(True).alias("_probe"))
    w = Window.partitionBy("e_id").orderBy(F.col("received_at").asc_nulls_first(), F.col("request_id").asc_nulls_first())
    status_at = (facts.unionByName(probes)
                 .withColumn("_status_at", F.last("status", ignorenulls=True).over(
                     w.rowsBetween(Window.unboundedPreceding, -1)))
                 .where("_probe").select("request_id", "_status_at"))
    hashes = (employee.select("e_id", "password_hash").unionByName(new_emp.select("e_id", "password_hash"))
              .groupBy("e_id").agg(F.max("password_hash").alias("_hash")))
    lg = logins.join(status_at, "request_id", "left").join(hashes, "e_id", "left")
    reason = first_failure([
        (~F.col("is_object"), "malformed"),
        (~F.col("_emp"), "unknown_employee"),
        (F.coalesce(F.col("_status_at") != "active", F.lit(True)), "inactive"),
        (F.col("_pw").isNull(), "no_credential"),
        (F.coalesce(F.sha2(F.col("_pw"), 256) != F.col("_hash"), F.lit(True)), "wrong_password")])
    lg = materialize(lg.withColumn("reason", reason))
    out["login"] = _decisions(lg, "login", F.col("reason"))
    out["login_entries"] = lg.where(F.col("is_object")).select(
        "request_id", F.col("e_id").alias("employee_id"),
        F.when(F.col("reason").isNull(), F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        "reason", F.col("received_at").alias("timestamp"))

    # Certificates: the employee must exist at the request; the first valid grant of a pair wins.
    g = reqs.where(F.col("action") == "add_employee_skill").select(
        "request_id", "received_at", "_o", "is_object", nonempty("target_e_id").alias("e_id"),
        nonempty("skill_name").alias("skill_name"))
    g = _known(g, emp_since, ["e_id"], "_emp")
    held0 = skills.select("e_id", "skill_name", F.lit(True).alias("_held0")).distinct()
    g = g.join(held0, ["e_id", "skill_name"], "left")
    valid = (F.col("is_object") & F.col("e_id").isNotNull() & F.col("skill_name").isin(*ch.SKILLS)
             & F.col("_emp") & F.col("_held0").isNull())
    g = ch.first_eligible(g, ["e_id", "skill_name"], valid)
    reason = first_failure([
        (~F.col("is_object"), "malformed"),
        (F.col("e_id").isNull() | F.col("skill_name").isNull(), "missing_field"),
        (~F.coalesce(F.col("skill_name").isin(*ch.SKILLS), F.lit(False)), "bad_skill"),
        (~F.col("_emp"), "unknown_employee"),
        (~F.col("_first"), "already_held")])
    g = materialize(g.withColumn("reason", reason))
    out["add_employee_skill"] = _decisions(g, "add_employee_skill", F.col("reason"))
    top = skills.agg(F.coalesce(F.max("skill_id"), F.lit(0)).alias("m")).first()["m"]
    granted = (positions(g.where(F.col("reason").isNull()), [F.col("received_at").asc(), F.col("request_id").asc()],
                         "_pos")
               .withColumn("skill_id", (F.lit(top) + 1 + F.col("_pos")).cast("bigint")))
    out["new_skills"] = granted.select("skill_id", "e_id", "skill_name", F.col("_o").alias("_from"))
    out["skill_since"] = materialize(_since(skills.select("e_id", "skill_name", _never().alias("_from"))
                                .unionByName(out["new_skills"].select("e_id", "skill_name", "_from")),
                                ["e_id", "skill_name"]))
    return out


def _held_at(df: DataFrame, skill_since: DataFrame, who: str) -> DataFrame:
    """``df`` (with ``_need`` and ``_o``) plus ``_held``: the certificate is held before the row's arrival."""
    s = skill_since.select(F.col("e_id").alias(who), F.col("skill_name").alias("_need"), "_always", "_since")
    return _known(df, s, [who, "_need"], "_held")


# Shifts and permission -------------------------------------------------------------------------------

def shift_phase(reqs: DataFrame, shifts: DataFrame, animal: DataFrame, species: DataFrame,
                staff: dict[str, DataFrame]) -> dict[str, DataFrame]:
    s = reqs.where(F.col("action") == "assign_task").select(
        "request_id", "received_at", "_o", "is_object", field("e_id").alias("e_id"), field("t_id").alias("t_id"),
        nonempty("a_id").alias("a_id"), wall_time(field("start_time")).alias("shift_start"),
        wall_time(field("end_time")).alias("shift_end"))
    s = _known(s, staff["employee_since"], ["e_id"], "_emp")
    a = animal.select("a_id", F.col("species").alias("_species"), F.lit(True).alias("_known_animal"))
    sp = species.select(F.col("s_name").alias("_species"), F.col("required_skill").alias("_need"),
                        F.lit(True).alias("_has_row"))
    j = _held_at(s.join(a, "a_id", "left").join(sp, "_species", "left"), staff["skill_since"], "e_id")
    lacks = (F.col("a_id").isNotNull() & F.col("_has_row").isNotNull()
             & F.coalesce(F.col("_need") != GENERAL, F.lit(True)) & ~F.col("_held"))
    reason = first_failure([
        (~F.col("is_object"), "malformed"),
        (F.col("shift_start").isNull() | F.col("shift_end").isNull(), "bad_time"),
        (F.col("shift_end") <= F.col("shift_start"), "end_before_start"),
        (~F.coalesce(F.col("t_id").isin(*TASK_IDS), F.lit(False)), "unknown_task"),
        (~F.col("_emp"), "unknown_employee"),
        (lacks, "missing_skill"),
        (F.col("a_id").isNotNull() & F.col("_known_animal").isNull(), "unknown_animal")])
    j = materialize(j.withColumn("reason", reason))
    accepted = j.where(F.col("reason").isNull())
    top = max_numeric_id_value(shifts, "shift_id", "S").first()["_max_id"]
    numbered = positions(accepted, [F.col("received_at").asc(), F.col("request_id").asc()], "_pos")
    n = (F.lit(top) + 1 + F.col("_pos").cast("decimal(38,0)")).cast("decimal(38,0)").cast("string")
    new_shifts = numbered.select(
        F.concat(F.lit("S"), F.when(F.length(n) >= 4, n).otherwise(F.lpad(n, 4, "0"))).alias("shift_id"),
        "e_id", "t_id", "shift_start", "shift_end", "a_id", F.col("_o").alias("_from"))
    new_shifts = materialize(new_shifts)
    all_shifts = shifts.select("shift_id", "e_id", "t_id", "shift_start", "shift_end", "a_id",
                               _never().alias("_from")).unionByName(new_shifts)
    return {"assign_task": _decisions(j, "assign_task", F.col("reason")), "new_shifts": new_shifts,
            "all_shifts": all_shifts}


def permission_at(events: DataFrame, all_shifts: DataFrame, animal: DataFrame, species: DataFrame,
                  skill_since: DataFrame, who: str) -> DataFrame:
    """``events`` (``who``, a_id, received_at, ``_o``) plus ``permission_reason`` as of each event.

    A shift or certificate counts only if it existed before the event's arrival.
    """
    existed = F.col("_from").isNull() | (F.col("_from") < F.col("_ev._o").outer())
    covered = covered_by_shift(events, all_shifts, who, "received_at", existed)
    checked = _held_at(required_skill(covered, animal, species), skill_since, who)
    lacks = F.when(F.col("_need") == GENERAL, F.lit(False)).otherwise(~F.col("_held"))
    sup = F.col(who).isin(*SUPERUSERS) & F.col(who).isNotNull()
    reason = (F.when(sup, F.lit(None).cast("string"))
              .when(~F.col("_covered"), F.lit("no_shift"))
              .when(F.coalesce(lacks, F.lit(True)), F.lit("missing_skill")))
    return checked.withColumn("permission_reason", reason).select(*events.columns, "permission_reason")


# Records and stock -------------------------------------------------------------------------------------

def records_phase(reqs: DataFrame, tables: dict[str, DataFrame], shifts: dict[str, DataFrame],
                  staff: dict[str, DataFrame]) -> dict[str, DataFrame]:
    animal, species = tables["animal"], tables["species"]
    known_animal = animal.select("a_id", F.lit(True).alias("_known_animal"))

    def permitted(df: DataFrame) -> DataFrame:
        return permission_at(df, shifts["all_shifts"], animal, species, staff["skill_since"], "user_id") \
            .join(known_animal, "a_id", "left")

    w = permitted(reqs.where(F.col("action") == "add_animal_state").select(
        "request_id", "received_at", "_o", "is_object", field("a_id").alias("a_id"), kg("weight").alias("weight"),
        field("user_id").alias("user_id"),
        F.coalesce(to_double(field("state_id")).try_cast("int"), F.lit(1)).alias("state_id")))
    w = w.withColumn("reason", first_failure([
        (~F.col("is_object"), "malformed"), (F.col("weight").isNull(), "not_numeric"),
        (F.col("weight") <= 0, "not_positive"), (F.col("permission_reason") == "no_shift", "no_shift"),
        (F.col("permission_reason") == "missing_skill", "missing_skill"),
        (F.col("_known_animal").isNull(), "unknown_animal")]))
    w = materialize(w)
    new_states = _ordered_ids(w.where(F.col("reason").isNull()), tables["animal_state_record"], "record_id",
                              "record_id").select(
        "record_id", "a_id", "weight", F.col("received_at").alias("datetime"), F.col("user_id").alias("recorded_by"),
        "state_id", F.col("_o").alias("_from"))

    restock_reqs = reqs.where(F.col("action") == "add_inventory_stock")
    restocks = ing.restock_decisions(restock_reqs, tables["feeds"])
    f = permitted(reqs.where(F.col("action") == "add_feeding").select(
        "request_id", "received_at", "_o", "is_object", field("a_id").alias("a_id"), field("f_id").alias("f_id"),
        kg("amount").alias("amount"), field("user_id").alias("user_id")))
    f = f.withColumn("pre_reason", first_failure([
        (~F.col("is_object"), "malformed"), (F.col("amount").isNull(), "not_numeric"),
        (F.col("amount") <= 0, "not_positive"), (F.col("permission_reason") == "no_shift", "no_shift"),
        (F.col("permission_reason") == "missing_skill", "missing_skill"),
        (F.col("_known_animal").isNull(), "unknown_animal")]))
    admitted = ing.admit_feedings(f.where(F.col("pre_reason").isNull()), restocks.where("accepted"),
                                  tables["feeding_inventory"])
    f = (f.join(admitted, "request_id", "left")
         .withColumn("reason", F.coalesce("pre_reason", F.when(~F.col("accepted"), F.lit("insufficient_stock")))))
    f = materialize(f)
    restocks = materialize(restocks)
    new_feedings = _ordered_ids(f.where(F.col("reason").isNull()), tables["feeding_records"], "feeding_id",
                                "feeding_id")
    ledger_moves = (new_feedings.select("request_id", "received_at", "f_id",
                                        (-F.col("amount")).cast("decimal(18,3)").alias("quantity_delta_kg"),
                                        F.lit("feeding").alias("reason"), "feeding_id")
                    .unionByName(restocks.where("accepted").select(
                        "request_id", "received_at", "f_id", F.col("amount").alias("quantity_delta_kg"),
                        F.lit("purchase").alias("reason"), F.lit(None).cast("string").alias("feeding_id"))))
    new_ledger = _ordered_ids(ledger_moves, tables["feeding_inventory"], "stock_entry_id", "stock_entry_id").select(
        "stock_entry_id", "f_id", "quantity_delta_kg", F.col("received_at").alias("datetime"), "reason", "feeding_id")
    return {
        "add_animal_state": _decisions(w, "add_animal_state", F.col("reason")),
        "add_inventory_stock": restocks.select("request_id", F.lit("add_inventory_stock").alias("action"),
                                               "accepted", "reason"),
        "add_feeding": _decisions(f, "add_feeding", F.col("reason")),
        "new_states": new_states,
        "new_feedings": new_feedings.select("feeding_id", "a_id", "f_id", F.col("amount").alias("feeding_amount_kg"),
                                            F.col("received_at").alias("feed_date"), F.col("user_id").alias("fed_by"),
                                            F.col("_o").alias("_from")),
        "new_ledger": new_ledger,
    }


def corrections_phase(reqs: DataFrame, tables: dict[str, DataFrame], records: dict[str, DataFrame]) -> DataFrame:
    """Correction decisions; records added earlier in the run can be corrected once they exist."""
    base = ch.correctable_records(tables["feeding_records"], tables["animal_state_record"])
    added_f = records["new_feedings"].select(
        F.lit("feeding_records").alias("table"), F.col("feeding_id").alias("record_id"),
        F.col("fed_by").alias("_creator"), "a_id", ch.kg_text(F.col("feeding_amount_kg")).alias("_amount"),
        F.col("f_id").alias("_fid"), F.lit(None).cast("string").alias("_weight"), "_from")
    added_s = records["new_states"].select(
        F.lit("animal_state_record").alias("table"), "record_id", F.col("recorded_by").alias("_creator"), "a_id",
        F.lit(None).cast("string").alias("_amount"), F.lit(None).cast("string").alias("_fid"),
        ch.kg_text(F.col("weight")).alias("_weight"), "_from")
    return materialize(ch.correction_decisions(reqs.where(F.col("action") == "correct_record"),
                                               base.unionByName(added_f).unionByName(added_s), tables["feeds"]))


WEIGHING = ["record_id", "a_id", "datetime", "weight", "_from"]


def _weights_given_later(series: DataFrame, blanks: DataFrame) -> DataFrame:
    """Weighings, each with the records (``_p``) whose missing weight a correction may have filled in before it.

    ``series`` are all records with a weight and ``blanks`` those corrected from
    none. Five newer weights hide a record, so each meets five weighings at most.
    """
    touched = series.join(blanks.select("a_id").distinct(), "a_id", "left_semi").dropDuplicates(["record_id"])
    events = touched.withColumn("_one", F.lit(1)).unionByName(blanks.withColumn("_one", F.lit(0)), allowMissingColumns=True)
    sums = materialize(bucket_sums(events, "a_id", "datetime", oldest_first("datetime", "record_id"), "_one"))
    placed = (sums.join(merge_buckets(sums, "a_id", "_one"), ["a_id", BUCKET])
              .withColumn("_place", F.col("start") + F.col(INSIDE)))
    near = placed.where("_one = 0").select(
        "a_id", F.struct("datetime", "record_id", "weight").alias("_p"),
        F.explode(F.sequence(F.col("_place") + 1, F.col("_place") + 5)).alias("_place"))
    return placed.where("_new").join(near, ["a_id", "_place"]).select(*WEIGHING, "_p")


def weight_alerts_phase(tables: dict[str, DataFrame], records: dict[str, DataFrame],
                        corrections: DataFrame) -> DataFrame:
    """The weight check right after each accepted weighing, on weights as corrected before it.

    The up-to-five earlier records come from the bucketed timeline; each is
    valued as of the weighing through the last accepted correction before it
    (at most five lookups per weighing). A record without a weight counts from
    the correction on that gives it one.
    """
    states = tables["animal_state_record"].select("record_id", "a_id", "datetime", "weight")
    old = states.where(F.col("weight").isNotNull()).select("*", F.lit(False).alias("_new"), _never().alias("_from"))
    new = records["new_states"].select("record_id", "a_id", "datetime", "weight", F.lit(True).alias("_new"), "_from")
    series = old.unionByName(new)
    rows, w = timeline(series, "a_id", "datetime", "record_id", 5)
    prev = F.collect_list(F.struct("datetime", "record_id", "weight")).over(w.rowsBetween(-5, -1))
    probes = rows.withColumn("_prev", prev).where(~F.col(HALO) & F.col("_new"))
    pairs = probes.select(*WEIGHING, F.explode("_prev").alias("_p"))
    fixes = corrections.where(F.col("accepted") & (F.col("field") == "weight")).select(
        F.col("record_id").alias("_prid"), F.col("new_value").cast("decimal(18,3)").alias("_fixed"),
        F.struct("received_at", "request_id").alias("_fo"))
    blanks = materialize(states.where(F.col("weight").isNull())
                         .join(fixes.select(F.col("_prid").alias("record_id")), "record_id", "left_semi")
                         .dropDuplicates(["record_id"]))
    filled = not blanks.isEmpty()
    if filled:
        pairs = pairs.unionByName(_weights_given_later(series, blanks))
    valued = (pairs.join(fixes, (F.col("_p.record_id") == F.col("_prid")) & (F.col("_fo") < F.col("_from")), "left")
              .groupBy(*WEIGHING, "_p").agg(F.max_by("_fixed", "_fo").alias("_fixed"))
              .withColumn("_v", F.coalesce("_fixed", F.col("_p.weight"))).where(F.col("_v").isNotNull()))
    if filled:
        newest = Window.partitionBy("record_id").orderBy(*newest_first("_p.datetime", "_p.record_id"))
        valued = valued.withColumn("_n", F.row_number().over(newest)).where("_n <= 5").drop("_n")
    stats = valued.groupBy("record_id", "a_id", "datetime", "weight", "_from").agg(
        F.count("_v").alias("_n"), F.sum("_v").alias("_sum"))
    current = F.col("weight").cast("double")
    baseline = F.col("_sum").cast("double") / F.col("_n")
    verdict = stats.select("record_id", "a_id", "datetime", "_from", current.alias("current"),
                           *anomaly_op.verdict_columns(current, baseline, F.col("_n") >= 2, 10.0))
    return (verdict.where(F.col("verdict") == "anomaly").select(
        anomaly_op.alert_identity(F.lit("weight_anomaly"), F.col("record_id")).alias("alert_id"),
        F.col("a_id").alias("animal_id"), F.lit("weight_anomaly").alias("alert_type"),
        F.col("current").alias("detected_value"), F.lit(None).cast("string").alias("recorded_by"),
        F.col("datetime").alias("created_at"), F.col("_from.received_at").alias("received_at"),
        F.col("_from.request_id").alias("request_id"), (F.col("baseline") * 0.9).alias("expected_low"),
        (F.col("baseline") * 1.1).alias("expected_high")))


# Alerts ----------------------------------------------------------------------------------------------

ALERT_EVENT_SCHEMA = ("animal_id string, kind int, received_at timestamp_ntz, request_id bigint, etype string, "
                      "alert_id string, status string, created_at timestamp_ntz, recorded_by string, "
                      "alert_type string, detected_value double, decision string, corrected_value double, "
                      "corrected_by string, confirmed_at timestamp_ntz, alert_kind string, description string, "
                      "expected_low double, expected_high double")
ALERT_OUT_SCHEMA = ("etype string, request_id bigint, alert_id string, accepted boolean, reason string, "
                    "employee_id string, animal_id string, record_type string, original_value double, "
                    "corrected_value double, corrected_by string, at timestamp_ntz, status string, "
                    "created_at timestamp_ntz, confirmed_at timestamp_ntz, alert_type string, detected_value double, "
                    "alert_kind string, description string, expected_low double, expected_high double")
# What an alert keeps from its creation to the final table, besides its ID, status and confirmation.
ALERT_FIELDS = ("created_at", "recorded_by", "alert_type", "detected_value", "alert_kind", "description", "expected_low",
                "expected_high")
_OUT_COLS = [f.split(" ")[0] for f in ALERT_OUT_SCHEMA.split(", ")]


_START = object()


def _frame(rows: list[dict]) -> pd.DataFrame:
    """Fold output rows as a frame whose columns keep their types when a batch holds only nulls."""
    df = pd.DataFrame(rows, columns=_OUT_COLS)
    for c in ("at", "created_at", "confirmed_at"):
        df[c] = pd.to_datetime(df[c])
    df["request_id"] = pd.Series([None if pd.isna(v) else int(v) for v in df["request_id"]], dtype="object")
    df["accepted"] = pd.Series([None if v is None or v != v else bool(v) for v in df["accepted"]], dtype="object")
    for c in ("original_value", "corrected_value", "detected_value", "expected_low", "expected_high"):
        df[c] = pd.to_numeric(df[c]).astype("float64")
    for c in ("etype", "alert_id", "reason", "employee_id", "animal_id", "record_type", "corrected_by", "status",
              "alert_type", "alert_kind", "description"):
        df[c] = pd.Series([v if isinstance(v, str) else None for v in df[c]], dtype="object")
    return df


def _fold_alerts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per animal, in arrival order: creations, triage decisions and retractions of alerts.

    Alerts are found by their ID, and the oldest open one by a heap, so an event costs
    about the same however many alerts its animal has.
    """
    current, alerts, by_age, seq = _START, {}, [], 0
    open_statuses = set(OPEN_STATUSES)

    def flush(animal):
        left = (a for same_id in alerts.values() for a in same_id.values())
        for a in sorted(left, key=lambda a: a["seq"]):
            yield {**a, "etype": "final", "animal_id": animal, "employee_id": a["recorded_by"]}

    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            if current is _START or row.animal_id != current:
                if current is not _START:
                    out.extend(flush(current))
                current, alerts, by_age = row.animal_id, {}, []
            if row.etype in ("init", "create"):
                seq += 1
                alert = {"alert_id": row.alert_id, "status": row.status, "confirmed_at": row.confirmed_at,
                         "exists": True, "seq": seq} | {name: getattr(row, name) for name in ALERT_FIELDS}
                alerts.setdefault(row.alert_id, {})[seq] = alert
                if row.status in open_statuses:
                    undated = pd.isna(row.created_at)
                    heapq.heappush(by_age, (undated, 0 if undated else row.created_at, row.alert_id is None,
                                            row.alert_id or "", seq, alert))
            elif row.etype == "triage":
                live = list(alerts.get(row.alert_id, {}).values())
                if not live:
                    out.append({"etype": "triage", "request_id": row.request_id, "alert_id": row.alert_id,
                                "accepted": False, "reason": "unknown_alert"})
                elif row.decision not in ("CONFIRMED", "INPUT_ERROR"):
                    out.append({"etype": "triage", "request_id": row.request_id, "alert_id": row.alert_id,
                                "accepted": False, "reason": "bad_decision"})
                elif row.decision == "CONFIRMED":
                    for a in live:
                        a["status"], a["confirmed_at"] = "CONFIRMED", row.received_at
                    out.append({"etype": "triage", "request_id": row.request_id, "alert_id": row.alert_id,
                                "accepted": True})
                else:
                    first = live[0]
                    for a in live:
                        a["exists"] = False
                    del alerts[row.alert_id]
                    kind = "weighing" if "weight" in (first["alert_type"] or "").lower() else "feeding"
                    out.append({"etype": "triage", "request_id": row.request_id, "alert_id": row.alert_id,
                                "accepted": True, "employee_id": first["recorded_by"] or "UNKNOWN",
                                "animal_id": row.animal_id, "record_type": kind,
                                "original_value": first["detected_value"], "at": row.received_at})
            elif row.etype == "retract":
                while by_age and not (by_age[0][-1]["exists"] and by_age[0][-1]["status"] in open_statuses):
                    heapq.heappop(by_age)
                if by_age:
                    oldest = heapq.heappop(by_age)[-1]
                    oldest["exists"] = False
                    del alerts[oldest["alert_id"]][oldest["seq"]]
                    kind = "weighing" if "weight" in (oldest["alert_type"] or "").lower() else "feeding"
                    out.append({"etype": "retract", "request_id": row.request_id, "alert_id": oldest["alert_id"],
                                "employee_id": oldest["recorded_by"] or "UNKNOWN", "animal_id": row.animal_id,
                                "record_type": kind, "original_value": oldest["detected_value"],
                                "corrected_value": row.corrected_value, "corrected_by": row.corrected_by,
                                "at": row.received_at})
        yield _frame(out)
    yield _frame(list(flush(current)) if current is not _START else [])


def alerts_phase(reqs: DataFrame, alert_docs: DataFrame, weight_alerts: DataFrame, warnings: DataFrame,
                 corrections: DataFrame) -> dict[str, DataFrame]:
    """Triage decisions, retractions and the final alert table from one per-animal fold."""
    init = normalize_alerts(alert_docs).select(
        "animal_id", F.lit(0).alias("kind"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("bigint").alias("request_id"), F.lit("init").alias("etype"), "alert_id", "status",
        "confirmed_at", F.col("kind").alias("alert_kind"), *(f for f in ALERT_FIELDS if f != "alert_kind"))
    made = ["animal_id", "received_at", "request_id", "alert_id", "created_at", "recorded_by", "alert_type", "detected_value",
            "expected_low", "expected_high"]
    created = weight_alerts.select(*made).unionByName(warnings.select(*made)).select(
        *made, F.lit(1).alias("kind"), F.lit("create").alias("etype"), F.lit("pending").alias("status"),
        alert_kind(F.col("alert_type")).alias("alert_kind"))
    # Alerts of several animals may share an ID; a decision then reaches each of them.
    owners = (init.select("alert_id", "animal_id").unionByName(created.select("alert_id", "animal_id"))
              .where(F.col("alert_id").isNotNull()).distinct()
              .select("alert_id", F.col("animal_id").alias("_owner"), F.lit(True).alias("_any")))
    t = reqs.where(F.col("action") == "confirm_health_alert").select(
        "request_id", "received_at", "is_object", field("alert_id").alias("alert_id"),
        field("status").alias("decision")).join(owners, "alert_id", "left")
    triage_events = t.where(F.col("is_object") & F.col("_any").isNotNull()).select(
        F.col("_owner").alias("animal_id"), F.lit(1).alias("kind"), "received_at", "request_id",
        F.lit("triage").alias("etype"), "alert_id", "decision")
    static = t.where(~F.col("is_object") | F.col("_any").isNull()).select(
        "request_id", F.lit("confirm_health_alert").alias("action"), F.lit(False).alias("accepted"),
        F.when(~F.col("is_object"), F.lit("malformed")).otherwise(F.lit("unknown_alert")).alias("reason"))
    retracts = corrections.where(F.col("accepted") & (F.col("field") == "weight")).select(
        F.col("a_id").alias("animal_id"), F.lit(1).alias("kind"), "received_at", "request_id",
        F.lit("retract").alias("etype"), F.col("new_value").cast("double").alias("corrected_value"),
        F.col("user_id").alias("corrected_by"))
    events = (init.unionByName(created, allowMissingColumns=True).unionByName(triage_events, allowMissingColumns=True)
              .unionByName(retracts, allowMissingColumns=True))
    events = events.select(*[F.col(name).cast(dtype) for name, dtype in
                             (x.split(" ") for x in ALERT_EVENT_SCHEMA.split(", "))])
    folded = (events.repartition("animal_id")
              .sortWithinPartitions(F.col("animal_id").asc_nulls_first(), "kind",
                                    F.col("received_at").asc_nulls_first(), F.col("request_id").asc_nulls_first(),
                                    F.col("created_at").asc_nulls_last())
              .mapInPandas(_fold_alerts, ALERT_OUT_SCHEMA))
    folded = materialize(folded)
    accepted = F.max("accepted")
    triage = folded.where(F.col("etype") == "triage").groupBy("request_id").agg(
        F.lit("confirm_health_alert").alias("action"), accepted.alias("accepted"), F.when(~accepted, F.min("reason")).alias("reason"))
    entry = F.struct("animal_id", *(c for c in _OUT_COLS if c not in ("animal_id", "etype", "request_id")))
    return {
        "confirm_health_alert": triage.unionByName(static),
        "careless": (folded.where((F.col("etype") != "final") & F.col("employee_id").isNotNull())
                     .groupBy("etype", "request_id").agg(F.min(entry).alias("_entry")).select("etype", "request_id", "_entry.*")),
        "alerts": folded.where(F.col("etype") == "final"),
    }


# Diets -----------------------------------------------------------------------------------------------

def diet_phase(reqs: DataFrame, species: DataFrame, feeds: DataFrame, diet: DataFrame) -> dict[str, DataFrame]:
    """Additions and removals per pair: the pair's presence before a request is its last effect."""
    d = reqs.where(F.col("action").isin("add_diet", "remove_diet")).select(
        "request_id", "received_at", "action", "is_object", field("species").alias("species"),
        field("f_id").alias("f_id"))
    sp = species.select(F.col("s_name").alias("species"), F.lit(True).alias("_sp"))
    fd = feeds.select("f_id", F.lit(True).alias("_fd"))
    have = diet.select("species", "f_id", F.lit(True).alias("_have0")).distinct()
    j = d.join(sp, "species", "left").join(fd, "f_id", "left").join(have, ["species", "f_id"], "left")
    is_add = F.col("action") == "add_diet"
    effect = (F.when(is_add & F.col("is_object") & F.col("_sp").isNotNull() & F.col("_fd").isNotNull(), F.lit(True))
              .when(~is_add & F.col("is_object"), F.lit(False)))
    w = Window.partitionBy("species", "f_id").orderBy("received_at", "request_id")
    before = F.coalesce(F.last("_effect", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                        F.col("_have0").isNotNull())
    j = j.withColumn("_effect", effect).withColumn("_present", before)
    reason = (F.when(~F.col("is_object"), F.lit("malformed"))
              .when(is_add & F.col("_sp").isNull(), F.lit("unknown_species"))
              .when(is_add & F.col("_fd").isNull(), F.lit("unknown_feed"))
              .when(is_add & F.col("_present"), F.lit("duplicate_pair"))
              .when(~is_add & ~F.col("_present"), F.lit("absent_pair")))
    decided = j.select("request_id", "action", reason.isNull().alias("accepted"), reason.alias("reason"))
    last = (j.where(F.col("_effect").isNotNull()).groupBy("species", "f_id")
            .agg(F.max_by("_effect", F.struct("received_at", "request_id")).alias("_final")))
    final = (diet.select("species", "f_id").distinct().withColumn("_have0", F.lit(True))
             .join(last, ["species", "f_id"], "full")
             .where(F.coalesce(F.col("_final"), F.col("_have0"), F.lit(False))).select("species", "f_id"))
    return {"diet": decided, "next_diet": final}


# All of it -------------------------------------------------------------------------------------------

def replay(requests: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Decisions for every request and the changed tables; ``requests`` come from ``parsed_requests``.

    Keys of ``tables``: animal, species, feeds, animal_diet, employee,
    employee_skills, employee_shift, animal_state_record, feeding_records,
    feeding_inventory, alert_docs (health_alerts documents).
    """
    reqs = requests.withColumn("_o", _o())
    staff = staff_phase(reqs, tables["employee"], tables["employee_skills"])
    shifts = shift_phase(reqs, tables["employee_shift"], tables["animal"], tables["species"], staff)
    records = records_phase(reqs, tables, shifts, staff)
    corrections = corrections_phase(reqs, tables, records)
    weight_alerts = materialize(weight_alerts_phase(tables, records, corrections))
    warn = reqs.where(F.col("action") == "log_input_warning")
    warnings = (warning_alerts(warn).withColumn("received_at", F.col("created_at"))
                .withColumn("alert_id", F.concat(F.lit("warning-"), F.col("request_id").cast("string"))))
    alerts = alerts_phase(reqs, tables["alert_docs"], weight_alerts, warnings, corrections)
    diets = diet_phase(reqs, tables["species"], tables["feeds"], tables["animal_diet"])
    known = list(ACTION_FIELDS)
    other = reqs.where(F.col("action").isin(*READ_ONLY_ACTIONS) | ~F.col("action").isin(*known)).select(
        "request_id", "action", F.col("action").isin(*READ_ONLY_ACTIONS).alias("accepted"),
        F.when(~F.col("action").isin(*known), F.lit("unknown_action")).alias("reason"))
    parts = [staff["add_employee"], staff["update_employee_status"], staff["update_employee_role"], staff["login"],
             staff["add_employee_skill"], shifts["assign_task"], records["add_animal_state"],
             records["add_inventory_stock"], records["add_feeding"],
             corrections.select("request_id", F.lit("correct_record").alias("action"), "accepted", "reason"),
             alerts["confirm_health_alert"], _decisions(warn, "log_input_warning",
                                                        F.when(~F.col("is_object"), F.lit("malformed"))),
             diets["diet"], other]
    decisions = parts[0]
    for p in parts[1:]:
        decisions = decisions.unionByName(p.select(*DECISION_COLUMNS))
    return {"decisions": decisions.select(*DECISION_COLUMNS), "staff": staff, "shifts": shifts, "records": records,
            "corrections": corrections, "weight_alerts": weight_alerts, "warning_alerts": warnings,
            "alerts": alerts, "diets": diets}
