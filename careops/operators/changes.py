"""Request-driven changes to code lists, staff and records, each with a decision per request.

Requests apply in arrival order (received_at, request_id), each seeing the
effects of the earlier accepted ones. For these actions that order collapses
to per-key aggregates, so nothing is folded row by row:

- "add if absent" (diets, skills, employees): among the requests that pass the
  static checks for one key, the earliest is accepted and the rest are
  duplicates, unless the key already exists;
- "remove if present": the earliest request for an existing key wins;
- "set" (status, role): every valid request is accepted, the last one wins;
- field corrections: a correction's old value is the previous accepted
  correction's new value, a look-back of one row per corrected field.

Each aggregate is a partial-then-final group-by, so a hot key costs one
partial row per split.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.functions.parsing import to_kg
from careops.operators.ids import positions
from careops.operators.logs import OPEN_STATUSES
from careops.operators.series import HALO, timeline
from careops.session import materialize
from careops.sources.documents import text
from careops.sources.requests import ARRIVAL, field, first_failure, nonempty

# Certificates staff may be granted.
SKILLS = ("Carnivore", "Penguin", "Endangered")

# Fields a correction may change: (table, column).
CORRECTABLE = (("feeding_records", "feeding_amount_kg"), ("feeding_records", "f_id"),
               ("animal_state_record", "weight"))

# Roster template of the demo data: (e_id, t_id, a_id) in order, and extra staff whose shifts are cleared.
ROSTER_TEMPLATE = (("E003", "T006", "A002"), ("E003", "T006", "A003"), ("E004", "T005", "A004"),
                   ("E002", "T006", "A003"))
ROSTER_EXTRA_STAFF = ("E002",)


def _arrival() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


def first_eligible(df: DataFrame, keys: list[str], eligible: Column) -> DataFrame:
    """``df`` with ``_first``: the row is eligible and the earliest eligible request of its key."""
    d = df.withColumn("_eligible", F.coalesce(eligible, F.lit(False))).withColumn("_arr", _arrival())
    firsts = d.where("_eligible").groupBy(*keys).agg(F.min("_arr").alias("_min_arr"))
    return (d.join(firsts, keys, "left")
            .withColumn("_first", F.col("_eligible") & (F.col("_arr") == F.col("_min_arr")))
            .drop("_eligible", "_arr", "_min_arr"))


def _decide(df: DataFrame, reason: Column) -> DataFrame:
    return df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def add_diets(requests: DataFrame, species: DataFrame, feeds: DataFrame, diet: DataFrame) -> DataFrame:
    """Diet additions: request_id, species, f_id, accepted, reason."""
    r = requests.select("request_id", "received_at", "is_object", field("species").alias("species"),
                        field("f_id").alias("f_id"))
    sp = species.select(F.col("s_name").alias("species"), F.lit(True).alias("_sp"))
    fd = feeds.select("f_id", F.lit(True).alias("_fd"))
    have = diet.select("species", "f_id", F.lit(True).alias("_have")).distinct()
    j = r.join(sp, "species", "left").join(fd, "f_id", "left").join(have, ["species", "f_id"], "left")
    static_ok = F.col("is_object") & F.col("_sp").isNotNull() & F.col("_fd").isNotNull() & F.col("_have").isNull()
    j = first_eligible(j, ["species", "f_id"], static_ok)
    reason = first_failure([(~F.col("is_object"), "malformed"), (F.col("_sp").isNull(), "unknown_species"),
                            (F.col("_fd").isNull(), "unknown_feed"), (~F.col("_first"), "duplicate_pair")])
    return _decide(j, reason).select("request_id", "species", "f_id", "accepted", "reason")


def remove_diets(requests: DataFrame, diet: DataFrame) -> DataFrame:
    """Diet removals: request_id, species, f_id, accepted, reason."""
    r = requests.select("request_id", "received_at", "is_object", field("species").alias("species"),
                        field("f_id").alias("f_id"))
    have = diet.select("species", "f_id", F.lit(True).alias("_have")).distinct()
    j = first_eligible(r.join(have, ["species", "f_id"], "left"), ["species", "f_id"],
                       F.col("is_object") & F.col("_have").isNotNull())
    reason = first_failure([(~F.col("is_object"), "malformed"), (~F.col("_first"), "absent_pair")])
    return _decide(j, reason).select("request_id", "species", "f_id", "accepted", "reason")


def next_diet(diet: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """The diet table after accepted additions and removals."""
    gone = removed.where("accepted").select("species", "f_id")
    return (diet.select("species", "f_id").unionByName(added.where("accepted").select("species", "f_id"))
            .join(gone, ["species", "f_id"], "left_anti"))


def grant_skills(requests: DataFrame, employee: DataFrame, skills: DataFrame) -> DataFrame:
    """Certificate grants: request_id, e_id, skill_name, accepted, reason, skill_id."""
    r = requests.select("request_id", "received_at", "is_object", nonempty("target_e_id").alias("e_id"),
                        nonempty("skill_name").alias("skill_name"), field("target_e_id").alias("_e_given"),
                        field("skill_name").alias("_skill_given"))
    staff = employee.select("e_id", F.lit(True).alias("_staff"))
    held = skills.select("e_id", "skill_name", F.lit(True).alias("_held")).distinct()
    j = r.join(staff, "e_id", "left").join(held, ["e_id", "skill_name"], "left")
    valid = (F.col("is_object") & F.col("e_id").isNotNull() & F.col("skill_name").isin(*SKILLS)
             & F.col("_staff").isNotNull() & F.col("_held").isNull())
    j = first_eligible(j, ["e_id", "skill_name"], valid)
    reason = first_failure([
        (~F.col("is_object"), "malformed"),
        (F.col("e_id").isNull() | F.col("skill_name").isNull(), "missing_field"),
        (~F.coalesce(F.col("skill_name").isin(*SKILLS), F.lit(False)), "bad_skill"),
        (F.col("_staff").isNull(), "unknown_employee"),
        (~F.col("_first"), "already_held")])
    d = materialize(_decide(j, reason).select("request_id", "received_at", F.col("_e_given").alias("e_id"),
                                              F.col("_skill_given").alias("skill_name"), "accepted", "reason"))
    top = skills.agg(F.coalesce(F.max("skill_id"), F.lit(0)).alias("m")).first()["m"]
    accepted = (positions(d.where("accepted"), [F.col(c).asc() for c in ARRIVAL], "_pos")
                .withColumn("skill_id", (F.lit(top) + 1 + F.col("_pos")).cast("bigint")).drop("_pos"))
    rejected = d.where("NOT accepted").withColumn("skill_id", F.lit(None).cast("bigint"))
    return accepted.unionByName(rejected).drop("received_at")


def add_employees(requests: DataFrame, employee: DataFrame) -> DataFrame:
    """New staff: request_id, accepted, reason, e_id, role, sex, plus the new row's name and hash."""
    r = requests.select("request_id", "received_at", "is_object", nonempty("e_id").alias("e_id"),
                        field("e_id").alias("_e_given"), nonempty("name").alias("e_name"),
                        F.coalesce(nonempty("role"), F.lit("User")).alias("_role"),
                        F.coalesce(nonempty("sex"), F.lit("M")).alias("_sex"),
                        field("password_hash").alias("password_hash"))
    have = employee.select("e_id", F.lit(True).alias("_have"))
    j = r.join(have, "e_id", "left")
    j = first_eligible(j, ["e_id"], F.col("is_object") & F.col("e_id").isNotNull() & F.col("e_name").isNotNull()
                       & F.col("_have").isNull())
    reason = first_failure([(~F.col("is_object"), "malformed"),
                            (F.col("e_id").isNull() | F.col("e_name").isNull(), "missing_field"),
                            (~F.col("_first"), "duplicate_id")])
    d = _decide(j, reason)
    ok = F.col("accepted")
    return d.select("request_id", "accepted", "reason", F.col("_e_given").alias("e_id"),
                    F.when(ok, F.col("_role")).alias("role"),
                    F.when(ok, F.col("_sex")).alias("sex"), "e_name", "password_hash")


def next_employees_after_adds(employee: DataFrame, added: DataFrame) -> DataFrame:
    new = added.where("accepted").select("e_id", "e_name", "role", F.lit("active").alias("status"),
                                         "password_hash", "sex")
    return employee.select(*new.columns).unionByName(new)


def set_employee_field(requests: DataFrame, employee: DataFrame, name: str,
                       allowed: tuple[str, ...]) -> DataFrame:
    """Status or role changes: request_id, e_id, <name>, accepted, reason (with received_at)."""
    r = requests.select("request_id", "received_at", "is_object", field("e_id").alias("e_id"),
                        field(name).alias(name))
    have = employee.select("e_id", F.lit(True).alias("_have"))
    j = r.join(have, "e_id", "left")
    reason = first_failure([(~F.col("is_object"), "malformed"),
                            (~F.coalesce(F.col(name).isin(*allowed), F.lit(False)), "bad_value"),
                            (F.col("_have").isNull(), "unknown_employee")])
    return _decide(j, reason).select("request_id", "received_at", "e_id", name, "accepted", "reason")


def apply_last(employee: DataFrame, decisions: DataFrame, name: str) -> DataFrame:
    """The employee table with ``name`` set by each employee's last accepted request."""
    last = (decisions.where("accepted").groupBy("e_id")
            .agg(F.max_by(F.col(name), _arrival()).alias("_new")))
    return (employee.join(last, "e_id", "left")
            .withColumn(name, F.coalesce("_new", F.col(name))).drop("_new").select(*employee.columns))


def kg_text(c: Column) -> Column:
    return c.cast("decimal(18,3)").cast("string")


def correctable_records(feedings: DataFrame, states: DataFrame) -> DataFrame:
    """Records a correction may name: table, record_id, creator, a_id, stored values as text, ``_from``.

    ``_from`` (null here) is the arrival key from which a record exists, for
    records added by earlier requests of the same run.
    """
    f = feedings.dropDuplicates(["feeding_id"]).select(
        F.lit("feeding_records").alias("table"), F.col("feeding_id").alias("record_id"),
        F.col("fed_by").alias("_creator"), "a_id", kg_text(F.col("feeding_amount_kg")).alias("_amount"),
        F.col("f_id").alias("_fid"), F.lit(None).cast("string").alias("_weight"))
    s = states.dropDuplicates(["record_id"]).select(
        F.lit("animal_state_record").alias("table"), "record_id", F.col("recorded_by").alias("_creator"), "a_id",
        F.lit(None).cast("string").alias("_amount"), F.lit(None).cast("string").alias("_fid"),
        kg_text(F.col("weight")).alias("_weight"))
    return f.unionByName(s).withColumn("_from", F.lit(None).cast("struct<received_at:timestamp_ntz,"
                                                                     "request_id:bigint>"))


def correct_records(requests: DataFrame, feedings: DataFrame, states: DataFrame, feeds: DataFrame) -> DataFrame:
    """Field corrections in order: one decision per request with old and new values as text.

    Output: request_id, received_at, user_id, accepted, reason, table, record_id,
    field, old_value, new_value, original_creator, a_id.
    """
    return correction_decisions(requests, correctable_records(feedings, states), feeds)


def correction_decisions(requests: DataFrame, records: DataFrame, feeds: DataFrame) -> DataFrame:
    """Corrections against ``records`` (see ``correctable_records``); a record counts once it exists."""
    r = requests.select("request_id", "received_at", "is_object", field("user_id").alias("user_id"),
                        field("table").alias("table"), field("record_id").alias("record_id"),
                        field("col_name").alias("field"), field("new_val").alias("_raw"))
    allowed = F.lit(False)
    for t, c in CORRECTABLE:
        allowed = allowed | ((F.col("table") == t) & (F.col("field") == c))
    numeric = F.col("field").isin("feeding_amount_kg", "weight")
    number = to_kg(F.col("_raw"))
    known_feed = feeds.select(F.col("f_id").alias("_raw"), F.lit(True).alias("_feed_ok"))
    j = (r.join(records.withColumn("_exists", F.lit(True)), ["table", "record_id"], "left")
         .join(known_feed, "_raw", "left"))
    exists = F.col("_exists").isNotNull() & (F.col("_from").isNull() | (F.col("_from") < _arrival()))
    reason = first_failure([
        (~F.col("is_object"), "malformed"),
        (~F.coalesce(allowed, F.lit(False)), "bad_field"),
        (numeric & number.isNull(), "not_numeric"),
        (numeric & (number < 0), "negative"),
        ((F.col("field") == "f_id") & F.col("_feed_ok").isNull(), "unknown_feed"),
        (~exists, "unknown_record"),
    ])
    new_value = F.when(numeric, kg_text(number)).otherwise(F.col("_raw"))
    original = (F.when(F.col("field") == "feeding_amount_kg", F.col("_amount"))
                .when(F.col("field") == "f_id", F.col("_fid")).otherwise(F.col("_weight")))
    d = _decide(j, reason).withColumn("new_value", new_value).withColumn("_original", original)
    chained = _chain_old_values(d.where("accepted"))
    rejected = (d.where("NOT accepted").withColumn("old_value", F.lit(None).cast("string"))
                .withColumn("new_value", F.lit(None).cast("string")).withColumn("_creator", F.lit(None).cast("string")))
    cols = ["request_id", "received_at", "user_id", "accepted", "reason", "table", "record_id", "field",
            "old_value", "new_value", F.col("_creator").alias("original_creator"), "a_id"]
    return chained.select(*cols).unionByName(rejected.select(*cols))


def _chain_old_values(accepted: DataFrame) -> DataFrame:
    """old_value: the previous accepted correction's new value of the same field, else the stored value.

    A look-back of one row per (table, record, field) in arrival order, run on
    the bucketed timeline so a much-corrected field is still split by time.
    """
    keyed = accepted.withColumn("_key", F.concat_ws("\u0001", "table", "record_id", "field")) \
        .withColumn("_rid", F.col("request_id").cast("string"))
    rows, w = timeline(keyed, "_key", "received_at", "_rid", 1)
    return (rows.withColumn("old_value", F.coalesce(F.lag("new_value").over(w), F.col("_original")))
            .where(~F.col(HALO)).drop("_key", "_rid", HALO, "_bucket", "_fact_first"))


def corrected_snapshot(table: DataFrame, decisions: DataFrame, table_name: str, id_col: str,
                       fields: dict[str, str]) -> DataFrame:
    """``table`` (distinct rows) with each corrected field set to its last accepted new value."""
    acc = decisions.where(F.col("accepted") & (F.col("table") == table_name))
    last = acc.groupBy(F.col("record_id").alias(id_col), "field").agg(
        F.max_by("new_value", _arrival()).alias("_v"))
    out = table.dropDuplicates([id_col])
    for name, dtype in fields.items():
        vals = last.where(F.col("field") == name).select(id_col, F.col("_v").alias(f"_new_{name}"))
        out = (out.join(vals, id_col, "left")
               .withColumn(name, F.coalesce(F.col(f"_new_{name}").cast(dtype), F.col(name)))
               .drop(f"_new_{name}"))
    return out.select(*table.columns)


def correction_audits(decisions: DataFrame) -> DataFrame:
    """One DATA_CORRECTION audit document per accepted correction."""
    acc = decisions.where("accepted")
    doc = F.to_json(F.struct(
        F.lit("DATA_CORRECTION").alias("event_type"),
        F.date_format("received_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        F.col("user_id").alias("operator_id"), F.col("table").alias("target_table"), "record_id",
        F.struct("field", "old_value", "new_value").alias("change"),
        F.col("original_creator").alias("original_creator_id")))
    return acc.select(F.concat(F.lit("audit-"), F.col("request_id").cast("string")).alias("_id"),
                      F.lit("audit_logs").alias("collection"), doc.alias("doc"))


def retract_alerts(decisions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per accepted weight correction, the animal's oldest open alert still left, with its careless entry.

    The n-th weight correction of an animal (arrival order) retracts its n-th
    oldest open alert. ``alerts`` is the canonical alert table. Output:
    alert_id, careless entry columns (employee_id, animal_id, record_type,
    original_value, corrected_value, corrected_by, created_at).
    """
    from pyspark.sql import Window

    weights = decisions.where(F.col("accepted") & (F.col("field") == "weight"))
    wn = weights.withColumn("_n", F.row_number().over(Window.partitionBy("a_id").orderBy(*ARRIVAL)))
    open_alerts = (alerts.where(F.col("status").isin(*OPEN_STATUSES) & F.col("alert_id").isNotNull())
                   .withColumn("_n", F.row_number().over(
                       Window.partitionBy("animal_id").orderBy(F.col("created_at").asc_nulls_last(), "alert_id"))))
    j = wn.join(open_alerts.withColumnRenamed("animal_id", "a_id"), ["a_id", "_n"], "inner")
    kind = F.when(F.lower(F.col("alert_type")).contains("weight"), F.lit("weighing")).otherwise(F.lit("feeding"))
    return j.select("alert_id", F.coalesce("recorded_by", F.lit("UNKNOWN")).alias("employee_id"),
                    F.col("a_id").alias("animal_id"), kind.alias("record_type"),
                    F.col("detected_value").alias("original_value"),
                    F.col("new_value").cast("double").alias("corrected_value"),
                    F.col("user_id").alias("corrected_by"), F.col("received_at").alias("created_at"))


def triage_alerts(requests: DataFrame, alert_docs: DataFrame) -> DataFrame:
    """Keeper decisions on alerts: request_id, alert_id, decision, accepted, reason, careless_employee.

    ``alert_docs`` are health_alerts documents (``documents``). An alert is
    gone after the first accepted INPUT_ERROR; later requests naming it are
    unknown_alert.
    """
    r = requests.select("request_id", "received_at", "is_object", field("alert_id").alias("alert_id"),
                        field("status").alias("decision"))
    docs = (alert_docs.where(F.col("_id").isNotNull())
            .select(F.col("_id").alias("alert_id"),
                    F.coalesce(text("recorded_by"), text("input_by"), F.lit("UNKNOWN")).alias("_who"))
            .groupBy("alert_id").agg(F.min("_who").alias("_who"), F.lit(True).alias("_exists")))
    j = r.join(docs, "alert_id", "left").withColumn("_arr", _arrival())
    errors = (j.where(F.col("is_object") & F.col("_exists").isNotNull() & (F.col("decision") == "INPUT_ERROR"))
              .groupBy("alert_id").agg(F.min("_arr").alias("_gone_at")))
    j = j.join(errors, "alert_id", "left")
    reason = first_failure([
        (~F.col("is_object"), "malformed"),
        (F.col("_exists").isNull() | (F.col("_arr") > F.col("_gone_at")), "unknown_alert"),
        (~F.coalesce(F.col("decision").isin("CONFIRMED", "INPUT_ERROR"), F.lit(False)), "bad_decision")])
    d = _decide(j, reason)
    careless = F.when(F.col("accepted") & (F.col("decision") == "INPUT_ERROR"), F.col("_who"))
    return d.select("request_id", "received_at", "alert_id", "decision", "accepted", "reason",
                    careless.alias("careless_employee"))


def next_alerts(alerts: DataFrame, triage: DataFrame) -> DataFrame:
    """The canonical alert table after triage: confirmations applied, input errors removed."""
    acc = triage.where("accepted")
    gone = acc.where(F.col("decision") == "INPUT_ERROR").select("alert_id").distinct()
    confirmed = (acc.where(F.col("decision") == "CONFIRMED").groupBy("alert_id")
                 .agg(F.max("received_at").alias("_confirmed_at")))
    return (alerts.join(gone, "alert_id", "left_anti").join(confirmed, "alert_id", "left")
            .withColumn("status", F.when(F.col("_confirmed_at").isNotNull(), F.lit("CONFIRMED"))
                        .otherwise(F.col("status")))
            .withColumn("confirmed_at", F.coalesce("_confirmed_at", "confirmed_at")).drop("_confirmed_at"))


def refresh_roster(spark: SparkSession, shifts: DataFrame,
                   template: tuple[tuple[str, str, str], ...] = ROSTER_TEMPLATE,
                   extra_staff: tuple[str, ...] = ROSTER_EXTRA_STAFF,
                   start_day: str | date = "2025-12-01", days: int = 7) -> DataFrame:
    """The next roster: generated whole-day shifts replace old ones for ``days`` days from ``start_day``.

    The generated rows come from the parameters alone (days x template rows).
    """
    first = date.fromisoformat(start_day) if isinstance(start_day, str) else start_day
    span = [first + timedelta(days=i) for i in range(days)]
    staff = sorted({e for e, _, _ in template} | set(extra_staff))
    in_span = F.to_date("shift_start").between(F.lit(span[0]), F.lit(span[-1])) if span else F.lit(False)
    kept = shifts.where(~(F.col("shift_id").startswith("DMO") | (F.col("e_id").isin(*staff) & in_span)))
    rows = [(f"DMO{d.strftime('%y%m%d')}{i:02d}", e, t, datetime.combine(d, datetime.min.time()),
             datetime.combine(d, datetime.min.time()) + timedelta(hours=23, minutes=59, seconds=59), a)
            for d in span for i, (e, t, a) in enumerate(template, start=1)]
    added = spark.createDataFrame(rows, shifts.select("shift_id", "e_id", "t_id", "shift_start", "shift_end",
                                                      "a_id").schema)
    return kept.select(*added.columns).unionByName(added)

