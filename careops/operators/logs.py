"""Alert, careless-entry, audit and login logs: canonical tables and the reports over them.

Each collection mixes current and legacy document shapes; the ``normalize_*``
functions merge them into one canonical table, and the reports work on those.
Inputs are document frames from ``careops.sources.documents.documents`` (one
row per distinct document, parsed once into the VARIANT column ``v``).

Plan notes: the top-k reports use ``orderBy(...).limit(k)``, which Spark runs as
a per-partition top-k followed by a merge of k rows per partition
(TakeOrderedAndProject), so no task ever holds more than k rows per input
split. Lookups (animal names) are joined after the limit, on k rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.parsing import to_kg
from careops.sources.documents import is_object_field, number, text, time

# Alert statuses that count as open (exact text; a padded 'Pending ' is not open).
OPEN_STATUSES = ("PENDING", "UNREAD", "pending", "unread")

# Markers of the legacy alert messages: body weight, food intake.
WEIGHT_WORD = "體重"
INTAKE_WORD = "食量"

# An expected range stored as text 'low-high'.
RANGE = r"^\s*(-?[0-9]+(?:\.[0-9]+)?)\s*-\s*(-?[0-9]+(?:\.[0-9]+)?)\s*$"

ALERT_COLUMNS = ["alert_id", "animal_id", "alert_type", "kind", "description", "detected_value",
                 "expected_low", "expected_high", "recorded_by", "status", "created_at",
                 "confirmed_at"]
AUDIT_COLUMNS = ["audit_id", "ts", "operator", "action_type", "target", "change_text"]
CARELESS_COLUMNS = ["careless_id", "employee_id", "animal_id", "record_type", "original_value",
                    "corrected_value", "corrected_by", "created_at"]


def alert_kind(alert_type: Column) -> Column:
    """'weight' or 'feeding' from an alert type in any of its spellings; null otherwise."""
    t = F.lower(alert_type)
    return (F.when(t.contains("weight"), F.lit("weight"))
            .when(t.contains("food") | t.contains("feeding"), F.lit("feeding")))


def alert_columns() -> list[Column]:
    """The canonical alert columns, read from a document frame."""
    message = text("message")
    inferred = (F.when(message.contains(WEIGHT_WORD), F.lit("WEIGHT_ANOMALY"))
                .when(message.contains(INTAKE_WORD), F.lit("FEEDING_ANOMALY")))
    alert_type = F.coalesce(text("alert_type"), inferred)
    rng = text("expected_range")
    ok = F.coalesce(rng.rlike(RANGE), F.lit(False))
    return [
        F.col("_id").alias("alert_id"),
        text("animal_id").alias("animal_id"),
        alert_type.alias("alert_type"),
        alert_kind(alert_type).alias("kind"),
        F.coalesce(text("description"), message).alias("description"),
        F.coalesce(F.nullif(number("detected_value"), F.lit(0.0)),
                   F.nullif(number("input_value"), F.lit(0.0))).alias("detected_value"),
        F.when(ok, F.regexp_extract(rng, RANGE, 1).cast("double")).alias("expected_low"),
        F.when(ok, F.regexp_extract(rng, RANGE, 2).cast("double")).alias("expected_high"),
        F.coalesce(text("recorded_by"), text("input_by")).alias("recorded_by"),
        text("status").alias("status"),
        F.coalesce(time("created_at"), time("timestamp")).alias("created_at"),
        time("confirmed_at").alias("confirmed_at"),
    ]


def normalize_alerts(docs: DataFrame) -> DataFrame:
    """Current and legacy health alerts as one canonical table."""
    return docs.select(*alert_columns())


def audit_columns() -> list[Column]:
    """The readable audit-trail columns, read from a document frame."""
    def part(c: Column) -> Column:
        return F.coalesce(c, F.lit(""))

    has_change = is_object_field("change")
    has_action = text("action").isNotNull()
    changed = F.concat(part(text("change.field")), F.lit(": "), part(text("change.old_value")),
                       F.lit(" -> "), part(text("change.new_value")))
    old, new = text("old_value"), text("new_value")
    action_type = (F.when(has_change, F.coalesce(text("event_type"), F.lit("DATA_CORRECTION")))
                   .when(has_action, F.coalesce(text("description"), text("action")))
                   .otherwise(F.coalesce(text("event_type"), F.lit("N/A"))))
    target = (F.when(has_change, F.concat(part(text("target_table")), F.lit(" / "),
                                          part(text("record_id"))))
              .when(has_action, text("target_id"))
              .otherwise(F.coalesce(text("target_id"), F.lit("N/A"))))
    change_text = (F.when(has_change, changed)
                   .when(has_action, F.when(old.isNotNull() & new.isNotNull(),
                                            F.concat(old, F.lit(" -> "), new))
                         .otherwise(F.lit("-")))
                   .otherwise(F.coalesce(text("details"), F.lit("-"))))
    return [
        F.col("_id").alias("audit_id"),
        F.coalesce(time("timestamp"), time("created_at")).alias("ts"),
        F.coalesce(text("operator_id"), text("admin_id"), F.lit("N/A")).alias("operator"),
        action_type.alias("action_type"), target.alias("target"), change_text.alias("change_text"),
    ]


def normalize_audit_logs(docs: DataFrame) -> DataFrame:
    """Three audit shapes as one readable trail: operator, action, target, change text."""
    return docs.select(*audit_columns())


def normalize_careless_logs(docs: DataFrame) -> DataFrame:
    """Current and legacy careless entries as one table of staff input errors."""
    return docs.select(
        F.col("_id").alias("careless_id"),
        text("employee_id").alias("employee_id"),
        text("animal_id").alias("animal_id"),
        F.coalesce(text("record_type"), text("error_type")).alias("record_type"),
        F.coalesce(F.nullif(number("original_value"), F.lit(0.0)),
                   F.nullif(number("wrong_value"), F.lit(0.0))).alias("original_value"),
        number("corrected_value").alias("corrected_value"),
        text("corrected_by").alias("corrected_by"),
        F.coalesce(time("created_at"), time("original_timestamp"), time("timestamp")).alias("created_at"),
    )


def counts_at_least(df: DataFrame, key: str, count_name: str, minimum: int) -> DataFrame:
    """Rows per non-null ``key`` with at least ``minimum`` of them, most first, then by key."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) >= minimum)
            .orderBy(F.col(count_name).desc(), F.col(key)))


def high_risk_animals(alert_docs: DataFrame, min_alerts: int = 3) -> DataFrame:
    """Animals with at least ``min_alerts`` alerts of any status, shape or age."""
    return counts_at_least(alert_docs.select(text("animal_id").alias("animal_id")),
                           "animal_id", "alert_count", min_alerts)


def careless_error_counts(careless_docs: DataFrame, min_errors: int = 5) -> DataFrame:
    """Employees with at least ``min_errors`` careless entries, most first."""
    return counts_at_least(careless_docs.select(text("employee_id").alias("employee_id")),
                           "employee_id", "error_count", min_errors)


def careless_employees(audit_docs: DataFrame, employee: DataFrame) -> DataFrame:
    """Staff ranked by how many DATA_CORRECTION audits name them as the record's creator."""
    corrections = (audit_docs.where(text("event_type") == "DATA_CORRECTION")
                   .select(text("original_creator_id").alias("id")).where(F.col("id").isNotNull())
                   .groupBy("id").agg(F.count(F.lit(1)).alias("corrections")))
    names = employee.select(F.col("e_id").alias("id"), F.col("e_name").alias("name"))
    return (corrections.join(names, "id", "left")
            .select("id", F.coalesce("name", F.lit("Unknown")).alias("name"), "corrections")
            .orderBy(F.col("corrections").desc(), F.col("id")))


def rank_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k (rank).

    The limit runs as a distributed top-k; the numbering window then sees at
    most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def latest_audit_logs(audit_docs: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` newest audit documents by their own timestamp field; those without one last."""
    rows = audit_docs.select(time("timestamp").alias("_order_ts"), *audit_columns())
    order = [F.col("_order_ts").desc_nulls_last(), F.col("audit_id").asc_nulls_last()]
    return rank_top(rows, order, k).select("rank", *AUDIT_COLUMNS)


def pending_alerts(alert_docs: DataFrame, animal: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` newest open alerts by their own created_at, with the animal's current name."""
    rows = (alert_docs.select(time("created_at").alias("_order_ts"), *alert_columns())
            .where(F.col("status").isin(*OPEN_STATUSES))
            .drop("created_at").withColumnRenamed("_order_ts", "created_at"))
    order = [F.col("created_at").desc_nulls_last(), F.col("alert_id").asc_nulls_last()]
    top = rank_top(rows, order, k)
    names = animal.select(F.col("a_id").alias("animal_id"), F.col("a_name").alias("_name"))
    return (top.join(names, "animal_id", "left")
            .select("rank", "alert_id", "animal_id", F.coalesce("_name", F.lit("")).alias("animal_name"),
                    "alert_type", "detected_value", "status", "created_at"))


def employee_corrections(careless_docs: DataFrame, audit_docs: DataFrame, k: int = 20) -> DataFrame:
    """Per employee: the ``k`` newest careless entries and ``k`` newest corrections of their records.

    Careless entries of the older form, which lack ``created_at``, come after all others. Values are text as the documents write them.
    The per-(employee, source) rank filter becomes a partial top-k before the
    shuffle, so an employee with a long history sends k rows per split.
    """
    def written(*names: str) -> Column:
        return F.coalesce(*(F.nullif(F.get_json_object("doc", f"$.{n}"), F.lit("")) for n in names))
    created = time("created_at")
    careless = careless_docs.select(
        text("employee_id").alias("e_id"), F.lit("careless").alias("source"),
        F.col("_id").alias("doc_id"), F.coalesce(created, time("original_timestamp"), time("timestamp")).alias("ts"),
        written("original_value", "wrong_value").alias("old_value"), written("corrected_value").alias("new_value"),
        created.isNull().alias("_legacy"))
    audits = (audit_docs.where(text("event_type") == "DATA_CORRECTION").select(
        text("original_creator_id").alias("e_id"), F.lit("audit").alias("source"),
        F.col("_id").alias("doc_id"), time("timestamp").alias("ts"),
        written("change.old_value").alias("old_value"), written("change.new_value").alias("new_value"), F.lit(False).alias("_legacy")))
    w = Window.partitionBy("e_id", "source").orderBy("_legacy", F.col("ts").desc_nulls_last(),
                                                     F.col("doc_id").desc_nulls_last())
    both = careless.unionByName(audits).where(F.col("e_id").isNotNull())
    return both.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).drop("_n", "_legacy")


# Record fields whose corrections are checked: table, its key, field.
CORRECTED_FIELDS = (("feeding_records", "feeding_id", "feeding_amount_kg"), ("feeding_records", "feeding_id", "f_id"),
                    ("animal_state_record", "record_id", "weight"))


def audit_trail(audit_docs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Each corrected field's trail: changes, breaks between them, the last value it gives and the record's own.

    Kilograms compare as numbers with three decimals. ``tables`` holds the record tables by name.
    """
    def comparable(value: Column) -> Column:
        return F.when(F.col("field") == "f_id", value).otherwise(to_kg(value).cast("string"))

    def written(name: str) -> Column:
        value = F.nullif(F.get_json_object("doc", f"$.change.{name}"), F.lit(""))
        return F.when(comparable(value).isNotNull(), value)
    known = F.lit(False)
    for table, _, name in CORRECTED_FIELDS:
        known = known | ((F.col("target_table") == table) & (F.col("field") == name))
    changes = (audit_docs.where(text("event_type") == "DATA_CORRECTION")
               .select("_id", "doc", text("target_table").alias("target_table"), text("record_id").alias("record_id"),
                       text("change.field").alias("field"), time("timestamp").alias("ts")).where(known & F.col("record_id").isNotNull())
               .withColumns({"old": written("old_value"), "new": written("new_value")}))
    key = ["target_table", "record_id", "field"]
    order = Window.partitionBy(*key).orderBy("ts", "_id", "doc")
    broken = (F.row_number().over(order) > 1) & ~comparable(F.col("old")).eqNullSafe(F.lag(comparable(F.col("new"))).over(order))
    trails = changes.withColumn("broken", broken).groupBy(*key).agg(
        F.count(F.lit(1)).alias("changes"), F.count_if("broken").alias("breaks"), F.max_by("new", F.struct("ts", "_id", "doc")).alias("last_value"))
    values = [tables[table].dropDuplicates([id_]).select(
        F.lit(table).alias("target_table"), F.col(id_).alias("record_id"), F.lit(name).alias("field"),
        F.col(name).cast("string").alias("current_value"), F.lit(True).alias("_known")) for table, id_, name in CORRECTED_FIELDS]
    current = values[0].unionByName(values[1]).unionByName(values[2])
    status = (F.when(F.col("_known").isNull(), "unknown_record")
              .when(comparable(F.col("last_value")).eqNullSafe(F.col("current_value")), "agrees").otherwise("differs"))
    return trails.join(current, key, "left").withColumn("status", status).drop("_known")


def data_health_report(ledger: DataFrame, docs: DataFrame, employee: DataFrame,
                       shifts: DataFrame, as_of: str | datetime = "2025-12-01 00:00:00") -> DataFrame:
    """Operational smoke checks as data: table sizes, an active admin, a current shift.

    ``docs`` is the distinct document frame of all collections. Each check is a
    one-row aggregate (partial counts per split, one merge); the rows are
    stacked with a union.
    """
    t = F.lit(as_of).cast("timestamp_ntz")

    def check(name: str, df: DataFrame, observed: Column) -> DataFrame:
        return df.agg(observed.cast("bigint").alias("observed")).select(
            F.lit(name).alias("check"), "observed")

    parts = [check("ledger_rows", ledger, F.countDistinct("stock_entry_id"))]
    for c in ("health_alerts", "careless_logs", "audit_logs", "login_logs"):
        parts.append(check(c, docs, F.count_if(F.col("collection") == c)))
    parts.append(check("active_admins", employee,
                       F.count_if((F.col("role") == "Admin") & (F.col("status") == "active"))))
    parts.append(check("current_shifts", shifts,
                       F.count_if((F.col("shift_start") <= t) & (t <= F.col("shift_end")))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("observed") > 0)
