"""Who may handle which animal when: shift coverage and certificates.

The service's rule: a superuser passes; anyone else needs a shift of their own
that names the animal and covers the time, both ends included (else
``no_shift``), and the certificate the animal's species requires, unless it
requires 'General' (else ``missing_skill``). An animal with no species row
counts as 'General'; a species row whose requirement is null fails everyone.

Plan: the shift lookup is an interval join. Shifts are exploded into the days
they touch (a shift spans one or two days), so the join runs on the equality
keys (employee, animal, day) with the time range as a residual condition; a
busy animal's records are spread over its days, and an existence join keeps
each record once however many shifts overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.operators.running import highest_before
from careops.sources.requests import first_failure

# The service's superuser, who bypasses shift and certificate checks.
SUPERUSERS = ("E001",)

# Certificate that every keeper holds implicitly.
GENERAL = "General"


def shift_days(shifts: DataFrame) -> DataFrame:
    """The shifts (all columns) with ``_day``: one row per shift and day it touches."""
    s = shifts.where(F.col("a_id").isNotNull() & (F.col("shift_end") >= F.col("shift_start")))
    days = F.explode(F.sequence(F.to_date("shift_start"), F.to_date("shift_end")))
    return s.select(*shifts.columns, days.alias("_day"))


def required_skill(events: DataFrame, animal: DataFrame, species: DataFrame) -> DataFrame:
    """``events`` with ``_need``: the certificate the animal's species requires ('General' when unknown)."""
    a = animal.select("a_id", F.col("species").alias("_species"))
    s = species.select(F.col("s_name").alias("_species"), F.col("required_skill").alias("_skill"),
                       F.lit(True).alias("_has_row"))
    j = events.join(a, "a_id", "left").join(s, "_species", "left")
    need = F.when(F.col("_has_row").isNull(), F.lit(GENERAL)).otherwise(F.col("_skill"))
    return j.withColumn("_need", need).drop("_species", "_skill", "_has_row")


def lacks_skill(events: DataFrame, skills: DataFrame, who: str = "e_id") -> DataFrame:
    """``events`` (with ``_need``) with ``_lacks``: true when the certificate is needed and not held."""
    held = (skills.select(F.col("e_id").alias(who), F.col("skill_name").alias("_need"))
            .distinct().withColumn("_held", F.lit(True)))
    j = events.join(held, [who, "_need"], "left")
    lacks = F.when(F.col("_need") == GENERAL, F.lit(False)).otherwise(F.col("_held").isNull())
    return j.withColumn("_lacks", lacks).drop("_held")


def covered_by_shift(events: DataFrame, shifts: DataFrame, who: str, at: str,
                     extra: Column | None = None) -> DataFrame:
    """``events`` with ``_covered``: a shift of ``who`` naming the animal covers ``at``, ends included.

    An EXISTS subquery on (employee, animal, day) with the time range as its
    residual condition: Spark plans it as one existence join, so every event is
    read once and kept once however many shifts overlap. ``extra`` adds a
    condition on the shift rows (columns prefixed ``_s``) and outer columns.
    """
    e = events.withColumn("_day", F.to_date(at)).alias("_ev")
    days = shift_days(shifts).select(F.col("e_id").alias("_se"), F.col("a_id").alias("_sa"),
                                     F.col("_day").alias("_sd"), F.col("shift_start").alias("_ss"),
                                     F.col("shift_end").alias("_sf"), *[c for c in shifts.columns if c == "_from"])
    cond = ((F.col("_se") == F.col(f"_ev.{who}").outer()) & (F.col("_sa") == F.col("_ev.a_id").outer())
            & (F.col("_sd") == F.col("_ev._day").outer()) & (F.col("_ss") <= F.col(f"_ev.{at}").outer())
            & (F.col(f"_ev.{at}").outer() <= F.col("_sf")))
    if extra is not None:
        cond = cond & extra
    return e.withColumn("_covered", days.where(cond).exists()).drop("_day")


def permission(events: DataFrame, shifts: DataFrame, animal: DataFrame, species: DataFrame,
               skills: DataFrame, who: str = "e_id", at: str = "ts",
               superusers: tuple[str, ...] = SUPERUSERS) -> DataFrame:
    """``events`` (with ``who``, ``a_id`` and time ``at``) plus ``permission_reason``.

    The reason is null when permitted, else 'no_shift' or 'missing_skill'.
    ``events`` should not be a union: Spark cannot push the existence
    subquery's projection through one.
    """
    checked = lacks_skill(required_skill(covered_by_shift(events, shifts, who, at), animal, species), skills, who)
    sup = F.col(who).isin(*superusers) & F.col(who).isNotNull()
    reason = (F.when(sup, F.lit(None).cast("string"))
              .when(~F.col("_covered"), F.lit("no_shift"))
              .when(F.coalesce(F.col("_lacks"), F.lit(True)), F.lit("missing_skill")))
    return checked.withColumn("permission_reason", reason).select(*events.columns, "permission_reason")


def unauthorized_activity(feedings: DataFrame, states: DataFrame, shifts: DataFrame, animal: DataFrame,
                          species: DataFrame, skills: DataFrame) -> DataFrame:
    """Recorded feedings and weighings by staff not permitted to handle the animal at that time."""
    f = feedings.dropDuplicates(["feeding_id"]).select(
        F.lit("feeding").alias("kind"), F.col("feeding_id").alias("source_id"), "a_id",
        F.col("fed_by").alias("e_id"), F.col("feed_date").alias("ts"))
    w = states.dropDuplicates(["record_id"]).select(
        F.lit("weight").alias("kind"), F.col("record_id").alias("source_id"), "a_id",
        F.col("recorded_by").alias("e_id"), F.col("datetime").alias("ts"))
    # Each kind is checked on its own: the existence subquery sits above a plain scan, not a union.
    parts = [permission(x, shifts, animal, species, skills) for x in (f, w)]
    checked = parts[0].unionByName(parts[1])
    return (checked.where(F.col("permission_reason").isNotNull())
            .select("kind", "source_id", "a_id", "e_id", "ts", F.col("permission_reason").alias("reason")))


def coverage_gaps(shifts: DataFrame, employee: DataFrame, animal: DataFrame, species: DataFrame, skills: DataFrame,
                  start: str, end: str, min_hours: float = 24) -> DataFrame:
    """Stretches between ``start`` and ``end`` without an active, certified keeper on shift for a resident animal.

    A gap opens where a shift starts after all earlier ones have ended, so
    touching, nested and endless shifts need no rows of their own per day.
    """
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    resident = animal.where(F.col("life_status") == "In_Zoo").select("a_id")
    staff = employee.where(F.col("status") == "active").select("e_id")
    inside = (shifts.where((F.col("shift_end") > F.col("shift_start")) & (F.col("shift_start") < hi) & (F.col("shift_end") > lo))
              .select("e_id", "a_id", F.greatest("shift_start", lo).alias("starts"), F.least("shift_end", hi).alias("ends"))
              .join(staff, "e_id", "left_semi").join(resident, "a_id", "left_semi"))
    checked = lacks_skill(required_skill(inside, animal, species), skills)
    covers = (checked.where(F.col("e_id").isin(*SUPERUSERS) | ~F.col("_lacks"))
              .groupBy("a_id", "starts").agg(F.max("ends").alias("ends")))
    closing = resident.select("a_id", hi.alias("starts"), hi.alias("ends"))
    covered = F.coalesce("covered", lo)
    return (highest_before(covers.unionByName(closing), "a_id", "starts", [F.col("starts")], F.col("ends"), "covered")
            .where(F.col("starts") > covered)
            .select("a_id", covered.alias("gap_start"), F.col("starts").alias("gap_end"),
                    (F.timestamp_diff("MICROSECOND", covered, F.col("starts")) / 3.6e9).alias("hours"))
            .where(F.col("hours") >= min_hours))


def roster_problems(shifts: DataFrame, employee: DataFrame, animal: DataFrame, species: DataFrame, skills: DataFrame,
                    task: DataFrame) -> DataFrame:
    """Every shift with the names of its employee, task and animal, and its first problem (null if none).

    A roster has no superuser: everyone on it needs the certificate.
    """
    needs = lacks_skill(required_skill(shifts, animal, species), skills)
    j = (needs.join(employee.select("e_id", "e_name", "status"), "e_id", "left").join(task.select("t_id", "t_name", F.lit(True).alias("_task")), "t_id", "left")
         .join(animal.select("a_id", "a_name", F.lit(True).alias("_animal")), "a_id", "left"))
    problem = first_failure([
        (F.col("shift_end") <= F.col("shift_start"), "end_before_start"),
        (F.col("_task").isNull(), "unknown_task"),
        (F.col("status").isNull(), "unknown_employee"),
        (F.col("status") != "active", "inactive_employee"),
        (F.col("a_id").isNotNull() & F.col("_animal").isNull(), "unknown_animal"),
        (F.col("a_id").isNotNull() & F.coalesce("_lacks", F.lit(True)), "missing_skill"),
    ])
    return j.select("shift_id", "shift_start", "shift_end", "e_id", "e_name", "t_name", "a_id", "a_name", problem.alias("problem"))
