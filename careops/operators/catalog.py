"""Code lists and staff views: species, feeds, animals, diets, schedules, rosters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careops.sources.tables import TASK_IDS


def list_species(species: DataFrame) -> DataFrame:
    return species.select("s_name").orderBy("s_name")


def list_feeds(feeds: DataFrame) -> DataFrame:
    return feeds.select("f_id", "feed_name", "category").orderBy("category", "f_id")


def active_employees(employee: DataFrame) -> DataFrame:
    """Staff who may be scheduled: status exactly 'active'."""
    return employee.where(F.col("status") == "active").select("e_id", "e_name", "role")


def animals_with_skill(animal: DataFrame, species: DataFrame) -> DataFrame:
    """Each animal with the certificate its species requires (exact species text)."""
    sp = species.select(F.col("s_name").alias("species"), "required_skill")
    return animal.join(sp, "species", "inner").select("a_id", "a_name", "species", "required_skill")


def diet_settings(diet: DataFrame, feeds: DataFrame, species: str | None = None) -> DataFrame:
    """Permitted species and feed pairs with feed names; one species' diet when named."""
    d = diet if species is None else diet.where(F.col("species") == species)
    return (d.join(feeds, "f_id", "inner")
            .select("species", "f_id", "feed_name", "category")
            .orderBy("species", "category", "f_id"))


def code_lists(animal: DataFrame, feeds: DataFrame, employee: DataFrame) -> DataFrame:
    """Animals, feeds and staff as one lookup table (list_name, code, label, extra)."""
    parts = [
        animal.select(F.lit("animal").alias("list_name"), F.col("a_id").alias("code"),
                      F.col("a_name").alias("label"), F.col("species").alias("extra")),
        feeds.select(F.lit("feeds"), "f_id", "feed_name", "category"),
        employee.select(F.lit("employee"), "e_id", "e_name", "role"),
    ]
    return parts[0].unionAll(parts[1]).unionAll(parts[2]).orderBy("list_name", "code")


def employees_with_skills(employee: DataFrame, skills: DataFrame) -> DataFrame:
    """Every employee with the sorted list of certificates held (repeats kept, may be empty)."""
    held = skills.groupBy("e_id").agg(F.sort_array(F.collect_list("skill_name")).alias("skills"))
    return (employee.join(held, "e_id", "left")
            .select("e_id", "e_name", "role", F.col("status").alias("e_status"),
                    F.coalesce("skills", F.array().cast("array<string>")).alias("skills")))


def employee_schedule(shifts: DataFrame, k: int = 10) -> DataFrame:
    """Each employee's ``k`` latest-starting shifts of known tasks, future ones included."""
    w = Window.partitionBy("e_id").orderBy(F.col("shift_start").desc(), F.col("shift_id").desc())
    return (shifts.where(F.col("t_id").isin(*TASK_IDS))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("e_id", "shift_id", "shift_start", "shift_end", "t_id", "a_id", "rank"))


def missing_references(shifts: DataFrame, employee: DataFrame, animal: DataFrame) -> DataFrame:
    """Employee, animal and task IDs used by shifts but absent from their code lists."""
    emp = (shifts.select(F.col("e_id").alias("missing_id")).distinct()
           .join(employee.select(F.col("e_id").alias("missing_id")), "missing_id", "left_anti")
           .select(F.lit("employee").alias("entity"), "missing_id"))
    ani = (shifts.where(F.col("a_id").isNotNull()).select(F.col("a_id").alias("missing_id")).distinct()
           .join(animal.select(F.col("a_id").alias("missing_id")), "missing_id", "left_anti")
           .select(F.lit("animal").alias("entity"), "missing_id"))
    task = (shifts.where(~F.col("t_id").isin(*TASK_IDS)).select(F.col("t_id").alias("missing_id"))
            .distinct().select(F.lit("task").alias("entity"), "missing_id"))
    return emp.unionByName(ani).unionByName(task)


def covering(shifts: DataFrame, at) -> DataFrame:
    """Shifts that cover instant ``at`` (a literal or a column), both ends included."""
    t = F.lit(at).cast("timestamp_ntz") if isinstance(at, (str, datetime)) else at
    return shifts.where((F.col("shift_start") <= t) & (t <= F.col("shift_end")))


def on_duty_animals(shifts: DataFrame, animal: DataFrame,
                    as_of: str | datetime = "2025-12-01 09:00:00") -> DataFrame:
    """Each keeper's animals from the shifts covering ``as_of``; one row per pair."""
    pairs = covering(shifts, as_of).where(F.col("a_id").isNotNull()).select("e_id", "a_id").distinct()
    return pairs.join(animal, "a_id", "inner").select("e_id", "a_id", "a_name", "species")


# Table, key, label and further column of every code list.
CODE_LISTS = {
    "animal": ("animal", "a_id", "a_name", "species"),
    "feeds": ("feeds", "f_id", "feed_name", "category"),
    "employee": ("employee", "e_id", "e_name", "role"),
    "species": ("species", "s_name", "s_name", "required_skill"),
    "task": ("task", "t_id", "t_name", None),
    "status": ("status_type", "s_id", "s_name", "description"),
}


def reference_lookup(name: str, table: DataFrame) -> DataFrame:
    """The code list ``name`` (code, label, extra) in key order, from its table."""
    _, key, label, extra = CODE_LISTS[name]
    more = F.col(extra) if extra else F.lit(None).cast("string")
    return table.orderBy(key).select(F.col(key).cast("string").alias("code"), F.col(label).alias("label"), more.alias("extra"))


def species_diet(diet: DataFrame, feeds: DataFrame, species: DataFrame, name: str | None = None) -> DataFrame:
    """Feeds each known species may eat (one species when named), by species, category and ID."""
    d = diet.join(species.select(F.col("s_name").alias("species")), "species", "left_semi")
    return diet_settings(d, feeds, name)
