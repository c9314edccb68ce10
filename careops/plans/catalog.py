"""Jobs publishing code lists, diets, staff views and roster checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from careops.operators import catalog as op
from careops.sources.tables import read_table


def list_species(spark: SparkSession, root: str) -> DataFrame:
    """Species names in order."""
    return op.list_species(read_table(spark, root, "species"))


def list_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Feeds by category, then ID."""
    return op.list_feeds(read_table(spark, root, "feeds"))


def active_employees(spark: SparkSession, root: str) -> DataFrame:
    """Staff who may be scheduled."""
    return op.active_employees(read_table(spark, root, "employee"))


def animals_with_skill(spark: SparkSession, root: str) -> DataFrame:
    """Every animal with the certificate its species requires of keepers."""
    return op.animals_with_skill(read_table(spark, root, "animal"), read_table(spark, root, "species"))


def diet_settings(spark: SparkSession, root: str, species: str | None = None) -> DataFrame:
    """Permitted species and feed pairs with feed names and categories."""
    return op.diet_settings(read_table(spark, root, "animal_diet"), read_table(spark, root, "feeds"), species)


def code_lists(spark: SparkSession, root: str) -> DataFrame:
    """Animals, feeds and staff as one lookup table in key order."""
    return op.code_lists(read_table(spark, root, "animal"), read_table(spark, root, "feeds"),
                         read_table(spark, root, "employee"))


def employees_with_skills(spark: SparkSession, root: str) -> DataFrame:
    """Every employee with the sorted list of certificates held."""
    return op.employees_with_skills(read_table(spark, root, "employee"),
                                    read_table(spark, root, "employee_skills"))


def employee_schedule(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Every employee's ten latest-starting shifts."""
    return op.employee_schedule(read_table(spark, root, "employee_shift"), k)


def missing_references(spark: SparkSession, root: str) -> DataFrame:
    """Employee, animal and task IDs that shifts use but code lists lack."""
    return op.missing_references(read_table(spark, root, "employee_shift"),
                                 read_table(spark, root, "employee"), read_table(spark, root, "animal"))


def on_duty_animals(spark: SparkSession, root: str,
                    as_of: str | datetime = "2025-12-01 09:00:00") -> DataFrame:
    """Each keeper's animals from the shifts covering an instant."""
    return op.on_duty_animals(read_table(spark, root, "employee_shift"),
                              read_table(spark, root, "animal"), as_of)


def reference_lookup(spark: SparkSession, root: str, name: str = "animal") -> DataFrame:
    """One of the service's code lists in key order: animal, feeds, employee, species, task or status."""
    if name not in op.CODE_LISTS:
        raise ValueError(f"unknown code list {name!r}")
    return op.reference_lookup(name, read_table(spark, root, op.CODE_LISTS[name][0]))


def species_diet(spark: SparkSession, root: str, species: str | None = None) -> DataFrame:
    """Feeds each known species (or the named one) may eat."""
    return op.species_diet(read_table(spark, root, "animal_diet"), read_table(spark, root, "feeds"),
                           read_table(spark, root, "species"), species)


# Reference SQL (DuckDB).
LIST_SPECIES_SQL = "SELECT s_name FROM species ORDER BY s_name"
LIST_FEEDS_SQL = "SELECT f_id, feed_name, category FROM feeds ORDER BY category, f_id"
ACTIVE_EMPLOYEES_SQL = "SELECT e_id, e_name, role FROM employee WHERE status = 'active'"
ANIMALS_WITH_SKILL_SQL = """
SELECT a.a_id, a.a_name, a.species, s.required_skill
FROM animal a JOIN species s ON a.species = s.s_name
"""
DIET_SETTINGS_SQL = """
SELECT d.species, d.f_id, f.feed_name, f.category
FROM animal_diet d JOIN feeds f ON d.f_id = f.f_id ORDER BY 1, 4, 2
"""
CODE_LISTS_SQL = """
SELECT 'animal' AS list_name, a_id AS code, a_name AS label, species AS extra FROM animal
UNION ALL SELECT 'feeds', f_id, feed_name, category FROM feeds
UNION ALL SELECT 'employee', e_id, e_name, role FROM employee
ORDER BY list_name, code
"""
EMPLOYEES_WITH_SKILLS_SQL = """
SELECT e.e_id, e.e_name, e.role, e.status AS e_status,
       coalesce((SELECT list(s.skill_name ORDER BY s.skill_name) FROM employee_skills s
                 WHERE s.e_id = e.e_id), []) AS skills
FROM employee e
"""
EMPLOYEE_SCHEDULE_SQL = """
SELECT e_id, shift_id, shift_start, shift_end, t_id, a_id, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY e_id ORDER BY shift_start DESC, shift_id DESC)::INT AS rank
  FROM employee_shift WHERE t_id IN ('T001','T002','T003','T004','T005','T006'))
WHERE rank <= 10
"""
MISSING_REFERENCES_SQL = """
SELECT DISTINCT 'employee' AS entity, e_id AS missing_id FROM employee_shift
  WHERE e_id NOT IN (SELECT e_id FROM employee WHERE e_id IS NOT NULL)
UNION SELECT DISTINCT 'animal', a_id FROM employee_shift
  WHERE a_id IS NOT NULL AND a_id NOT IN (SELECT a_id FROM animal WHERE a_id IS NOT NULL)
UNION SELECT DISTINCT 'task', t_id FROM employee_shift
  WHERE t_id NOT IN ('T001','T002','T003','T004','T005','T006')
"""
ON_DUTY_ANIMALS_SQL = """
SELECT DISTINCT s.e_id, s.a_id, a.a_name, a.species
FROM employee_shift s JOIN animal a ON a.a_id = s.a_id
WHERE s.shift_start <= TIMESTAMP '2025-12-01 09:00:00' AND TIMESTAMP '2025-12-01 09:00:00' <= s.shift_end
"""
REFERENCE_LOOKUP_SQL = "SELECT a_id AS code, a_name AS label, species AS extra FROM animal ORDER BY code"
SPECIES_DIET_SQL = """
SELECT d.species, d.f_id, f.feed_name, f.category FROM animal_diet d JOIN feeds f ON f.f_id = d.f_id
WHERE d.species IN (SELECT s_name FROM species) ORDER BY d.species, f.category, d.f_id
"""
