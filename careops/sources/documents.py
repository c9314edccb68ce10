"""The document-store export: one JSON document per row, tagged with its collection.

Several shapes of the same collection coexist (current and legacy writers).
Each document is parsed once into a VARIANT; fields are read by key, and a
field that is absent, JSON null or empty text counts as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.functions.parsing import as_variant, doc_time, is_json_object, json_text, to_double

COLLECTIONS = ("health_alerts", "careless_logs", "audit_logs", "login_logs")

# Superset schema of each collection: every field any writer used, with its type.
# 'time' fields are text in the documents and parsed to timestamp_ntz.
DOCUMENT_FIELDS: dict[str, tuple[tuple[str, str], ...]] = {
    "health_alerts": (
        ("animal_id", "string"), ("alert_type", "string"), ("description", "string"),
        ("detected_value", "double"), ("expected_range", "string"), ("recorded_by", "string"),
        ("status", "string"), ("created_at", "time"), ("confirmed_at", "time"),
        ("animal_name", "string"), ("input_value", "double"), ("input_by", "string"),
        ("message", "string"), ("timestamp", "time")),
    "careless_logs": (
        ("employee_id", "string"), ("animal_id", "string"), ("record_type", "string"),
        ("original_value", "double"), ("corrected_value", "double"), ("corrected_by", "string"),
        ("reason", "string"), ("created_at", "time"), ("error_type", "string"),
        ("wrong_value", "double"), ("original_timestamp", "time"), ("timestamp", "time")),
    "audit_logs": (
        ("event_type", "string"), ("timestamp", "time"), ("operator_id", "string"),
        ("target_table", "string"), ("record_id", "string"), ("change_field", "string"),
        ("change_old_value", "string"), ("change_new_value", "string"),
        ("original_creator_id", "string"), ("admin_id", "string"), ("action", "string"),
        ("description", "string"), ("target_id", "string"), ("old_value", "string"),
        ("new_value", "string"), ("created_at", "time"), ("details", "string")),
    "login_logs": (
        ("employee_id", "string"), ("employee_name", "string"), ("action", "string"),
        ("status", "string"), ("reason", "string"), ("ip", "string"), ("timestamp", "time")),
}


def documents(raw: DataFrame, collection: str | None = None) -> DataFrame:
    """Distinct documents (of one collection, if named) with ``v`` (VARIANT) and ``is_object``."""
    df = raw if collection is None else raw.where(F.col("collection") == collection)
    df = df.dropDuplicates(["_id", "collection", "doc"])
    return df.withColumn("v", as_variant("doc")).withColumn("is_object", is_json_object(F.col("v")))


def with_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a derived ``_id`` where it is missing: the SHA-256 of collection and text, so reruns agree."""
    digest = F.sha2(F.concat_ws("\u0001", F.col("collection"), F.col("doc")), 256)
    return docs.withColumn("_id", F.coalesce(F.col("_id"), F.concat(F.lit("d-"), digest)))


def text(name: str) -> Column:
    """Field as text; absent, null or empty text is null. Dots reach into objects."""
    return F.nullif(json_text(F.col("v"), name), F.lit(""))


def number(name: str) -> Column:
    """Field as a double from a JSON number or numeric text; null otherwise."""
    return to_double(text(name))


def time(name: str) -> Column:
    """Field parsed from one of the stored time forms; null otherwise."""
    return doc_time(text(name))


def is_object_field(name: str) -> Column:
    """True when field ``name`` holds a JSON object."""
    sub = F.try_variant_get(F.col("v"), f"$.{name}", "variant")
    return F.coalesce(F.schema_of_variant(sub).startswith("OBJECT"), F.lit(False))


def typed_fields(collection: str) -> list[Column]:
    """The collection's superset schema as typed columns read from ``v``."""
    cols = []
    for name, kind in DOCUMENT_FIELDS[collection]:
        path = name.replace("change_", "change.", 1) if name.startswith("change_") else name
        col = {"string": text, "double": number, "time": time}[kind](path)
        cols.append(col.alias(name))
    return cols
