"""Typed scans of the operations tables.

Every table is read with a declared schema, so a scan never infers types and
Parquet pushes filters and column selections down to the files. Fact tables may
hold exact copies of a row; ``distinct_facts`` keeps one per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KG = T.DecimalType(18, 3)
NTZ = T.TimestampNTZType()
S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "species": _schema(("s_name", S), ("required_skill", S)),
    "feeds": _schema(("f_id", S), ("feed_name", S), ("category", S)),
    "animal_diet": _schema(("species", S), ("f_id", S)),
    "task": _schema(("t_id", S), ("t_name", S)),
    "status_type": _schema(("s_id", T.LongType()), ("s_name", S), ("description", S)),
    "animal": _schema(("a_id", S), ("a_name", S), ("species", S), ("life_status", S)),
    "employee": _schema(("e_id", S), ("e_name", S), ("role", S), ("status", S),
                        ("password_hash", S), ("sex", S)),
    "employee_skills": _schema(("skill_id", T.LongType()), ("e_id", S), ("skill_name", S)),
    "employee_shift": _schema(("shift_id", S), ("e_id", S), ("t_id", S),
                              ("shift_start", NTZ), ("shift_end", NTZ), ("a_id", S)),
    "animal_state_record": _schema(("record_id", S), ("a_id", S), ("weight", KG),
                                   ("datetime", NTZ), ("recorded_by", S),
                                   ("state_id", T.IntegerType())),
    "feeding_records": _schema(("feeding_id", S), ("a_id", S), ("f_id", S),
                               ("feeding_amount_kg", KG), ("feed_date", NTZ), ("fed_by", S)),
    "feeding_inventory": _schema(("stock_entry_id", S), ("f_id", S),
                                 ("quantity_delta_kg", KG), ("datetime", NTZ),
                                 ("reason", S), ("feeding_id", S)),
    "care_documents": _schema(("_id", S), ("collection", S), ("doc", S)),
    "action_requests": _schema(("request_id", T.LongType()), ("received_at", NTZ),
                               ("action", S), ("payload", S)),
}

# Key of each fact table whose rows may be repeated verbatim.
FACT_KEYS = {
    "animal_state_record": "record_id",
    "feeding_records": "feeding_id",
    "feeding_inventory": "stock_entry_id",
    "action_requests": "request_id",
}

# Task codes of the roster (the service's fixed task list).
TASK_IDS = ("T001", "T002", "T003", "T004", "T005", "T006")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(root, name))


def distinct_facts(df: DataFrame, key: str) -> DataFrame:
    """One row per key of a fact table whose repeated rows are exact copies."""
    return df.dropDuplicates([key])


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame] | DataFrame:
    """Read several tables at once; a single name returns a single frame."""
    frames = [read_table(spark, root, n) for n in names]
    return frames[0] if len(frames) == 1 else frames
