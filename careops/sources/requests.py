"""The service's request log: one row per client request with its JSON payload.

Payloads are parsed once into a VARIANT column ``v``; fields are read from it
with their JSON types (see ``careops.functions.parsing``). Exact repeated rows
(same request_id) count once; a client retry has a new request_id and is a
request of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.functions.parsing import as_variant, is_json_object, json_text, present_text, to_kg

# The sixteen actions the service accepts, with the payload fields each lists:
# (required fields, optional fields). Read-only actions carry an empty object.
ACTION_FIELDS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "add_feeding": (("a_id", "f_id", "amount", "user_id"), ()),
    "add_animal_state": (("a_id", "weight", "user_id"), ("state_id",)),
    "add_inventory_stock": (("f_id", "amount", "user_id"), ()),
    "assign_task": (("e_id", "t_id", "start_time", "end_time"), ("a_id",)),
    "correct_record": (("user_id", "table", "record_id", "col_name", "new_val"), ()),
    "confirm_health_alert": (("alert_id", "status"), ()),
    "log_input_warning": (("user_id", "animal_id", "warning_type", "input_value",
                           "expected_value", "confirmed"), ()),
    "login": (("e_id", "password"), ()),
    "add_employee": (("e_id", "name"), ("role", "sex", "password_hash")),
    "update_employee_status": (("e_id", "status"), ()),
    "update_employee_role": (("e_id", "role"), ()),
    "add_employee_skill": (("target_e_id", "skill_name"), ()),
    "add_diet": (("species", "f_id"), ()),
    "remove_diet": (("species", "f_id"), ()),
    "get_inventory_report": ((), ()),
    "batch_check_anomalies": ((), ()),
}

READ_ONLY_ACTIONS = ("get_inventory_report", "batch_check_anomalies")

# Order in which the service applied requests.
ARRIVAL = ["received_at", "request_id"]


def parsed_requests(raw: DataFrame, action: str | None = None) -> DataFrame:
    """Distinct requests (of one action, if named) with the payload parsed into ``v``.

    Adds ``v`` (VARIANT, null when the payload is not JSON) and ``is_object``.
    The action filter reaches the Parquet scan before anything else runs.
    """
    df = raw if action is None else raw.where(F.col("action") == action)
    return with_payload(df.dropDuplicates(["request_id"]))


def with_payload(requests: DataFrame) -> DataFrame:
    """``requests`` with ``v`` and ``is_object``, repeated rows included."""
    return requests.withColumn("v", as_variant("payload")).withColumn("is_object", is_json_object(F.col("v")))


def field(name: str) -> Column:
    """Payload field as text (null when absent or JSON null)."""
    return json_text(F.col("v"), name)


def nonempty(name: str) -> Column:
    """Payload field as text; absent, null and empty all give null."""
    return present_text(F.col("v"), name)


def kg(name: str) -> Column:
    """Payload field as kilograms (decimal(18,3), rounded half up); null if not a number."""
    return to_kg(field(name))


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Reason code of the first check that fails, else null.

    ``checks`` pairs a condition that is true when the check FAILS with its
    reason; a null condition counts as passing.
    """
    out = F.lit(None).cast("string")
    for failed, reason in reversed(checks):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(out)
    return out
