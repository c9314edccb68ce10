"""Parsing of numbers, times and JSON as the service accepted them.

All parsing stays inside Spark's own expressions (no Python UDFs): JSON text is
parsed once into a VARIANT, and fields are read from it with their JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text as the service takes it: optional sign, digits with an optional
# fraction, optional exponent. 'nan', '7,5' and empty text do not match.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Trimmed from both ends of typed numbers.
SPACES = " \t\n\r\f\v"

# Wall-clock times typed into shift requests: 'yyyy-M-d H:m:s', fields possibly unpadded.
WALL_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"

# Times stored in documents: 'yyyy-MM-dd HH:mm:ss.ffffff', the same with 'T',
# or with 'T' and no fraction.
DOC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def as_variant(text: str | Column) -> Column:
    """JSON text parsed once into a VARIANT; null when it is not valid JSON."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(c)


def is_json_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def json_text(v: Column, name: str) -> Column:
    """Field ``name`` of a JSON object as text: strings as they are, numbers as their digits."""
    return F.try_variant_get(v, f"$.{name}", "string")


def json_type(v: Column, name: str) -> Column:
    """JSON type of field ``name`` (``STRING``, ``BOOLEAN``, ``DECIMAL(4,2)``...)."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def has_value(v: Column, name: str) -> Column:
    """Field present and not JSON null."""
    return json_text(v, name).isNotNull()


def present_text(v: Column, name: str) -> Column:
    """Field as text; absent, null and empty text all give null."""
    return F.nullif(json_text(v, name), F.lit(""))


def is_true(v: Column, name: str) -> Column:
    """Field is exactly the JSON boolean ``true``."""
    return F.coalesce((json_type(v, name) == "BOOLEAN") & F.try_variant_get(v, f"$.{name}", "boolean"),
                      F.lit(False))


def to_kg(text: Column) -> Column:
    """Decimal text (trimmed, exponent allowed) rounded half up to grams; null if not a number.

    The fourth decimal alone settles the rounding, so plain numbers are cut after
    it first; a cast that rounds as well would round twice.
    """
    t = F.btrim(text, F.lit(SPACES))
    cut = F.regexp_replace(t, r"^([+-]?[0-9]*\.[0-9]{4})[0-9]+$", "$1")
    exact = F.when(t.rlike(NUMERIC_TEXT), cut.try_cast("decimal(38,18)"))
    return F.round(exact, 3).try_cast("decimal(18,3)")


def to_double(text: Column) -> Column:
    """Numeric text or JSON number as a double; null otherwise (also for 'nan')."""
    t = F.btrim(text, F.lit(SPACES))
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def wall_time(text: Column) -> Column:
    """Strict 'yyyy-M-d H:m:s' parse to a zone-less timestamp; null when it does not parse."""
    parts = [F.regexp_extract(text, WALL_TIME, i).try_cast("int") for i in range(1, 7)]
    ok = F.coalesce(text.rlike(WALL_TIME), F.lit(False))
    return F.when(ok, F.try_make_timestamp_ntz(*parts))


def doc_time(text: Column) -> Column:
    """A document time in one of its stored text forms; null otherwise."""
    ok = F.coalesce(text.rlike(DOC_TIME), F.lit(False))
    return F.when(ok, text.try_cast("timestamp_ntz"))
