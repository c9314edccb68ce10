"""Ordering of facts in time.

Fact IDs are integers held as text, so they are compared as numbers; the text
itself is a last tie-break that keeps the order total for odd IDs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_number(col: str | Column) -> Column:
    """A text ID read as an integer (null when it is not one)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("decimal(38,0)")


def newest_first(time_col: str, id_col: str) -> list[Column]:
    """Sort keys putting the newest fact first: time, then numeric ID, larger first."""
    return [F.col(time_col).desc_nulls_last(), id_number(id_col).desc_nulls_last(),
            F.col(id_col).desc_nulls_last()]


def oldest_first(time_col: str, id_col: str) -> list[Column]:
    """Sort keys putting the oldest fact first; the reverse of ``newest_first``."""
    return [F.col(time_col).asc_nulls_first(), id_number(id_col).asc_nulls_first(),
            F.col(id_col).asc_nulls_first()]
