"""Consecutive IDs in a global order without sending every row to one task.

A ``row_number()`` over an unpartitioned window moves all rows into one task.
Here rows are range-partitioned by the sort order (Spark samples the keys, so
even a hot key range is split), each row takes its position inside its
partition, and a table of per-partition counts (one row per partition, a
bound known before it is built) turns positions into global ones. The sorted
rows are written to the checkpoint folder first, so a lost executor cannot
renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careops.session import checkpoint_root


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name``: 0, 1, 2, ... in ``order`` (which must be total)."""
    spark = df.sparkSession
    _ensure_checkpoint_dir(spark)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_pid", F.coalesce(before, F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (sorted_rows.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + local)
            .drop("_pid", "_mid", "_offset"))


def max_numeric_id_value(df: DataFrame, id_col: str, prefix: str = "") -> DataFrame:
    """One-row frame ``_max_id``: the largest number among IDs ``prefix`` + digits (0 if none)."""
    digits = F.regexp_extract(F.col(id_col), rf"^{prefix}([0-9]+)$", 1)
    number = F.when(digits != "", digits.try_cast("decimal(38,0)"))
    return df.agg(F.coalesce(F.max(number), F.lit(0)).cast("decimal(38,0)").alias("_max_id"))


def assign_after_max(rows: DataFrame, order: list[Column], existing: DataFrame, id_col: str,
                     new_col: str, prefix: str = "", pad: int = 0) -> DataFrame:
    """Give ``rows`` IDs ``prefix`` + (max existing number + 1 + position), in ``order``.

    ``existing`` is the table whose ``id_col`` numbers are continued; ``pad``
    zero-pads the number to that many digits (longer numbers are kept whole).
    """
    # One aggregate value, computed once and added as a literal.
    top = max_numeric_id_value(existing, id_col, prefix).first()["_max_id"]
    numbered = positions(rows, order, "_pos")
    n = (F.lit(top).cast("decimal(38,0)") + 1 + F.col("_pos")).cast("decimal(38,0)").cast("string")
    text = F.lpad(n, pad, "0") if pad else n
    if pad:
        text = F.when(F.length(n) >= pad, n).otherwise(text)
    return numbered.withColumn(new_col, F.concat(F.lit(prefix), text)).drop("_pos")
