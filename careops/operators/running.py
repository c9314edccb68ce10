"""Running sums and highs per key that stay parallel when one key is hot.

A running value over all of a key's events needs them in one task. Here events are
combined inside (key, time bucket) first. Each bucket leaves a small summary, and
summaries in time order merge into the value that each bucket starts with. Only
summaries are ever ordered per key alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careops.operators.series import BUCKET, DEFAULT_BUCKET, add_bucket

# Sum of a bucket's events up to and including each one.
INSIDE = "_inside"


def bucket_sums(events: DataFrame, key: str, time_col: str, order: list[Column], amount: str,
                width: str = DEFAULT_BUCKET) -> DataFrame:
    """``events`` with their bucket and ``INSIDE``; events equal in ``order`` count together."""
    inside = Window.partitionBy(key, BUCKET).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return add_bucket(events, time_col, width).withColumn(INSIDE, F.sum(amount).over(inside))


def merge_buckets(sums: DataFrame, key: str, amount: str, opening: DataFrame | None = None) -> DataFrame:
    """Per key and bucket: ``start``, the balance before its first event, and ``lowest``, the lowest inside it.

    ``opening`` (key, ``amount``) gives the balance before a key's first event, else zero.
    """
    summary = sums.groupBy(key, BUCKET).agg(F.sum(amount).alias("_sum"), F.min(INSIDE).alias("_low"))
    first = F.lit(0)
    if opening is not None:
        summary = summary.join(opening.select(key, F.col(amount).alias("_opening")), key, "left")
        first = F.coalesce("_opening", first)
    before = F.sum("_sum").over(Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1))
    start = first + F.coalesce(before, F.lit(0))
    return summary.select(key, BUCKET, start.alias("start"), (start + F.col("_low")).alias("lowest"))


def highest_before(events: DataFrame, key: str, time_col: str, order: list[Column], value: Column, name: str,
                   width: str = DEFAULT_BUCKET) -> DataFrame:
    """``events`` with ``name``: the highest ``value`` among the key's earlier events, null without one."""
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    rows = add_bucket(events, time_col, width).withColumn("_value", value)
    rows = rows.withColumn(INSIDE, F.max("_value").over(earlier.partitionBy(key, BUCKET).orderBy(*order)))
    carried = (rows.groupBy(key, BUCKET).agg(F.max("_value").alias("_high"))
               .select(key, BUCKET, F.max("_high").over(earlier.partitionBy(key).orderBy(BUCKET)).alias("_carried")))
    return rows.join(carried, [key, BUCKET]).select(*events.columns, F.greatest("_carried", INSIDE).alias(name))


def sliding_sums(events: DataFrame, key: str, time_col: str, span: str, values: list[str],
                 width: str = "1 day") -> DataFrame:
    """``events`` with ``<value>_sum`` for each of ``values``: its sum over the last ``span`` up to the event.

    The span's far end is left out. Every event also counts as its own opposite
    once ``span`` has passed, so a sliding sum is a running sum of twice the rows.
    """
    passed = events.withColumn(time_col, F.col(time_col) + F.expr(f"INTERVAL {span}")).withColumns({v: -F.col(v) for v in values})
    rows = add_bucket(events.withColumn("_own", F.lit(True)).unionByName(passed.withColumn("_own", F.lit(False))), time_col, width)
    upto = Window.partitionBy(key, BUCKET).orderBy(time_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"_{v}_inside": F.coalesce(F.sum(v).over(upto), F.lit(0)) for v in values})
    carried = (rows.groupBy(key, BUCKET).agg(*(F.sum(v).alias(v) for v in values))
               .select(key, BUCKET, *(F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_{v}_before") for v in values)))
    return (rows.where("_own").join(carried, [key, BUCKET])
            .select(*events.columns, *((F.col(f"_{v}_before") + F.col(f"_{v}_inside")).alias(f"{v}_sum") for v in values)))
