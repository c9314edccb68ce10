"""Look-back windows over per-key time series that stay parallel when one key is hot.

A window partitioned by the series key alone sends a key's whole history to
one task; when one animal or feed holds a large share of all rows, that task
is the job. ``timeline`` partitions by (key, time bucket) instead and gives
every bucket a *halo*: the ``k`` newest facts of the key's earlier buckets. A
look-back of at most ``k`` facts computed inside (key, bucket) with the halo in
front is then exactly the look-back over the whole series.

The halo comes from the tail table: the ``k`` newest facts of every (key,
bucket), which Spark computes as a partial per-group limit before the shuffle.
Its size is ``k`` times the number of non-empty buckets, so even a hot key's
tail is small; it is the only data ordered per key alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.ordering import id_number

BUCKET = "_bucket"
HALO = "_halo"
FACT_FIRST = "_fact_first"

# Default bucket width: a hot series is split into one task group per hour of data.
DEFAULT_BUCKET = "1 hour"


def add_bucket(df: DataFrame, time_col: str, width: str = DEFAULT_BUCKET) -> DataFrame:
    """Tag rows with the start of their time bucket (``width`` like '1 hour' or '1 day')."""
    return df.withColumn(BUCKET, F.window(F.col(time_col), width).start)


def ordered(order: list[Column]) -> list[Column]:
    """``order`` as ascending sort keys, nulls first."""
    return [c.asc_nulls_first() for c in order]


def timeline(facts: DataFrame, key: str, time_col: str, id_col: str, k: int,
             probes: DataFrame | None = None, width: str = DEFAULT_BUCKET) -> tuple[DataFrame, Window]:
    """Facts and probes of each key in time order, ready for a look-back of up to ``k`` facts.

    ``facts`` may hold exact copies of a fact (same ``id_col``); they are dropped
    inside the ordered partitions, so no separate shuffle removes them.
    ``probes`` (optional) have the same columns with ``id_col`` null; at equal
    time a probe sorts before the facts, so it sees only facts strictly before
    it. Returns the rows (halo rows included, flagged ``HALO``) and the window
    to compute over; callers filter ``~HALO`` after their window columns.
    """
    order = [F.col(time_col), F.col(FACT_FIRST), id_number(id_col), F.col(id_col)]
    f = add_bucket(facts.withColumn(FACT_FIRST, F.lit(1)), time_col, width)
    newest = [c.desc_nulls_last() for c in order]
    tail = (f.withColumn("_t", F.dense_rank().over(Window.partitionBy(key, BUCKET).orderBy(*newest)))
            .where(F.col("_t") <= k).drop("_t").dropDuplicates([key, BUCKET, id_col]))
    p = None if probes is None else add_bucket(probes.withColumn(FACT_FIRST, F.lit(0)), time_col, width)
    rows = _with_halo(f, tail, key, time_col, order, k, p)
    w = Window.partitionBy(key, BUCKET).orderBy(*ordered(order))
    prev = F.lag(id_col).over(w)
    rows = (rows.withColumn("_prev_id", prev)
            .where(F.col(id_col).isNull() | F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col(id_col)))
            .drop("_prev_id"))
    return rows, w


def _with_halo(facts: DataFrame, tail: DataFrame, key: str, time_col: str, order: list[Column], k: int,
               probes: DataFrame | None) -> DataFrame:
    """Facts and probes plus the halo of every (key, bucket) that holds either.

    Each tail fact carries the list of the ``k`` facts ending at it. In one
    ordered pass per key over the tail (and one marker row per bucket that
    holds probes, sorted at the bucket's start), the first row of each bucket
    takes the list of the newest fact before it; those lists are the halos.
    """
    cols = facts.columns
    per_key = Window.partitionBy(key).orderBy(*ordered(order))
    upto = tail.withColumn("_upto", F.collect_list(F.struct(*cols)).over(per_key.rowsBetween(-(k - 1), 0)))
    rows = upto
    if probes is not None:
        markers = probes.select(key, BUCKET).distinct()
        for name, dtype in upto.dtypes:
            if name not in (key, BUCKET):
                markers = markers.withColumn(name, F.lit(None).cast(dtype))
        markers = markers.withColumn(time_col, F.col(BUCKET)).withColumn(FACT_FIRST, F.lit(-1))
        rows = upto.unionByName(markers.select(*upto.columns))
    first_in_bucket = F.coalesce(F.lag(BUCKET).over(per_key) != F.col(BUCKET), F.lit(True))
    before = F.last("_upto", ignorenulls=True).over(per_key.rowsBetween(Window.unboundedPreceding, -1))
    halo = (rows.select(BUCKET, first_in_bucket.alias("_first"), before.alias("_before"))
            .where(F.col("_first") & F.col("_before").isNotNull())
            .select(F.col(BUCKET).alias("_target"), F.explode("_before").alias("_h"))
            .select("_h.*", "_target").drop(BUCKET).withColumnRenamed("_target", BUCKET)
            .select(*cols).withColumn(HALO, F.lit(True)))
    out = facts.withColumn(HALO, F.lit(False))
    if probes is not None:
        out = out.unionByName(probes.withColumn(HALO, F.lit(False)))
    return out.unionByName(halo)
