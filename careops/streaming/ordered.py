"""Rules that must see each key's rows in time order, over a stream that delivers them late.

A key's rows are held in Spark's keyed state until the watermark says that no earlier
row can still arrive. An event-time timer then folds them in order into the key's
carried state and emits the results, which are final. A micro-batch reads its own rows
and the state of their keys only, and a restart continues from the checkpoint.

Rows that are still held when a bounded run ends can be folded from the stored state
without changing it (``pending``), which gives the result as if the input ended there.
Repeated rows have the same time and ID: they meet the first copy in the state, or come
behind the watermark and are ignored, as are rows later than the lateness allowed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import ArrayType, StructType

from careops.operators.trends import micros
from careops.sources.sinks import path_exists

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Keep streaming state in RocksDB, which keyed state needs, while inside."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def wall_clock(us: str) -> Column:
    """The zone-less time of a number of microseconds since 1970."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=(F.col(us).cast("decimal(20,0)") / 1000000).cast("decimal(18,6)"))


@dataclass(frozen=True)
class Fold:
    """A rule over a key's rows in order.

    ``step(key, carry, row)`` returns an output (a tuple for ``output``, or None) and
    the new carry. Rows start with ``us`` (microseconds since 1970) and ``id`` (text).
    """

    row: str
    carry: str
    output: str
    step: Callable[[str, tuple | None, Any], tuple[tuple | None, tuple | None]]

    def run(self, key: str, carry: tuple | None, rows: list) -> tuple[list[tuple], tuple | None]:
        """Outputs and carry after ``rows`` in order of time and numeric ID, each ID once."""
        outputs, last = [], None
        for row in sorted(rows, key=lambda r: (r[0], int(r[1]) if r[1].isdecimal() else -1, r[1])):
            if row[:2] == last:
                continue
            last = row[:2]
            output, carry = self.step(key, carry, row)
            if output is not None:
                outputs.append(output)
        return outputs, carry


class HoldBack(StatefulProcessor):
    """Keeps rows until they are settled, then folds them."""

    def __init__(self, fold: Fold) -> None:
        self.fold = fold
        self.columns, self.carried, self.outputs = (StructType.fromDDL(ddl).names for ddl in (fold.row, fold.carry, fold.output))

    def init(self, handle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", self.fold.row)
        self.carry = handle.getValueState("carry", self.fold.carry)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.carry.update(tuple(initialState[c] for c in self.carried))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new = [tuple(row[c] for c in self.columns) for row in rows]
        self.held.appendList(new)
        self._wait_for(new)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        settled = timerValues.getCurrentWatermarkInMs() * 1000
        rows = [tuple(row) for row in self.held.get()]
        later = [row for row in rows if row[0] > settled]
        carry = tuple(self.carry.get()) if self.carry.exists() else None
        outputs, carry = self.fold.run(key[0], carry, [row for row in rows if row[0] <= settled])
        if carry is not None:
            self.carry.update(carry)
        self.held.clear()
        if later:
            self.held.put(later)
            self._wait_for(later)
        for output in outputs:
            yield Row(**dict(zip(self.outputs, output)))

    def _wait_for(self, rows: list[tuple]) -> None:
        self.handle.registerTimer(min(row[0] for row in rows) // 1000 + 1)

    def close(self) -> None:
        pass


def fold_in_order(stream: DataFrame, key: str, time_col: str, fold: Fold, lateness: dt.timedelta,
                  start: DataFrame | None = None) -> DataFrame:
    """The outputs of ``fold`` over each key's rows, each once it is final; ``start`` (key, carry columns) opens the carry."""
    # The watermark must not pass a row that is exactly as late as allowed.
    delay = f"{int(lateness.total_seconds()) + 1} seconds"
    us = micros(time_col)
    rows = (stream.withColumn("us", us).withColumn("_at", F.timestamp_micros("us")).withWatermark("_at", delay)
            .select(key, "_at", *StructType.fromDDL(fold.row).names))
    return rows.groupBy(key).transformWithState(HoldBack(fold), fold.output, "Append", "EventTime",
                                                start.groupBy(key) if start is not None else None)


def pending(spark: SparkSession, checkpoint: str, fold: Fold) -> DataFrame:
    """The outputs that the rows still held would give if the input ended now; the state stays as it is."""
    if not path_exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], fold.output)

    def state(name: str) -> DataFrame:
        return spark.read.format("statestore").option("stateVarName", name).load(checkpoint)

    def rest(key: Row, carry: Row | None, rows: list[Row]) -> list[tuple]:
        return fold.run(key[0], None if carry is None else tuple(carry), [tuple(row) for row in rows])[0]
    held = state("held").groupBy("key").agg(F.collect_list("list_element").alias("rows"))
    folded = F.udf(rest, ArrayType(StructType.fromDDL(fold.output)), useArrow=False)("key", "value", "rows")
    return held.join(state("carry").select("key", "value"), "key", "left").select(F.inline(folded))
