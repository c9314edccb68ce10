"""Small helpers the operators share: table readers, stored intermediate tables, per-text functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careops.session import scratch_path

# Words of every word-based rule: runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Rows worked on at once. Worker processes stay alive beside later stages, so what they once held counts for long.
SLICE_ROWS = 500


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from that copy.

    A lost executor re-reads the copy instead of repeating the work above it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(column: pa.Array) -> list[str]:
    """The column's strings, with null as the empty text."""
    return [text or "" for text in column.to_pylist()]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``SLICE_ROWS``, which bounds the Python values held at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def per_text(docs: DataFrame, function: Callable[[str], tuple], columns: str, keep: Sequence[str] = ("doc_id",),
             text: str = "text") -> DataFrame:
    """The ``keep`` columns and the values ``function`` gives for each whole text (null: the empty text).

    ``columns`` names and types those values, as in ``"n_words bigint"``.
    """
    schema = StructType([*docs.select(*keep).schema, *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)
    added = list(arrow)[len(keep):]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = zip(*[function(value) for value in texts(batch.column(text))])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).cast(arrow.field(k).type) for k in keep),
                 *(pa.array(v, f.type) for v, f in zip(values, added))], schema=arrow)
    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)
