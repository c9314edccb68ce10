"""Writers for job outputs.

Logs are append-only Parquet folders partitioned by ``batch``, the job that
wrote the rows. Nothing in a log is ever overwritten: a rerun, or a run on new
input, adds only rows whose key is not logged yet.
Snapshots are written whole to a new folder.

Every output folder carries a marker file (hidden from readers by its leading
underscore). A folder is only ever replaced if it carries the marker, that is
if this library wrote it; any other existing folder at an output path is left
alone and the write is refused.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Marker file naming an output folder as written by this library.
OWNER_MARK = "_careops_output"
# Column that names the part of a split output.
PART = "part"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    _, hadoop_path, fs = _fs(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    _, hadoop_path, fs = _fs(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def claim(spark: SparkSession, path: str) -> None:
    """Refuse to write over ``path`` if it exists and this library did not write it."""
    jvm, hadoop_path, fs = _fs(spark, path)
    if fs.exists(hadoop_path) and not fs.exists(jvm.org.apache.hadoop.fs.Path(hadoop_path, OWNER_MARK)):
        raise ValueError(f"{path} exists and was not written by careops; refusing to replace it")


def mark(spark: SparkSession, path: str) -> None:
    """Name ``path`` as an output folder of this library."""
    jvm, hadoop_path, fs = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(hadoop_path, OWNER_MARK), True).close()


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> None:
    """Write a whole table, replacing what the folder held if this library wrote it."""
    spark = df.sparkSession
    claim(spark, path)
    df.write.mode("overwrite").format(fmt).options(**(options or {})).save(path)
    mark(spark, path)


def write_parts(df: DataFrame, path: str, part: Column) -> Callable[[Column | None], DataFrame]:
    """Write ``df`` once, split by the text ``part``; the function returned reads the parts that meet a condition on it.

    Replaces what the folder held if this library wrote it. Reading a part leaves the others alone.
    """
    spark = df.sparkSession
    claim(spark, path)
    parts = df.withColumn(PART, part)
    parts.write.mode("overwrite").partitionBy(PART).parquet(path)
    mark(spark, path)
    stored = spark.read.schema(parts.schema).parquet(path)
    return lambda condition=None: (stored if condition is None else stored.where(condition)).select(*df.columns)


def publish(rows: DataFrame, path: str) -> None:
    """Add ``rows`` to the collection at ``path``, all of them or, if the write is stopped, none.

    Each call writes a folder of its own, which readers see once its marker is set.
    """
    part = f"{path}/part-{uuid.uuid4().hex}"
    rows.write.parquet(part)
    mark(rows.sparkSession, part)


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """Everything published to ``path`` so far, or None."""
    jvm, folder, fs = _fs(spark, path)
    parts = [str(f.getPath()) for f in fs.listStatus(folder)] if fs.exists(folder) else []
    done = [part for part in parts if fs.exists(jvm.org.apache.hadoop.fs.Path(part, OWNER_MARK))]
    return spark.read.parquet(*done) if done else None


# Every writer of the health-alert log uses these columns; what it does not know is null.
ALERT_LOG = ("alert_id string, animal_id string, alert_type string, kind string, description string, "
             "detected_value double, expected_low double, expected_high double, expected_range string, "
             "status string, recorded_by string, created_at timestamp_ntz, record_id string")


def append_log(spark: SparkSession, rows: DataFrame, path: str, key: str, batch: str) -> DataFrame:
    """Append ``rows`` to the log at ``path`` once per ``key``; returns them as logged.

    Rows whose key is logged already are skipped, whichever run logged them.
    """
    claim(spark, path)
    new = rows.dropDuplicates([key]).withColumn("batch", F.lit(batch))
    # A log without rows yet has no files to take a schema from.
    logged = spark.read.schema(new.schema)
    if path_exists(spark, path):
        new = new.join(logged.parquet(path).select(key), key, "left_anti")
    new.write.mode("append").partitionBy("batch").parquet(path)
    mark(spark, path)
    return logged.parquet(path).join(rows.select(key), key, "left_semi")


def append_alerts(spark: SparkSession, alerts: DataFrame, path: str, batch: str) -> DataFrame:
    """``append_log`` for the health-alert log, in its declared columns."""
    fields = StructType.fromDDL(ALERT_LOG)
    columns = [(F.col(f.name) if f.name in alerts.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]
    return append_log(spark, alerts.select(*columns), path, "alert_id", batch)
