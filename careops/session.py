"""Session helpers: a tuned SparkSession and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# coalesces small shuffles at run time, skewed sort-merge joins are split, and
# streaming state (the keys streams deduplicate on) lives in RocksDB on disk.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_KEY = "careops.output.dir"


def build_session(master: str | None = None, app_name: str = "careops",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


# Where a single-machine session without ``spark.checkpoint.dir`` keeps its scratch checkpoint folder.
LOCAL_CHECKPOINT_KEY = "careops.checkpoint.dir"


def _named_checkpoint_dir(spark: SparkSession) -> str | None:
    return (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or spark.conf.get(LOCAL_CHECKPOINT_KEY, None))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming checkpoints there, so it must be a
    folder every executor can reach. It is read from the session. Only a
    single-machine session (master ``local``) without the setting gets a
    fresh scratch folder of its own; on a cluster the setting is required.
    """
    path = _named_checkpoint_dir(spark)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        path = set_checkpoint_dir_if_unset(spark, tempfile.mkdtemp(prefix="careops-checkpoint-"))
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for job sinks: ``careops.output.dir`` if set, else a folder per library version
    under the checkpoint folder (so outputs of different versions never mix)."""
    from careops import __version__

    path = spark.conf.get(OUTPUT_DIR_KEY, None)
    if path:
        return path.rstrip("/")
    return f"{checkpoint_root(spark)}/careops/{__version__}/output"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/careops-scratch/{name}-{uuid.uuid4().hex[:12]}"


def set_checkpoint_dir_if_unset(spark: SparkSession, path: str) -> str:
    """Use ``path`` as checkpoint folder only when the session names none (tests, single machine).

    ``spark.checkpoint.dir`` can only be set at launch, so the folder is given
    to the SparkContext and remembered under ``LOCAL_CHECKPOINT_KEY``.
    """
    current = _named_checkpoint_dir(spark)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    os.makedirs(path, exist_ok=True)
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set(LOCAL_CHECKPOINT_KEY, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from that copy.

    Used for intermediate tables that several later steps read: the plan above
    them runs once, and a lost executor re-reads the copy instead of
    recomputing it. Reliable checkpoints live in the shared checkpoint folder.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
