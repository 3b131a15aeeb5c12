"""Spark session setup and shared storage for checkpoints and intermediate results."""

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
BATCH_BYTES_PER_CORE = 256 * 2**20

_IMPORT_ROOT = str(Path(__file__).resolve().parents[1])


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a Spark session. Resource sizing is left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            ALLOW_DUPLICATE_KEYS_SETTING: "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Capturing the Python call site of every column operation slows plan construction.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def distribute_package(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` so it is importable from a checkout."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _IMPORT_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _IMPORT_ROOT])


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it if needed.

    Local mode falls back to a temporary directory. On a cluster it must be configured, because
    a node-local directory is inaccessible to other nodes and is lost if that node fails.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="postflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique working path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/postflow/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_step(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and reset the plan statistics, for use in iterative self-joins.

    A checkpoint keeps its plan's size estimate, and a join multiplies the estimates of both sides.
    Squared on every iteration, the estimate would soon take longer to compute than the data.
    """
    spark = rows.sparkSession
    checkpointed_jdf = materialize(rows)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed_jdf.javaRDD(), checkpointed_jdf.schema()
        ),
        spark,
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def batch_bytes(spark: SparkSession) -> int:
    """Return the target input bytes per micro-batch, scaled to the cluster's parallelism."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions in a ``with`` block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that the session has not already set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
