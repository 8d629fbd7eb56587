"""Intermediate storage that survives executor loss.

Intermediate results are written to the shared directory set by `spark.checkpoint.dir`. The setting
is optional only in local mode, where it defaults to a temporary directory.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STEPS_PER_TABLE = 4


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, initializing it if needed."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="patronlens-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Return `prefix` with a random suffix, usable as a directory name or SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{get_checkpoint_dir(spark)}/{generate_unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `frame` now and keep its rows in the shared folder, cutting its lineage.

    Nothing can need the shuffles that led there afterwards, so Spark is told to free them at once.
    A job of many steps then holds on disk only the shuffles of one.
    """
    conf = df.sparkSession.conf
    get_checkpoint_dir(df.sparkSession)
    original_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # A DataFrame captures this setting when it is created.
        df_with_cleanup = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)
    return df_with_cleanup.checkpoint()


def materialize_step(df: DataFrame, step: int) -> DataFrame:
    """Materialize the state of an iterative algorithm at the given zero-based `step`.

    Spark's size estimate propagates through checkpoints, and each step's joins multiply its digit
    count until planning takes longer than execution. Periodically writing the state to Parquet
    instead resets the estimate to the actual size.
    """
    if step % _STEPS_PER_TABLE:
        return materialize(df)
    path = new_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
