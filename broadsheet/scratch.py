"""Intermediate results, written to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from broadsheet.errors import ConfigurationError
from broadsheet.files import get_filesystem_and_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, which is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_local_scratch_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _create_local_scratch_dir(master: str) -> str:
    if not master.startswith("local"):
        raise ConfigurationError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors of {master} can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="broadsheet-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the scratch directory. Its contents last until application exit."""
    fs, temp_dir = get_filesystem_and_path(
        spark, f"{get_scratch_dir(spark)}/broadsheet-{uuid.uuid4().hex}"
    )
    # Cleanup only deletes the uniquely named directory created here.
    if fs.mkdirs(temp_dir):
        fs.deleteOnExit(temp_dir)
    return f"{temp_dir.toString()}/{name}"


def materialize(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back. Unlike a checkpoint, this allows column pruning."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` for reuse, preserving its partitioning and row order."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()
