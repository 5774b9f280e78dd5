"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import os
import tempfile
import threading
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from griya.session import temporary_conf_defaults
from griya.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, a completed write's shuffle files stay on disk until a later garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = (
            spark.conf.get(SHARED_FOLDER_SETTING, None)
            or checkpoint_dir
            or _create_local_folder(spark)
        )
        if checkpoint_dir is None:
            sc.setCheckpointDir(folder)
    return folder


def _create_local_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return _create_temp_folder(spark, Path(tempfile.gettempdir()).as_uri(), "griya")


def _create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    return files.make_temp_folder(spark, f"{parent}/{label}-{uuid.uuid4().hex}")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty subfolder of the shared folder, to be deleted on application exit."""
    return _create_temp_folder(spark, get_shared_folder(spark), label)


def get_persistent_folder(spark: SparkSession, label: str) -> str:
    """Return a stable path in the shared folder that later applications can look up by ``label``.

    In local mode without ``spark.checkpoint.dir``, this is a per-user path in the system temp directory.
    """
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None):
        return f"{folder}/griya-{label}"
    if spark.sparkContext.master.startswith("local"):
        return f"{Path(tempfile.gettempdir()).as_uri()}/griya-{label}-{os.getuid()}"
    return f"{get_shared_folder(spark)}/griya-{label}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint to avoid recomputing it across multiple passes."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table is compressed, gives the planner size statistics, and supports
    column pruning and row group skipping in later passes.
    """
    spark = rows.sparkSession
    folder = f"{create_scratch_folder(spark, 'table')}/rows"
    with temporary_conf_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
