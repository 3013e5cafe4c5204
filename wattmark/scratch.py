"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wattmark import files
from wattmark.session import is_local

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_fallback_lock = threading.Lock()
# Stack of active `workspace` contexts, each listing the scratch paths allocated within it.
_workspaces: list[list[str]] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory that is
    removed when the process exits.
    """
    sc = spark.sparkContext
    with _fallback_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="wattmark-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    if _workspaces:
        _workspaces[-1].append(path)
    return path


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories this process creates in the context and delete them on exit.

    Databases located in them are also dropped from the catalog. Write out results before exiting.
    """
    scratch_paths: list[str] = []
    _workspaces.append(scratch_paths)
    try:
        yield
    finally:
        _workspaces.pop()
        dir_names = {path.rpartition("/")[2] for path in scratch_paths}
        for database in spark.catalog.listDatabases("wattmark_*"):
            if dir_names.intersection(database.locationUri.split("/")):
                spark.sql(f"DROP DATABASE `{database.name}` CASCADE")
        for path in scratch_paths:
            _remove_scratch_folder(spark, path)


def staged(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to scratch storage and read it back, truncating its lineage."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "staged"))


@contextmanager
def held(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Stage a DataFrame for the duration of the context and delete its directory on exit.

    `options` are passed to the Parquet writer.
    """
    path = new_scratch_path(rows.sparkSession, "held")
    try:
        yield _write_and_read_back(rows, path, **options)
    finally:
        _remove_scratch_folder(rows.sparkSession, path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up each query's shuffle files as soon as the query finishes.

    Useful for a chain of staged steps, which never reuse each other's shuffle output.
    """
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)


def _write_and_read_back(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _remove_scratch_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory allocated by `new_scratch_path` in this process."""
    fs, hadoop_path = files.resolve(spark, path)
    fs.delete(hadoop_path, True)
