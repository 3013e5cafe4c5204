"""Spark session setup and concurrent execution of independent job steps."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A refresh generates about 300 classes, and a stream needs the same ones in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# These settings affect performance only, never results.
TUNING_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A reading compresses to about five bytes, so even small inputs benefit from high parallelism.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, file size alone would put millions of rows under the broadcast threshold.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Likewise, a default-sized split would contain more rows than a task can sort without spilling.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Many plans start with the same stages; omitting the ID lets them share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # Unlike the INT96 default, this encoding is compact and has statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# About one million stored readings per input split.
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SORTABLE_SPLIT = "4m"

_splits_lock = threading.Lock()
# Per session: the reference count of active `sortable_splits` contexts and the original split size.
_open_splits: dict[SparkSession, tuple[int, str | None]] = {}


def apply_tuning(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply `TUNING_SETTINGS` merged with `overrides`, skipping keys already set on the session."""
    for key, value in {**TUNING_SETTINGS, **(overrides or {})}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("wattmark").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_tuning(builder.getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily use input splits small enough for a task to sort without spilling.

    A partitioned write sorts each task's rows, which takes about 30x their on-disk size in memory.
    Contexts may overlap across threads; the last one to exit restores the original setting.
    """
    with _splits_lock:
        ref_count, original_value = _open_splits.get(
            spark, (0, spark.conf.get(SPLIT_SETTING, None))
        )
        spark.conf.set(SPLIT_SETTING, SORTABLE_SPLIT)
        _open_splits[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _splits_lock:
            ref_count, original_value = _open_splits.pop(spark)
            if ref_count > 1:
                _open_splits[spark] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(SPLIT_SETTING)
            else:
                spark.conf.set(SPLIT_SETTING, original_value)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent steps in a thread pool, so that straggler tasks don't leave the cluster idle.

    Returns their results in order. If a step fails, the others finish before the error is raised.
    """

    def run_in_session(step: Callable[[], Any]) -> Any:
        # A new thread has no active session, so Spark would fall back to the default settings.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return step()

    with ThreadPoolExecutor() as pool:
        # Wrap each step separately so it gets its own copy of local properties such as the job group.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), s)
            for s in steps
        ]
    return [future.result() for future in futures]
