"""File stream sources and a runner for checkpointed streaming jobs."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattmark.scratch import new_scratch_path
from wattmark.session import is_local
from wattmark.sources.inputs import read_table, table_path

MIN_BATCHES, PIECES_PER_BATCH = 3, 4


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the `foreachBatch` function that writes it to tables."""

    stream: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def start(
        self, checkpoint_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job.

        Args:
            checkpoint_path: A shared directory in which Spark records the query's progress.
            trigger_interval: How often to poll for new files, e.g. '5 minutes'. If omitted, the
                job processes the currently available files and then stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.stream.writeStream.outputMode(self.output_mode).trigger(**trigger)
        with _override_state_partitions(self.stream.sparkSession):
            return writer.foreachBatch(self.apply_batch).start(
                checkpointLocation=checkpoint_path
            )

    def catch_up(self, checkpoint_path: str) -> None:
        """Process all data that has arrived since the checkpoint, blocking until done."""
        self.start(checkpoint_path).awaitTermination()


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory. File names must not be reused."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Replay an input table as several micro-batches, to backfill a streaming job's tables.

    Files are streamed in place, at most `files_per_batch` at a time. A file cannot be split across
    micro-batches, so a single-file table is first rewritten as multiple files.
    """
    df = read_table(spark, folder, table)
    source_path = table_path(folder, table)
    file_count = len(df.inputFiles())
    if file_count < 2:
        source_path = new_scratch_path(spark, "inbox")
        file_count = MIN_BATCHES * PIECES_PER_BATCH
        df.repartitionByRange(file_count, df.columns[0]).write.parquet(source_path)
    return read_parquet_stream(
        spark,
        source_path,
        df.schema,
        min(files_per_batch, math.ceil(file_count / MIN_BATCHES)),
    )


@contextmanager
def _override_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core in local mode, unless explicitly configured.

    Every partition commits a state store in every batch, which makes Spark's default of 200 slow on
    one machine.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if not is_local(spark) or spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
