"""Task sizing by row count. Readings compress too well for byte size to be a reliable estimate."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
MAX_WINDOW_ROWS = 200_000


class SkewSplit(NamedTuple):
    """Non-skewed rows (`ordinary`), skewed rows if any (`crowded`), and the total task count."""

    ordinary: DataFrame
    crowded: DataFrame | None
    tasks: int


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the task count needed to sort in memory, with at least one task per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def split_skewed_series(
    df: DataFrame, series: str, max_rows: int = MAX_WINDOW_ROWS
) -> SkewSplit:
    """Count rows per `series` key and split off the skewed keys, which exceed `max_rows` rows.

    Only the hashes of skewed keys are collected to the driver: fewer than one per `max_rows` rows.
    """
    counts_df = df.groupBy(series).count()
    skewed_hashes_agg = F.collect_list(
        F.when(F.col("count") > max_rows, F.xxhash64(series))
    )
    total_rows, skewed_hashes = counts_df.agg(F.sum("count"), skewed_hashes_agg).first()
    task_count = estimate_task_count(df.sparkSession, total_rows or 0)
    if not skewed_hashes:
        return SkewSplit(df, None, task_count)
    is_skewed = F.xxhash64(series).isin(skewed_hashes)
    return SkewSplit(df.filter(~is_skewed), df.filter(is_skewed), task_count)
