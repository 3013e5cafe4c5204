"""Time series operators: rolling means, consecutive date runs and sessionization."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmark.operators.joins import join_lookup


def rolling_mean(
    value_col: str,
    group_cols: Sequence[str],
    order_col: str,
    n: int = 7,
    min_periods: int = 1,
) -> Column:
    """Return the trailing `n`-row mean, or null with fewer than `min_periods` non-null values.

    The window includes the current row and counts rows, not days: missing dates widen its time
    span, and rows with null values count toward `n`.
    """
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(1 - n, Window.currentRow)
    )
    return F.when(
        F.count(value_col).over(window) >= min_periods, F.avg(value_col).over(window)
    )


def consecutive_runs(
    daily_df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Sequence[Column],
    min_days: int = 1,
    date_col: str = "local_date",
) -> DataFrame:
    """Return one row per maximal run of consecutive dates (gaps and islands).

    The input must have one row per group and date. The result contains `group_cols`, `start_date`,
    `end_date`, `day_count` and the aggregates.
    """
    # The date minus the row number is constant within a run, so it serves as the run ID.
    run_id = F.unix_date(date_col) - F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(date_col)
    )
    return (
        daily_df.withColumn("_run", run_id)
        .groupBy(*group_cols, "_run")
        .agg(
            F.min(date_col).alias("start_date"),
            F.max(date_col).alias("end_date"),
            F.count("*").alias("day_count"),
            *aggregates,
        )
        .filter(F.col("day_count") >= min_days)
        .drop("_run")
    )


def with_sessions(
    events_df: DataFrame, group_cols: Sequence[str], time_col: str, gap: dt.timedelta
) -> DataFrame:
    """Add `session_start`. A session ends when its group is inactive for longer than `gap`.

    A session window would sort all of a group's events in one task. Instead, events are assigned
    to time buckets of width `gap`, within which they always share a session. Only one row per
    bucket is sorted, so the sort size is bounded by the time range and the events stay distributed.
    """
    gap_micros = gap // dt.timedelta(microseconds=1)
    bucketed_df = events_df.withColumn(
        "_cell", F.floor(F.unix_micros(time_col) / gap_micros)
    )
    bucket_bounds_df = bucketed_df.groupBy(*group_cols, "_cell").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(*group_cols).orderBy("_cell")
    idle_micros = F.unix_micros("first") - F.unix_micros(F.lag("last").over(window))
    session_start = F.when(
        idle_micros.isNull() | (idle_micros > gap_micros), F.col("first")
    )
    sessions_df = bucket_bounds_df.withColumn("opening", session_start).select(
        *group_cols, "_cell", F.max("opening").over(window).alias("session_start")
    )
    return join_lookup(bucketed_df, sessions_df, [*group_cols, "_cell"], "inner").drop(
        "_cell"
    )
