"""Date range operators. All ranges are inclusive at both ends."""

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmark.functions.dates import time_bucket
from wattmark.operators.joins import join_lookup
from wattmark.scratch import staged


def filter_period(
    df: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    date: str = "local_date",
    month_col: str | None = None,
) -> DataFrame:
    """Filter to rows dated from `start` to `end`. A bound of None is unbounded.

    If the data is partitioned by a column holding the first day of each month, pass it as
    `month_col` to enable partition pruning, which Spark cannot infer from the date filter.
    """
    if month_col:
        df = filter_period(df, start and start.replace(day=1), end, month_col)
    if start is not None:
        df = df.filter(F.col(date) >= start)
    if end is not None:
        df = df.filter(F.col(date) <= end)
    return df


def with_month(df: DataFrame) -> DataFrame:
    """Add `month_start`, the first day of the month of `local_date`."""
    return df.withColumn("month_start", time_bucket("local_date", "month"))


def date_span(date: str = "local_date") -> list[Column]:
    """Return aggregate expressions for a group's `first_date` and `last_date`."""
    return [F.min(date).alias("first_date"), F.max(date).alias("last_date")]


def date_bounds(
    df: DataFrame, by: Sequence[str] = (), date: str = "local_date"
) -> DataFrame:
    """Return the `first_date` and `last_date` of each series."""
    return df.groupBy(*by).agg(*date_span(date))


def date_spine(
    df: DataFrame,
    start: str = "first_date",
    end: str = "last_date",
    date: str = "local_date",
) -> DataFrame:
    """Explode each range into one row per date. Reversed ranges and null bounds produce no rows."""
    return df.withColumn(
        date, F.explode(_date_sequence(F.col(start), F.col(end), "DAY"))
    )


def month_chunks(df: DataFrame, start: str, end: str) -> DataFrame:
    """Split each row's range at month boundaries, adding `chunk_start` and `chunk_end`.

    Reversed ranges and null bounds produce no rows.
    """
    months = _date_sequence(time_bucket(start, "month"), F.col(end), "MONTH")
    return (
        df.filter(F.col(start) <= F.col(end))
        .withColumn("_month", F.explode(months))
        .withColumns(
            {
                "chunk_start": F.greatest(start, "_month"),
                "chunk_end": F.least(end, F.last_day("_month")),
            }
        )
        .drop("_month")
    )


def aggregate_periods(
    periods_df: DataFrame,
    daily_df: DataFrame,
    by: Sequence[str],
    merges: Mapping[str, Callable[[str], Column]],
    split_by: Sequence[str] = (),
    post_process: Callable[
        [DataFrame, list[str]], DataFrame
    ] = lambda totals_df, _: totals_df,
    start: str = "period_start",
    end: str = "period_end",
    date: str = "local_date",
) -> DataFrame:
    """Aggregate a daily table over many overlapping periods, without a range join on daily rows.

    Daily rows are pre-aggregated by month. Each period uses the monthly aggregate for fully covered
    months, and daily rows only for its first and last month. Periods covering the same dates are
    deduplicated, so the work per series is bounded by its date range, regardless of how many
    period rows reference it.

    Args:
        periods_df: Rows with the series key `by` and bounds `start` and `end`; null is unbounded.
        daily_df: At most one row per `by`, `split_by` and `date`.
        merges: Maps each measure of `daily_df` to an aggregate function that can also merge its own
            partial results, such as sum or max.
        split_by: Additional grouping columns from `daily_df`.
        post_process: Transformation applied to the totals, given the columns that identify a
            period. It is also computed only once for periods covering the same dates.

    Returns:
        The columns of `periods_df`, `split_by` and the measures, for periods that have daily data.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in merges.items()]
    monthly_df = staged(
        daily_df.groupBy(*by, *split_by, time_bucket(date, "month").alias("month")).agg(
            *agg_exprs,
            *date_span(date),
            F.collect_list(F.struct(date, *merges)).alias("days"),
        )
    )
    bounds_df = monthly_df.groupBy(*by).agg(
        F.min("first_date").alias("_from"), F.max("last_date").alias("_to")
    )
    clipped_df = join_lookup(periods_df, bounds_df, by, "inner").withColumns(
        {"_from": F.greatest(start, "_from"), "_to": F.least(end, "_to")}
    )

    period_keys = [*by, "_from", "_to"]
    chunks_df = month_chunks(clipped_df.select(*period_keys).distinct(), "_from", "_to")
    chunks_df = chunks_df.withColumn("month", time_bucket("chunk_start", "month"))

    def in_chunk(day: Column) -> Column:
        return day.between(F.col("chunk_start"), F.col("chunk_end"))

    summary = F.array(F.struct(F.col("first_date").alias(date), *merges))
    chunk_days = F.filter("days", lambda day: in_chunk(day[date]))
    is_covered = in_chunk(F.col("first_date")) & in_chunk(F.col("last_date"))
    totals_df = (
        chunks_df.join(monthly_df, [*by, "month"])
        .select(
            *period_keys,
            *split_by,
            F.inline(F.when(is_covered, summary).otherwise(chunk_days)),
        )
        .groupBy(*period_keys, *split_by)
        .agg(*agg_exprs)
    )
    totals_df = post_process(totals_df, period_keys)
    result_cols = [column for column in totals_df.columns if column not in period_keys]
    return join_lookup(clipped_df, totals_df, period_keys, "inner").select(
        *periods_df.columns, *result_cols
    )


def _date_sequence(start: Column, end: Column, unit: str) -> Column:
    return F.when(start <= end, F.sequence(start, end, F.expr(f"INTERVAL 1 {unit}")))
