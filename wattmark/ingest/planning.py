"""Plan the date ranges and API requests for each extraction run."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmark.feeds import DEMAND, GENERATION, WEATHER
from wattmark.functions.dates import inclusive_day_count, time_bucket, utc_date
from wattmark.functions.payloads import WEATHER_VARIABLES
from wattmark.operators.periods import month_chunks

# Source filters that a run or caller can apply. "grid" covers demand and generation.
ALL_SOURCES, GRID_SOURCE, WEATHER_SOURCE = SOURCES = ("all", "grid", "weather")

# API endpoints and static query parameters.
GRID_ENDPOINTS = {
    DEMAND.name: "demanda/evolucion",
    GENERATION.name: "generacion/estructura-generacion",
}
GRID_PARAMETERS = "time_trunc=day"
WEATHER_ENDPOINT = "archive"
WEATHER_PARAMETERS = f"daily={','.join(WEATHER_VARIABLES)}&timezone=Europe/Madrid"


def is_backfill() -> Column:
    """Return whether a run is a backfill with an explicit date range. All other runs are daily."""
    return F.col("run_kind") == "backfill"


def daily_runs(zones: DataFrame, started_at: dt.datetime) -> DataFrame:
    """Create one daily run per zone, covering all feeds."""
    null_date = F.lit(None).cast("date")
    return _create_runs(zones, "daily", started_at, null_date, null_date)


def backfill_runs(
    zones: DataFrame, started_at: dt.datetime, start: dt.date, end: dt.date
) -> DataFrame:
    """Create one backfill run per zone, expanded to full months and capped at yesterday.

    Each response overwrites its month's document, so a partial range would drop the rest of that
    month from the landing area and from any later rebuild.
    """
    yesterday = F.date_sub(utc_date(F.lit(started_at)), 1)
    range_start = time_bucket(F.lit(start), "month")
    range_end = F.least(F.last_day(F.lit(end)), yesterday)
    return _create_runs(zones, "backfill", started_at, range_start, range_end).filter(
        F.lit(start <= end)
    )


def months_to_backfill(gaps: DataFrame) -> DataFrame:
    """Return each zone and month with missing days, along with the `feeds` to backfill.

    Args:
        gaps: Missing date ranges, with columns `zone_id`, `feed`, `gap_start` and `gap_end`.
    """
    source = F.when(F.col("feed") == WEATHER.name, WEATHER_SOURCE).otherwise(
        GRID_SOURCE
    )
    feeds = F.when(F.min(source) == F.max(source), F.min(source)).otherwise(ALL_SOURCES)
    return (
        month_chunks(gaps, "gap_start", "gap_end")
        .groupBy(
            "zone_id",
            time_bucket("chunk_start", "month").alias("range_start"),
            F.last_day("chunk_start").alias("range_end"),
        )
        .agg(
            feeds.alias("feeds"),
            F.sum(inclusive_day_count("chunk_start", "chunk_end")).alias(
                "missing_readings"
            ),
        )
    )


def with_restatement_window(
    runs: DataFrame, lag_days: int = 1, lookback_days: int = 7
) -> DataFrame:
    """Add `window_start` and `window_end`, the date range that a daily run re-extracts.

    The window ends `lag_days` before the run date and looks back `lookback_days` from there to pick
    up late-arriving and revised data. The start is truncated to the first of the month because
    documents are overwritten a full month at a time.
    """
    window_end = F.date_sub(utc_date(F.coalesce("logical_at", "started_at")), lag_days)
    window_start = time_bucket(F.date_sub(window_end, lookback_days), "month")
    return runs.withColumns({"window_start": window_start, "window_end": window_end})


def plan_monthly_chunks(runs: DataFrame, source: str) -> DataFrame:
    """Split each run's date range into monthly chunks for one source, `grid` or `weather`."""
    other_source = GRID_SOURCE if source == WEATHER_SOURCE else WEATHER_SOURCE
    windows = with_restatement_window(
        runs.filter(~F.col("feeds").eqNullSafe(other_source))
    ).select(
        "run_id",
        "zone_id",
        F.when(is_backfill(), F.col("range_start"))
        .otherwise(F.col("window_start"))
        .alias("first"),
        F.when(is_backfill(), F.col("range_end"))
        .otherwise(F.col("window_end"))
        .alias("last"),
    )
    return month_chunks(windows, "first", "last").drop("first", "last")


def plan_grid_requests(runs: DataFrame) -> DataFrame:
    """Plan one demand request and one generation request per run and month."""
    endpoints = F.map_from_arrays(
        F.lit([*GRID_ENDPOINTS]), F.lit([*GRID_ENDPOINTS.values()])
    )
    return plan_monthly_chunks(runs, GRID_SOURCE).select(
        "*",
        F.explode(endpoints).alias("feed", "endpoint"),
        F.date_format("chunk_start", "yyyy-MM-dd'T00:00'").alias("start_param"),
        F.date_format("chunk_end", "yyyy-MM-dd'T23:59'").alias("end_param"),
        F.lit(GRID_PARAMETERS).alias("other_params"),
        F.lit(None).cast("long").alias("site_id"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
    )


def plan_weather_requests(runs: DataFrame, sites: DataFrame) -> DataFrame:
    """Plan one weather request per run, month and site in the run's zone."""
    chunks = plan_monthly_chunks(runs, WEATHER_SOURCE).select(
        "*",
        F.lit(WEATHER.name).alias("feed"),
        F.lit(WEATHER_ENDPOINT).alias("endpoint"),
        F.col("chunk_start").cast("string").alias("start_param"),
        F.col("chunk_end").cast("string").alias("end_param"),
        F.lit(WEATHER_PARAMETERS).alias("other_params"),
    )
    return chunks.join(sites, "zone_id")


def plan_requests(runs: DataFrame, sites: DataFrame) -> DataFrame:
    """Plan all grid and weather requests, without deduplicating across overlapping runs."""
    return plan_grid_requests(runs).unionByName(plan_weather_requests(runs, sites))


def _create_runs(
    zones: DataFrame,
    kind: str,
    started_at: dt.datetime,
    range_start: Column,
    range_end: Column,
) -> DataFrame:
    return zones.select(
        F.xxhash64("zone_id", F.lit(kind), F.lit(started_at)).alias("run_id"),
        "zone_id",
        F.lit(kind).alias("run_kind"),
        F.lit(started_at).alias("started_at"),
        F.lit(started_at).alias("logical_at"),
        range_start.alias("range_start"),
        range_end.alias("range_end"),
        F.lit(ALL_SOURCES).alias("feeds"),
    )
