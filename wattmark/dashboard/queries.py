"""Dashboard queries over the history tables in an input folder."""

import datetime as dt
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattmark.dashboard import figures, requested
from wattmark.dashboard.served import Dashboard
from wattmark.feeds import DEMAND, FEEDS, GENERATION, ZONE_DAY, Feed, Readings
from wattmark.operators.periods import filter_period, with_month
from wattmark.plans.entries import (
    clustered_current,
    current_rows,
    read_all_clustered,
    read_clustered,
    read_current,
)
from wattmark.plans.gold import (
    DIM_CALENDAR,
    DIM_TECHNOLOGY,
    FACT_DAILY,
    FACT_GENERATION,
    calendar_dimension,
    clustered_daily_fact,
    daily_fact,
    read_daily_fact,
    star_schema,
)
from wattmark.scratch import held, new_scratch_path
from wattmark.session import run_concurrently, sortable_splits
from wattmark.sources.inputs import read_history, read_table
from wattmark.sources.tables import PARQUET_OPTIONS, MonthlyTable

PERIOD_START = dt.date(2023, 3, 15)
PERIOD_END = dt.date(2024, 10, 17)

GENERATION_BY_SEASON_SQL = """
    WITH by_id AS (
        SELECT technology_id, season,
               count(DISTINCT zone_id) AS zone_count, sum(generation_mwh) / 1000 AS generation_gwh
        FROM fact_generation JOIN dim_calendar USING (local_date)
        WHERE is_weekend = :weekend
        GROUP BY technology_id, season
    )
    SELECT technology, season, zone_count, generation_gwh
    FROM by_id JOIN (SELECT DISTINCT technology_id, technology FROM dim_technology)
         USING (technology_id)
"""


def kpi_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's KPIs formatted as report labels."""
    kpis = figures.period_kpis(
        read_daily_fact(spark, folder), _build_calendar(spark, folder)
    )
    return figures.report_labels(kpis)


def daily_series(
    spark: SparkSession,
    folder: str,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Return the daily series for a period with calendar labels, sorted by zone and date."""
    return _build_daily_series(spark, folder, start, end).orderBy(*ZONE_DAY)


def requested_period_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs for each dashboard request's zone and period."""
    requests = read_table(spark, folder, "report_requests")
    return requested.request_kpis(
        requests, daily_fact(read_all_clustered(spark, folder))
    )


def requested_period_top_technologies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top seven technologies for each dashboard request's zone and period."""
    requests = read_table(spark, folder, "report_requests")
    return requested.request_top_technologies(
        requests, read_clustered(spark, folder, GENERATION)
    )


def top_technologies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's top seven technologies by generation over its full history."""
    return figures.top_technologies(read_current(spark, folder, GENERATION))


def temperature_scatter(
    spark: SparkSession,
    folder: str,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Return demand-temperature scatter points for a period, dropping days with no temperature."""
    return figures.scatter_points(_build_daily_series(spark, folder, start, end))


def weekly_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Return total generation per zone, week and technology."""
    return figures.weekly_generation(read_current(spark, folder, GENERATION))


def weekly_mix_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's stacked weekly mix: its top seven technologies plus an "other" band."""
    return figures.weekly_mix(read_current(spark, folder, GENERATION))


def monthly_renewable_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's monthly renewable share of generation, over days with demand data."""
    return figures.monthly_renewable_share(read_daily_fact(spark, folder))


def temperature_demand_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a robust demand-temperature curve per zone and day type."""
    return figures.temperature_trend(read_daily_fact(spark, folder))


def _build_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return calendar_dimension(read_history(spark, folder, DEMAND))


def _build_daily_series(
    spark: SparkSession, folder: str, start: dt.date, end: dt.date
) -> DataFrame:
    fact = filter_period(read_daily_fact(spark, folder), start, end)
    return figures.daily_series(fact, _build_calendar(spark, folder))
