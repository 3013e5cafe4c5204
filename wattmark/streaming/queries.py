"""Entry points that run each streaming job on a replay of the tables in an input directory.

Each job writes its tables and checkpoint to the session's shared scratch directory, and returns the
stored result once all available input has been processed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattmark.feeds import DEMAND, FEEDS, GENERATION, WEATHER, Feed, Readings
from wattmark.plans.silver import SilverTable
from wattmark.scratch import new_scratch_path
from wattmark.session import run_concurrently
from wattmark.sources.inputs import read_history
from wattmark.sources.tables import ZONE_BUCKET, MonthlyTable, Table
from wattmark.sources.warehouse import Warehouse
from wattmark.streaming import monitors, tables
from wattmark.streaming.runner import replay


def stream_silver_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the document stream into the silver demand table and return the result."""
    return _stream_to_silver(spark, folder, DEMAND)


def stream_silver_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the document stream into the silver generation table and return the result."""
    return _stream_to_silver(spark, folder, GENERATION)


def stream_silver_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the document stream into the silver weather table and return the result."""
    return _stream_to_silver(spark, folder, WEATHER)


def stream_daily_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily fact table incrementally from three streams of readings."""
    root = new_scratch_path(spark, "stream")
    fact_table = MonthlyTable(spark, f"{root}/fact_daily", by_zone=True)
    replay_tasks = [
        partial(replay, spark, folder, f"{feed.name}_history") for feed in FEEDS
    ]
    streams = Readings(*run_concurrently(spark, replay_tasks))
    tables.daily_fact_job(streams, fact_table, f"{root}/state").catch_up(
        f"{root}/checkpoint"
    )
    return fact_table.read()


def stream_monthly_renewable_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's monthly renewable share from the stream of generation readings."""
    root = new_scratch_path(spark, "stream")
    shares_table = MonthlyTable(spark, f"{root}/shares", "month_start", by_zone=True)
    readings = replay(spark, folder, "generation_history")
    tables.monthly_share_job(readings, shares_table, f"{root}/state").catch_up(
        f"{root}/checkpoint"
    )
    return shares_table.read()


def stream_landing_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of received, redelivered, unreadable and late documents per feed."""
    root = new_scratch_path(spark, "stream")
    health_table = MonthlyTable(spark, f"{root}/health", "landing_date")
    job = monitors.landing_health_job(
        _replay_documents(spark, folder), health_table, f"{root}/state"
    )
    job.catch_up(f"{root}/checkpoint")
    return health_table.read()


def stream_feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest date with valid data for each zone and feed, flagging stale series."""
    root = new_scratch_path(spark, "stream")
    freshness_table = Table(spark, f"{root}/newest", [ZONE_BUCKET])
    monitors.freshness_job(_replay_documents(spark, folder), freshness_table).catch_up(
        f"{root}/checkpoint"
    )
    return monitors.with_staleness(freshness_table.read())


def stream_api_error_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Group failed API calls into bursts to distinguish outages from isolated retries."""
    root = new_scratch_path(spark, "stream")
    bursts_table = Table(spark, f"{root}/bursts")
    responses = replay(spark, folder, "api_responses")
    monitors.error_burst_job(responses, bursts_table, f"{root}/state").catch_up(
        f"{root}/checkpoint"
    )
    return bursts_table.read()


def _replay_documents(spark: SparkSession, folder: str) -> DataFrame:
    return replay(spark, folder, "raw_documents")


def _stream_to_silver(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    silver_table = SilverTable(Warehouse.in_scratch(spark), feed)
    seed_task = partial(
        silver_table.seed_from_history, read_history(spark, folder, feed)
    )
    documents, _ = run_concurrently(
        spark, [partial(_replay_documents, spark, folder), seed_task]
    )
    tables.silver_job(documents, silver_table).catch_up(
        new_scratch_path(spark, "checkpoint")
    )
    return silver_table.read()
