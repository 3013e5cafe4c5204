"""Entry points that run the data tests and audits on the tables in an input directory."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmark.feeds import FEEDS, GENERATION, WEATHER, Feed, Readings
from wattmark.ingest.planning import months_to_backfill
from wattmark.operators.joins import union_all
from wattmark.operators.versions import clustered_latest
from wattmark.plans.entries import (
    READING_VERSION,
    current_rows,
    read_all_clustered,
    read_all_current,
    read_current,
)
from wattmark.plans.gold import DIM_CALENDAR, DIM_TECHNOLOGY, star_schema
from wattmark.quality import documents, readings, series
from wattmark.scratch import staged
from wattmark.session import run_concurrently
from wattmark.sources.inputs import (
    read_documents,
    read_histories,
    read_history,
    read_table,
)
from wattmark.sources.warehouse import AUDIT, Warehouse

logger = logging.getLogger(__name__)


def build_tables_under_test(
    spark: SparkSession, input_dir: str
) -> dict[str, DataFrame]:
    """Build silver, keeping rows with null dates, and derive gold. Reused tables are staged."""

    def stage_latest_records(history: DataFrame, feed: Feed) -> DataFrame:
        latest_df = clustered_latest(
            history.filter(feed.in_real_series()), feed.keys, READING_VERSION
        )
        return staged(latest_df.select(*feed.keys, *feed.values))

    histories = zip(read_histories(spark, input_dir), FEEDS)
    silver = Readings(
        *run_concurrently(
            spark, [partial(stage_latest_records, *pair) for pair in histories]
        )
    )
    gold, dimensions = star_schema(silver), (DIM_CALENDAR, DIM_TECHNOLOGY)
    gold |= zip(
        dimensions,
        run_concurrently(spark, [partial(staged, gold[name]) for name in dimensions]),
    )
    return silver._asdict() | gold


def raw_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quarantine invalid documents and return each document's error counts by reason."""
    quarantine = Warehouse.in_scratch(spark).table(AUDIT, "quarantine")
    quarantine.replace(documents.offending_documents(read_documents(spark, input_dir)))
    return (
        quarantine.read()
        .select("*", F.explode("problems").alias("reason", "problem_count"))
        .select(
            "doc_id", "reason", "zone_id", "feed", F.col("problem_count").cast("long")
        )
    )


def payload_field_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the fields and JSON types in each feed's payloads to detect schema drift."""
    return documents.field_inventory(read_documents(spark, input_dir))


def check_repeated_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate business keys in the raw history tables."""
    return readings.find_duplicate_keys(read_histories(spark, input_dir))


def check_row_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find not-null and range violations, flagging the readings that would reach silver."""
    return union_all(read_histories(spark, input_dir).map(readings.row_rule_violations))


def check_accepted_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report unknown generation classes and the energy they exclude from the renewable share."""
    return readings.find_invalid_classes(read_current(spark, input_dir, GENERATION))


def check_relationships(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count orphan readings: those with an unknown zone, unconfigured city or no demand that day."""
    zones = read_table(spark, input_dir, "zones")
    sites = read_table(spark, input_dir, "weather_sites")
    return readings.count_orphans(read_histories(spark, input_dir), zones, sites)


def generation_total_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find days where generation summed across technologies differs from the reported total."""
    history = read_history(spark, input_dir, GENERATION)
    return readings.find_unreconciled_days(history, current_rows(history, GENERATION))


def missing_day_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the missing date ranges in every series."""
    return series.missing_day_ranges(read_all_current(spark, input_dir))


def backfill_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the months to re-extract for each zone and source API to backfill gaps."""
    return months_to_backfill(missing_day_ranges(spark, input_dir))


def city_temperature_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find city temperatures that are outliers within their zone."""
    return series.temperature_outliers(read_current(spark, input_dir, WEATHER))


def weather_gap_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each city's temperature series with short gaps interpolated."""
    return series.fill_temperature_gaps(read_current(spark, input_dir, WEATHER))
