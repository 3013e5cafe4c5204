"""Warehouse jobs that run on the tables in an input folder.

Each job returns the data it wrote. Unless output paths are given, it writes to new folders under
the session's shared scratch directory.
"""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmark.feeds import DEMAND, FEEDS, GENERATION, WEATHER, ZONE_MONTH, Feed
from wattmark.functions.numbers import exact_sum
from wattmark.ingest.planning import is_backfill
from wattmark.ingest.transports import RecordedTransport
from wattmark.operators.joins import union_all
from wattmark.operators.periods import date_span, with_month
from wattmark.plans import gold, load_log
from wattmark.plans.bronze import (
    is_readable,
    parse_envelopes,
    publish_bronze,
    unreadable_documents,
)
from wattmark.plans.changes import update_daily_fact
from wattmark.plans.entries import ENTRY_POSITION_COLUMNS, read_current
from wattmark.plans.silver import SilverTable, read_rejects, read_silver, report_rejects
from wattmark.scratch import new_scratch_path, staged
from wattmark.session import run_concurrently
from wattmark.sources.inputs import (
    read_documents,
    read_histories,
    read_history,
    read_table,
)
from wattmark.sources.landing import DOCUMENT_KEY, LandingArea
from wattmark.sources.warehouse import AUDIT, SILVER, Warehouse

DELIVERY_CUTOFFS = tuple(
    dt.datetime(2025, month, day, tzinfo=dt.UTC)
    for month, day in ((1, 15), (2, 1), (2, 8))
)


def rejected_input(spark: SparkSession, folder: str, load_count: int = 2) -> DataFrame:
    """Return rejected records: unreadable documents and entries with incomplete keys.

    Each appears once, regardless of `load_count`.
    """
    warehouse = Warehouse.in_scratch(spark)
    documents_df = read_documents(spark, folder)
    silver_tables = [SilverTable(warehouse, feed) for feed in FEEDS]
    for _ in range(load_count):
        run_concurrently(
            spark, [partial(silver.load, documents_df) for silver in silver_tables]
        )
    report_rejects(warehouse)
    return read_rejects(warehouse).select(
        "doc_id",
        *DOCUMENT_KEY,
        "reason",
        *ENTRY_POSITION_COLUMNS,
        "series_name",
        "local_date",
    )


def bronze_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the landed files and return readable documents with extraction time and payload JSON."""
    landing = archived_documents(spark, folder)
    warehouse = Warehouse.in_scratch(spark)
    parsed_df = parse_envelopes(landing.documents()).withColumn(
        "payload", F.to_json("payload")
    )
    steps = [
        partial(staged, parsed_df.drop("envelope")),
        partial(publish_bronze, landing, warehouse),
    ]
    parsed_df, _ = run_concurrently(spark, steps)
    warehouse.table(AUDIT, "unreadable_documents").replace(
        unreadable_documents(parsed_df)
    )
    return parsed_df.filter(is_readable()).select(
        "doc_id",
        *DOCUMENT_KEY,
        "extracted_at",
        F.col("payload").isNotNull().alias("has_payload"),
        "payload",
        "source_file",
    )


def silver_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver demand, with one row per zone and day."""
    return _rebuild_silver(spark, folder, DEMAND)


def silver_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver generation, with one row per zone, day and technology, excluding subtotals."""
    return _rebuild_silver(spark, folder, GENERATION)


def silver_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver weather, with one row per zone, city and day."""
    return _rebuild_silver(spark, folder, WEATHER)


def silver_demand_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newer documents into silver demand and return all rows with `change_kind`."""
    return _upsert_silver(spark, folder, DEMAND)


def silver_generation_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newer documents into silver generation and return all rows with `change_kind`."""
    return _upsert_silver(spark, folder, GENERATION)


def silver_weather_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newer documents into silver weather and return all rows with `change_kind`."""
    return _upsert_silver(spark, folder, WEATHER)


def load_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Preview a load: stored date range, watermark and document counts per zone and feed."""
    zone_feed_keys = ["zone_id", "feed"]
    # No deduplication is needed: a superseded row has the same date as its current row and is
    # never newer.
    watermarks_df = (
        read_histories(spark, folder)
        .map(lambda history, feed: history.filter(feed.is_loadable()))
        .stacked("extracted_at")
        .groupBy(*zone_feed_keys)
        .agg(*date_span(), F.max("extracted_at").alias("watermark"))
    )
    bronze_df = parse_envelopes(read_documents(spark, folder))
    documents_df = bronze_df.select(
        "doc_id", *zone_feed_keys, "extracted_at"
    ).distinct()
    watermarks_df = staged(watermarks_df)
    counts_df = load_log.count_documents(documents_df, watermarks_df, zone_feed_keys)
    return watermarks_df.join(counts_df, zone_feed_keys, "full").fillna(
        0, load_log.DOCUMENT_COUNTS
    )


def area_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate city weather per zone and day, including days without demand."""
    return gold.area_weather(read_current(spark, folder, WEATHER))


def generation_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum renewable and total generation per zone and day, including days without demand."""
    return gold.generation_totals(read_current(spark, folder, GENERATION))


def gold_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the date dimension, with no gaps between the first and last demand dates."""
    calendar_df = gold.calendar_dimension(read_history(spark, folder, DEMAND))
    return _materialize_gold_table(gold.DIM_CALENDAR, calendar_df)


def gold_technology(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the technology dimension: ID, name and class as reported by each zone."""
    technologies_df = gold.technology_dimension(read_current(spark, folder, GENERATION))
    return _materialize_gold_table(gold.DIM_TECHNOLOGY, technologies_df)


def gold_daily_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the daily fact: demand, weather, degree-days and renewable share."""
    return _materialize_gold_table(gold.FACT_DAILY, gold.read_daily_fact(spark, folder))


def gold_generation_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the generation fact: energy and mix share per zone, day and technology ID."""
    fact_df = gold.generation_fact(read_current(spark, folder, GENERATION))
    return _materialize_gold_table(gold.FACT_GENERATION, fact_df)


def archived_documents(
    spark: SparkSession, folder: str, root: str | None = None
) -> LandingArea:
    """Archive every version of the raw documents and return the landing area."""
    landing = LandingArea(spark, root or new_scratch_path(spark, "raw"))
    landing.archive(read_documents(spark, folder), stored=True)
    return landing


def _rebuild_silver(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    silver = SilverTable(Warehouse.in_scratch(spark), feed)
    silver.rebuild(read_documents(spark, folder))
    return silver.read()


def _upsert_silver(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    silver = SilverTable(Warehouse.in_scratch(spark), feed)
    silver.seed_from_history(read_history(spark, folder, feed))
    with silver.pending(read_documents(spark, folder)) as batch_df:
        changes_df = staged(silver.changes(batch_df))
        silver.commit(batch_df)
    candidates_df, unaffected_df = silver.table.split_near(silver.read(), changes_df)
    labeled_df = candidates_df.join(changes_df, list(feed.keys), "left")
    return labeled_df.unionByName(unaffected_df, allowMissingColumns=True).fillna(
        "kept", ["change_kind"]
    )


def _materialize_gold_table(name: str, df: DataFrame) -> DataFrame:
    return gold.materialize(Warehouse.in_scratch(df.sparkSession), {name: df})[name]
