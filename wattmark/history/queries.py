"""Revision and late-arriving data jobs. Each reads its tables from an input directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmark.feeds import DEMAND, GENERATION, WEATHER
from wattmark.functions.dates import time_bucket
from wattmark.history import lateness, revisions
from wattmark.operators.joins import union_all
from wattmark.plans.entries import read_current
from wattmark.scratch import new_scratch_path
from wattmark.sources.inputs import read_documents, read_histories, read_history
from wattmark.sources.tables import MonthlyTable

AUDIT_TIMESTAMP = dt.datetime(2024, 7, 5, tzinfo=dt.UTC)


def demand_revision_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every revision of each day's demand with its validity period."""
    return revisions.demand_revision_log(read_history(spark, input_dir, DEMAND))


def technology_class_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of the renewable class per zone and technology."""
    return revisions.build_technology_scd2(read_current(spark, input_dir, GENERATION))


def daily_fact_as_of(
    spark: SparkSession, input_dir: str, as_of: dt.datetime = AUDIT_TIMESTAMP
) -> DataFrame:
    """Return the point-in-time daily fact, for audits and backtests without look-ahead bias."""
    return revisions.daily_fact_as_of(read_histories(spark, input_dir), as_of)


def history_compaction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write a compacted copy of the generation history and return row counts per zone and month."""
    history = read_history(spark, input_dir, GENERATION)
    compacted_table = MonthlyTable(spark, new_scratch_path(spark, "compacted"))
    compacted_table.replace(revisions.compact(history, GENERATION))

    zone_month = ["zone_id", time_bucket("local_date", "month").alias("month_start")]
    before = history.filter(GENERATION.is_loadable()).groupBy(*zone_month)
    after = compacted_table.read().groupBy(*zone_month)
    key_count = F.count_distinct("local_date", "technology").alias("key_count")
    return before.agg(F.count("*").alias("input_rows")).join(
        after.agg(F.count("*").alias("kept_rows"), key_count),
        ["zone_id", "month_start"],
    )


def lookback_adequacy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the error of grid readings by age, used to size the daily run's lookback window."""
    return union_all(
        lateness.error_by_age(read_history(spark, input_dir, feed), feed)
        for feed in (DEMAND, GENERATION)
    )


def weather_publication_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each zone's weather publication lag and the number of null days later backfilled."""
    return lateness.publication_lag(read_history(spark, input_dir, WEATHER))


def rebuild_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return keys where a rebuild from the latest monthly documents differs from loaded silver."""
    return lateness.rebuild_drift(read_documents(spark, input_dir))
