"""Revision logs, validity periods and point-in-time snapshots built from reading histories."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmark.feeds import DEMAND, ZONE_DAY, Feed, Readings
from wattmark.functions.numbers import exact_difference
from wattmark.operators.versions import number_runs, number_revisions
from wattmark.plans.entries import READING_VERSION, current_rows
from wattmark.plans.gold import daily_fact


def assign_revision_numbers(history: DataFrame, feed: Feed) -> DataFrame:
    """Return one reading per loadable key and extraction time, with its revision number."""
    return number_revisions(
        history.filter(feed.is_loadable()), feed.keys, *READING_VERSION, feed.values
    )


def compact(history: DataFrame, feed: Feed) -> DataFrame:
    """Drop extractions with unchanged values. Every past state can still be reconstructed."""
    return (
        assign_revision_numbers(history, feed)
        .filter("starts_revision")
        .select(*history.columns)
    )


def demand_revision_log(history: DataFrame) -> DataFrame:
    """Return every revision of each day's demand with its validity period and change in value.

    A day may have too many revisions for one window partition. Instead of using lead and lag, each
    revision's first row is exploded to supply `valid_to` for the previous revision and the prior
    value for the next. A single aggregation then combines the rows.
    """
    offsets = F.when(F.col("starts_revision"), F.lit([-1, 0, 1])).otherwise(F.lit([0]))
    from_next, from_current, from_previous = (
        F.col("step") == offset for offset in (-1, 0, 1)
    )
    demand = F.max(F.when(from_current, F.col("demand_mwh")))
    previous_demand = F.max(F.when(from_previous, F.col("demand_mwh")))
    return (
        assign_revision_numbers(history, DEMAND)
        .withColumn("step", F.explode(offsets))
        .groupBy(
            *ZONE_DAY,
            (F.col("revision_number") + F.col("step")).alias("revision_number"),
        )
        .agg(
            demand.alias("demand_mwh"),
            F.min(F.when(from_current, F.col("extracted_at"))).alias("valid_from"),
            F.min(F.when(from_next, F.col("extracted_at"))).alias("valid_to"),
            F.count_if(from_current).alias("extraction_count"),
            exact_difference(demand, previous_demand).alias("change_mwh"),
        )
        .filter(F.col("extraction_count") > 0)
    )


def build_technology_scd2(generation: DataFrame) -> DataFrame:
    """Build the SCD Type 2 technology dimension. Each current row falls in exactly one period."""
    technology_key = ["zone_id", "technology"]
    period_window = Window.partitionBy(*technology_key).orderBy("valid_from")
    return (
        number_runs(generation, technology_key, "local_date", ["renewable_class"])
        .withColumnRenamed("revision_number", "version_number")
        .groupBy(*technology_key, "version_number", "renewable_class")
        .agg(F.min("local_date").alias("valid_from"), F.count("*").alias("day_count"))
        .select(
            *technology_key,
            "valid_from",
            F.date_sub(F.lead("valid_from").over(period_window), 1).alias("valid_to"),
            "renewable_class",
            "version_number",
            "day_count",
        )
    )


def daily_fact_as_of(histories: Readings, as_of: dt.datetime) -> DataFrame:
    """Build the daily fact as of a timestamp, flagging rows whose demand has since been revised."""
    is_known = F.col("extracted_at") <= as_of
    snapshot = daily_fact(
        histories.map(lambda df, feed: current_rows(df.filter(is_known), feed))
    )
    later_demand = current_rows(histories.demand.filter(~is_known), DEMAND).select(
        *ZONE_DAY, F.struct("demand_mwh").alias("later")
    )
    is_revised = F.col("later").isNotNull() & ~F.col("later").eqNullSafe(
        F.struct("demand_mwh")
    )
    return (
        snapshot.join(later_demand, ZONE_DAY, "left")
        .withColumn("demand_revised_since", is_revised)
        .drop("later")
    )
