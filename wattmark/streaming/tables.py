"""Streaming counterparts of the silver load, the daily fact and the monthly renewable share."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmark.feeds import FEEDS, GENERATION, ZONE_DAY, ZONE_MONTH, Feed, Readings
from wattmark.functions.numbers import safe_percent
from wattmark.operators.joins import broadcast_if_small
from wattmark.operators.periods import with_month
from wattmark.operators.sizing import estimate_task_count
from wattmark.plans.entries import READING_VERSION, current_rows
from wattmark.plans.gold import daily_fact, generation_aggregates
from wattmark.plans.silver import SilverTable
from wattmark.scratch import held
from wattmark.session import run_concurrently
from wattmark.sources.tables import MonthlyTable
from wattmark.streaming.runner import StreamJob

BATCHES_PER_COMPACTION = 20


def silver_job(documents: DataFrame, silver_table: SilverTable) -> StreamJob:
    """Merge a stream of raw documents into a feed's silver table, however late they arrive."""
    return StreamJob(documents, lambda batch_df, _: silver_table.merge(batch_df))


def daily_fact_job(
    readings: Readings,
    fact_table: MonthlyTable,
    state_folder: str,
    compact_every: int = BATCHES_PER_COMPACTION,
) -> StreamJob:
    """Keep the daily fact table up to date from a stream of readings for each feed.

    Each feed's readings are appended to a state table under `state_folder`, so weather and
    generation are available when the matching demand arrives. Each batch recomputes only the
    affected zone-days. The streams advance independently but share one job, so the fact table has
    a single writer. Every `compact_every` batches, superseded readings are dropped from the state.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df.select(ZONE_DAY).dropna().distinct()) as zone_days:
            num_partitions = estimate_task_count(fact_table.spark, batch_df.count())

            def update_and_read_state(feed: Feed) -> DataFrame:
                feed_df = batch_df.filter(F.col("feed") == feed.name)
                state_table = _append_readings(
                    feed_df, feed, state_folder, (batch_id + 1) % compact_every == 0
                )
                state_df = state_table.read_partitions(
                    state_table.partitions_of(zone_days)
                )
                return current_rows(
                    _filter_to_zone_days(state_df, zone_days, num_partitions), feed
                )

            affected_readings = run_concurrently(
                fact_table.spark,
                [partial(update_and_read_state, feed) for feed in FEEDS],
            )
            with held(daily_fact(Readings(*affected_readings))) as updates_df:
                fact_table.upsert(updates_df, ZONE_DAY)

    tagged_streams = readings.map(
        lambda stream, feed: stream.withColumn("feed", F.lit(feed.name))
    )
    combined_stream = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )
    return StreamJob(combined_stream, apply_batch)


def monthly_share_job(
    generation: DataFrame,
    shares_table: MonthlyTable,
    state_folder: str,
    compact_every: int = BATCHES_PER_COMPACTION,
) -> StreamJob:
    """Keep each zone's monthly renewable share up to date from a stream of generation readings.

    Affected zone-months are re-aggregated from their current rows, so a correction replaces both
    the previous value and its classification. State is managed as in `daily_fact_job`.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table = _append_readings(
            batch_df, GENERATION, state_folder, (batch_id + 1) % compact_every == 0
        )
        state_df = with_month(
            state_table.read_partitions(state_table.partitions_of(batch_df))
        )
        zone_months = with_month(batch_df).select(ZONE_MONTH).distinct()
        shares_df = (
            current_rows(
                state_df.join(zone_months, ZONE_MONTH, "left_semi"), GENERATION
            )
            .groupBy(ZONE_MONTH)
            .agg(F.count("*").alias("key_count"), *generation_aggregates())
            .withColumn("renewable_pct", safe_percent("renewable_mwh", "total_mwh"))
        )
        with held(shares_df) as updates_df:
            shares_table.upsert(updates_df, ZONE_MONTH)

    return StreamJob(generation, apply_batch)


def _filter_to_zone_days(
    df: DataFrame, zone_days: DataFrame, num_partitions: int
) -> DataFrame:
    """Filter to the given zone-days and repartition once for all steps of the daily fact.

    Each zone-month's days are encoded as a bitmask, so that even a large set can be broadcast.
    """
    day_bit = F.expr("shiftleft(1L, dayofmonth(local_date))")
    bitmasks_df = (
        with_month(zone_days)
        .groupBy(ZONE_MONTH)
        .agg(F.bit_or(day_bit).alias("day_bits"))
    )
    joined_df = with_month(df).join(broadcast_if_small(bitmasks_df), ZONE_MONTH)
    filtered_df = joined_df.filter(day_bit.bitwiseAND(F.col("day_bits")) != 0).select(
        df.columns
    )
    return filtered_df.repartition(num_partitions, *ZONE_DAY)


def _append_readings(
    readings: DataFrame, feed: Feed, state_folder: str, compact: bool
) -> MonthlyTable:
    """Append a batch to a feed's state table. Duplicates from retries do not affect results."""
    state_table = MonthlyTable(
        readings.sparkSession, f"{state_folder}/{feed.name}", by_zone=True
    )
    # An interrupted compaction must be completed before rows are appended to its partitions.
    state_table.recover()
    loadable_df = readings.filter(feed.is_loadable()).select(
        *feed.columns, "reading_id"
    )
    # Skipping the rebalance may leave small files, which compaction merges later.
    state_table.append(loadable_df, clustered=True)
    if compact:
        state_table.compact(feed.keys, READING_VERSION)
    return state_table
