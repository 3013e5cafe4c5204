"""Streaming jobs that monitor the landing area and the upstream APIs."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmark.functions.dates import utc_date
from wattmark.ingest.transports import HTTP_OK
from wattmark.operators.joins import join_lookup
from wattmark.operators.sequences import with_sessions
from wattmark.operators.versions import filter_after_watermark
from wattmark.plans.bronze import is_readable, parse_envelopes
from wattmark.plans.entries import parse_mixed_entries
from wattmark.scratch import held
from wattmark.sources.tables import MonthlyTable, Table
from wattmark.streaming.runner import StreamJob

HTTP_TOO_MANY_REQUESTS = 429


def landing_health_job(
    documents: DataFrame,
    health_table: MonthlyTable,
    state_folder: str,
    late_threshold: dt.timedelta = dt.timedelta(hours=1),
) -> StreamJob:
    """Count received, redelivered, unreadable and late documents by feed and landing date.

    A state table holds one narrow row per document and batch. The batch ID is part of its key, so
    a retried batch is not counted as a redelivery.
    """
    state_table = MonthlyTable(
        health_table.spark, f"{state_folder}/arrivals", "landing_date"
    )
    document_cols = ["feed", "landing_date", "doc_id", "is_unreadable", "is_late"]
    delay_micros = F.unix_micros("landed_at") - F.unix_micros("extracted_at")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = parse_envelopes(batch_df).withColumns(
            {
                "landing_date": utc_date("landed_at"),
                "is_unreadable": ~is_readable(),
                "is_late": delay_micros
                > late_threshold // dt.timedelta(microseconds=1),
                "batch_id": F.lit(batch_id).cast("long"),
            }
        )
        with held(
            flagged_df.groupBy(*document_cols, "batch_id").count()
        ) as arrivals_df:
            state_table.append_new(arrivals_df, ["doc_id", "batch_id"])
            months = state_table.months_of(arrivals_df)
        health_table.replace_partitions(
            state_table.read_months(months)
            .groupBy(*document_cols)
            .agg((F.sum("count") - 1).alias("redeliveries"))
            .groupBy("feed", "landing_date")
            .agg(
                F.count("*").alias("document_count"),
                F.sum("redeliveries").alias("redelivered_rows"),
                F.count_if("is_unreadable").alias("unreadable_count"),
                F.count_if("is_late").alias("late_count"),
            )
        )

    return StreamJob(documents, apply_batch)


def freshness_job(documents: DataFrame, freshness_table: Table) -> StreamJob:
    """Track the latest extraction time and latest date with valid data for each zone and feed.

    The state is only two maxima per zone and feed, so it fits in the state store. Each batch
    upserts only the updated series into a table partitioned by zone bucket.
    """
    valid_date = F.when(
        F.col("is_loadable") & F.col("value").isNotNull(), F.col("local_date")
    )
    freshness_df = (
        parse_mixed_entries(parse_envelopes(documents))
        .groupBy("zone_id", "feed")
        .agg(
            F.max("extracted_at").alias("last_extracted_at"),
            F.max(valid_date).alias("data_until"),
        )
    )

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        with held(batch_df) as updates_df:
            freshness_table.upsert(updates_df, ["zone_id", "feed"])

    return StreamJob(freshness_df, apply_batch, output_mode="update")


def with_staleness(freshness_df: DataFrame, max_days_behind: int = 2) -> DataFrame:
    """Add each series' lag in days behind its feed's latest date, and an `is_stale` flag."""
    days_behind = F.datediff("leading_date", "data_until").cast("long")
    is_stale = F.coalesce(days_behind > max_days_behind, F.lit(True))
    latest_dates_df = freshness_df.groupBy("feed").agg(
        F.max("data_until").alias("leading_date")
    )
    return join_lookup(freshness_df, latest_dates_df, ["feed"]).select(
        *freshness_df.columns,
        days_behind.alias("days_behind"),
        is_stale.alias("is_stale"),
    )


def error_bursts(failures: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Sessionise each feed's failed calls into bursts separated by more than `gap`."""
    return (
        with_sessions(failures, ["feed"], "responded_at", gap)
        .groupBy("feed", F.col("session_start").alias("first_failure_at"))
        .agg(
            F.max("responded_at").alias("last_failure_at"),
            F.count("*").alias("failure_count"),
            F.count_distinct("zone_id").alias("zone_count"),
            F.count_if(F.isnull("http_status")).alias("no_answer_count"),
            F.count_if(F.col("http_status") == HTTP_TOO_MANY_REQUESTS).alias(
                "throttled_count"
            ),
        )
    )


def error_burst_job(
    responses: DataFrame,
    bursts_table: Table,
    state_folder: str,
    gap: dt.timedelta = dt.timedelta(minutes=5),
) -> StreamJob:
    """Keep a table of error bursts up to date from the stream of logged API responses.

    A late row can merge two bursts, so each batch reopens those that end at or after its earliest
    failure minus `gap`, and recomputes them from the state table. Older bursts are unchanged.
    """
    state_table = MonthlyTable(
        bursts_table.spark, f"{state_folder}/failures", "response_date"
    )
    failures = responses.filter(~F.col("http_status").eqNullSafe(HTTP_OK)).select(
        "response_id",
        "zone_id",
        "feed",
        "responded_at",
        "http_status",
        utc_date("responded_at").alias("response_date"),
    )

    def recompute_bursts(earliest_micros: int) -> DataFrame:
        existing_df = bursts_table.read()
        cutoff = F.timestamp_micros(
            F.lit(earliest_micros - gap // dt.timedelta(microseconds=1))
        )
        is_closed = F.col("last_failure_at") < cutoff
        recompute_start = F.least(
            F.min(F.when(~is_closed, F.col("first_failure_at"))), cutoff
        )
        (start_date,) = existing_df.agg(utc_date(recompute_start)).first()
        closed_df = existing_df.filter(is_closed)
        watermarks_df = closed_df.groupBy("feed").agg(
            F.max("last_failure_at").alias("watermark")
        )
        recent_df = state_table.read_since(start_date)
        pending_df = filter_after_watermark(
            recent_df, watermarks_df, ["feed"], "responded_at"
        )
        return closed_df.unionByName(error_bursts(pending_df, gap))

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        state_table.append_new(batch_df.distinct(), ["response_id"])
        (earliest_micros,) = batch_df.agg(F.unix_micros(F.min("responded_at"))).first()
        if not bursts_table.exists():
            bursts_table.replace(error_bursts(state_table.read(), gap))
        elif earliest_micros is not None:
            with held(recompute_bursts(earliest_micros)) as bursts_df:
                bursts_table.replace(bursts_df)

    return StreamJob(failures, apply_batch)
