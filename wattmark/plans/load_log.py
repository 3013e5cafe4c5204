"""Sequential delivery loads, with an audit log of what each load ingested, skipped and changed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmark.feeds import FEEDS
from wattmark.operators.joins import join_lookup, union_all
from wattmark.plans.bronze import is_readable, parse_envelopes
from wattmark.plans.silver import SilverTable
from wattmark.scratch import held
from wattmark.session import run_concurrently
from wattmark.sources.landing import LandingArea
from wattmark.sources.tables import Table
from wattmark.sources.warehouse import AUDIT, Warehouse

DOCUMENT_COUNTS = ["new_documents", "skipped_documents", "unreadable_documents"]
CHANGE_KINDS = ("inserted", "replaced")


def count_documents(
    parsed_df: DataFrame, watermarks_df: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Count new, skipped (at or before `watermark`) and unreadable documents per series.

    The input documents must already be deduplicated.
    """
    is_skipped = F.coalesce(F.col("extracted_at") <= F.col("watermark"), F.lit(False))
    conditions = (is_readable() & ~is_skipped, is_skipped, ~is_readable())
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in zip(DOCUMENT_COUNTS, conditions)
    ]
    return (
        join_lookup(parsed_df, watermarks_df, group_cols)
        .groupBy(*group_cols)
        .agg(*counts)
    )


def load_deliveries(landing: LandingArea, warehouse: Warehouse) -> None:
    """Load each unprocessed delivery into silver, using the watermarks from the previous load."""
    silver_tables = [SilverTable(warehouse, feed) for feed in FEEDS]
    for silver in silver_tables:
        silver.check_columns()

    def load_pending_deliveries(silver: SilverTable) -> None:
        for delivery_number in landing.deliveries.unread(silver.delivery_bookmark):
            _load_delivery(
                landing.documents([delivery_number]),
                delivery_number,
                silver,
                _log_table(warehouse, silver.feed.name),
            )
            landing.deliveries.mark_read(silver.delivery_bookmark, delivery_number)

    run_concurrently(
        warehouse.spark,
        [partial(load_pending_deliveries, silver) for silver in silver_tables],
    )


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Read the load log, with one row per delivery, zone and feed that had documents.

    `watermark` holds the value after the load.
    """
    return union_all(_log_table(warehouse, feed.name).read() for feed in FEEDS)


def _log_table(warehouse: Warehouse, feed_name: str) -> Table:
    return warehouse.table(AUDIT, f"{feed_name}_load_log")


def _load_delivery(
    documents_df: DataFrame, delivery_number: int, silver: SilverTable, log_table: Table
) -> None:
    """Load one delivery. The log is written before silver so a retry keeps the original counts."""
    feed_df = parse_envelopes(documents_df.filter(F.col("feed") == silver.feed.name))
    feed_df = feed_df.withColumn("envelope", F.when(~is_readable(), F.col("envelope")))
    with held(feed_df) as parsed_df, silver.pending(parsed_df) as batch_df:
        old_watermarks_df = silver.watermarks()
        timestamps_df = old_watermarks_df.union(
            batch_df.select("zone_id", "extracted_at")
        )
        new_watermarks_df = timestamps_df.groupBy("zone_id").agg(
            F.max("watermark").alias("watermark")
        )
        change_counts_df = (
            silver.changes(batch_df)
            .groupBy("zone_id")
            .agg(
                *(
                    F.count_if(F.col("change_kind") == kind).alias(kind)
                    for kind in CHANGE_KINDS
                )
            )
        )
        log_entries_df = (
            count_documents(parsed_df, old_watermarks_df, ["zone_id"])
            .join(change_counts_df, "zone_id", "left")
            .join(new_watermarks_df, "zone_id", "left")
            .select(
                F.lit(delivery_number).cast("long").alias("delivery_number"),
                "zone_id",
                F.lit(silver.feed.name).alias("feed"),
                *DOCUMENT_COUNTS,
                *(
                    F.coalesce(kind, F.lit(0)).alias(f"{kind}_rows")
                    for kind in CHANGE_KINDS
                ),
                "watermark",
            )
        )
        log_table.append_new(log_entries_df, ["delivery_number", "zone_id"])
        silver.commit(batch_df)
