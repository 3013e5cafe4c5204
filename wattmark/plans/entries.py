"""Parse documents into typed entries, and deduplicate entries and histories to current rows."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmark.feeds import FEEDS, ZONE_DAY, Feed, Readings
from wattmark.functions.dates import local_date
from wattmark.functions.energy import is_subtotal
from wattmark.functions.json_values import json_to_double
from wattmark.operators.versions import clustered_latest, latest_per_key
from wattmark.plans.bronze import is_readable
from wattmark.session import run_concurrently
from wattmark.sources.inputs import read_histories, read_history

# Version columns for deduplication: the row that sorts highest for a key is the current one.
READING_VERSION = ["extracted_at", "reading_id"]
ENTRY_VERSION = ["extracted_at", "doc_id", "month_label", "position"]
# Uniquely identifies a rejected document or entry within a feed.
REJECT_KEY = ["zone_id", "month_label", "doc_id", "landed_at", "position"]
ENTRY_POSITION_COLUMNS = ["list_index", "entry_index"]


def current_rows(history: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest row per key, excluding subtotals and rows with incomplete keys."""
    return latest_per_key(
        history.filter(feed.is_loadable()), feed.keys, READING_VERSION
    )


def clustered_current(
    history: DataFrame, feed: Feed, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the same rows as `current_rows`, clustered by zone using `clustered_latest`."""
    # Shuffle data compresses best when the columns that vary between rows are adjacent.
    shared_cols = [*partition_cols, *ZONE_DAY, "extracted_at"]
    varying_cols = [*feed.measures, "reading_id"]
    other_cols = [
        name for name in history.columns if name not in shared_cols + varying_cols
    ]
    loadable_df = history.filter(feed.is_loadable()).select(
        *shared_cols, *varying_cols, *other_cols
    )
    return clustered_latest(
        loadable_df, feed.keys, READING_VERSION, partition_cols
    ).select(history.columns)


def read_current(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read one feed's current rows from its history in an input folder."""
    return current_rows(read_history(spark, folder, feed), feed)


def read_all_current(spark: SparkSession, folder: str) -> Readings:
    """Read every feed's current rows from the histories in an input folder."""
    return read_histories(spark, folder).map(current_rows)


def read_clustered(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read one feed's current rows from its history in an input folder, clustered by zone."""
    return clustered_current(read_history(spark, folder, feed), feed)


def read_all_clustered(spark: SparkSession, folder: str) -> Readings:
    """Read every feed's current rows from the histories in an input folder, clustered by zone."""
    steps = [partial(read_clustered, spark, folder, feed) for feed in FEEDS]
    return Readings(*run_concurrently(spark, steps))


def entry_list(feeds: Sequence[Feed] = FEEDS) -> Column:
    """Return a parsed document's entry array, or null if it is unreadable or not from `feeds`."""
    return F.when(
        is_readable(), _case_by_feed(feeds, lambda feed: feed.flatten(F.col("payload")))
    )


def explode_entries(bronze_df: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Explode documents into one row per `entry`, with its `position` and `local_date`.

    A document without entries yields one row with all three columns null. The envelope is retained
    only for unreadable documents, to avoid duplicating its text for every entry.
    """
    return (
        bronze_df.withColumn("envelope", F.when(~is_readable(), F.col("envelope")))
        .select("*", F.posexplode_outer(entry_list(feeds)).alias("position", "entry"))
        .drop("payload")
        .withColumn("local_date", local_date("entry.day"))
    )


def parse_feed_entries(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Explode one feed's documents and parse each entry into the feed's typed columns."""
    field_mapping = {
        feed.series: "entry.series_name",
        feed.series_class: "entry.series_class",
    }
    return explode_entries(bronze_df, [feed]).withColumns(
        {column: F.col(field) for column, field in field_mapping.items() if column}
        | {
            measure: json_to_double(_raw_measure(feed, measure))
            for measure in feed.measures
        }
    )


def decode(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Decode one feed's documents into current entries and rejected records in a single pass.

    Current entries have a null `reason`. Unreadable documents and entries missing a date or name
    appear once each, with a `reason`, their raw text as `content` and their position in the
    document. Subtotals are always dropped, even if they are invalid.
    """
    entry_error = F.when(F.isnull("local_date"), "bad_date").when(
        feed.series_name().isNull(), "no_name"
    )
    reason = F.coalesce("defect", F.when(F.col("position").isNotNull(), entry_error))
    is_rejected = F.col("reason").isNotNull()
    content = F.when(is_rejected, F.coalesce(F.to_json("entry"), "envelope")).alias(
        "content"
    )
    position_cols = [
        F.when(is_rejected, F.col("entry")[name]).alias(name)
        for name in ENTRY_POSITION_COLUMNS
    ]
    entries_df = (
        parse_feed_entries(bronze_df, feed)
        .withColumn("reason", reason)
        .filter(is_rejected & ~feed.in_subtotal() | feed.is_loadable())
        .select(
            *feed.keys,
            *feed.values,
            *ENTRY_VERSION,
            "landed_at",
            "reason",
            content,
            *position_cols
        )
    )
    reject_key = F.when(is_rejected, F.struct(*REJECT_KEY))
    return latest_per_key(entries_df, [*feed.keys, reject_key], ENTRY_VERSION)


def parse_mixed_entries(bronze_df: DataFrame) -> DataFrame:
    """Explode and parse the documents of all feeds in a single pass.

    Adds `series_name`, the feed's main measure as `value`, and `is_loadable`, which is false for
    subtotals, incomplete keys and the placeholder row of a document without entries.
    """
    series_name = F.col("entry.series_name")
    is_subtotal_row = _case_by_feed(
        FEEDS, lambda feed: F.lit(feed.has_subtotals)
    ) & is_subtotal(series_name)
    main_measure = _case_by_feed(
        FEEDS, lambda feed: _raw_measure(feed, feed.main_measure)
    )
    return explode_entries(bronze_df).withColumns(
        {
            "series_name": series_name,
            "value": json_to_double(main_measure),
            "is_loadable": F.col("local_date").isNotNull()
            & series_name.isNotNull()
            & ~is_subtotal_row,
        }
    )


def _raw_measure(feed: Feed, measure: str) -> Column:
    return F.col("entry.measures")[feed.measures.index(measure)]


def _case_by_feed(
    feeds: Sequence[Feed], build_expr: Callable[[Feed], Column]
) -> Column:
    return F.coalesce(
        *(F.when(F.col("feed") == feed.name, build_expr(feed)) for feed in feeds)
    )
