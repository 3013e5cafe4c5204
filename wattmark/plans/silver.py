"""Silver layer: one typed row per business key, loaded incrementally from raw documents."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattmark import files
from wattmark.feeds import FEEDS, ZONE_DAY, Feed, Readings
from wattmark.functions.dates import time_bucket
from wattmark.operators.joins import broadcast_if_small, union_all
from wattmark.operators.versions import filter_after_watermark
from wattmark.plans.bronze import parse_envelopes
from wattmark.plans.entries import (
    ENTRY_POSITION_COLUMNS,
    ENTRY_VERSION,
    REJECT_KEY,
    clustered_current,
    decode,
)
from wattmark.scratch import held
from wattmark.session import run_concurrently
from wattmark.sources.inputs import SCHEMAS
from wattmark.sources.journal import Journal
from wattmark.sources.landing import LandingArea
from wattmark.sources.tables import PARQUET_OPTIONS, validate_schema
from wattmark.sources.warehouse import AUDIT, SILVER, Warehouse

logger = logging.getLogger(__name__)

# Identify the source of each row. All three are null for rows seeded from a history table.
LINEAGE_COLUMNS = {"doc_id": "long", "month_label": "string", "position": "int"}


class SilverTable:
    """A feed's silver table, together with its rejected records and load state.

    A zone's watermark is its latest loaded extraction timestamp. Watermarks are stored in a
    separate table and advance only after an upsert completes. If they were derived from the data,
    a load that failed between two monthly partitions would skip its remaining documents on retry.

    `touched` logs the zones and months affected by each upsert, and `gold_bookmark` tracks the gold
    layer's offset in that log. An empty bookmark means that gold needs a full rebuild.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self.spark = warehouse.spark
        self.feed = feed
        self.table = warehouse.monthly_table(SILVER, feed.name, sort_by=ZONE_DAY)
        self.rejects = warehouse.table(AUDIT, f"{feed.name}_rejects", ["reason"])
        # Using a single partition lets this table be safely overwritten by a query that reads it.
        self._watermarks = warehouse.table(AUDIT, f"{feed.name}_watermarks", ["feed"])
        progress_dir = warehouse.path(AUDIT, f"_progress/{feed.name}")
        self.touched = Journal(self.spark, f"{progress_dir}/touched")
        self.delivery_bookmark = f"{progress_dir}/deliveries_loaded"
        self.gold_bookmark = f"{progress_dir}/touched_in_gold"

    def is_started(self) -> bool:
        """Return whether the table has been initialized by a completed seed or load."""
        return self.table.exists() and self._watermarks.exists()

    def check_columns(self) -> None:
        """Raise `SchemaChangeError` if the table's schema differs from the expected load schema."""
        if self.table.exists():
            history_schema = StructType.fromDDL(SCHEMAS[f"{self.feed.name}_history"])
            lineage_schema = StructType.fromDDL(
                ", ".join(map(" ".join, LINEAGE_COLUMNS.items()))
            )
            expected_schema = StructType(
                [*(history_schema[name] for name in self.feed.columns), *lineage_schema]
            )
            validate_schema(self.table.schema(), expected_schema)

    def read(self) -> DataFrame:
        """Read the table without its lineage columns."""
        return self.table.read().select(*self.feed.columns)

    def watermarks(self) -> DataFrame:
        """Return the `watermark` of each zone that has been loaded."""
        if not self._watermarks.exists():
            return self.spark.createDataFrame(
                [], "zone_id long, watermark timestamp"
            ).limit(0)
        self._watermarks.recover()
        return self._watermarks.read().select("zone_id", "watermark")

    def seed(self, readings: DataFrame, clustered: bool = False) -> None:
        """Overwrite the table with readings that are already deduplicated by key."""
        null_lineage = [
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in LINEAGE_COLUMNS.items()
        ]
        self._replace(
            readings.select(*self.feed.columns, *null_lineage), clustered=clustered
        )

    def seed_from_history(self, history: DataFrame) -> None:
        """Overwrite the table from a history table, deduplicating and clustering in one shuffle."""
        layout_df = self.table.with_layout(history)
        self.seed(
            clustered_current(layout_df, self.feed, self.table.partition_by),
            clustered=True,
        )

    def rebuild(self, documents: DataFrame) -> None:
        """Fully rebuild the table from raw documents."""
        with held(decode(self._opened(documents), self.feed)) as decoded_df:
            self._replace(
                self._usable(decoded_df), partial(self._set_aside, decoded_df)
            )

    def load(self, documents: DataFrame) -> None:
        """Upsert the documents that were extracted after their zone's watermark."""
        with self.pending(documents) as batch:
            self.commit(batch)

    def load_landed(self, landing: LandingArea, rebuild: bool = False) -> None:
        """Run an incremental load or a full rebuild from a landing area.

        Watermarks never decrease, so deliveries that were already processed contain no new data and
        an incremental load skips them. A daily run therefore scales with that day's documents.
        """
        deliveries = landing.deliveries
        if rebuild or not self.table.exists():
            batch_numbers = deliveries.numbers()
            self.rebuild(landing.documents(batch_numbers))
        elif batch_numbers := deliveries.unread(self.delivery_bookmark):
            self.load(landing.documents(batch_numbers))
        if batch_numbers:
            deliveries.mark_read(self.delivery_bookmark, batch_numbers[-1])

    def pending(self, documents: DataFrame) -> AbstractContextManager[DataFrame]:
        """Return a context manager that stages the batch `load` would upsert and writes rejects.

        Accepts either raw or already parsed documents.
        """
        self.check_columns()
        bronze_df = self._opened(documents)
        if self._watermarks.exists():
            watermarks = broadcast_if_small(self.watermarks())
            bronze_df = filter_after_watermark(
                bronze_df, watermarks, ["zone_id"], "extracted_at"
            )
        return self._decoded(bronze_df)

    def commit(self, batch: DataFrame, version_cols: Sequence[str] = ()) -> None:
        """Upsert a pending batch and log the affected zones and months, then advance watermarks."""
        month_start = time_bucket("local_date", "month").alias("month_start")
        run_concurrently(
            self.spark,
            [
                partial(self.table.upsert, batch, self.feed.keys, version_cols),
                partial(
                    self.touched.add, batch.select("zone_id", month_start).distinct()
                ),
            ],
        )
        self._advance_watermarks(batch)

    def changes(self, batch: DataFrame) -> DataFrame:
        """Return a pending batch's keys, with `change_kind` set to `inserted` or `replaced`."""
        keys = list(self.feed.keys)
        self.table.create_if_missing(batch)
        existing_df = self.table.read_near(batch)
        matched_keys = existing_df.join(batch, keys, "left_semi").select(
            *keys, F.lit(True).alias("known")
        )
        change_kind = F.when(F.col("known"), "replaced").otherwise("inserted")
        return batch.join(matched_keys, keys, "left").select(
            *keys, change_kind.alias("change_kind")
        )

    def merge(self, documents: DataFrame) -> None:
        """Upsert documents regardless of watermark, keeping the latest extraction for each key.

        The merge is idempotent and does not depend on how the documents are ordered or batched.
        """
        self.check_columns()
        with self._decoded(self._opened(documents)) as batch:
            self.commit(batch, ENTRY_VERSION)

    def _opened(self, documents: DataFrame) -> DataFrame:
        feed_df = documents.filter(F.col("feed") == self.feed.name)
        return feed_df if "defect" in feed_df.columns else parse_envelopes(feed_df)

    @contextmanager
    def _decoded(self, bronze_df: DataFrame) -> Iterator[DataFrame]:
        """Decode the documents once, write the rejects, and yield the latest valid entries."""
        with held(decode(bronze_df, self.feed), **PARQUET_OPTIONS) as decoded_df:
            self._set_aside(decoded_df)
            yield self._usable(decoded_df)

    def _set_aside(self, decoded_df: DataFrame) -> None:
        series_name = F.when(F.isnotnull("position"), self.feed.series_name()).alias(
            "series_name"
        )
        rejected_df = decoded_df.dropna(subset=["reason"]).select(
            *REJECT_KEY,
            "reason",
            *ENTRY_POSITION_COLUMNS,
            series_name,
            "local_date",
            "content",
        )
        self.rejects.append_new(rejected_df, REJECT_KEY)

    def _usable(self, decoded_df: DataFrame) -> DataFrame:
        return decoded_df.filter(F.isnull("reason")).select(
            *self.feed.columns, *LINEAGE_COLUMNS
        )

    def _replace(
        self,
        df: DataFrame,
        *concurrent_steps: Callable[[], None],
        clustered: bool = False,
    ) -> None:
        # Reset the load state first, so a failure midway reprocesses documents instead of losing them.
        for bookmark in (self.delivery_bookmark, self.gold_bookmark):
            files.write_text(self.spark, bookmark, "")
        if self._watermarks.exists():
            self._watermarks.replace(self._latest(df.filter(F.lit(False))))
        run_concurrently(
            self.spark, [partial(self.table.replace, df, clustered), *concurrent_steps]
        )
        self._watermarks.replace(self._latest(self.table.read()))

    def _advance_watermarks(self, batch: DataFrame) -> None:
        extraction_times = batch.select("zone_id", "extracted_at")
        if self._watermarks.exists():
            extraction_times = extraction_times.union(self.watermarks())
        self._watermarks.replace_partitions(self._latest(extraction_times))

    def _latest(self, df: DataFrame) -> DataFrame:
        watermarks = df.groupBy("zone_id").agg(F.max("extracted_at").alias("watermark"))
        return watermarks.withColumn("feed", F.lit(self.feed.name))


def read_silver(warehouse: Warehouse) -> Readings:
    """Read the silver tables of all feeds."""
    return Readings(*(SilverTable(warehouse, feed).read() for feed in FEEDS))


def read_rejects(warehouse: Warehouse) -> DataFrame:
    """Return one row per rejected document or entry, with its `feed` and `reason`."""
    return union_all(
        SilverTable(warehouse, feed).rejects.read().withColumn("feed", F.lit(feed.name))
        for feed in FEEDS
    )


def report_rejects(warehouse: Warehouse) -> tuple[int, int]:
    """Return the counts of rejected documents and entries, logging a warning if there are any."""
    counts = read_rejects(warehouse).agg(
        F.count_if(F.isnull("position")), F.count("position")
    )
    doc_count, entry_count = counts.first()
    if doc_count or entry_count:
        logger.warning(
            "%d documents and %d entries have been set aside", doc_count, entry_count
        )
    return doc_count, entry_count
