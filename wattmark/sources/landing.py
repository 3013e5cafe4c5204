"""The raw landing area, which stores documents as JSON text until they are loaded.

A document is one zone's envelope `{"extracted_at", "source", "payload"}` for one feed and month.
One file per document would mean billions of small files, so documents are stored as gzipped JSON
Lines, partitioned by feed and month. Each line holds the document's version key and its envelope as
raw text, unchanged even if it is malformed. The landing area has three parts:

    deliveries  deduplicated documents, each in its first delivery; read by loads and streams
    manifests   the version keys in each delivery, used to detect duplicate documents
    current     the latest document for each zone, feed and month, partitioned by zone bucket
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmark.operators.joins import split_near, null_safe_anti_join
from wattmark.operators.versions import latest_per_key
from wattmark.session import sortable_splits
from wattmark.sources.journal import BATCH_NUMBER, Journal
from wattmark.sources.tables import ZONE_BUCKET, Table

# Delivered documents have a doc_id; documents extracted by this pipeline have a run_id.
DOCUMENT_COLUMNS = {
    "doc_id": "long",
    "run_id": "long",
    "zone_id": "long",
    "landed_at": "timestamp_ltz",
    "envelope": "string",
    "feed": "string",
    "month_label": "string",
}
DOCUMENT_KEY = ["zone_id", "feed", "month_label"]
ARRIVAL_ORDER = ["landed_at", "doc_id", "run_id"]
DOCUMENT_VERSION_KEY = [*DOCUMENT_KEY, *ARRIVAL_ORDER]
PARTITION_COLUMNS = ["feed", "month_label"]


class _JsonTable(Table):
    file_format = "json"
    write_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "compression": "gzip",
    }


class _DeliveryTable(_JsonTable):
    """A JSON table written without rebalancing, because envelopes are expensive to shuffle."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, PARTITION_COLUMNS)

    def _laid_out(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        return df


class LandingArea:
    """Storage for raw documents under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = root
        self.deliveries = Journal(spark, f"{root}/deliveries", _DeliveryTable)
        self.current = _JsonTable(
            spark, f"{root}/current", [*PARTITION_COLUMNS, ZONE_BUCKET]
        )
        self._manifests = Table(spark, f"{root}/manifests", ["month_label"])

    def archive(self, documents: DataFrame, stored: bool = False) -> int:
        """Append new, deduplicated documents as a delivery and return its batch number.

        Set `stored` if the documents are backed by files and can be read twice. The first delivery
        then finds duplicate keys up front, to avoid shuffling the envelopes of unique documents.
        """
        new_df = _cast_to_landing_schema(documents)
        if self.deliveries.last():
            new_df = null_safe_anti_join(
                new_df, self._delivered_beside(new_df), DOCUMENT_VERSION_KEY
            )
        elif stored:
            duplicate_keys = (
                new_df.groupBy(DOCUMENT_VERSION_KEY).count().filter("count > 1")
            )
            duplicates_df, unique_df = split_near(
                new_df, duplicate_keys, DOCUMENT_VERSION_KEY
            )
            with sortable_splits(self.spark):
                return self.deliveries.add(
                    unique_df.unionByName(
                        duplicates_df.dropDuplicates(DOCUMENT_VERSION_KEY)
                    )
                )
        return self.deliveries.add(new_df.dropDuplicates(DOCUMENT_VERSION_KEY))

    def land(self, documents: DataFrame) -> int:
        """Archive a delivery, upsert it into `current` and return its batch number.

        The latest document per zone, feed and month is kept, even if it is malformed. Only the
        affected partitions are rewritten.
        """
        batch_number = self.archive(documents)
        bookmark_path = f"{self.path}/_current_until"
        candidates_df = self.deliveries.scan(
            self.deliveries.unread(bookmark_path)
        ).drop(BATCH_NUMBER)
        if self.current.exists():
            self.current.recover()
            existing_df = self.current.read_partitions(
                self.current.partitions_of(candidates_df)
            )
            candidates_df = candidates_df.unionByName(existing_df)
        self.current.replace_partitions(
            latest_per_key(candidates_df, DOCUMENT_KEY, ARRIVAL_ORDER)
        )
        self.deliveries.mark_read(bookmark_path, batch_number)
        return batch_number

    def read(self) -> DataFrame:
        """Read the current document for each zone, feed and month."""
        return self.current.read()

    def documents(self, batch_numbers: Sequence[int] | None = None) -> DataFrame:
        """Read documents from the given deliveries (default: all), adding `source_file`."""
        documents_df = self.deliveries.scan(batch_numbers)
        return documents_df.withColumn("source_file", F.col("_metadata.file_path"))

    def stream(self, files_per_batch: int = 1000) -> DataFrame:
        """Stream the delivered documents. Delivery files are immutable, so none are missed."""
        reader = self.spark.readStream.schema(self.deliveries.scan().schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).json(
            self.deliveries.path
        )

    def _delivered_beside(self, documents: DataFrame) -> DataFrame:
        """Update the manifests and return the keys already delivered for the same months."""
        bookmark_path = f"{self.path}/_manifests_until"
        if batch_numbers := self.deliveries.unread(bookmark_path):
            self._manifests.append(
                self.deliveries.scan(batch_numbers).select(DOCUMENT_VERSION_KEY)
            )
            self.deliveries.mark_read(bookmark_path, batch_numbers[-1])
        return self._manifests.read_partitions(self._manifests.partitions_of(documents))


def read_envelope_files(
    spark: SparkSession, folder: str, zone_id: int, feed: str
) -> DataFrame:
    """Read documents for one zone and feed from `<YYYY-MM>.json` files, one envelope per file.

    Use this to import the output of a single-zone extractor into a landing area.
    """
    raw_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    return raw_df.select(
        F.lit(zone_id).cast("long").alias("zone_id"),
        F.lit(feed).alias("feed"),
        F.substring_index("_metadata.file_name", ".", 1).alias("month_label"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("envelope"),
    )


def _cast_to_landing_schema(documents: DataFrame) -> DataFrame:
    missing_columns = {
        name: F.lit(None)
        for name in ("doc_id", "run_id")
        if name not in documents.columns
    }
    filled_df = documents.withColumns(
        {**missing_columns, "envelope": F.coalesce("envelope", F.lit(""))}
    )
    return filled_df.select(
        *(F.col(name).cast(dtype) for name, dtype in DOCUMENT_COLUMNS.items())
    )
