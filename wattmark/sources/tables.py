"""File-based tables that support overwrite, append and upsert.

A table supports one writer at a time. Every write except a plain `append` is idempotent and can be
retried after a failure.

Large tables are partitioned by month and by zone bucket, so that a batch reads and rewrites only
the affected partitions. The number of buckets is fixed when a table is created, from the
session setting `spark.wattmark.zoneBuckets`, and is stored with the table.
"""

import datetime as dt
import json
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattmark import files
from wattmark.functions.dates import time_bucket
from wattmark.operators.joins import broadcast_if_small, split_near, null_safe_anti_join
from wattmark.operators.periods import filter_period
from wattmark.operators.versions import latest_per_key, upsert
from wattmark.session import run_concurrently, sortable_splits

# Internal partition columns, hidden from readers.
MONTH_PARTITION, ZONE_BUCKET = LAYOUT_COLUMNS = ("partition_month", "zone_bucket")
ZONE_BUCKETS_SETTING = "spark.wattmark.zoneBuckets"
DEFAULT_ZONE_BUCKETS = 4
PARQUET_OPTIONS = {"compression": "zstd"}


class SchemaChangeError(ValueError):
    """Raised when a batch's schema differs from the target table's schema."""

    def __init__(self, changes: Mapping[str, str]):
        self.changes = dict(changes)
        details = "; ".join(
            f"{column} was {change}" for column, change in changes.items()
        )
        super().__init__(f"The batch does not match the stored table: {details}")


def validate_schema(table_schema: StructType, batch_schema: StructType) -> None:
    """Raise if a column was added, removed or changed type. Order and nullability are ignored."""
    table_types, batch_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (table_schema, batch_schema)
    )
    changes = {name: "added" for name in batch_types if name not in table_types}
    for name, dtype in table_types.items():
        if name not in batch_types:
            changes[name] = "removed"
        elif batch_types[name] != dtype:
            changes[name] = f"retyped from {dtype} to {batch_types[name]}"
    if changes:
        raise SchemaChangeError(changes)


class Table:
    """A directory of data files with a sidecar schema file.

    The schema file keeps an empty table readable and avoids a schema inference job. It is absent
    during an overwrite, so a partially written table is never treated as complete.
    """

    file_format = "parquet"
    write_options: Mapping[str, str] = PARQUET_OPTIONS

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._schema_path = f"{path}/_schema.json"

    def exists(self) -> bool:
        """Return whether the table has been fully written."""
        return bool(files.read_text(self.spark, self._schema_path))

    def stored_schema(self) -> StructType:
        """Return the stored schema, including partition columns."""
        schema_json = files.read_text(self.spark, self._schema_path)
        if not schema_json:
            raise FileNotFoundError(f"There is no complete table at {self.path}")
        return StructType.fromJson(json.loads(schema_json))

    def schema(self) -> StructType:
        """Return the schema without the internal partition columns."""
        return StructType(
            [f for f in self.stored_schema() if f.name not in LAYOUT_COLUMNS]
        )

    def zone_buckets(self) -> int:
        """Return the table's number of zone buckets, falling back to the session setting."""
        if self.exists() and ZONE_BUCKET in (schema := self.stored_schema()).names:
            return schema[ZONE_BUCKET].metadata["buckets"]
        return int(self.spark.conf.get(ZONE_BUCKETS_SETTING, str(DEFAULT_ZONE_BUCKETS)))

    def read(self) -> DataFrame:
        """Read the table without the internal partition columns."""
        return self.scan().drop(*LAYOUT_COLUMNS)

    def scan(
        self, paths: Sequence[str] = (), base_path: str | None = None
    ) -> DataFrame:
        """Read the table, or the given `paths` under `base_path`, with all partition columns."""
        reader = self.spark.read.format(self.file_format).schema(self.stored_schema())
        return reader.option("basePath", base_path or self.path).load(
            list(paths) or self.path
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the partition names for `df`. The month and bucket counts bound the result."""
        names_df = self.with_layout(df).select(self._partition_name()).distinct()
        return sorted(name for (name,) in names_df.collect())

    def month_versions(self) -> dict[str, str]:
        """Return a fingerprint per month that changes on every write to it. Opens no files."""
        month = F.regexp_extract("path", f".*/{MONTH_PARTITION}=([^/]+)/", 1)
        # Hashing paths is enough, because Spark includes the write's ID in each file name.
        version = F.hex(F.bit_xor(F.xxhash64("path")))
        return dict(self._listing().groupBy(month).agg(version).collect())

    def read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        """Read only the given partitions."""
        df = self.scan(self._folders_holding(partitions))
        return df.filter(self._partition_name().isin(*partitions)).drop(*LAYOUT_COLUMNS)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read a superset of the stored rows that share a zone and partition with `df`."""
        return self.split_near(self.read_partitions(self.partitions_of(df)), df)[0]

    def split_near(
        self, existing_df: DataFrame, df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split `existing_df` into rows that may match `df` on zone and partition, and the rest."""
        if ZONE_BUCKET not in self.partition_by:
            return existing_df, existing_df.limit(0)
        return split_near(existing_df, df, self._zone_in_partition())

    def read_zones(self, zones: DataFrame) -> DataFrame:
        """Read the rows for the given zones, scanning only their buckets."""
        buckets = [
            bucket
            for (bucket,) in zones.select(self._zone_bucket()).distinct().collect()
        ]
        df = self.scan().filter(F.col(ZONE_BUCKET).isin(*buckets)).drop(*LAYOUT_COLUMNS)
        return df.join(
            broadcast_if_small(zones.select("zone_id").distinct()), "zone_id", "semi"
        )

    def with_layout(self, df: DataFrame) -> DataFrame:
        """Add the internal partition columns."""
        return (
            df.select("*", self._zone_bucket())
            if ZONE_BUCKET in self.partition_by
            else df
        )

    def replace(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the whole table with `df`, which must not be read from this table.

        Set `clustered` to skip the rebalance if `df` is already clustered by partition.
        """
        df = self._laid_out(df, clustered)
        self._writer(df).save(mode="overwrite", partitionOverwriteMode="static")
        files.write_text(self.spark, self._schema_path, df.schema.json())

    def append(self, df: DataFrame, clustered: bool = False) -> None:
        """Append rows, creating the table if it is missing. See `replace` for `clustered`."""
        self.create_if_missing(df)
        self._writer(self._checked(df, clustered)).save(mode="append")

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table. Key comparison is null-safe."""
        if self.exists():
            df = null_safe_anti_join(df, self._near(df), keys)
        self.append(df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`.

        `df` may be read from this table, provided that `recover` ran before the read. If it
        includes `MONTH_PARTITION`, it is treated as clustered by partition (see `replace`).
        """
        df, clustered = df.drop(*LAYOUT_COLUMNS), MONTH_PARTITION in df.columns
        self.create_if_missing(df)
        self.recover()
        self._overwrite_partitions(df, clustered=clustered)

    def upsert(
        self, batch_df: DataFrame, keys: Sequence[str], version_cols: Sequence[str] = ()
    ) -> None:
        """Upsert a batch into the table by key. The key must determine a row's partition.

        Without `version_cols`, the batch must have one row per key, which always replaces the
        existing row. With them, the highest version of each key is kept, whether existing or new.
        The batch is read more than once, so materialise it first if it is expensive to compute.
        Existing rows of other zones are not shuffled.

        Raises:
            SchemaChangeError: If the batch's schema differs. Raised before anything is written.
        """
        self.create_if_missing(batch_df)
        validate_schema(self.schema(), batch_df.schema)
        self.recover()
        if affected_partitions := self.partitions_of(batch_df):
            candidates_df, unchanged_df = self.split_near(
                self.read_partitions(affected_partitions), batch_df
            )
            candidates_df, batch_df, unchanged_df = map(
                self.with_layout, (candidates_df, batch_df, unchanged_df)
            )
            partition_cols = (
                self.partition_by if MONTH_PARTITION in self.partition_by else ()
            )
            self.replace_partitions(
                upsert(
                    candidates_df, batch_df, keys, version_cols, partition_cols
                ).unionByName(unchanged_df)
            )

    def compact(self, keys: Sequence[str], version_cols: Sequence[str]) -> None:
        """Rewrite partitions that have files from multiple writes, keeping the latest row per key.

        The key must determine a row's partition. No other partitions are read.
        """
        self.recover()
        partition_pattern = "/".join(f"{name}=[^/]+" for name in self.partition_by)
        # Each file name contains the ID of the write that produced it.
        pattern = rf"/({partition_pattern})/part-\d+-([0-9a-f-]{{36}})[^/]*$"
        partition, write_id = (
            F.regexp_extract("path", pattern, group) for group in (1, 2)
        )
        write_counts = (
            self._listing()
            .groupBy(partition)
            .agg(F.count_distinct(write_id).alias("writes"))
        )
        if fragmented_partitions := [
            name for name, _ in write_counts.filter("writes > 1").collect()
        ]:
            latest_df = latest_per_key(
                self.read_partitions(fragmented_partitions), keys, version_cols
            )
            self._overwrite_partitions(latest_df)

    def recover(self) -> None:
        """Complete a `replace_partitions` whose application crashed during the commit.

        Spark writes the new partitions to a staging directory, then deletes each old partition and
        moves the new one into place. A crash between those two steps leaves a partition's only
        copy in the staging directory, so this method writes it back to the table.
        """
        for name in files.children(self.spark, self.path):
            if not name.startswith(".spark-staging-"):
                continue
            staging_dir = f"{self.path}/{name}"
            staged_names = files.children(self.spark, staging_dir)
            partition_paths = [
                f"{staging_dir}/{child}" for child in staged_names if "=" in child
            ]
            if (
                partition_paths
                and "_SUCCESS" in staged_names
                and "_RECOVERED" not in staged_names
            ):
                self._overwrite_partitions(self.scan(partition_paths, staging_dir))
                files.write_text(self.spark, f"{staging_dir}/_RECOVERED", "")

    def create_if_missing(self, df: DataFrame) -> None:
        """Create an empty table with the schema of `df` if the table does not exist."""
        if not self.exists():
            files.write_text(
                self.spark, self._schema_path, self.with_layout(df).schema.json()
            )

    def _overwrite_partitions(
        self,
        df: DataFrame,
        unchanged_df: DataFrame | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite partitions. `unchanged_df` is read from this table, so it needs no shuffle."""
        df = self._checked(df, clustered)
        if unchanged_df is not None:
            df = df.unionByName(self.with_layout(unchanged_df))
        with sortable_splits(self.spark):
            self._writer(df).save(mode="overwrite", partitionOverwriteMode="dynamic")

    def _listing(self) -> DataFrame:
        """List the `path` of each data file."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return files_df.select("path")

    def _checked(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        df = self._laid_out(df, clustered)
        validate_schema(self.stored_schema(), df.schema)
        return df

    def _near(self, df: DataFrame) -> DataFrame:
        """Read the stored rows that could share a key with `df`."""
        return self.read()

    def _folders_holding(self, partitions: Sequence[str]) -> list[str]:
        """Return the directories to scan for the partitions; empty means the whole table."""
        return []

    def _partition_name(self) -> Column:
        parts = (
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in self.partition_by
        )
        return F.concat_ws("/", *parts)

    def _zone_bucket(self) -> Column:
        num_buckets = self.zone_buckets()
        bucket = F.pmod(
            F.xxhash64(F.col("zone_id").cast("long")), F.lit(num_buckets)
        ).cast("int")
        return bucket.alias(ZONE_BUCKET, metadata={"buckets": num_buckets})

    def _zone_in_partition(self) -> list[Column]:
        return [F.col("zone_id").cast("long")]

    def _laid_out(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        df = self.with_layout(df)
        if clustered or not self.partition_by:
            return df
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        return df.hint("rebalance", *self.partition_by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format).partitionBy(*self.partition_by)
        return writer.options(path=self.path, **self.write_options)


class MonthlyTable(Table):
    """A table partitioned by the month of a date column and, if `by_zone`, by zone bucket.

    The date must be part of the table's key, or determined by it. Each file is sorted by `sort_by`,
    which enables data skipping for filters on the first sort column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_col: str = "local_date",
        sort_by: Sequence[str] = (),
        by_zone: bool = False,
    ):
        super().__init__(spark, path, LAYOUT_COLUMNS if by_zone else [MONTH_PARTITION])
        self.date = date_col
        self.sort_by = sort_by

    def months_of(self, df: DataFrame) -> list[dt.date]:
        """Collect the month start dates in `df`. The result is small: one value per month."""
        months_df = df.select(time_bucket(self.date, "month")).distinct()
        return [month for (month,) in months_df.collect()]

    def read_months(self, months: Sequence[dt.date]) -> DataFrame:
        """Read the given months, pruning all other partitions."""
        month_filter = F.col(MONTH_PARTITION).isin(
            [month.isoformat() for month in months]
        )
        return self.scan().filter(month_filter).drop(*LAYOUT_COLUMNS)

    def read_since(self, start_date: dt.date) -> DataFrame:
        """Read the rows on or after `start_date`, pruning earlier partitions."""
        recent_df = filter_period(
            self.scan(), start_date, None, self.date, MONTH_PARTITION
        )
        return recent_df.drop(*LAYOUT_COLUMNS)

    def with_layout(self, df: DataFrame) -> DataFrame:
        month = time_bucket(self.date, "month")
        return super().with_layout(df.withColumn(MONTH_PARTITION, month))

    def replace_zone_months(self, zone_months: DataFrame, df: DataFrame) -> None:
        """Overwrite the given (zone_id, month_start) pairs with `df`, clearing any it omits."""
        self.recover()
        keys_df = zone_months.select("zone_id", "month_start")
        month_starts_df = keys_df.withColumnRenamed("month_start", self.date)
        affected_partitions = self.partitions_of(month_starts_df)
        if not affected_partitions:
            return
        candidates_df, unchanged_df = self.split_near(
            self.read_partitions(affected_partitions), month_starts_df
        )
        unmatched_df = candidates_df.withColumn(
            "month_start", time_bucket(self.date, "month")
        )
        unmatched_df = unmatched_df.join(keys_df, keys_df.columns, "left_anti").select(
            candidates_df.columns
        )
        merged_df = unmatched_df.unionByName(df)
        empty_partitions = set(affected_partitions) - set(
            self.partitions_of(merged_df.unionByName(unchanged_df))
        )
        self._overwrite_partitions(merged_df, unchanged_df)
        # Dynamic partition overwrite skips partitions with no rows, so clear those explicitly.
        empty_df = self.spark.createDataFrame([], self.schema()).limit(0)
        run_concurrently(
            self.spark,
            [
                partial(empty_df.write.parquet, f"{self.path}/{name}", "overwrite")
                for name in empty_partitions
            ],
        )

    def _near(self, df: DataFrame) -> DataFrame:
        return self.read_partitions(self.partitions_of(df))

    def _folders_holding(self, partitions: Sequence[str]) -> list[str]:
        month_dirs = {name.partition("/")[0] for name in partitions}
        return [
            f"{self.path}/{name}"
            for name in files.children(self.spark, self.path)
            if name in month_dirs
        ]

    def _zone_in_partition(self) -> list[Column]:
        return [*super()._zone_in_partition(), time_bucket(self.date, "month")]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(
            df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        )
