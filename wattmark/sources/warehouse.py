"""The warehouse: one directory and one catalog namespace for each layer.

    bronze  views of the raw documents
    silver  one typed row per business key
    gold    the star schema
    audit   test results, rejected input and load progress

All state is stored in these directories, so a new session can resume where another stopped, with or
without a shared metastore. The catalog only exposes the tables to SQL.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattmark import files
from wattmark.scratch import new_scratch_path
from wattmark.sources.tables import MonthlyTable, Table

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
AUDIT = "audit"
OWN_TABLE_COMMENT = "Published by wattmark"


class Warehouse:
    """A collection of tables under one root directory.

    Args:
        name: The namespace prefix, as in `<name>_gold`. The default is derived from
            the root, so that two warehouses never share a namespace.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.name = (
            name or f"wattmark_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, layer: str, name: str) -> str:
        """Return the path of a table or file in a layer."""
        return f"{self.root}/{layer}/{name}"

    def table(self, layer: str, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a handle to a table in a layer. The table need not exist yet."""
        return Table(self.spark, self.path(layer, name), partition_by)

    def monthly_table(
        self, layer: str, name: str, sort_by: Sequence[str] = ()
    ) -> MonthlyTable:
        """Return a handle to a table partitioned by month of `local_date` and by zone bucket."""
        return MonthlyTable(
            self.spark, self.path(layer, name), sort_by=sort_by, by_zone=True
        )

    def tables(self, layer: str) -> dict[str, Table]:
        """Return this library's fully written tables in a layer, keyed by name, for reading."""
        candidates = {name: self.table(layer, name) for name in self._folders(layer)}
        return {name: table for name, table in candidates.items() if table.exists()}

    def added_tables(self, layer: str) -> dict[str, DataFrame]:
        """Return user-created tables and views in a layer's namespace or directory, keyed by name.

        Raises:
            FileNotFoundError: If a table in the layer is only partially written.
        """
        library_tables = self.tables(layer)
        namespace = f"`{self.name}_{layer}`"
        catalog = self.spark.catalog
        user_tables = {}
        if catalog.databaseExists(namespace):
            for _, name, is_temporary in self.spark.sql(
                f"SHOW TABLES IN {namespace}"
            ).collect():
                full_name = f"{namespace}.`{name}`"
                if is_temporary or name in library_tables:
                    continue
                if catalog.getTable(full_name).description != OWN_TABLE_COMMENT:
                    user_tables[name] = self.spark.table(full_name)
        # Without a shared metastore, tables from earlier sessions are visible only as directories.
        for name in set(self._folders(layer)) - {*library_tables, *user_tables}:
            if not files.exists(self.spark, f"{self.path(layer, name)}/_SUCCESS"):
                raise FileNotFoundError(
                    f"There is no complete table at {self.path(layer, name)}"
                )
            user_tables[name] = self.spark.read.parquet(self.path(layer, name))
        return user_tables

    def namespace(self, layer: str) -> str:
        """Create a layer's namespace if it is missing, and return its name."""
        namespace = f"{self.name}_{layer}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION {{folder}}",
            folder=f"{self.root}/{layer}",
        )
        return namespace

    def publish(self, layer: str) -> None:
        """Register the layer's tables, as currently stored, in its namespace."""
        for name, table in self.tables(layer).items():
            # Disable partition discovery, which would expose the partitions as extra columns.
            using_clause = "parquet OPTIONS (recursiveFileLookup true)"
            self.register(layer, name, table.path, table.schema(), using_clause)

    def register(
        self, layer: str, name: str, path: str, schema: StructType, using_clause: str
    ) -> str:
        """Register `path` as an external table in a layer's namespace and return its full name."""
        full_name = f"`{self.namespace(layer)}`.`{name}`"
        # Dropping an external table clears its schema and partition metadata but keeps its files.
        # A non-external table with this name is not ours, so it is left to fail the CREATE below.
        catalog = self.spark.catalog
        if (
            catalog.tableExists(full_name)
            and catalog.getTable(full_name).tableType == "EXTERNAL"
        ):
            self.spark.sql(f"DROP TABLE {full_name}")
        self.spark.sql(
            f"CREATE TABLE {full_name} ({schema.toNullable().toDDL()}) USING {using_clause} "
            f"COMMENT '{OWN_TABLE_COMMENT}' LOCATION {{folder}}",
            folder=files.qualify_path(self.spark, path),
        )
        return full_name

    def _folders(self, layer: str) -> list[str]:
        names = files.children(self.spark, f"{self.root}/{layer}")
        return [name for name in names if name[0] not in "._"]
