"""An append-only log of numbered batches, with bookmarks that track each consumer's offset."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wattmark import files
from wattmark.sources.tables import Table

BATCH_NUMBER = "batch_number"


class Journal:
    """A log that stores each batch as an immutable table at `<path>/batch_number=<n>`.

    An interrupted write leaves its batch incomplete, and that batch number is never reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_factory: Callable[[SparkSession, str], Table] = Table,
    ):
        self.spark = spark
        self.path = path
        self._table = table_factory

    def batch(self, batch_number: int) -> Table:
        """Return the table for the given batch."""
        return self._table(self.spark, f"{self.path}/{BATCH_NUMBER}={batch_number}")

    def numbers(self, after: int = 0) -> list[int]:
        """Return the completed batch numbers greater than `after`, in ascending order."""
        return [n for n in self._begun() if n > after and self.batch(n).exists()]

    def last(self) -> int:
        """Return the latest completed batch number, or 0 if there is none."""
        return next((n for n in reversed(self._begun()) if self.batch(n).exists()), 0)

    def incomplete(self) -> list[int]:
        """Return the numbers of batches that were started but not completed."""
        return [n for n in self._begun() if not self.batch(n).exists()]

    def add(self, df: DataFrame) -> int:
        """Append a batch, which may be empty, and return its number."""
        if not self._identity():
            files.write_text(self.spark, f"{self.path}/_identity", uuid.uuid4().hex)
        batch_number = max(self._begun(), default=0) + 1
        self.batch(batch_number).replace(df)
        return batch_number

    def scan(self, batch_numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all completed ones) with a `batch_number` column."""
        batches = [
            self.batch(n)
            for n in (self.numbers() if batch_numbers is None else batch_numbers)
        ]
        if not batches:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        schema = batches[0].stored_schema().add(BATCH_NUMBER, "long")
        reader = self.spark.read.format(batches[0].file_format).schema(schema)
        return reader.option("basePath", self.path).load(
            [batch.path for batch in batches]
        )

    def unread(self, bookmark_path: str) -> list[int]:
        """Return batch numbers after the bookmark, or all if it is empty or from another journal."""
        journal_id, _, offset = files.read_text(self.spark, bookmark_path).partition(
            " "
        )
        return self.numbers(
            int(offset) if offset and journal_id == self._identity() else 0
        )

    def mark_read(self, bookmark_path: str, batch_number: int) -> None:
        """Record `batch_number` in the bookmark as the last processed batch."""
        files.write_text(
            self.spark, bookmark_path, f"{self._identity()} {batch_number}"
        )

    def _identity(self) -> str:
        return files.read_text(self.spark, f"{self.path}/_identity")

    def _begun(self) -> list[int]:
        name_parts = [
            name.partition("=") for name in files.children(self.spark, self.path)
        ]
        return sorted(int(value) for key, _, value in name_parts if key == BATCH_NUMBER)
