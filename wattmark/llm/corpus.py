"""Read corpus tables and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from wattmark.session import apply_tuning
from wattmark.sources.inputs import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return (
        apply_tuning(spark).read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    )


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR.

    Only the driver reads the file. Tasks receive its contents.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
