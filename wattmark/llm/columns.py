"""Column helpers shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_join_key() -> Column:
    """Return the join key for per-text results, which tolerates null and duplicate IDs."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the array [0, ..., count - 1], or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array()
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten an expensive struct expression into columns, replacing any with the same name.

    The struct is wrapped in `explode` so that pushed-down filters cannot evaluate it again.
    """
    temp_col = unique_column_name(df, "fields")
    exploded = df.withColumn(temp_col, F.explode(F.array(struct)))
    fields = exploded.schema[temp_col].dataType.names
    return exploded.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_joined_fields(
    docs: DataFrame, text_results: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join `text_results` on its `key` and add the fields of `build_fields(row)` as columns.

    `row` is the matching result as a struct, or null if the document has no match.
    """
    temp_col = unique_column_name(docs, "joined")
    joined = docs.join(
        text_results.select(F.struct("*").alias(temp_col)),
        text_join_key() == F.col(temp_col).key,
        "left",
    )
    return with_struct_fields(joined, build_fields(F.col(temp_col))).drop(temp_col)
