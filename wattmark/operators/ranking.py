"""Top-k selection, peak dates and stacked chart offsets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmark.functions import ColumnOrName
from wattmark.functions.numbers import exact_sum, null_to_zero
from wattmark.operators.joins import join_lookup


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[ColumnOrName],
    order_cols: Sequence[ColumnOrName],
    k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first `k` rows of each group, with a zero-based rank in `rank_col` if given.

    For `k` up to 1000, Spark applies the limit in each task before the shuffle, so large groups
    do not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    top_k_df = df.withColumn("_place", row_number).filter(F.col("_place") <= k)
    if rank_col:
        top_k_df = top_k_df.withColumn(rank_col, (F.col("_place") - 1).cast("long"))
    return top_k_df.drop("_place")


def peak_day(value_col: str, date_col: str) -> Column:
    """Aggregate to the earliest date with the maximum `value_col`, or null if all are null."""
    return F.min_by(
        date_col,
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(value_col), date_col)),
    )


def top_categories(
    df: DataFrame,
    group_cols: Sequence[str],
    category_col: str,
    value_col: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the `k` categories with the largest sums in each group, treating nulls as 0.

    Ties are broken by category name. The result contains `group_cols`, `category_col`, the sum as
    `value_col`, and `rank_col`.
    """
    totals_df = df.groupBy(*group_cols, category_col).agg(
        null_to_zero(exact_sum(value_col)).alias(value_col)
    )
    return top_k_per_group(
        totals_df, group_cols, [F.desc(value_col), category_col], k, rank_col
    )


def top_k_with_other(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    category_col: str,
    value_col: str,
    k: int,
    other: str,
    rank_col: str = "rank",
) -> DataFrame:
    """Sum `value_col` per bucket for each group's top `k` categories, ranked across all buckets.

    The remaining categories are merged into a single category labeled `other`, with rank `k`.
    """
    top_categories_df = top_categories(
        df, group_cols, category_col, value_col, k, rank_col
    ).drop(value_col)
    ranked_df = join_lookup(
        df, top_categories_df, [*group_cols, category_col]
    ).withColumns(
        {
            category_col: F.when(F.col(rank_col).isNull(), other).otherwise(
                F.col(category_col)
            ),
            rank_col: F.coalesce(rank_col, F.lit(k)),
        }
    )
    return ranked_df.groupBy(*group_cols, bucket_col, rank_col, category_col).agg(
        null_to_zero(exact_sum(value_col)).alias(value_col)
    )


def stack_offsets(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add `stack_from` and `stack_to`, the bounds of each row's band in a stacked chart.

    Within a group, negative values stack down from 0 and the rest stack up, ordered by `rank_col`.
    """
    sign_window = Window.partitionBy(*group_cols, F.col(value_col) < 0).orderBy(
        rank_col
    )
    preceding_window = sign_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = sign_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns(
        {
            "stack_from": null_to_zero(exact_sum(value_col, preceding_window)),
            "stack_to": exact_sum(value_col, cumulative_window),
        }
    )
