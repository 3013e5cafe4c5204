"""Deduplication, upserts and revision numbering for tables with versioned business keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmark.functions import ColumnOrName
from wattmark.operators.clustering import PARTITION_COLUMN, cluster
from wattmark.operators.joins import join_lookup
from wattmark.operators.ranking import top_k_per_group
from wattmark.operators.sizing import (
    MAX_WINDOW_ROWS,
    split_skewed_series,
    estimate_task_count,
)
from wattmark.scratch import staged

# Level 1 buckets span 2**17 microseconds, and level 2 buckets span 2**17 level 1 buckets.
# 2**17 level 2 buckets cover 71 years.
CELL_BITS, CELL_LEVELS = 17, 2


def latest_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version_cols` (nulls rank lowest).

    Each task drops its superseded rows before the shuffle, so at most one row per key and task is
    shuffled, regardless of the number of versions or duplicates.
    """
    return top_k_per_group(df, keys, [F.desc(column) for column in version_cols])


def clustered_latest(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Deduplicate like `latest_per_key`, clustering the result by series (the first key column).

    A downstream grouping by series can reuse the same shuffle. If `partition_cols` are given, rows
    are clustered by them first, ready for a partitioned write. They must be determined by the key.

    Rows are counted per series first. Series with more than `max_window_rows` rows are deduplicated
    in advance, so a key with many versions cannot overload a single task.
    """
    series_col = keys[0]
    df, skewed_df, task_count = split_skewed_series(df, series_col, max_window_rows)
    if skewed_df is not None:
        df = df.unionByName(latest_per_key(skewed_df, keys, version_cols))
    if not partition_cols:
        return latest_per_key(
            df.repartition(task_count, series_col), keys, version_cols
        )
    return latest_per_key(
        cluster(df, partition_cols, series_col), [*keys, PARTITION_COLUMN], version_cols
    ).drop(PARTITION_COLUMN)


def filter_after_watermark(
    df: DataFrame, watermarks_df: DataFrame, join_keys: Sequence[str], time_col: str
) -> DataFrame:
    """Drop rows whose `time_col` is at or before their series' `watermark`.

    Series without a watermark are not filtered. Rows with a null timestamp are also kept, so the
    caller can quarantine them.
    """
    is_newer = F.coalesce(F.col(time_col) > F.col("watermark"), F.lit(True))
    return (
        join_lookup(df, watermarks_df.select(*join_keys, "watermark"), join_keys)
        .filter(is_newer)
        .drop("watermark")
    )


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert a batch into a target with one row per key, preserving unmatched target rows.

    Without `version_cols`, the batch must have one row per key, which always replaces the target
    row. Otherwise, the highest version from either side is kept. Only matched target rows are
    compared, so a small batch does not require sorting the target.

    Use `partition_cols` when the target is not much larger than the batch and the batch has few
    rows per key. Both then share one shuffle, and the result is clustered as in `clustered_latest`.
    """
    if partition_cols:
        return _clustered_upsert(
            target_df, batch_df, keys, version_cols, partition_cols
        )
    if not version_cols:
        return batch_df.unionByName(target_df.join(batch_df, list(keys), "left_anti"))
    batch_keys_df = batch_df.select(*keys).distinct()
    matched_df, unmatched_df = (
        target_df.join(batch_keys_df, list(keys), how) for how in ("semi", "anti")
    )
    return latest_per_key(
        batch_df.unionByName(matched_df), keys, version_cols
    ).unionByName(unmatched_df)


def _clustered_upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    partition_cols: Sequence[str],
) -> DataFrame:
    is_new = F.col("_new")
    combined_df = batch_df.withColumn("_new", F.lit(True)).unionByName(
        target_df.withColumn("_new", F.lit(False))
    )
    # Follow join semantics: a key containing a null never matches a row on the other side.
    null_key_side = F.when(F.greatest(F.lit(False), *map(F.isnull, keys)), is_new)
    key_window = Window.partitionBy(*keys, "_side", PARTITION_COLUMN)
    is_latest = (
        F.row_number().over(key_window.orderBy(*map(F.desc, version_cols))) == 1
        if version_cols
        else is_new
    )
    return (
        cluster(combined_df, partition_cols, keys[0])
        .withColumn("_side", null_key_side)
        .withColumn("_stays", is_latest | ~F.max(is_new).over(key_window))
        .filter("_stays")
        .select(batch_df.columns)
    )


def number_revisions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    value_cols: Sequence[str],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Number each key's runs of equal `value_cols` in time order, using null-safe equality.

    Rows with the same key and timestamp are deduplicated, keeping the highest `tiebreak_col`. Adds
    a one-based `revision_number` and a `starts_revision` flag. Keys must not be null.

    Rows are counted per key first. Non-skewed keys then need a single shuffle. Keys with more than
    `max_window_rows` rows use an equivalent multi-stage path that never moves them to one task.
    """

    def deduplicate_by_time(versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, [*keys, time_col], [tiebreak_col])

    def number_in_single_shuffle(versions_df: DataFrame) -> DataFrame:
        repartitioned_df = versions_df.repartition(
            estimate_task_count(df.sparkSession, df.count()), *keys
        )
        return number_runs(
            deduplicate_by_time(repartitioned_df), keys, time_col, value_cols
        )

    key_hash = F.xxhash64(*keys)
    counts_df = df.groupBy(key_hash.alias("crowded_hash")).count()
    skewed_keys_df = staged(counts_df.filter(F.col("count") > max_window_rows))
    if skewed_keys_df.isEmpty():
        return number_in_single_shuffle(df)
    non_skewed_df, skewed_df = (
        df.join(skewed_keys_df, key_hash == F.col("crowded_hash"), how)
        for how in ("anti", "semi")
    )
    return number_in_single_shuffle(non_skewed_df).unionByName(
        _number_runs_bucketed(
            deduplicate_by_time(skewed_df), keys, time_col, value_cols
        )
    )


def number_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Number runs like `number_revisions`, for keys with few rows and unique timestamps."""
    window = Window.partitionBy(*keys).orderBy(time_col)
    # Wrap the values in a struct to distinguish null values from a missing previous row.
    value_struct = F.struct(*value_cols)
    return df.withColumn(
        "starts_revision", ~F.lag(value_struct).over(window).eqNullSafe(value_struct)
    ).withColumn("revision_number", F.count_if("starts_revision").over(window))


def _number_runs_bucketed(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Number runs like `number_runs`, with at most 2**17 rows per window regardless of skew."""
    value_struct = F.struct(*value_cols)
    segments_df = df.withColumns(
        {
            "cell": F.unix_micros(time_col),
            "opening": value_struct,
            "closing": value_struct,
            "runs": F.lit(1),
        }
    )
    return _chain_segments(segments_df, keys, CELL_LEVELS).select(
        *df.columns,
        (~F.coalesce("continues", F.lit(False))).alias("starts_revision"),
        (F.col("offset") + 1).alias("revision_number"),
    )


def _chain_segments(
    segments_df: DataFrame, keys: Sequence[str], levels: int
) -> DataFrame:
    """Add each segment's run number `offset` and whether it `continues` the preceding run.

    Segments are chained within their parent bucket, then parent buckets are chained recursively.
    `continues` is null for a key's first segment.
    """
    parent_bucket = F.shiftright("cell", CELL_BITS) if levels else F.lit(0)
    window = Window.partitionBy(*keys, "wider").orderBy("cell")
    previous_closing = F.lag("closing").over(window)
    new_run_count = F.col("runs") - F.coalesce(
        F.col("continues").cast("long"), F.lit(0)
    )
    chained_df = (
        segments_df.withColumn("wider", parent_bucket)
        .withColumn("continues", previous_closing == F.col("opening"))
        .withColumn("offset", F.sum(new_run_count).over(window) - F.col("runs"))
    )
    if not levels:
        return chained_df
    parent_segments_df = chained_df.groupBy(*keys, "wider").agg(
        F.min_by("opening", "cell").alias("opening"),
        F.max_by("closing", "cell").alias("closing"),
        F.max(F.col("offset") + F.col("runs")).alias("runs"),
    )
    parent_offsets_df = _chain_segments(
        parent_segments_df.withColumnRenamed("wider", "cell"), keys, levels - 1
    ).select(
        *keys,
        F.col("cell").alias("wider"),
        F.struct("continues", "offset").alias("outer"),
    )
    return chained_df.join(parent_offsets_df, [*keys, "wider"]).withColumns(
        {
            "continues": F.coalesce("continues", "outer.continues"),
            "offset": F.col("offset") + F.col("outer.offset"),
        }
    )
