"""Join helpers that handle skewed and null keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmark.functions import ColumnOrName

MAX_BROADCAST_KEYS = 2_000_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed `df` to a lookup table with few rows per key.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise adaptive query execution splits
    the skewed partitions, but only if both sides come directly from a shuffle, which an aggregate
    on the join keys does not. The rebalance hint forces that shuffle on the lookup side.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and broadcast it if small, to avoid shuffling the other join side."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def split_near(
    df: DataFrame, other_df: DataFrame, keys: Sequence[ColumnOrName]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `other_df` on `keys` and the rest.

    Matching uses broadcast key hashes, so key types must be the same on both sides. If there are
    too many hashes to broadcast, all rows are returned in the first DataFrame.
    """
    key_hash = F.xxhash64(*keys)
    hashes_df = other_df.select(key_hash.alias("near_hash")).distinct()
    if hashes_df.count() > MAX_BROADCAST_KEYS:
        return df, df.limit(0)
    hash_matches = key_hash == F.col("near_hash")
    hashes_df = F.broadcast(hashes_df)
    return df.join(hashes_df, hash_matches, "semi"), df.join(
        hashes_df, hash_matches, "anti"
    )


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `other_df`, treating nulls as equal."""
    other_keys_df = other_df.select(F.struct(*keys).alias("known_key"))
    return df.join(other_keys_df, F.struct(*keys) == F.col("known_key"), "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
