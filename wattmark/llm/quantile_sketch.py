"""Mergeable quantile sketches as counts in logarithmic buckets (DDSketch, Masson et al., 2019).

A sketch consists of one group's (`bucket`, `n`) rows. Merging sums the counts, so it is exact and
independent of order and partitioning. Estimates are within 1% of the true quantile, plus
`RESOLUTION`, and values up to a billion need fewer than 1,600 buckets.
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_GROWTH_FACTOR = 1.02
RESOLUTION = 1e-4


def build_sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch of the non-negative `value` for each group, ignoring nulls."""
    bucket = F.floor(
        F.log1p(value / RESOLUTION) / log(BUCKET_GROWTH_FACTOR) + 0.5
    ).alias("bucket")
    return (
        df.filter(value.isNotNull()).groupBy(*keys, bucket).agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from several batches or finer-grained groups into one per group."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's count `n` and one named estimate column per entry in `quantiles`."""
    window = Window.partitionBy(*keys)
    ranked = merge(sketches, keys).withColumn(
        "rank", F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    )
    value = F.expm1(F.col("bucket") * log(BUCKET_GROWTH_FACTOR)) * RESOLUTION
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(
            F.min(F.when(F.col("rank") >= q, value)).alias(name)
            for name, q in quantiles.items()
        ),
    )
