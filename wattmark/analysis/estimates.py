"""Sketch- and sample-based approximations for groups too large to analyze exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmark.analysis.days import (
    filter_valid_demand,
    filter_valid_demand_with_weather,
    with_market,
)
from wattmark.feeds import ZONE_DAY, Readings
from wattmark.functions.dates import day_type, month_label, time_bucket
from wattmark.functions.energy import to_gwh
from wattmark.operators.joins import join_lookup
from wattmark.operators.loess import fit_pooled_curve
from wattmark.operators.ranking import top_k_per_group

STRATUM_COLUMNS = ["market", "day_type"]
PERCENTILES = (5, 50, 95, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000
# Sketches keep 2**14 hashes, for a standard error of 0.8%, and are exact below that count.
SKETCH_SIZE_LOG2 = 14
SAMPLE_SHARDS = 64


def demand_percentiles(demand_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute approximate percentiles of daily zone demand per market and day type."""
    fractions = [percent / 100 for percent in PERCENTILES]
    estimates = [
        F.col("estimates")[i].alias(f"p{p:02d}_mwh") for i, p in enumerate(PERCENTILES)
    ]
    return (
        _with_strata(filter_valid_demand(demand_df), zones_df)
        .groupBy(*STRATUM_COLUMNS)
        .agg(
            F.count("*").alias("day_count"),
            F.percentile_approx("demand_mwh", fractions, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(*STRATUM_COLUMNS, "day_count", *estimates)
    )


def history_cardinality(histories: Readings) -> DataFrame:
    """Estimate distinct key and zone counts for each history, per month and across `all` months.

    Totals merge the monthly sketches, so the data is scanned once. Theta sketches retain the
    lowest hashes, so estimates are unaffected by duplicates or row order.
    """
    hashes = {
        "keys": F.xxhash64("zone_id", "local_date", "series_name"),
        "zones": F.xxhash64("zone_id"),
    }
    monthly_df = (
        histories.map(lambda history_df, feed: history_df.filter(feed.is_loadable()))
        .stacked()
        .groupBy("feed", time_bucket("local_date", "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.theta_sketch_agg(h, SKETCH_SIZE_LOG2).alias(name)
                for name, h in hashes.items()
            ),
        )
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_SIZE_LOG2)).alias(
            f"approx_{name}"
        )
        for name in hashes
    ]
    return (
        monthly_df.withColumn(
            "month_label", F.explode(F.array(month_label("month"), F.lit("all")))
        )
        .groupBy("feed", "month_label")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def temperature_curve(fact_df: DataFrame) -> DataFrame:
    """Fit a LOESS curve of demand against temperature per day type, pooled across all zones.

    Demand is normalized to its zone's mean so that zones of different sizes can be pooled.
    """
    zone_mean = F.avg("demand_mwh").over(Window.partitionBy("zone_id"))
    points_df = filter_valid_demand_with_weather(fact_df).withColumns(
        {
            "day_type": day_type("local_date"),
            "index": 100 * F.col("demand_mwh") / zone_mean,
        }
    )
    curve_df = fit_pooled_curve(points_df, ["day_type"], "temp_mean_c", "index")
    return curve_df.withColumnsRenamed({"position": "temp_c", "trend": "demand_index"})


def scatter_sample(
    fact_df: DataFrame, zones_df: DataFrame, sample_size: int = 500
) -> DataFrame:
    """Return a weighted stratified sample of up to `sample_size` rows per market and day type.

    Rows are selected by a hash of zone and date, so the sample is deterministic. Top-k runs per
    shard first, so that no single task receives `sample_size` rows from every other task.
    """
    df = _with_strata(
        fact_df.dropna(subset=["demand_mwh", "temp_mean_c"]), zones_df
    ).select(
        *ZONE_DAY,
        *STRATUM_COLUMNS,
        "temp_mean_c",
        to_gwh("demand_mwh").alias("demand_gwh"),
    )
    weights_df = df.groupBy(*STRATUM_COLUMNS).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(sample_size))).alias(
            "sample_weight"
        )
    )
    hashed_df = df.withColumn("draw", F.md5(F.concat_ws("|", *ZONE_DAY)))
    shard = F.pmod(F.hash("zone_id"), F.lit(SAMPLE_SHARDS))
    candidates_df = top_k_per_group(
        hashed_df, [*STRATUM_COLUMNS, shard], ["draw"], sample_size
    )
    sample_df = top_k_per_group(candidates_df, STRATUM_COLUMNS, ["draw"], sample_size)
    return join_lookup(sample_df, weights_df, STRATUM_COLUMNS, "inner").select(
        *df.columns, "sample_weight"
    )


def _with_strata(df: DataFrame, zones_df: DataFrame) -> DataFrame:
    return with_market(df, zones_df).withColumn("day_type", day_type("local_date"))
