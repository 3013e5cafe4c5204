"""Adjustment for weekly and yearly seasonality, and clustering of zones by weekday profile."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmark.analysis.days import filter_valid_demand
from wattmark.feeds import ZONE_DAY
from wattmark.functions.numbers import exact_mean
from wattmark.operators.kmeans import kmeans
from wattmark.operators.per_series import apply_per_series

WEEKDAYS = range(7)
# Slopes within this tolerance of zero, in percentage points per year, are treated as flat.
FLAT_SLOPE_TOLERANCE = 0.000001


def adjust_for_calendar(
    demand_df: DataFrame, iterations: int = 5, min_days: int = 28
) -> DataFrame:
    """Decompose zone demand into monthly levels and weekday factors, then divide by the factors.

    Uses a multiplicative form of Tukey's median polish: levels and factors are alternately set to
    the median of demand divided by the other. Medians keep both robust to holidays.
    """

    def median_polish(pdf: pd.DataFrame) -> pd.DataFrame | None:
        if len(pdf) < min_days:
            return None
        values = pdf["demand_mwh"].to_numpy()
        month, weekday = (pd.factorize(pdf[name])[0] for name in ("month", "weekday"))
        factors = np.ones(weekday.max() + 1)
        for _ in range(iterations):
            levels = _group_medians(values / factors[weekday], month)
            factors = _group_medians(values / levels[month], weekday)
            factors /= factors.mean()
        return pdf[["local_date", "demand_mwh"]].assign(
            level_mwh=levels[month], weekday_factor=factors[weekday]
        )

    df = filter_valid_demand(demand_df).select(
        *ZONE_DAY,
        "demand_mwh",
        (F.year("local_date") * 12 + F.month("local_date")).alias("month"),
        F.weekday("local_date").alias("weekday"),
    )
    schema = (
        "local_date date, demand_mwh double, level_mwh double, weekday_factor double"
    )
    return apply_per_series(
        df, ["zone_id"], ["local_date"], median_polish, schema
    ).withColumn("adjusted_mwh", F.col("demand_mwh") / F.col("weekday_factor"))


def share_trend(monthly_shares_df: DataFrame) -> DataFrame:
    """Estimate the trend in each zone's renewable share using the seasonal Kendall slope.

    This is the median slope between the same calendar month in different years, which cancels out
    seasonality. Each month yields one slope per earlier year, regardless of data volume.
    """
    prior_years_window = (
        Window.partitionBy("zone_id", F.month("month_start"))
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_shares = F.collect_list(F.struct("year", "renewable_pct")).over(
        prior_years_window
    )
    change = F.col("renewable_pct") - F.col("earlier.renewable_pct")
    slope = change / (F.col("year") - F.col("earlier.year"))
    return (
        monthly_shares_df.dropna(subset=["renewable_pct"])
        .repartition("zone_id")
        .withColumn("year", F.year("month_start"))
        .withColumn("earlier", prior_shares)
        .withColumn("earlier", F.explode("earlier"))
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("pair_count"),
            F.median(slope).alias("points_per_year"),
            F.count_if(slope > FLAT_SLOPE_TOLERANCE).alias("rising_pairs"),
            F.count_if(slope < -FLAT_SLOPE_TOLERANCE).alias("falling_pairs"),
        )
    )


def weekday_profiles(demand_df: DataFrame, min_days_per_weekday: int = 4) -> DataFrame:
    """Return each zone's seven weekday demand means, Monday first, normalised to average 1.

    Values are rounded so that zones differing only in scale get identical profiles.
    """
    by_weekday = [
        F.when(F.weekday("local_date") == day, F.col("demand_mwh")) for day in WEEKDAYS
    ]
    overall_mean = sum(F.col("means")[day] for day in WEEKDAYS) / len(WEEKDAYS)
    profile = F.transform("means", lambda mean: F.round(mean / overall_mean, 13))
    return (
        filter_valid_demand(demand_df)
        .groupBy("zone_id")
        .agg(
            F.array(*map(exact_mean, by_weekday)).alias("means"),
            F.least(*map(F.count, by_weekday)).alias("fewest_days"),
        )
        .where(F.col("fewest_days") >= min_days_per_weekday)
        .select("zone_id", profile.alias("weekday_profile"))
    )


def profile_clusters(demand_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster zones by weekday demand profile, e.g. into industrial and holiday areas."""
    return kmeans(
        weekday_profiles(demand_df), "zone_id", "weekday_profile", num_clusters
    )


def _group_medians(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the median of each group. Group IDs must be contiguous and start at 0."""
    sorted_values = values[np.lexsort((values, group_ids))]
    sizes = np.bincount(group_ids)
    offsets = np.cumsum(sizes) - sizes
    return (
        sorted_values[offsets + (sizes - 1) // 2] + sorted_values[offsets + sizes // 2]
    ) / 2
