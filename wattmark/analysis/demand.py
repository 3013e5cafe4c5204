"""Analyses of calendar and temperature effects on demand per zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmark.analysis.days import filter_valid_demand, filter_valid_demand_with_weather
from wattmark.feeds import ZONE_DAY
from wattmark.functions.dates import is_weekend, iso_weekday, season, time_bucket
from wattmark.functions.energy import degree_days
from wattmark.functions.numbers import (
    array_median,
    exact_mean,
    exact_ratio,
    exact_sum,
    nearest_rank,
    safe_percent,
)
from wattmark.operators.sequences import consecutive_runs

# Fifty-two weeks, so that a day is compared with the same weekday.
YOY_LAG_DAYS = 364


def calendar_profile(demand_df: DataFrame) -> DataFrame:
    """Compute mean and median demand by zone, season and weekday, and an index to the zone mean."""
    window = Window.partitionBy("zone_id")
    totals = {
        "zone_mwh": exact_sum("total_mwh", window),
        "zone_days": F.sum("day_count").over(window),
    }
    return (
        filter_valid_demand(demand_df)
        .repartition("zone_id")
        .groupBy(
            "zone_id",
            season("local_date").alias("season"),
            iso_weekday("local_date").alias("iso_weekday"),
        )
        .agg(
            F.count("*").alias("day_count"),
            exact_sum("demand_mwh").alias("total_mwh"),
            exact_mean("demand_mwh").alias("mean_demand_mwh"),
            F.median("demand_mwh").alias("median_demand_mwh"),
        )
        .withColumns(totals)
        .withColumn("zone_mean_mwh", exact_ratio("zone_mwh", "zone_days"))
        .withColumn("demand_index", safe_percent("mean_demand_mwh", "zone_mean_mwh"))
        .drop("total_mwh", "zone_mean_mwh", *totals)
    )


def demand_by_temperature_band(fact_df: DataFrame, band_width_c: int = 2) -> DataFrame:
    """Compute mean workday and weekend demand per zone and temperature band."""
    workday_demand = F.when(~is_weekend("local_date"), F.col("demand_mwh"))
    weekend_demand = F.when(is_weekend("local_date"), F.col("demand_mwh"))
    band_low = F.floor(F.col("temp_mean_c") / band_width_c) * band_width_c
    return (
        filter_valid_demand_with_weather(fact_df)
        .groupBy("zone_id", band_low.alias("band_low_c"))
        .agg(
            F.count(workday_demand).alias("workday_count"),
            exact_mean(workday_demand).alias("workday_mean_mwh"),
            F.count(weekend_demand).alias("weekend_count"),
            exact_mean(weekend_demand).alias("weekend_mean_mwh"),
        )
        .withColumn(
            "weekend_ratio", exact_ratio("weekend_mean_mwh", "workday_mean_mwh")
        )
    )


def monthly_degree_days(area_weather_df: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date degree-days per zone, skipping days with no temperature."""
    ytd_window = Window.partitionBy("zone_id", F.year("month_start")).orderBy(
        "month_start"
    )
    degree_day_cols = degree_days("temp_mean_c")
    sums = [exact_sum(name).alias(name) for name in degree_day_cols]
    return (
        area_weather_df.dropna(subset=["temp_mean_c"])
        .withColumns(degree_day_cols)
        .groupBy("zone_id", _month_start())
        .agg(F.count("*").alias("day_count"), *sums)
        .withColumns(
            {
                f"{kind}_year_to_date": exact_sum(f"{kind}_degree_days", ytd_window)
                for kind in ("heating", "cooling")
            }
        )
    )


def year_over_year(fact_df: DataFrame) -> DataFrame:
    """Compare each month's demand and temperature with the same weekdays 52 weeks earlier."""
    # Dates a multiple of 364 days apart share a partition, so only the previous row can match.
    yoy_window = Window.partitionBy(
        "zone_id", F.pmod(F.unix_date("local_date"), F.lit(YOY_LAG_DAYS))
    ).orderBy("local_date")
    prior_cols = {
        f"prior_{name}": F.lag(name).over(yoy_window)
        for name in ("local_date", "demand_mwh", "temp_mean_c")
    }
    has_both_temps = (
        F.col("temp_mean_c").isNotNull() & F.col("prior_temp_mean_c").isNotNull()
    )
    mwh_cols = ["demand_mwh", "prior_demand_mwh"]
    temp_cols = ["mean_temp_c", "prior_mean_temp_c"]
    return (
        filter_valid_demand(fact_df)
        .repartition("zone_id")
        .withColumns(prior_cols)
        .filter(F.datediff("local_date", "prior_local_date") == YOY_LAG_DAYS)
        .groupBy("zone_id", _month_start())
        .agg(
            F.count("*").alias("pair_count"),
            *(exact_sum(name).alias(name) for name in mwh_cols),
            *(
                exact_mean(F.when(has_both_temps, F.col(source_col))).alias(name)
                for name, source_col in zip(
                    temp_cols, ["temp_mean_c", "prior_temp_mean_c"]
                )
            ),
        )
        .withColumn("demand_index", safe_percent(*mwh_cols))
        .select(
            "zone_id",
            "month_start",
            "pair_count",
            *mwh_cols,
            "demand_index",
            *temp_cols,
        )
    )


def detect_heat_waves(
    demand_df: DataFrame,
    area_weather_df: DataFrame,
    percentile: int = 95,
    min_days: int = 3,
) -> DataFrame:
    """Summarize demand over consecutive days with highs at or above a per-zone percentile."""
    window = Window.partitionBy("zone_id")
    rank_window = window.orderBy(F.asc_nulls_last("temp_max_c"))
    threshold_rank = nearest_rank(F.count("temp_max_c").over(window), percentile)
    threshold = F.max(F.when(F.col("sets_threshold"), F.col("temp_max_c"))).over(window)
    hot_days_df = (
        area_weather_df.select(*ZONE_DAY, "temp_max_c")
        .join(
            filter_valid_demand(demand_df).select(*ZONE_DAY, "demand_mwh"),
            ZONE_DAY,
            "full",
        )
        .withColumn(
            "sets_threshold", F.row_number().over(rank_window) == threshold_rank
        )
        .withColumns(
            {
                "threshold_c": threshold,
                "zone_mean_mwh": F.avg("demand_mwh").over(window),
            }
        )
        .filter(F.col("temp_max_c") >= F.col("threshold_c"))
    )
    agg_exprs = [
        F.max("threshold_c").alias("threshold_c"),
        F.max("temp_max_c").alias("peak_temp_c"),
        exact_mean("demand_mwh").alias("mean_demand_mwh"),
        F.max("zone_mean_mwh").alias("zone_mean_mwh"),
    ]
    heat_waves_df = consecutive_runs(hot_days_df, ["zone_id"], agg_exprs, min_days)
    demand_index = safe_percent("mean_demand_mwh", "zone_mean_mwh")
    return heat_waves_df.withColumn("demand_index", demand_index).drop("zone_mean_mwh")


def detect_dips(
    demand_df: DataFrame,
    ratio_threshold: float = 0.8,
    weeks: int = 4,
    min_neighbours: int = 4,
) -> DataFrame:
    """Find days with demand below `ratio_threshold` times the weekday's median in nearby weeks."""
    window = Window.partitionBy("zone_id", F.weekday("local_date")).orderBy(
        "local_date"
    )

    def lag_demand(offset: int) -> Column:
        days_apart = F.datediff("local_date", F.lag("local_date", offset).over(window))
        return F.when(
            F.abs(days_apart) <= 7 * weeks, F.lag("demand_mwh", offset).over(window)
        )

    neighbours = F.array(
        *(lag_demand(offset) for offset in range(-weeks, weeks + 1) if offset)
    )
    return (
        filter_valid_demand(demand_df)
        .withColumn("neighbours", neighbours)
        # Prefilter on the maximum neighbour, with a small tolerance, so few rows need a median.
        .filter(
            F.col("demand_mwh") < 1.001 * ratio_threshold * F.array_max("neighbours")
        )
        .withColumn("neighbours", F.sort_array(F.array_compact("neighbours")))
        .filter(F.size("neighbours") >= min_neighbours)
        .select(
            *ZONE_DAY, "demand_mwh", array_median("neighbours").alias("baseline_mwh")
        )
        .withColumn("demand_ratio", exact_ratio("demand_mwh", "baseline_mwh"))
        .filter(F.col("demand_ratio") < ratio_threshold)
    )


def _month_start() -> Column:
    return time_bucket("local_date", "month").alias("month_start")
