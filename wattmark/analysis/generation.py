"""Residual load, low-renewable spells and weather correlation of generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmark.analysis.days import filter_valid_demand
from wattmark.feeds import ZONE_DAY
from wattmark.functions.numbers import (
    covariance,
    exact_difference,
    exact_ratio,
    exact_sum,
    null_to_zero,
    safe_percent,
)
from wattmark.operators.sequences import consecutive_runs

WEATHER_VARIABLES = {"temperature": "temp_mean_c", "rain": "precip_mean_mm"}


def residual_load_duration(fact: DataFrame) -> DataFrame:
    """Rank days by residual load (demand minus renewable generation) per zone and year."""
    year_window = Window.partitionBy("zone_id", "year_number")
    rank = F.row_number().over(
        year_window.orderBy(F.desc("residual_mwh"), "local_date")
    )
    return (
        filter_valid_demand(fact)
        .dropna(subset=["total_mwh"])
        .select(
            *ZONE_DAY,
            F.year("local_date").cast("long").alias("year_number"),
            exact_difference("demand_mwh", null_to_zero("renewable_mwh")).alias(
                "residual_mwh"
            ),
        )
        .withColumn("duration_rank", rank.cast("long"))
        .withColumn(
            "exceedance_pct",
            100 * F.col("duration_rank") / F.count("*").over(year_window),
        )
    )


def low_renewable_spells(
    totals: DataFrame, below_pct: int = 75, min_days: int = 3
) -> DataFrame:
    """Find runs of at least `min_days` consecutive days with a low renewable share.

    A day qualifies if its share is below `below_pct` percent of the zone's overall share.
    """
    window = Window.partitionBy("zone_id")
    zone_sums = {
        f"zone_{name}": exact_sum(name, window)
        for name in ("renewable_mwh", "total_mwh")
    }
    threshold_pct = exact_ratio("zone_renewable_mwh", "zone_total_mwh", times=below_pct)
    low_days = (
        totals.filter(F.col("total_mwh") > 0)
        .withColumn("renewable_mwh", null_to_zero("renewable_mwh"))
        .withColumns(zone_sums)
        .filter(safe_percent("renewable_mwh", "total_mwh") < threshold_pct)
    )
    agg_exprs = [
        *(exact_sum(name).alias(name) for name in ("renewable_mwh", "total_mwh")),
        *(F.max(name).alias(name) for name in zone_sums),
    ]
    share_cols = {
        "spell_pct": safe_percent("renewable_mwh", "total_mwh"),
        "usual_pct": safe_percent(*zone_sums),
    }
    spells = consecutive_runs(low_days, ["zone_id"], agg_exprs, min_days)
    return spells.withColumns(share_cols).drop("renewable_mwh", "total_mwh", *zone_sums)


def weather_correlation(
    generation: DataFrame,
    area_weather: DataFrame,
    lags: Sequence[int] = (0, 1, 3, 7),
    min_pairs: int = 30,
) -> DataFrame:
    """Correlate each technology's output with its zone's weather at the given lags, in days.

    Lagged values are built on the smaller weather side, so generation is joined once and exploded
    by variable and lag only after its last shuffle. That shuffle partitions by zone, which keeps
    a day's technologies adjacent so their repeated weather values compress well.
    """
    variable_lags = [(variable, lag) for variable in WEATHER_VARIABLES for lag in lags]
    lag_exprs = [
        F.max(F.when(F.col("lag") == lag, F.col(WEATHER_VARIABLES[variable])))
        for variable, lag in variable_lags
    ]
    lagged_weather = (
        area_weather.withColumn("lag", F.explode(F.lit(list(lags))))
        .groupBy("zone_id", F.date_add("local_date", "lag").alias("local_date"))
        .agg(F.array(*lag_exprs).alias("lagged"))
    )
    corr_cols = ("weather", "generation_mwh")
    stddevs = [F.sqrt(covariance(column, column)) for column in corr_cols]
    pearson = F.try_divide(covariance(*corr_cols), stddevs[0] * stddevs[1])
    variable_array, lag_array = (F.lit(list(values)) for values in zip(*variable_lags))
    return (
        generation.dropna(subset=["generation_mwh"])
        .join(lagged_weather, ZONE_DAY)
        .repartition("zone_id")
        .select("*", F.posexplode("lagged").alias("case", "weather"))
        .filter(F.col("weather").isNotNull())
        .groupBy("zone_id", "technology", "case")
        .agg(F.count("*").alias("pair_count"), pearson.alias("correlation"))
        .filter(F.col("pair_count") >= min_pairs)
        .select(
            "zone_id",
            "technology",
            F.get(variable_array, "case").alias("weather_variable"),
            F.get(lag_array, "case").cast("long").alias("lag_days"),
            "pair_count",
            "correlation",
        )
    )
