"""Gap and outlier detection for daily time series, and interpolation of short weather gaps.

Each window partition contains the current rows of one series, so it has at most one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmark.feeds import WEATHER, ZONE_DAY, Readings
from wattmark.functions.dates import inclusive_day_count
from wattmark.functions.energy import PLAUSIBLE_TEMP_C
from wattmark.functions.numbers import (
    array_median,
    exact_difference,
    interpolate,
    round_scaled,
)
from wattmark.operators.joins import join_lookup
from wattmark.operators.periods import date_spine


def missing_day_ranges(current_readings: Readings) -> DataFrame:
    """Return the gaps between non-null values in each series as date ranges to backfill.

    `null_days` counts the days in a gap that have a row with a null measure.
    """
    series_keys = ["feed", "zone_id", "series_name"]
    window = Window.partitionBy(*series_keys).orderBy("local_date")
    return (
        current_readings.stacked()
        .withColumn("row", F.row_number().over(window).cast("long"))
        .dropna(subset=["value"])
        .select(
            *series_keys,
            F.date_add(F.lag("local_date").over(window), 1).alias("gap_start"),
            F.date_sub("local_date", 1).alias("gap_end"),
            (F.col("row") - F.lag("row").over(window) - 1).alias("null_days"),
        )
        .filter(F.col("gap_start") <= F.col("gap_end"))
        .withColumn("day_count", inclusive_day_count("gap_start", "gap_end"))
        .select(*series_keys, "gap_start", "gap_end", "day_count", "null_days")
    )


def temperature_outliers(
    weather: DataFrame, max_deviation_c: float = 8.0, min_cities: int = 3
) -> DataFrame:
    """Find city mean temperatures more than `max_deviation_c` from their zone's daily median.

    A day can only have an outlier if its temperature range across cities exceeds that threshold.
    Medians are expensive, so they are computed only for those days.
    """
    temperatures = weather.select(*WEATHER.keys, "temp_mean_c").dropna(
        subset=["temp_mean_c"]
    )
    spread = exact_difference(F.max("temp_mean_c"), F.min("temp_mean_c"))
    candidate_days = (
        temperatures.groupBy(*ZONE_DAY)
        .agg(F.count("*").alias("city_count"), spread.alias("spread"))
        .filter(
            (F.col("city_count") >= min_cities) & (F.col("spread") > max_deviation_c)
        )
    )
    candidate_readings = join_lookup(temperatures, candidate_days, ZONE_DAY, "inner")
    sorted_temps = candidate_readings.groupBy(*ZONE_DAY).agg(
        F.sort_array(F.collect_list("temp_mean_c")).alias("t")
    )
    medians = sorted_temps.select(*ZONE_DAY, array_median("t").alias("zone_median_c"))
    return (
        join_lookup(candidate_readings, medians, ZONE_DAY, "inner")
        .withColumn("deviation_c", exact_difference("temp_mean_c", "zone_median_c"))
        .filter(F.abs("deviation_c") > max_deviation_c)
        .select(
            *WEATHER.keys, "temp_mean_c", "zone_median_c", "deviation_c", "city_count"
        )
    )


def fill_temperature_gaps(weather: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Return each city's mean temperature for every date from its first to last plausible reading.

    `fill_kind` is `observed`, or `interpolated` for gaps of up to `max_gap_days`. Longer gaps stay
    `missing`, because linear interpolation is unreliable over them.
    """
    window = Window.partitionBy("zone_id", "city").orderBy("local_date")
    intervals = weather.filter(F.col("temp_mean_c").between(*PLAUSIBLE_TEMP_C)).select(
        "zone_id",
        "city",
        F.col("local_date").alias("first_date"),
        F.coalesce(F.lead("local_date").over(window) - 1, "local_date").alias(
            "last_date"
        ),
        F.col("temp_mean_c").alias("before"),
        F.lead("temp_mean_c").over(window).alias("after"),
    )
    offset, gap_days = (
        F.datediff(date, "first_date") for date in ("local_date", "last_date")
    )
    is_observed = offset == 0
    is_short_gap = gap_days <= max_gap_days
    interpolated = round_scaled(
        interpolate(F.col("before"), F.col("after"), offset, gap_days + 1)
    )
    fill_kind = (
        F.when(is_observed, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    return date_spine(intervals).select(
        *WEATHER.keys,
        F.when(is_observed, F.col("before"))
        .when(is_short_gap, interpolated)
        .alias("temp_mean_c"),
        fill_kind.alias("fill_kind"),
    )
