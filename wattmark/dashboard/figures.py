"""Per-zone KPIs, daily series, demand-temperature curves and generation mix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmark.feeds import ZONE_DAY
from wattmark.functions.dates import day_type, time_bucket
from wattmark.functions.energy import to_gwh
from wattmark.functions.labels import format_date, format_decimal, format_integer
from wattmark.functions.numbers import exact_mean, exact_sum, null_to_zero, safe_percent
from wattmark.operators.joins import join_lookup
from wattmark.operators.loess import loess_trend
from wattmark.operators.periods import date_span
from wattmark.operators.ranking import (
    peak_day,
    stack_offsets,
    top_categories,
    top_k_with_other,
)
from wattmark.operators.sequences import rolling_mean

TOP_TECHNOLOGIES = 7
OTHER_TECHNOLOGIES = "Resto"


def join_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the calendar dimension's attributes to each fact row."""
    return fact.join(calendar, "local_date")


def join_technology(fact: DataFrame, technologies: DataFrame) -> DataFrame:
    """Add the technology name, avoiding join fan-out when a technology has several classes."""
    names = technologies.select("zone_id", "technology_id", "technology").distinct()
    return fact.join(names, ["zone_id", "technology_id"])


def daily_series(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return daily demand in GWh, temperature, generation and calendar labels per zone."""
    return join_calendar(fact, calendar).select(
        *ZONE_DAY,
        to_gwh("demand_mwh").alias("demand_gwh"),
        "temp_mean_c",
        "renewable_mwh",
        "total_mwh",
        "day_name",
        "season",
        day_type("local_date").alias("day_type"),
    )


def with_moving_average(series: DataFrame) -> DataFrame:
    """Add `mean_7d_gwh`, a 7-day moving average of demand that smooths out weekly seasonality."""
    return series.withColumn(
        "mean_7d_gwh", rolling_mean("demand_gwh", ["zone_id"], "local_date")
    )


def period_kpis(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute mean demand, renewable share, mean temperature and peak demand per zone."""
    totals = fact.groupBy("zone_id").agg(
        *date_span(),
        F.count("*").alias("day_count"),
        to_gwh(exact_mean("demand_mwh")).alias("mean_demand_gwh"),
        null_to_zero(exact_sum("renewable_mwh")).alias("renewable_mwh"),
        exact_sum("total_mwh").alias("total_mwh"),
        exact_mean("temp_mean_c").alias("mean_temp_c"),
        to_gwh(F.max("demand_mwh")).alias("peak_demand_gwh"),
        peak_day("demand_mwh", "local_date").alias("peak_date"),
    )
    kpis = totals.select(
        "zone_id",
        "first_date",
        "last_date",
        "day_count",
        "mean_demand_gwh",
        safe_percent("renewable_mwh", "total_mwh").alias("renewable_pct"),
        "mean_temp_c",
        "peak_demand_gwh",
        "peak_date",
    )
    day_names = calendar.select("local_date", "day_name").toDF(
        "peak_date", "peak_day_name"
    )
    return join_lookup(kpis, day_names, ["peak_date"]).select(
        *kpis.columns, "peak_day_name"
    )


def report_labels(kpis: DataFrame) -> DataFrame:
    """Format the KPIs as report labels."""
    return kpis.select(
        "zone_id",
        format_integer("mean_demand_gwh", "GWh").alias("mean_demand_label"),
        format_decimal("renewable_pct", "%").alias("renewable_label"),
        format_integer("peak_demand_gwh", "GWh").alias("peak_demand_label"),
        F.concat("peak_day_name", F.lit(" "), format_date("peak_date")).alias(
            "peak_day_label"
        ),
        format_decimal("mean_temp_c", "°C").alias("temperature_label"),
        F.concat(F.lit("Datos hasta el "), format_date("last_date")).alias(
            "data_until_label"
        ),
    )


def scatter_points(series: DataFrame) -> DataFrame:
    """Return demand-temperature scatter points, dropping days with no temperature."""
    points = series.dropna(subset=["temp_mean_c"])
    return points.select(*ZONE_DAY, "day_name", "day_type", "temp_mean_c", "demand_gwh")


def temperature_trend(fact: DataFrame) -> DataFrame:
    """Fit the U-shaped demand-temperature curve per zone and day type using LOESS."""
    points = fact.withColumns(
        {"day_type": day_type("local_date"), "gwh": to_gwh("demand_mwh")}
    )
    curve = loess_trend(points, ["zone_id", "day_type"], "temp_mean_c", "gwh")
    return curve.withColumnRenamed("trend", "trend_gwh")


def weekly_generation(generation: DataFrame) -> DataFrame:
    """Sum generation in GWh per zone, week and technology.

    Weeks start on Monday, and the first and last weeks may be partial.
    """
    return generation.groupBy("zone_id", _week_start(), "technology").agg(
        to_gwh(exact_sum("generation_mwh")).alias("generation_gwh"),
        F.count("*").alias("day_count"),
    )


def top_technologies(generation: DataFrame, k: int = TOP_TECHNOLOGIES) -> DataFrame:
    """Return the top `k` technologies by generation per zone, ranked from 0."""
    ranked = top_categories(generation, ["zone_id"], "technology", "generation_mwh", k)
    return ranked.select(
        "zone_id",
        F.col("rank").alias("technology_rank"),
        "technology",
        to_gwh("generation_mwh").alias("generation_gwh"),
    )


def weekly_mix(generation: DataFrame, k: int = TOP_TECHNOLOGIES) -> DataFrame:
    """Build each zone's stacked weekly mix: its top `k` technologies plus an "other" band."""
    weekly = generation.groupBy("zone_id", _week_start(), "technology").agg(
        exact_sum("generation_mwh").alias("mwh")
    )
    bands = top_k_with_other(
        weekly,
        ["zone_id"],
        "week_start",
        "technology",
        "mwh",
        k,
        OTHER_TECHNOLOGIES,
        "stack_rank",
    )
    return stack_offsets(bands, ["zone_id", "week_start"], "mwh", "stack_rank").select(
        "zone_id",
        "week_start",
        "stack_rank",
        "technology",
        to_gwh("mwh").alias("generation_gwh"),
        to_gwh("stack_from").alias("stack_from"),
        to_gwh("stack_to").alias("stack_to"),
    )


def monthly_renewable_share(fact: DataFrame) -> DataFrame:
    """Compute monthly renewable share per zone as a ratio of sums, not a mean of daily shares."""
    return (
        fact.groupBy("zone_id", time_bucket("local_date", "month").alias("month_start"))
        .agg(
            *(
                exact_sum(column).alias(column)
                for column in ("renewable_mwh", "total_mwh")
            )
        )
        .withColumn("renewable_pct", safe_percent("renewable_mwh", "total_mwh"))
    )


def _week_start() -> Column:
    return time_bucket("local_date", "week").alias("week_start")
