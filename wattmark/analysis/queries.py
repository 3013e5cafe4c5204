"""Descriptive analytics queries over the history tables in an input folder."""

from pyspark.sql import DataFrame, SparkSession

from wattmark.analysis import demand, estimates, generation, markets
from wattmark.feeds import DEMAND, GENERATION, WEATHER
from wattmark.plans.entries import read_clustered, read_current
from wattmark.plans.gold import area_weather, generation_totals, read_daily_fact
from wattmark.sources.inputs import read_histories, read_table


def calendar_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's demand by season and weekday, relative to its overall mean."""
    return demand.calendar_profile(read_current(spark, folder, DEMAND))


def temperature_band_response(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekday and weekend demand per temperature band to isolate the calendar effect."""
    return demand.demand_by_temperature_band(read_daily_fact(spark, folder))


def monthly_degree_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly and year-to-date heating and cooling degree-days per zone."""
    return demand.monthly_degree_days(_read_area_weather(spark, folder))


def year_over_year_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each month's demand and temperature with the same weekdays a year earlier."""
    return demand.year_over_year(read_daily_fact(spark, folder))


def heat_wave_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each zone's heat waves and measure the demand increase during them."""
    return demand.detect_heat_waves(
        read_current(spark, folder, DEMAND), _read_area_weather(spark, folder)
    )


def demand_dips(spark: SparkSession, folder: str) -> DataFrame:
    """Detect isolated demand dips (blackouts, holidays) and count affected zones per market."""
    dips = demand.detect_dips(read_current(spark, folder, DEMAND))
    return markets.with_zones_dipping(dips, _read_zones(spark, folder))


def market_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate demand and renewable share by market, year and quarter, with subtotals."""
    return markets.rollup(read_daily_fact(spark, folder), _read_zones(spark, folder))


def market_coincident_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's annual peak day and each zone's demand on that day."""
    return markets.coincident_peaks(
        read_current(spark, folder, DEMAND), _read_zones(spark, folder)
    )


def residual_load_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the residual load duration curve per zone and year."""
    return generation.residual_load_duration(read_daily_fact(spark, folder))


def low_renewable_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive days with a renewable share well below the zone's overall share."""
    totals = generation_totals(read_current(spark, folder, GENERATION))
    return generation.low_renewable_spells(totals)


def weather_generation_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each technology's output with same-day and lagged temperature and rainfall."""
    generation_df, weather_df = (
        read_clustered(spark, folder, feed) for feed in (GENERATION, WEATHER)
    )
    return generation.weather_correlation(generation_df, area_weather(weather_df))


def approx_demand_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles of daily zone demand per market and day type."""
    return estimates.demand_percentiles(
        read_current(spark, folder, DEMAND), _read_zones(spark, folder)
    )


def approx_history_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct key counts per history table and month, for sizing the silver layer."""
    return estimates.history_cardinality(read_histories(spark, folder))


def approx_temperature_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the demand-temperature curve across all zones for each day type."""
    return estimates.temperature_curve(read_daily_fact(spark, folder))


def scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic, stratified sample of days for each market's scatter chart."""
    return estimates.scatter_sample(
        read_daily_fact(spark, folder), _read_zones(spark, folder)
    )


def _read_area_weather(spark: SparkSession, folder: str) -> DataFrame:
    return area_weather(read_current(spark, folder, WEATHER))


def _read_zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "zones")
