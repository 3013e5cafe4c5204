"""Gold layer: the star schema, built from one current row per business key."""

from collections.abc import Mapping
from contextlib import nullcontext
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmark.feeds import DEMAND, WEATHER, ZONE_DAY, Readings
from wattmark.functions.dates import calendar_parts
from wattmark.functions.energy import RENEWABLE, degree_days, surrogate_key
from wattmark.functions.numbers import exact_mean, exact_sum, round_scaled, safe_percent
from wattmark.operators.clustering import PARTITION_COLUMN, cluster
from wattmark.operators.periods import date_bounds, date_spine
from wattmark.plans.entries import read_all_current
from wattmark.session import run_concurrently, sortable_splits
from wattmark.sources.tables import Table
from wattmark.sources.warehouse import GOLD, Warehouse

DIM_CALENDAR = "dim_calendar"
DIM_TECHNOLOGY = "dim_technology"
FACT_DAILY = "fact_daily"
FACT_GENERATION = "fact_generation"

DAILY_MEASURES = [
    "demand_mwh",
    "temp_mean_c",
    "temp_max_c",
    "temp_min_c",
    "precip_mean_mm",
    "heating_degree_days",
    "cooling_degree_days",
    "renewable_mwh",
    "total_mwh",
    "renewable_pct",
]


def calendar_dimension(demand_df: DataFrame) -> DataFrame:
    """Build the date dimension, covering the first to the last demand date across all zones."""
    dates_df = date_spine(date_bounds(demand_df)).select("local_date")
    return dates_df.withColumns(calendar_parts("local_date"))


def technology_dimension(generation_df: DataFrame) -> DataFrame:
    """Build the technology dimension per zone.

    A reclassified technology has one row per class, all with the same ID.
    """
    technologies_df = generation_df.select(
        "zone_id", "technology", "renewable_class"
    ).distinct()
    return technologies_df.select(
        "zone_id", _technology_id(), "technology", "renewable_class"
    )


def generation_fact(generation_df: DataFrame) -> DataFrame:
    """Return generated energy and source-reported mix share per zone, day and technology ID."""
    return generation_df.select(
        *ZONE_DAY, _technology_id(), "generation_mwh", "mix_share"
    )


def weather_aggregates() -> list[Column]:
    """Return aggregate expressions for weather across cities: unweighted means, max and min."""
    return [
        round_scaled(exact_mean("temp_mean_c")).alias("temp_mean_c"),
        F.max("temp_max_c").alias("temp_max_c"),
        F.min("temp_min_c").alias("temp_min_c"),
        round_scaled(exact_mean("precip_mm")).alias("precip_mean_mm"),
    ]


def area_weather(weather_df: DataFrame) -> DataFrame:
    """Aggregate city weather per zone and day into unweighted means and temperature extremes."""
    return weather_df.groupBy(*ZONE_DAY).agg(*weather_aggregates())


def generation_aggregates() -> list[Column]:
    """Return aggregates for `renewable_mwh` and `total_mwh`, each null if it has no values."""
    renewable_mwh = F.when(
        F.col("renewable_class") == RENEWABLE, F.col("generation_mwh")
    )
    return [
        exact_sum(renewable_mwh).alias("renewable_mwh"),
        exact_sum("generation_mwh").alias("total_mwh"),
    ]


def generation_totals(generation_df: DataFrame) -> DataFrame:
    """Sum renewable and total generation per zone and day."""
    return generation_df.groupBy(*ZONE_DAY).agg(*generation_aggregates())


def join_to_demand(demand_df: DataFrame, *daily_dfs: DataFrame) -> DataFrame:
    """Left-join DataFrames with one row per zone and day to demand, keeping only demand's days."""
    joined_df = demand_df.select(*ZONE_DAY, "demand_mwh")
    for daily_df in daily_dfs:
        joined_df = joined_df.join(daily_df, ZONE_DAY, "left")
    return joined_df


def daily_fact(silver: Readings) -> DataFrame:
    """Build the daily fact: demand, weather, degree-days and renewable share per zone and day.

    Cities and technologies are aggregated before the joins, which prevents fan-out and lets the
    joins reuse the partitioning of the aggregations.
    """
    weather_df = area_weather(silver.weather)
    generation_df = generation_totals(silver.generation)
    return _with_derived_measures(
        join_to_demand(silver.demand, weather_df, generation_df)
    )


def clustered_daily_fact(silver: Readings, table: Table) -> DataFrame:
    """Build the same rows as `daily_fact`, clustered by the partition columns of `table`.

    Readings must have complete keys. The measures of all feeds go through a single shuffle, which
    is reused to aggregate, combine the feeds and write the result.
    """
    measure_dfs = [
        silver.demand.select(
            *ZONE_DAY, F.lit(True).alias("has_demand"), *DEMAND.values
        ),
        silver.generation.select(*ZONE_DAY, "generation_mwh", "renewable_class"),
        silver.weather.select(*ZONE_DAY, *WEATHER.values),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), measure_dfs
    )
    demand_aggregates = [
        F.max(name).alias(name) for name in ("has_demand", *DEMAND.values)
    ]
    return _with_derived_measures(
        cluster(table.with_layout(combined_df), table.partition_by, "zone_id")
        .groupBy(*ZONE_DAY, PARTITION_COLUMN)
        .agg(*demand_aggregates, *weather_aggregates(), *generation_aggregates())
        .filter("has_demand")
    )


def read_daily_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily fact from an input folder, scanning only histories whose columns are used."""
    return daily_fact(read_all_current(spark, folder))


def star_schema(silver: Readings) -> dict[str, DataFrame]:
    """Build the four gold tables, keyed by table name."""
    return {
        DIM_CALENDAR: calendar_dimension(silver.demand),
        DIM_TECHNOLOGY: technology_dimension(silver.generation),
        FACT_DAILY: daily_fact(silver),
        FACT_GENERATION: generation_fact(silver.generation),
    }


def clustered_star_schema(
    silver: Readings, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Build the `star_schema` from stored silver tables, pre-clustered for `materialize`.

    The generation fact has the same partitioning as its source table, so it needs no shuffle.
    """
    daily_df = clustered_daily_fact(silver, gold_table(warehouse, FACT_DAILY))
    return star_schema(silver) | {FACT_DAILY: daily_df}


def gold_table(warehouse: Warehouse, name: str) -> Table:
    """Return a gold table. Facts are partitioned and sorted for queries by period or zone."""
    if name in (FACT_DAILY, FACT_GENERATION):
        return warehouse.monthly_table(GOLD, name, sort_by=ZONE_DAY)
    return warehouse.table(GOLD, name)


def materialize(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], clustered: bool = False
) -> dict[str, DataFrame]:
    """Overwrite gold tables, publish them in the gold namespace and read them back."""
    write_steps = [
        partial(gold_table(warehouse, name).replace, df, clustered)
        for name, df in tables.items()
    ]
    with sortable_splits(warehouse.spark) if clustered else nullcontext():
        run_concurrently(warehouse.spark, write_steps)
    warehouse.publish(GOLD)
    return {name: gold_table(warehouse, name).read() for name in tables}


def _with_derived_measures(daily_df: DataFrame) -> DataFrame:
    renewable_pct = round_scaled(safe_percent("renewable_mwh", "total_mwh"))
    derived_cols = {**degree_days("temp_mean_c"), "renewable_pct": renewable_pct}
    return daily_df.withColumns(derived_cols).select(*ZONE_DAY, *DAILY_MEASURES)


def _technology_id() -> Column:
    return surrogate_key("technology").alias("technology_id")
