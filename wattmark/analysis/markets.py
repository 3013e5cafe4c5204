"""Market-level metrics. Markets are groups of zones and are heavily skewed in size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmark.analysis.days import filter_valid_demand, with_market
from wattmark.feeds import ZONE_DAY
from wattmark.functions.dates import calendar_parts
from wattmark.functions.energy import to_gwh
from wattmark.functions.numbers import exact_ratio, exact_sum, safe_percent
from wattmark.operators.joins import join_lookup
from wattmark.operators.ranking import peak_day
from wattmark.scratch import staged

# Indexed by the number of grouping columns (market, year, quarter) that are rolled up.
ROLLUP_LEVELS = ["quarter", "year", "market", "all"]


def rollup(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate demand and renewable share by market and quarter, with subtotals and a grand total.

    Daily rows are pre-aggregated by quarter, so the join and rollup process about 1/90 of the rows.
    """
    sums = [
        exact_sum(name).alias(name)
        for name in ("demand_mwh", "renewable_mwh", "total_mwh")
    ]
    quarterly_totals = (
        fact.withColumns(calendar_parts("local_date"))
        .groupBy("zone_id", "year_number", "quarter_number")
        .agg(F.count("*").alias("day_count"), *sums)
    )
    group_cols = ["market", "year_number", "quarter_number"]
    agg_exprs = {
        "zone_count": F.count_distinct("zone_id"),
        "day_count": F.sum("day_count"),
        "demand_gwh": to_gwh(exact_sum("demand_mwh")),
        "renewable_mwh": exact_sum("renewable_mwh"),
        "total_mwh": exact_sum("total_mwh"),
    }
    level = F.get(F.lit(ROLLUP_LEVELS), F.bit_count(F.grouping_id()))
    return (
        with_market(quarterly_totals, zones)
        .rollup(*group_cols)
        .agg(
            level.alias("rollup_level"),
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        .select("rollup_level", *group_cols, *agg_exprs)
        .withColumn("renewable_pct", safe_percent("renewable_mwh", "total_mwh"))
        .drop("renewable_mwh", "total_mwh")
    )


def coincident_peaks(demand: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare each zone's demand on its market's annual peak day with its own annual peak."""
    market_year_keys = ["market", "year_number"]
    daily = with_market(filter_valid_demand(demand), zones).withColumns(
        calendar_parts("local_date")
    )
    market_peaks = (
        daily.groupBy(*market_year_keys, "local_date")
        .agg(exact_sum("demand_mwh").alias("market_mwh"))
        .groupBy(*market_year_keys)
        .agg(
            peak_day("market_mwh", "local_date").alias("market_peak_date"),
            F.max("market_mwh").alias("market_peak_mwh"),
        )
    )
    demand_at_peak = F.when(
        F.col("local_date") == F.col("market_peak_date"), F.col("demand_mwh")
    )
    return (
        join_lookup(daily, market_peaks, market_year_keys, "inner")
        .groupBy(
            "zone_id", "year_number", "market", "market_peak_date", "market_peak_mwh"
        )
        .agg(
            F.max(demand_at_peak).alias("demand_at_peak_mwh"),
            peak_day("demand_mwh", "local_date").alias("own_peak_date"),
            F.max("demand_mwh").alias("own_peak_mwh"),
        )
        .withColumn(
            "coincidence_factor", exact_ratio("demand_at_peak_mwh", "own_peak_mwh")
        )
    )


def with_zones_dipping(dips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `market` and `zones_dipping`, the number of zones in that market with a dip that day."""
    market_day_keys = ["market", "local_date"]
    market_dips = staged(with_market(dips, zones))
    dip_counts = market_dips.groupBy(*market_day_keys).agg(
        F.count("*").alias("zones_dipping")
    )
    measure_cols = [column for column in dips.columns if column not in ZONE_DAY]
    return join_lookup(market_dips, dip_counts, market_day_keys, "inner").select(
        *ZONE_DAY, "market", *measure_cols, "zones_dipping"
    )
