"""Daily record filters and the market lookup shared by the analyses and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmark.feeds import ZONE_DAY

UNKNOWN_MARKET = "(unknown)"


def filter_valid_demand(df: DataFrame) -> DataFrame:
    """Keep days with positive demand. Other values indicate a metering fault, not low demand."""
    return df.filter(F.col("demand_mwh") > 0)


def filter_valid_demand_with_weather(fact_df: DataFrame) -> DataFrame:
    """Return daily fact rows with positive demand and a non-null mean temperature."""
    valid_df = filter_valid_demand(fact_df).dropna(subset=["temp_mean_c"])
    return valid_df.select(
        *ZONE_DAY,
        "demand_mwh",
        "temp_mean_c",
        "heating_degree_days",
        "cooling_degree_days"
    )


def with_market(df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Add a `market` column, using `UNKNOWN_MARKET` for unmatched zones and null markets."""
    markets_df = zones_df.select("zone_id", "market")
    return df.join(markets_df, "zone_id", "left").fillna(UNKNOWN_MARKET, ["market"])
