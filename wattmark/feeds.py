"""Definitions of the demand, generation and weather feeds: business keys and measures."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmark.functions import payloads
from wattmark.functions.energy import is_subtotal


@dataclass(frozen=True)
class Feed:
    """Schema and parsing metadata for a feed of daily readings.

    Attributes:
        name: The value of the `feed` column, and the name of the silver table.
        keys: The business key of a reading.
        measures: The numeric columns, in the order returned by `flatten`.
        main_measure: The measure that must be present for a day to be usable.
        flatten: Converts a payload of this feed into an array of entries.
        series: The key column that identifies a series within a zone, if it has several.
        series_class: The column that classifies a series, if any.
        has_subtotals: Whether the source API returns subtotal rows alongside individual series.
    """

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    main_measure: str
    flatten: Callable[[Column], Column]
    series: str | None = None
    series_class: str | None = None
    has_subtotals: bool = False

    @property
    def values(self) -> tuple[str, ...]:
        """The non-key columns that a later extraction may update."""
        return (
            (self.series_class, *self.measures) if self.series_class else self.measures
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns of a cleaned reading."""
        return (*self.keys, *self.values, "extracted_at")

    def series_name(self) -> Column:
        """Return the technology or city, or an empty string for a feed with one series per zone."""
        return F.col(self.series) if self.series else F.lit("")

    def in_subtotal(self) -> Column:
        """Check whether a row is a subtotal of other series."""
        return F.lit(self.has_subtotals) & is_subtotal(self.series_name()).eqNullSafe(
            True
        )

    def in_real_series(self) -> Column:
        """Check whether a row has a non-null series name and is not a subtotal."""
        return self.series_name().isNotNull() & ~self.in_subtotal()

    def is_loadable(self) -> Column:
        """Check whether a row is valid for silver: it has no null keys and is not a subtotal."""
        return (
            F.isnotnull("zone_id") & F.isnotnull("local_date") & self.in_real_series()
        )


DEMAND = Feed(
    name="demand",
    keys=("zone_id", "local_date"),
    measures=("demand_mwh",),
    main_measure="demand_mwh",
    flatten=payloads.flatten_series,
)
GENERATION = Feed(
    name="generation",
    keys=("zone_id", "local_date", "technology"),
    measures=("generation_mwh", "mix_share"),
    main_measure="generation_mwh",
    flatten=payloads.flatten_nested_series,
    series="technology",
    series_class="renewable_class",
    has_subtotals=True,
)
WEATHER = Feed(
    name="weather",
    keys=("zone_id", "city", "local_date"),
    measures=("temp_max_c", "temp_min_c", "temp_mean_c", "precip_mm"),
    main_measure="temp_mean_c",
    flatten=payloads.flatten_parallel_arrays,
    series="city",
)
FEEDS = (DEMAND, GENERATION, WEATHER)

ZONE_DAY = ["zone_id", "local_date"]
ZONE_MONTH = ["zone_id", "month_start"]
# Business key for tables that combine all feeds.
SERIES_DAY = ["feed", "zone_id", "series_name", "local_date"]


class Readings(NamedTuple):
    """One DataFrame per feed, in the order of `FEEDS`."""

    demand: DataFrame
    generation: DataFrame
    weather: DataFrame

    def map(self, transform: Callable[[DataFrame, Feed], DataFrame]) -> "Readings":
        """Apply `transform` to each feed's DataFrame."""
        return Readings(*(transform(df, feed) for df, feed in zip(self, FEEDS)))

    def stacked(self, *extra_cols: str) -> DataFrame:
        """Union all feeds, selecting `SERIES_DAY`, the main measure as `value` and `extra_cols`."""
        feed_dfs = self.map(
            lambda df, feed: df.select(
                F.lit(feed.name).alias("feed"),
                "zone_id",
                feed.series_name().alias("series_name"),
                "local_date",
                F.col(feed.main_measure).alias("value"),
                *extra_cols,
            )
        )
        return reduce(DataFrame.unionByName, feed_dfs)
