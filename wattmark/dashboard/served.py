"""Dashboard datasets for a selected period, computed only from the exported gold tables."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmark.dashboard import figures
from wattmark.operators.joins import union_all
from wattmark.plans.gold import (
    DIM_CALENDAR,
    DIM_TECHNOLOGY,
    FACT_DAILY,
    FACT_GENERATION,
)
from wattmark.sources.exports import export_csv, read_export


@dataclass(frozen=True)
class Dashboard:
    """A view over an export folder. Period and zone filters are applied before any other step.

    Attributes:
        start: The first day to include, or None for no lower bound.
        end: The last day to include, or None for no upper bound.
        zones: The zone IDs to include; all zones if empty.
    """

    spark: SparkSession
    export_folder: str
    start: dt.date | None = None
    end: dt.date | None = None
    zones: Sequence[int] = ()

    def kpis(self) -> DataFrame:
        """Return mean demand, renewable share, mean temperature and the peak day per zone."""
        return figures.period_kpis(self._fact(FACT_DAILY), self._table(DIM_CALENDAR))

    def labels(self) -> DataFrame:
        """Return the KPIs formatted as report labels."""
        return figures.report_labels(self.kpis())

    def daily_series(self) -> DataFrame:
        """Return the daily series with a demand moving average that uses only in-period days."""
        series = figures.daily_series(self._fact(FACT_DAILY), self._table(DIM_CALENDAR))
        return figures.with_moving_average(series)

    def scatter(self) -> DataFrame:
        """Return demand-temperature scatter points, dropping days with no temperature."""
        return figures.scatter_points(self.daily_series())

    def temperature_trend(self) -> DataFrame:
        """Return the trend lines for the scatter chart."""
        return figures.temperature_trend(self._fact(FACT_DAILY))

    def weekly_mix(self) -> DataFrame:
        """Return the stacked weekly generation mix for the period's top technologies."""
        generation = figures.join_technology(
            self._fact(FACT_GENERATION), self._table(DIM_TECHNOLOGY)
        )
        return figures.weekly_mix(generation)

    def monthly_renewable_share(self) -> DataFrame:
        """Return the renewable share per zone and month."""
        return figures.monthly_renewable_share(self._fact(FACT_DAILY))

    def lines(self) -> DataFrame:
        """Union the three line chart series: moving average, monthly share and temperature trend.

        The first two are keyed by `point_date`, and the trend by `day_type` and `temp_mean_c`.
        """

        def to_line(
            name: str, points: DataFrame, value_col: str, **axis_cols: str
        ) -> DataFrame:
            axis_types = {
                "point_date": "date",
                "day_type": "string",
                "temp_mean_c": "double",
            }
            return points.select(
                "zone_id",
                F.lit(name).alias("line_name"),
                *(
                    (F.col(axis_cols[axis]) if axis in axis_cols else F.lit(None))
                    .cast(dtype)
                    .alias(axis)
                    for axis, dtype in axis_types.items()
                ),
                F.col(value_col).alias("line_value"),
            )

        shares = self.monthly_renewable_share()
        trend = self.temperature_trend()
        return union_all(
            [
                to_line(
                    "demand_mean",
                    self.daily_series(),
                    "mean_7d_gwh",
                    point_date="local_date",
                ),
                to_line(
                    "renewable_share", shares, "renewable_pct", point_date="month_start"
                ),
                to_line(
                    "temperature_trend",
                    trend,
                    "trend_gwh",
                    day_type="day_type",
                    temp_mean_c="temp_mean_c",
                ),
            ]
        )

    def write_csv(self, folder: str) -> list[str]:
        """Write each dataset to the folder as sorted CSV and return the paths."""
        datasets = {
            "kpis": (self.kpis(), []),
            "labels": (self.labels(), []),
            "daily_series": (self.daily_series(), ["local_date"]),
            "scatter": (self.scatter(), ["local_date"]),
            "temperature_trend": (
                self.temperature_trend(),
                ["day_type", "temp_mean_c"],
            ),
            "weekly_mix": (self.weekly_mix(), ["week_start", "stack_rank"]),
            "monthly_renewable_share": (
                self.monthly_renewable_share(),
                ["month_start"],
            ),
        }
        return [
            export_csv(df, folder, name, ["zone_id", *order_by])
            for name, (df, order_by) in datasets.items()
        ]

    def _table(self, name: str) -> DataFrame:
        return read_export(self.spark, self.export_folder, name)

    def _fact(self, name: str) -> DataFrame:
        fact = read_export(self.spark, self.export_folder, name, self.start, self.end)
        return fact.filter(F.col("zone_id").isin(*self.zones)) if self.zones else fact
