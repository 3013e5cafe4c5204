"""Answers to a whole table of dashboard requests, each for its own zone and period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmark.dashboard.figures import TOP_TECHNOLOGIES
from wattmark.functions.energy import to_gwh
from wattmark.functions.numbers import (
    exact_ratio,
    exact_sum,
    null_to_zero,
    safe_percent,
)
from wattmark.operators.periods import aggregate_periods
from wattmark.operators.ranking import top_k_per_group

REQUEST_KEY = ["request_id", "zone_id"]


def request_kpis(requests: DataFrame, fact: DataFrame) -> DataFrame:
    """The headline figures of each request. One without days stays, with `day_count` 0."""
    has_demand = F.col("demand_mwh").isNotNull()
    # The least such pair is the highest demand on its earliest date.
    peak = F.struct((-F.col("demand_mwh")).alias("negated_mwh"), "local_date")
    counters = {
        "day_count": F.lit(1).cast("long"),
        "demand_days": has_demand.cast("long"),
        "temp_days": F.col("temp_mean_c").isNotNull().cast("long"),
    }
    merges = (
        dict.fromkeys(counters, F.sum)
        | dict.fromkeys(
            ["demand_mwh", "temp_mean_c", "renewable_mwh", "total_mwh"], exact_sum
        )
        | {"peak": F.min}
    )
    periods = _distinct_periods(requests)
    # A month's days lie scattered, and each weighs less as it is than as a partial summary.
    daily = fact.repartition("zone_id").withColumns(
        {**counters, "peak": F.when(has_demand, peak)}
    )
    totals = aggregate_periods(periods, daily, ["zone_id"], merges)
    return periods.join(totals, REQUEST_KEY, "left").select(
        *REQUEST_KEY,
        null_to_zero("day_count").alias("day_count"),
        to_gwh(exact_ratio("demand_mwh", "demand_days")).alias("mean_demand_gwh"),
        safe_percent(null_to_zero("renewable_mwh"), "total_mwh").alias("renewable_pct"),
        exact_ratio("temp_mean_c", "temp_days").alias("mean_temp_c"),
        to_gwh(-F.col("peak.negated_mwh")).alias("peak_demand_gwh"),
        F.col("peak.local_date").alias("peak_date"),
    )


def request_top_technologies(
    requests: DataFrame, generation: DataFrame, k: int = TOP_TECHNOLOGIES
) -> DataFrame:
    """The `k` technologies that generated most in each request's period, ranked from 0."""

    def leaders(totals: DataFrame, period: list[str]) -> DataFrame:
        counted = totals.withColumn("generation_mwh", null_to_zero("generation_mwh"))
        order = [F.desc("generation_mwh"), "technology"]
        return top_k_per_group(counted, period, order, k, "technology_rank")

    sums = {"generation_mwh": exact_sum}
    return aggregate_periods(
        _distinct_periods(requests),
        generation,
        ["zone_id"],
        sums,
        ["technology"],
        leaders,
    ).select(
        "request_id",
        "technology_rank",
        "technology",
        to_gwh("generation_mwh").alias("generation_gwh"),
    )


def _distinct_periods(requests: DataFrame) -> DataFrame:
    return requests.select(*REQUEST_KEY, "period_start", "period_end").distinct()
