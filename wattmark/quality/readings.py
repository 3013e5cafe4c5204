"""Audits that identify the invalid readings behind the data tests' failure counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmark.feeds import DEMAND, SERIES_DAY, WEATHER, ZONE_DAY, Feed, Readings
from wattmark.functions.dates import time_bucket
from wattmark.functions.energy import ACCEPTED_CLASSES, PLAUSIBLE_TEMP_C
from wattmark.functions.numbers import (
    exact_difference,
    exact_ratio,
    exact_sum,
    null_to_zero,
)
from wattmark.operators.checks import check_accepted_values, out_of_range
from wattmark.operators.joins import join_lookup
from wattmark.operators.periods import date_span, date_spine
from wattmark.operators.sizing import MAX_WINDOW_ROWS, split_skewed_series
from wattmark.operators.versions import latest_per_key
from wattmark.plans.entries import READING_VERSION, current_rows

GRAND_TOTAL_CLASS = "total"


def find_duplicate_keys(
    histories: Readings, max_zone_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Find duplicate keys, distinguishing redeliveries, new versions and ties.

    Rows are aggregated by reading, then by extraction, then by key. Non-skewed zones share one
    shuffle across all three aggregations. Zones with more than `max_zone_rows` rows use map-side
    partial aggregation at each step, so a hot key cannot overload a single partition.
    """
    readings = histories._replace(demand=histories.demand.dropna(subset=["local_date"]))
    split = split_skewed_series(
        readings.stacked(*READING_VERSION), "zone_id", max_zone_rows
    )
    duplicates = _count_duplicates(split.ordinary.repartition(split.tasks, "zone_id"))
    return (
        duplicates
        if split.crowded is None
        else duplicates.union(_count_duplicates(split.crowded))
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*SERIES_DAY, *READING_VERSION)
        .agg(F.count("*").alias("rows"))
        .groupBy(*SERIES_DAY, "extracted_at")
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("readings"))
        .groupBy(*SERIES_DAY)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("readings").alias("reading_count"),
            F.count("*").alias("extraction_count"),
            (F.max_by("readings", "extracted_at") > 1).alias("tied_at_latest"),
        )
        .filter(F.col("row_count") > 1)
    )


def row_rule_violations(history: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per reading and violated rule, with an `is_current` flag.

    The current row is computed only for the few keys that have a violation.
    """
    rules = _row_rules(feed)
    violated_rules = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    invalid_df = (
        history.filter(F.greatest(*rules.values()))
        .select(*feed.keys, "reading_id", feed.main_measure)
        .distinct()
    )
    versions_df = join_lookup(
        history, invalid_df.select(*feed.keys).distinct(), feed.keys, "left_semi"
    )
    current_df = current_rows(versions_df, feed).select(
        "reading_id", F.lit(True).alias("is_current")
    )
    bad_value = F.when(
        ~F.col("rule_name").endswith("not_null"), F.col(feed.main_measure)
    )
    return (
        invalid_df.join(current_df, "reading_id", "left")
        .withColumn("rule_name", F.explode(F.array_compact(violated_rules)))
        .select(
            F.lit(feed.name).alias("feed"),
            "reading_id",
            "rule_name",
            *ZONE_DAY,
            bad_value.alias("bad_value"),
            F.col("is_current").isNotNull().alias("is_current"),
        )
    )


def find_invalid_classes(generation: DataFrame) -> DataFrame:
    """Return each zone's classes that are not in the accepted list, with their total generation."""
    aggregations = [
        F.count_distinct("technology").alias("technology_count"),
        *date_span(),
        exact_sum("generation_mwh").alias("generation_mwh"),
    ]
    return check_accepted_values(
        generation,
        "renewable_class",
        ACCEPTED_CLASSES,
        by=["zone_id"],
        details=aggregations,
    )


def count_orphans(histories: Readings, zones: DataFrame, sites: DataFrame) -> DataFrame:
    """Count each zone's current rows that have no matching zone, site or same-day demand row.

    Only keys are needed, and every loadable key has exactly one current row, so versions are not
    compared. The days of each series are packed into a monthly bitmask before the first shuffle,
    which reduces the join input about 30x.
    """
    day_bit = F.expr("shiftleft(1, day(local_date) - 1)")
    monthly_df = (
        histories.map(lambda history, feed: history.filter(feed.is_loadable()))
        .stacked()
        .withColumn("month", time_bucket("local_date", "month"))
        .groupBy("feed", "zone_id", "series_name", "month")
        .agg(F.bit_or(day_bit).alias("days"))
    )
    demand_df = monthly_df.filter(F.col("feed") == DEMAND.name)
    parent_dfs = [
        demand_df.select("zone_id", "month", F.col("days").alias("demand_days")),
        zones.select("zone_id", F.lit(True).alias("is_zone")),
        sites.select(
            "zone_id", F.col("city").alias("series_name"), F.lit(True).alias("is_site")
        ),
    ]
    for parent_df in parent_dfs:
        monthly_df = join_lookup(
            monthly_df, parent_df.distinct(), parent_df.columns[:-1]
        )

    day_mask = F.col("days")
    orphan_masks = {
        "zone_known": F.when(F.isnull("is_zone"), day_mask),
        "city_known": F.when(
            (F.col("feed") == WEATHER.name) & F.isnull("is_site"), day_mask
        ),
        "date_has_demand": day_mask.bitwiseAND(
            F.bitwise_not(null_to_zero("demand_days"))
        ),
    }
    masks_by_rule = F.map_from_arrays(
        F.lit([*orphan_masks]), F.array(*orphan_masks.values())
    )
    return (
        monthly_df.select(
            "feed",
            "zone_id",
            "month",
            F.explode(masks_by_rule).alias("rule_name", "days"),
        )
        .filter(day_mask != 0)
        .withColumn("month_end", F.last_day("month"))
        .transform(date_spine, "month", "month_end")
        .filter(day_mask.bitwiseAND(day_bit) != 0)
        .groupBy("feed", "rule_name", "zone_id")
        .agg(
            F.count("*").alias("orphan_rows"),
            F.count_distinct("local_date").alias("orphan_dates"),
            *date_span(),
        )
    )


def find_unreconciled_days(
    history: DataFrame,
    current_df: DataFrame,
    abs_tol_mwh: float = 0.5,
    rel_tol: float = 0.001,
) -> DataFrame:
    """Find days where summed generation differs from the reported total beyond both tolerances."""
    grand_totals = history.filter(F.col("renewable_class") == GRAND_TOTAL_CLASS)
    reported_totals = (
        latest_per_key(
            grand_totals.dropna(subset=["local_date"]), ZONE_DAY, READING_VERSION
        )
        .select(*ZONE_DAY, F.col("generation_mwh").alias("reported_mwh"))
        .dropna(subset=["reported_mwh"])
    )
    computed_totals = current_df.groupBy(*ZONE_DAY).agg(
        exact_sum("generation_mwh").alias("summed_mwh"),
        F.count("*").alias("technology_count"),
    )
    relative_diff = F.abs(exact_ratio("gap_mwh", "reported_mwh"))
    return (
        reported_totals.join(computed_totals, ZONE_DAY, "left")
        .select(
            *ZONE_DAY,
            "reported_mwh",
            null_to_zero("summed_mwh").alias("summed_mwh"),
            exact_difference(null_to_zero("summed_mwh"), "reported_mwh").alias(
                "gap_mwh"
            ),
            null_to_zero("technology_count").alias("technology_count"),
        )
        .filter(F.abs("gap_mwh") > abs_tol_mwh)
        .filter((F.col("reported_mwh") == 0) | (relative_diff > rel_tol))
    )


def _row_rules(feed: Feed) -> dict[str, Column]:
    rules = {
        "date_not_null": F.isnull("local_date"),
        "name_not_null": feed.series_name().isNull(),
    }
    if feed == DEMAND:
        rules["mwh_not_null"] = F.isnull("demand_mwh")
        rules["mwh_positive"] = out_of_range("demand_mwh", low=0, inclusive=False)
    if feed == WEATHER:
        rules["mean_in_range"] = out_of_range("temp_mean_c", *PLAUSIBLE_TEMP_C)
    return rules
