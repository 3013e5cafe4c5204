"""Metrics for late-arriving data and for drift when rebuilding from the latest documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmark.feeds import SERIES_DAY, WEATHER, Feed
from wattmark.functions.dates import utc_date
from wattmark.functions.numbers import exact_difference, exact_sum, safe_percent
from wattmark.operators.joins import join_lookup
from wattmark.operators.versions import latest_per_key
from wattmark.plans.bronze import is_readable, parse_envelopes
from wattmark.plans.entries import READING_VERSION, parse_mixed_entries
from wattmark.scratch import staged
from wattmark.sources.landing import DOCUMENT_KEY


def error_by_age(history: DataFrame, feed: Feed) -> DataFrame:
    """Aggregate the error of superseded readings against final values, by age at extraction.

    Age is measured in days.
    """
    readings = history.filter(feed.is_loadable()).select(
        *feed.keys, *READING_VERSION, F.col(feed.main_measure).alias("value")
    )
    # Most keys were extracted only once and are filtered out before the join.
    final_readings = (
        readings.groupBy(*feed.keys)
        .agg(
            F.min("extracted_at").alias("first_at"),
            F.max(F.struct(*READING_VERSION, "value")).alias("final"),
        )
        .filter(F.col("first_at") < F.col("final.extracted_at"))
    )
    age_days = F.datediff(utc_date("extracted_at"), "local_date").cast("long")
    value = F.col("value")
    final_value = F.col("final_value")
    superseded = (
        join_lookup(readings, final_readings, feed.keys, "inner")
        .filter(F.col("extracted_at") < F.col("final.extracted_at"))
        .withColumns({"age_days": age_days, "final_value": F.col("final.value")})
        .select("reading_id", "age_days", value, final_value)
        .distinct()
        .withColumn("error", F.abs(exact_difference(value, final_value)))
    )
    stats_by_age = superseded.groupBy(F.lit(feed.name).alias("feed"), "age_days").agg(
        F.count("*").alias("reading_count"),
        F.count_if(~value.eqNullSafe(final_value)).alias("revised_count"),
        exact_sum("error").alias("error"),
        exact_sum(F.when(value.isNotNull(), F.abs(final_value))).alias("size"),
    )
    return stats_by_age.withColumn("error_pct", safe_percent("error", "size")).drop(
        "error", "size"
    )


def publication_lag(history: DataFrame) -> DataFrame:
    """Return per-zone counts of initially null and later backfilled city-days, and their lag."""
    has_value = F.col("temp_mean_c").isNotNull()
    latest_has_value = F.max(F.when(has_value, F.col("reading_id"))) == F.max(
        "reading_id"
    )
    city_days = (
        history.filter(WEATHER.is_loadable())
        .groupBy(*WEATHER.keys, "extracted_at")
        .agg(latest_has_value.alias("is_published"))
        .groupBy(*WEATHER.keys)
        .agg(
            F.min("extracted_at").alias("first_at"),
            F.min(F.when(F.col("is_published"), F.col("extracted_at"))).alias(
                "published_at"
            ),
        )
    )
    is_late = ~F.col("published_at").eqNullSafe(F.col("first_at"))
    lag_days = F.when(
        is_late, F.datediff(utc_date("published_at"), "local_date").cast("long")
    )
    return city_days.groupBy("zone_id").agg(
        F.count("*").alias("city_days"),
        F.count_if(is_late).alias("late_days"),
        F.count(lag_days).alias("healed_days"),
        F.avg(lag_days).alias("mean_lag_days"),
        F.max(lag_days).alias("max_lag_days"),
    )


def rebuild_drift(documents: DataFrame) -> DataFrame:
    """Return the keys where silver loaded from all documents differs from a rebuild.

    A rebuild reads only the most recently landed readable document per zone, feed and month. A key
    is `lost` if it is missing from that document and `changed` if its value differs.
    """
    arrival_order = ["landed_at", "doc_id"]
    version = F.struct("extracted_at", "doc_id", "position", "value").alias("version")
    entries = staged(
        parse_mixed_entries(parse_envelopes(documents).filter(is_readable())).select(
            *SERIES_DAY, "month_label", *arrival_order, "is_loadable", version
        )
    )
    landed_docs = entries.select(*DOCUMENT_KEY, *arrival_order).distinct()
    latest_docs = latest_per_key(landed_docs, DOCUMENT_KEY, arrival_order).select(
        "doc_id", F.lit(True).alias("survives")
    )
    loaded = F.max("version")
    rebuilt = F.max(F.when(F.col("survives"), F.col("version")))
    drift_kind = F.when(rebuilt.isNull(), "lost").when(
        ~loaded["value"].eqNullSafe(rebuilt["value"]), "changed"
    )
    return (
        join_lookup(entries.filter("is_loadable"), latest_docs, ["doc_id"])
        .groupBy(*SERIES_DAY)
        .agg(
            drift_kind.alias("drift_kind"),
            loaded["value"].alias("loaded_value"),
            rebuilt["value"].alias("rebuilt_value"),
        )
        .dropna(subset=["drift_kind"])
    )
