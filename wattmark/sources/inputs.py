"""Readers that load the Parquet input tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from wattmark.feeds import FEEDS, Feed, Readings
from wattmark.session import apply_tuning

SCHEMAS = {
    "zones": "zone_id long, zone_name string, market string",
    "weather_sites": "site_id long, zone_id long, city string, latitude double, longitude double",
    "extract_runs": """
        run_id long, zone_id long, run_kind string, started_at timestamp_ltz,
        logical_at timestamp_ltz, range_start date, range_end date, feeds string""",
    "api_responses": """
        response_id long, run_id long, zone_id long, feed string, site_id long, chunk_start date,
        chunk_end date, attempt int, responded_at timestamp_ltz, http_status int,
        response_body string""",
    "raw_documents": """
        doc_id long, zone_id long, feed string, month_label string, landed_at timestamp_ltz,
        envelope string""",
    "demand_history": """
        reading_id long, zone_id long, local_date date, demand_mwh double,
        extracted_at timestamp_ltz""",
    "generation_history": """
        reading_id long, zone_id long, local_date date, technology string, renewable_class string,
        generation_mwh double, mix_share double, extracted_at timestamp_ltz""",
    "weather_history": """
        reading_id long, zone_id long, city string, local_date date, temp_max_c double,
        temp_min_c double, temp_mean_c double, precip_mm double, extracted_at timestamp_ltz""",
    "report_requests": """
        request_id long, zone_id long, requested_at timestamp_ltz, period_start date,
        period_end date""",
}


def table_path(input_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table, applying any tuning settings not already set on the session."""
    return (
        apply_tuning(spark)
        .read.schema(SCHEMAS[name])
        .parquet(table_path(input_dir, name))
    )


def read_history(spark: SparkSession, input_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw history table, which contains every reading ever extracted."""
    return read_table(spark, input_dir, f"{feed.name}_history")


def read_histories(spark: SparkSession, input_dir: str) -> Readings:
    """Read the raw history tables of all feeds."""
    return Readings(*(read_history(spark, input_dir, feed) for feed in FEEDS))


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every version of the monthly raw documents, as delivered."""
    return read_table(spark, input_dir, "raw_documents")
