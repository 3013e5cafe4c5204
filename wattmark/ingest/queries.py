"""Queries that run each extraction step on an input folder's run log and recorded responses."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmark.functions import payloads
from wattmark.functions.dates import inclusive_day_count, month_label, time_bucket
from wattmark.ingest import addresses, planning
from wattmark.ingest.extract import extract
from wattmark.ingest.fetch import fetch_json
from wattmark.ingest.transports import REQUEST_KEY, RecordedTransport
from wattmark.operators import periods
from wattmark.plans.bronze import parse_envelopes
from wattmark.plans.entries import entry_list
from wattmark.scratch import new_scratch_path
from wattmark.sources.inputs import read_table
from wattmark.sources.landing import DOCUMENT_KEY, LandingArea
from wattmark.sources.tables import Table

SECOND_DELIVERY = dt.datetime(2025, 2, 1, tzinfo=dt.UTC)
GRID_TEMPLATE = "https://grid.example/{zone_id}/{endpoint}"


def month_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Split each backfill's date range into monthly chunks, one per raw document."""
    backfills = read_table(spark, folder, "extract_runs").filter(planning.is_backfill())
    return periods.month_chunks(backfills, "range_start", "range_end").select(
        "run_id",
        month_label("chunk_start").alias("month_label"),
        "chunk_start",
        "chunk_end",
        inclusive_day_count("chunk_start", "chunk_end").alias("day_count"),
    )


def restatement_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each daily run's restatement window and the number of days and months it spans."""
    runs = read_table(spark, folder, "extract_runs").filter(~planning.is_backfill())
    month_diff = F.months_between(time_bucket("window_end", "month"), "window_start")
    return planning.with_restatement_window(runs).select(
        "run_id",
        "zone_id",
        "window_start",
        "window_end",
        inclusive_day_count("window_start", "window_end").alias("day_count"),
        (month_diff + 1).cast("long").alias("month_count"),
    )


def request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return every planned API request with its endpoint and parameters."""
    runs = read_table(spark, folder, "extract_runs")
    requests = planning.plan_requests(runs, read_table(spark, folder, "weather_sites"))
    param_cols = ["start_param", "end_param", "latitude", "longitude", "other_params"]
    return requests.select(*REQUEST_KEY, "endpoint", *param_cols)


def grid_request_addresses(
    spark: SparkSession, folder: str, url_template: str = GRID_TEMPLATE
) -> DataFrame:
    """Return the grid URLs that a live extraction would call, with a request count for each."""
    requests = planning.plan_grid_requests(read_table(spark, folder, "extract_runs"))
    addresses.validate_zone_urls(requests, url_template)
    url = addresses.request_address(url_template).alias("address")
    return requests.groupBy(url, "zone_id", "feed").agg(
        F.count("*").alias("request_count")
    )


def fetch_with_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome, attempt count and total backoff time of each recorded request."""
    responses = read_table(spark, folder, "api_responses")
    return fetch_json(
        responses.select(*REQUEST_KEY).distinct(), RecordedTransport(responses)
    ).select(
        *REQUEST_KEY,
        "outcome",
        "attempts_used",
        "wait_seconds",
        "response_id",
        F.length("response_body").cast("long").alias("body_chars"),
    )


def extract_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Extract demand and generation for all runs and return each landed document's entry count."""
    documents = _run_extraction(spark, folder, planning.GRID_SOURCE, sites=None)
    entry_count = F.size(entry_list()).cast("long")
    return documents.select(
        *DOCUMENT_KEY, "extracted_at", entry_count.alias("entry_count")
    )


def extract_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Extract weather data for all runs and return one row per landed document and city."""
    sites = read_table(spark, folder, "weather_sites")
    cities = F.posexplode(payloads.parse_weather_cities(F.col("payload"))).alias(
        "list_index", "element"
    )
    entries = payloads.city_entries(F.col("element"), F.col("list_index"))
    return (
        _run_extraction(spark, folder, planning.WEATHER_SOURCE, sites)
        .select("*", cities)
        .select(
            "zone_id",
            "month_label",
            F.col("list_index").cast("long"),
            F.col("element")[payloads.CITY_FIELD].alias("city"),
            "extracted_at",
            F.size(entries).cast("long").alias("entry_count"),
        )
    )


def raw_month_replace(
    spark: SparkSession, folder: str, batch_cutoff: dt.datetime = SECOND_DELIVERY
) -> DataFrame:
    """Land the documents in two batches and return the current version per zone, feed and month."""
    documents = read_table(spark, folder, "raw_documents")
    landing = LandingArea(spark, new_scratch_path(spark, "raw"))
    landing.land(documents.filter(F.col("landed_at") < batch_cutoff))
    landing.land(documents.filter(F.col("landed_at") >= batch_cutoff))
    current_docs = landing.read().select(
        *DOCUMENT_KEY, "doc_id", F.md5("envelope").alias("envelope_md5")
    )
    version_count = F.count_distinct("doc_id").alias("version_count")
    return current_docs.join(
        documents.groupBy(*DOCUMENT_KEY).agg(version_count), DOCUMENT_KEY
    )


def failed_request_report(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all runs on top of the existing raw documents and return the failed requests."""
    landing = LandingArea(spark, new_scratch_path(spark, "raw"))
    landing.land(read_table(spark, folder, "raw_documents"))
    sites = read_table(spark, folder, "weather_sites")
    return _extract_into(landing, folder, planning.ALL_SOURCES, sites).read()


def _run_extraction(
    spark: SparkSession, folder: str, source: str, sites: DataFrame | None
) -> DataFrame:
    landing = LandingArea(spark, new_scratch_path(spark, "raw"))
    _extract_into(landing, folder, source, sites)
    return parse_envelopes(landing.read())


def _extract_into(
    landing: LandingArea, folder: str, source: str, sites: DataFrame | None
) -> Table:
    """Replay all logged runs and return the table of failed requests."""
    spark = landing.spark
    failures = Table(spark, new_scratch_path(spark, "failed-requests"))
    extract(
        runs=read_table(spark, folder, "extract_runs"),
        sites=sites,
        transport=RecordedTransport(read_table(spark, folder, "api_responses")),
        landing=landing,
        failures=failures,
        source=source,
    )
    return failures
