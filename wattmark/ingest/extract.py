"""The extraction job: fetch the data for each run and land it as monthly raw documents."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmark.feeds import WEATHER
from wattmark.functions.dates import month_label, format_utc_timestamp
from wattmark.functions.json_values import json_object_sql
from wattmark.functions.payloads import CITY_FIELD
from wattmark.ingest import planning
from wattmark.ingest.fetch import fetch_json, succeeded
from wattmark.ingest.transports import REQUEST_KEY, RetryPolicy, Transport
from wattmark.operators.joins import join_lookup, union_all
from wattmark.operators.versions import latest_per_key
from wattmark.scratch import held, staged
from wattmark.session import run_concurrently
from wattmark.sources.landing import DOCUMENT_KEY, LandingArea
from wattmark.sources.tables import PARQUET_OPTIONS, Table

logger = logging.getLogger(__name__)

CHUNK_KEY = ["run_id", "zone_id", "feed", "chunk_start"]
GRID_REQUEST_KEY = ["run_id", "feed", "chunk_start"]
ENVELOPE_TEMPLATE = '{"extracted_at": "%s", "source": "%s", "payload": %s}'


def extract(
    runs: DataFrame,
    sites: DataFrame | None,
    transport: Transport,
    landing: LandingArea,
    failures: Table,
    source: str = planning.ALL_SOURCES,
    policy: RetryPolicy = RetryPolicy(),
) -> int:
    """Fetch the runs' date ranges and overwrite the documents of successfully fetched months.

    Returns the number of requests without a usable response, and logs a warning if there are any.

    Args:
        runs: Rows with the `extract_runs` schema, built by `planning` from zones and a date range.
        sites: The weather sites of each zone. Not required for the `grid` source.
        failures: Table to which failed requests are appended. `month_state` is `renewed` if another
            run fetched the document, `kept` if an earlier document is retained, or else `missing`.
        source: `all`, `grid` or `weather`.
    """
    if source not in planning.SOURCES:
        raise ValueError(
            f"The source must be one of {planning.SOURCES}, not {source!r}"
        )
    source_results = []
    if source != planning.WEATHER_SOURCE:
        requests = planning.plan_grid_requests(runs)
        feeds = list(planning.GRID_ENDPOINTS)
        source_results.append(
            fetch_json(requests, transport, policy, GRID_REQUEST_KEY, feeds)
        )
    if source != planning.GRID_SOURCE:
        requests = planning.plan_weather_requests(runs, sites)
        source_results.append(
            fetch_json(requests, transport, policy, feeds=[WEATHER.name])
        )

    with held(union_all(source_results), **PARQUET_OPTIONS) as fetched:
        documents = to_documents(fetched)
        failed = fetched.filter(~succeeded())
        latest = latest_per_key(documents, DOCUMENT_KEY, ["landed_at", "run_id"])
        report = _build_failure_report(failed, documents, landing.current)
        writes = [
            partial(landing.land, latest),
            partial(failures.append_new, report, REQUEST_KEY),
        ]
        num_failed, *_ = run_concurrently(runs.sparkSession, [failed.count, *writes])
    if num_failed:
        logger.warning(
            "%d requests brought no usable answer; see %s", num_failed, failures.path
        )
    return num_failed


def _build_failure_report(
    failed: DataFrame, documents: DataFrame, current: Table
) -> DataFrame:
    """Return the failed requests with their `month_state`. `current` is read eagerly."""
    failed = failed.withColumn("month_label", month_label("chunk_start"))
    docs_by_state = {"renewed": documents}
    if current.exists():
        current.recover()
        existing_docs = current.read_partitions(current.partitions_of(failed))
        docs_by_state["kept"] = staged(existing_docs.select(DOCUMENT_KEY))
    for state, state_docs in docs_by_state.items():
        state_lookup = state_docs.select(
            *DOCUMENT_KEY, F.lit(state).alias(state)
        ).distinct()
        failed = join_lookup(failed, state_lookup, DOCUMENT_KEY)
    return failed.select(
        *REQUEST_KEY,
        "zone_id",
        "month_label",
        "outcome",
        "last_status",
        F.coalesce(*docs_by_state, F.lit("missing")).alias("month_state"),
    )


def to_documents(fetched: DataFrame) -> DataFrame:
    """Wrap each successful monthly chunk in an envelope with its source and extraction time."""
    is_weather = F.col("feed") == WEATHER.name
    grid_payloads = fetched.filter(~is_weather & succeeded()).select(
        *CHUNK_KEY, "responded_at", F.col("response_body").alias("payload")
    )
    envelope = F.format_string(
        ENVELOPE_TEMPLATE, format_utc_timestamp("responded_at"), "feed", "payload"
    )
    return grid_payloads.unionByName(
        combine_weather_responses(fetched.filter(is_weather))
    ).select(
        "run_id",
        "zone_id",
        "feed",
        month_label("chunk_start").alias("month_label"),
        F.col("responded_at").alias("landed_at"),
        envelope.alias("envelope"),
    )


def combine_weather_responses(fetched: DataFrame) -> DataFrame:
    """Combine the weather responses for each run and month into one JSON array, ordered by site.

    A chunk with a missing site is dropped entirely, because landing it would silently bias the
    zone's mean temperature. Each array is one document, so it is bounded by the document size.
    """
    responses = F.sort_array(
        F.collect_list(F.struct("site_id", _tagged_body().alias("body")))
    )
    return (
        fetched.groupBy(*CHUNK_KEY)
        .agg(
            F.bool_and(succeeded()).alias("is_complete"),
            F.max("responded_at").alias("responded_at"),
            F.concat(
                F.lit("["), F.array_join(responses["body"], ", "), F.lit("]")
            ).alias("payload"),
        )
        .filter("is_complete")
        .drop("is_complete")
    )


def _tagged_body() -> Column:
    fields = F.expr(json_object_sql("response_body", "map<string, variant>"))
    other_fields = F.map_filter(fields, lambda name, _: name != CITY_FIELD)
    city_tag = F.create_map(F.lit(CITY_FIELD), F.col("city").cast("variant"))
    return F.to_json(F.map_concat(other_fields, city_tag))
