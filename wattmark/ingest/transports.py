"""Transports that execute API requests over HTTP or replay recorded responses."""

import datetime as dt
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattmark.feeds import WEATHER
from wattmark.ingest.addresses import request_address, validate_zone_urls
from wattmark.scratch import staged
from wattmark.sources.inputs import SCHEMAS

HTTP_OK = 200
REQUEST_KEY = ["run_id", "feed", "chunk_start", "site_id"]

# Sends a single GET request: (url, timeout_seconds) -> (status, body).
HttpGet = Callable[[str, int], tuple[int | None, str | None]]


@dataclass(frozen=True)
class RetryPolicy:
    """Attempt limit, timeout and exponential backoff. The delay doubles after each failure."""

    attempts: int = 3
    timeout_seconds: int = 30
    first_wait_seconds: int = 1

    @property
    def waits(self) -> list[int]:
        """The backoff delay in seconds after each failed attempt."""
        return [self.first_wait_seconds << attempt for attempt in range(self.attempts)]


class Transport(Protocol):
    """Interface for executing API requests."""

    def attempts(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return a log with one row per attempt, matching the `api_responses` schema."""


@dataclass(frozen=True)
class RecordedTransport:
    """Transport that replays an attempt log to reproduce past runs offline."""

    log: DataFrame

    def attempts(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return the full log. Rows with no matching request are ignored downstream."""
        return self.log


def http_get(url: str, timeout_seconds: int) -> tuple[int | None, str | None]:
    """Return a GET request's status and body, or (None, None) on a timeout or connection error."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends HTTP requests from the executors.

    Attributes:
        grid_url: URL template for the grid API. See `addresses` for the format.
        weather_url: URL template for the weather API.
        connections: Maximum number of concurrent requests, to stay within the APIs' limits.
        get: Function that sends a single request.
        sleep: Function that waits between attempts.
    """

    grid_url: str
    weather_url: str
    connections: int = 8
    get: HttpGet = http_get
    sleep: Callable[[float], None] = time.sleep

    def attempts(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Send the requests eagerly and materialize the log so later steps do not resend them."""
        validate_zone_urls(requests.where(F.col("feed") != WEATHER.name), self.grid_url)
        schema = StructType.fromDDL(SCHEMAS["api_responses"])
        fetch = partial(
            _fetch_with_retries, policy=policy, get=self.get, sleep=self.sleep
        )
        url_requests = requests.withColumn("url", self.url()).repartition(
            self.connections, *REQUEST_KEY
        )
        log = url_requests.mapInArrow(
            partial(_fetch_batches, fetch, to_arrow_schema(schema)), schema
        )
        return staged(
            log.withColumn("response_id", F.xxhash64(*REQUEST_KEY, "attempt"))
        )

    def url(self) -> Column:
        """Build the full URL for each request."""
        weather_url, grid_url = map(request_address, (self.weather_url, self.grid_url))
        return F.when(F.col("feed") == WEATHER.name, weather_url).otherwise(grid_url)


def _fetch_batches(
    fetch: Callable[[str], Iterator[dict]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for request in batch.to_pylist():
            log_rows = [request | attempt for attempt in fetch(request["url"])]
            yield pa.RecordBatch.from_pylist(log_rows, schema)


def _fetch_with_retries(
    url: str, policy: RetryPolicy, get: HttpGet, sleep: Callable[[float], None]
) -> Iterator[dict[str, Any]]:
    for attempt, backoff_seconds in enumerate(policy.waits, start=1):
        status, body = get(url, policy.timeout_seconds)
        yield {
            "attempt": attempt,
            "responded_at": dt.datetime.now(dt.UTC),
            "http_status": status,
            "response_body": body,
        }
        if status == HTTP_OK:
            return
        sleep(backoff_seconds)
