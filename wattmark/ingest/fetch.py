"""Fetch responses for a DataFrame of requests and record the outcome of each."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmark.functions.json_values import allow_duplicate_json_keys, json_object_sql
from wattmark.ingest.transports import HTTP_OK, REQUEST_KEY, RetryPolicy, Transport
from wattmark.operators.ranking import top_k_per_group

OK, BAD_BODY, FAILED = "ok", "bad_body", "failed"


def fetch_json(
    requests: DataFrame,
    transport: Transport,
    policy: RetryPolicy = RetryPolicy(),
    join_keys: Sequence[str] = tuple(REQUEST_KEY),
    feeds: Sequence[str] = (),
) -> DataFrame:
    """Join each request to the response from its first attempt with HTTP status 200.

    Adds the response's `response_id`, `responded_at` and `response_body`, plus `last_status`,
    `attempts_used`, `wait_seconds` and `outcome`. The outcome is `ok` if the body is one complete
    JSON object, `bad_body` if it is not, and `failed` if retries were exhausted without a 200.
    Failures are returned as ordinary rows, so they never abort the other requests.

    Args:
        join_keys: Columns for the null-safe join between attempts and requests.
        feeds: The requests' feeds, if known. Attempts for other feeds are then filtered out before
            the shuffle.
    """
    allow_duplicate_json_keys(requests.sparkSession)
    request_key = F.struct(*join_keys).alias("request_key")
    is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    response_cols = ["attempt", "response_id", "responded_at", "response_body"]
    terminal_attempts = (
        transport.attempts(requests, policy)
        .filter(F.col("feed").isin(*feeds) if feeds else F.lit(True))
        .filter(F.col("attempt").between(1, policy.attempts))
        .filter(is_http_ok | (F.col("attempt") == policy.attempts))
        .select(
            request_key,
            F.struct(~is_http_ok, "attempt", "response_id").alias("precedence"),
            F.col("http_status").cast("long").alias("last_status"),
            *(F.when(is_http_ok, F.col(name)).alias(name) for name in response_cols),
        )
    )
    is_json_object = F.expr(json_object_sql("response_body", "struct<>")).isNotNull()
    responses = top_k_per_group(
        terminal_attempts, ["request_key"], ["precedence"]
    ).withColumn(
        "outcome", F.when(is_json_object, OK).when(F.isnotnull("attempt"), BAD_BODY)
    )
    failed_attempts = F.coalesce(F.col("attempt") - 1, F.lit(policy.attempts))
    cumulative_waits = F.lit(list(accumulate(policy.waits, initial=0)))
    return (
        requests.select("*", request_key)
        .join(responses, "request_key", "left")
        .withColumns(
            {
                "outcome": F.coalesce("outcome", F.lit(FAILED)),
                "attempts_used": F.coalesce("attempt", F.lit(policy.attempts)).cast(
                    "long"
                ),
                "wait_seconds": F.get(cumulative_waits, failed_attempts).cast("long"),
            }
        )
        .drop("request_key", "precedence", "attempt")
    )


def succeeded() -> Column:
    """Return whether a fetched request has a valid response body that can be landed."""
    return F.col("outcome") == OK
