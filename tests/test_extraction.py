"""Tests for request planning, fetching and landing, using fake services, URLs and responses."""

import io
import json
import urllib.error

import pytest
from pyspark.sql import functions as F

from tests.samples import at, day, collect_sorted_rows
from wattmark.ingest import planning
from wattmark.ingest.extract import extract
from wattmark.ingest.fetch import fetch_json
from wattmark.ingest.transports import HttpTransport, RecordedTransport, http_get
from wattmark.sources.inputs import SCHEMAS
from wattmark.sources.landing import LandingArea
from wattmark.sources.tables import Table

MARCH = day("2025-03-01")


@pytest.fixture
def zones(frame):
    return frame("zone_id long", (1,))


@pytest.fixture
def sites(frame):
    return frame(
        SCHEMAS["weather_sites"], (10, 1, 'l\'"a"', 41.5, 2.0), (9, 1, "ñ", 40.25, -3.5)
    )


@pytest.mark.parametrize(
    ("started", "first", "last"),
    [
        ("2025-03-08T23:59", "2025-02-01", "2025-03-07"),
        ("2025-03-09T00:00", "2025-03-01", "2025-03-08"),
        ("2025-01-03T06:00", "2024-12-01", "2025-01-02"),
    ],
)
def test_daily_restatement_window_begins_at_month_start(zones, started, first, last):
    windows = planning.with_restatement_window(planning.daily_runs(zones, at(started)))
    assert collect_sorted_rows(windows, "window_start", "window_end") == [
        (day(first), day(last))
    ]


def test_backfill_range_expands_to_full_months_capped_at_yesterday(zones):
    def get_backfill_range(start, end):
        runs = planning.backfill_runs(
            zones, at("2025-03-10T06:00"), day(start), day(end)
        )
        return collect_sorted_rows(runs, "range_start", "range_end")

    assert get_backfill_range("2025-01-15", "2025-02-03") == [
        (day("2025-01-01"), day("2025-02-28"))
    ]
    assert get_backfill_range("2025-03-02", "2025-03-03") == [
        (MARCH, day("2025-03-09"))
    ]
    assert get_backfill_range("2025-01-15", "2025-01-14") == []


def test_fetch_retries_with_backoff_and_is_not_recomputed(zones, sites, tmp_path):
    call_log = tmp_path / "calls.txt"
    call_log.touch()
    responses = {
        "demanda": [(500, None), (None, None), (200, '{"a": 1}')],
        "generacion": [(204, ""), (503, None), (429, None), (200, "{}")],
        "latitude=40.25": [(200, '{"cut": '), (200, "{}")],
        "latitude=41.5": [(200, "{}")],
    }

    def append_log(line):
        with call_log.open("a") as file:
            print(line, file=file)

    def fake_get(url, timeout_seconds):
        call_count = call_log.read_text().count(url)
        append_log(f"{url} within {timeout_seconds}")
        return next(
            attempts for url_part, attempts in responses.items() if url_part in url
        )[call_count]

    transport = HttpTransport(
        "https://grid.test/data/", "https://sky.test/v1", 1, fake_get, append_log
    )
    runs = planning.daily_runs(zones, at("2025-03-10T06:00"))
    fetched = fetch_json(planning.plan_requests(runs, sites), transport)
    for _ in range(2):
        assert collect_sorted_rows(
            fetched, "feed", "site_id", "outcome", "attempts_used", "wait_seconds"
        ) == [
            ("demand", None, "ok", 3, 3),
            ("generation", None, "failed", 3, 7),
            ("weather", 9, "bad_body", 1, 0),
            ("weather", 10, "ok", 1, 0),
        ]

    lines = call_log.read_text().splitlines()
    assert sorted(line for line in lines if line.isdigit()) == ["1", "1", "2", "2", "4"]
    assert sum(line.endswith("within 30") for line in lines) == 8
    assert {
        "https://grid.test/data/demanda/evolucion?start_date=2025-03-01T00%3A00"
        "&end_date=2025-03-09T23%3A59&time_trunc=day within 30",
        "https://sky.test/v1/archive?latitude=40.25&longitude=-3.5&start_date=2025-03-01"
        f"&end_date=2025-03-09&{planning.WEATHER_PARAMETERS} within 30",
    } < set(lines)


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (None, (200, "ñ")),
        (urllib.error.HTTPError("", 503, "busy", {}, None), (503, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_failures_instead_of_raising(monkeypatch, error, expected):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        if error:
            raise error
        return FakeResponse("ñ".encode())

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert http_get("https://grid.test", 30) == expected


def test_failed_request_preserves_existing_monthly_document(
    spark, frame, sites, tmp_path
):
    landing = LandingArea(spark, str(tmp_path / "raw"))
    failures = Table(spark, str(tmp_path / "failures"))

    def run_extract(run_id, *responses):
        started_at = at(f"2025-03-1{run_id}T06:00:00.000123")
        runs = frame(
            SCHEMAS["extract_runs"], (run_id, 1, "daily", started_at, *[None] * 4)
        )
        response_rows = [
            (
                response_id,
                run_id,
                1,
                feed,
                site_id,
                MARCH,
                MARCH,
                1,
                started_at,
                200,
                body,
            )
            for response_id, (feed, site_id, body) in enumerate(responses)
        ]
        transport = RecordedTransport(
            frame(SCHEMAS["api_responses"], *response_rows, *response_rows)
        )
        return extract(runs, sites, transport, landing, failures)

    run_extract(
        1,
        ("demand", None, '{"run": 1}'),
        ("generation", None, '{"run":  1.0}'),
        ("weather", 10, " {} "),
        ("weather", 9, '{"ciudad": "wrong", "daily": null}'),
    )
    second_responses = (
        ("demand", None, '{"run": 2}'),
        ("generation", None, "[]"),
        ("weather", 9, "{}"),
    )
    assert run_extract(2, *second_responses) == run_extract(2, *second_responses) == 2

    envelopes = dict(collect_sorted_rows(landing.read(), "feed", "envelope"))
    assert json.loads(envelopes["demand"])["payload"] == {"run": 2}
    assert envelopes["generation"] == (
        '{"extracted_at": "2025-03-11T06:00:00.000123+00:00", "source": "generation", '
        '"payload": {"run":  1.0}}'
    )
    expected_cities = [{"daily": None, "ciudad": "ñ"}, {"ciudad": 'l\'"a"'}]
    assert json.loads(envelopes["weather"])["payload"] == expected_cities
    assert collect_sorted_rows(
        failures.read(), "feed", "site_id", "outcome", "last_status", "month_state"
    ) == [
        ("generation", None, "bad_body", 200, "kept"),
        ("weather", 10, "failed", None, "kept"),
    ]


def test_multi_zone_extract_requires_zone_specific_urls(spark, frame, tmp_path):
    runs = planning.daily_runs(
        frame("zone_id long", (1,), (2,)), at("2025-03-10T06:00")
    )
    landing = LandingArea(spark, f"{tmp_path}/raw")
    failures = Table(spark, f"{tmp_path}/failures")

    def run_extract(url_template):
        def fake_get(url, timeout_seconds):
            return 200, json.dumps({"zone": url.split("/")[3]})

        transport = HttpTransport(url_template, "https://sky.test", 1, fake_get)
        return extract(runs, None, transport, landing, failures, planning.GRID_SOURCE)

    for ambiguous_url in ("https://grid.test/all", "https://grid.test/all#{zone_id}"):
        with pytest.raises(ValueError, match="Several zones"):
            run_extract(ambiguous_url)
    assert run_extract("https://grid.test/{zone_id}/{endpoint}") == 0
    landed = collect_sorted_rows(landing.read(), "zone_id", "envelope")
    assert {
        (zone_id, json.loads(envelope)["payload"]["zone"])
        for zone_id, envelope in landed
    } == {(1, "1"), (2, "2")}


def test_requests_are_planned_only_for_selected_feeds(zones, sites):
    runs = planning.daily_runs(zones, at("2025-03-10T06:00"))
    for feeds, expected in {"grid": 2, "weather": 2, None: 4}.items():
        runs_with_feeds = runs.withColumn("feeds", F.lit(feeds).cast("string"))
        assert planning.plan_requests(runs_with_feeds, sites).count() == expected
