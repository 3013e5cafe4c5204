"""Tests that streaming jobs reach the same final state regardless of arrival order or restarts."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import (
    at,
    city,
    day,
    make_document,
    grid_payload,
    collect_sorted_rows,
    series,
)
from wattmark.feeds import DEMAND, FEEDS, Readings
from wattmark.plans.silver import SilverTable
from wattmark.sources.inputs import SCHEMAS
from wattmark.sources.landing import LandingArea
from wattmark.sources.tables import ZONE_BUCKET, MonthlyTable, Table
from wattmark.sources.warehouse import Warehouse
from wattmark.streaming import monitors, tables
from wattmark.streaming.runner import StreamJob, read_parquet_stream, replay

JAN, FEB = "2025-01-31", "2025-02-01"
OLD = "2025-02-02T00:00:00"
NEW = "2025-02-03T00:00:00"


class StreamingHarness:
    """Run a streaming job with one directory per input table and a checkpoint shared across runs."""

    def __init__(self, spark, frame, root):
        self.spark = spark
        self.frame = frame
        self.root = root
        self.result = f"{root}/result"
        self.state = f"{root}/state"

    def stream(self, table):
        (self.root / table).mkdir()
        return read_parquet_stream(
            self.spark, f"{self.root}/{table}", SCHEMAS[table], files_per_batch=1
        )

    def deliver(self, table, *rows):
        batch_df = self.frame(SCHEMAS[table], *rows).coalesce(1)
        batch_df.write.parquet(f"{self.root}/{table}", mode="append")

    def run(self, job: StreamJob):
        job.catch_up(f"{self.root}/checkpoint")

    def run_with_a_stop(self, job: StreamJob):
        """Fail after the first micro-batch is written but before Spark commits it, then restart."""

        def apply_and_fail(batch_df, batch_id):
            job.apply_batch(batch_df, batch_id)
            raise RuntimeError("stopped for the test")

        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            self.run(replace(job, apply_batch=apply_and_fail))
        self.run(job)


@pytest.fixture
def inboxes(spark, frame, tmp_path):
    return StreamingHarness(spark, frame, tmp_path)


def make_demand_document(doc_id, extracted_at, values, zone_id=1):
    payload = grid_payload(series(values))
    return make_document(doc_id, "demand", "2025-01", extracted_at, payload, zone_id)


@pytest.mark.parametrize(
    ("file_count", "is_copied"), [(1, True), (3, False), (30, False)]
)
def test_replay_emits_each_row_once_across_batches(
    spark, tmp_path, file_count, is_copied
):
    zones = spark.range(90, numPartitions=file_count).toDF("zone_id")
    zones.write.parquet(f"{tmp_path}/zones.parquet")
    stream = replay(spark, str(tmp_path), "zones").select(
        "zone_id", "_metadata.file_path"
    )
    batches = []
    StreamJob(stream, lambda df, _: batches.append(df.collect())).catch_up(
        f"{tmp_path}/done"
    )

    rows = sorted(row for batch in batches for row in batch)
    assert len(batches) == 3 and [row.zone_id for row in rows] == list(range(90))
    assert all(("zones.parquet" not in row.file_path) == is_copied for row in rows)


def test_late_documents_backfill_silver_without_overwriting_newer_rows(
    spark, frame, inboxes
):
    silver = SilverTable(Warehouse(spark, inboxes.result), DEMAND)
    silver.seed(
        frame(SCHEMAS["demand_history"], (99, 1, day("2025-01-30"), 1.0, at(OLD)))
    )
    job = tables.silver_job(inboxes.stream("raw_documents"), silver)

    inboxes.deliver("raw_documents", make_demand_document(5, NEW, {JAN: None}))
    inboxes.run(job)
    inboxes.deliver(
        "raw_documents",
        make_demand_document(4, NEW, {JAN: 4}),
        make_demand_document(6, OLD, {"2025-01-30": 6, JAN: 6, FEB: 6}),
        (7, 1, "demand", "2025-01", at(NEW), None),
    )
    inboxes.run_with_a_stop(job)

    by_date = [row[2:] for row in collect_sorted_rows(silver.read())]
    assert by_date == [(6, at(OLD)), (None, at(NEW)), (6, at(OLD))]
    assert collect_sorted_rows(silver.rejects.read(), "doc_id", "reason") == [
        (7, "bad_json")
    ]


def test_stream_picks_up_overwritten_landing_partition(spark, frame, inboxes):
    landing = LandingArea(spark, f"{inboxes.root}/raw")
    silver = SilverTable(Warehouse(spark, inboxes.result), DEMAND)
    for version in (
        make_demand_document(1, OLD, {JAN: 1, FEB: 1}),
        make_demand_document(2, NEW, {JAN: 2}),
    ):
        landing.land(frame(SCHEMAS["raw_documents"], version))
        inboxes.run(tables.silver_job(landing.stream(), silver))
    assert collect_sorted_rows(silver.read(), "local_date", "demand_mwh") == [
        (day(JAN), 2),
        (day(FEB), 1),
    ]


def test_landing_overwrite_during_batch_loses_no_data(spark, frame, inboxes):
    landing = LandingArea(spark, f"{inboxes.root}/raw")
    silver = SilverTable(Warehouse(spark, inboxes.result), DEMAND)
    landing.land(
        frame(SCHEMAS["raw_documents"], make_demand_document(1, OLD, {JAN: 1, FEB: 1}))
    )
    job = tables.silver_job(landing.stream(), silver)

    def overwrite_and_apply(batch_df, batch_id):
        landing.land(
            frame(SCHEMAS["raw_documents"], make_demand_document(2, NEW, {FEB: 2}))
        )
        job.apply_batch(batch_df, batch_id)

    inboxes.run(replace(job, apply_batch=overwrite_and_apply))
    inboxes.run(job)
    assert collect_sorted_rows(silver.read(), "local_date", "demand_mwh") == [
        (day(JAN), 1),
        (day(FEB), 2),
    ]


def test_daily_fact_buffers_weather_until_demand_and_applies_late_generation(
    spark, inboxes
):
    fact = MonthlyTable(spark, inboxes.result)
    streams = Readings(*(inboxes.stream(f"{feed.name}_history") for feed in FEEDS))
    job = tables.daily_fact_job(streams, fact, inboxes.state)

    inboxes.deliver(
        "weather_history", (1, 1, "a", day(JAN), 9.0, 1.0, 5.0, 0.0, at(OLD))
    )
    inboxes.run(job)
    assert fact.read().isEmpty()
    inboxes.deliver(
        "demand_history", (1, 1, day(JAN), 7, at(OLD)), (2, 1, day(FEB), 8, at(OLD))
    )
    inboxes.run(job)
    inboxes.deliver(
        "generation_history", (1, 1, day(JAN), "Sol", "Renovable", 3.0, 1.0, at(OLD))
    )
    inboxes.run_with_a_stop(job)

    assert collect_sorted_rows(
        fact.read(), "demand_mwh", "heating_degree_days", "total_mwh"
    ) == [
        (7, 13, 3),
        (8, 0, None),
    ]


def test_correction_retracts_previous_value_and_class(spark, inboxes):
    def reading(reading_id, technology, kind, mwh, extracted_at):
        return (reading_id, 1, day(JAN), technology, kind, mwh, None, at(extracted_at))

    shares = MonthlyTable(spark, inboxes.result, "month_start")
    job = tables.monthly_share_job(
        inboxes.stream("generation_history"), shares, inboxes.state
    )
    initial_rows = [
        reading(1, "a", "Renovable", 1.0, OLD),
        reading(2, "b", "Renovable", 9.0, OLD),
    ]
    inboxes.deliver(
        "generation_history", *initial_rows, reading(3, "Total", "total", 10.0, OLD)
    )
    inboxes.run(job)
    assert collect_sorted_rows(shares.read(), "key_count", "renewable_pct") == [
        (2, 100)
    ]
    inboxes.deliver(
        "generation_history", *initial_rows, reading(0, "b", "No-Renovable", 3.0, NEW)
    )
    inboxes.run_with_a_stop(job)
    assert collect_sorted_rows(shares.read(), "key_count", "renewable_pct") == [(2, 25)]


def test_compacted_state_keeps_latest_reading_per_key_and_ignores_older_ones(
    spark, inboxes
):
    shares = MonthlyTable(spark, inboxes.result, "month_start")
    readings = inboxes.stream("generation_history")
    job = tables.monthly_share_job(readings, shares, inboxes.state, compact_every=1)
    for reading_id, kind, time in [(1, "Renovable", NEW), (2, "No-Renovable", OLD)]:
        inboxes.deliver(
            "generation_history", (reading_id, 1, day(JAN), "a", kind, 1, 1, at(time))
        )
        inboxes.run_with_a_stop(job)
    state = MonthlyTable(spark, f"{inboxes.state}/generation", by_zone=True)
    assert collect_sorted_rows(state.read(), "reading_id") == [(1,)]
    assert collect_sorted_rows(shares.read(), "key_count", "renewable_pct") == [
        (1, 100)
    ]


def test_replayed_batch_is_not_counted_as_redelivery(spark, inboxes):
    def make_row(doc_id, landed_at):
        return (
            doc_id,
            1,
            "demand",
            "2025-01",
            at(landed_at),
            make_demand_document(0, OLD, {})[-1],
        )

    health = MonthlyTable(spark, inboxes.result, "landing_date")
    job = monitors.landing_health_job(
        inboxes.stream("raw_documents"), health, inboxes.state
    )
    on_time = make_row(1, "2025-02-02T01:00")
    late = make_row(2, "2025-02-02T01:00:00.000001")
    inboxes.deliver("raw_documents", on_time, late, late)
    inboxes.deliver("raw_documents", late, (3, 1, "demand", "2025-01", at(OLD), ""))
    inboxes.run_with_a_stop(job)
    assert collect_sorted_rows(health.read()) == [
        ("demand", day("2025-02-02"), 3, 2, 1, 1)
    ]


def test_zone_is_stale_when_it_lags_another_zone(spark, inboxes):
    freshness = Table(spark, inboxes.result, [ZONE_BUCKET])
    job = monitors.freshness_job(inboxes.stream("raw_documents"), freshness)
    inboxes.deliver("raw_documents", make_demand_document(1, OLD, {JAN: 1, FEB: None}))
    inboxes.deliver(
        "raw_documents",
        make_demand_document(2, NEW, {"2025-02-03": 1}, zone_id=2),
        make_document(3, "weather", "2025-01", NEW, [city(None, [JAN], [5])]),
    )
    inboxes.run_with_a_stop(job)
    assert collect_sorted_rows(monitors.with_staleness(freshness.read())) == [
        (1, "demand", at(OLD), day(JAN), 3, True),
        (1, "weather", at(NEW), None, None, True),
        (2, "demand", at(NEW), day("2025-02-03"), 0, False),
    ]


def test_late_failure_merges_error_bursts_across_month_boundary(spark, inboxes):
    def response(response_id, time, status, zone_id=1, feed="demand"):
        return (
            response_id,
            1,
            zone_id,
            feed,
            None,
            day(JAN),
            day(JAN),
            1,
            at(time),
            status,
            None,
        )

    bursts = Table(spark, inboxes.result)
    job = monitors.error_burst_job(
        inboxes.stream("api_responses"), bursts, inboxes.state
    )
    earlier = f"{JAN}T08:00"
    before = f"{JAN}T23:57"
    after = f"{FEB}T00:07"
    inboxes.deliver(
        "api_responses",
        response(1, earlier, 500),
        response(2, before, 429),
        response(3, after, None, zone_id=2),
        response(4, f"{FEB}T00:01", 200),
        response(5, after, 500, feed="weather"),
    )
    inboxes.run(job)
    assert bursts.read().count() == 4
    inboxes.deliver(
        "api_responses",
        *[response(6, f"{FEB}T00:02", 503)] * 2,
        response(3, after, None, 2),
    )
    inboxes.run_with_a_stop(job)
    assert collect_sorted_rows(bursts.read()) == [
        ("demand", at(earlier), at(earlier), 1, 1, 0, 0),
        ("demand", at(before), at(after), 3, 2, 1, 1),
        ("weather", at(after), at(after), 1, 1, 0, 0),
    ]
