"""Tests for the generic operators, using hand-written cases and brute-force references."""

import datetime as dt
import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.samples import at, day, collect_sorted_rows
from wattmark.operators import periods, ranking, sequences, versions

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)
optional_dates = st.none() | st.dates(day("2023-11-20"), day("2024-04-10"))


def test_latest_per_key_returns_entire_row_including_nulls(frame):
    latest = (1, 2, 2, None)
    df = frame(
        "key int, time int, id int, x int", (1, 1, 9, 5), (1, 2, 1, 6), latest, latest
    )
    assert collect_sorted_rows(
        versions.latest_per_key(df, ["key"], ["time", "id"])
    ) == [latest]


def test_watermark_is_exclusive_and_applied_per_key(frame):
    df = frame("key int, time int", (1, 4), (1, 5), (1, 6), (1, None), (2, 1))
    watermarks = frame("key int, watermark int", (1, 5))
    filtered_df = versions.filter_after_watermark(df, watermarks, ["key"], "time")
    assert collect_sorted_rows(filtered_df) == [(1, None), (1, 6), (2, 1)]


@pytest.mark.parametrize("max_window_rows", [0, 100, 10_000])
@pytest.mark.parametrize(
    "step", [dt.timedelta(minutes=20), dt.timedelta(milliseconds=20)]
)
def test_revision_numbers_are_independent_of_hot_key_threshold(
    frame, max_window_rows, step
):
    rng = random.Random(3)
    readings = [
        (key, at("2024-01-01") + step * rng.randrange(90), reading_id, value)
        for reading_id, key in enumerate([1] * 300 + [2] * 40 + [3])
        for value in rng.choices([None, 1, 2], [3, 6, 1])
    ]
    expected = []
    for key in (1, 2, 3):
        deduplicated = {
            row[1]: row for row in sorted(r for r in readings if r[0] == key)
        }.values()
        for revision, (_, group) in enumerate(
            itertools.groupby(deduplicated, lambda row: row[3]), start=1
        ):
            expected += [
                (*row, index == 0, revision) for index, row in enumerate(group)
            ]

    df = frame("key int, time timestamp, id int, x int", *readings, *readings[:50])
    revisions_df = versions.number_revisions(
        df, ["key"], "time", "id", ["x"], max_window_rows
    )
    assert collect_sorted_rows(revisions_df) == expected


@few_examples
@given(st.lists(st.tuples(optional_dates, optional_dates), min_size=40, max_size=40))
def test_month_chunks_cover_each_range_exactly(frame, ranges):
    expected = []
    for range_id, (start, end) in enumerate(ranges):
        num_days = (end - start).days + 1 if start and end else 0
        days = [start + dt.timedelta(offset) for offset in range(num_days)]
        for _, month_days in itertools.groupby(days, lambda date: date.month):
            month_days = list(month_days)
            expected.append((range_id, month_days[0], month_days[-1]))
    ranges_df = frame(
        "id int, a date, b date", *((i, *bounds) for i, bounds in enumerate(ranges))
    )
    chunks = periods.month_chunks(ranges_df, "a", "b")
    assert collect_sorted_rows(chunks, "id", "chunk_start", "chunk_end") == expected


def test_period_aggregates_match_brute_force_scan(frame):
    rng = random.Random(5)
    dates = [day("2023-12-01") + dt.timedelta(offset) for offset in range(130)]
    daily_rows = [
        (zone, kind, date, rng.randint(-9, 99))
        for zone, kind in [(1, "a"), (1, "b"), (2, "a")]
        for date in rng.sample(dates[10:-10], 50)
    ]
    bounds = [*dates, *[None] * 20]
    period_rows = [
        (i, rng.choice([1, 1, 2, 3]), *rng.choices(bounds, k=2)) for i in range(300)
    ]
    expected = []
    for (period_id, zone, start, end), kind in itertools.product(period_rows, "ab"):
        start, end = start or dt.date.min, end or dt.date.max
        values = [
            x
            for z, k, date, x in daily_rows
            if (z, k) == (zone, kind) and start <= date <= end
        ]
        if values:
            expected.append((period_id, kind, sum(values), max(values)))

    result = periods.aggregate_periods(
        frame("id int, zone int, period_start date, period_end date", *period_rows),
        frame("zone int, kind string, local_date date, x long", *daily_rows).withColumn(
            "y", F.col("x")
        ),
        by=["zone"],
        merges={"x": F.sum, "y": F.max},
        split_by=["kind"],
    )
    assert collect_sorted_rows(result, "id", "kind", "x", "y") == expected


def test_rolling_mean_uses_row_based_window(frame):
    values = [1.0, None, 3.0, None, None, None]
    df = frame(
        "key int, time int, x double", *((1, 5 * i, x) for i, x in enumerate(values))
    )
    result = df.select("time", sequences.rolling_mean("x", ["key"], "time", n=3))
    assert [mean for _, mean in collect_sorted_rows(result)] == [
        1.0,
        1.0,
        2.0,
        3.0,
        3.0,
        None,
    ]


def test_missing_day_ends_consecutive_run(frame):
    dates = ["2024-02-28", "2024-02-29", "2024-03-01", "2024-03-03", "2024-03-04"]
    df = frame("key int, local_date date", *((1, day(date)) for date in dates))
    runs = sequences.consecutive_runs(df, ["key"], [], min_days=3)
    assert collect_sorted_rows(runs) == [(1, day("2024-02-28"), day("2024-03-01"), 3)]


def test_new_session_starts_only_when_gap_is_exceeded(frame):
    rng = random.Random(2)
    gap = dt.timedelta(minutes=5)
    epsilon = dt.timedelta(microseconds=1)
    event_time = session_start = at("2025-01-31T23:00")
    expected = [(0, event_time, session_start)]
    for event_id in range(1, 200):
        interval = rng.choice(
            [0 * gap, gap / 3, gap - epsilon, gap, gap + epsilon, 3 * gap]
        )
        event_time += interval
        session_start = event_time if interval > gap else session_start
        expected.append((event_id, event_time, session_start))
    events = frame(
        "feed int, id int, time timestamp", *((1, *row[:2]) for row in expected)
    )
    sessions = sequences.with_sessions(events, ["feed"], "time", gap)
    assert collect_sorted_rows(sessions, "id", "time", "session_start") == expected


def test_peak_day_breaks_ties_by_earliest_day(frame):
    df = frame(
        "key int, day int, x double",
        (1, 1, None),
        (1, 3, 7.0),
        (1, 2, 7.0),
        (2, 1, None),
    )
    assert collect_sorted_rows(df.groupBy("key").agg(ranking.peak_day("x", "day"))) == [
        (1, 2),
        (2, None),
    ]


def test_top_k_with_other_breaks_decimal_ties_by_name_and_preserves_total(frame):
    df = frame(
        "zone int, week int, name string, x double",
        (1, 1, "b", 0.1),
        (1, 2, "b", 0.2),
        (1, 1, "a", 0.3),
        (1, 1, "c", None),
        (2, 1, "Rest", 5.0),
    )
    result = ranking.top_k_with_other(
        df, ["zone"], "week", "name", "x", k=1, other="Rest"
    )
    assert collect_sorted_rows(result) == [
        (1, 1, 0, "a", 0.3),
        (1, 1, 1, "Rest", 0.1),
        (1, 2, 1, "Rest", 0.2),
        (2, 1, 0, "Rest", 5.0),
    ]


def test_negative_bands_stack_downwards(frame):
    values = [3.0, -1.0, 0.0, 2.0, -4.0]
    bands = frame(
        "week int, rank int, x double", *((1, i, x) for i, x in enumerate(values))
    )
    stacked = collect_sorted_rows(ranking.stack_offsets(bands, ["week"], "x", "rank"))
    assert [row[3:] for row in stacked] == [(0, 3), (0, -1), (3, 3), (3, 5), (-1, -5)]
