"""Tests for column expressions, using Python's decimal and datetime as references."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.samples import at, day, collect_sorted_rows
from wattmark.functions import dates, energy, labels, numbers


@pytest.fixture
def mapped(frame):
    """Return a helper that evaluates an expression on column `x` for each value, in input order."""

    def evaluate(expression, data_type, values):
        indexed_df = frame(f"place int, x {data_type}", *enumerate(values))
        return [
            result
            for _, result in collect_sorted_rows(indexed_df.select("place", expression))
        ]

    return evaluate


def round_to_hundredths(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_sums_and_rounded_means_match_decimal_arithmetic(frame):
    rng = random.Random(1)
    groups = [
        [
            Decimal(rng.randint(-(10**magnitude), 10**magnitude)).scaleb(-scale)
            for _ in range(count)
        ]
        for magnitude in (2, 4, 9, 12)
        for scale in (1, 2, 3, 7, 11)
        for count in (2, 4, 8, 12)
        for _ in range(30)
    ]
    rows = [(key, float(value)) for key, group in enumerate(groups) for value in group]
    result = (
        frame("key int, x double", *rows)
        .repartition(3)
        .groupBy("key")
        .agg(numbers.exact_sum("x"), numbers.round_scaled(numbers.exact_mean("x")))
    )
    assert collect_sorted_rows(result) == [
        (key, float(sum(group)), round_to_hundredths(sum(group) / len(group)))
        for key, group in enumerate(groups)
    ]


def test_percentages_round_half_away_from_zero(frame):
    pairs = [(Decimal(part) / 10, Decimal("160.0")) for part in range(-400, 400)]
    df = frame("part double, whole double", *((float(a), float(b)) for a, b in pairs))
    result = df.select(
        "part", numbers.round_scaled(numbers.safe_percent("part", "whole"))
    )
    assert [percent for _, percent in collect_sorted_rows(result)] == [
        round_to_hundredths(100 * a / b) for a, b in pairs
    ]


@pytest.mark.parametrize(
    "values",
    [
        (0.1, 0.2, -0.3),
        (1.0000001, 2.0000002, -3.0000003),
        (0.1234567890123456, 0.2, -0.3234567890123456),
        (10_000_000_000_000.1, 0.2, -10_000_000_000_000.3),
    ],
)
def test_percentage_is_null_when_values_sum_to_zero(frame, values):
    df = frame("x double", *((value,) for value in values))
    assert collect_sorted_rows(
        df.agg(numbers.safe_percent(F.max("x"), numbers.exact_sum("x")))
    ) == [(None,)]


@pytest.mark.parametrize("value", [1.23456789e-9, 7.000000123, 1e25, 1e-30, 1e300])
def test_exact_sum_preserves_precision_at_extreme_scales(frame, value):
    total = frame("x double", (value,), (value,), (None,)).agg(numbers.exact_sum("x"))
    assert collect_sorted_rows(total) == [(pytest.approx(2 * value, rel=1e-14, abs=0),)]


def test_exact_sum_handles_decimal_overflow(frame):
    total = frame("x double", *[(9e15,)] * 200).agg(numbers.exact_sum("x"))
    assert collect_sorted_rows(total) == [(1.8e18,)]


def test_difference_ratio_and_rounding_are_exact_for_high_precision_values(frame):
    pair_df = frame("a double, b double", (3.0000003, 1.0000001))
    assert collect_sorted_rows(pair_df.select(numbers.exact_difference("a", "b"))) == [
        (2.0000002,)
    ]
    assert collect_sorted_rows(pair_df.select(numbers.exact_ratio("a", "b"))) == [
        (3.0,)
    ]
    near_midpoint_df = frame("x double", (1.00499997,), (1.00500003,))
    assert collect_sorted_rows(
        near_midpoint_df.agg(numbers.round_scaled(numbers.exact_mean("x")))
    ) == [(1.01,)]


def test_array_median(mapped):
    arrays = [[], [4.0], [0.1, 0.2], [1.0, 2.0, 9.0]]
    assert mapped(numbers.array_median("x"), "array<double>", arrays) == [
        None,
        4.0,
        0.15,
        2.0,
    ]


def test_degree_days_are_exact_and_default_to_zero_for_null_temperature(frame):
    temps_df = frame("x double", (None,), (17.9,), (18.0,), (20.5,))
    assert collect_sorted_rows(temps_df.withColumns(energy.degree_days("x"))) == [
        (None, 0.0, 0.0),
        (17.9, 0.1, 0.0),
        (18.0, 0.0, 0.0),
        (20.5, 0.0, 2.5),
    ]
    nullable_df = temps_df.withColumns(
        energy.degree_days("x", base_c=20, if_unknown=None)
    )
    assert collect_sorted_rows(nullable_df)[:2] == [
        (None, None, None),
        (17.9, 2.1, 0.0),
    ]


def test_is_subtotal_is_case_insensitive(mapped):
    names = ["TOTAL", "Subtotal", "a\nToTaL", "Nuclear", None]
    assert mapped(energy.is_subtotal("x"), "string", names) == [
        True,
        True,
        True,
        False,
        None,
    ]


def test_local_date_ignores_utc_offset_and_requires_full_iso_date(mapped):
    valid = ["2025-03-01T00:00:00+01:00", "2025-03-01T23:00:00-11:00", "2025-03-01"]
    invalid = [
        "2025-03",
        "2025-02-30",
        "2025-3-1 00",
        "01/03/2025",
        " 2025-03-01",
        "",
        None,
    ]
    expected = [day("2025-03-01")] * len(valid) + [None] * len(invalid)
    assert mapped(dates.local_date("x"), "string", valid + invalid) == expected


def test_utc_date_ignores_session_time_zone(mapped):
    timestamps = [
        at("2025-01-01T00:00"),
        at("2024-12-31T23:59:59.999999"),
        at("1969-12-31T12:00"),
    ]
    assert mapped(dates.utc_date("x"), "timestamp", timestamps) == [
        t.date() for t in timestamps
    ]


def test_calendar_attributes_over_a_leap_year(frame):
    days = [day("2023-12-25") + dt.timedelta(offset) for offset in range(380)]
    calendar = frame("x date", *zip(days)).withColumns(dates.calendar_parts("x"))
    seasons = (
        ["Invierno"] * 2
        + ["Primavera"] * 3
        + ["Verano"] * 3
        + ["Otoño"] * 3
        + ["Invierno"]
    )
    assert collect_sorted_rows(
        calendar.withColumn("week", dates.time_bucket("x", "week"))
    ) == [
        (
            date,
            date.year,
            (date.month + 2) // 3,
            date.month,
            dates.MONTH_NAMES[date.month - 1],
            date.isoweekday(),
            dates.DAY_NAMES[date.weekday()],
            date.isoweekday() in (6, 7),
            seasons[date.month - 1],
            date - dt.timedelta(date.weekday()),
        )
        for date in days
    ]


def test_labels_round_half_to_even(mapped):
    integer_labels = mapped(
        labels.format_integer("x", "GWh"), "double", [1204.5, 1205.5, -1234567.2, None]
    )
    assert integer_labels == ["1.204 GWh", "1.206 GWh", "-1.234.567 GWh", None]
    decimal_labels = mapped(
        labels.format_decimal("x", "%"), "double", [56.0, 0.15, 0.45, -1234.56]
    )
    assert decimal_labels == ["56.0 %", "0.2 %", "0.4 %", "-1234.6 %"]
