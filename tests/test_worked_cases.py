"""Edge-case tests for audit, history and analysis queries, using inputs verifiable by hand."""

import datetime as dt
import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pytest import approx

from tests.conftest import to_arrow_table
from tests.samples import (
    at,
    day,
    make_document,
    grid_payload,
    collect_sorted_rows,
    series,
)
from wattmark.cli import discover_queries
from wattmark.sources.inputs import SCHEMAS

FIRST = "2024-03-01T06:00"
SECOND = "2024-03-02T06:00"
THIRD = "2024-03-03T06:00"


def d(day_num: int) -> dt.date:
    """Convert a day number to a date, where day 1 is Monday, 1 January 2024."""
    return day("2023-12-31") + dt.timedelta(day_num)


def demand(day_num, mwh, when=FIRST, zone=1):
    return zone, day_num and d(day_num), mwh, at(when)


def generation(day_num, technology, mwh, kind="Renovable", when=FIRST, zone=1):
    return zone, day_num and d(day_num), technology, kind, mwh, None, at(when)


def weather(day_num, mean_temp, city_name="a", when=FIRST, high=None, zone=1):
    return zone, city_name, d(day_num), high, None, mean_temp, None, at(when)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on given rows. Reading IDs follow input order."""

    def run_query(query_name, *args, ordered=False, **inputs):
        for table, ddl in SCHEMAS.items():
            rows = inputs.get(table.removesuffix("_history"), [])
            if table.endswith("_history"):
                rows = [(reading_id, *row) for reading_id, row in enumerate(rows)]
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            pq.write_table(to_arrow_table(rows, schema), tmp_path / f"{table}.parquet")
        result = discover_queries()[query_name](spark, str(tmp_path), *args)
        return (
            [tuple(row) for row in result.collect()]
            if ordered
            else collect_sorted_rows(result)
        )

    return run_query


def test_duplicate_key_check_ignores_null_dates_only_for_demand(ask):
    readings = [
        demand(1, 5),
        demand(1, 6, SECOND),
        demand(None, 1),
        demand(None, 1),
        demand(2, 1),
    ]
    null_date_rows = [generation(None, "a", 1)] * 2
    assert ask("check_repeated_keys", demand=readings, generation=null_date_rows) == [
        ("demand", 1, "", d(1), 2, 2, 2, False),
        ("generation", 1, "a", None, 2, 2, 1, True),
    ]


def test_row_rules_accept_boundary_temperatures_and_flag_zero_demand(ask):
    readings = [weather(1, -20), weather(2, 50), weather(3, 50.01), weather(4, None)]
    assert ask(
        "check_row_rules", demand=[demand(1, 0), demand(1, None)], weather=readings
    ) == [
        ("demand", 0, "mwh_positive", 1, d(1), 0, False),
        ("demand", 1, "mwh_not_null", 1, d(1), None, True),
        ("weather", 2, "mean_in_range", 1, d(3), 50.01, True),
    ]


def test_accepted_classes_check_is_case_sensitive_and_allows_null(ask):
    readings = [generation(1, "a", 5, "renovable"), generation(3, "b", -2, "renovable")]
    readings += [generation(1, "c", 1, None), generation(1, "Total", 9, "total")]
    assert ask("check_accepted_classes", generation=readings) == [
        (1, "renovable", 2, 2, d(1), d(3), 3)
    ]


def test_null_demand_row_satisfies_referential_integrity(ask):
    assert ask(
        "check_relationships",
        zones=[(1, None, None)],
        weather_sites=[(1, 1, "a", 0, 0)],
        demand=[demand(1, None), demand(1, 5, zone=2)],
        weather=[weather(1, 5, "A"), weather(2, 5)],
    ) == [
        ("demand", "zone_known", 2, 1, 1, d(1), d(1)),
        ("weather", "city_known", 1, 1, 1, d(1), d(1)),
        ("weather", "date_has_demand", 1, 1, 1, d(2), d(2)),
    ]


def test_reverted_value_starts_new_revision(ask):
    readings = [
        demand(1, 0.3),
        demand(1, 9, SECOND),
        demand(1, 0.1, SECOND),
        demand(1, 0.3, THIRD),
    ]
    assert [row[2:] for row in ask("demand_revision_log", demand=readings)] == [
        (1, 0.3, at(FIRST), at(SECOND), 1, None),
        (2, 0.1, at(SECOND), at(THIRD), 1, -0.2),
        (3, 0.3, at(THIRD), None, 1, 0.2),
    ]


def test_missing_days_do_not_end_class_period(ask):
    readings = [
        generation(1, "a", 1),
        generation(5, "a", 1),
        generation(9, "a", 1, None),
    ]
    assert ask("technology_class_changes", generation=readings) == [
        (1, "a", d(1), d(8), "Renovable", 1, 2),
        (1, "a", d(9), None, None, 2, 1),
    ]


def test_as_of_query_includes_reading_extracted_at_cutoff(ask):
    cutoff = "2024-07-05T00:00"
    after = "2024-07-05T00:00:00.000001"
    snapshot = ask(
        "daily_fact_as_of",
        demand=[demand(1, 5, cutoff), demand(1, 6, after), demand(2, 7, after)],
    )
    assert [(row[1], row[2], row[-1]) for row in snapshot] == [(d(1), 5, True)]


def test_compaction_drops_only_unchanged_extractions(ask):
    times = (FIRST, SECOND, THIRD)
    readings = [
        generation(1, "a", mwh, when=when) for mwh, when in zip((1, 2, 1), times)
    ]
    readings += [generation(1, "b", None, when=when) for when in times]
    assert ask("history_compaction", generation=readings) == [(1, d(1), 6, 4, 2)]


def test_preliminary_reading_error_is_ratio_of_sums(ask):
    preliminary = [demand(60, 90), demand(60, 300, zone=2), demand(60, None, zone=3)]
    final = [
        demand(60, mwh, THIRD, zone) for zone, mwh in ((1, 100), (2, 300), (3, 50))
    ]
    assert ask("lookback_adequacy", demand=preliminary + final) == [
        ("demand", 1, 3, 2, 2.5)
    ]


def test_publication_lag_ends_at_first_non_null_value(ask):
    readings = [
        weather(60, None),
        weather(60, 4, when=SECOND),
        weather(60, 5, when=THIRD),
    ]
    readings += [weather(59, None), weather(58, 3), weather(58, None, when=SECOND)]
    assert ask("weather_publication_lag", weather=readings) == [(1, 3, 2, 1, 2, 2)]


def test_rebuild_drift_reports_days_missing_from_latest_document(ask):
    complete = series({"2024-01-01": 1, "2024-01-20": 2})
    partial = series({"2024-01-20": 3})
    documents = [
        make_document(1, "demand", "2024-01", f"{FIRST}:00", grid_payload(complete)),
        make_document(2, "demand", "2024-01", f"{SECOND}:00", grid_payload(partial)),
    ]
    assert ask("rebuild_drift", raw_documents=documents) == [
        ("demand", 1, "", d(1), "lost", 1, None)
    ]


def test_document_extracted_at_watermark_is_skipped(ask):
    times = (f"{FIRST}:00", f"{FIRST}:00.000001")
    documents = [
        make_document(n, "demand", "2024-01", time, None)
        for n, time in enumerate(times)
    ]
    preview = ask("load_watermarks", demand=[demand(1, 5)], raw_documents=documents * 2)
    assert preview == [(1, "demand", d(1), d(1), at(FIRST), 1, 1, 0)]


def test_calendar_profile_skips_days_without_positive_demand(ask):
    readings = [demand(1, 10), demand(8, 20), demand(15, 0), demand(2, 60)]
    assert ask("calendar_demand_profile", demand=readings) == [
        (1, "Invierno", 1, 2, 15, 15, 50),
        (1, "Invierno", 2, 1, 60, 60, 200),
    ]


def test_temperature_band_includes_lower_bound(ask):
    assert ask(
        "temperature_band_response",
        demand=[demand(1, 100), demand(6, 80), demand(2, 50)],
        weather=[weather(1, -0.5), weather(6, -2), weather(2, 0)],
    ) == [(1, -2, 1, 100, 1, 80, 0.8), (1, 0, 1, 50, 0, None, None)]


def test_year_to_date_degree_days_reset_in_january(ask):
    means = [
        weather(-1, 10),
        weather(1, 17.9),
        weather(2, 18),
        weather(32, 17.8),
        weather(33, 20),
    ]
    assert [row[2:] for row in ask("monthly_degree_days", weather=means)] == [
        (1, 8, 0, 8, 0),
        (2, 0.1, 0, 0.1, 0),
        (2, 0.2, 2, 0.3, 2),
    ]


def test_year_over_year_uses_364_day_lag(ask):
    readings = [demand(5, 110), demand(5 - 364, 100), demand(9, 1), demand(9 - 365, 1)]
    assert ask("year_over_year_demand", demand=readings) == [
        (1, d(1), 1, 110, 100, 110, None, None)
    ]


def test_heat_wave_requires_three_days_at_or_above_threshold(ask):
    highs = dict.fromkeys(range(1, 61), 20) | {10: 30, 11: 35, 12: 30, 20: 30, 21: 30}
    assert ask(
        "heat_wave_episodes",
        weather=[weather(day_num, None, high=high) for day_num, high in highs.items()],
        demand=[demand(1, 100), demand(11, 300)],
    ) == [(1, d(10), d(12), 3, 30, 35, 300, 150)]


def test_demand_at_exactly_80_percent_of_baseline_is_not_a_dip(ask):
    baseline = [
        demand(day_num, 0.7, zone=zone) for day_num in (1, 8, 22, 29) for zone in (1, 2)
    ]
    dips = ask(
        "demand_dips", demand=[*baseline, demand(15, 0.56), demand(15, 0.553, zone=2)]
    )
    assert dips == [(2, d(15), "(unknown)", 0.553, 0.7, 0.79, 1)]


def test_rollup_counts_all_days_at_every_level(ask):
    assert ask(
        "market_rollup",
        zones=[(1, None, "m"), (2, None, "m")],
        demand=[demand(91, 1000), demand(92, 3000, zone=2)],
        generation=[generation(91, "a", 1), generation(91, "b", 3, "No-Renovable")],
    ) == [
        ("all", None, None, None, 2, 2, 4, 25),
        ("market", "m", None, None, 2, 2, 4, 25),
        ("quarter", "m", 2024, 1, 1, 1, 1, 25),
        ("quarter", "m", 2024, 2, 1, 1, 3, None),
        ("year", "m", 2024, None, 2, 2, 4, 25),
    ]


def test_market_peak_breaks_decimal_sum_ties_by_earliest_date(ask):
    readings = [demand(1, 0.3), demand(2, 0.1), demand(2, 0.2, zone=2)]
    assert [row[3:] for row in ask("market_coincident_peak", demand=readings)] == [
        (d(1), 0.3, 0.3, d(1), 0.3, 1),
        (d(1), 0.3, None, d(2), 0.2, None),
    ]


def test_residual_load_ranking_breaks_ties_by_date(ask):
    assert ask(
        "residual_load_duration",
        demand=[demand(1, 0.3), demand(2, 0.2), demand(3, 9)],
        generation=[generation(1, "a", 0.1), generation(2, "a", 5, "No-Renovable")],
    ) == [(1, d(1), 2024, 0.2, 1, 50), (1, d(2), 2024, 0.2, 2, 100)]


def test_renewable_share_at_exactly_75_percent_of_baseline_is_not_low(ask):
    shares = enumerate([10, 20, 15, 30, 80, 85], start=1)
    readings = [
        row
        for day_num, share in shares
        for row in (
            generation(day_num, "a", share),
            generation(day_num, "b", 100 - share, None),
        )
    ]
    assert ask("low_renewable_spells", generation=readings) == [
        (1, d(1), d(3), 3, 15, 40)
    ]


def test_correlation_requires_30_pairs_and_nonzero_variance(ask):
    days = range(1, 31)
    readings = [
        generation(n, name, mwh)
        for n in days
        for name, mwh in (("a", 90 - 2 * n), ("b", 0.1))
    ]
    assert ask(
        "weather_generation_correlation",
        generation=readings,
        weather=[weather(n, n) for n in days],
    ) == [
        (1, "a", "temperature", 0, 30, approx(-1)),
        (1, "b", "temperature", 0, 30, None),
    ]


def test_scatter_sample_selects_lowest_hashes_and_assigns_weights(ask):
    zones = range(600)
    sample = ask(
        "scatter_sample",
        demand=[demand(1, 1000, zone=zone) for zone in zones],
        weather=[weather(1, 5, zone=zone) for zone in zones],
    )
    by_hash = sorted(
        zones, key=lambda zone: hashlib.md5(f"{zone}|2024-01-01".encode()).digest()
    )
    assert [(row[0], row[-1]) for row in sample] == [
        (zone, 1.2) for zone in sorted(by_hash[:500])
    ]


REQUESTS = [
    (1, 1, at(FIRST), d(31), d(32)),
    (2, 1, at(FIRST), d(32), d(31)),
    (3, 1, at(FIRST), d(33), None),
]


def test_requested_period_is_inclusive_and_may_be_empty(ask):
    readings = [demand(30, 9000), demand(31, 2000), demand(32, 2000), demand(33, 500)]
    assert ask(
        "requested_period_kpis", report_requests=REQUESTS * 2, demand=readings
    ) == [
        (1, 1, 2, 2, None, None, 2, d(31)),
        (2, 1, 0, None, None, None, None, None),
        (3, 1, 1, 0.5, None, None, 0.5, d(33)),
    ]


def test_tied_high_precision_sums_rank_by_name(ask):
    readings = [
        generation(31, "a", 3.0000003),
        generation(31, "b", 1.0000001),
        generation(32, "b", 2.0000002),
    ]
    top = ask(
        "requested_period_top_technologies",
        report_requests=REQUESTS,
        generation=readings,
    )
    assert [row[:3] for row in top] == [(1, 0, "a"), (1, 1, "b")]
    assert [row[2:4] for row in ask("weekly_mix_stack", generation=readings)] == [
        (0, "a"),
        (1, "b"),
    ]


def test_renewable_share_is_null_when_high_precision_values_sum_to_zero(ask):
    readings = [generation(1, "a", 1.0000001), generation(1, "b", 2.0000002, None)]
    (fact,) = ask(
        "gold_daily_fact",
        demand=[demand(1, 5)],
        generation=[*readings, generation(1, "c", -3.0000003, None)],
    )
    assert fact[-3:] == (1.0000001, 0, None)


def test_reconciliation_flags_only_differences_exceeding_both_tolerances(ask):
    totals = {1: (100, 100.5), 2: (1000, 1001), 3: (1000, 1001.1)}
    readings = [
        row
        for day_num, (reported, summed) in totals.items()
        for row in (
            generation(day_num, "Total", reported, "total"),
            generation(day_num, "a", summed),
        )
    ]
    assert ask("generation_total_reconciliation", generation=readings) == [
        (1, d(3), 1000, 1001.1, 1.1, 1)
    ]


def test_gaps_are_bounded_by_non_null_values_and_backfilled_by_month(ask):
    readings = [
        demand(29, None),
        demand(30, 1),
        demand(32, None),
        demand(34, 1),
        demand(35, None),
    ]
    assert ask("missing_day_ranges", demand=readings) == [
        ("demand", 1, "", d(31), d(33), 3, 1)
    ]
    assert ask(
        "backfill_plan", demand=readings, weather=[weather(1, 5), weather(3, 5)]
    ) == [
        (1, d(1), d(31), "all", 2),
        (1, d(32), d(60), "grid", 2),
    ]


def test_deviation_of_exactly_eight_degrees_is_not_an_outlier(ask):
    means = {"a": 16.1, "b": 8.1, "c": 16.1, "d": 24.11, "e": 16.1}
    outliers = ask(
        "city_temperature_outliers",
        weather=[weather(1, t, name) for name, t in means.items()],
    )
    assert outliers == [(1, "d", d(1), 24.11, 16.1, 8.01, 5)]


def test_gap_fill_interpolates_at_most_seven_days(ask):
    filled = ask(
        "weather_gap_fill",
        weather=[weather(1, 0), weather(5, -99.9), weather(9, 1), weather(18, 1)],
    )
    imputed = [
        (value, "interpolated") for value in (0.13, 0.25, 0.38, 0.5, 0.63, 0.75, 0.88)
    ]
    expected = [
        (0, "observed"),
        *imputed,
        (1, "observed"),
        *[(None, "missing")] * 8,
        (1, "observed"),
    ]
    assert [row[3:] for row in filled] == expected


def test_week_starts_on_monday_across_year_boundary(ask):
    readings = [
        generation(367, "a", 1500),
        generation(371, "a", -500),
        generation(372, "a", None),
    ]
    assert ask("weekly_generation", generation=readings) == [
        (1, day("2024-12-30"), "a", 1, 2),
        (1, day("2025-01-06"), "a", None, 1),
    ]


def test_trend_is_median_slope_between_same_calendar_months(ask):
    shares = {1: 10, 367: 30, 732: 30, 32: 99}
    assert ask(
        "renewable_share_trend",
        demand=[demand(day_num, 1) for day_num in shares],
        generation=[
            generation(day_num, "a", share) for day_num, share in shares.items()
        ]
        + [
            generation(day_num, "b", 100 - share, None)
            for day_num, share in shares.items()
        ],
    ) == [(1, 3, 10, 2, 0)]


def test_daily_series_is_sorted_by_zone_and_date(ask):
    readings = [
        demand(day_num, 1, zone=zone) for day_num in (40, 2, 9) for zone in (7, 3)
    ]
    rows = ask("daily_series", demand=readings, ordered=True)
    assert [row[:2] for row in rows] == [
        (zone, d(n)) for zone in (3, 7) for n in (2, 9, 40)
    ]
