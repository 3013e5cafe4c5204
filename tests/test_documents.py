"""Tests for parsing raw documents. All malformed inputs are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_table, run_sql
from tests.samples import (
    at,
    city,
    day,
    envelope,
    grid_payload,
    collect_sorted_rows,
    series,
)
from wattmark import cross_checks
from wattmark.feeds import DEMAND, GENERATION, WEATHER
from wattmark.plans.bronze import parse_envelopes, publish_bronze, unreadable_documents
from wattmark.plans.entries import decode
from wattmark.plans.queries import bronze_scan
from wattmark.quality.documents import field_inventory, offending_documents
from wattmark.sources.inputs import SCHEMAS
from wattmark.sources.landing import LandingArea
from wattmark.sources.warehouse import Warehouse

NOON = "2025-03-04T12:00:00"
EXTRACTED_AT_JSON = '"extracted_at": "2025-03-04T12:00:00Z"'


@pytest.fixture
def documents(frame):
    """Return a factory that builds one feed's documents from raw text, with IDs starting at 0."""

    def build_documents(feed, *texts):
        rows = [
            (doc_id, 1, feed, "2025-03", at(NOON), text)
            for doc_id, text in enumerate(texts)
        ]
        return frame(SCHEMAS["raw_documents"], *rows)

    return build_documents


@pytest.fixture
def decoded(documents):
    """Return a function that decodes a feed's payloads, all with the same extraction time."""

    def decode_payloads(feed, *payloads):
        texts = [envelope(NOON, payload) for payload in payloads]
        return decode(parse_envelopes(documents(feed.name, *texts)), feed)

    return decode_payloads


def test_envelope_must_be_single_json_object_with_timezone_aware_timestamp(documents):
    expected_defects = {
        " {%s}\n" % EXTRACTED_AT_JSON: None,
        '{"extracted_at": "soon", %s}' % EXTRACTED_AT_JSON: None,
        None: "bad_json",
        "": "bad_json",
        "null": "bad_json",
        "{%s" % EXTRACTED_AT_JSON: "bad_json",
        "{%s,}" % EXTRACTED_AT_JSON: "bad_json",
        "{%s} and more" % EXTRACTED_AT_JSON: "bad_json",
        "{%s}, {}" % EXTRACTED_AT_JSON: "bad_json",
        "{%s}]}" % EXTRACTED_AT_JSON: "bad_json",
        '{%s}], "other": [' % EXTRACTED_AT_JSON: "bad_json",
        "[{%s}]" % EXTRACTED_AT_JSON: "bad_json",
        '{%s, "payload": NaN}' % EXTRACTED_AT_JSON: "bad_json",
        "{%s}" % EXTRACTED_AT_JSON.replace('"', "'"): "bad_json",
        "{}": "bad_extracted_at",
        '{"extracted_at": 1741089600}': "bad_extracted_at",
        '{"extracted_at": "2025-03-04T12:00:00"}': "bad_extracted_at",
        '{"extracted_at": "2025-02-30T12:00:00Z"}': "bad_extracted_at",
        "{%s}" % EXTRACTED_AT_JSON.upper(): "bad_extracted_at",
    }
    parsed_df = parse_envelopes(documents("demand", *expected_defects))
    assert collect_sorted_rows(parsed_df, "doc_id", "defect") == list(
        enumerate(expected_defects.values())
    )


def test_extracted_at_is_converted_to_utc_with_microsecond_precision(documents):
    timestamps = ["2025-03-04T13:00:00.000001+01:00", "2025-03-04T06:30:00.000001-0530"]
    parsed_df = parse_envelopes(
        documents("demand", *(json.dumps({"extracted_at": t}) for t in timestamps))
    )
    assert (
        collect_sorted_rows(parsed_df, "extracted_at")
        == [(at("2025-03-04T12:00:00.000001"),)] * 2
    )


def test_extracted_at_accepts_missing_seconds_and_decimal_comma(documents):
    timestamps = ["2025-03-04T13:00+01:00", "2025-03-04T12:00:00,5Z"]
    parsed_df = parse_envelopes(
        documents("demand", *(json.dumps({"extracted_at": t}) for t in timestamps))
    )
    assert collect_sorted_rows(parsed_df, "extracted_at") == [
        (at(NOON),),
        (at(f"{NOON}.5"),),
    ]


def test_rejects_object_as_technology_name_and_skips_subtotals(decoded):
    subtotal = series({"soon": 1}, "Total")
    unnamed_series = series({"2025-03-01": 2}, {"es": "x"})
    result = decoded(GENERATION, grid_payload(subtotal, unnamed_series))
    assert collect_sorted_rows(result, "reason", "technology", "list_index") == [
        ("no_name", None, 1)
    ]


def test_measure_must_be_number_or_plain_decimal_string(decoded):
    valid = {5: 5.0, "-2.5": -2.5, 1e21: 1e21, 1e-8: 1e-8, 12345678.125: 12345678.125}
    invalid = [
        None,
        True,
        "n/d",
        "12,5",
        "1e3",
        " 7",
        "7\n",
        "NaN",
        "",
        [1],
        {"value": 1},
    ]
    values = {
        f"2025-03-{index:02d}": value
        for index, value in enumerate([*valid, *invalid], start=1)
    }
    result = collect_sorted_rows(
        decoded(DEMAND, grid_payload(series(values))), "local_date", "demand_mwh"
    )
    assert [value for _, value in result] == [*valid.values(), *[None] * len(invalid)]


def test_demand_uses_first_series_and_keeps_last_entry_on_ties(decoded):
    series_with_duplicate = series({"2025-03-01": 1})
    series_with_duplicate["attributes"]["values"] += series({"2025-03-01": None})[
        "attributes"
    ]["values"]
    result = decoded(
        DEMAND,
        grid_payload(series({"2025-03-01": 7, "2025-03-02": 8})),
        grid_payload(series_with_duplicate, series({"2025-03-02": 9, "2025-03-03": 9})),
    )
    expected = [(day("2025-03-01"), None), (day("2025-03-02"), 8.0)]
    assert collect_sorted_rows(result, "local_date", "demand_mwh") == expected


def test_json_type_mismatches_yield_no_values_and_do_not_affect_valid_entries(decoded):
    wind_series = series({"2025-03-01": 3}, "Eólica ", "Renovable")
    wind_series["attributes"]["values"].insert(0, "stray")
    result = decoded(
        GENERATION,
        None,
        json.dumps(grid_payload(series({"2025-03-09": 1}, "Quoted"))),
        {"included": {"attributes": {}}},
        grid_payload(
            4,
            {"attributes": {"title": "Empty", "values": "none"}},
            wind_series,
            series({"2025-03-01": 9}, "Generación TOTAL", "total"),
            series({"2025-03-01": 2}),
        ),
    )
    assert collect_sorted_rows(result, "reason", "technology", "generation_mwh") == [
        (None, "Eólica ", 3.0),
        ("bad_date", "Eólica ", None),
        ("no_name", None, 2.0),
    ]


def test_weather_arrays_of_unequal_length_are_zipped_by_position(decoded):
    ragged_entry = city(
        "a", ["2025-03-01", "2025-03-02"], ["n/d", "22", 5], high=[14], rain={"x": 1}
    )
    result = decoded(WEATHER, [ragged_entry, {"ciudad": "b", "daily": None}, None])
    assert collect_sorted_rows(result, "reason", "local_date", *WEATHER.measures) == [
        (None, day("2025-03-01"), 14.0, None, None, None),
        (None, day("2025-03-02"), None, None, 22.0, None),
        ("bad_date", None, None, None, 5.0, None),
    ]


def test_invalid_documents_are_reported_unchanged_with_counts_per_reason(documents):
    invalid_envelope = envelope(
        NOON, [city(None, ["2025-03-01", "x"], ["n/d", None], high=["?", False])]
    )
    texts = [
        envelope(NOON, [city("a", ["2025-03-01"], [None])]),
        invalid_envelope,
        envelope(NOON, []),
        "{",
    ]
    raw_df = documents("weather", *texts)
    invalid_df = offending_documents(raw_df.union(raw_df))
    assert collect_sorted_rows(invalid_df, "doc_id", "envelope", "problems") == [
        (1, invalid_envelope, [("bad_date", 1), ("no_name", 2), ("bad_number", 2)]),
        (2, texts[2], [("no_entries", 1)]),
        (3, "{", [("bad_json", 1)]),
    ]
    unknown_feed_df = offending_documents(documents("tides", texts[0]))
    assert collect_sorted_rows(unknown_feed_df, "problems") == [([("no_entries", 1)],)]


def test_field_inventory_includes_nested_fields(documents):
    raw_df = documents(
        "demand",
        '{%s, "payload": {"a": 1, "a": "x", "A": [[{"b": true}, {"b": 2}], [], {}]}}'
        % EXTRACTED_AT_JSON,
        envelope(NOON, {"a": "y"}),
        envelope(NOON, None),
        "{%s}" % EXTRACTED_AT_JSON,
        '{"payload": {"unread": 1}}',
    )
    inventory = field_inventory(raw_df.union(raw_df))
    assert collect_sorted_rows(
        inventory, "field_path", "json_type", "value_count", "document_count"
    ) == [
        ("$", "null", 1, 1),
        ("$.A[][].b", "boolean", 1, 1),
        ("$.A[][].b", "number", 1, 1),
        ("$.a", "string", 2, 2),
    ]


def test_field_inventory_has_no_depth_limit(documents):
    nested_df = documents(
        "demand",
        '{%s, "payload": %s7%s}' % (EXTRACTED_AT_JSON, '[{"a": ' * 100, "}]" * 100),
    )
    assert collect_sorted_rows(field_inventory(nested_df), "field_path") == [
        ("$" + "[].a" * 100,)
    ]


def test_bronze_exposes_readable_documents_and_reports_unreadable_ones(
    spark, documents, tmp_path
):
    landing = LandingArea(spark, str(tmp_path / "raw"))
    raw_df = documents("demand", envelope(NOON, {"note": "two\nlines"}), '{"cut')
    landing.archive(raw_df.union(raw_df))
    publish_bronze(landing, Warehouse(spark, str(tmp_path / "warehouse"), "viewed"))

    view = spark.table("viewed_bronze.demand").withColumn(
        "payload", F.to_json("payload")
    )
    assert collect_sorted_rows(view, "extracted_at", "payload") == [
        (at(NOON), '{"note":"two\\nlines"}')
    ]
    assert spark.table("viewed_bronze.weather").isEmpty()
    unreadable_df = unreadable_documents(parse_envelopes(landing.documents()))
    ((doc_id, source_file),) = collect_sorted_rows(
        unreadable_df, "doc_id", "source_file"
    )
    assert doc_id == 1 and "/feed=demand/month_label=2025-03/" in source_file


def test_file_round_trip_preserves_payloads(spark, rough_folder):
    bronze_table = bronze_scan(spark, rough_folder).toArrow()
    metadata_columns = ["doc_id", "zone_id", "feed", "month_label", "extracted_at"]
    expected = (
        run_sql(cross_checks.statement("bronze"), rough_folder)
        .select(metadata_columns)
        .drop_null()
    )
    assert_same_table(bronze_table.select(metadata_columns), expected)

    raw_rows = run_sql("FROM raw_documents", rough_folder).to_pylist()
    envelopes_by_id = {row["doc_id"]: row["envelope"] for row in raw_rows}
    for row in bronze_table.to_pylist():
        payload = json.loads(envelopes_by_id[row["doc_id"]]).get("payload")
        assert json.loads(row["payload"] or "null") == payload
        assert (
            row["has_payload"] == (row["payload"] is not None) == (payload is not None)
        )
        assert f"feed={row['feed']}/" in row["source_file"]
