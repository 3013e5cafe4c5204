"""Tests for how many times each job shuffles its large tables. All readings are synthetic."""

import gzip
import json

import pytest
from pyspark.sql import functions as F

from tests.explaining import plan_text, count_shuffles
from tests.samples import day, collect_sorted_rows
from wattmark.analysis import queries as analysis
from wattmark.dashboard import queries as dashboard
from wattmark.operators import clustering, joins, sizing
from wattmark.operators.versions import (
    clustered_latest,
    latest_per_key,
    number_revisions,
)
from wattmark.plans import gold
from wattmark.plans import queries as plans
from wattmark.quality.readings import find_duplicate_keys
from wattmark.sources.inputs import read_documents, read_histories
from wattmark.sources.landing import LandingArea
from wattmark.sources.tables import MONTH_PARTITION, MonthlyTable
from wattmark.streaming import queries as streaming

JAN, FEB = day("2025-01-05"), day("2025-02-05")
ZONE_DAY_SCHEMA = "zone_id long, local_date date, x int"
SILVER_COLUMNS = (MONTH_PARTITION, "doc_id")
DAILY_FACT_COLUMNS = (MONTH_PARTITION, "renewable_pct")
GENERATION_FACT_COLUMNS = (MONTH_PARTITION, "technology_id")


@pytest.fixture
def table(spark, frame, tmp_path):
    monthly_table = MonthlyTable(spark, str(tmp_path), by_zone=True)
    monthly_table.replace(
        frame(ZONE_DAY_SCHEMA, *((zone, JAN, 0) for zone in range(20)))
    )
    return monthly_table


@pytest.mark.parametrize("within", [[], ["half"]])
def test_skewed_series_is_deduplicated_before_clustering(spark, within):
    zone_expr = "CASE WHEN id < 100 THEN 0 WHEN id >= 200 THEN id % 20 END AS zone"
    df = spark.range(300).selectExpr(
        "id", zone_expr, "id % 6 AS day", "id % 6 < 3 AS half"
    )
    latest_df = clustered_latest(
        df, ["zone", "day"], ["id"], within, max_window_rows=50
    )
    assert count_shuffles(latest_df) == 2
    assert collect_sorted_rows(latest_df) == collect_sorted_rows(
        latest_per_key(df, ["zone", "day"], ["id"])
    )


def test_upsert_shuffles_only_zone_months_in_batch(table, frame):
    batch = frame(ZONE_DAY_SCHEMA, (5, JAN, 1), (6, FEB, 1))
    assert collect_sorted_rows(table.read_near(batch)) == [(5, JAN, 0)]
    table.upsert(batch, ["zone_id", "local_date"])
    january_rows = [(zone, JAN, int(zone == 5)) for zone in range(20)]
    assert collect_sorted_rows(table.read()) == sorted([*january_rows, (6, FEB, 1)])


def test_split_near_matches_all_rows_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    candidate_df, unmatched_df = joins.split_near(
        spark.range(9), spark.range(3), [F.col("id")]
    )
    assert (candidate_df.count(), unmatched_df.count()) == (9, 0)


def test_documents_land_as_gzipped_json_lines(spark, one_day_folder, tmp_path):
    plans.archived_documents(spark, one_day_folder, str(tmp_path))
    (part_file,) = tmp_path.rglob("part-*")
    assert json.loads(gzip.decompress(part_file.read_bytes()))["doc_id"] == 1


def test_generation_stream_initial_load_shuffles_once(spark, one_day_folder, written):
    silver_df = streaming.stream_silver_generation(spark, one_day_folder)
    assert count_shuffles(written(*SILVER_COLUMNS)[0]) == 1
    assert collect_sorted_rows(silver_df, "zone_id", "generation_mwh") == [
        (1, 9.0),
        (2, 4.0),
    ]


def test_weather_stream_initial_load_shuffles_once(spark, one_day_folder, written):
    silver_df = streaming.stream_silver_weather(spark, one_day_folder)
    assert count_shuffles(written(*SILVER_COLUMNS)[0]) == 1
    assert collect_sorted_rows(silver_df, "zone_id", "temp_mean_c") == [
        (1, 10.0),
        (2, 10.0),
    ]


def test_reads_and_replaces_selected_zones_without_shuffling_others(
    table, frame, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    zone_months = frame(
        "zone_id long, month_start date", (5, day("2025-01-01")), (6, day("2025-01-01"))
    )
    assert count_shuffles(table.read_zones(zone_months), "x") == 0
    table.replace_zone_months(zone_months, frame(ZONE_DAY_SCHEMA, (5, JAN, 1)))
    assert collect_sorted_rows(table.read()) == [
        (z, JAN, int(z == 5)) for z in range(20) if z != 6
    ]


def test_daily_fact_stream_shuffles_each_reading_once(spark, one_day_folder, written):
    fact_df = streaming.stream_daily_fact(spark, one_day_folder)
    assert {count_shuffles(df) for df in written(MONTH_PARTITION, "reading_id")} == {0}
    assert count_shuffles(written("renewable_pct")[0], "generation_mwh") == 1
    assert collect_sorted_rows(fact_df, "zone_id", "total_mwh") == [(1, 4.0), (2, 4.0)]


def test_upsert_target_initial_load_shuffles_once(spark, one_day_folder, written):
    silver_df = plans.silver_generation_upsert(spark, one_day_folder)
    assert count_shuffles(written(*SILVER_COLUMNS)[0]) == 1
    assert collect_sorted_rows(silver_df, "zone_id", "change_kind") == [
        (1, "replaced"),
        (2, "kept"),
    ]


def test_find_duplicate_keys_shuffles_once_unless_zone_is_skewed(spark, one_day_folder):
    histories = read_histories(spark, one_day_folder).map(
        lambda df, _: df.union(df).union(df.filter("zone_id = 1"))
    )
    default_df = find_duplicate_keys(histories)
    skewed_df = find_duplicate_keys(histories, max_zone_rows=6)
    assert (count_shuffles(default_df), count_shuffles(skewed_df)) == (1, 4)
    assert (
        collect_sorted_rows(default_df, "zone_id", "row_count")
        == [(1, 3)] * 3 + [(2, 2)] * 3
    )
    assert collect_sorted_rows(skewed_df) == collect_sorted_rows(default_df)


def test_number_revisions_scales_partition_count_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    for row_count in (1000, 2000):
        df = spark.range(row_count).selectExpr(
            "id", "id % 500 AS key", "timestamp_seconds(id) AS at"
        )
        revisions_df = number_revisions(df, ["key"], "at", "id", ["id"])
        assert revisions_df.rdd.getNumPartitions() == row_count // 100


def test_period_kpis_do_not_sort_history_before_shuffle(spark, one_day_folder, written):
    kpis_df = dashboard.requested_period_kpis(spark, one_day_folder)
    (monthly_df,) = written("days")
    assert count_shuffles(monthly_df, "sum") == 0 and ", 1, Partial" not in plan_text(
        monthly_df
    )
    assert collect_sorted_rows(kpis_df, "day_count", "renewable_pct") == [(1, 100.0)]


def test_top_technologies_are_aggregated_without_extra_shuffle(
    spark, one_day_folder, written
):
    technologies_df = dashboard.requested_period_top_technologies(spark, one_day_folder)
    assert [count_shuffles(df) for df in written("days")] == [1]
    assert collect_sorted_rows(technologies_df) == [(1, 0, "Wind", 0.004)]


def test_weather_is_averaged_and_lagged_without_extra_shuffle(spark, one_day_folder):
    correlations = analysis.weather_generation_correlation(spark, one_day_folder)
    assert (
        count_shuffles(correlations, "sum") == count_shuffles(correlations, "max") == 0
    )


def test_watermark_join_does_not_shuffle_envelopes(
    spark, one_day_folder, written, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans.silver_generation_upsert(spark, one_day_folder)
    (decoded_df,) = written("reason", "generation_mwh")
    assert count_shuffles(decoded_df, "envelope") == 0


def test_initial_archive_shuffles_only_duplicate_documents(
    spark, one_day_folder, written, tmp_path
):
    docs = read_documents(spark, one_day_folder)
    landing = LandingArea(spark, str(tmp_path))
    other_docs = docs.withColumn("doc_id", F.col("doc_id") + 1)
    landing.archive(docs.union(other_docs).union(other_docs), stored=True)
    assert "LeftSemi" in plan_text(written("envelope")[0])
    assert collect_sorted_rows(landing.documents(), "doc_id") == [(1,), (2,)]


def test_daily_fact_measures_are_shuffled_in_blocks(
    spark, one_day_folder, table, monkeypatch
):
    monkeypatch.setattr(clustering, "BLOCK_ROWS", 1)
    readings = read_histories(spark, one_day_folder)
    fact_df = gold.clustered_daily_fact(readings, table)
    assert count_shuffles(fact_df) == 1 and "MapInArrow" in plan_text(fact_df)
    assert collect_sorted_rows(fact_df) == collect_sorted_rows(
        gold.daily_fact(readings)
    )
