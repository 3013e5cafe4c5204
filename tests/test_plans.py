"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.samples import day
from wattmark.analysis import queries as analysis
from wattmark.dashboard import queries as dashboard
from wattmark.feeds import GENERATION
from wattmark.ingest.fetch import fetch_json
from wattmark.ingest.transports import REQUEST_KEY, RecordedTransport
from wattmark.operators.joins import join_lookup
from wattmark.plans import queries as plans
from wattmark.plans.bronze import parse_envelopes
from wattmark.plans.entries import decode
from wattmark.plans.gold import read_daily_fact
from wattmark.quality.documents import field_inventory, offending_documents
from wattmark.sources.inputs import read_documents, read_table
from wattmark.sources.tables import MonthlyTable


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_daily_fact_deduplicates_before_shuffling_and_limits_shuffles(
    spark, small_folder, plan_of
):
    plan = plan_of(read_daily_fact(spark, small_folder))
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 3
    assert plan.count("Exchange hashpartitioning") == 5
    assert "Python" not in plan


def test_date_filter_is_pushed_down_to_all_history_scans(spark, small_folder, plan_of):
    plan = plan_of(dashboard.daily_series(spark, small_folder, start=day("2024-01-01")))
    assert plan.count("GreaterThanOrEqual(local_date,2024-01-01)") == 3


def test_analysis_query_prunes_unused_tables_and_columns(spark, small_folder, plan_of):
    plan = plan_of(analysis.temperature_band_response(spark, small_folder))
    assert "generation_history" not in plan and "precip_mm" not in plan


@pytest.mark.parametrize(
    "job",
    [
        offending_documents,
        lambda documents: decode(parse_envelopes(documents), GENERATION),
    ],
)
def test_documents_are_parsed_and_exploded_once_in_the_jvm(
    spark, small_folder, plan_of, job
):
    plan = plan_of(job(read_documents(spark, small_folder)))
    assert plan.count("parseJson") == plan.count("$.included,") == 1
    assert "Python" not in plan


def test_field_inventory_parses_each_document_once_in_the_jvm(
    spark, small_folder, plan_of
):
    plan = plan_of(field_inventory(read_documents(spark, small_folder)))
    assert plan.count("parseJson") == 1 and "Python" not in plan


def test_bronze_scan_does_not_reparse_or_shuffle_payloads(spark, small_folder, plan_of):
    plan = plan_of(plans.bronze_scan(spark, small_folder))
    assert "parseJson" not in plan and "Exchange" not in plan


def test_feed_filter_is_pushed_down_to_recorded_response_scan(
    spark, small_folder, plan_of
):
    responses_df = read_table(spark, small_folder, "api_responses")
    fetched = fetch_json(
        responses_df.select(REQUEST_KEY),
        RecordedTransport(responses_df),
        feeds=["weather"],
    )
    assert "EqualTo(feed,weather)" in plan_of(fetched)


def test_monthly_table_reads_use_partition_pruning(spark, frame, tmp_path, plan_of):
    table = MonthlyTable(spark, str(tmp_path / "table"))
    table.replace(frame("local_date date", (day("2024-01-05"),), (day("2024-02-05"),)))
    for df in (
        table.read_months([day("2024-02-01")]),
        table.read_since(day("2024-02-03")),
    ):
        assert re.search(r"PartitionFilters: \[[^\]]*2024-02-01", plan_of(df))


def test_join_lookup_uses_skew_join_when_too_large_to_broadcast(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(90_000, numPartitions=8).select(
        skewed_key.alias("key"), F.xxhash64("id")
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)
