"""Tests for clustering rows by shuffling them in packed blocks. All readings are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.explaining import measure_shuffle_bytes, count_shuffles
from tests.samples import collect_sorted_rows
from wattmark.feeds import WEATHER
from wattmark.operators import clustering
from wattmark.operators.clustering import PARTITION_COLUMN, cluster
from wattmark.operators.periods import with_month
from wattmark.operators.versions import upsert
from wattmark.plans.entries import clustered_current, current_rows
from wattmark.session import SORTABLE_SPLIT, SPLIT_SETTING, sortable_splits


def test_cluster_preserves_values_and_colocates_each_series(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK_ROWS", 50)
    monkeypatch.setattr(clustering, "BUFFER_BYTES", 1)
    df = spark.range(700).selectExpr(
        "nullif(id % 23, 0) AS zone",
        "nullif(int(id % 3), 0) AS part",
        "get(array(9223372036854775807, -9223372036854775808), id % 3) AS whole",
        "double(get(array('-0.0', '0.0', 'NaN', '1e-320', '0.1'), id % 6)) AS measure",
        "get(array('', 'Eólica', 'Eólica '), id % 4) AS name",
        "date_from_unix_date(int(nullif(id, 5) * 9000 - 800000)) AS date",
        "timestamp_micros(nullif(id, 6) * 999999999999999 - 70000000000000000) AS time",
        "nullif(id % 5, 0) > 2 AS flag",
        "string(NULL) AS no_text",
        "timestamp(NULL) AS no_time",
    )
    duplicated_df = df.union(df)
    clustered_df = cluster(duplicated_df, ["part"], "zone")
    string_columns = [F.col(name).cast("string") for name in df.columns]
    actual = collect_sorted_rows(clustered_df.select(*string_columns, PARTITION_COLUMN))
    assert [row[:-1] for row in actual] == collect_sorted_rows(
        duplicated_df.select(string_columns)
    )
    assert len({(*row[:2], row[-1]) for row in actual}) == 23 * 3
    assert {row[-1] for row in actual} == {0, 1, 2, 3}


def test_clustered_current_shuffles_under_half_the_bytes_of_repartition(spark):
    history = spark.range(120_000).selectExpr(
        "id AS reading_id",
        "id DIV 600 AS zone_id",
        "concat('town ', id DIV 120 % 3) AS city",
        "date_add(DATE '2024-01-01', int(id % 120)) AS local_date",
        *(f"pmod(hash(id, '{name}'), 400) / 10 AS {name}" for name in WEATHER.measures),
        "timestamp_seconds(id DIV 120) AS extracted_at",
    )
    checksum_aggs = F.bit_xor(F.xxhash64(*history.columns)), F.count("*")
    current_df = clustered_current(with_month(history), WEATHER, ["month_start"])
    actual = current_df.agg(*checksum_aggs)
    expected = current_rows(history, WEATHER).agg(*checksum_aggs)
    assert count_shuffles(current_df) == 1
    assert actual.collect() == expected.collect()
    assert 2 * measure_shuffle_bytes(actual) < measure_shuffle_bytes(
        history.repartition("zone_id").agg(*checksum_aggs)
    )


@pytest.mark.parametrize("block_rows", [2, 100])
@pytest.mark.parametrize("version", [[], ["x"]])
def test_clustered_upsert_matches_unclustered_upsert(
    frame, monkeypatch, version, block_rows
):
    monkeypatch.setattr(clustering, "BLOCK_ROWS", block_rows)
    schema = "zone long, month int, x int"
    keys = ["zone", "month"]
    target = frame(
        schema, (1, 1, 5), (1, 1, 6), (2, 1, 1), (2, 1, 1), (None, 1, 9), (3, 2, None)
    )
    batch = frame(
        schema, (1, 1, 2), (None, 1, 1), (None, 1, 2), (3, 2, 0), (4, 2, 1), (4, 2, 2)
    )
    merged = upsert(target, batch, keys, version, ["month"])
    assert count_shuffles(merged) == 1
    assert collect_sorted_rows(merged) == collect_sorted_rows(
        upsert(target, batch, keys, version)
    )


def test_overlapping_sortable_splits_contexts_restore_session_config(spark, configure):
    configure({SPLIT_SETTING: "128m"})
    first = sortable_splits(spark)
    second = sortable_splits(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SPLIT_SETTING) == SORTABLE_SPLIT
    assert spark.conf.get(SPLIT_SETTING) == "128m"
