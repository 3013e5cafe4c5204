"""Tests for table storage, the landing area, exports and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tests.samples import at, day, collect_sorted_rows
from wattmark import files, scratch
from wattmark.sources.inputs import SCHEMAS
from wattmark.sources.journal import Journal
from wattmark.sources.landing import LandingArea
from wattmark.sources.tables import (
    ZONE_BUCKETS_SETTING,
    MonthlyTable,
    SchemaChangeError,
    Table,
)
from wattmark.sources.warehouse import GOLD, Warehouse

JAN, FEB, LATE_FEB, MAR = map(
    day, ["2025-01-31", "2025-02-01", "2025-02-28", "2025-03-01"]
)
TABLE_SCHEMA = "local_date date, x int"


@pytest.fixture
def table(spark, frame, tmp_path):
    monthly_table = MonthlyTable(spark, str(tmp_path / "table"))
    monthly_table.replace(frame(TABLE_SCHEMA, (JAN, 1), (FEB, 2), (LATE_FEB, 3)))
    return monthly_table


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("part-*"))


def test_upsert_replaces_by_key_and_rewrites_only_affected_partitions(table, frame):
    files_before = list_data_files(table)
    table.upsert(frame("x int, local_date date", (None, FEB), (4, MAR)), ["local_date"])
    assert collect_sorted_rows(table.read()) == [
        (JAN, 1),
        (FEB, None),
        (LATE_FEB, 3),
        (MAR, 4),
    ]
    (unchanged_file,) = files_before & list_data_files(table)
    assert unchanged_file.parent.name == "partition_month=2025-01-01"


def test_upsert_rewrites_one_bucket_using_stored_bucket_count(spark, frame, tmp_path):
    schema = f"zone_id long, {TABLE_SCHEMA}"
    table = MonthlyTable(spark, str(tmp_path), by_zone=True)
    spark.conf.set(ZONE_BUCKETS_SETTING, "7")
    table.replace(frame(schema, *((zone, JAN, 0) for zone in range(60))))
    spark.conf.unset(ZONE_BUCKETS_SETTING)

    before = list_data_files(table)
    table.upsert(frame(schema, (5, JAN, 1)), ["zone_id", "local_date"])
    assert (
        len(before),
        len(before & list_data_files(table)),
        table.zone_buckets(),
    ) == (7, 6, 7)
    assert collect_sorted_rows(table.read()) == [
        (zone, JAN, int(zone == 5)) for zone in range(60)
    ]


def test_compaction_keeps_latest_rows_and_skips_already_compact_partitions(
    table, frame
):
    for row in [(FEB, 7), (FEB, 1), (FEB, 7), (MAR, 4)]:
        table.append(frame(TABLE_SCHEMA, row))
    before = list_data_files(table)
    table.compact(["local_date"], ["x"])
    after = list_data_files(table)
    assert collect_sorted_rows(table.read()) == [
        (JAN, 1),
        (FEB, 7),
        (LATE_FEB, 3),
        (MAR, 4),
    ]
    assert [path.parent.name for path in after - before] == [
        "partition_month=2025-02-01"
    ]
    table.compact(["local_date"], ["x"])
    assert list_data_files(table) == after


def test_versioned_upsert_ignores_older_rows(table, frame):
    table.upsert(
        frame(TABLE_SCHEMA, (FEB, 1), (LATE_FEB, 5), (LATE_FEB, 4)),
        ["local_date"],
        ["x"],
    )
    assert collect_sorted_rows(table.read()) == [(JAN, 1), (FEB, 2), (LATE_FEB, 5)]


@pytest.mark.parametrize(
    ("columns", "row", "changes"),
    [
        ("local_date date, x int, note string", (FEB, 9, "n"), {"note": "added"}),
        ("local_date date", (FEB,), {"x": "removed"}),
        ("x int", (9,), {"local_date": "removed"}),
        ("local_date date, x long", (FEB, 9), {"x": "retyped from int to bigint"}),
    ],
)
def test_upsert_rejects_schema_change_before_writing(
    table, frame, columns, row, changes
):
    files_before = list_data_files(table)
    with pytest.raises(SchemaChangeError, match=next(iter(changes))) as exc_info:
        table.upsert(frame(columns, row), ["local_date"])
    assert exc_info.value.changes == changes
    assert list_data_files(table) == files_before


@pytest.mark.parametrize(
    ("was_committing", "february"),
    [(True, [(FEB, 20), (LATE_FEB, 30)]), (False, [(LATE_FEB, 30)])],
)
def test_staged_partition_is_recovered_only_if_complete(
    spark, frame, tmp_path, was_committing, february
):
    table = MonthlyTable(spark, str(tmp_path / "table"))
    table.replace(frame(TABLE_SCHEMA, (JAN, 1)))
    staging = tmp_path / "table" / ".spark-staging-stopped"
    frame(TABLE_SCHEMA, (FEB, 20), (LATE_FEB, 3)).write.parquet(
        f"{staging}/partition_month={FEB}"
    )
    if was_committing:
        (staging / "_SUCCESS").touch()

    table.upsert(frame(TABLE_SCHEMA, (LATE_FEB, 30)), ["local_date"])
    table.upsert(frame(TABLE_SCHEMA, (JAN, 10)), ["local_date"])
    assert collect_sorted_rows(table.read()) == [(JAN, 10), *february]


def test_failed_upsert_leaves_table_unchanged(table):
    failing_df = table.read().withColumn("x", (6 / (F.col("x") - 3)).cast("int"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df, ["local_date"])
    assert collect_sorted_rows(table.read()) == [(JAN, 1), (FEB, 2), (LATE_FEB, 3)]


def test_replace_drops_old_partitions_and_accepts_empty_input(table, frame, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.replace(frame("local_date date, y string"))
    assert table.read().columns == ["local_date", "y"] and table.read().isEmpty()


def test_append_new_skips_existing_rows(spark, frame, tmp_path):
    log = Table(spark, str(tmp_path / "log"))
    log.append_new(frame("a int, b int", (1, None)), ["a", "b"])
    log.append_new(frame("a int, b int", (1, None), (1, 2)), ["a", "b"])
    assert collect_sorted_rows(log.read()) == [(1, None), (1, 2)]


def test_latest_landed_document_overwrites_only_its_partition(spark, frame, tmp_path):
    def make_batch(*documents):
        rows = [
            (*ids, "demand", month, at(time), text)
            for *ids, month, time, text in documents
        ]
        return frame(SCHEMAS["raw_documents"], *rows)

    # Synthetic, deliberately malformed JSON.
    malformed = '{"cut": "é\\"\r\n\t '
    landing = LandingArea(spark, str(tmp_path / "raw area"))
    landing.land(
        make_batch(
            (1, 1, "2025-01", "2025-02-01", malformed),
            (2, 1, "2025-02", "2025-02-02", "old"),
            (3, 2, "2025-02", "2025-02-02T00:00:00.000001", "newest"),
        )
    )
    files_before = list_data_files(landing.current)
    landing.land(
        make_batch(
            (4, 1, "2025-02", "2025-02-03", None),
            (5, 2, "2025-02", "2025-02-02", "older"),
        )
    )
    assert collect_sorted_rows(landing.read(), "doc_id", "envelope") == [
        (1, malformed),
        (3, "newest"),
        (4, ""),
    ]
    (unchanged_file,) = files_before & list_data_files(landing.current)
    assert "month_label=2025-01" in unchanged_file.parts
    assert collect_sorted_rows(landing.documents([2]), "doc_id") == [(4,), (5,)]


def test_landing_area_ignores_incomplete_batch(spark, frame, tmp_path):
    batch_df = frame(
        SCHEMAS["raw_documents"], (1, 1, "demand", "2025-01", at("2025-02-01"), "{}")
    )
    landing = LandingArea(spark, str(tmp_path / "raw"))
    batch_df.write.json(landing.deliveries.batch(1).path)
    assert landing.land(batch_df) == 2
    assert collect_sorted_rows(landing.documents(), "batch_number", "doc_id") == [
        (2, 1)
    ]


def test_bookmark_is_scoped_to_its_journal(spark, tmp_path):
    own, other = (Journal(spark, str(tmp_path / name)) for name in ("own", "other"))
    for journal in (own, own, other):
        journal.add(spark.range(1))
    own.mark_read(f"{tmp_path}/bookmark", 1)
    assert [journal.unread(f"{tmp_path}/bookmark") for journal in (own, other)] == [
        [2],
        [1],
    ]


def test_archive_keeps_all_versions_without_duplicates(spark, frame, tmp_path):
    versions = [
        (doc_id, 1, "demand", "2025-01", at("2025-02-01"), "{}") for doc_id in (1, 2)
    ]
    landing = LandingArea(spark, str(tmp_path / "raw"))
    for batch in (versions[:1], versions * 2):
        landing.archive(frame(SCHEMAS["raw_documents"], *batch))
    assert collect_sorted_rows(landing.documents(), "doc_id") == [(1,), (2,)]


def test_publish_does_not_drop_managed_table_with_same_name(spark, frame, tmp_path):
    spark.sql(
        "CREATE DATABASE taken_gold LOCATION {folder}", folder=str(tmp_path / "theirs")
    )
    frame(TABLE_SCHEMA, (JAN, 1)).write.saveAsTable("taken_gold.days")
    warehouse = Warehouse(spark, str(tmp_path / "ours"), "taken")
    warehouse.table(GOLD, "days").replace(frame(TABLE_SCHEMA, (FEB, 2)))
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        warehouse.publish(GOLD)
    assert collect_sorted_rows(spark.table("taken_gold.days")) == [(JAN, 1)]


def test_held_materializes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with scratch.held(spark.range(3, numPartitions=1)) as df:
        (file,) = df.inputFiles()
        checkpoint_dir = files.qualify_path(spark, scratch.get_checkpoint_dir(spark))
        assert files.qualify_path(spark, file).startswith(checkpoint_dir)
    assert not files.exists(spark, file)


def test_workspace_cleans_up_only_its_own_resources(spark):
    existing_df = scratch.staged(spark.range(1))
    with scratch.workspace(spark):
        (file,) = scratch.staged(spark.range(1, numPartitions=1)).inputFiles()
        namespace = Warehouse.in_scratch(spark).namespace(GOLD)
    assert not files.exists(spark, file) and not spark.catalog.databaseExists(namespace)
    assert existing_df.count() == 1


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=context
    )
    assert scratch.new_scratch_path(session, "staged").startswith(
        "hdfs:///work/staged-"
    )
