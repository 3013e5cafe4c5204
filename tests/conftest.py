"""Shared fixtures for the Spark session and input datasets."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.odd_zones import EdgeCaseGenerator
from tests.samples import at, day, make_document, grid_payload, series
from wattmark.session import build_session
from wattmark.sources.inputs import SCHEMAS

NEVER_DUPLICATED_TABLES = ("zones", "weather_sites", "extract_runs")


def to_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a non-UTC Spark session to expose any dependence on the session time zone."""
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def create_df(ddl: str, *rows: tuple) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        return spark.createDataFrame(
            to_arrow_table(rows, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Provide a function that overrides Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(original_conf.copy())


@pytest.fixture(scope="session")
def small_folder() -> str:
    """Return the path to the smallest input dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def rough_folder(small_folder: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small dataset with edge-case zones, duplicate rows and random row order."""
    folder = tmp_path_factory.mktemp("rough")
    edge_cases = EdgeCaseGenerator(seed=1)
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        base_table = pq.read_table(f"{small_folder}/{name}.parquet")
        table = pa.concat_tables(
            [base_table, to_arrow_table(getattr(edge_cases, name)(), base_table.schema)]
        )
        duplicate_indices = rng.integers(
            len(table), size=0 if name in NEVER_DUPLICATED_TABLES else len(table) // 8
        )
        row_indices = rng.permutation(
            np.concatenate([np.arange(len(table)), duplicate_indices])
        )
        pq.write_table(table.take(row_indices), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def one_day_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write one day of synthetic input for two zones, with a correction document for one zone."""
    folder = tmp_path_factory.mktemp("one_day")
    date = day("2024-03-01")
    timestamp = at("2024-03-02T06:00:00")
    zones = (1, 2)
    correction = grid_payload(series({str(date): 9}, "Wind", "Renovable"))
    rows_by_table = {
        "demand_history": [(zone, zone, date, 5.0, timestamp) for zone in zones],
        "generation_history": [
            (z, z, date, "Wind", "Renovable", 4.0, 1.0, timestamp) for z in zones
        ],
        "weather_history": [
            (z, z, "Lugo", date, 12.0, 8.0, 10.0, 0.0, timestamp) for z in zones
        ],
        "raw_documents": [
            make_document(1, "generation", "2024-03", "2024-03-09T06:00:00", correction)
        ],
        "report_requests": [(1, 1, timestamp, None, None)],
    }
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture
def written(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[..., list[DataFrame]]:
    """Return a function listing the written DataFrames with the given columns, in write order."""
    written_dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def record_write(df: DataFrame) -> DataFrameWriter:
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(record_write))
    return lambda *columns: [
        df for df in written_dfs if set(columns) <= set(df.columns)
    ]
