"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattmark.sources.inputs import SCHEMAS


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the folder's input tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Float tolerance is 1e-9."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual_schema == expected_schema
    assert tables[0].num_rows == tables[1].num_rows

    exact_cols = [
        name for name, dtype in actual_schema if not pa.types.is_floating(dtype)
    ]
    float_cols = [name for name, dtype in actual_schema if pa.types.is_floating(dtype)]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual_sorted, expected_sorted = (table.sort_by(sort_keys) for table in tables)
    for name in exact_cols:
        if not actual_sorted[name].equals(expected_sorted[name]):
            row_pairs = zip(actual_sorted.to_pylist(), expected_sorted.to_pylist())
            first_mismatch = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs, first in {first_mismatch}")
    for name in float_cols:
        assert (
            actual_sorted[name].is_null().equals(expected_sorted[name].is_null())
        ), f"{name} has other nulls"
        np.testing.assert_allclose(
            actual_sorted[name],
            expected_sorted[name],
            rtol=1e-9,
            atol=1e-9,
            err_msg=name,
        )
