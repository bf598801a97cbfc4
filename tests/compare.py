"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundgauge.queries.plain_sql import load_sql
from fundgauge.sources.inputs import INPUT_SCHEMAS, get_input_path


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table present in ``input_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(get_input_path(input_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_reference_sql(query_name: str, input_dir: str) -> pa.Table:
    """Run the reference SQL for ``query_name`` in DuckDB against the tables in ``input_dir``."""
    return pa.table(connect_duckdb(input_dir).sql(load_sql(query_name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, with a small floating-point tolerance."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                (a, b) for a, b in row_pairs if a[name] != b[name]
            )
            raise AssertionError(f"{name} differs: {actual_row} is not {expected_row}")


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
