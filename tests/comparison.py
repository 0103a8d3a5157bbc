"""Helpers for running SQL in DuckDB and comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query against the Parquet tables in ``data_dir`` and return the result."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Null and NaN are distinct."""
    assert actual.column_names == expected.column_names, actual.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_timestamp(actual_col.type):
            actual_col, expected_col = actual_col.cast(pa.int64()), expected_col.cast(
                actual_col.type
            ).cast(pa.int64())
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding errors do not affect row order."""
    non_float_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    sort_cols = non_float_cols + [
        name for name in table.column_names if name not in non_float_cols
    ]
    return table.take(
        pc.sort_indices(table, [(name, "ascending") for name in sort_cols])
    )
