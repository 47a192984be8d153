"""Helpers for comparing Spark results against DuckDB or other Spark results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.schemas import INPUT_TABLES

_RELATIVE_ERROR = 1e-9
# These columns subtract nearly equal numbers, so their rounding error scales with the operands rather than the result.
_CANCELLATION_PRONE_COLUMNS = (
    "macd",
    "bb_",
    "volatility",
    "z_",
    "_z",
    "_diff",
    "mean",
    "correlation",
    "scaled",
    "value",
)


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return pa.table(connection.sql(query))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles within a tolerance."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if actual[name].type != pa.float64():
            assert actual[name].equals(expected[name]), name
            continue
        assert actual[name].is_null().equals(expected[name].is_null()), name
        atol = (
            1e-9
            if any(pattern in name for pattern in _CANCELLATION_PRONE_COLUMNS)
            else 1e-13
        )
        values = actual[name].to_numpy(), expected[name].to_numpy()
        np.testing.assert_allclose(
            *values, rtol=_RELATIVE_ERROR, atol=atol, err_msg=name
        )


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types)))
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(scalar_fields, key=lambda field: field.type == pa.float64())
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
