"""Helpers for comparing results regardless of row order."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.sources.landing import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the landing tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert equal columns, types, nulls and rows. Floats use atol=``tolerance`` and, unless that is 0, rtol=1e-9."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        assert actual_col.type == expected_col.type or pa.types.is_timestamp(
            actual_col.type
        ), name
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-9 if tolerance else 0,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                expected_col.cast(actual_col.type)
            ), f"values differ in {name}"


def column(
    df: DataFrame, name: str, order_by: Sequence[str] = ("symbol", "trade_date")
) -> list:
    """Collect one column's values, sorted by the ``order_by`` columns."""
    return (
        df.toArrow().sort_by([(key, "ascending") for key in order_by])[name].to_pylist()
    )


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict by unique key. Single-column keys are scalars; composite keys are tuples."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key
