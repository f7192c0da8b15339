"""Helpers for comparing a Spark result with a DuckDB reference result or another Spark result."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lockstep.sources.inputs import SCHEMAS
from lockstep.sql import load_statements

SQL = load_statements()


def run_sql(statement: str, source: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in `source`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_to_pandas(name: str, source: str) -> pd.DataFrame:
    """Run a named statement and return the result as a pandas DataFrame."""
    return run_sql(SQL[name], source).to_pandas()


def get_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def get_column_values(df: DataFrame, column: str, order_by: str = "price_date") -> list:
    """Collect the values of `column`, sorted by `order_by`."""
    return [value for _, value in get_sorted_rows(df, order_by, column)]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ordered: bool = False,
    atol: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, comparing floating-point values within a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    if not ordered:
        actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name], atol)


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, atol: float
) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} has its nulls elsewhere"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_column(
            name, pc.list_flatten(actual), pc.list_flatten(expected), atol
        )
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), 1e-7, atol, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null().to_numpy(), expected.drop_null().to_numpy(), name
        )
