"""Comparing a report with its SQL statement."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.plans import sql


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run ``statement`` in DuckDB, with each table of ``data_dir`` as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def query_events(select: str, data_dir: str) -> pd.DataFrame:
    """The result of ``select`` over the events as DuckDB reads them, for brute-force checks."""
    return run_sql(sql.with_shared_ctes(select), data_dir).to_pandas()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Same columns, types and rows, in any row order. Doubles may differ by rounding only."""
    found = actual.toArrow()
    assert [(f.name, f.type) for f in found.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} != {expected.num_rows} rows"
    exact_first = sorted(
        found.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in exact_first]
    for left, right in zip(
        found.sort_by(order).to_pylist(), expected.sort_by(order).to_pylist()
    ):
        assert all(
            _values_equal(left[name], right[name]) for name in left
        ), f"{left} != {right}"


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right
