"""Helpers for running reference SQL on a directory of tables and comparing results in any row order."""

import math
from collections.abc import Mapping, Sequence

import duckdb
from pyspark.sql import DataFrame

from custometry.sources.schemas import TABLES


def run_sql(data_dir, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a query in an in-process DuckDB with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"create view {table} as select * from read_parquet('{data_dir}/{table}.parquet')"
        )
    return connection.execute(sql)


def _sort_rows(rows: Sequence[Sequence], double_mask: Sequence[bool]) -> list[Sequence]:
    """Sort by non-double columns first, so that floating-point error cannot reorder rows."""
    sort_indices = sorted(range(len(double_mask)), key=double_mask.__getitem__)
    return sorted(
        rows,
        key=lambda row: [
            (row[i] is None, 0 if row[i] is None else row[i]) for i in sort_indices
        ],
    )


def assert_rows_equal(
    actual: DataFrame,
    expected: Sequence[Sequence],
    tolerances: Mapping[str, float] | None = None,
) -> None:
    """Assert equal rows in any order. Doubles match within a relative 1e-8 or per-column absolute `tolerances`."""
    double_mask = [dtype == "double" for _, dtype in actual.dtypes]
    col_names = actual.columns
    actual_rows = actual.collect()
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}: {actual_rows[:5]}"
    for actual_row, expected_row in zip(
        _sort_rows(actual_rows, double_mask), _sort_rows(expected, double_mask)
    ):
        for name, is_double, a, b in zip(
            col_names, double_mask, actual_row, expected_row, strict=True
        ):
            if is_double and a is not None and b is not None:
                is_equal = math.isclose(
                    a, b, rel_tol=1e-8, abs_tol=(tolerances or {}).get(name, 1e-10)
                )
            else:
                is_equal = a == b
            assert is_equal, f"{name} is {a!r} instead of {b!r} in {actual_row}"


def assert_matches_sql(
    actual: DataFrame, data_dir, sql: str, tolerances: Mapping[str, float] | None = None
) -> None:
    """Assert that `actual` has the same columns and rows as a reference query over the tables in `data_dir`."""
    result = run_sql(data_dir, sql)
    assert actual.columns == [column[0] for column in result.description]
    assert_rows_equal(actual, result.fetchall(), tolerances)
