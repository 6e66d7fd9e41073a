"""Helpers for comparing Spark and DuckDB results on the same Parquet tables."""

import math
import os
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratemill.queries.sql import expand_includes


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"create view {path.stem} as from '{files}'")
    return connection


def run_query(connection: duckdb.DuckDBPyConnection, sql: str) -> pa.Table:
    return connection.sql(expand_includes(sql)).to_arrow_table()


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any order. Only floating-point columns allow rounding error."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert {c.name: c.type for c in actual.schema} == {
        c.name: c.type for c in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    float_columns = [c.name for c in expected.schema if pa.types.is_floating(c.type)]
    sort_keys = [
        (name, "ascending")
        for name in sorted(expected.column_names, key=float_columns.__contains__)
    ]
    actual, expected = (
        table.take(pc.sort_indices(table, sort_keys)) for table in (actual, expected)
    )
    for name in expected.column_names:
        if actual[name].equals(expected[name]):
            continue
        for row_index, (left, right) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            is_close = (
                name in float_columns
                and None not in (left, right)
                and math.isclose(left, right, abs_tol=1e-11)
            )
            if left != right and not is_close:
                rows = [
                    table.slice(row_index, 1).to_pylist()
                    for table in (actual, expected)
                ]
                raise AssertionError(
                    f"{name} differs: got {rows[0]}, expected {rows[1]}"
                )


def count_shuffles_above(scan_pattern: str, plan: str) -> int:
    """Count the Exchange nodes between the first matching scan and the root of a physical plan string."""
    nodes = [
        (re.search(r"[A-Za-z]", line).start(), line)
        for line in plan[: re.search(scan_pattern, plan).end()].splitlines()
    ]
    depth, n_exchanges = nodes[-1][0], 0
    for indent, line in reversed(nodes):
        if indent < depth:
            depth = indent
            n_exchanges = n_exchanges + ("Exchange" in line)
    return n_exchanges
