"""Compare job output with the results of its reference SQL query."""

from __future__ import annotations

import math

import duckdb

from refundry.jobs import statements
from refundry.sources.schemas import SCHEMAS

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "TIMESTAMP": "timestamp_ntz",
}


class ReferenceResults:
    """Runs the reference SQL queries in DuckDB over a directory of tables and caches the results."""

    def __init__(self, data_dir: str) -> None:
        self.database = duckdb.connect()
        for name in SCHEMAS:
            self.database.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

    def table(self, name: str) -> duckdb.DuckDBPyRelation:
        for step, query in statements.resolve_query_steps(name).items():
            self.database.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {query}")
        return self.database.table(name)

    def rows(self, name: str) -> list[dict]:
        table = self.table(name)
        return [dict(zip(table.columns, row, strict=True)) for row in table.fetchall()]

    def column_types(self, name: str) -> list[tuple[str, str]]:
        table = self.table(name)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in table.types
        ]
        return list(zip(table.columns, types, strict=True))

    def schema(self, name: str) -> str:
        return ", ".join(
            f"{column} {dtype}" for column, dtype in self.column_types(name)
        )

    def assert_equal(
        self, name: str, column_types: list[tuple[str, str]], rows: list[tuple]
    ) -> None:
        assert column_types == self.column_types(name)
        assert_same_rows(rows, self.table(name).fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets. Floats are compared with a tolerance, other values exactly."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"


def _sort_key(row: tuple) -> tuple:
    return [repr(value) for value in row if not isinstance(value, float)], [
        value for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
