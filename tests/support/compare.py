"""Compare results regardless of row order."""

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyhouse.plans.sql import load_statements

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def get_final_plan(df: DataFrame) -> str:
    """Return the executed physical plan of a DataFrame that has already been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_csv_folder(folder: Path) -> list[dict[str, str]]:
    records = []
    for part in sorted(folder.glob("*.csv")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB and return its schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in statement:
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def select(data_dir: str, statement_name: str, *columns: str) -> list[tuple]:
    """Run one of the library's SQL statements and return the given columns as sorted tuples."""
    query = f"SELECT {', '.join(columns)} FROM ({load_statements()[statement_name]})"
    return _sort_rows(run_sql(data_dir, query)[1])


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, allowing for floating-point error from summation order."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, statement)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df, expected_rows)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9)
    return a == b


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
