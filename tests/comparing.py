"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}

# Disable automatic broadcast joins and partition coalescing so small inputs run like large ones.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df)


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [value for value in row if not isinstance(value, float | None)]
    exact_values = [
        str(value) if isinstance(value, list) else value for value in exact_values
    ]
    null_mask = [value is None for value in row]
    return (
        null_mask,
        exact_values,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
    )


def _approx_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow())))


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that `df` has exactly the expected rows, in any order and within float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key)
        for rows in (collect_rows(df), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            fields = zip(df.columns, actual_row, expected_row, strict=True)
            mismatches = [field for field in fields if not _approx_equal(*field[1:])]
            assert (
                not mismatches
            ), f"{mismatches[:4]} in the row that starts {actual_row[:4]}"
    assert len(actual) == len(expected)


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _DUCKDB_TO_SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> None:
    """Assert that `df` has the same columns, types and rows as DuckDB's result for `sql`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _to_spark_type(str(duckdb_type)) for duckdb_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, spark_types))
        assert_rows_equal(df, expected.fetchall())


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the area under the ROC curve from the rank sum of the positive examples."""
    ranks = scores.rank()[labels == 1]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(labels) - len(ranks))
