"""Unpivot wide tables to one row per cell, so that a single aggregation covers every column.

A query with a thousand aggregates is slow to plan and too large for code generation. Instead, each
row's values are packed into an array and exploded in the same stage that aggregates them, so cells
are never materialized or shuffled.

Tables are read in column slices. Each column is still read once, but each scan is narrow enough for
vectorized reads and whole-stage codegen. CSV files cannot be read in slices; use ``csv_cells``.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from paykiln.functions.sql_text import array_sql, quoted
from paykiln.layout import KIND
from paykiln.operators.constants import create_literal_df
from paykiln.operators.stacking import union_all

# Below ``spark.sql.codegen.maxFields``, and small enough for the JVM to JIT-compile the scan loop.
SLICE_WIDTH = 64

NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")

Tables = Mapping[str, DataFrame]


class _FieldSpec(NamedTuple):
    name: str
    number: int
    held_as: str


@dataclass(frozen=True)
class UnpivotedCells:
    """Unpivoted cell values and their column metadata, linked by ``column_id``.

    ``columns`` has ``source_kind`` (the table name), ``column_name``, ``column_no`` (the 1-based
    position in the table's full schema) and ``stored_type``.
    """

    rows: DataFrame
    columns: DataFrame

    def named(self, summary: DataFrame, how: str = "left") -> DataFrame:
        """Join column metadata to a summary. The default left join keeps columns with no cells."""
        return self.columns.join(summary, "column_id", how).drop("column_id")

    def per_column(self, *aggregates: Column) -> DataFrame:
        """Aggregate the cells of each column."""
        return self.named(self.rows.groupBy("column_id").agg(*aggregates))


def unpivot_numeric(
    tables: Tables, carry: Sequence[str] = (), types: Collection[str] = NUMERIC
) -> UnpivotedCells:
    """Unpivot numeric columns, dropping nulls and passing the ``carry`` columns through.

    ``value`` is a double, which loses precision for large 64-bit integers, so ``exact`` holds the
    original value for bigint columns and 0 otherwise. Group and sort by both.
    """

    def pack_fields(fields: Sequence[_FieldSpec]) -> list[str]:
        values_sql = array_sql(
            f"CAST({quoted(field.name)} AS double)" for field in fields
        )
        exact_sql = array_sql(
            quoted(field.name) for field in fields if field.held_as == "bigint"
        )
        return [
            f"CAST({values_sql} AS array<double>) AS _values",
            f"CAST({exact_sql} AS array<bigint>) AS _exact",
        ]

    exact_expr = "coalesce(get(_exact, _place), 0) AS exact"
    return _unpivot(tables, types, carry, pack_fields, exact_expr)


def unpivot_text(
    tables: Tables, carry: Sequence[str] = (), types: Collection[str] = ("string",)
) -> UnpivotedCells:
    """Unpivot string columns into ``value``, dropping nulls but keeping empty strings."""

    def pack_fields(fields: Sequence[_FieldSpec]) -> list[str]:
        values_sql = array_sql(
            f"CAST({quoted(field.name)} AS string)" for field in fields
        )
        return [f"CAST({values_sql} AS array<string>) AS _values"]

    return _unpivot(tables, types, carry, pack_fields)


def unpivot_presence(
    tables: Tables, carry: Sequence[str] = (), treat_empty_as_present: bool = True
) -> UnpivotedCells:
    """Unpivot all columns into a boolean ``value`` indicating whether each cell is populated."""

    def is_present_sql(field: _FieldSpec) -> str:
        if field.held_as == "string" and not treat_empty_as_present:
            return f"({quoted(field.name)} != '') IS TRUE"
        return f"{quoted(field.name)} IS NOT NULL"

    def pack_fields(fields: Sequence[_FieldSpec]) -> list[str]:
        return [
            f"CAST({array_sql(map(is_present_sql, fields))} AS array<boolean>) AS _values"
        ]

    return _unpivot(tables, get_spark_types(tables), carry, pack_fields)


def get_spark_types(tables: Tables) -> set[str]:
    """Return the distinct Spark data types used in the tables."""
    return {dtype for df in tables.values() for _, dtype in df.dtypes}


def count_rows_by_source(tables: Tables, *group_columns: str) -> DataFrame:
    """Compute ``row_count`` by ``source_kind`` and any additional grouping columns."""
    return union_all(
        df.groupBy(*group_columns)
        .agg(count("*").alias("row_count"))
        .withColumn(KIND, lit(name))
        for name, df in tables.items()
    )


def _unpivot(
    tables: Tables,
    types: Collection[str],
    carry: Sequence[str],
    pack_fields: Callable[[Sequence[_FieldSpec]], list[str]],
    *derived_exprs: str,
) -> UnpivotedCells:
    column_metadata, slices = [], []
    for table_name, df in tables.items():
        fields = [
            _FieldSpec(name, position, dtype)
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
            if dtype in types and name not in carry
        ]
        # Sort bigint columns first so that _exact and _values indices align within each slice.
        fields.sort(key=lambda field: field.held_as != "bigint")
        for start in range(0, max(len(fields), 1), SLICE_WIDTH):
            first_id_expr = f"{len(column_metadata) + start} AS _first_id"
            array_exprs = pack_fields(fields[start : start + SLICE_WIDTH])
            slices.append(df.selectExpr(*carry, first_id_expr, *array_exprs))
        column_metadata += [(table_name, *field) for field in fields]

    rows = (
        union_all(slices)
        .selectExpr("*", "posexplode_outer(_values) AS (_place, value)")
        .selectExpr("_first_id + _place AS column_id", "value", *derived_exprs, *carry)
        .where("value IS NOT NULL")
    )
    columns = create_literal_df(
        rows.sparkSession,
        [(column_id, *entry) for column_id, entry in enumerate(column_metadata)],
        f"column_id int, {KIND} string, column_name string, column_no int, stored_type string",
    )
    return UnpivotedCells(rows, columns)
