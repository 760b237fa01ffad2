"""Column profiling: mergeable per-column statistics computed in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, rint, try_divide

from paykiln.layout import KIND
from paykiln.operators.cells import (
    NUMERIC,
    Tables,
    unpivot_numeric,
    unpivot_presence,
    unpivot_text,
)

PROFILE_MEASURES = ("value_count", "min_value", "max_value", "is_whole", "is_int64")


def cell_is_int64() -> Column:
    """Check whether a numeric cell is an integer that fits in 64 bits; false for NaN and infinity."""
    value = col("value")
    in_range = (value >= -(2.0**63)) & (value < 2.0**63)
    return ((value == rint(value)) & in_range) | (col("exact") != 0)


def profile_aggregates() -> list[Column]:
    """Return the aggregates that compute :data:`PROFILE_MEASURES` over numeric cells."""
    return [
        count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        bool_and(col("value") == rint("value")).alias("is_whole"),
        bool_and(cell_is_int64()).alias("is_int64"),
    ]


def merge_aggregates() -> list[Column]:
    """Return the aggregates that merge partial profiles into one."""
    return [
        F.sum("value_count").alias("value_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        bool_and("is_whole").alias("is_whole"),
        bool_and("is_int64").alias("is_int64"),
    ]


def profile_numeric_columns(tables: Tables) -> DataFrame:
    """Compute the count, min, max and integer flags of each numeric column.

    For an all-null column, the count is zero and the other measures are null.
    """
    profile_df = unpivot_numeric(tables).per_column(*profile_aggregates())
    return profile_df.fillna(0, ["value_count"])


def count_nulls(tables: Tables) -> DataFrame:
    """Compute the row count, null count and null ratio per column. Empty strings are non-null."""
    counts_df = unpivot_presence(tables).per_column(
        count("*").alias("row_count"), count_if(~col("value")).alias("null_count")
    )
    return counts_df.fillna(0).select(
        KIND,
        "column_name",
        "row_count",
        "null_count",
        try_divide("null_count", "row_count").alias("null_share"),
    )


def count_non_nulls(
    tables: Tables, by: Sequence[str] = (), empty_text_is_value: bool = True
) -> DataFrame:
    """Count each column's non-null values as ``value_count``, grouped by the ``by`` columns."""
    cells = unpivot_presence(tables, by, empty_text_is_value)
    non_null_df = cells.rows.where("value")
    counts_df = non_null_df.groupBy("column_id", *by).agg(
        count("*").alias("value_count")
    )
    return cells.named(counts_df).fillna(0, ["value_count"])


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute per-column control totals that a lossless conversion must preserve.

    Numeric and boolean (as 1 or 0) columns get a count, min, max and sum; strings get only a count.
    """
    tables = {"table": df}
    value_count = count("*").alias("value_count")
    numeric_totals_df = unpivot_numeric(tables, types=(*NUMERIC, "boolean")).per_column(
        value_count,
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("value_sum"),
    )
    text_totals_df = unpivot_text(tables).per_column(value_count)
    return (
        numeric_totals_df.unionByName(text_totals_df, allowMissingColumns=True)
        .fillna(0, ["value_count"])
        .drop(KIND)
    )
