"""Union DataFrames by column name. Duplicate rows are always preserved."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from paykiln.functions.measures import sums
from paykiln.functions.sql_text import quoted
from paykiln.layout import SPLIT, SPLITS
from paykiln.operators.constants import create_literal_df


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by name in a balanced tree, so each plan is analysed only a few times."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is no table to stack")
    if len(dfs) == 1:
        return dfs[0]
    midpoint = len(dfs) // 2
    left_df, right_df = (
        union_all(half, allow_missing) for half in (dfs[:midpoint], dfs[midpoint:])
    )
    return left_df.unionByName(right_df, allowMissingColumns=allow_missing)


def union_with_schema_drift(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, tolerating schema drift.

    Missing columns are filled with null. A column that is a string in any input is cast to string
    in all of them; otherwise Spark would cast the strings to numbers and fail on non-numeric values.
    """
    dfs = list(dfs)
    string_cols = {name for df in dfs for name, dtype in df.dtypes if dtype == "string"}

    def align_string_columns(df: DataFrame) -> DataFrame:
        casts = {
            name: col(quoted(name)).cast("string")
            for name, dtype in df.dtypes
            if name in string_cols and dtype != "string"
        }
        return df.withColumns(casts) if casts else df

    return union_all(map(align_string_columns, dfs), allow_missing=True)


def tag_split(df: DataFrame, split: str) -> DataFrame:
    """Add the split name as the last column."""
    return df.select("*", lit(split).alias(SPLIT))


def union_tagged_splits(dfs_by_split: Mapping[str, DataFrame]) -> DataFrame:
    """Union the splits of one source kind, tagging each row with its split name."""
    return union_with_schema_drift(
        tag_split(df, split) for split, df in dfs_by_split.items()
    )


def sum_by_split(counts_df: DataFrame) -> DataFrame:
    """Sum every non-split column per split and in an ``all`` total row. Empty splits get zeros."""
    measure_cols = [name for name in counts_df.columns if name != SPLIT]
    splits_df = create_literal_df(
        counts_df.sparkSession, [(s,) for s in SPLITS], f"{SPLIT} string"
    )
    zeros_df = splits_df.withColumns(dict.fromkeys(measure_cols, lit(0)))
    return (
        counts_df.unionByName(zeros_df)
        .withColumn(SPLIT, explode(array(SPLIT, lit("all"))))
        .groupBy(SPLIT)
        .agg(*sums(*measure_cols))
    )
