"""Exact value frequencies for all columns at once.

Counts are partially aggregated in the scan stage, so only distinct values are shuffled. They are
partitioned by column and value, so neither dominant values nor high-cardinality columns cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lower,
    min_by,
    row_number,
    struct,
    trim,
    when,
)

from paykiln.layout import KIND
from paykiln.operators.cells import (
    NUMERIC,
    UnpivotedCells,
    Tables,
    unpivot_numeric,
    get_spark_types,
    unpivot_text,
)
from paykiln.operators.joins import salted_lookup_join
from paykiln.storage.scratch import materialize


def unpivot_all_columns(tables: Tables) -> tuple[UnpivotedCells, UnpivotedCells]:
    """Unpivot numeric columns as numbers and all other columns as strings."""
    return unpivot_numeric(tables), unpivot_text(
        tables, types=get_spark_types(tables).difference(NUMERIC)
    )


def value_counts(cells: UnpivotedCells) -> DataFrame:
    """Return the ``row_count`` of each distinct cell."""
    return cells.rows.groupBy(*cells.rows.columns).agg(count("*").alias("row_count"))


def count_distinct_values(tables: Tables) -> DataFrame:
    """Return the exact number of distinct non-null values in each column."""
    numeric_counts, text_counts = (
        cells.named(
            cells.rows.distinct()
            .groupBy("column_id")
            .agg(count("*").alias("distinct_count"))
        )
        for cells in unpivot_all_columns(tables)
    )
    return (
        numeric_counts.union(text_counts)
        .select(KIND, "column_name", "distinct_count")
        .fillna(0)
    )


def get_top_values(tables: Tables, limit: int = 5) -> DataFrame:
    """Return the most frequent values of each string column, breaking ties lexicographically."""
    cells = unpivot_text(tables)
    counts = value_counts(cells)
    # Spark pushes the rank limit below the shuffle, so each task only shuffles its own top values.
    frequency_window = Window.partitionBy("column_id").orderBy(
        desc("row_count"), "value"
    )
    rank = row_number().over(frequency_window)
    top_values = counts.withColumn("value_rank", rank).where(col("value_rank") <= limit)
    totals = counts.groupBy("column_id").agg(F.sum("row_count").alias("value_count"))
    return cells.named(top_values.join(totals, "column_id"), "inner").select(
        KIND,
        "column_name",
        "value_rank",
        col("value").alias("value_text"),
        "row_count",
        (col("row_count") / col("value_count")).alias("value_share"),
    )


def find_dominant_values(tables: Tables, threshold_percent: int = 95) -> DataFrame:
    """Return each numeric column's mode (the smallest value on ties) and a ``verdict``.

    A column is ``constant`` if it has one distinct value, ``near_constant`` if the mode accounts
    for at least ``threshold_percent`` of its non-null values, and ``varied`` otherwise.
    """
    cells = unpivot_numeric(tables)
    mode_struct = F.min(struct((-col("row_count")).alias("rarity"), "value"))
    modes = (
        value_counts(cells)
        .groupBy("column_id")
        .agg(
            F.sum("row_count").alias("value_count"),
            mode_struct["value"].alias("top_value"),
            F.max("row_count").alias("top_count"),
        )
    )
    top_count = col("top_count")
    total_count = col("value_count")
    verdict = (
        when(top_count == total_count, "constant")
        .when(top_count * 100 >= total_count * threshold_percent, "near_constant")
        .otherwise("varied")
    )
    return cells.named(modes, "inner").select(
        KIND,
        "column_name",
        "value_count",
        "top_value",
        "top_count",
        verdict.alias("verdict"),
    )


def find_spelling_variants(tables: Tables) -> DataFrame:
    """Find strings that differ from their canonical spelling only in case or surrounding spaces.

    The canonical spelling, ``usual_text``, is the column's most frequent variant, with ties broken
    lexicographically.
    """
    cells = unpivot_text(tables)
    normalized = lower(trim("value"))
    counts = materialize(
        value_counts(cells).withColumn("folded", normalized), "spellings"
    )
    canonical = counts.groupBy("column_id", "folded").agg(
        min_by("value", struct(-col("row_count"), "value")).alias("usual_text"),
        F.max("row_count").alias("usual_rows"),
    )
    joined = salted_lookup_join(
        counts, canonical, ["column_id", "folded"], "inner", spread_by="value"
    )
    variants = joined.where("value != usual_text")
    return cells.named(
        variants.withColumnRenamed("value", "value_text"), "inner"
    ).select(KIND, "column_name", "value_text", "row_count", "usual_text", "usual_rows")
