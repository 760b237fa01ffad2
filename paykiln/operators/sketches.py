"""Approximate aggregates from fixed-size sketches, for data with too many distinct values to shuffle.

Each task builds one sketch per group. Sketches are merged in two stages so that no single task
has to read the sketches of all the others.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from paykiln.functions.relative_time import day_index
from paykiln.layout import CARD, KIND, OFFSET, REGION
from paykiln.operators.cells import UnpivotedCells, Tables, unpivot_numeric
from paykiln.operators.frequencies import unpivot_all_columns

# 2**14 registers give a standard error of 0.8%.
HLL_BITS = 14

# With a KLL sketch of this size, a rank error of 0.1% is about seven standard errors.
QUANTILE_SKETCH_SIZE = 8_192

# Keeps the error in a frequent value's count below 0.05% of the row count.
TRACKED_VALUES = 8_192

TASKS_PER_MERGE = 256


def _aggregate_sketches(
    df: DataFrame, group_col: str, item: Column, build: Column, merge: Column
) -> DataFrame:
    """Compute ``row_count`` and a merged ``sketch`` per group.

    ``build`` must aggregate the ``item`` column, and ``merge`` the ``sketch`` column.
    """
    merge_group = floor(spark_partition_id() / TASKS_PER_MERGE)
    return (
        df.select(group_col, item.alias("item"), merge_group.alias("merge_group"))
        .groupBy(group_col, "merge_group")
        .agg(count("*").alias("row_count"), build.alias("sketch"))
        .groupBy(group_col)
        .agg(F.sum("row_count").alias("row_count"), merge.alias("sketch"))
    )


def _build_hll_sketches(df: DataFrame, group_col: str, item: Column) -> DataFrame:
    sketch_agg = hll_sketch_agg("item", HLL_BITS)
    return _aggregate_sketches(df, group_col, item, sketch_agg, hll_union_agg("sketch"))


def approximate_distinct_counts(tables: Tables) -> DataFrame:
    """Compute each column's exact ``value_count`` and HyperLogLog distinct count estimate."""

    def estimate_cardinality(cells: UnpivotedCells) -> DataFrame:
        return cells.named(
            _build_hll_sketches(cells.rows, "column_id", xxhash64("*"))
        ).select(
            KIND,
            "column_name",
            col("row_count").alias("value_count"),
            least(hll_sketch_estimate("sketch"), "row_count").alias(
                "distinct_estimate"
            ),
        )

    numeric_df, text_df = map(estimate_cardinality, unpivot_all_columns(tables))
    return numeric_df.union(text_df).fillna(0)


def approximate_quantiles(
    tables: Tables, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of each non-empty numeric column. Every estimate is an observed value."""
    cells = unpivot_numeric(tables)
    probabilities = lit([percentile / 100 for percentile in percentiles])
    sketches_df = _aggregate_sketches(
        cells.rows,
        "column_id",
        col("value"),
        build=kll_sketch_agg_double("item", QUANTILE_SKETCH_SIZE),
        merge=kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE),
    )
    estimates = kll_sketch_get_quantile_double("sketch", probabilities).alias(
        "estimates"
    )
    value_count = col("row_count").alias("value_count")
    summary_df = cells.named(sketches_df.select("column_id", value_count, estimates))
    return summary_df.select(
        "*", posexplode("estimates").alias("place", "estimate")
    ).select(
        KIND,
        "column_name",
        lit(list(percentiles))[col("place")].alias("pct"),
        "value_count",
        "estimate",
    )


def approximate_frequent_values(
    df: DataFrame, group_col: str, value_col: str, min_share: float
) -> DataFrame:
    """Return the values estimated to make up at least ``min_share`` of each group's non-null rows."""
    # Upper bound on how many values can reach min_share, even with worst-case estimation error.
    top_k = min(math.ceil(2 / min_share), TRACKED_VALUES)
    total_rows = col("total_rows")
    sketches_df = _aggregate_sketches(
        df.where(col(value_col).isNotNull()),
        group_col,
        col(value_col),
        build=expr(f"approx_top_k_accumulate(item, {TRACKED_VALUES})"),
        merge=expr(f"approx_top_k_combine(sketch, {TRACKED_VALUES})"),
    )
    return (
        sketches_df.withColumnRenamed("row_count", "total_rows")
        .select(
            group_col,
            total_rows,
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")),
        )
        .where(col("count") >= total_rows * min_share)
        .select(
            group_col,
            col("item").alias(value_col),
            total_rows,
            col("count").alias("row_estimate"),
        )
    )


def approximate_active_payers(
    transactions_df: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate distinct payers (card and billing region pairs) per day and trailing window.

    One sketch is built per day, then merged into every trailing window that includes that day.
    """
    valid_df = transactions_df.dropna(subset=[CARD, REGION, OFFSET]).withColumn(
        "day", day_index()
    )
    daily_sketches_df = _build_hll_sketches(valid_df, "day", xxhash64(CARD, REGION))
    is_current_day = col("age") == 0
    return (
        daily_sketches_df.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy((col("day") + col("age")).cast("smallint").alias("day_index"))
        .agg(
            F.max(when(is_current_day, col("row_count"))).alias("row_count"),
            F.max(when(is_current_day, hll_sketch_estimate("sketch"))).alias(
                "payers_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                f"payers_{window_days}d"
            ),
        )
        .where(col("row_count").isNotNull())
    )
