"""Exact running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from paykiln.functions.measures import sums
from paykiln.storage.scratch import materialize


def with_running_totals(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_before`` and ``<weight>_total`` for each column in ``weight_cols``.

    ``counts_df`` must have one row per combination of ``group_cols`` and ``order_cols``.
    ``<weight>_before`` sums the group's strictly preceding rows; ``<weight>_total`` sums the
    whole group.

    A window partitioned only by group would process a large group in a single task. Instead, rows
    are range-partitioned evenly, each partition is summed independently, and only the subtotals,
    a few per group, are accumulated across partitions. The partitioned rows are materialized
    because range boundaries are sampled and must be identical on both sides of the join.
    """
    partitioned_df = materialize(
        counts_df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    # Wrap the group columns in a struct to make the join key null-safe.
    partitioned_df = partitioned_df.withColumn("_group", struct(*group_cols))

    group_window = Window.partitionBy("_group")
    cross_range_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*sums(*weight_cols))
        .select(
            "_group",
            "_range",
            *(
                (F.sum(name).over(cross_range_window) - col(name)).alias(f"_{name}")
                for name in weight_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in weight_cols
            ),
        )
    )

    within_range_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.join(offsets_df, ["_group", "_range"]).select(
        *counts_df.columns,
        *(
            (col(f"_{name}") + F.sum(name).over(within_range_window) - col(name)).alias(
                f"{name}_before"
            )
            for name in weight_cols
        ),
        *(f"{name}_total" for name in weight_cols),
    )
