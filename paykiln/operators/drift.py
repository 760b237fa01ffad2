"""Distribution drift between the train and test splits. Inputs must include the split column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    try_divide,
    when,
)

from paykiln.layout import KIND, SPLIT, SPLITS, TEST, TRAIN
from paykiln.operators.cells import (
    Tables,
    unpivot_numeric,
    count_rows_by_source,
    unpivot_text,
)
from paykiln.operators.ordered import with_running_totals


def _split_count_aggregates() -> list[Column]:
    return [count_if(col(SPLIT) == split).alias(split) for split in SPLITS]


def compute_numeric_drift(tables: Tables) -> DataFrame:
    """Compute each numeric column's null rate per split and the maximum gap between their CDFs.

    ``max_cdf_gap`` is the exact two-sample Kolmogorov-Smirnov statistic of the non-null values.
    """
    cells = unpivot_numeric(tables, carry=[SPLIT])
    counts = cells.rows.groupBy("column_id", "value", "exact").agg(
        *_split_count_aggregates()
    )

    def empirical_cdf(split: str) -> Column:
        return try_divide(col(f"{split}_before") + col(split), f"{split}_total")

    ks_stats = (
        with_running_totals(counts, ["column_id"], ["value", "exact"], SPLITS)
        .groupBy("column_id")
        .agg(
            *(F.sum(split).alias(f"{split}_values") for split in SPLITS),
            F.max(F.abs(empirical_cdf(TRAIN) - empirical_cdf(TEST))).alias(
                "max_cdf_gap"
            ),
        )
    )
    row_counts = (
        count_rows_by_source(tables, SPLIT)
        .groupBy(KIND)
        .pivot(SPLIT, list(SPLITS))
        .sum("row_count")
    )

    def null_rate(split: str) -> Column:
        null_count = col(split) - coalesce(f"{split}_values", lit(0))
        return (null_count / col(split)).alias(f"{split}_null_share")

    return (
        cells.named(ks_stats)
        .join(row_counts, KIND, "left")
        .select(KIND, "column_name", *map(null_rate, SPLITS), "max_cdf_gap")
    )


def compute_categorical_drift(tables: Tables) -> DataFrame:
    """Compute per-split cardinality, unseen test values and drift for each string column.

    ``mix_distance`` is the total variation distance between the distributions of non-null values.
    """
    cells = unpivot_text(tables, carry=[SPLIT])
    counts = cells.rows.groupBy("column_id", "value").agg(*_split_count_aggregates())
    total_exprs = (F.sum(split).alias(f"{split}_total") for split in SPLITS)
    totals = counts.groupBy("column_id").agg(*total_exprs)
    train_count = col(TRAIN)
    test_count = col(TEST)
    share_diff = try_divide(train_count, "train_total") - try_divide(
        test_count, "test_total"
    )
    count_exprs = {
        "train_values": count_if(train_count > 0),
        "test_values": count_if(test_count > 0),
        "unseen_values": count_if(train_count == 0),
        "unseen_rows": F.sum(when(train_count == 0, test_count)),
    }
    drift = (
        # Safe to broadcast: the totals have one row per column, regardless of input size.
        counts.join(broadcast(totals), "column_id")
        .groupBy("column_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            (F.sum(F.abs(share_diff)) / 2).alias("mix_distance"),
        )
    )
    with_metadata = cells.named(drift).fillna(0, list(count_exprs))
    return with_metadata.select(KIND, "column_name", *count_exprs, "mix_distance")
