"""Metrics for how well a numeric feature separates two classes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide

from paykiln.functions.measures import label_count_aggregates, sums
from paykiln.layout import LABEL
from paykiln.operators.cells import unpivot_numeric
from paykiln.operators.ordered import with_running_totals


def compute_roc_auc(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    extra_sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact ROC AUC per group from per-value ``positives`` and ``negatives`` counts.

    AUC is the fraction of positive-negative pairs in which the positive has the larger value,
    with ties counting as half. To avoid generating the pairs, each value's positive count is
    multiplied by the running total of negatives with a lower value.
    """
    positives = col("positives").cast("double")
    negatives = col("negatives")
    u_statistic = F.sum(positives * (col("negatives_before") + negatives / 2))
    return (
        with_running_totals(counts_df, group_cols, order_cols, ["negatives"])
        .groupBy(*group_cols)
        .agg(
            *sums("positives", "negatives", *extra_sum_cols),
            try_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias("auc"),
        )
    )


def compute_label_signal(transactions_df: DataFrame) -> DataFrame:
    """Compute each numeric column's ``auc`` and the fraud rates of its non-null and null rows."""
    labelled_df = transactions_df.where(col(LABEL).isNotNull())
    total_rows, total_frauds = labelled_df.agg(*label_count_aggregates()).first()
    cells = unpivot_numeric({"labelled": labelled_df}, carry=[LABEL])
    is_fraud = col(LABEL) == 1
    counts_df = cells.rows.groupBy("column_id", "value", "exact").agg(
        count_if(is_fraud).alias("positives"), count_if(~is_fraud).alias("negatives")
    )
    non_null_frauds = coalesce("positives", lit(0))
    non_null_rows = non_null_frauds + coalesce("negatives", lit(0))
    return cells.named(
        compute_roc_auc(counts_df, ["column_id"], ["value", "exact"])
    ).select(
        "column_name",
        non_null_rows.alias("filled_rows"),
        (total_rows - non_null_rows).alias("null_rows"),
        try_divide(non_null_frauds, non_null_rows).alias("fraud_rate_filled"),
        try_divide(total_frauds - non_null_frauds, total_rows - non_null_rows).alias(
            "fraud_rate_null"
        ),
        "auc",
    )
