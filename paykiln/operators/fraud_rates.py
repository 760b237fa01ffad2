"""Fraud rates by split, time, category, identity and amount.

Rates are computed over labelled rows only, without deduplication.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    grouping_id,
    lit,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from paykiln.functions.measures import fraud_rate, label_count_aggregates, sums
from paykiln.layout import AMOUNT, DEVICE_CLASS, KEY, LABEL, MATCHED, PRODUCT, SPLIT
from paykiln.operators.joins import deduplicate_with_counts
from paykiln.operators.ordered import with_running_totals
from paykiln.operators.stacking import sum_by_split


def labelled(transactions: DataFrame) -> DataFrame:
    """Return the rows with a non-null label."""
    return transactions.where(col(LABEL).isNotNull())


def count_labels_by_split(transactions: DataFrame) -> DataFrame:
    """Compute row counts, label counts and the fraud rate per split, plus an ``all`` total."""
    counts = transactions.groupBy(SPLIT).agg(
        count("*").alias("row_count"), *label_count_aggregates()
    )
    return sum_by_split(counts).select(
        SPLIT,
        "row_count",
        "labelled_rows",
        (col("row_count") - col("labelled_rows")).alias("unlabelled_rows"),
        "fraud_rows",
        fraud_rate().alias("fraud_rate"),
    )


def compute_fraud_rate_by(
    transactions: DataFrame, name: str, feature: Column
) -> DataFrame:
    """Compute the fraud rate for each non-null value of a feature."""
    return (
        labelled(transactions)
        .where(feature.isNotNull())
        .groupBy(feature.alias(name))
        .agg(*label_count_aggregates())
        .withColumn("fraud_rate", fraud_rate())
    )


def _count_labels_by_feature(
    df: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Count labels by ``feature`` and ``value`` for multiple features in a single pass."""
    return (
        labelled(df)
        .select(LABEL, posexplode(array(*features.values())).alias("feature", "value"))
        .groupBy("feature", "value")
        .agg(*label_count_aggregates())
        .withColumn("feature", lit(list(features))[col("feature")])
    )


def screen_features(
    transactions: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Measure how much the fraud rate varies across the values of each integer feature.

    Reports the buckets with the lowest and highest rates, breaking ties by the smallest bucket value.
    """
    buckets = _count_labels_by_feature(transactions, features).where(
        col("value").isNotNull()
    )
    bucket = col("value").cast("int")
    rate = fraud_rate()
    return buckets.groupBy("feature").agg(
        count("*").alias("bucket_count"),
        min_by(bucket, struct(rate, bucket)).alias("low_bucket"),
        F.min(rate).alias("low_rate"),
        min_by(bucket, struct(-rate, bucket)).alias("high_bucket"),
        F.max(rate).alias("high_rate"),
        try_divide(F.max(rate), F.min(rate)).alias("spread"),
    )


def compute_category_fraud_rates(
    transactions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the fraud rate and lift over the overall rate for each category, including null."""
    features = {name: col(name).cast("string") for name in columns}
    counts = _count_labels_by_feature(transactions, features)
    overall_rates = (
        counts.groupBy("feature")
        .agg(*sums("labelled_rows", "fraud_rows"))
        .select("feature", fraud_rate().alias("overall_rate"))
    )
    # Safe to broadcast: the overall rates have one row per column, regardless of input size.
    return counts.join(broadcast(overall_rates), "feature").select(
        col("feature").alias("column_name"),
        col("value").alias("category"),
        "labelled_rows",
        "fraud_rows",
        fraud_rate().alias("fraud_rate"),
        try_divide(fraud_rate(), "overall_rate").alias("lift"),
    )


def build_identity_cube(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Build a cube of fraud metrics by product, identity match and device class.

    Results match a left join, including fan-out from duplicate keys. Both sides are pre-aggregated
    per key, so counts are multiplied instead of rows. ``rolled_up`` is the grouping ID, with bits
    4, 2 and 1 marking the rolled-up dimensions, which distinguishes subtotals from actual nulls.
    """
    payments = deduplicate_with_counts(
        labelled(transactions).select(KEY, PRODUCT, LABEL, AMOUNT), [KEY]
    )
    devices = identity.groupBy(KEY, DEVICE_CLASS).agg(count("*").alias("records"))
    row_count = col("copies") * coalesce("records", lit(1))
    fraud_count = when(col(LABEL) == 1, row_count).otherwise(0)
    dimensions = (PRODUCT, MATCHED, DEVICE_CLASS)
    base_aggregates = (
        payments.join(devices, KEY, "left")
        .withColumn(MATCHED, col("records").isNotNull())
        .groupBy(*dimensions)
        .agg(
            F.sum(row_count).alias("labelled_rows"),
            F.sum(fraud_count).alias("fraud_rows"),
            F.sum(fraud_count * coalesce(AMOUNT, lit(0.0))).alias("fraud_amount"),
        )
    )
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *sums("labelled_rows", "fraud_rows", "fraud_amount"),
        )
        .select(
            "rolled_up",
            *dimensions,
            "labelled_rows",
            "fraud_rows",
            fraud_rate().alias("fraud_rate"),
            "fraud_amount",
        )
    )


def compute_amount_decile_rates(transactions: DataFrame) -> DataFrame:
    """Compute the fraud rate by product and exact amount decile; equal amounts share a decile."""
    counts = (
        labelled(transactions)
        .where(col(AMOUNT).isNotNull())
        .groupBy(PRODUCT, AMOUNT)
        .agg(*label_count_aggregates())
    )
    decile = expr("1 + 10 * labelled_rows_before DIV labelled_rows_total").cast("int")
    return (
        with_running_totals(counts, [PRODUCT], [AMOUNT], ["labelled_rows"])
        .groupBy(PRODUCT, decile.alias("decile"))
        .agg(
            F.min(AMOUNT).alias("min_amount"),
            F.max(AMOUNT).alias("max_amount"),
            *sums("labelled_rows", "fraud_rows"),
        )
        .withColumn("fraud_rate", fraud_rate())
    )
