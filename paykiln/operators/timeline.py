"""Time spans, daily time series and holdout folds based on relative transaction time.

Window functions here run over one row per day, and a 32-bit offset spans fewer than 50,000 days.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from paykiln.functions.measures import fraud_rate, label_count_aggregates
from paykiln.functions.relative_time import (
    SECONDS_PER_DAY,
    DAYS_PER_WEEK,
    day_index,
    hour_slot,
)
from paykiln.layout import AMOUNT, LABEL, OFFSET, SPLIT, SPLITS
from paykiln.operators.constants import create_literal_df


@dataclass(frozen=True)
class HoldoutConfig:
    """Cutoff days for a holdout of the labelled data. The default gap matches the train/test gap."""

    last_fit_day: int = 122
    first_validation_day: int = 153

    def __post_init__(self) -> None:
        if self.first_validation_day <= self.last_fit_day:
            raise ValueError("validation must begin after the last fitting day")

    def is_fit(self) -> Column:
        """Return the fit fold predicate. It filters on the raw offset to allow predicate pushdown."""
        return col(LABEL).isNotNull() & (
            col(OFFSET) < (self.last_fit_day + 1) * SECONDS_PER_DAY
        )

    def is_validation(self) -> Column:
        """Return the validation fold predicate."""
        return col(LABEL).isNotNull() & (
            col(OFFSET) >= self.first_validation_day * SECONDS_PER_DAY
        )

    def fold(self) -> Column:
        """Assign ``fit``, ``gap`` or ``validation``, or ``unused`` if the offset or label is null."""
        return (
            when(col(OFFSET).isNull() | col(LABEL).isNull(), "unused")
            .when(self.is_fit(), "fit")
            .when(self.is_validation(), "validation")
            .otherwise("gap")
        )


def _drop_null_offsets(transactions_df: DataFrame) -> DataFrame:
    return transactions_df.where(col(OFFSET).isNotNull())


def _volume_aggregates() -> list[Column]:
    return [
        count("*").alias("row_count"),
        *label_count_aggregates(),
        F.sum(AMOUNT).alias("amount_sum"),
    ]


def compute_split_time_spans(transactions_df: DataFrame) -> DataFrame:
    """Compute each split's time span and the gap in days since the previous split."""
    spans_df = (
        _drop_null_offsets(transactions_df)
        .groupBy(SPLIT)
        .agg(
            F.min(OFFSET).alias("first_offset"),
            F.max(OFFSET).alias("last_offset"),
            count_distinct(day_index()).alias("active_days"),
        )
    )
    splits_df = create_literal_df(
        transactions_df.sparkSession,
        list(enumerate(SPLITS)),
        f"place int, {SPLIT} string",
    )
    first_day = day_index("first_offset")
    last_day = day_index("last_offset")
    return splits_df.join(spans_df, SPLIT, "left").select(
        SPLIT,
        "first_offset",
        "last_offset",
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        coalesce("active_days", lit(0)).alias("active_days"),
        (first_day.cast("int") - lag(last_day).over(Window.orderBy("place"))).alias(
            "gap_days"
        ),
    )


def hourly_figures(transactions_df: DataFrame) -> DataFrame:
    """Aggregate volume, fraud and amount for each hour with data. Supports streaming input."""
    group_cols = (SPLIT, "day_index", "hour_slot")
    return (
        _drop_null_offsets(transactions_df)
        .groupBy(SPLIT, day_index().alias("day_index"), hour_slot().alias("hour_slot"))
        .agg(*_volume_aggregates())
        .withColumn("fraud_rate", fraud_rate())
        .select(
            *group_cols,
            "row_count",
            "labelled_rows",
            "fraud_rows",
            "fraud_rate",
            "amount_sum",
        )
    )


def compute_daily_trend(transactions_df: DataFrame) -> DataFrame:
    """Aggregate daily volume, amount and fraud per split, including days with no transactions.

    ``fraud_rate_7d`` is the rolling rate over the current day and the six preceding days.
    """
    active_days_df = (
        _drop_null_offsets(transactions_df)
        .groupBy(SPLIT, day_index().alias("day"))
        .agg(*_volume_aggregates())
    )
    split_window = Window.partitionBy(SPLIT)
    day = col("day").cast("int")
    # Fill gaps by exploding each active day into one row per day until the next active day.
    fill_end_day = coalesce(lead(day).over(split_window.orderBy("day")) - 1, day)
    is_active = col("day_index") == day
    count_cols = ("row_count", "labelled_rows", "fraud_rows")
    gap_filled_df = (
        active_days_df.withColumn("until", fill_end_day)
        .withColumn("day_index", explode(sequence(day, "until")))
        .withColumns(
            {name: when(is_active, col(name)).otherwise(0) for name in count_cols}
        )
    )
    rolling_window = split_window.orderBy("day_index").rangeBetween(
        1 - DAYS_PER_WEEK, 0
    )
    rolling_rate = try_divide(
        F.sum("fraud_rows").over(rolling_window),
        F.sum("labelled_rows").over(rolling_window),
    )
    return gap_filled_df.select(
        SPLIT,
        col("day_index").cast("smallint"),
        "row_count",
        when(is_active, col("amount_sum")).alias("amount_sum"),
        "labelled_rows",
        "fraud_rows",
        fraud_rate().alias("fraud_rate"),
        rolling_rate.alias("fraud_rate_7d"),
    )
