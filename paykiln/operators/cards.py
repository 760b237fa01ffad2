"""Per-card activity metrics. Card codes can be heavily skewed, so no operation sorts or collects
all of a card's transactions in a single partition. Duplicate transactions are counted once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lit,
    pmod,
    when,
)

from paykiln.functions.measures import fraud_rate, label_count_aggregates, sums
from paykiln.functions.relative_time import SECONDS_PER_DAY, day_index, elapsed_periods
from paykiln.layout import (
    AMOUNT,
    CARD,
    DEVICE_MODEL,
    LABEL,
    OFFSET,
    PAYMENT_KEY,
    SPLIT,
    SPLITS,
)
from paykiln.operators.ordered import with_running_totals
from paykiln.operators.stacking import union_all
from paykiln.storage.scratch import materialize

SPLIT_CARD_KEYS = (SPLIT, CARD)


def _deduplicate_payments(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate by payment key and materialize the result to avoid recomputing it on reuse."""
    projected = transactions.select(*PAYMENT_KEY, CARD, OFFSET, AMOUNT, *extra_columns)
    return materialize(projected.dropDuplicates(list(PAYMENT_KEY)), "payments")


def summarise_cards(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Aggregate volume, amount, device and fraud metrics per card code, including the null code."""
    payments = _deduplicate_payments(transactions, LABEL)
    card_stats = (
        payments.groupBy(CARD)
        .agg(
            *(
                count_if(col(SPLIT) == split).alias(f"{split}_count")
                for split in SPLITS
            ),
            count_distinct(day_index()).alias("active_days"),
            F.sum(AMOUNT).alias("amount_sum"),
            *label_count_aggregates(),
        )
        .withColumns({"fraud_rate": fraud_rate(), "device_models": lit(0)})
    )
    models = identity.select(*PAYMENT_KEY, DEVICE_MODEL).dropna().distinct()
    devices = (
        payments.join(models, list(PAYMENT_KEY))
        .groupBy(CARD)
        .agg(count_distinct(DEVICE_MODEL).alias("device_models"))
    )
    metric_columns = (
        *(f"{split}_count" for split in SPLITS),
        "active_days",
        "amount_sum",
        "amount_median",
        "device_models",
        "fraud_rate",
    )
    # Combine the metrics with union and groupBy, since an equi-join would not match the null code.
    metrics = union_all(
        [card_stats, devices, _compute_median_amounts(payments)], allow_missing=True
    )
    return metrics.groupBy(CARD).agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )


def _compute_median_amounts(payments: DataFrame) -> DataFrame:
    counts = (
        payments.dropna(subset=[AMOUNT])
        .groupBy(CARD, AMOUNT)
        .agg(count("*").alias("n"))
    )
    preceding_count = col("n_before")
    total_count = col("n_total")
    lower_median = F.max(when(2 * preceding_count < total_count, col(AMOUNT)))
    upper_median = F.max(when(2 * preceding_count <= total_count, col(AMOUNT)))
    return (
        with_running_totals(counts, [CARD], [AMOUNT], ["n"])
        .groupBy(CARD)
        .agg((lower_median / 2 + upper_median / 2).alias("amount_median"))
    )


def compute_recent_activity(transactions: DataFrame) -> DataFrame:
    """Compute the card's trailing 24-hour totals and time since last payment for each transaction.

    Only strictly earlier payments in the same split are included. Transactions with a null card or
    offset get nulls. Payments are pre-aggregated by card and second, and windows are partitioned by
    card and day, so each partition holds at most two days of per-second rows.
    """
    payments = _deduplicate_payments(transactions)
    with_day = payments.dropna(subset=[CARD, OFFSET]).withColumn(
        "day", elapsed_periods(OFFSET, SECONDS_PER_DAY)
    )
    history = _compute_trailing_24h_totals(with_day).join(
        _get_prior_day_last_offsets(with_day), [*SPLIT_CARD_KEYS, "day"]
    )
    seconds_since_last = col(OFFSET).cast("bigint") - coalesce(
        "last_today", "last_before_today"
    )
    return payments.join(history, [*SPLIT_CARD_KEYS, OFFSET], "left").select(
        *PAYMENT_KEY,
        seconds_since_last.alias("seconds_since_last"),
        "count_24h",
        "amount_24h",
    )


def _compute_trailing_24h_totals(payments: DataFrame) -> DataFrame:
    """Sum the current day before each time of day and the previous day from that time onward.

    Both parts are running sums, so the cost is linear and no subtraction of sums is needed.
    """
    per_second = payments.groupBy(*SPLIT_CARD_KEYS, "day", OFFSET).agg(
        count("*").alias("payments"), F.sum(AMOUNT).alias("amount")
    )
    is_current_day = col("age") == 0
    with_previous_day = per_second.withColumn("age", explode(lit([0, 1]))).withColumns(
        {
            "day": col("day") + col("age"),
            "time_of_day": pmod(OFFSET, lit(SECONDS_PER_DAY)),
        }
    )
    day_window = Window.partitionBy(*SPLIT_CARD_KEYS, "day")
    preceding_window = day_window.orderBy("time_of_day").rangeBetween(
        Window.unboundedPreceding, -1
    )
    reverse_window = day_window.orderBy(desc("time_of_day"))

    def sum_trailing_24h(name: str) -> Column:
        current_day_sum = F.sum(when(is_current_day, col(name))).over(preceding_window)
        previous_day_sum = F.sum(when(~is_current_day, col(name))).over(reverse_window)
        return coalesce(
            previous_day_sum + current_day_sum, previous_day_sum, current_day_sum
        )

    return with_previous_day.select(
        *SPLIT_CARD_KEYS,
        OFFSET,
        "day",
        "age",
        F.max(when(is_current_day, col(OFFSET)))
        .over(preceding_window)
        .alias("last_today"),
        coalesce(sum_trailing_24h("payments"), lit(0)).alias("count_24h"),
        sum_trailing_24h("amount").alias("amount_24h"),
    ).where(is_current_day)


def _get_prior_day_last_offsets(payments: DataFrame) -> DataFrame:
    """For each card and active day, return the last payment offset of the previous active day."""
    card_window = Window.partitionBy(*SPLIT_CARD_KEYS).orderBy("day")
    return (
        payments.groupBy(*SPLIT_CARD_KEYS, "day")
        .agg(F.max(OFFSET).alias("last"))
        .select(
            *SPLIT_CARD_KEYS,
            "day",
            lag("last").over(card_window).alias("last_before_today"),
        )
    )


def aggregate_runs(payments: DataFrame, max_gap: int) -> DataFrame:
    """Aggregate each card's payments into time buckets too short to span more than one burst.

    Each output row is a *run* with ``first_offset``, ``last_offset``, ``txn_count`` and
    ``amount_sum``. A card has at most one run per bucket, regardless of its transaction volume.
    """
    offset = col(OFFSET).cast("bigint")
    return (
        payments.dropna(subset=[CARD, OFFSET])
        .groupBy(*SPLIT_CARD_KEYS, elapsed_periods(OFFSET, max_gap + 1).alias("slot"))
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            count("*").alias("txn_count"),
            F.sum(AMOUNT).alias("amount_sum"),
        )
        .drop("slot")
    )


def assign_burst_ids(runs: DataFrame, max_gap: int) -> DataFrame:
    """Sessionize each card's runs, starting a new ``burst`` ID when a gap exceeds ``max_gap``."""
    card_window = Window.partitionBy(*SPLIT_CARD_KEYS).orderBy("first_offset")
    previous_end = F.max("last_offset").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("opens", col("first_offset") - previous_end > max_gap)
        .withColumn("burst", count_if("opens").over(card_window))
        .drop("opens")
    )


def merge_runs_by_burst(runs: DataFrame) -> DataFrame:
    """Merge the output of :func:`assign_burst_ids` into one run per burst."""
    return (
        runs.groupBy(*SPLIT_CARD_KEYS, "burst")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            *sums("txn_count", "amount_sum"),
        )
        .drop("burst")
    )
