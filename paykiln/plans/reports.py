"""Reports on fraud rates, time trends, card activity and payers linked by shared devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paykiln.functions.relative_time import day_index, hour_slot, week_index, week_slot
from paykiln.jobs.folds import store_folds
from paykiln.layout import (
    CARD,
    IDENTITY,
    KEY,
    LABEL,
    MATCH_FLAG_TYPES,
    PRODUCT,
    SPLIT,
    TRAIN,
    TRANSACTION,
)
from paykiln.operators import cards, fraud_rates, known_fraud, links, sketches, timeline
from paykiln.session import ensure_min_partitions
from paykiln.sources.tables import SourceTables
from paykiln.storage.store import open_store

CATEGORY_COLUMNS = (
    PRODUCT,
    "card4",
    "card6",
    "P_emaildomain",
    "R_emaildomain",
    *MATCH_FLAG_TYPES,
)

# Cards with 0.5% of a split's rows must be reported and those with 0.3% must not; use the midpoint.
FREQUENT_CARD_SHARE = 0.004


def _read_train_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceTables(spark, data_dir).export(TRAIN, TRANSACTION)


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and labels per split to confirm that the test split is unlabelled."""
    return fraud_rates.count_labels_by_split(
        SourceTables(spark, data_dir).transactions()
    )


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each hour slot of the day."""
    return fraud_rates.compute_fraud_rate_by(
        _read_train_transactions(spark, data_dir), "hour_slot", hour_slot()
    )


def time_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen candidate time features by the spread in fraud rate across their values."""
    candidate_features = {
        "hour_slot": hour_slot(),
        "day_index": day_index(),
        "week_slot": week_slot(),
        "week_index": week_index(),
    }
    return fraud_rates.screen_features(
        _read_train_transactions(spark, data_dir), candidate_features
    )


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each value of the categorical and flag columns."""
    return fraud_rates.compute_category_fraud_rates(
        _read_train_transactions(spark, data_dir), CATEGORY_COLUMNS
    )


def fraud_rate_by_amount_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by exact amount decile within each product."""
    return fraud_rates.compute_amount_decile_rates(
        _read_train_transactions(spark, data_dir)
    )


def identity_fraud_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fraud cube by product, identity presence and device class, with all subtotals."""
    identity = SourceTables(spark, data_dir).export(TRAIN, IDENTITY)
    return fraud_rates.build_identity_cube(
        _read_train_transactions(spark, data_dir), identity
    )


def split_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range of each split and the gap between the splits."""
    return timeline.compute_split_time_spans(
        SourceTables(spark, data_dir).transactions()
    )


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily transaction volume, amount and fraud rate."""
    return timeline.compute_daily_trend(SourceTables(spark, data_dir).transactions())


def time_holdout_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout: timeline.HoldoutConfig = timeline.HoldoutConfig(),
) -> DataFrame:
    """Write time-based training and validation sets, and return each row's fold assignment."""
    transactions = _read_train_transactions(spark, data_dir)
    store_folds(
        open_store(spark, output, "folds"), ensure_min_partitions(transactions), holdout
    )
    return transactions.select(
        KEY,
        col(LABEL).cast("smallint"),
        day_index().alias("day_index"),
        holdout.fold().alias("fold"),
    )


def card_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume, amounts, devices and known fraud per card code across both splits."""
    tables = SourceTables(spark, data_dir)
    return cards.summarise_cards(tables.transactions(), tables.identity())


def card_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card code's activity in the 24 hours before each transaction."""
    return cards.compute_recent_activity(SourceTables(spark, data_dir).transactions())


def approx_frequent_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent card codes in each split, with approximate row counts."""
    transactions = SourceTables(spark, data_dir).transactions()
    return sketches.approximate_frequent_values(
        transactions, SPLIT, CARD, FREQUENT_CARD_SHARE
    )


def approx_active_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct payers per day and over a trailing 30-day window."""
    return sketches.approximate_active_payers(
        SourceTables(spark, data_dir).pooled(TRANSACTION)
    )


def linked_payer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of payers linked by shared devices to detect fraud rings."""
    tables = SourceTables(spark, data_dir)
    return links.find_payer_groups(tables.transactions(), tables.identity())


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-device hops from each payer to the nearest payer with known fraud."""
    tables = SourceTables(spark, data_dir)
    return links.compute_distance_to_fraud(tables.transactions(), tables.identity())


def known_fraud_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time fraud rates for each payment's card, region and email domain."""
    return known_fraud.compute_known_fraud_rates(
        SourceTables(spark, data_dir).transactions()
    )
