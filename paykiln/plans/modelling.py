"""Fraud models and a classifier for detecting train/test distribution shift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paykiln.layout import LABEL, PAYMENT_KEY, TRAIN
from paykiln.models import fraud
from paykiln.models.hour_effect import compute_adjusted_odds_ratios
from paykiln.models.quality import evaluate_alert_budgets
from paykiln.models.split_shift import score_split_shift
from paykiln.sources.tables import SourceTables
from paykiln.storage.store import open_store


def _read_train_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = SourceTables(spark, data_dir)
    return tables.transactions(TRAIN), tables.identity(TRAIN)


def adjusted_hour_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraud odds ratio for each hour slot, controlling for amount and identity."""
    return compute_adjusted_odds_ratios(*_read_train_tables(spark, data_dir))


def fraud_model_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a fraud model on earlier days and score an out-of-time holdout set."""
    return fraud.validate_on_holdout(
        open_store(spark, output, "holdout"), *_read_train_tables(spark, data_dir)
    )


def fraud_alert_budgets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the score threshold, precision and recall per alert budget on the holdout set."""
    return evaluate_alert_budgets(fraud_model_holdout(spark, data_dir, output))


def fraud_model_rolling_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the fraud model over three 30-day windows, retraining before each."""
    return fraud.backtest(
        open_store(spark, output, "backtest"), *_read_train_tables(spark, data_dir)
    )


def fraud_batch_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a fraud model on all labelled transactions and score every payment with it."""
    tables = SourceTables(spark, data_dir)
    store = open_store(spark, output, "scoring")
    transactions, identity = _read_train_tables(spark, data_dir)
    fraud.train_model(store, transactions, identity)
    scores = fraud.score_payments(store, tables.transactions(), tables.identity())
    labels = transactions.groupBy(*PAYMENT_KEY).agg(
        F.max(LABEL).cast("smallint").alias(LABEL)
    )
    # Use a sort-merge join to avoid broadcasting the labels: Spark underestimates the size of
    # this narrow projection of a wide table, which still has one row per payment.
    return scores.join(labels.hint("merge"), list(PAYMENT_KEY), "left").select(
        *PAYMENT_KEY, LABEL, "score"
    )


def fraud_feature_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank warehouse columns by their feature importance in a fraud model on the holdout set."""
    return fraud.rank_columns(
        open_store(spark, output, "importance"), *_read_train_tables(spark, data_dir)
    )


def fraud_model_tuning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune hyperparameters on the holdout set and save a model with the best configuration."""
    return fraud.tune(
        open_store(spark, output, "tuning"), *_read_train_tables(spark, data_dir)
    )


def split_shift_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure drift by predicting each payment's probability of belonging to the test split."""
    transactions = SourceTables(spark, data_dir).transactions()
    return score_split_shift(open_store(spark, output, "split-shift"), transactions)
