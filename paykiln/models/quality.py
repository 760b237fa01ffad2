"""Model evaluation metrics and feature importance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    posexplode_outer,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from paykiln.functions.evaluation import with_pushdown_barrier
from paykiln.functions.measures import label_count_aggregates
from paykiln.models.inputs import Inputs
from paykiln.models.learning import TARGET
from paykiln.models.scorecard import Scorecard, logistic, total
from paykiln.operators.constants import create_literal_df
from paykiln.operators.ordered import with_running_totals
from paykiln.operators.separation import compute_roc_auc

ALERT_BUDGETS = (0.005, 0.01, 0.02, 0.05, 0.1, 0.2)

_PROBABILITY_EPSILON = 1e-15


def _log_loss(score: Column) -> Column:
    true_class_probability = when(col(TARGET) == 1, score).otherwise(1 - score)
    return -log(greatest(true_class_probability, lit(_PROBABILITY_EPSILON)))


def evaluate_scores(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the row count, positive rate, mean score, log loss and exact ``auc`` per group."""
    counts = scored_df.groupBy(*by, "score").agg(
        count_if(col(TARGET) == 1).alias("positives"),
        count_if(col(TARGET) == 0).alias("negatives"),
        F.sum("score").alias("score_sum"),
        F.sum(_log_loss(col("score"))).alias("loss_sum"),
    )
    row_count = col("positives") + col("negatives")
    return compute_roc_auc(counts, by, ["score"], ["score_sum", "loss_sum"]).select(
        *by,
        row_count.alias("row_count"),
        (col("positives") / row_count).alias("positive_rate"),
        (col("score_sum") / row_count).alias("mean_score"),
        (col("loss_sum") / row_count).alias("log_loss"),
        "auc",
    )


def evaluate_alert_budgets(
    scored_df: DataFrame, budgets: Sequence[float] = ALERT_BUDGETS
) -> DataFrame:
    """Compute precision and recall when alerting on only the top-scored share of labelled payments.

    ``threshold`` is the lowest score that keeps the alerts within the ``budget``. Tied scores are
    never split, and budgets too small for any alert are omitted.
    """
    counts = scored_df.groupBy("score").agg(*label_count_aggregates())
    running_totals = with_running_totals(
        counts.withColumn("everything", lit(0)),
        ["everything"],
        ["score"],
        counts.columns[1:],
    )
    alerts, true_positives = (
        col(f"{c}_total") - col(f"{c}_before") for c in counts.columns[1:]
    )
    return (
        running_totals.withColumn("budget", explode(lit(list(budgets))))
        .where(alerts <= col("budget") * col("labelled_rows_total"))
        .groupBy("budget")
        .agg(
            F.min("score").alias("threshold"),
            F.max(alerts).alias("alerts"),
            F.max(true_positives).alias("frauds_caught"),
            (F.max(true_positives) / F.max(alerts)).alias("precision"),
            try_divide(F.max(true_positives), F.max("fraud_rows_total")).alias(
                "recall"
            ),
        )
    )


def compute_feature_importance(
    model: Scorecard, holdout_df: DataFrame, inputs: Inputs
) -> DataFrame:
    """Rank features by the increase in holdout log loss when each one is ablated.

    Ablation replaces a feature's contribution with its training mean. The model is additive, so one
    pass covers all features. Correlated features share their importance, and ties are broken by
    ``log_odds_spread``. The metrics are null if the model has no terms or the holdout set is empty.
    """

    def compute_loss(log_odds: Column) -> Column:
        return _log_loss(logistic(log_odds))

    log_odds = col("log_odds")
    contribution = col("contribution")
    importance_df = (
        holdout_df.where(lit(bool(model.terms)))
        .select(
            TARGET, with_pushdown_barrier(model.contributions(inputs)).alias("parts")
        )
        .withColumn("log_odds", model.intercept + total(col("parts")))
        .select("*", posexplode_outer("parts").alias("place", "contribution"))
        .groupBy("place")
        .agg(
            avg(compute_loss(log_odds - contribution) - compute_loss(log_odds)).alias(
                "loss_increase"
            ),
            stddev_pop(contribution).alias("log_odds_spread"),
        )
    )
    indexed_names = list(enumerate(inputs.columns))
    features_df = create_literal_df(
        holdout_df.sparkSession, indexed_names, "place int, column_name string"
    )
    rank_window = Window.orderBy(
        desc("loss_increase"), desc("log_odds_spread"), "place"
    )
    return features_df.join(importance_df, "place", "left").select(
        row_number().over(rank_window).alias("importance_rank"),
        "column_name",
        "loss_increase",
        "log_odds_spread",
        (col("loss_increase") > 0).alias("keep"),
    )
