"""Estimate the effect of the hour slot on fraud odds, adjusted for amount and identity presence.

The model is a logistic regression with a unit ridge penalty on all terms except the intercept,
solved to full precision by Newton's method. Apart from the amount, a row's features depend only on
its hour and identity flag, so each iteration needs six sums for each of those 48 cells. It converges
in a few iterations, whereas a general-purpose solver would scan the data about a hundred times.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, expr, greatest, lit, log1p

from paykiln.functions.relative_time import HOURS_PER_DAY, hour_slot
from paykiln.functions.sql_text import array_sql
from paykiln.layout import AMOUNT, KEY, LABEL, MATCHED, OFFSET
from paykiln.operators.constants import create_literal_df
from paykiln.operators.joins import deduplicate_with_counts
from paykiln.storage.scratch import materialize

TERMS = (
    "intercept",
    *(f"hour_{slot:02d}" for slot in range(HOURS_PER_DAY)),
    MATCHED,
    "log_amount",
)

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 200

_PENALTY = np.diag([0.0] + [1.0] * (len(TERMS) - 1))
_AMOUNT_TERM = np.eye(len(TERMS))[-1]

# Design matrix of the features shared within each cell, indexed by ``2 * hour_slot + has_identity``.
_CELL_TERMS = np.array(
    [
        [1, *np.eye(HOURS_PER_DAY)[slot], matched, 0]
        for slot in range(HOURS_PER_DAY)
        for matched in (0, 1)
    ]
)


class _Objective(NamedTuple):
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def compute_adjusted_odds_ratios(
    transactions: DataFrame, identity: DataFrame
) -> DataFrame:
    """Return the ``odds_ratio`` of each ``term`` for one split; empty unless both labels occur."""
    counts = materialize(
        _counts_by_cell_and_amount(transactions, identity), "hour-effect"
    )
    n_rows, n_frauds = counts.agg(F.sum("rows"), F.sum("frauds")).first()
    odds_ratios = []
    if n_rows and 0 < n_frauds < n_rows:
        initial_coefs = np.zeros(len(TERMS))
        initial_coefs[0] = np.log(n_frauds / (n_rows - n_frauds))
        odds_ratios = list(zip(TERMS, np.exp(_minimise_loss(counts, initial_coefs))))
    return create_literal_df(
        transactions.sparkSession, odds_ratios, "term string, odds_ratio double"
    )


def _counts_by_cell_and_amount(
    transactions: DataFrame, identity: DataFrame
) -> DataFrame:
    is_valid = col(LABEL).isin(0, 1) & col(OFFSET).isNotNull() & (col(AMOUNT) >= 0)
    payments = deduplicate_with_counts(
        transactions.where(is_valid).select(KEY, LABEL, OFFSET, AMOUNT), [KEY]
    )
    identity_keys = identity.select(KEY).distinct().withColumn(MATCHED, lit(1))
    cell = 2 * hour_slot() + coalesce(MATCHED, lit(0))
    return (
        payments.join(identity_keys, KEY, "left")
        .groupBy(cell.alias("cell"), log1p(AMOUNT).alias("log_amount"))
        .agg(
            F.sum("copies").alias("rows"),
            F.sum(col("copies") * col(LABEL)).alias("frauds"),
        )
    )


def _minimise_loss(counts: DataFrame, coefs: np.ndarray) -> np.ndarray:
    best_coefs, best_loss = coefs, np.inf
    for _ in range(_MAX_ITERATIONS):
        objective = _evaluate_objective(counts, coefs)
        if objective.loss > best_loss * (1 + 1e-10):
            coefs = (best_coefs + coefs) / 2
            continue
        step = np.linalg.solve(objective.hessian, objective.gradient)
        best_coefs = coefs
        best_loss = objective.loss
        coefs = coefs - step
        if np.abs(step).max() < _TOLERANCE:
            return coefs
    raise ArithmeticError(f"the regression did not converge in {_MAX_ITERATIONS} steps")


def _evaluate_objective(counts: DataFrame, coefs: np.ndarray) -> _Objective:
    # Codegen treats an array of coefficients as data, so every iteration reuses the compiled code.
    coef_pairs = (
        f"array({intercept:.17g}D, {coefs[-1]:.17g}D)"
        for intercept in _CELL_TERMS @ coefs
    )
    coefs_by_cell = expr(array_sql(coef_pairs))
    x = col("log_amount")
    n_rows = col("rows")
    n_frauds = col("frauds")
    log_odds, p = col("log_odds"), col("p")
    cell_coefs = coefs_by_cell[col("cell")]
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    residual = n_rows * p - n_frauds
    weight = n_rows * p * (1 - p)
    log_loss = n_rows * softplus - n_frauds * log_odds
    summands = (log_loss, residual, residual * x, weight, weight * x, weight * x * x)
    cell_sums = (
        counts.withColumn("log_odds", cell_coefs[0] + cell_coefs[1] * x)
        .withColumn("p", 1 / (1 + exp(-log_odds)))
        .groupBy("cell")
        .agg(*map(F.sum, summands))
        .collect()
    )
    cell, loss, sum_r, sum_rx, sum_w, sum_wx, sum_wxx = np.array(cell_sums).T
    design = _CELL_TERMS[cell.astype(int)]
    cross_terms = np.outer(design.T @ sum_wx, _AMOUNT_TERM)
    return _Objective(
        loss.sum() + coefs @ _PENALTY @ coefs / 2,
        design.T @ sum_r + sum_rx.sum() * _AMOUNT_TERM + _PENALTY @ coefs,
        (design.T * sum_w) @ design
        + cross_terms
        + cross_terms.T
        + sum_wxx.sum() * np.diag(_AMOUNT_TERM)
        + _PENALTY,
    )
