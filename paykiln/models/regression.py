"""Box-constrained logistic regression over packed rows, expanded one block at a time.

MLlib would cache one double per feature per row, eight times the packed size, and scan them dozens
of times. Newton's method needs only a few aggregation passes, so task memory is independent of the
row count. The objective matches MLlib's: mean log loss plus ``ridge / 2`` times the sum of squared
weights of the standardised features.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Converts a partition's Arrow batches into blocks of (0/1 targets, feature matrix).
BatchExpander = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]

# The fit has converged when the next step's predicted loss decrease is below this value.
_TOLERANCE = 1e-8

# Below this predicted loss decrease, a step barely changes the Hessian, so it can be reused.
_SMALL_STEP_THRESHOLD = 1e-3

# Maximum number of partial sums collected to the driver; any more are first merged on executors.
_MAX_PARTIAL_SUMS = 16

# Keeps the Hessian invertible when features are collinear.
_DAMPING = 1e-5


@dataclass(frozen=True)
class _LossState:
    """The loss, gradient and Hessian at a weight vector whose last element is the intercept."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray
    penalty: np.ndarray

    def change_at(self, weights: np.ndarray) -> float:
        """Return the change in loss at ``weights`` predicted by the quadratic approximation."""
        step = weights - self.weights
        return step @ (self.gradient + self.curvature @ step / 2)


def fit_weights(
    df: DataFrame,
    expand_batches: BatchExpander,
    num_features: int,
    bounds: tuple[float, float],
    initial_intercept: float,
    ridge: float,
    max_passes: int,
) -> tuple[float, list[float]]:
    """Return the intercept and the feature weights within ``bounds`` that minimise the loss."""
    lower = np.append(np.full(num_features, bounds[0]), -np.inf)
    upper = np.append(np.full(num_features, bounds[1]), np.inf)
    num_partitions = df.rdd.getNumPartitions()
    best = None
    reuse_hessian = False
    weights = np.append(lower[:-1], initial_intercept)
    predicted_decrease = np.inf
    for _ in range(max_passes):
        state = _evaluate_loss(
            df,
            num_partitions,
            expand_batches,
            weights,
            ridge,
            best if reuse_hessian else None,
        )
        if best and state.loss > best.loss:
            reuse_hessian = False
            weights = (weights + best.weights) / 2
            continue
        best = state
        weights = _minimise_bounded_quadratic(state, lower, upper)
        previous_decrease = predicted_decrease
        predicted_decrease = -state.change_at(weights)
        if predicted_decrease < _TOLERANCE:
            return float(weights[-1]), weights[:-1].tolist()
        reuse_hessian = predicted_decrease < min(
            _SMALL_STEP_THRESHOLD, previous_decrease / 10
        )
    raise ArithmeticError(f"the regression did not converge in {max_passes} passes")


def _evaluate_loss(
    df: DataFrame,
    num_partitions: int,
    expand_batches: BatchExpander,
    weights: np.ndarray,
    ridge: float,
    cached_state: _LossState | None,
) -> _LossState:
    """Evaluate the loss in one pass, reusing the expensive Hessian of ``cached_state`` if given."""
    with_hessian = cached_state is None

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "sums": [
                    _compute_partial_sums(
                        expand_batches(batches), weights, with_hessian
                    ).tobytes()
                ]
            }
        )

    partials = df.mapInArrow(aggregate_partition, "sums binary")
    if num_partitions > _MAX_PARTIAL_SUMS:
        partials = partials.repartition(_MAX_PARTIAL_SUMS).mapInArrow(
            _merge_partial_sums, "sums binary"
        )
    zeros = _compute_partial_sums((), weights, with_hessian)
    sums = sum((np.frombuffer(partial) for (partial,) in partials.collect()), zeros)

    size, count = len(weights), max(sums[0], 1)
    (_, loss), gradient, mean, mean_square, upper_triangle = np.split(
        sums / count, 2 + size * np.arange(4)
    )
    if cached_state:
        penalty = cached_state.penalty
        hessian = cached_state.curvature
    else:
        penalty = (
            ridge * np.maximum(mean_square - mean**2, 0) * count / max(count - 1, 1)
        )
        hessian = np.zeros((size, size))
        hessian[np.triu_indices(size)] = upper_triangle
        hessian += np.triu(hessian, 1).T + np.diag(penalty)
    loss = loss + penalty @ weights**2 / 2
    gradient = gradient + penalty * weights
    return _LossState(weights, loss, gradient, hessian, penalty)


def _compute_partial_sums(
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    weights: np.ndarray,
    with_hessian: bool,
) -> np.ndarray:
    """Accumulate the row count, loss and gradient into one flat array.

    If ``with_hessian``, append the feature sums, sums of squares and the Hessian's upper triangle.
    """
    size, count, loss = len(weights), 0, 0.0
    (gradient, feature_sum, square_sum), hessian = np.zeros((3, size)), np.zeros(
        (size, size)
    )
    for target, features in blocks:
        log_odds = features @ weights[:-1] + weights[-1]
        negative_class_loss = np.logaddexp(0, log_odds)
        prob = np.exp(log_odds - negative_class_loss)
        count += len(target)
        loss += (negative_class_loss - target * log_odds).sum()
        gradient += np.append((prob - target) @ features, (prob - target).sum())
        if with_hessian:
            feature_sum[:-1] += np.ones(len(target)) @ features
            square_sum[:-1] += np.einsum("ij,ij->j", features, features)
            # Single precision is enough: the Hessian affects the steps but not the optimum.
            scaled = np.ones((len(target), size), np.float32)
            scaled[:, :-1] = features
            scaled *= np.sqrt(np.maximum(prob * (1 - prob), 1e-12), dtype=np.float32)[
                :, None
            ]
            hessian += scaled.T @ scaled
    second_order = (
        (feature_sum, square_sum, hessian[np.triu_indices(size)])
        if with_hessian
        else ()
    )
    return np.concatenate([[count, loss], gradient, *second_order])


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = sum(
        np.frombuffer(partial.as_py()) for batch in batches for partial in batch["sums"]
    )
    if np.ndim(sums):
        yield pa.record_batch({"sums": [sums.tobytes()]})


def _minimise_bounded_quadratic(
    state: _LossState, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Minimise the loss's quadratic approximation within bounds using projected Newton steps."""
    weights, scale = state.weights, np.sqrt(state.curvature.diagonal())
    for _ in range(len(weights)):
        gradient = state.gradient + state.curvature @ (weights - state.weights)
        is_bound_active = np.where(gradient > 0, weights <= lower, weights >= upper)
        free = np.flatnonzero(~is_bound_active & (scale > 0))
        scaled_hessian = state.curvature[np.ix_(free, free)] / np.outer(
            scale[free], scale[free]
        )
        scaled_hessian += _DAMPING * np.eye(len(free))
        step = np.zeros(len(weights))
        step[free] = (
            np.linalg.solve(scaled_hessian, -gradient[free] / scale[free]) / scale[free]
        )

        threshold = state.change_at(weights) - _TOLERANCE**2
        trials = (
            np.clip(weights + step / 2**halvings, lower, upper)
            for halvings in range(40)
        )
        accepted = next(
            (trial for trial in trials if state.change_at(trial) < threshold), None
        )
        if accepted is None:
            break
        weights = accepted
    return weights
