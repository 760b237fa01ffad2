"""Scorecard training: compute the weight of evidence (WoE) per bin, then fit a weight per feature.

A single pass counts the classes in each bin. The resulting WoE curves can take any shape, so
U-shaped effects are captured as well as monotonic ones. The regression then has one input per
feature, regardless of row count or cardinality, and no feature is screened out. Counts are kept per
period, so models of different periods share the pass without leakage from excluded periods.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    posexplode_outer,
    when,
    xxhash64,
)

from paykiln.functions.measures import sums
from paykiln.layout import PAYMENT_KEY
from paykiln.models.inputs import (
    BINS,
    BLOCK_ROWS,
    CATEGORIES,
    NULL_BIN,
    ARROW_BATCH_CONF,
    Inputs,
    binary_to_matrix,
    is_categorical,
)
from paykiln.models.regression import fit_weights
from paykiln.models.scorecard import ScoreLookupTable, Scorecard, Term, hashed_bin
from paykiln.operators.stacking import union_all
from paykiln.session import temporary_defaults
from paykiln.storage.scratch import materialize, passing_states

TARGET = "target"
PERIOD = "period"

# Categories below this share of the rows are assigned to one of the feature's hash bins.
MIN_CATEGORY_SHARE = 0.005
NUM_HASH_BINS = 32

# The lower bound keeps every feature active. A weight above 1 would undo the smoothing and overfit.
_WEIGHT_BOUNDS = (0.01, 1.0)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a scorecard.

    ``smoothing`` scales each bin's shrinkage towards the base rate, and ``ridge`` is the L2 penalty
    on the feature weights. Fitting raises an error if it has not converged after ``max_passes``.
    WoE is computed on all rows, and the weights on a hash-based sample of about ``max_rows``.
    """

    smoothing: float = 2.0
    ridge: float = 0.03
    max_passes: int = 500
    max_rows: int = 10_000_000


class Learner:
    """Context manager for training on packed examples with a 0/1 ``target`` and a ``period``.

    While the context is open, ``rows`` holds the examples on disk, at one byte per numeric feature.
    """

    def __init__(
        self, inputs: Inputs, examples: DataFrame, target: Column, period: Column
    ) -> None:
        self.inputs = inputs
        self.rows = examples.withColumns(
            {TARGET: target.cast("int"), PERIOD: period.cast("int")}
        )

    def __enter__(self) -> "Learner":
        with ExitStack() as stack:
            stack.enter_context(
                temporary_defaults(self.rows.sparkSession, ARROW_BATCH_CONF)
            )
            self.rows = stack.enter_context(passing_states("examples"))(self.rows)
            self._sizes = (
                self.rows.groupBy(PERIOD).agg(F.count("*"), F.sum(TARGET)).collect()
            )
            self._counts = materialize(
                _count_classes_by_bin(self.rows, self.inputs), "class-counts"
            )
            self._kept = stack.pop_all()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._kept.close()

    def ignore_one_sided_columns(self) -> None:
        """Exclude features whose non-null values all belong to a single class."""
        totals = self._counts.groupBy("place").agg(*sums("rows", "positives"))
        single_class = totals.where("positives = 0 OR positives = rows").collect()
        self._counts = self._counts.where(
            ~col("place").isin([row.place for row in single_class])
        )

    def fit(
        self, periods: Sequence[int], config: TrainingConfig = TrainingConfig()
    ) -> Scorecard:
        """Fit a model on the given periods, falling back to the base rate if a class is missing."""
        num_rows = sum(count for period, count, _ in self._sizes if period in periods)
        num_positives = sum(
            count for period, _, count in self._sizes if period in periods
        )
        if not 0 < num_positives < num_rows:
            return Scorecard(
                math.log((num_positives + 0.5) / (num_rows - num_positives + 0.5))
            )

        in_periods = col(PERIOD).isin(list(periods))
        bin_counts = _collect_bin_counts(self._counts.where(in_periods), num_rows)
        terms = tuple(
            _fit_woe_term(
                name, bin_counts[index], num_rows, num_positives, config.smoothing
            )
            for index, name in enumerate(self.inputs.columns)
        )
        is_sampled = pmod(xxhash64(*PAYMENT_KEY), lit(num_rows)) < config.max_rows
        sample_df = self.rows.where(in_periods & is_sampled)
        log_odds = math.log(num_positives / (num_rows - num_positives))
        intercept, weights = _fit_term_weights(
            sample_df, self.inputs, terms, log_odds, config
        )
        return Scorecard(intercept, tuple(map(Term.times, terms, weights)))

    def scored(
        self, models: Mapping[int, Scorecard], *columns: Column | str
    ) -> DataFrame:
        """Return the rows of each period in ``models``, with a ``score`` from its model."""
        return union_all(
            self.rows.where(col(PERIOD) == period).select(
                *columns, TARGET, PERIOD, model.probability(self.inputs).alias("score")
            )
            for period, model in models.items()
        )


def _count_classes_by_bin(examples: DataFrame, inputs: Inputs) -> DataFrame:
    """Count ``rows`` and ``positives`` per feature, period and non-null ``bin`` or ``category``."""

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_offsets = 256 * np.arange(len(inputs.numbers))
        histograms = defaultdict(lambda: np.zeros(256 * len(feature_offsets), np.int64))
        for batch in batches:
            bins = binary_to_matrix(batch[BINS])
            groups = (
                2 * batch[PERIOD].to_numpy().astype(np.int64) + batch[TARGET].to_numpy()
            )
            for group in np.unique(groups).tolist():
                indices = (bins[groups == group] + feature_offsets).ravel()
                histograms[group] += np.bincount(
                    indices, minlength=len(histograms[group])
                )
        for group, histogram in histograms.items():
            (period, target), indices = divmod(group, 2), np.flatnonzero(histogram)
            yield pa.record_batch(
                {
                    "place": (indices // 256).astype(np.int32),
                    PERIOD: np.full(len(indices), period, np.int32),
                    "bin": indices.astype(np.int8),
                    "rows": histogram[indices],
                    "positives": target * histogram[indices],
                }
            )

    schema = f"place int, {PERIOD} int, bin tinyint, rows bigint, positives bigint"
    numeric_counts = (
        examples.select(TARGET, PERIOD, inputs.all_bins())
        .mapInArrow(count_bins, schema)
        .where(col("bin") != NULL_BIN)
        .groupBy("place", PERIOD, "bin")
        .agg(*sums("rows", "positives"))
    )
    categorical_counts = (
        examples.select(
            TARGET, PERIOD, posexplode_outer(CATEGORIES).alias("place", "category")
        )
        .where(col("category").isNotNull())
        .groupBy(
            (col("place") + len(inputs.numbers)).alias("place"), PERIOD, "category"
        )
        .agg(F.count("*").alias("rows"), F.sum(TARGET).alias("positives"))
    )
    return numeric_counts.unionByName(categorical_counts, allowMissingColumns=True)


def _collect_bin_counts(
    counts: DataFrame, num_rows: int
) -> dict[int, dict[int | str, tuple[int, int]]]:
    """Collect (rows, positives) by feature index, then by bin or frequent category.

    The result has at most a few hundred entries per feature.
    """
    category = col("category")
    is_frequent = col("rows") >= MIN_CATEGORY_SHARE * num_rows
    frequent_category = when(is_frequent, category).alias("category")
    bin_ = coalesce("bin", when(~is_frequent, hashed_bin(category, lit(NUM_HASH_BINS))))
    bucketed_counts = (
        counts.groupBy("place", "bin", "category")
        .agg(*sums("rows", "positives"))
        .groupBy("place", bin_.alias("bin"), frequent_category)
        .agg(*sums("rows", "positives"))
    )
    bin_counts = defaultdict(dict)
    for row in bucketed_counts.collect():
        bin_counts[row.place][row.category if row.bin is None else row.bin] = (
            row.rows,
            row.positives,
        )
    return bin_counts


def _fit_woe_term(
    column: str,
    bin_counts: Mapping[int | str, tuple[int, int]],
    num_rows: int,
    num_positives: int,
    smoothing: float,
) -> Term:
    """Fit a feature's centred log-odds per bin, shrunk towards the base rate.

    Shrinkage uses an empirical Bayes prior, whose variance is estimated from how far the
    feature's chi-square statistic exceeds what is expected from noise.
    """
    bin_keys = sorted(bin_counts, key=repr)
    counts = np.array([bin_counts[key] for key in bin_keys], float).reshape(-1, 2)
    rows, positives = np.vstack(
        [counts, (num_rows, num_positives) - counts.sum(axis=0)]
    ).T
    base_rate = num_positives / num_rows
    dof = np.count_nonzero(rows) - 1
    if not dof:
        return Term(column)

    chi_square = ((positives - rows * base_rate) ** 2 / np.maximum(rows, 1)).sum() / (
        base_rate * (1 - base_rate)
    )
    excess = max(chi_square - dof - math.sqrt(2 * dof), 0.5)
    prior_rows = smoothing * (num_rows - (rows**2).sum() / num_rows) / excess
    smoothed_rates = (positives + prior_rows * base_rate) / (rows + prior_rows)
    log_odds = np.log(smoothed_rates / (1 - smoothed_rates))
    mean_log_odds = log_odds @ rows / num_rows

    points = dict(
        zip([*bin_keys, None], (log_odds - mean_log_odds).tolist(), strict=True)
    )
    unseen_points = math.log(base_rate / (1 - base_rate)) - float(mean_log_odds)
    category_points = {key: points[key] for key in bin_keys if isinstance(key, str)}
    bins = (
        range(NUM_HASH_BINS)
        if is_categorical(column)
        else range(min(bin_keys), max(bin_keys) + 1)
    )
    bin_points = tuple(points.get(bin_, unseen_points) for bin_ in bins)
    return Term(column, points[None], bins.start, bin_points, category_points)


def _fit_term_weights(
    df: DataFrame,
    inputs: Inputs,
    terms: tuple[Term, ...],
    log_odds: float,
    config: TrainingConfig,
) -> tuple[float, list[float]]:
    """Jointly fit the intercept and one weight per WoE term.

    Lookup indices are computed in the JVM, so Python workers only return partial sums.
    """

    def expand_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lookup_table = ScoreLookupTable(terms, inputs)
        for batch in batches:
            targets = np.split(
                batch[TARGET].to_numpy(), range(BLOCK_ROWS, len(batch), BLOCK_ROWS)
            )
            yield from zip(targets, lookup_table.points(batch["cells"]))

    with passing_states("cells") as checkpoint:
        encoded_df = checkpoint(
            df.select(TARGET, ScoreLookupTable(terms, inputs).cells().alias("cells"))
        )
        return fit_weights(
            encoded_df,
            expand_batches,
            len(terms),
            _WEIGHT_BOUNDS,
            log_odds,
            config.ridge,
            config.max_passes,
        )
