"""Pearson correlation between all columns of a family, using pairwise-complete observations.

Each task uses matrix products to compute partial moments for every column pair, and Spark merges
them by pair. Shuffle size depends on the number of columns, not the number of rows.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnan,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from paykiln.functions.sql_text import array_sql, quoted, string_array_literal

_MOMENTS_SCHEMA = "a bigint, b bigint, n bigint, mean_a double, mean_b double, aa double, bb double, ab double"

# Variation below this fraction of the sum of squares is unreliable due to numerical cancellation.
_CANCELLATION_THRESHOLD = 1e-4


class _Moments(NamedTuple):
    """Pairwise moments: ``[i, j]`` describes column ``i`` over rows where both are non-null."""

    rows: np.ndarray
    mean: np.ndarray
    variation: np.ndarray
    covariation: np.ndarray


def _compute_moments(values: np.ndarray) -> _Moments:
    not_null = ~np.isnan(values)
    mask = not_null.astype(float)
    # Shift each column by its first non-null value so that constant columns yield exact zeros.
    shift = np.nan_to_num(values[not_null.argmax(axis=0), np.arange(values.shape[1])])
    shifted = np.where(not_null, values - shift, 0.0)
    counts = mask.T @ mask
    totals = shifted.T @ mask
    sum_squares = (shifted * shifted).T @ mask
    shifted_mean = totals / np.maximum(counts, 1)
    mean = shift[:, None] + shifted_mean
    variation = sum_squares - totals * shifted_mean
    covariation = shifted.T @ shifted - totals * shifted_mean.T

    # Recompute pairs that lost precision because their shared rows are far from the shift value.
    for i, j in np.argwhere(variation < _CANCELLATION_THRESHOLD * sum_squares):
        pair = values[:, [i, j]][not_null[:, i] & not_null[:, j]]
        shifted_pair = pair - pair[0]
        centered_i, centered_j = (shifted_pair - shifted_pair.mean(axis=0)).T
        mean[i, j], variation[i, j] = (
            pair[0, 0] + shifted_pair[:, 0].mean(),
            centered_i @ centered_i,
        )
        covariation[i, j] = covariation[j, i] = centered_i @ centered_j
    return _Moments(counts, np.where(counts > 0, mean, 0.0), variation, covariation)


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
    counts = left.rows + right.rows
    right_weight = right.rows / np.maximum(counts, 1)
    delta = right.mean - left.mean
    return _Moments(
        counts,
        left.mean + delta * right_weight,
        left.variation + right.variation + delta * delta * left.rows * right_weight,
        left.covariation
        + right.covariation
        + delta * delta.T * left.rows * right_weight,
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_moments = (
        _compute_moments(
            batch[0]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(batch.num_rows, -1)
        )
        for batch in batches
        if batch.num_rows
    )
    first = next(batch_moments, None)
    if first is None:
        return
    counts, mean, variation, covariation = reduce(_merge_moments, batch_moments, first)
    a, b = np.nonzero(np.triu(counts, 1))
    yield pa.record_batch(
        {
            "a": a,
            "b": b,
            "n": counts[a, b].astype(np.int64),
            "mean_a": mean[a, b],
            "mean_b": mean[b, a],
            "aa": variation[a, b],
            "bb": variation[b, a],
            "ab": covariation[a, b],
        }
    )


def find_correlated_pairs(
    df: DataFrame,
    columns: Sequence[str],
    min_rows: int = 100,
    min_strength: float = 0.95,
) -> DataFrame:
    """Return column pairs whose absolute pairwise-complete correlation is at least ``min_strength``.

    ``column_a`` precedes ``column_b`` in ``columns``. Nulls are never imputed. A pair is excluded
    if either column is constant over their shared rows, since its correlation is undefined.
    """
    packed = df.selectExpr(
        array_sql(f"CAST({quoted(name)} AS double)" for name in columns)
    )
    partition_moments = packed.mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)

    window = Window.partitionBy("a", "b")
    n = col("n")

    def subtract_global_mean(mean: str) -> Column:
        deviation = col(mean) - F.sum(n * col(mean)).over(window) / F.sum(n).over(
            window
        )
        return when(
            F.min(mean).over(window) < F.max(mean).over(window), deviation
        ).otherwise(0.0)

    def pool_comoments(first: str, second: str) -> Column:
        between_partitions = n * col(f"distance_{first}") * col(f"distance_{second}")
        return F.sum(col(first + second) + between_partitions)

    denominator = sqrt(pool_comoments("a", "a")) * sqrt(pool_comoments("b", "b"))
    correlation = try_divide(pool_comoments("a", "b"), denominator)
    deviations = {
        f"distance_{side}": subtract_global_mean(f"mean_{side}") for side in "ab"
    }
    column_names = string_array_literal(columns)
    return (
        partition_moments.withColumns(deviations)
        .groupBy("a", "b")
        .agg(F.sum(n).alias("shared_rows"), correlation.alias("correlation"))
        .where((col("shared_rows") >= min_rows) & ~isnan("correlation"))
        .where(F.abs("correlation") >= min_strength)
        .select(
            column_names[col("a")].alias("column_a"),
            column_names[col("b")].alias("column_b"),
            "shared_rows",
            greatest(lit(-1.0), least(lit(1.0), "correlation")).alias("correlation"),
        )
    )
