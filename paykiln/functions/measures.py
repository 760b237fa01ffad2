"""Label metrics shared by batch and streaming reports. A null label means unknown, never 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from paykiln.layout import LABEL


def label_count_aggregates() -> list[Column]:
    """Return the ``labelled_rows`` and ``fraud_rows`` aggregate expressions."""
    return [
        count(LABEL).alias("labelled_rows"),
        count_if(col(LABEL) == 1).alias("fraud_rows"),
    ]


def fraud_rate() -> Column:
    """Compute the fraud rate from :func:`label_count_aggregates`; null if no rows are labelled."""
    return try_divide("fraud_rows", "labelled_rows")


def sums(*names: str) -> list[Column]:
    """Return aggregates that sum partial totals, preserving their column names."""
    return [F.sum(name).alias(name) for name in names]


def strictly_within(ratio: Column, bounds: tuple[float, float]) -> Column:
    """Check whether a ratio is within an open interval, returning false for null."""
    low, high = bounds
    return coalesce((ratio > low) & (ratio < high), lit(False))
