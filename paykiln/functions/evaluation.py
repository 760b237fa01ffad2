"""Helpers that control when Spark evaluates an expensive expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, transform


def with_pushdown_barrier(value: Column) -> Column:
    """Evaluate ``value`` once per row at this point in the plan. Use at most once per ``select``.

    Predicate pushdown moves a filter below a projection by inlining the projected expression.
    That duplicates work and may apply a cast to rows that an earlier filter should have removed.
    A filter on a generator's output cannot be pushed below the generator.
    """
    return explode_outer(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once, even in a conditional branch."""
    return transform(array(value), body)[0]
