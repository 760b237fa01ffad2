"""An additive model and its feature preprocessing, represented as plain data.

A scorecard is saved as human-readable JSON that lists, for each feature, the points each bin or
category adds to the log-odds. Scoring is a row-wise column expression, so batch and streaming
queries produce identical scores.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    exp,
    expr,
    lit,
    lpad,
    pmod,
    rpad,
    transform,
    unhex,
    when,
)

from paykiln.functions.sql_text import array_sql, text_literal
from paykiln.models.inputs import (
    BLOCK_ROWS,
    CATEGORIES,
    NULL_BIN,
    Inputs,
    binary_to_matrix,
)
from paykiln.storage.store import Draft, Version

MODEL = "model"


def total(values: Column) -> Column:
    """Sum an array of doubles in element order."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def hashed_bin(category: Column, num_bins: Column) -> Column:
    """Return the hash bin for a category too rare to have a dedicated bin."""
    return pmod(F.hash(category), num_bins)


@dataclass(frozen=True)
class Term:
    """One feature's contribution: ``missing`` for a null, otherwise the ``points`` of its bin.

    Numeric bins start at ``first_bin``, and the first and last are open-ended. Frequent categories
    are listed in ``categories``; rare and unseen ones are hashed into the bins.
    """

    column: str
    missing: float = 0.0
    first_bin: int = 0
    points: tuple[float, ...] = (0.0,)
    categories: dict[str, float] = field(default_factory=dict)

    def times(self, weight: float) -> "Term":
        """Return a copy with all points scaled by ``weight``."""
        return replace(
            self,
            missing=weight * self.missing,
            points=tuple(weight * points for points in self.points),
            categories={
                category: weight * points
                for category, points in self.categories.items()
            },
        )


class ScoreLookupTable:
    """Lookup table of a model's terms for vectorised scoring of packed rows.

    Each feature has one table row. Numeric features are indexed by their bin byte. Categorical
    features have an entry for null, followed by the hash bins and then the frequent categories.
    """

    def __init__(self, terms: tuple[Term, ...], inputs: Inputs) -> None:
        terms_by_name = {name: Term(name) for name in inputs.columns} | {
            t.column: t for t in terms
        }
        self._inputs = inputs
        self._texts = [terms_by_name[name] for name in inputs.categories]
        categorical_rows = [
            [term.missing, *term.points, *term.categories.values()]
            for term in self._texts
        ]
        self._points = np.zeros(
            (len(inputs.columns), max([256, *map(len, categorical_rows)]))
        )
        self._text_cell = np.min_scalar_type(self._points.shape[1] - 1).newbyteorder(
            ">"
        )

        byte_to_bin = np.arange(256, dtype=np.uint8).view(np.int8).astype(int)
        for index, term in enumerate(map(terms_by_name.get, inputs.numbers)):
            points = np.take(term.points, byte_to_bin - term.first_bin, mode="clip")
            self._points[index, :256] = np.where(
                byte_to_bin == NULL_BIN, term.missing, points
            )
        for index, row in enumerate(categorical_rows, start=len(inputs.numbers)):
            self._points[index, : len(row)] = row

    def cells(self) -> Column:
        """Encode a packed row's per-feature lookup indices as the bytes :meth:`points` expects."""

        def build_category_map_sql(term: Term) -> str:
            indexed = enumerate(term.categories, start=1 + len(term.points))
            return f"map({', '.join(f'{text_literal(category)}, {index}' for index, category in indexed)})"

        category_maps = expr(array_sql(map(build_category_map_sql, self._texts))).cast(
            "array<map<string, int>>"
        )
        num_bins = expr(array_sql(str(len(term.points)) for term in self._texts)).cast(
            "array<int>"
        )
        byte_width = self._text_cell.itemsize

        def to_hex_index(category: Column, position: Column) -> Column:
            index = coalesce(
                category_maps[position][category],
                1 + hashed_bin(category, num_bins[position]),
            )
            return when(category.isNull(), "00" * byte_width).otherwise(
                lpad(F.hex(index), 2 * byte_width, "0")
            )

        encoded = unhex(concat_ws("", transform(CATEGORIES, to_hex_index)))
        category_indices = rpad(encoded, byte_width * len(self._texts), lit(bytes(1)))
        return concat(self._inputs.all_bins(), category_indices)

    def points(self, indices: pa.Array) -> Iterator[np.ndarray]:
        """Yield per-row feature contributions in consecutive matrices of up to ``BLOCK_ROWS`` rows."""
        feature_offsets = self._points.shape[1] * np.arange(len(self._points))
        for block in np.split(
            binary_to_matrix(indices), range(BLOCK_ROWS, len(indices), BLOCK_ROWS)
        ):
            numeric, categorical = np.hsplit(block, [len(self._inputs.numbers)])
            yield self._points.take(
                np.hstack([numeric, categorical.view(self._text_cell)])
                + feature_offsets
            )


@dataclass(frozen=True)
class Scorecard:
    """Additive log-odds model: an intercept plus one term per feature, zero-mean in training."""

    intercept: float
    terms: tuple[Term, ...] = ()

    @property
    def inputs(self) -> Inputs:
        """The minimal feature layout required to score with this model."""
        return Inputs.of(term.column for term in self.terms)

    def contributions(self, inputs: Inputs) -> Column:
        """Return a non-null contribution per ``inputs.columns`` entry for rows packed by ``inputs``."""

        def lookup_contributions(indices: pa.Array) -> pa.Array:
            points = np.vstack([*ScoreLookupTable(self.terms, inputs).points(indices)])
            offsets = np.arange(len(points) + 1) * points.shape[1]
            return pa.ListArray.from_arrays(offsets, points.ravel())

        return arrow_udf(lookup_contributions, "array<double>")(
            ScoreLookupTable(self.terms, inputs).cells()
        )

    def probability(self, inputs: Inputs) -> Column:
        """Return the positive-class probability for rows packed by ``inputs``."""

        def sum_contributions(indices: pa.Array) -> pa.Array:
            blocks = ScoreLookupTable(self.terms, inputs).points(indices)
            return pa.array(np.concatenate([points.sum(axis=1) for points in blocks]))

        points = arrow_udf(sum_contributions, "double")(
            ScoreLookupTable(self.terms, inputs).cells()
        )
        return logistic(self.intercept + points)

    def save(self, draft: Draft, name: str = MODEL) -> None:
        """Write the model to a draft as a JSON document."""
        draft.put_document(name, asdict(self))

    @classmethod
    def load(cls, version: Version, name: str = MODEL) -> "Scorecard":
        """Load a model from a store version."""
        document = version.document(name)
        terms = (
            Term(**term | {"points": tuple(term["points"])})
            for term in document["terms"]
        )
        return cls(document["intercept"], tuple(terms))
