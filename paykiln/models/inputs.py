"""Feature rows for training and scoring: one per payment, with features packed into two columns.

Features are packed at scan time, so deduplication, the join and all later passes handle a few
columns instead of hundreds. Input tables may use either their storage or their declared types.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, lit, rpad, struct

from paykiln.functions.batches import held_back
from paykiln.functions.logical_types import cast_sql
from paykiln.functions.relative_time import hour_slot
from paykiln.functions.sql_text import array_sql, quoted
from paykiln.layout import (
    IDENTITY_ATTRIBUTES,
    IDENTITY_TYPES,
    KEY,
    LABEL,
    MATCHED,
    OFFSET,
    PAYMENT_KEY,
    TRANSACTION_TYPES,
)
from paykiln.operators.joins import deduplicate_by_key

BINS = "bins"
CATEGORIES = "categories"

# ``bins`` stores one signed byte per numeric feature; this value is reserved for nulls.
NULL_BIN = -128

# Number of rows expanded to doubles at a time, small enough to fit in the CPU caches.
BLOCK_ROWS = 512

# Arrow batch size limit for jobs that pack rows. Spark's default of 10,000 rows per batch would be
# 30 MB of doubles, and each task holds several copies off-heap.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}

# The key and time offset are excluded because their future values fall outside the training range.
# The hour slot is categorical because its effect is not monotonic.
TRANSACTION_FEATURES = {
    **{
        name: dtype
        for name, dtype in TRANSACTION_TYPES.items()
        if name not in (KEY, LABEL, OFFSET)
    },
    "hour_slot": "VARCHAR",
}
IDENTITY_FEATURES = {
    MATCHED: "BOOLEAN",
    **{name: IDENTITY_TYPES[name] for name in IDENTITY_ATTRIBUTES},
}
_FEATURE_TYPES = TRANSACTION_FEATURES | IDENTITY_FEATURES


def is_categorical(column: str) -> bool:
    """Return whether a feature is categorical."""
    return _FEATURE_TYPES[column] == "VARCHAR"


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each row of a matrix as one binary value."""
    row_type = pa.binary(matrix[0].nbytes)
    buffer = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(row_type, len(matrix), [None, buffer]).cast(
        pa.binary()
    )


def binary_to_matrix(rows: pa.Array) -> np.ndarray:
    """Return a zero-copy view of equal-length binary values as a matrix of unsigned bytes."""
    width = len(rows[0].as_py())
    offsets = np.frombuffer(
        rows.buffers()[1], np.int32 if rows.type == pa.binary() else np.int64
    )
    data = np.frombuffer(rows.buffers()[2] or b"", np.uint8)[offsets[rows.offset] :]
    return data[: len(rows) * width].reshape(len(rows), width)


def _encode_bins(vectors: pa.ListArray) -> pa.Array:
    """Encode values as signed log-scale bins that widen by a factor of 1.65; zero has its own."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    bins = np.isnan(values) * np.int8(NULL_BIN)
    indices = np.flatnonzero(np.abs(values) > 0)
    nonzero = values[indices]
    bins[indices] = np.copysign(
        np.minimum(np.ceil(2 * np.log1p(np.abs(nonzero))), 127), nonzero
    )
    return matrix_to_binary(bins.reshape(len(vectors), -1))


def _bin_numeric_features(df: DataFrame) -> DataFrame:
    """Encode the equal-length double arrays in ``bins`` as one byte per value."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                yield block.set_column(
                    block.schema.names.index(BINS), BINS, _encode_bins(block[BINS])
                )

    schema = df.withColumn(BINS, lit(None).cast("binary")).schema
    return df.mapInArrow(lambda batches: held_back(encode_batches(batches)), schema)


@dataclass(frozen=True)
class Inputs:
    """Feature layout: the column at each position of the ``bins`` bytes and ``categories`` array.

    Identity features come last, so both are simply shorter for a payment with no identity record.
    """

    numbers: tuple[str, ...]
    categories: tuple[str, ...]

    @classmethod
    def of(cls, columns: Iterable[str] = _FEATURE_TYPES) -> "Inputs":
        """Build the layout for the eligible features in ``columns``, by default all features."""
        requested = set(columns)
        names = [name for name in _FEATURE_TYPES if name in requested]
        return cls(
            tuple(name for name in names if not is_categorical(name)),
            tuple(name for name in names if is_categorical(name)),
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """All feature names: numeric first, then categorical."""
        return self.numbers + self.categories

    def all_bins(self) -> Column:
        """Return ``bins`` at full width, padded with null bins if there is no identity record."""
        return rpad(BINS, len(self.numbers), lit(NULL_BIN.to_bytes(signed=True))).alias(
            BINS
        )

    def pack(self, transactions: DataFrame) -> DataFrame:
        """Select the split, key, offset, label and packed features from a table or stream."""
        label = col(LABEL) if LABEL in transactions.columns else lit(None)
        df = transactions.select("*", hour_slot().alias("hour_slot"))
        passthrough = *PAYMENT_KEY, OFFSET, label.cast("smallint").alias(LABEL)
        return _bin_numeric_features(
            df.select(*passthrough, *self._arrays(df, TRANSACTION_FEATURES))
        )

    def add_identity(self, packed: DataFrame, identity: DataFrame) -> DataFrame:
        """Add ``has_identity`` and the features of at most one identity record to each packed row.

        Records are deduplicated by keeping the greatest, comparing attributes in order with nulls
        lowest. This is deterministic, so a payment gets the same record in every job.
        """
        ordering = struct(*IDENTITY_ATTRIBUTES).desc()
        deduped = deduplicate_by_key(identity, PAYMENT_KEY, ordering).withColumn(
            MATCHED, lit(True)
        )
        binned = _bin_numeric_features(
            deduped.select(*PAYMENT_KEY, *self._arrays(deduped, IDENTITY_FEATURES))
        )
        records = binned.select(*PAYMENT_KEY, struct(BINS, CATEGORIES).alias("record"))
        combined_features = {
            name: concat(name, coalesce(f"record.{name}", empty_value))
            for name, empty_value in ((BINS, lit(b"")), (CATEGORIES, array()))
        }
        return (
            # Force a sort-merge join: Spark sizes arrays as one element and would broadcast millions of records.
            packed.join(records.hint("merge"), list(PAYMENT_KEY), "left")
            .withColumns({**combined_features, MATCHED: col("record").isNotNull()})
            .drop("record")
        )

    def examples(
        self, transactions: DataFrame, identity: DataFrame | None = None
    ) -> DataFrame:
        """Return one packed row per payment, deduplicating transactions and identity records."""
        payments = deduplicate_by_key(self.pack(transactions), PAYMENT_KEY)
        return payments if identity is None else self.add_identity(payments, identity)

    def _arrays(self, df: DataFrame, feature_types: dict[str, str]) -> list[Column]:
        dtypes = dict(df.dtypes)

        def build_array(names: Iterable[str], element_type: str) -> Column:
            exprs = (
                (
                    cast_sql(quoted(name), "string", feature_types[name])
                    if dtypes[name] == "string"
                    else quoted(name)
                )
                for name in names
                if name in feature_types
            )
            array_expr = array_sql(f"CAST({expr} AS {element_type})" for expr in exprs)
            return F.expr(array_expr).cast(f"array<{element_type}>")

        return [
            build_array(self.numbers, "double").alias(BINS),
            build_array(self.categories, "string").alias(CATEGORIES),
        ]
