"""Map-side pre-aggregation of duplicate rows ahead of stateful operators.

Streaming joins and deduplication do no partial aggregation before the shuffle, so a payment sent a
million times would cause skew by sending a million rows to a single task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    sequence,
    struct,
    to_json,
)

from paykiln.layout import PAYMENT_KEY


def _count_duplicates(keys: pa.Array) -> pa.Array:
    encoded_keys = keys.dictionary_encode().indices.to_numpy()
    _, first_indices, key_counts = np.unique(
        encoded_keys, return_index=True, return_counts=True
    )
    row_counts = np.zeros(len(keys), np.int32)
    row_counts[first_indices] = key_counts
    return pa.array(row_counts)


def collapse_duplicates(
    df: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Deduplicate by ``keys`` within each Arrow batch, recording row counts in ``count_column``.

    Only the keys are sent to Python. Batch boundaries affect which rows remain, but never the
    total count per key.
    """
    count_udf = arrow_udf(_count_duplicates, "int").asNondeterministic()
    return df.withColumn(count_column, count_udf(to_json(struct(*keys)))).where(
        col(count_column) > 0
    )


def expand_duplicates(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given by ``count_column``, then drop that column."""
    return df.withColumn(count_column, explode(sequence(lit(1), count_column))).drop(
        count_column
    )


def deduplicate_transactions(transactions_df: DataFrame) -> DataFrame:
    """Keep the first record for each payment in a stream, however late its duplicates arrive."""
    # Pack wide rows into a struct so operators copy them as one block, not column by column.
    packed_df = transactions_df.select(*PAYMENT_KEY, struct("*").alias("row"))
    collapsed_df = collapse_duplicates(packed_df, PAYMENT_KEY, "copies")
    return collapsed_df.dropDuplicates(list(PAYMENT_KEY)).select("row.*")
