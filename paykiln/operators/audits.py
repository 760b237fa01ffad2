"""Audits of the identity join: coverage, dropped rows and fan-out.

The audits use per-key counts, so keys duplicated on both sides never cause a row explosion.
All inputs are tagged with their split.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from paykiln.layout import (
    IDENTITY,
    KEY,
    KIND,
    LABEL,
    MATCHED,
    PAYMENT_KEY,
    SPLIT,
    SPLITS,
)
from paykiln.operators.profile import count_non_nulls
from paykiln.operators.stacking import sum_by_split
from paykiln.storage.scratch import materialize


def _union_join_keys(
    transactions: DataFrame, identity: DataFrame, *extra_columns: str
) -> DataFrame:
    txn_keys = transactions.select(
        *PAYMENT_KEY, *extra_columns, lit(True).alias("is_payment")
    )
    identity_keys = identity.select(*PAYMENT_KEY, lit(False).alias("is_payment"))
    return txn_keys.unionByName(identity_keys, allowMissingColumns=True)


def _row_count_aggregates() -> list[Column]:
    is_payment = col("is_payment")
    return [
        count_if(is_payment).alias("txn_rows"),
        count_if(~is_payment).alias("identity_rows"),
    ]


def source_coverage(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Estimate coverage without a join, as the ratio of identity rows to transaction rows."""
    counts = _union_join_keys(transactions, identity).agg(*_row_count_aggregates())
    return counts.select(
        "identity_rows",
        "txn_rows",
        try_divide("identity_rows", "txn_rows").alias("coverage"),
    )


def _left_join_cardinality(
    txn_rows: Column, identity_rows: Column
) -> tuple[Column, Column]:
    """Return a key's total and matched row counts after a left join, given each side's count."""
    return txn_rows * greatest(identity_rows, lit(1)), txn_rows * identity_rows


def compute_expected_row_counts(
    transactions: DataFrame, identity: DataFrame
) -> DataFrame:
    """Compute a build's expected ``row_count``, ``labelled_rows`` and ``matched_rows`` by split."""
    joined_rows, matched_rows = _left_join_cardinality(
        col("txn_rows"), col("identity_rows")
    )
    labelled_rows, _ = _left_join_cardinality(col("labels"), col("identity_rows"))
    return (
        _union_join_keys(transactions, identity, LABEL)
        .groupBy(*PAYMENT_KEY)
        .agg(*_row_count_aggregates(), count(LABEL).alias("labels"))
        .where("txn_rows > 0")
        .groupBy(SPLIT)
        .agg(
            F.sum(joined_rows).alias("row_count"),
            F.sum(labelled_rows).alias("labelled_rows"),
            F.sum(matched_rows).alias("matched_rows"),
        )
    )


def identity_coverage(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Compare coverage estimated from row counts to the join match rate, per split and overall."""
    txn_rows = col("txn_rows")
    identity_rows = col("identity_rows")
    joined_rows, matched_rows = _left_join_cardinality(txn_rows, identity_rows)
    split_counts = (
        _union_join_keys(transactions, identity)
        .groupBy(*PAYMENT_KEY)
        .agg(*_row_count_aggregates())
        .groupBy(SPLIT)
        .agg(
            F.sum(txn_rows).alias("txn_rows"),
            F.sum(identity_rows).alias("identity_rows"),
            F.sum(joined_rows).alias("joined_rows"),
            F.sum(matched_rows).alias("matched_rows"),
        )
    )
    return sum_by_split(split_counts).select(
        SPLIT,
        "txn_rows",
        "identity_rows",
        try_divide(identity_rows, txn_rows).alias("source_coverage"),
        "joined_rows",
        "matched_rows",
        try_divide("matched_rows", "joined_rows").alias("match_coverage"),
    )


def suspicious_keys(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Find duplicate keys, orphaned identity keys and keys with a transaction in the other split.

    Keys are counted first, so full identity rows are compared only for duplicated keys.
    """
    is_payment = col("is_payment")

    def build_split_stats(split: str) -> Column:
        in_split = col(SPLIT) == split
        return struct(
            lit(split).alias(SPLIT),
            col(KEY),
            count_if(in_split & is_payment).alias("txn_rows"),
            count_if(in_split & ~is_payment).alias("identity_rows"),
            bool_or(~in_split & is_payment).alias("in_other_split"),
        )

    flagged_keys = materialize(
        _union_join_keys(transactions, identity)
        .groupBy(KEY)
        .agg(array(*map(build_split_stats, SPLITS)).alias("findings"))
        .select(inline("findings"))
        .where("txn_rows + identity_rows > 0")
        .where("txn_rows != 1 OR identity_rows > 1 OR in_other_split"),
        "suspicious-keys",
    )
    duplicates = identity.join(
        flagged_keys.where("identity_rows > 1"), list(PAYMENT_KEY), "left_semi"
    )
    version_counts = duplicates.distinct().groupBy(*PAYMENT_KEY).count()
    return flagged_keys.join(version_counts, list(PAYMENT_KEY), "left").select(
        *PAYMENT_KEY,
        "txn_rows",
        "identity_rows",
        coalesce("count", "identity_rows").alias("identity_versions"),
        "in_other_split",
    )


def reconcile(
    sources: Mapping[tuple[str, str], DataFrame], warehouse_df: DataFrame
) -> DataFrame:
    """Compare per-column non-null counts of each source, by split and kind, to the warehouse.

    Empty source strings are not counted, since the build stores them as null. The identity key is
    not stored, so it is reconciled against the number of rows where ``has_identity`` is true.
    """
    source_parts = F.split(KIND, "/")
    source_counts = count_non_nulls(
        {"/".join(split_and_kind): df for split_and_kind, df in sources.items()},
        empty_text_is_value=False,
    ).select(
        source_parts[0].alias(SPLIT),
        source_parts[1].alias(KIND),
        "column_name",
        col("value_count").alias("source_values"),
    )
    countable_df = warehouse_df.withColumn(MATCHED, when(col(MATCHED), True))
    stored_counts = count_non_nulls({"stored": countable_df}, by=[SPLIT]).select(
        SPLIT,
        col("column_name").alias("stored_as"),
        col("value_count").alias("stored_values"),
    )
    is_identity_key = (col(KIND) == IDENTITY) & (col("column_name") == KEY)
    stored_as = when(is_identity_key, MATCHED).otherwise(col("column_name"))
    return (
        source_counts.withColumn("stored_as", stored_as)
        .join(stored_counts, [SPLIT, "stored_as"], "left")
        .drop("stored_as")
        .fillna(0)
        .withColumn("difference", col("stored_values") - col("source_values"))
    )


def summarise_splits(warehouse_df: DataFrame) -> DataFrame:
    """Count total rows, labelled rows, matched rows and distinct keys per warehouse split."""
    return warehouse_df.groupBy(SPLIT).agg(
        count("*").alias("row_count"),
        count(LABEL).alias("labelled_rows"),
        count_if(MATCHED).alias("matched_rows"),
        count_distinct(KEY).alias("distinct_ids"),
    )
