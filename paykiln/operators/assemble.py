"""Assemble typed transactions and identity records into warehouse rows.

A warehouse row has 438 columns: the 393 transaction columns other than the label, the label, the
split, ``has_identity``, the 40 identity attributes, ``hour_slot`` and ``day_index``.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from paykiln.functions.relative_time import day_index, hour_slot
from paykiln.functions.sql_text import array_sql, quoted
from paykiln.layout import (
    IDENTITY_ATTRIBUTES,
    IDENTITY_TYPES,
    KEY,
    LABEL,
    MATCH_FLAG_TYPES,
    MATCHED,
    NUMBERED_IDENTITY_TYPES,
    V_FEATURE_TYPES,
    PAYMENT_KEY,
    SPLIT,
    SPLITS,
    TEST,
    TRANSACTION,
    TRANSACTION_TYPES,
    declared_types,
)
from paykiln.operators.headers import repair_column_names, require_identity_names
from paykiln.operators.joins import (
    JoinPlan,
    count_rows_per_key,
    compute_hot_key_salt_counts,
    left_enrich,
)
from paykiln.operators.key_ranges import KeyRanges
from paykiln.operators.narrowing import cast_columns
from paykiln.operators.stacking import union_tagged_splits
from paykiln.session import cached

WAREHOUSE_COLUMNS = (
    *declared_types(TEST, TRANSACTION),
    *(LABEL, SPLIT, MATCHED),
    *IDENTITY_ATTRIBUTES,
    *("hour_slot", "day_index"),
)

# Target rows per key range, and so per output file. Ranges shrink if cores would otherwise be idle.
# Each task sorts its range in memory, at about 1.6 kB per packed row.
ROWS_PER_RANGE = 250_000
MIN_ROWS_PER_RANGE = 2_000


@dataclass(frozen=True)
class KeyStats:
    """Transaction row counts per split, and the plan for joining and partitioning them."""

    rows_per_split: dict[str, int]
    plan: JoinPlan


def collect_key_stats(
    transactions: DataFrame, identity: DataFrame | None = None
) -> KeyStats:
    """Count rows, detect hot keys and choose key ranges in a single pass over the join keys."""
    txn_keys, identity_keys = (
        df.select(SPLIT, col(KEY).try_cast("bigint"))
        for df in (
            transactions,
            transactions.limit(0) if identity is None else identity,
        )
    )
    with cached(count_rows_per_key(txn_keys, identity_keys, PAYMENT_KEY)) as counts:
        rows_per_split = dict.fromkeys(SPLITS, 0) | dict(
            counts.groupBy(SPLIT).sum("fact_rows").collect()
        )
        total_rows = sum(rows_per_split.values())
        cores = counts.sparkSession.sparkContext.defaultParallelism
        min_ranges = total_rows // ROWS_PER_RANGE + 1
        # Round up to a multiple of the core count so no core is idle in the last wave of tasks.
        num_ranges = max(
            min_ranges,
            min(
                total_rows // MIN_ROWS_PER_RANGE, math.ceil(min_ranges / cores) * cores
            ),
        )
        plan = JoinPlan(
            compute_hot_key_salt_counts(counts, PAYMENT_KEY),
            KeyRanges.of(counts, PAYMENT_KEY, num_ranges),
        )
    return KeyStats(rows_per_split, plan)


def align_label(transactions: DataFrame) -> DataFrame:
    """Move the label column to the end, followed only by the split column if present.

    Unlabelled tables get null labels. These mean *unknown* and must never be filled with 0.
    """
    columns = transactions.columns
    label_expr = LABEL if LABEL in columns else "NULL"
    return transactions.selectExpr(
        *(quoted(name) for name in columns if name not in (LABEL, SPLIT)),
        f"CAST({label_expr} AS smallint) AS {LABEL}",
        *([SPLIT] if SPLIT in columns else []),
    )


def with_relative_time(rows: DataFrame) -> DataFrame:
    """Add ``hour_slot`` and ``day_index``; both are null when the time offset is null."""
    return rows.select(
        "*", hour_slot().alias("hour_slot"), day_index().alias("day_index")
    )


def union_identity_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Union identity tables after normalising and validating their column names."""
    normalised = {split: repair_column_names(df) for split, df in splits.items()}
    for split, df in normalised.items():
        require_identity_names(df.sparkSession, df.columns, f"split {split}")
    return union_tagged_splits(normalised)


def build_warehouse_rows(
    transactions: DataFrame,
    identity: DataFrame,
    scope: Sequence[str] = (),
    plan: JoinPlan | None = None,
) -> DataFrame:
    """Left join typed, split-tagged transactions to their identity records.

    The join key includes the split and any ``scope`` columns. Every transaction is kept, with one
    row per match. Nothing is deduplicated: the data quality gates detect duplicates.
    """
    facts = align_label(transactions)
    join_keys = [*scope, *PAYMENT_KEY]
    return with_relative_time(
        left_enrich(facts, identity, join_keys, MATCHED, plan=plan)
    )


def build_warehouse_rows_from_wide_types(
    transactions: DataFrame, identity: DataFrame
) -> DataFrame:
    """Build warehouse rows, partitioned by split and key range, from tables with wider types."""
    # Downcast first so the transactions use less than half the memory in the join.
    downcast_df = cast_columns(transactions, TRANSACTION_TYPES)
    rows = build_warehouse_rows(
        downcast_df, identity, plan=collect_key_stats(transactions, identity).plan
    )
    return cast_columns(rows, IDENTITY_TYPES)


def _get_columns_of_type(
    column_types: Mapping[str, str], *type_names: str
) -> list[str]:
    return [name for name in column_types if column_types[name] in type_names]


def pack_families(rows: DataFrame) -> DataFrame:
    """Collapse each family of numbered warehouse columns into one array for readability.

    Each array takes the position of the first column in its family.
    """
    numeric_types = "UTINYINT", "SMALLINT", "INTEGER", "DOUBLE"
    families: dict[str, tuple[str, Iterable[str]]] = {
        "c_values": ("smallint", [f"C{number}" for number in range(1, 15)]),
        "d_values": ("double", [f"D{number}" for number in range(1, 16)]),
        "m_flags": ("boolean", _get_columns_of_type(MATCH_FLAG_TYPES, "BOOLEAN")),
        "v_values": ("double", V_FEATURE_TYPES),
        "id_numbers": (
            "double",
            _get_columns_of_type(NUMBERED_IDENTITY_TYPES, *numeric_types),
        ),
        "id_texts": (
            "string",
            _get_columns_of_type(NUMBERED_IDENTITY_TYPES, "VARCHAR"),
        ),
        "id_flags": (
            "boolean",
            _get_columns_of_type(NUMBERED_IDENTITY_TYPES, "BOOLEAN"),
        ),
    }
    select_exprs = {name: quoted(name) for name in rows.columns}
    for family, (element_type, names) in families.items():
        array_expr = array_sql(f"CAST({name} AS {element_type})" for name in names)
        select_exprs |= dict.fromkeys(names, f"{array_expr} AS {family}")
    return rows.selectExpr(*dict.fromkeys(select_exprs.values()))
