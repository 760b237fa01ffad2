"""SCD Type 2 history: every version of each transaction with its validity interval.

A transaction's *states* are its source row followed by its delivered lines in arrival order, with
ties resolved by keeping the last line. Each state change starts a new version. All lines are
retained because a late-arriving line can turn an unchanged state into the start of a version.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    lag,
    lead,
    row_number,
    struct,
)

from paykiln.functions.evaluation import with_pushdown_barrier
from paykiln.functions.logical_types import SPARK_TYPES
from paykiln.layout import KEY, PAYMENT_KEY, SPLIT, TRANSACTION, TRANSACTION_TYPES
from paykiln.operators.assemble import collect_key_stats
from paykiln.operators.joins import deduplicate_by_key
from paykiln.operators.key_ranges import KeyRanges
from paykiln.operators.lines import (
    filter_files_by_kind,
    keyed_lines,
    parse_valid_lines,
    filter_unprocessed_lines,
)
from paykiln.operators.narrowing import cast_columns
from paykiln.operators.packing import ColumnPacker
from paykiln.storage.store import Store, Version
from paykiln.storage.updates import find_files_with_keys

VERSIONS_TABLE = "transaction_versions"
STATES_TABLE = "delivered_states"

_VALUE_COLUMNS = [name for name in TRANSACTION_TYPES if name != KEY]
_STATE_PACKING = ColumnPacker(
    ((name, SPARK_TYPES[TRANSACTION_TYPES[name]]) for name in _VALUE_COLUMNS), "state"
)
_VERSION_COLUMNS = ("version_no", "line_id", "valid_from", "valid_to")

# Rows are range-partitioned once, so windows over these columns need no additional shuffle.
_RANGE_KEY_COLUMNS = ("_range", *PAYMENT_KEY)


def initialize_history(store: Store, transactions_df: DataFrame) -> None:
    """Reset the history to one open version per payment in the split-tagged source rows."""
    plan = collect_key_stats(transactions_df).plan
    packed_df = _pack_state(cast_columns(transactions_df, TRANSACTION_TYPES))
    if plan.lanes is not None:
        # Deduplicate first so that a hot key does not skew its range partition.
        packed_df = deduplicate_by_key(packed_df, PAYMENT_KEY)
    versions_df = deduplicate_by_key(
        _repartition_by_range(packed_df, plan.ranges), _RANGE_KEY_COLUMNS
    ).selectExpr(
        "*",
        "1 AS version_no",
        "CAST(NULL AS bigint) AS line_id",
        "CAST(NULL AS timestamp) AS valid_from",
        "CAST(NULL AS timestamp) AS valid_to",
    )
    with store.draft(from_scratch=True) as draft:
        draft.replace(VERSIONS_TABLE, _sort_and_unpack(versions_df))
        draft.publish()


def update_history(store: Store, files_df: DataFrame, lines_df: DataFrame) -> None:
    """Ingest new valid transaction lines and rebuild the versions of the affected payments."""
    join_keys = list(PAYMENT_KEY)
    with store.draft() as draft:
        if draft.has(STATES_TABLE):
            lines_df = filter_unprocessed_lines(lines_df, draft.read(STATES_TABLE))
        new_states_df = draft.append(
            STATES_TABLE,
            keyed_lines(filter_files_by_kind(files_df, TRANSACTION), lines_df),
        )
        affected_keys_df = new_states_df.select(*join_keys).distinct()
        affected_files = find_files_with_keys(
            draft.read(VERSIONS_TABLE), affected_keys_df, ranged_by=KEY
        )
        existing_df = draft.read_files(VERSIONS_TABLE, affected_files)

        ranges = collect_key_stats(
            existing_df.select(*join_keys).union(affected_keys_df)
        ).plan.ranges
        rebuilt_df = _rebuild_versions(
            existing_df,
            draft.read(STATES_TABLE).join(affected_keys_df, join_keys, "left_semi"),
            ranges,
        )
        draft.replace_files(
            VERSIONS_TABLE, affected_files, _sort_and_unpack(rebuilt_df)
        )
        draft.publish()


def get_transactions_as_of(version: Version, as_of: datetime) -> DataFrame:
    """Return each transaction as known at ``as_of``, including arrivals at exactly that time."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of)
    has_not_ended = col("valid_to").isNull() | (col("valid_to") > as_of)
    return version.read(VERSIONS_TABLE).where(has_started & has_not_ended)


def _pack_state(df: DataFrame, *extra_exprs: str) -> DataFrame:
    return df.selectExpr(*PAYMENT_KEY, *extra_exprs, *_STATE_PACKING.packed())


def _repartition_by_range(packed_df: DataFrame, ranges: KeyRanges) -> DataFrame:
    with_range_df = packed_df.withColumn(
        "_range", with_pushdown_barrier(ranges.number())
    )
    return with_range_df.repartitionById(len(ranges), "_range")


def _sort_and_unpack(partitioned_df: DataFrame) -> DataFrame:
    sorted_df = partitioned_df.sortWithinPartitions(*_RANGE_KEY_COLUMNS)
    return sorted_df.selectExpr(
        *PAYMENT_KEY, *_VERSION_COLUMNS, *_STATE_PACKING.unpacked(_VALUE_COLUMNS)
    )


def _rebuild_versions(
    existing_df: DataFrame, lines_df: DataFrame, ranges: KeyRanges
) -> DataFrame:
    """Rebuild the versions of each payment in ``lines_df`` from its source row and all its lines.

    Other payments pass through unchanged because their consecutive versions already differ.
    A payment has one state per arrival, so its window size is bounded by the number of files.
    """
    latest_df = deduplicate_by_key(
        lines_df, [*PAYMENT_KEY, "arrived_at"], desc("line_id")
    )
    delivered_df = parse_valid_lines(
        latest_df, TRANSACTION, SPLIT, "line_id", "arrived_at"
    )
    states_df = _pack_state(
        existing_df, "line_id", "valid_from", "false AS is_line"
    ).union(_pack_state(delivered_df, "line_id", "arrived_at", "true"))
    ordered_window = Window.partitionBy(*_RANGE_KEY_COLUMNS).orderBy(
        asc_nulls_first("valid_from"), "line_id"
    )
    payment_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = struct(*_STATE_PACKING.arrays)
    return (
        _repartition_by_range(states_df, ranges)
        .withColumn("is_redone", F.max("is_line").over(payment_window))
        .where("is_line OR line_id IS NULL OR NOT is_redone")
        .withColumn("is_repeat", lag(state).over(ordered_window).eqNullSafe(state))
        .where("NOT is_repeat")
        .select(
            "*",
            row_number().over(ordered_window).alias("version_no"),
            lead("valid_from").over(ordered_window).alias("valid_to"),
        )
    )
