"""Maintain a profile of the transaction columns incrementally, without a full rescan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer

from paykiln.functions.sql_text import string_array_literal
from paykiln.layout import TRANSACTION, TRANSACTION_TYPES
from paykiln.operators.inference import profile_text_cells
from paykiln.operators.lines import (
    validate_lines,
    fields_in_schema_order,
    filter_files_by_kind,
    filter_valid_lines,
    filter_unprocessed_lines,
)
from paykiln.operators.narrowing import narrowest_type
from paykiln.operators.profile import (
    PROFILE_MEASURES,
    merge_aggregates,
    profile_numeric_columns,
)
from paykiln.storage.store import Store, Version

BASE_PROFILE_TABLE = "base_profile"
PROFILE_UPDATES_TABLE = "profile_updates"
PROFILED_LINES_TABLE = "profiled_lines"


def store_base_profile(store: Store, transactions_df: DataFrame) -> None:
    """Reset the store to a base profile of the numeric columns in ``transactions_df``."""
    profile_df = profile_numeric_columns({TRANSACTION: transactions_df}).select(
        "column_name", *PROFILE_MEASURES
    )
    with store.draft(from_scratch=True) as draft:
        draft.replace(BASE_PROFILE_TABLE, profile_df)
        draft.publish()


def update_profile(store: Store, files_df: DataFrame, lines_df: DataFrame) -> None:
    """Update the profile with valid transaction lines that have not been profiled yet.

    Lines whose file is not yet known cannot be validated and are deferred to a later update.
    """
    files_df = filter_files_by_kind(files_df, TRANSACTION)
    with store.draft() as draft:
        if draft.has(PROFILED_LINES_TABLE):
            lines_df = filter_unprocessed_lines(
                lines_df, draft.read(PROFILED_LINES_TABLE)
            )
        cells_df = (
            filter_valid_lines(validate_lines(files_df, lines_df), TRANSACTION)
            .select(fields_in_schema_order(TRANSACTION).alias("fields"))
            .select(posexplode_outer("fields").alias("place", "value"))
        )
        column_name = string_array_literal(TRANSACTION_TYPES)[col("place")].alias(
            "column_name"
        )
        draft.append(
            PROFILE_UPDATES_TABLE,
            profile_text_cells(cells_df, ["place"]).select(
                column_name, *PROFILE_MEASURES
            ),
        )
        draft.append(
            PROFILED_LINES_TABLE,
            lines_df.join(files_df, "file_id", "left_semi").select("line_id"),
        )
        draft.publish()


def type_changes(version: Version) -> DataFrame:
    """Report each column's added value count, its range, and whether its narrowest type widened."""
    base_df = version.read(BASE_PROFILE_TABLE)
    merged_df = (
        base_df.unionByName(version.read(PROFILE_UPDATES_TABLE))
        .groupBy("column_name")
        .agg(*merge_aggregates())
    )
    old_stats_df = base_df.select(
        "column_name",
        col("value_count").alias("old_count"),
        narrowest_type().alias("old_type"),
    )
    return old_stats_df.join(merged_df, "column_name").select(
        "column_name",
        "old_count",
        (col("value_count") - col("old_count")).alias("new_count"),
        "min_value",
        "max_value",
        "old_type",
        narrowest_type().alias("new_type"),
        (narrowest_type() != col("old_type")).alias("changed"),
    )
