"""Merge late-arriving column updates into the warehouse.

For each payment, the line with the latest ``arrived_at`` is applied, with ties broken by the
highest ``line_id``. Applied lines are logged in the store, so merges are idempotent and independent
of batching and order. Cost scales with the size of the delivery and the affected files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from paykiln.jobs.warehouse import TABLE
from paykiln.layout import KEY, PAYMENT_KEY
from paykiln.operators.assemble import collect_key_stats
from paykiln.operators.joins import deduplicate_by_key, left_enrich
from paykiln.operators.packing import ColumnPacker
from paykiln.storage.scratch import materialize
from paykiln.storage.store import Draft, Version
from paykiln.storage.updates import update_rows, find_rows_by_keys, split_by_files

PRECEDENCE = ("arrived_at", "line_id")


def merge_latest(
    draft: Draft,
    lines_df: DataFrame,
    log_table: str,
    build_updates: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply each payment's latest line to all matching rows and return the unmatched lines.

    ``build_updates`` maps the latest lines to payment keys and the columns to overwrite.
    """
    join_keys = list(PAYMENT_KEY)
    existing_df = find_rows_by_keys(
        draft.read(TABLE), lines_df.select(*join_keys), ranged_by=KEY
    )
    existing_df = materialize(existing_df.distinct(), "stored-keys")
    latest_df = deduplicate_by_key(
        lines_df.join(existing_df, join_keys, "left_semi"),
        join_keys,
        *map(desc, PRECEDENCE),
    )
    if draft.has(log_table):
        last_applied_df = _get_latest_applied(
            draft.read(log_table).join(existing_df, join_keys, "left_semi")
        )
        is_newer = col("applied").isNull() | (struct(*PRECEDENCE) > col("applied"))
        latest_df = (
            latest_df.join(last_applied_df, join_keys, "left")
            .where(is_newer)
            .drop("applied")
        )
    latest_df = materialize(latest_df, "winning-lines")
    draft.append(log_table, latest_df.select(*join_keys, *PRECEDENCE))

    stale_df = existing_df.join(latest_df, join_keys, "left_semi")
    update_rows(
        draft,
        TABLE,
        stale_df,
        lambda rows: _apply_updates(rows, build_updates(latest_df)),
    )
    return lines_df.join(existing_df, join_keys, "left_anti")


def with_applied_line(
    version: Version, log_table: str, projection: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``projection`` to all rows and add each payment's last applied ``line_id``, if any.

    A merge writes updated rows to separate files, so only those files need to be joined.
    """
    log_df = version.read(log_table)
    affected_df, unaffected_df = map(
        projection, split_by_files(version, TABLE, log_df.select(*PAYMENT_KEY), KEY)
    )
    last_applied_df = _get_latest_applied(log_df).select(
        *PAYMENT_KEY, "applied.line_id"
    )
    enriched_df = left_enrich(
        affected_df, last_applied_df, PAYMENT_KEY, "is_merged"
    ).drop("is_merged")
    return enriched_df.unionByName(unaffected_df, allowMissingColumns=True)


def _get_latest_applied(log_df: DataFrame) -> DataFrame:
    return log_df.groupBy(*PAYMENT_KEY).agg(F.max(struct(*PRECEDENCE)).alias("applied"))


def _apply_updates(rows: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Apply updates, packing old and new values identically to use one IF per array, not column."""
    target_types = {
        name: dtype for name, dtype in rows.dtypes if name not in PAYMENT_KEY
    }
    update_types = {
        name: f"{target_types[name]} {dtype}"
        for name, dtype in updates_df.dtypes
        if name in target_types
    }
    old_packer, new_packer = (
        ColumnPacker(update_types.items(), prefix) for prefix in ("_old", "_late")
    )
    unchanged_packer = ColumnPacker(
        (
            (name, target_types[name])
            for name in target_types
            if name not in update_types
        ),
        "_kept",
    )
    joined_df = left_enrich(
        rows.selectExpr(*PAYMENT_KEY, *unchanged_packer.packed(), *old_packer.packed()),
        updates_df.selectExpr(*PAYMENT_KEY, *new_packer.packed()),
        PAYMENT_KEY,
        "is_late",
        plan=collect_key_stats(rows).plan,
    )
    merge_exprs = (
        f"IF(is_late, {new}, {old}) AS {old}"
        for new, old in zip(new_packer.arrays, old_packer.arrays)
    )
    unpack_exprs = dict(
        zip(target_types, unchanged_packer.unpacked(target_types))
    ) | dict(zip(update_types, old_packer.unpacked(update_types)))
    merged_df = joined_df.selectExpr(
        *PAYMENT_KEY, *unchanged_packer.arrays, *merge_exprs
    )
    return merged_df.selectExpr(
        *(unpack_exprs.get(name, name) for name in rows.columns)
    )
