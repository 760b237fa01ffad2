"""Upsert delivered transactions into the warehouse without a full rebuild.

A line that matches an existing payment is a correction; any other line is a new transaction.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from paykiln.jobs.merges import PRECEDENCE, merge_latest
from paykiln.jobs.warehouse import TABLE
from paykiln.layout import IDENTITY, KEY, PAYMENT_KEY, SPLIT, TRANSACTION
from paykiln.operators.assemble import (
    collect_key_stats,
    build_warehouse_rows,
    with_relative_time,
)
from paykiln.operators.joins import deduplicate_by_key
from paykiln.operators.lines import (
    filter_files_by_kind,
    filter_valid_lines,
    keyed_lines,
    parse_valid_lines,
)
from paykiln.storage.scratch import materialize
from paykiln.storage.store import Store
from paykiln.storage.updates import find_rows_by_keys

CORRECTIONS_TABLE = "applied_corrections"
APPENDED_LINES_TABLE = "appended_lines"


def merge_corrections(store: Store, files_df: DataFrame, lines_df: DataFrame) -> None:
    """Overwrite the transaction columns of matching rows with the latest line for each payment.

    Time features are recomputed from the new offset and identity columns are unchanged. Lines are
    deduplicated by key first, so only the latest ones are parsed.
    """
    corrections_df = materialize(
        keyed_lines(filter_files_by_kind(files_df, TRANSACTION), lines_df),
        "keyed-lines",
    )
    with store.draft() as draft:
        merge_latest(draft, corrections_df, CORRECTIONS_TABLE, _parse_corrections)
        draft.publish()


def _parse_corrections(winners: DataFrame) -> DataFrame:
    return with_relative_time(parse_valid_lines(winners, TRANSACTION, SPLIT))


def append_new_transactions(
    store: Store, files_df: DataFrame, lines_df: DataFrame
) -> None:
    """Insert each new payment once, using its earliest line. Existing files are not rewritten.

    Each payment is joined to its last identity record in the same delivery. ``appended_lines``
    records the source ``line_id`` and ``identity_line_id`` of each inserted row.
    """
    delivered_df = materialize(keyed_lines(files_df, lines_df), "keyed-lines")
    payments_df = filter_valid_lines(delivered_df, TRANSACTION)
    delivery_keys = ["delivery_id", *PAYMENT_KEY]
    identity_df = deduplicate_by_key(
        filter_valid_lines(delivered_df, IDENTITY), delivery_keys, desc("line_id")
    )
    with store.draft() as draft:
        target_df = draft.read(TABLE)
        existing_df = find_rows_by_keys(
            target_df, payments_df.select(*PAYMENT_KEY), ranged_by=KEY
        )
        new_payments_df = payments_df.join(existing_df, list(PAYMENT_KEY), "left_anti")
        earliest_df = materialize(
            deduplicate_by_key(new_payments_df, PAYMENT_KEY, *PRECEDENCE), "first-lines"
        )
        inserts_df = build_warehouse_rows(
            parse_valid_lines(earliest_df, TRANSACTION, "delivery_id", SPLIT),
            parse_valid_lines(identity_df, IDENTITY, "delivery_id", SPLIT),
            scope=["delivery_id"],
            plan=collect_key_stats(earliest_df).plan,
        )
        draft.append(TABLE, inserts_df.drop("delivery_id"))
        identity_ids_df = identity_df.select(
            *delivery_keys, col("line_id").alias("identity_line_id")
        )
        lineage_df = earliest_df.join(identity_ids_df, delivery_keys, "left")
        draft.append(
            APPENDED_LINES_TABLE,
            lineage_df.select(*PAYMENT_KEY, "line_id", "identity_line_id"),
        )
        draft.publish()
