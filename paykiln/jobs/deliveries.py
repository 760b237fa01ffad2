"""Load delivered CSV files with line-level, file-level or delivery-level validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from paykiln.layout import IDENTITY, KIND, KINDS, SPLIT
from paykiln.operators.assemble import build_warehouse_rows
from paykiln.operators.gates import delivery_verdicts
from paykiln.operators.lines import (
    validate_lines,
    build_load_audit,
    filter_files_by_kind,
    refused_files,
    get_rejected_lines,
    merge_load_audits,
    parse_valid_lines,
    filter_unprocessed_lines,
)
from paykiln.session import cached, map_concurrently
from paykiln.storage.store import Draft, Store

QUARANTINE_TABLE = "quarantine"
LEDGER_TABLE = "ledger"
REJECTED_FILES_TABLE = "refused_files"
VALIDATION_RESULTS_TABLE = "verdicts"
DELIVERED_TXN_TABLE = "delivered_txn"

_LINEAGE_COLUMNS = ("line_id", "file_id", SPLIT)


def append_lines(draft: Draft, files_df: DataFrame, lines_df: DataFrame) -> None:
    """Append valid lines to ``transaction`` and ``identity``, and the rest to ``quarantine``.

    ``ledger`` records line counts per file. All four tables share a draft, so they stay consistent.
    """
    with cached(validate_lines(files_df, lines_df)) as validated_df:
        audit_df = build_load_audit(validated_df)
        if draft.has(LEDGER_TABLE):
            audit_df = merge_load_audits(draft.read(LEDGER_TABLE).unionByName(audit_df))
        draft.replace(LEDGER_TABLE, audit_df)
        rows_by_table = {
            kind: parse_valid_lines(validated_df, kind, *_LINEAGE_COLUMNS)
            for kind in KINDS
        }
        rows_by_table[QUARANTINE_TABLE] = get_rejected_lines(validated_df)
        map_concurrently(
            draft.spark, lambda item: draft.append(*item), rows_by_table.items()
        )


def load_lines(store: Store, files_df: DataFrame, lines_df: DataFrame) -> None:
    """Incrementally load unprocessed lines. Invalid lines do not block valid ones."""
    with store.draft() as draft:
        if draft.has(LEDGER_TABLE):
            lines_df = filter_unprocessed_lines(
                lines_df, *map(draft.read, (*KINDS, QUARANTINE_TABLE))
            )
        append_lines(draft, files_df, lines_df)
        draft.publish()


def load_identity_files(store: Store, files_df: DataFrame, lines_df: DataFrame) -> None:
    """Publish the typed rows of all fully valid identity files as ``identity``.

    Each file is all-or-nothing. ``refused_files`` lists rejected files with their first error.
    """
    files_df = filter_files_by_kind(files_df, IDENTITY)
    validated_df = validate_lines(files_df, lines_df).where(col(KIND) == IDENTITY)
    with store.draft() as draft, cached(validated_df):
        rejected_files_df = draft.replace(
            REJECTED_FILES_TABLE, refused_files(files_df, validated_df)
        )
        accepted_df = validated_df.join(
            rejected_files_df.select("file_id"), "file_id", "left_anti"
        )
        draft.replace(
            IDENTITY, parse_valid_lines(accepted_df, IDENTITY, *_LINEAGE_COLUMNS)
        )
        draft.publish()


def build_deliveries(store: Store, files_df: DataFrame, lines_df: DataFrame) -> None:
    """Validate each delivery as an independent build and publish the rows of those that pass.

    ``delivered_txn`` is partitioned by ``delivery_id``. A valid delivery overwrites only its own
    partition; a rejected one changes nothing. ``verdicts`` holds this run's validation results.
    """
    with store.draft() as draft, cached(
        validate_lines(files_df, lines_df)
    ) as validated_df:
        results_df = draft.replace(
            VALIDATION_RESULTS_TABLE, delivery_verdicts(files_df, validated_df)
        )
        accepted_df = validated_df.join(
            results_df.where("verdict = 'ok'"), "delivery_id", "left_semi"
        )
        transactions_df, identity_df = (
            parse_valid_lines(accepted_df, kind, "delivery_id", SPLIT) for kind in KINDS
        )
        warehouse_df = build_warehouse_rows(
            transactions_df, identity_df, scope=["delivery_id"]
        )
        draft.replace_partitions(DELIVERED_TXN_TABLE, "delivery_id", warehouse_df)
        draft.publish()
