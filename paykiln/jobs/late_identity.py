"""Merge late-arriving identity records into the stored transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from paykiln.jobs.merges import PRECEDENCE, merge_latest
from paykiln.layout import IDENTITY, IDENTITY_ATTRIBUTES, MATCHED, PAYMENT_KEY, SPLIT
from paykiln.operators.lines import (
    validate_lines,
    filter_files_by_kind,
    parse_valid_lines,
)
from paykiln.storage.scratch import materialize
from paykiln.storage.store import Store

APPLIED_IDENTITY_TABLE = "applied_identity"
UNMATCHED_IDENTITY_TABLE = "unmatched_identity"


def parse_late_identity_records(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Parse valid lines of delivered identity files into typed records with precedence columns."""
    validated_df = validate_lines(filter_files_by_kind(files_df, IDENTITY), lines_df)
    return parse_valid_lines(validated_df, IDENTITY, SPLIT, *PRECEDENCE)


def merge_late_identity(store: Store, identity_df: DataFrame) -> None:
    """Overwrite the identity columns of matching rows with the latest record for each payment.

    Only the ``txn`` files containing those rows are rewritten. Records with no matching
    transaction are not applied and are saved to ``unmatched_identity``.
    """
    with store.draft() as draft:
        unmatched_df = merge_latest(
            draft,
            materialize(identity_df, "late-identity"),
            APPLIED_IDENTITY_TABLE,
            _select_identity_updates,
        )
        if draft.has(UNMATCHED_IDENTITY_TABLE):
            existing_ids_df = draft.read(UNMATCHED_IDENTITY_TABLE).select("line_id")
            unmatched_df = unmatched_df.join(
                existing_ids_df, "line_id", "left_anti"
            ).select(unmatched_df.columns)
        draft.append(UNMATCHED_IDENTITY_TABLE, unmatched_df)
        draft.publish()


def _select_identity_updates(winners: DataFrame) -> DataFrame:
    return winners.select(*PAYMENT_KEY, lit(True).alias(MATCHED), *IDENTITY_ATTRIBUTES)
