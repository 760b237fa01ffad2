"""Streaming ingestion and deduplication jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paykiln.jobs.deliveries import append_lines
from paykiln.session import ensure_min_partitions
from paykiln.storage.store import Store
from paykiln.streaming.copies import deduplicate_transactions
from paykiln.streaming.publishing import UNTIL_CAUGHT_UP, Trigger, publish_batches

PAYMENTS_TABLE = "payments"


def start_line_ingest(
    store: Store,
    files_df: DataFrame,
    lines_df: DataFrame,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Validate streaming CSV lines against the static ``files_df``, and load or quarantine each."""
    return publish_batches(
        lines_df,
        store,
        lambda draft, batch_df: append_lines(
            draft, files_df, ensure_min_partitions(batch_df)
        ),
        trigger,
    )


def start_deduplication(
    store: Store, transactions_df: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Deduplicate split-tagged transactions and append them to ``payments`` with all columns."""
    return publish_batches(
        deduplicate_transactions(transactions_df),
        store,
        lambda draft, batch_df: draft.append(PAYMENTS_TABLE, batch_df),
        trigger,
        state_per_payment=True,
    )
