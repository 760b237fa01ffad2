"""Streaming detection of bursts of closely spaced payments with the same card code.

A late payment can extend a burst or merge two bursts at any time. A session window without a
watermark would re-emit every session in each batch, so payment runs are persisted in the store
instead. Each batch upserts the runs it affects, rewriting only the files that contain them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.streaming import StreamingQuery

from paykiln.layout import AMOUNT, CARD, OFFSET, PAYMENT_KEY
from paykiln.operators.cards import (
    SPLIT_CARD_KEYS,
    merge_runs_by_burst,
    assign_burst_ids,
    aggregate_runs,
)
from paykiln.session import cached
from paykiln.storage.store import Draft, Store, Version
from paykiln.storage.updates import upsert_rows
from paykiln.streaming.copies import deduplicate_transactions
from paykiln.streaming.publishing import UNTIL_CAUGHT_UP, Trigger, publish_batches

RUNS_TABLE = "runs"

MAX_GAP_SECONDS = 600
MIN_BURST_SIZE = 3


def start_burst_detection(
    store: Store,
    transactions_df: DataFrame,
    max_gap: int = MAX_GAP_SECONDS,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Sessionize a split-tagged stream into stored runs, read by :func:`get_current_bursts`."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        with cached(aggregate_runs(batch_df, max_gap)) as new_runs_df:
            runs_df = new_runs_df.withColumn("is_new", lit(True))
            if not draft.has(RUNS_TABLE):
                draft.replace(
                    RUNS_TABLE, merge_runs_by_burst(assign_burst_ids(runs_df, max_gap))
                )
                return
            stored_df = _read_adjacent_runs(draft, new_runs_df, max_gap).withColumn(
                "is_new", lit(False)
            )
            with cached(
                _filter_affected_runs(
                    assign_burst_ids(runs_df.unionByName(stored_df), max_gap)
                )
            ) as affected_df:
                stale_keys_df = affected_df.where("NOT is_new").select(
                    *SPLIT_CARD_KEYS, "first_offset"
                )
                upsert_rows(
                    draft,
                    RUNS_TABLE,
                    stale_keys_df,
                    merge_runs_by_burst(affected_df),
                    ranged_by="first_offset",
                )

    valid_df = transactions_df.select(*PAYMENT_KEY, CARD, OFFSET, AMOUNT).dropna(
        subset=[CARD, OFFSET]
    )
    payments_df = deduplicate_transactions(valid_df)
    return publish_batches(
        payments_df, store, apply_batch, trigger, state_per_payment=True
    )


def get_current_bursts(version: Version, min_size: int = MIN_BURST_SIZE) -> DataFrame:
    """Return runs with at least ``min_size`` payments. Shorter runs stay stored as they may grow."""
    return version.read(RUNS_TABLE).where(col("txn_count") >= min_size)


def _read_adjacent_runs(
    version: Version, new_runs_df: DataFrame, max_gap: int
) -> DataFrame:
    """Read stored runs that could merge with new ones, pruning files by the batch's time range."""
    bound_exprs = (
        (F.min("first_offset") - max_gap).alias("earliest"),
        (F.max("last_offset") + max_gap).alias("latest"),
    )
    first_offset = col("first_offset")
    last_offset = col("last_offset")
    earliest, latest = new_runs_df.agg(*bound_exprs).first()
    return (
        version.read(RUNS_TABLE)
        .where((last_offset >= lit(earliest)) & (first_offset <= lit(latest)))
        .join(
            new_runs_df.groupBy(*SPLIT_CARD_KEYS).agg(*bound_exprs),
            list(SPLIT_CARD_KEYS),
        )
        .where((last_offset >= col("earliest")) & (first_offset <= col("latest")))
        .select(new_runs_df.columns)
    )


def _filter_affected_runs(runs_df: DataFrame) -> DataFrame:
    """Keep the runs whose burst contains at least one new run."""
    has_new_run = bool_or("is_new").over(Window.partitionBy(*SPLIT_CARD_KEYS, "burst"))
    return runs_df.withColumn("touched", has_new_run).where("touched")
