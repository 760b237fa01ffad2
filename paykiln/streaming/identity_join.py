"""Stream-stream left join of transactions and identity records, which may arrive in either order.

A stream-stream outer join requires a watermark, but identity records have no event time. Instead,
every transaction is emitted as unmatched on arrival, an inner join with unbounded state emits the
matches, and each batch replaces the unmatched rows that it has matches for.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from paykiln.layout import KEY, MATCHED, PAYMENT_KEY
from paykiln.operators.joins import left_enrich
from paykiln.session import cached
from paykiln.storage.store import Draft, Store
from paykiln.storage.updates import find_files_with_keys
from paykiln.streaming.copies import collapse_duplicates, expand_duplicates
from paykiln.streaming.publishing import UNTIL_CAUGHT_UP, Trigger, publish_batches

JOINED_TABLE = "joined"


def start_identity_join(
    store: Store,
    transactions_df: DataFrame,
    identity_df: DataFrame,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Maintain the left join of two split-tagged streams in the store's ``joined`` table."""
    collapsed_txns_df = collapse_duplicates(transactions_df, PAYMENT_KEY, "copies")
    collapsed_identity_df = collapse_duplicates(
        identity_df, identity_df.columns, "records"
    )
    # All matches for a key land in one partition, so repartition before expanding to limit skew.
    num_partitions = store.spark.sparkContext.defaultParallelism
    joined_df = collapsed_txns_df.join(
        collapsed_identity_df, list(PAYMENT_KEY)
    ).repartition(num_partitions)
    matched_df = expand_duplicates(expand_duplicates(joined_df, "copies"), "records")
    candidates_df = transactions_df.withColumn(MATCHED, lit(False)).unionByName(
        matched_df.withColumn(MATCHED, lit(True)), allowMissingColumns=True
    )
    return publish_batches(
        candidates_df, store, _apply_batch, trigger, state_per_payment=True
    )


def _apply_batch(draft: Draft, offers: DataFrame) -> None:
    """Upsert a batch, rewriting only the files with unmatched rows that now have a match."""
    with cached(offers):
        matched_keys_df = offers.where(col(MATCHED)).select(*PAYMENT_KEY).distinct()

        def drop_superseded_rows(df: DataFrame) -> DataFrame:
            flagged_df = left_enrich(df, matched_keys_df, PAYMENT_KEY, "has_match")
            return flagged_df.where(col(MATCHED) | ~col("has_match")).drop("has_match")

        if draft.has(JOINED_TABLE):
            unmatched_df = draft.read(JOINED_TABLE).where(~col(MATCHED))
            affected_files = find_files_with_keys(
                unmatched_df, matched_keys_df, ranged_by=KEY
            )
            combined_df = draft.read_files(JOINED_TABLE, affected_files).unionByName(
                offers
            )
            draft.replace_files(
                JOINED_TABLE, affected_files, drop_superseded_rows(combined_df)
            )
        else:
            draft.replace(JOINED_TABLE, drop_superseded_rows(offers))
