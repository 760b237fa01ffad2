"""Exactly-once publishing of streaming micro-batches to a store."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paykiln.session import is_local, temporary_defaults
from paykiln.storage.folders import Folder
from paykiln.storage.store import Draft, Store

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, object]

# Process all available data, then stop. Use ``{"processingTime": "1 minute"}`` to keep running.
UNTIL_CAUGHT_UP: Trigger = {"availableNow": True}

# Every batch adds a directory to its tables, so small files are compacted at this interval.
BATCHES_PER_COMPACTION = 50

_CHECKPOINT = "_checkpoint"

# Keep per-payment state on disk in RocksDB, and checkpoint only each batch's changes.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def publish_batches(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[Draft, DataFrame], object],
    trigger: Trigger,
    output_mode: str = "append",
    state_per_payment: bool = False,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to a draft of ``store`` and publishes it.

    The batch ID is committed with the data, which makes writes idempotent if Spark replays the last
    batch after a restart. The query's checkpoint is kept in the store, so starting the same job on
    the same store resumes it.
    """
    folder = Folder(store.spark, store.root)
    if store.current().manifest.last_batch >= 0 and not folder.exists(_CHECKPOINT):
        # Batch IDs would restart at 0, so new batches would be skipped as already published.
        raise FileNotFoundError(
            f"{folder.locate(_CHECKPOINT)} is gone; start on a new store"
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.draft() as draft, _enable_adaptive_execution(batch_df.sparkSession):
            if batch_id <= draft.manifest.last_batch:
                # Stateful operators only commit their state when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            draft.manifest.last_batch = batch_id
            apply_batch(draft, batch_df)
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                for table in draft.manifest.paths:
                    draft.compact(table)
            draft.publish()

    writer = (
        stream_df.writeStream.foreachBatch(publish_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", folder.locate(_CHECKPOINT))
        .trigger(**trigger)
    )
    settings = dict(_STATE_ON_DISK) if state_per_payment else {}
    if is_local(store.spark):
        # Each shuffle partition has its own state files, so avoid Spark's default of 200 locally.
        settings["spark.sql.shuffle.partitions"] = str(
            store.spark.sparkContext.defaultParallelism
        )
    with temporary_defaults(store.spark, settings):
        return writer.start()


@contextmanager
def _enable_adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE, which stateful streams disable but per-batch processing needs."""
    conf_key = "spark.sql.adaptive.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
