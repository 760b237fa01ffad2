"""Test that streaming jobs produce exact results despite late, out-of-order data and failures."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paykiln.plans import streams, streams_sql
from paykiln.sources.tables import SourceStreams
from paykiln.storage.store import Draft
from paykiln.streaming import monitors, publishing
from paykiln.streaming.copies import collapse_duplicates
from tests.building import write_part_file, write_sources
from tests.comparing import (
    SMALL_PARTITION_SETTINGS,
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
)

TRANSACTION_TABLES = ("train_transaction", "test_transaction")
IDENTITY_TABLES = ("train_identity", "test_identity")

# Tables that each job reads as streaming sources; all others are static.
STREAMED_TABLES_BY_JOB = {
    "stream_csv_ingest": ("delivery_lines",),
    "stream_repeat_filter": TRANSACTION_TABLES,
    "stream_identity_join": TRANSACTION_TABLES + IDENTITY_TABLES,
    "stream_hourly_fraud_counts": TRANSACTION_TABLES,
    "stream_type_widening": TRANSACTION_TABLES,
    "stream_daily_gates": TRANSACTION_TABLES,
    "stream_card_bursts": TRANSACTION_TABLES,
}


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


def run_with_publish_failure(monkeypatch, run_job, after_publishing: bool) -> None:
    """Run a job, injecting a failure just before or after its next micro-batch is published."""
    original_publish = Draft.publish

    def failing_publish(draft: Draft) -> None:
        if after_publishing:
            original_publish(draft)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(Draft, "publish", failing_publish)
        run_job()


@pytest.mark.parametrize("name", STREAMED_TABLES_BY_JOB)
def test_result_is_unaffected_by_out_of_order_data_and_restarts(
    spark, store, odd_dir, tmp_path, monkeypatch, name
):
    data_dir = tmp_path / "data"
    rng = np.random.default_rng(1)
    batches = [[], [], []]
    for path in sorted(Path(odd_dir).iterdir()):
        table = pq.read_table(path)
        index_chunks = np.array_split(
            rng.permutation(len(table)),
            3 if path.stem in STREAMED_TABLES_BY_JOB[name] else 1,
        )
        for batch, row_indices in zip(batches, index_chunks):
            batch.append((path.stem, table.take(row_indices)))

    def run_next_batch():
        for table_name, part in batches.pop(0):
            write_part_file(data_dir, table_name, part)
        return getattr(streams, name)(spark, str(data_dir), store.root)

    run_with_publish_failure(monkeypatch, run_next_batch, after_publishing=True)
    run_with_publish_failure(monkeypatch, run_next_batch, after_publishing=False)
    assert_matches_sql(run_next_batch(), getattr(streams_sql, name.upper()), odd_dir)
    assert store.current().manifest.last_batch == 2


def test_transaction_is_unmatched_until_identity_record_arrives(spark, store, tmp_path):
    def ingest_batch(**rows_by_table):
        streams.stream_identity_join(
            spark, write_sources(tmp_path / "data", **rows_by_table), store.root
        )
        return store.read("joined").select(
            "TransactionID", "has_identity", "DeviceType"
        )

    row = {"TransactionID": 1}
    assert_rows_equal(
        ingest_batch(train_transaction=[row], test_identity=[row]), [(1, False, None)]
    )
    assert_rows_equal(
        ingest_batch(train_identity=[row | {"DeviceType": "mobile"}]),
        [(1, True, "mobile")],
    )


def test_late_transaction_merges_two_existing_bursts(spark, store, tmp_path):
    def ingest_batch(*offsets: int):
        rows = [
            {"TransactionID": t, "TransactionDT": t, "card1": 7, "TransactionAmt": 1}
            for t in offsets
        ]
        data_dir = write_sources(tmp_path / "data", train_transaction=rows)
        return streams.stream_card_bursts(spark, data_dir, store.root).drop(
            "dataset_split", "card1"
        )

    assert_rows_equal(
        ingest_batch(0, 1, 600, 1800, 1801, 1802, 2403),
        [(0, 600, 3, 3.0), (1800, 1802, 3, 3.0)],
    )
    assert_rows_equal(ingest_batch(1200, 600), [(0, 1802, 7, 7.0)])
    assert_rows_equal(ingest_batch(1200), [(0, 1802, 7, 7.0)])


def test_each_type_widening_is_reported_once_and_small_files_are_compacted(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(publishing, "BATCHES_PER_COMPACTION", 3)
    for value in (5, 300, 6):
        data_dir = write_sources(
            tmp_path / "data", test_transaction=[{"TransactionID": 1, "C1": value}]
        )
        streams.stream_type_widening(spark, data_dir, store.root)
    changes_df = store.read("type_changes").where("column_name = 'C1'")
    assert_rows_equal(
        changes_df,
        [(0, "C1", "ALL_NULL", "UTINYINT"), (1, "C1", "UTINYINT", "SMALLINT")],
    )
    assert len(changes_df.inputFiles()) == 1


def test_resume_fails_when_store_has_batches_but_no_checkpoint(spark, store, odd_dir):
    with store.draft() as draft:
        draft.manifest.last_batch = 0
        draft.publish()
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        streams.stream_hourly_fraud_counts(spark, odd_dir, store.root)


def test_hot_key_duplicates_are_combined_map_side(spark):
    skewed_df = spark.range(90_000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key"
    )
    combined_rows = collect_rows(collapse_duplicates(skewed_df, ["key"], "copies"))
    hot_key_counts = [count for key, count in combined_rows if key is None]
    assert (sum(hot_key_counts), len(combined_rows) - len(hot_key_counts)) == (
        30_000,
        60_000,
    )
    assert len(hot_key_counts) <= 10


def test_type_monitor_persists_state_with_more_partitions_than_columns(
    spark, store, settings, tmp_path
):
    settings(SMALL_PARTITION_SETTINGS | {"spark.sql.shuffle.partitions": "8"})
    for value in (5, 300):
        rows = [{"TransactionID": 1, "C1": value}]
        source_streams = SourceStreams(
            spark, write_sources(tmp_path / "data", test_transaction=rows)
        )
        stream_df = source_streams.transactions("test").select("C1")
        monitors.start_type_monitor(store, stream_df).awaitTermination()
    assert_rows_equal(
        store.read(monitors.PROFILE_TABLE), [("C1", 2, 5.0, 300.0, "SMALLINT")]
    )
