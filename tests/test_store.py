from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from paykiln.errors import PublishConflict
from paykiln.storage.scratch import materialize_bucketed, new_scratch_path
from tests.comparing import assert_rows_equal, get_physical_plan


def list_data_files(store) -> set[Path]:
    return set(Path(store.root).rglob("*.parquet"))


def test_replace_is_atomic_and_existing_readers_keep_their_snapshot(spark, store):
    snapshot_df = store.replace("numbers", spark.range(3))
    for row_count in range(4, 9):
        store.replace("numbers", spark.range(row_count, numPartitions=1))
        assert store.read("numbers").count() == row_count
    assert snapshot_df.count() == 3


def test_failed_write_preserves_table_and_leaves_no_orphan_files(spark, store):
    store.replace("numbers", spark.range(3))
    original_files = list_data_files(store)
    failing_df = spark.range(1000, numPartitions=1).where(
        assert_true(col("id") < 999).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        store.replace("numbers", failing_df)
    assert store.read("numbers").count() == 3
    assert list_data_files(store) == original_files


def test_reads_ignore_orphan_files_from_crashed_writer(spark, store, monkeypatch):
    with monkeypatch.context() as patch, store.draft() as draft:
        patch.setattr(draft, "discard", lambda: None)
        draft.append("numbers", spark.range(100))
    with store.draft() as draft:
        draft.append("numbers", spark.range(2))
        draft.publish()
    assert store.read("numbers").count() == 2


def test_tables_and_documents_are_published_atomically(spark, store):
    with store.draft() as draft:
        draft.append("a", spark.range(1))
        draft.append("empty", spark.range(0))
        draft.put_document("note", {"text": "caf\u00e9"})
        with pytest.raises(FileNotFoundError):
            store.read("a")
        draft.publish()
    version = store.current()
    assert (version.read("a").count(), version.read("empty").count()) == (1, 0)
    assert version.document("note") == {"text": "caf\u00e9"}


def test_stored_bytes_equals_total_data_file_size(spark, store):
    store.replace("numbers", spark.range(1000))
    file_sizes = [path.stat().st_size for path in list_data_files(store)]
    assert store.current().stored_bytes("numbers") == sum(file_sizes)


def test_unused_folders_lists_only_paths_unreferenced_by_latest_version(spark, store):
    store.replace("numbers", spark.range(1))
    superseded_dirs = {str(path.parent) for path in list_data_files(store)}
    store.replace("other", spark.range(1))
    store.replace("numbers", spark.range(2))
    assert set(store.unused_folders()) == superseded_dirs


def test_concurrent_write_raises_publish_conflict(spark, store):
    with store.draft() as stale_draft:
        stale_draft.replace("numbers", spark.range(1))
        store.replace("numbers", spark.range(2))
        with pytest.raises(PublishConflict):
            stale_draft.publish()
    assert store.read("numbers").count() == 2


def test_replace_partitions_overwrites_only_partitions_in_input(spark, store):
    for rows in ([], [("old", 1), ("old", 2)], [("new", 2), ("new", 3)], []):
        with store.draft() as draft:
            draft.replace_partitions(
                "t", "part", spark.createDataFrame(rows, "text string, part long")
            )
            draft.publish()
    assert store.read("t").dtypes == [("text", "string"), ("part", "bigint")]
    assert_rows_equal(store.read("t"), [("old", 1), ("new", 2), ("new", 3)])

    store.replace("t", store.read("t"))
    with store.draft() as draft:
        draft.replace_partitions(
            "t", "part", spark.sql("SELECT 'newest' AS text, 3L AS part")
        )
        draft.publish()
    assert_rows_equal(store.read("t"), [("old", 1), ("new", 2), ("newest", 3)])


def test_bucketed_table_joins_without_shuffle_and_leaves_catalog_unchanged(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_tables = spark.sql("SHOW TABLES").collect()
    bucketed_df = materialize_bucketed(spark.range(20), "numbers", "id", 5)
    joined_df = bucketed_df.join(spark.range(15, 30).repartition(5, "id"), "id")
    assert get_physical_plan(joined_df).count("Exchange") == 1
    assert_rows_equal(joined_df, [(key,) for key in range(15, 20)])
    assert spark.sql("SHOW TABLES").collect() == original_tables


def fake_cluster_session(checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", applicationId="1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_path_uses_cluster_checkpoint_dir():
    assert new_scratch_path(fake_cluster_session("hdfs:///shared"), "x").startswith(
        "hdfs:///shared/"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_cluster_session(None), "x")
