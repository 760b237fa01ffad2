"""Tests for updating a subset of a stored table's rows without shuffling the rest."""

import pytest
from pyspark.sql.functions import col

from paykiln.jobs import merges
from paykiln.layout import AMOUNT, KEY
from paykiln.plans import warehouse
from paykiln.storage import updates
from tests.building import DeliveryBuilder, write_sources
from tests.comparing import assert_rows_equal


@pytest.fixture
def delivered_dir(tmp_path) -> str:
    """Write transactions 1, 2, 2 and 3, plus a correction and a late identity record for key 2."""
    builder = DeliveryBuilder()
    builder.add("train", "transaction", [{KEY: 2, AMOUNT: 7}])
    builder.add("train", "identity", [{KEY: 2, "id_01": 9}])
    builder.write(tmp_path)
    transactions = [{KEY: key, AMOUNT: 5} for key in (1, 2, 2, 3)]
    return write_sources(tmp_path, train_transaction=transactions)


@pytest.fixture
def joined_keys(monkeypatch) -> list[list[int]]:
    """Capture the keys of the stored rows passed to each shuffle join during a merge."""
    captured_keys = []
    left_enrich = merges.left_enrich

    def left_enrich_spy(df, *args, **kwargs):
        captured_keys.append([key for (key,) in df.select(KEY).collect()])
        return left_enrich(df, *args, **kwargs)

    monkeypatch.setattr(merges, "left_enrich", left_enrich_spy)
    return captured_keys


def test_merge_shuffles_only_updated_rows(spark, delivered_dir, joined_keys):
    merged_df = warehouse.transaction_correction_merge(spark, delivered_dir)
    expected = [(1, 5.0, None), (2, 7.0, 1), (2, 7.0, 1), (3, 5.0, None)]
    assert_rows_equal(merged_df.select(KEY, AMOUNT, "line_id"), expected)
    assert joined_keys[0] == [2, 2]


def test_updates_each_row_once_regardless_of_matches_per_file(
    spark, store, monkeypatch
):
    monkeypatch.setattr(updates, "KEYS_PER_JOB", 3)
    monkeypatch.setattr(updates, "KEYS_PER_FILE", 2)
    source_df = spark.range(0, 40, 1, 4).selectExpr("0 AS times", "nullif(id, 5) AS id")
    before_df = store.replace("numbers", source_df)
    target_ids = [0, 9, 10, 11, 20, 21, 22]
    batch_sizes = []

    def increment_matches(df):
        batch_sizes.append(df.count())
        return df.withColumn(
            "times", col("times") + col("id").isin(target_ids).cast("int")
        )

    keys_df = before_df.select("id").where(col("id").isin(target_ids))
    original_conf = spark.conf.getAll
    with store.draft() as draft:
        updates.update_rows(
            draft,
            "numbers",
            updates.find_rows_by_keys(before_df, keys_df, "id"),
            increment_matches,
        )
        draft.publish()
    after_df = store.read("numbers")
    assert_rows_equal(
        after_df, [(int(key in target_ids), key) for _, key in before_df.collect()]
    )
    assert batch_sizes == [10, 2, 2]
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1
    assert spark.conf.getAll == original_conf


def test_only_merged_rows_are_joined_to_delivery_lines(
    spark, delivered_dir, joined_keys
):
    merged_df = warehouse.late_identity_merge(spark, delivered_dir)
    expected = [(1, None, None), (2, 9, 2), (2, 9, 2), (3, None, None)]
    assert_rows_equal(merged_df.select(KEY, "id_01", "line_id"), expected)
    assert joined_keys[-1] == [2, 2]


def test_line_ids_are_preserved_after_another_merge_rewrites_rows(
    spark, delivered_dir, store
):
    first_df = warehouse.late_identity_merge(spark, delivered_dir, store.root)
    warehouse.transaction_correction_merge(spark, delivered_dir, store.root)
    rerun_df = warehouse.late_identity_merge(spark, delivered_dir, store.root)
    assert rerun_df.orderBy(KEY).collect() == first_df.orderBy(KEY).collect()
