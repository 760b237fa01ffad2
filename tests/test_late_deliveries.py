"""Test how late-arriving deliveries update the warehouse and its transaction history."""

from datetime import UTC, datetime, timedelta

import pytest

from paykiln.jobs import history
from paykiln.layout import AMOUNT, KEY
from paykiln.sources.tables import SourceTables
from tests.building import DeliveryBuilder, write_sources
from tests.comparing import assert_rows_equal, collect_rows


def timestamp_at_hour(hour: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hour)


def test_late_arriving_change_turns_duplicate_into_new_version(spark, store, tmp_path):
    data_dir = write_sources(
        tmp_path / "data", train_transaction=[{KEY: 1, AMOUNT: 10.0}] * 2
    )
    history.initialize_history(store, SourceTables(spark, data_dir).transactions())
    builder = DeliveryBuilder()
    builder.add(
        "train", "transaction", [{KEY: 1, AMOUNT: 99}, {KEY: 1, AMOUNT: "1e1"}], hour=4
    )
    builder.add(
        "train",
        "transaction",
        [{KEY: 1, AMOUNT: 10, "V9": 1}, {KEY: 2}],
        delivery=2,
        hour=2,
    )
    files_df, lines_df = builder.frames(spark)

    def update_and_collect_versions(batch_df):
        history.update_history(store, files_df, batch_df)
        columns = KEY, "version_no", "line_id", "valid_from", "valid_to"
        return sorted(collect_rows(store.read(history.VERSIONS_TABLE).select(*columns)))

    assert update_and_collect_versions(lines_df.where("file_id = 1")) == [
        (1, 1, None, None, None)
    ]
    assert update_and_collect_versions(lines_df) == [
        (1, 1, None, None, timestamp_at_hour(2)),
        (1, 2, 3, timestamp_at_hour(2), timestamp_at_hour(4)),
        (1, 3, 2, timestamp_at_hour(4), None),
        (2, 1, 4, timestamp_at_hour(2), None),
    ]
    for as_of_hour, expected in ((1.9, [(1, None)]), (2, [(1, 1), (2, None)])):
        assert_rows_equal(
            history.get_transactions_as_of(
                store.current(), timestamp_at_hour(as_of_hour)
            ).select(KEY, "V9"),
            expected,
        )


def test_append_rejects_mismatched_column_types(spark, store):
    store.replace("numbers", spark.range(1))
    with store.draft() as draft, pytest.raises(ValueError, match="differ in id"):
        draft.append("numbers", spark.sql("SELECT 1 AS id"))
