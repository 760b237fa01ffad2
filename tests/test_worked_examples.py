"""Tests that compare reports on a small transaction dataset with hand-calculated results."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from paykiln.layout import AMOUNT, CARD, KEY, LABEL, OFFSET, PRODUCT
from paykiln.plans import deliveries, profiling, reports, warehouse
from tests.building import DeliveryBuilder, write_sources
from tests.comparing import assert_rows_equal

SECONDS_PER_DAY = 86_400
COLUMNS = KEY, OFFSET, CARD, AMOUNT, PRODUCT, "C3", "D1", LABEL

# Key 2 is duplicated, 2 and 3 share a timestamp, 4 is exactly a day later, and 1 is in both splits.
TRAIN = [
    (1, 0, 7, 10.0, "A", 230, 1, 0),
    (2, 1, 7, 20.0, "A", None, 2, 1),
    (2, 1, 7, 20.0, "A", None, 2, 1),
    (3, 1, 7, None, "A", None, None, 0),
    (4, SECONDS_PER_DAY + 1, 7, 40.0, "A", None, None, 0),
    (5, 7 * SECONDS_PER_DAY, None, 5.0, None, 1, None, 1),
    (6, None, 7, 70.0, "a", None, None, None),
]
TEST = [
    (1, 31 * SECONDS_PER_DAY - 1, 7, None, "A", 0, -1, None),
    (8, 31 * SECONDS_PER_DAY, 7, None, "B", 0, 2, None),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    builder = DeliveryBuilder()
    train, test = ([dict(zip(COLUMNS, row)) for row in rows] for rows in (TRAIN, TEST))
    builder.add(
        "train", "transaction", [train[0], train[1] | {AMOUNT: 21, LABEL: 0}], hour=2
    )
    builder.add(
        "train", "transaction", [train[0] | {AMOUNT: 11}, {KEY: 99}], delivery=2, hour=1
    )
    builder.write(data_dir)
    phone = {KEY: 2, "DeviceType": "mobile", "DeviceInfo": "Slate"}
    identities = [
        phone,
        phone,
        phone | {"DeviceInfo": "slate"},
        {KEY: 3},
        {KEY: 8, "DeviceInfo": "X"},
    ]
    return write_sources(
        data_dir,
        train_transaction=train,
        test_transaction=test,
        train_identity=identities,
    )


def filter_by_column_names(df, *column_names: str):
    return df.where(col("column_name").isin(*column_names)).drop("source_kind")


def test_recent_activity_uses_inclusive_one_day_lookback_and_excludes_ties(spark, data):
    assert_rows_equal(
        reports.card_recent_activity(spark, data),
        [
            ("train", 1, None, 0, None),
            ("train", 2, 1, 1, 10.0),
            ("train", 3, 1, 1, 10.0),
            ("train", 4, SECONDS_PER_DAY, 2, 20.0),
            ("train", 5, None, None, None),
            ("train", 6, None, None, None),
            ("test", 1, None, 0, None),
            ("test", 8, 1, 1, None),
        ],
    )


def test_card_summary_deduplicates_and_interpolates_median(spark, data):
    expected = [(7, 5, 2, 4, 140.0, 30.0, 2, 0.25), (None, 1, 0, 1, 5.0, 5.0, 0, 1.0)]
    assert_rows_equal(reports.card_activity_summary(spark, data), expected)


def test_equal_amounts_share_a_decile(spark, data):
    assert_rows_equal(
        reports.fraud_rate_by_amount_decile(spark, data),
        [
            ("A", 1, 10.0, 10.0, 1, 0, 0.0),
            ("A", 3, 20.0, 20.0, 2, 2, 1.0),
            ("A", 8, 40.0, 40.0, 1, 0, 0.0),
            (None, 1, 5.0, 5.0, 1, 1, 1.0),
        ],
    )


def test_cube_fans_out_duplicate_keys_and_distinguishes_nulls_from_subtotals(
    spark, data
):
    assert_rows_equal(
        reports.identity_fraud_cube(spark, data).where("rolled_up IN (0, 6, 7)"),
        [
            (0, "A", False, None, 2, 0, 0.0, 0.0),
            (0, "A", True, "mobile", 6, 6, 1.0, 120.0),
            (0, "A", True, None, 1, 0, 0.0, 0.0),
            (0, None, False, None, 1, 1, 1.0, 5.0),
            (6, None, None, "mobile", 6, 6, 1.0, 120.0),
            (6, None, None, None, 4, 1, 0.25, 5.0),
            (7, None, None, None, 10, 7, 0.7, 125.0),
        ],
    )


def test_label_becomes_available_after_exactly_31_days(spark, data):
    history_df = reports.known_fraud_history(spark, data).select(
        KEY, "card_known", "card_rate"
    )
    no_history_rows = [(key, 0, None) for key in (1, 1, 2, 3, 4)]
    assert_rows_equal(
        history_df, [*no_history_rows, (5, None, None), (6, None, None), (8, 3, 1 / 3)]
    )


def test_join_key_audit_reports_duplicate_orphan_and_cross_split_keys(spark, data):
    assert_rows_equal(
        warehouse.join_key_audit(spark, data),
        [
            ("train", 1, 1, 0, 0, True),
            ("test", 1, 1, 0, 0, True),
            ("train", 2, 2, 3, 2, False),
            ("train", 8, 0, 1, 1, True),
        ],
    )


def test_reconciliation_reports_join_fan_out_and_dropped_values(spark, data):
    assert_rows_equal(
        filter_by_column_names(
            warehouse.warehouse_reconciliation(spark, data), KEY, "DeviceInfo"
        ),
        [
            ("train", KEY, 7, 11, 4),
            ("train", KEY, 5, 7, 2),
            ("train", "DeviceInfo", 4, 6, 2),
            ("test", KEY, 2, 2, 0),
            ("test", KEY, 0, 0, 0),
            ("test", "DeviceInfo", 0, 0, 0),
        ],
    )


def test_summary_reports_size_on_disk_and_views_refresh_after_rebuild(
    spark, data, store
):
    summary_df = warehouse.table_summary(spark, data, store.root)
    size_bytes = sum(
        file.stat().st_size for file in Path(store.root).rglob("*.parquet")
    )
    assert_rows_equal(summary_df, [(13, 438, size_bytes, size_bytes / 1e9)])

    count_sql = "SELECT (SELECT count(*) FROM txn), (SELECT count(*) FROM t), count(*) FROM ident"
    warehouse.warehouse_sql_views(spark, data, store.root)
    store.replace("txn", spark.range(3))
    assert tuple(spark.sql(count_sql).first()) == (13, 9, 5)
    warehouse.warehouse_sql_views(spark, data, store.root)
    assert tuple(spark.sql(count_sql).first()) == (3, 9, 5)


def test_numeric_drift_is_max_distance_between_empirical_cdfs(spark, data):
    assert_rows_equal(
        filter_by_column_names(
            profiling.split_numeric_drift(spark, data), "C3", "D1", AMOUNT
        ),
        [("C3", 5 / 7, 0.0, 1.0), ("D1", 4 / 7, 0.0, 0.5), (AMOUNT, 1 / 7, 1.0, None)],
    )


def test_category_shift_uses_exact_string_matching(spark, data):
    assert_rows_equal(
        filter_by_column_names(
            profiling.split_category_shift(spark, data), PRODUCT, "DeviceInfo"
        ),
        [(PRODUCT, 2, 2, 1, 1, 0.5), ("DeviceInfo", 3, 0, 0, 0, None)],
    )


def test_column_groups_are_ranked_by_size_then_first_column(spark, data):
    groups_df = profiling.columns_by_type(spark, data).where(
        "source_kind = 'transaction'"
    )
    assert_rows_equal(
        groups_df.drop("source_kind"),
        [
            ("ALL_NULL", 1, 373, "card2, card3, card5, addr1, addr2, dist1 ..."),
            ("UTINYINT", 2, 5, "TransactionID, isFraud, TransactionAmt, card1, C3"),
            ("INTEGER", 3, 1, "TransactionDT"),
            ("SMALLINT", 4, 1, "D1"),
        ],
    )


def test_negative_value_does_not_fit_unsigned_type_inferred_from_train(spark, data):
    assert_rows_equal(
        filter_by_column_names(
            profiling.type_fit_across_splits(spark, data), "D1", AMOUNT
        ),
        [
            ("D1", "UTINYINT", "SMALLINT", "SMALLINT", 1),
            (AMOUNT, "UTINYINT", "ALL_NULL", "UTINYINT", 0),
        ],
    )


def test_headroom_reports_fraction_used_of_nearest_type_bound(spark, data):
    assert_rows_equal(
        filter_by_column_names(
            profiling.declared_type_headroom(spark, data), "C3", "D1", CARD
        ),
        [
            ("C3", "UTINYINT", "UTINYINT", 230 / 255, "tight"),
            ("D1", "SMALLINT", "SMALLINT", 2 / 32_767, "fits"),
            (CARD, "SMALLINT", "UTINYINT", 7 / 32_767, "oversized"),
        ],
    )


def test_weekly_null_rate_is_compared_with_previous_non_empty_week(spark, data):
    assert_rows_equal(
        filter_by_column_names(
            profiling.weekly_null_shifts(spark, data), "C3", "D1", CARD
        ),
        [("C3", 1, 0.8, 0.0), ("D1", 4, 1.0, 0.0), (CARD, 1, 0.0, 1.0)],
    )


def test_resent_transaction_is_compared_with_latest_line_by_arrival_time(spark, data):
    assert_rows_equal(
        deliveries.resent_transaction_changes(spark, data),
        [
            ("train", 1, 1, "", 10.0, 10.0, 0, 0),
            ("train", 2, 2, "isFraud,TransactionAmt", 20.0, 21.0, 1, 0),
        ],
    )
