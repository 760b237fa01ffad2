import pytest

from paykiln.functions.relative_time import day_index, hour_slot, week_index, week_slot
from paykiln.operators.timeline import (
    HoldoutConfig,
    compute_daily_trend,
    compute_split_time_spans,
)
from paykiln.plans.reports import time_holdout_split
from tests.building import write_sources
from tests.comparing import assert_rows_equal

PAYMENTS_SCHEMA = (
    "dataset_split string, TransactionDT bigint, isFraud bigint, TransactionAmt double"
)


def test_time_features_use_floor_division_across_int32_range(spark):
    boundaries = [0, 3600, 82_800, 86_400, 111_600, 604_800, -3600, -86_400, -604_800]
    offsets = [boundary + delta for boundary in boundaries for delta in (-1, 0, 1)] + [
        -(2**31),
        2**31 - 1,
    ]
    df = spark.createDataFrame(
        [(offset,) for offset in [*offsets, None]], "TransactionDT bigint"
    )
    features_df = df.select("*", hour_slot(), day_index(), week_slot(), week_index())
    expected = [
        (t, t // 3600 % 24, t // 86_400, t // 86_400 % 7, t // 604_800) for t in offsets
    ]
    assert_rows_equal(features_df, [*expected, (None,) * 5])


def test_split_gap_is_first_test_day_minus_last_train_day(spark):
    offsets = [
        ("train", 86_400),
        ("train", 15_811_131),
        ("test", 18_403_224),
        ("test", 34_214_345),
    ]
    spans_df = compute_split_time_spans(
        spark.createDataFrame([(*row, None, None) for row in offsets], PAYMENTS_SCHEMA)
    )
    day_ranges_df = spans_df.select(
        "dataset_split", "first_day", "last_day", "gap_days"
    )
    assert_rows_equal(day_ranges_df, [("train", 1, 182, None), ("test", 213, 395, 31)])


def test_time_spans_include_splits_without_offsets(spark):
    spans_df = compute_split_time_spans(
        spark.createDataFrame([("train", None, 0, 1.0)], PAYMENTS_SCHEMA)
    )
    assert_rows_equal(
        spans_df,
        [(split, None, None, None, None, 0, None) for split in ("train", "test")],
    )


def test_rolling_7_day_fraud_rate_covers_days_without_transactions(spark):
    df = spark.createDataFrame(
        [("train", 0, 1, 2.0), ("train", 8 * 86_400, 0, None)], PAYMENTS_SCHEMA
    )
    trend_df = compute_daily_trend(df).select(
        "day_index", "row_count", "amount_sum", "fraud_rate_7d"
    )
    gap_rows = [(day, 0, None, 1.0 if day < 7 else None) for day in range(1, 8)]
    assert_rows_equal(trend_df, [(0, 1, 2.0, 1.0), *gap_rows, (8, 1, None, 0.0)])


def test_holdout_folds_are_written_to_separate_tables_with_all_columns(
    spark, store, tmp_path
):
    boundaries = [123 * 86_400 - 1, 123 * 86_400, 153 * 86_400 - 1, 153 * 86_400, None]
    rows = [
        {"TransactionID": n, "TransactionDT": t, "isFraud": 0}
        for n, t in enumerate(boundaries)
    ]
    unlabelled_row = {"TransactionID": 9, "TransactionDT": 0}
    data_dir = write_sources(
        tmp_path / "data", train_transaction=[*rows, rows[0], unlabelled_row]
    )
    time_holdout_split(spark, data_dir, store.root)
    assert_rows_equal(store.read("fit").select("TransactionID"), [(0,), (0,)])
    assert_rows_equal(store.read("validation").select("TransactionID"), [(3,)])
    assert len(store.read("fit").columns) == 394


def test_holdout_config_rejects_overlapping_folds():
    with pytest.raises(ValueError):
        HoldoutConfig(last_fit_day=10, first_validation_day=10)
