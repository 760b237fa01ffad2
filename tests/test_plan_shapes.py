"""Tests for the physical plan properties that determine how queries scale to large tables."""

import re
from collections import Counter

import pytest

from paykiln.jobs import history, views
from paykiln.layout import AMOUNT, KEY, V_FEATURE_TYPES
from paykiln.models.inputs import Inputs
from paykiln.operators.assemble import (
    collect_key_stats,
    build_warehouse_rows_from_wide_types,
)
from paykiln.operators.cells import SLICE_WIDTH
from paykiln.plans import deliveries, modelling, profiling, reports, warehouse
from paykiln.sources.tables import SourceTables
from paykiln.storage.store import Draft
from tests.building import DeliveryBuilder, write_sources
from tests.comparing import (
    SMALL_PARTITION_SETTINGS,
    assert_rows_equal,
    get_physical_plan,
)


def count_column_reads(plan: str) -> Counter:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return Counter(name for schema in schemas for name in re.findall(r"(\w+):", schema))


def test_hourly_report_prunes_columns_and_pushes_down_filter(spark, odd_dir):
    plan = get_physical_plan(reports.fraud_rate_by_hour(spark, odd_dir), "formatted")
    assert count_column_reads(plan) == {"isFraud": 1, "TransactionDT": 1}
    assert re.search(r"PushedFilters: .*IsNotNull\(isFraud\)", plan)


def test_numeric_profile_reads_numeric_columns_once_and_skips_strings(spark, odd_dir):
    read_counts = count_column_reads(
        get_physical_plan(profiling.numeric_profile(spark, odd_dir), "formatted")
    )
    assert {read_counts[name] for name in V_FEATURE_TYPES} == {1}
    assert read_counts["DeviceInfo"] == 0


@pytest.mark.parametrize(
    "query",
    [
        deliveries.csv_misfits_by_column,
        profiling.column_distinct_counts,
        profiling.null_pattern_groups,
        profiling.redundant_column_pairs,
        reports.card_recent_activity,
        reports.fraud_rate_by_amount_decile,
        reports.identity_fraud_cube,
        warehouse.identity_coverage,
        warehouse.join_key_audit,
    ],
)
def test_plan_has_no_cartesian_broadcast_or_single_partition(
    spark, settings, odd_dir, query
):
    settings(SMALL_PARTITION_SETTINGS)
    assert not re.search(
        "Cartesian|Broadcast|SinglePartition", get_physical_plan(query(spark, odd_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        warehouse.split_counts,
        warehouse.label_counts,
        warehouse.match_coverage,
        warehouse.warehouse_verify,
    ],
)
def test_warehouse_rows_are_counted_without_a_join(spark, odd_dir, query):
    assert "Join" not in get_physical_plan(query(spark, odd_dir))


def test_reading_a_table_preserves_session_config(spark, odd_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    reports.fraud_rate_by_hour(session, odd_dir)
    assert session.conf.getAll == original_conf


def test_packed_identity_records_are_never_broadcast(spark, odd_dir):
    tables = SourceTables(spark, odd_dir)
    examples_df = Inputs.of().examples(
        tables.transactions("test"), tables.identity("test")
    )
    assert "Broadcast" not in get_physical_plan(examples_df)


@pytest.fixture
def written(monkeypatch, settings):
    """Capture every store write during a test as a (table name, DataFrame) pair."""
    settings(SMALL_PARTITION_SETTINGS)
    captured_writes, original_write = [], Draft._write

    def spy_write(draft, table, df):
        captured_writes.append((table, df))
        return original_write(draft, table, df)

    monkeypatch.setattr(Draft, "_write", spy_write)
    return captured_writes


def get_shuffled_columns(df) -> list[list[str]]:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df, "formatted")
    )
    return [re.findall(r"(\w+)#", fields) for fields in exchange_inputs]


def test_each_history_write_shuffles_state_columns_once(spark, odd_dir, written):
    deliveries.transaction_version_history(spark, odd_dir)
    shuffle_counts = [
        sum(
            any(name.startswith("state") for name in columns)
            for columns in get_shuffled_columns(df)
        )
        for table, df in written
        if table == history.VERSIONS_TABLE
    ]
    assert shuffle_counts == [1, 1]


def test_warehouse_build_shuffles_packed_arrays_instead_of_individual_columns(
    spark, odd_dir
):
    tables = SourceTables(spark, odd_dir)
    warehouse_df = build_warehouse_rows_from_wide_types(
        tables.transactions(), tables.identity()
    )
    assert max(map(len, get_shuffled_columns(warehouse_df))) < 12


def test_batch_scoring_does_not_broadcast_labels(spark, tmp_path):
    data_dir = write_sources(
        tmp_path, train_transaction=[{"TransactionID": 1, "isFraud": 0}]
    )
    assert "Broadcast" not in get_physical_plan(
        modelling.fraud_batch_scoring(spark, data_dir)
    )


def test_describe_views_reads_each_column_once_in_narrow_scans(spark, odd_dir):
    session = spark.newSession()
    SourceTables(session, odd_dir).read("train_transaction").createTempView("wide")
    plan = get_physical_plan(views.describe_views(session, ["wide"]), "formatted")
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert max(schema.count(":") for schema in schemas) <= SLICE_WIDTH
    assert {count_column_reads(plan)[name] for name in V_FEATURE_TYPES} == {1}


def test_rows_sorted_per_task_are_bounded(spark):
    row_count = 300_000 * spark.sparkContext.defaultParallelism
    keys_df = spark.range(row_count).selectExpr(
        "'train' AS dataset_split", "id AS TransactionID"
    )
    assert row_count / len(collect_key_stats(keys_df).plan.ranges) <= 250_000


@pytest.fixture
def delivered_dir(tmp_path) -> str:
    """Write transactions 1 and 2, plus a delivery that updates 2 and inserts 3."""
    builder = DeliveryBuilder()
    builder.add("train", "transaction", [{KEY: 2}, {KEY: 3, AMOUNT: 7}])
    builder.write(tmp_path)
    return write_sources(
        tmp_path, train_transaction=[{KEY: key, AMOUNT: 5} for key in (1, 2)]
    )


def test_only_appended_files_are_joined_to_delivery_lines(
    spark, delivered_dir, monkeypatch
):
    join_inputs = []
    original_left_enrich = warehouse.joins.left_enrich

    def spy_left_enrich(df, *args):
        join_inputs.append(df)
        return original_left_enrich(df, *args)

    monkeypatch.setattr(warehouse.joins, "left_enrich", spy_left_enrich)
    result_df = warehouse.new_transaction_append(spark, delivered_dir)
    expected = [(1, 5.0, None), (2, 5.0, None), (3, 7.0, 2)]
    assert_rows_equal(result_df.select(KEY, AMOUNT, "line_id"), expected)
    assert_rows_equal(join_inputs[-1].select(KEY), [(3,)])


def test_key_range_count_is_a_multiple_of_core_count(spark):
    core_count = spark.sparkContext.defaultParallelism
    row_count = 260_000 * core_count
    keys_df = spark.range(row_count).selectExpr(
        "'train' AS dataset_split", "id AS TransactionID"
    )
    assert len(collect_key_stats(keys_df).plan.ranges) == 2 * core_count
