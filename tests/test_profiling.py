"""Tests for profiling and type narrowing at type boundaries, and for sketch accuracy."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from paykiln.operators import frequencies, narrowing, profile, sketches
from paykiln.operators.correlation import find_correlated_pairs
from paykiln.operators.missingness import group_columns_by_null_pattern
from paykiln.plans import profiling, reports
from paykiln.plans.common_sql import CELL_CTES
from paykiln.plans.profiling_sql import COLUMN_DISTINCT_COUNTS
from paykiln.plans.reports_sql import EXACT_FREQUENT_CARDS
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
)

NARROWEST_TYPE_CASES = [
    ([0.0, 255.0], "UTINYINT"),
    ([0.0, 256.0], "SMALLINT"),
    ([-1.0, 5.0], "SMALLINT"),
    ([-32_768, 32_767], "SMALLINT"),
    ([0, 32_768], "INTEGER"),
    ([-(2.0**31), 2.0**31 - 1], "INTEGER"),
    ([0.0, 2.0**31], "BIGINT"),
    ([-(2**63), 2**63 - 1], "BIGINT"),
    ([-(2.0**63), 0.0], "BIGINT"),
    ([0.0, 2.0**63], "DOUBLE"),
    ([1.0, None], "UTINYINT"),
    ([1.0, 1.5], "DOUBLE"),
    ([1.0, 1e30], "DOUBLE"),
    ([1.0, math.inf], "DOUBLE"),
    ([1.0, math.nan], "DOUBLE"),
    (pa.array([None, None], pa.float64()), "ALL_NULL"),
    (["1", ""], "UTINYINT"),
    (["9223372036854775807", "-1"], "BIGINT"),
    (["9223372036854775808", "1"], "DOUBLE"),
    (["315.0", "1e3"], "SMALLINT"),
    (["T", "false"], "BOOLEAN"),
    (["T", "1"], "VARCHAR"),
    (["", None], "VARCHAR"),
]


def test_infers_narrowest_type_for_each_column(spark):
    table = pa.table(
        {f"case.{n}": values for n, (values, _) in enumerate(NARROWEST_TYPE_CASES)}
    )
    types_df = narrowing.discover_types({"cases": spark.createDataFrame(table)})
    assert list(narrowing.collect_chosen_schema(types_df).values()) == [
        expected for _, expected in NARROWEST_TYPE_CASES
    ]


def test_empty_table_profile_has_one_row_per_column(spark):
    tables = {"t": spark.createDataFrame([], "a double, b string")}
    inferred_schema = narrowing.collect_chosen_schema(narrowing.discover_types(tables))
    assert inferred_schema == {"a": "ALL_NULL", "b": "VARCHAR"}
    assert_rows_equal(
        profile.count_nulls(tables), [("t", name, 0, 0, None) for name in "ab"]
    )
    assert_rows_equal(
        frequencies.count_distinct_values(tables), [("t", name, 0) for name in "ab"]
    )
    assert_rows_equal(
        group_columns_by_null_pattern(tables), [("t", name, "a", 2, 0) for name in "ab"]
    )
    assert_rows_equal(
        narrowing.estimate_storage_savings(tables),
        [("t", 0, 1, 8, 8, 8, 0.0, 0.0, 0.0)],
    )


def test_distinct_counts_distinguish_large_integers_but_not_signed_zeros(spark):
    rows = [(2**62 + n, zero) for n, zero in enumerate([0.0, -0.0, None])]
    tables = {"t": spark.createDataFrame(rows, "large long, zero double")}
    assert_rows_equal(
        frequencies.count_distinct_values(tables), [("t", "large", 3), ("t", "zero", 1)]
    )
    assert_rows_equal(
        sketches.approximate_distinct_counts(tables),
        [("t", "large", 3, 3), ("t", "zero", 2, 1)],
    )


def test_type_narrowing_preserves_numeric_values(spark, odd_dir):
    narrowed_df = profiling.narrow_table(spark, odd_dir)
    assert "V339" not in narrowed_df.columns
    numeric_columns = [
        name for name, dtype in narrowed_df.dtypes if dtype not in ("string", "boolean")
    ]
    cast_exprs = [f"try_cast({name} AS double) AS {name}" for name in numeric_columns]
    source = connect_duckdb(odd_dir).sql(
        "FROM train_transaction UNION ALL BY NAME FROM test_transaction"
    )
    assert_rows_equal(
        narrowed_df.selectExpr(*cast_exprs),
        source.select(", ".join(cast_exprs)).fetchall(),
    )


def test_correlations_handle_large_offsets_and_zero_variance_overlaps(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "64"})
    rng = np.random.default_rng(5)
    base = rng.normal(size=900)
    is_odd_row = np.arange(900) % 2 == 1
    columns = {
        "plain": base,
        "shifted": 1e9 - base,
        "noisy": np.where(rng.random(900) < 0.3, np.nan, base + rng.normal(size=900)),
        "sparse": np.where(is_odd_row, base * 3, np.nan),
        "far_elsewhere": np.where(is_odd_row, base / 1000, 1e12),
        "constant_where_shared": np.where(is_odd_row, 0.1, base),
        "constant": np.where(is_odd_row, 0.7, np.nan),
        "rare": np.where(np.arange(900) < 99, base, np.nan),
    }
    expected = {}
    for (x_name, x), (y_name, y) in combinations(columns.items(), 2):
        overlap = ~np.isnan(x + y)
        if overlap.sum() >= 100 and np.ptp(x[overlap]) > 0 and np.ptp(y[overlap]) > 0:
            expected[x_name, y_name, overlap.sum()] = np.corrcoef(
                x[overlap], y[overlap]
            )[0, 1]
    table = pa.table(
        {name: pa.array(values, from_pandas=True) for name, values in columns.items()}
    )
    pairs_df = find_correlated_pairs(
        spark.createDataFrame(table).repartition(5), list(columns), min_strength=0
    )
    assert {row[:3]: row[3] for row in collect_rows(pairs_df)} == pytest.approx(
        expected, abs=1e-7
    )


@pytest.fixture(scope="module")
def large_table(spark):
    """Return column arrays and a matching DataFrame large enough to force every sketch to compress."""
    rng = np.random.default_rng(7)
    row_count = 300_000
    values = {
        "unique": rng.permutation(row_count),
        "tailed": rng.zipf(1.3, row_count),
        "smooth": rng.normal(size=row_count),
    }
    return values, spark.createDataFrame(pa.table(values)).repartition(6)


def test_distinct_estimates_are_within_five_percent(large_table):
    values, df = large_table
    for _, name, count, estimate in collect_rows(
        sketches.approximate_distinct_counts({"t": df})
    ):
        assert estimate <= count == len(values[name])
        assert estimate == pytest.approx(len(set(values[name])), rel=0.05)


def assert_near_percentile(sorted_values, percentile: int, estimate: float) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = len(sorted_values) / 1000 + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= len(sorted_values) * percentile / 100
        <= max_rank + tolerance
    )


def test_approximate_quantiles_are_input_values_within_rank_tolerance(
    spark, large_table
):
    values, df = large_table
    sorted_values = {
        name: np.sort(column.astype(float)) for name, column in values.items()
    }
    sorted_values["id"] = [0, 1, 2]
    rows = collect_rows(
        sketches.approximate_quantiles({"large": df, "small": spark.range(3)})
    )
    assert len(rows) == 20
    for _, name, percentile, count, estimate in rows:
        assert count == len(sorted_values[name])
        assert_near_percentile(sorted_values[name], percentile, estimate)


def test_finds_frequent_values_in_long_tailed_data(large_table):
    values, df = large_table
    exact_counts = dict(zip(*np.unique(values["tailed"], return_counts=True)))
    frequent_df = sketches.approximate_frequent_values(
        df.selectExpr("0 AS part", "tailed"), "part", "tailed", 0.004
    )
    estimates = {value: estimate for _, value, _, estimate in collect_rows(frequent_df)}
    assert {value for value, count in exact_counts.items() if count >= 1500} <= set(
        estimates
    )
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 900 and abs(estimate - exact_counts[value]) <= 300


@pytest.mark.parametrize("tables", ["given", "odd"])
def test_cardinality_and_quantile_estimates_are_within_error_bounds(
    spark, data_root, odd_dir, tables
):
    data_dir = odd_dir if tables == "odd" else str(data_root / "sf0.01")
    sorted_values_sql = f"""WITH {CELL_CTES}
        SELECT (source_kind, column_name), coalesce(list(x ORDER BY x) FILTER (x IS NOT NULL), [])
        FROM numbers GROUP BY source_kind, column_name"""
    sorted_values = dict(connect_duckdb(data_dir).sql(sorted_values_sql).fetchall())
    distinct_counts = {
        row[:2]: row[2]
        for row in connect_duckdb(data_dir).sql(COLUMN_DISTINCT_COUNTS).fetchall()
    }

    estimates = collect_rows(profiling.approx_column_cardinality(spark, data_dir))
    assert {row[:2]: row[3] for row in estimates} == pytest.approx(
        distinct_counts, rel=0.05
    )

    quantiles = collect_rows(profiling.approx_column_quantiles(spark, data_dir))
    assert len(quantiles) == 5 * sum(map(bool, sorted_values.values()))
    for source_kind, name, percentile, count, estimate in quantiles:
        assert count == len(sorted_values[source_kind, name])
        assert_near_percentile(sorted_values[source_kind, name], percentile, estimate)


def test_frequent_cards_are_listed_per_split_and_never_null(spark, odd_dir):
    assert_matches_sql(
        reports.approx_frequent_cards(spark, odd_dir), EXACT_FREQUENT_CARDS, odd_dir
    )


@pytest.mark.parametrize("tables", ["given", "odd"])
def test_active_payer_estimates_are_within_five_percent(
    spark, data_root, odd_dir, tables
):
    data_dir = odd_dir if tables == "odd" else str(data_root / "sf0.01")
    transactions = (
        connect_duckdb(data_dir)
        .sql("FROM train_transaction UNION ALL BY NAME FROM test_transaction")
        .filter("card1 + addr1 + TransactionDT IS NOT NULL")
        .select("floor(TransactionDT / 86400)::INT, (card1, addr1)::VARCHAR")
        .fetchall()
    )
    rows = collect_rows(reports.approx_active_payers(spark, data_dir))
    assert {row[0] for row in rows} == {day for day, _ in transactions}
    for current_day, count, *estimates in rows:
        assert count == sum(day == current_day for day, _ in transactions)
        for estimate, window_days in zip(estimates, (1, 30)):
            exact_count = len(
                {
                    payer
                    for day, payer in transactions
                    if current_day - window_days < day <= current_day
                }
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
