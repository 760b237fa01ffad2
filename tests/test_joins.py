"""Test joins, unions and running totals, mainly under skew (one key with a third of the rows)."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from paykiln.operators.joins import (
    JoinPlan,
    deduplicate_by_key,
    count_rows_per_key,
    compute_hot_key_salt_counts,
    left_enrich,
    salted_lookup_join,
)
from paykiln.operators.key_ranges import KeyRanges
from paykiln.operators.ordered import with_running_totals
from paykiln.operators.stacking import union_with_schema_drift
from tests.comparing import SMALL_PARTITION_SETTINGS, assert_rows_equal, get_final_plan


@pytest.mark.parametrize("rows_per_lane", [1000, 7, 1])
def test_left_enrich_matches_nested_loop_join_with_and_without_salting(
    spark, rows_per_lane
):
    fact_rows = [
        (f"fact {n}", key)
        for n, key in enumerate([1, 1, 2, 3, 4, 5, None] + [1, 3, 5, None] * 9)
    ]
    lookup_rows = (
        [(1, 0)] * 30
        + [(1, n) for n in range(11)]
        + [(2, None), (3, 1), (3, 2), (9, 1)]
    )
    lookup_rows += [(None, 1)] * 20
    joined_df = left_enrich(
        spark.createDataFrame(fact_rows, "name string, key long"),
        spark.createDataFrame(lookup_rows, "key long, detail long"),
        ["key"],
        "matched",
        rows_per_lane,
    )
    expected = []
    for name, key in fact_rows:
        details = [
            detail
            for lookup_key, detail in lookup_rows
            if key is not None and lookup_key == key
        ]
        expected += [(name, key, True, detail) for detail in details] or [
            (name, key, False, None)
        ]
    assert joined_df.columns == ["name", "key", "matched", "detail"]
    assert_rows_equal(joined_df, expected)


@pytest.mark.parametrize("hot_side", [0, 1])
def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, settings, hot_side):
    settings(SMALL_PARTITION_SETTINGS)
    input_dfs = [spark.range(30_000, numPartitions=40)] * 2
    input_dfs[hot_side] = input_dfs[hot_side].selectExpr("IF(id % 3 = 0, 0, id) AS id")
    joined_df = left_enrich(*input_dfs, ["id"], "matched", rows_per_lane=100)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == (39_999 if hot_side else 30_000)
    assert max(partition_sizes) < 7_000


def test_hot_key_is_salted_when_joined_to_its_own_aggregate(spark, settings):
    settings(SMALL_PARTITION_SETTINGS)
    df = spark.range(60_000, numPartitions=1).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = salted_lookup_join(
        df, df.groupBy("key").count(), ["key"], "inner", spread_by="id"
    )
    partition_ids = (
        joined_df.withColumn("task", spark_partition_id())
        .where("count = 20000")
        .toPandas()
        .task
    )
    assert len(partition_ids) == 20_000 and partition_ids.value_counts().max() < 10_000


def test_planned_join_is_range_partitioned_with_salted_partitions_last(spark, settings):
    settings(SMALL_PARTITION_SETTINGS)
    facts_df = spark.range(9000, numPartitions=30).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id"
    )
    lookup_df = spark.range(0, 9000, 2)
    counts_df = count_rows_per_key(facts_df, lookup_df, ["id"])
    plan = JoinPlan(
        compute_hot_key_salt_counts(counts_df, ["id"], 100),
        KeyRanges.of(counts_df, ["id"], 4),
    )
    joined_df = left_enrich(facts_df, lookup_df, ["id"], "matched", plan=plan)
    pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(pdf) == 9000 and (pdf.matched == (pdf.id % 2 == 0)).all()
    assert pdf[pdf.task < 4].id.is_monotonic_increasing and set(
        pdf[pdf.task >= 4].id
    ) == {0}
    assert pdf.task.value_counts().max() < 2000
    assert "ENSURE_REQUIREMENTS" not in get_final_plan(joined_df)


def test_duplicates_are_dropped_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 2 AS key", "id")
    deduplicated_df = deduplicate_by_key(df, ["key"], desc("id"))
    assert_rows_equal(deduplicated_df, [(0, 998), (1, 999)])
    assert "row_number(), 1, Partial" in get_final_plan(deduplicated_df)


def test_running_totals_are_exact_across_partition_boundaries(spark, settings):
    settings(SMALL_PARTITION_SETTINGS)
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", None, str(n % 40)]), n, rng.randrange(5))
        for n in range(600)
    ]
    totals, expected = Counter(), []
    for group, value, weight in rows:
        expected.append((group, value, weight, totals[group]))
        totals[group] += weight
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "g string, v long, w long")
    assert_rows_equal(
        with_running_totals(df, ["g"], ["v"], ["w"]),
        [(*row, totals[row[0]]) for row in expected],
    )


def test_union_with_schema_drift_aligns_columns_by_name(spark):
    first_df = spark.createDataFrame([(1, 2, 0)] * 2, "key long, code long, label int")
    second_df = spark.createDataFrame([("word", 1.5)], "code string, key double")
    assert_rows_equal(
        union_with_schema_drift([first_df, second_df]),
        [(1.0, "2", 0), (1.0, "2", 0), (1.5, "word", None)],
    )
