"""Tests for bin packing and sharding, checked against item-by-item best-fit decreasing."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from paykiln.llm import queries, sharding
from paykiln.llm.bin_packing import OpenBins, best_fit_decreasing, smallest_capacity
from paykiln.llm.sharding import assign_shards, write_shards
from tests.comparing import SMALL_PARTITION_SETTINGS, assert_rows_equal
from tests.llm.texts import documents, build_edge_case_rows, generate_text

item_sizes = st.lists(st.integers(1, 12) | st.integers(1, 300), max_size=80)


def expected_shard_loads(items, capacity: int) -> list[int]:
    loads = []
    for size in sorted(items, reverse=True):
        candidate_bins = [
            bin_id for bin_id, load in enumerate(loads) if load + size <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return loads


def count_by_size(items) -> tuple[list[int], list[int]]:
    sizes = sorted(set(items), reverse=True)
    return sizes, [items.count(size) for size in sizes]


def assert_valid_placement(assignments_pdf) -> None:
    assert (assignments_pdf.groupby(["size", "text_crc32"]).shard.nunique() == 1).all()
    for _, slots in assignments_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@given(item_sizes, st.integers(1, 400))
def test_run_length_packing_matches_per_item_packing(items, capacity):
    (sizes, counts), loads = count_by_size(items), Counter()
    for run in best_fit_decreasing(sizes, counts, capacity):
        loads[run.bin] += sizes[run.kind] * run.length
    assert [loads[bin_id] for bin_id in range(len(loads))] == expected_shard_loads(
        items, capacity
    )


@given(item_sizes, st.integers(1, 8))
def test_smallest_capacity_is_sufficient_and_within_upper_bound(items, n_bins):
    capacity = smallest_capacity(*count_by_size(items), n_bins)
    assert len(expected_shard_loads(items, capacity)) <= n_bins
    assert capacity <= sum(items) / n_bins + max(items, default=1)


def test_tree_stays_balanced_after_sorted_inserts_and_removals():
    bins = OpenBins()
    for free_space in range(4096):
        bins.add(free_space, free_space)
    assert [bins.take_tightest(1000)[0] for _ in range(3000)] == list(range(1000, 4000))
    assert bins.height <= 14 and bins.take_tightest(5000) is None


def test_packs_edge_case_rows_and_duplicates_into_fixed_capacity_shards(
    spark, settings, monkeypatch
):
    settings(SMALL_PARTITION_SETTINGS)
    monkeypatch.setattr(sharding, "GROUPS_PER_PAGE", 7)
    rng = random.Random(9)
    texts = [generate_text(rng, rng.randrange(1, 200)) for _ in range(80)]
    texts += (
        [f"{i:090d}" for i in range(200)] + rng.choices(texts, k=60) + ["hot"] * 200
    )
    rows = build_edge_case_rows() + list(enumerate(texts, start=100))
    result_df = assign_shards(documents(spark, rows), capacity=4000).cache()

    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows
    ]
    assert_rows_equal(result_df.select("doc_id", "size", "text_crc32"), expected)
    group_sizes = [
        (len(text) + 1) * n
        for text, n in Counter(text for _, text in encoded_rows).items()
    ]
    assignments_pdf = result_df.toPandas()
    assert assignments_pdf.groupby("shard")[
        "size"
    ].sum().tolist() == expected_shard_loads(group_sizes, 4000)
    assert_valid_placement(assignments_pdf)


def test_skewed_group_gets_one_shard_but_spans_multiple_partitions(spark, settings):
    settings(SMALL_PARTITION_SETTINGS)
    text_expr = (
        "IF(id % 3 = 0, repeat('hot', 20), repeat(CAST(id AS string), id % 29 + 1))"
    )
    result_df = assign_shards(
        spark.range(9000).selectExpr("id AS doc_id", f"{text_expr} AS text"), 16
    )
    assignments_pdf = result_df.withColumn("task", spark_partition_id()).toPandas()
    assert_valid_placement(assignments_pdf)
    loads = assignments_pdf.groupby("shard")["size"].sum()
    assert (len(loads), loads[0]) == (16, 3000 * 61) and loads[1:].max() < 1.01 * loads[
        1:
    ].min()
    assert assignments_pdf.task.value_counts().max() < 2500


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, [(doc_id, "x" * (doc_id % 20)) for doc_id in range(60)])
    write_shards(docs_df, str(tmp_path / "shards"), n_shards=3)
    written_rows = []
    for shard in range(3):
        (shard_path,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        rows = pq.ParquetFile(shard_path).read().to_pylist()
        assert {row["size"] for row in rows} == {"extra"}
        written_rows += [(row["doc_id"], shard, slot) for slot, row in enumerate(rows)]
    assert_rows_equal(
        assign_shards(docs_df, 3).select("doc_id", "shard", "slot"), written_rows
    )


def test_handles_empty_table_and_rejects_conflicting_arguments(spark):
    assert_rows_equal(assign_shards(documents(spark, []), 16), [])
    with pytest.raises(ValueError, match="give either"):
        assign_shards(documents(spark, []), n_shards=2, capacity=10)


def test_packed_shards_query_produces_sixteen_balanced_shards(spark, data_root):
    assignments_pdf = queries.packed_shards(spark, str(data_root / "sf0.01")).toPandas()
    assert_valid_placement(assignments_pdf)
    loads = assignments_pdf.groupby("shard")["size"].sum()
    assert list(loads.index) == list(range(16)) and loads.max() < 1.01 * loads.min()
    assert assignments_pdf.doc_id.is_unique and set(assignments_pdf.law) == {"bytes"}
