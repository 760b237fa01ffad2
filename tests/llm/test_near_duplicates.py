"""Tests for near-duplicate connected components, checked against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from paykiln.llm import near_duplicates, queries, queries_sql
from paykiln.llm.minhash import SimilarityConfig, shingle_sets, signatures
from paykiln.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from tests.comparing import (
    SMALL_PARTITION_SETTINGS,
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
)
from tests.llm.texts import EDGE_CASE_TEXTS, edge_case_text, documents, generate_text

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, min_percent=85)


def build_shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_components(rows, similarity: SimilarityConfig) -> list[tuple]:
    shingles = {
        doc_id: build_shingles(text, similarity.shingle_words) for doc_id, text in rows
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= similarity.min_percent * len(
            left | right
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in shingles
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


@given(st.lists(edge_case_text, min_size=1, max_size=5), st.integers(1, 5))
def test_hashed_shingles_preserve_set_sizes_and_overlap(texts, shingle_size):
    hashes, offsets = shingle_sets(pa.array(texts), shingle_size)
    expected = [build_shingles(text, shingle_size) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert len(set(hashes)) == len(set().union(*expected))


def test_minhash_values_match_independently_at_jaccard_rate():
    texts = [
        numbered_words(f"p{pair}w", size) for pair in range(3000) for size in (85, 100)
    ]
    minhashes = signatures(*shingle_sets(pa.array(texts), 1), 64)
    match_counts = (minhashes[::2] == minhashes[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(64 * 0.85, abs=0.2)
    assert match_counts.var() == pytest.approx(64 * 0.85 * 0.15, rel=0.1)
    assert match_counts.min() >= TRIGRAM_SIMILARITY.min_matches == 37


@pytest.mark.parametrize("similarity", [TRIGRAM_SIMILARITY, SimilarityConfig()])
def test_components_match_brute_force_for_clusters_chains_and_edge_cases(
    spark, settings, similarity
):
    settings(SMALL_PARTITION_SETTINGS | {"spark.sql.shuffle.partitions": "3"})
    rng = random.Random(similarity.shingle_words)
    base_text, passage, long_text = (
        generate_text(rng, 150),
        generate_text(rng, 90),
        generate_text(rng, 30_000),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD\n",
        "two words",
        long_text,
        apply_random_edits(rng, long_text, 20),
    ]
    texts += [base_text] * 100 + [
        apply_random_edits(rng, base_text, rng.randrange(9)) for _ in range(120)
    ]
    texts += [f"{generate_text(rng, rng.randrange(40))} {passage}" for _ in range(50)]
    for _ in range(40):
        base_text = apply_random_edits(rng, base_text, 3)
        texts.append(base_text)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    components_df = near_duplicate_components(
        documents(spark, rows), similarity, block_entries=3000
    )
    assert_rows_equal(components_df, brute_force_components(rows, similarity))


def test_threshold_is_inclusive_and_duplicate_or_null_ids_are_handled(spark):
    text_specs = [("a", 102), ("a", 87), ("b", 102), ("b", 86)]
    rows = [(doc_id, numbered_words(*spec)) for doc_id, spec in enumerate(text_specs)]
    rows += [rows[0], (None, rows[0][1]), (9, "one text"), (9, "another text")]
    expected = [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]
    components_df = near_duplicate_components(
        documents(spark, rows), TRIGRAM_SIMILARITY
    )
    assert_rows_equal(components_df, [*expected, (9, 1, 9, True)])


def test_connects_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_block_pairs = near_duplicates._block_pairs

    def spy_block_pairs(*args):
        pair_counts.append(original_block_pairs(*args).count())
        return original_block_pairs(*args)

    monkeypatch.setattr(near_duplicates, "_block_pairs", spy_block_pairs)
    rng = random.Random(5)
    base_text = generate_text(rng, 200)
    docs_df = documents(
        spark,
        [(doc_id, apply_random_edits(rng, base_text, 1)) for doc_id in range(1500)],
    )
    components_df = near_duplicate_components(
        docs_df, TRIGRAM_SIMILARITY, block_entries=3000
    )
    assert collect_rows(components_df.groupBy("component_id").count()) == [(0, 1500)]
    assert pair_counts == [0]


def test_deduplication_keeps_one_unchanged_row_per_component(spark):
    text = numbered_words("w", 100)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (1, None),
        (2, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "row"),
        [(*row, "extra") for row in rows[2:]],
    )


def test_empty_table_has_no_components(spark):
    assert_rows_equal(near_duplicate_components(documents(spark, [])), [])


def test_rejects_threshold_too_low_for_signature_length():
    with pytest.raises(ValueError, match="more coordinates"):
        SimilarityConfig(min_percent=20)


def test_near_duplicates_query_matches_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir), queries_sql.NEAR_DUPLICATES, data_dir
    )
