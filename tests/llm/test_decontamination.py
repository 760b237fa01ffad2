"""Tests for the FM-index and benchmark decontamination, checked against brute-force scans."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from paykiln.llm import queries, queries_sql
from paykiln.llm.arrays import lengths_to_offsets
from paykiln.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from paykiln.llm.fm_index import SENTINEL, FMIndex, suffix_array
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)
from tests.llm.texts import documents, build_edge_case_rows, generate_text

symbols = st.sampled_from([1, 1, 2, 3, 300])


def build_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def expected_contamination(text: str | None, items) -> tuple[int, int, list[str]]:
    def split_words(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(text)) for item_id, text in items if split_words(text)
    ):
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, item_ids - {None}))


@given(st.lists(symbols, max_size=200))
def test_suffixes_are_sorted(sequence):
    terminated = [*sequence, SENTINEL]
    expected = sorted(range(len(terminated)), key=lambda start: terminated[start:])
    assert suffix_array(np.array(terminated)).tolist() == expected


@given(
    st.lists(symbols, max_size=200),
    st.lists(
        st.lists(symbols | st.sampled_from([-1, 4, 513]), min_size=1, max_size=4),
        min_size=1,
    ),
    st.integers(1, 20),
)
def test_fm_index_locates_all_phrase_occurrences(sequence, phrases, sample_rate):
    index = FMIndex(np.array([*sequence, SENTINEL]), sample_rate)
    lengths = np.array([len(phrase) for phrase in phrases])
    match_ranges = index.search(
        np.concatenate(phrases), lengths_to_offsets(lengths)[:-1], lengths
    )
    for phrase, first, count in zip(phrases, *match_ranges):
        expected = [
            i for i in range(len(sequence)) if sequence[i : i + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 900}])
def test_contaminated_and_edge_case_rows_match_brute_force_scan(spark, sizes):
    rng = random.Random(6)
    long_texts = [generate_text(rng, rng.randrange(11, 30)) for _ in range(6)]
    items = [
        *enumerate(long_texts, start=7),
        (7, "It's 1 234"),
        (2, long_texts[0]),
        (2, long_texts[0]),
        (3, "WORD"),
    ]
    items += [
        (None, "the last id"),
        (4, None),
        (5, " ... "),
        (6, "caf\xe9"),
        (1, "th th th"),
    ]
    rows = build_edge_case_rows()
    for doc_id in range(100, 160):
        words = rng.choice(long_texts).split()
        excerpt = words[rng.randrange(4) :][: rng.randrange(8, 25)]
        text = f"{generate_text(rng, doc_id % 5)} {', '.join(excerpt).upper()} "
        rows.append((doc_id, text * (doc_id % 3)))
    result_df = find_contamination(
        documents(spark, rows), build_benchmark_df(spark, items), **sizes
    )
    expected = [
        (doc_id, *expected_contamination(text, items), "extra") for doc_id, text in rows
    ]
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "kept"), expected
    )
    assert "hashpartitioning" not in get_physical_plan(result_df)


def test_spans_are_merged_per_document_with_character_offsets(spark):
    benchmark_df = build_benchmark_df(spark, [(1, "b c"), (2, "c d"), (3, "\xe9")])
    rows = [
        (1, "\u6f22\u5b57 B, c-d \xe9! x \xe9 b"),
        (2, "c a b"),
        (3, "c"),
        (4, None),
    ]
    result_df = find_contamination(documents(spark, rows, partitions=1), benchmark_df)
    cleaned_df = result_df.select(
        "doc_id", "spans", remove_spans(col("text"), col("spans"))
    )
    spans = [
        {"first_word": 1, "n_words": 4, "start": 3, "stop": 11},
        {"first_word": 6, "n_words": 1, "start": 15, "stop": 16},
    ]
    expected = [
        (1, spans, "\u6f22\u5b57 ! x  b"),
        (2, [], "c a b"),
        (3, [], "c"),
        (4, [], None),
    ]
    assert sorted(collect_rows(cleaned_df)) == expected


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = documents(
        spark, [(1, "a quoted item"), (2, "a quoted"), (2, "a quoted"), (None, None)]
    )
    clean_df = drop_contaminated(
        docs_df, build_benchmark_df(spark, [(1, "Quoted item?")])
    )
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "spans"),
        [(2, "extra"), (2, "extra"), (None, "extra")],
    )


def test_handles_empty_benchmark_or_documents_table(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), build_benchmark_df(spark, [])
    )
    assert_rows_equal(result_df.select("n_words", "n_hit"), [(2, 0)])
    assert (
        find_contamination(
            documents(spark, []), build_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_benchmark_contamination_query_matches_sql(spark, small_dir):
    result_df = queries.benchmark_contamination(spark, small_dir)
    assert_matches_sql(
        result_df.drop("spans"), queries_sql.CONTAMINATION_COUNTS, small_dir
    )
    assert result_df.where("contaminated").count() > 0
