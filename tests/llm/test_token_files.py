"""Lossless round-trip tests for token stores."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from paykiln.llm import queries
from paykiln.llm.planes import BIT_PLANES, BYTE_PLANES, compress_planes, expand_planes
from paykiln.llm.token_files import TokenFile, TokenLayout, read_tokens, write_tokens
from tests.comparing import SMALL_PARTITION_SETTINGS, assert_rows_equal
from tests.llm.texts import documents, build_edge_case_rows, generate_text


def expected_stored_rows(rows, encode, end_id: int = 0) -> list[tuple]:
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    sequences = [[*encode(text), end_id] for _, text in sorted_rows]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for (doc_id, _), offset, ids in zip(sorted_rows, offsets, sequences)
    ]


@given(st.lists(st.integers(0, 2**32 - 1)), st.sampled_from([BIT_PLANES, BYTE_PLANES]))
def test_plane_compression_round_trips(values, plane_bits):
    frames = compress_planes(np.array(values, np.uint32), plane_bits)
    assert len(frames) == -(-max([1, *values]).bit_length() // plane_bits)
    assert expand_planes(frames, plane_bits)[: len(values)].tolist() == values


@pytest.mark.parametrize("plane_bits", [BIT_PLANES, BYTE_PLANES])
def test_edge_case_rows_round_trip_in_order_across_files(
    spark, settings, tmp_path, byte_path, library_ids, plane_bits
):
    settings(SMALL_PARTITION_SETTINGS)
    rows = [*build_edge_case_rows(), (3, "the same id with another text")]
    store_dir = tmp_path / "new folder"
    layout = TokenLayout(end_id=70_000, plane_bits=plane_bits, chunk_ids=1001)
    write_tokens(documents(spark, rows), byte_path, str(store_dir), layout)
    assert len(list(store_dir.glob("tokens/*.tok"))) > 3
    # Simulate a partial file left by a task attempt on a lost executor.
    (store_dir / "tokens" / "abandoned.tok").write_bytes(b"cut short")
    assert_rows_equal(
        read_tokens(spark, str(store_dir)),
        expected_stored_rows(rows, library_ids, 70_000),
    )


def test_rolls_over_to_new_file_when_full(
    spark, settings, tmp_path, byte_path, library_ids
):
    settings({"spark.sql.shuffle.partitions": "1"})
    rows = [(doc_id, " and again" * 210_000) for doc_id in range(3)]
    write_tokens(
        documents(spark, rows), byte_path, str(tmp_path), TokenLayout(file_ids=1000)
    )
    assert len(list(tmp_path.glob("tokens/*.tok"))) == 2
    n_tokens = len(library_ids(" and again")) * 210_000 + 1
    stored_df = read_tokens(spark, str(tmp_path), with_ids=False).drop("ids_crc32")
    assert_rows_equal(
        stored_df, [(doc_id, doc_id * n_tokens, n_tokens) for doc_id in range(3)]
    )


def test_range_read_uses_only_overlapping_chunks_and_detects_corruption(
    spark, tmp_path, byte_path, library_ids
):
    text = generate_text(random.Random(3), 2000)
    layout = TokenLayout(chunk_ids=500)
    write_tokens(documents(spark, [(1, text)]), byte_path, str(tmp_path), layout)
    (path,) = tmp_path.glob("tokens/*.tok")
    # Flip one bit to corrupt the first chunk.
    corrupted_bytes = bytearray(path.read_bytes())
    corrupted_bytes[100] ^= 1
    token_file = TokenFile(pa.BufferReader(corrupted_bytes))
    assert token_file.read(777, 1501).tolist() == library_ids(text)[777:1501]
    with pytest.raises(zstandard.ZstdError):
        token_file.read(0, 10)
    with pytest.raises(ValueError, match="not a whole token file"):
        TokenFile(pa.BufferReader(corrupted_bytes[:-1]))


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path, byte_path):
    write_tokens(documents(spark, []), byte_path, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, [(1, "late")]), byte_path, str(tmp_path))
    assert_rows_equal(read_tokens(spark, str(tmp_path)), [])


def test_token_store_query_matches_reference_tokenizer(
    spark, small_dir, small_texts, library_ids
):
    expected = [
        row[:4] for row in expected_stored_rows(small_texts.items(), library_ids)
    ]
    assert_rows_equal(queries.token_store_contents(spark, small_dir), expected)
