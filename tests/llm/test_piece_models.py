"""Tests for SentencePiece token counts, checked against the library's encoding of full texts."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from paykiln.llm.arrays import row_sums
from paykiln.llm.piece_models import cut_at_spaces, load_sentencepiece_model
from paykiln.llm.token_counts import count_tokens
from paykiln.llm.vocabulary import resolve_tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.texts import edge_case_text, documents, build_edge_case_rows

# Synthetic texts that exercise the model's whitespace marker and special tokens.
_FRAGMENTS = [
    " ",
    "  ",
    "a",
    "the",
    "1",
    "_",
    "\u2581",
    "\n",
    "\xe9",
    "<s>",
    "</s>",
    "<unk>",
]
special_token_text = st.lists(st.sampled_from(_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return load_sentencepiece_model(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def test_splits_only_on_single_spaces_between_word_characters():
    words, offsets = cut_at_spaces(pa.array(["a b c  d, e ", "", " f"]))
    assert words.to_pylist() == [b"a", b"b", b"c  d, e ", b"", b" f"]
    assert list(offsets) == [0, 3, 4, 5]


@given(texts=st.lists(edge_case_text | special_token_text, min_size=1, max_size=6))
def test_per_word_token_counts_sum_to_full_text_count(model, library, texts):
    words, offsets = cut_at_spaces(pa.array(texts))
    counts = row_sums(model.lengths(words).to_numpy(), offsets)
    assert list(counts) == [len(library.encode(text)) for text in texts]


def test_counts_match_sentencepiece_for_edge_cases_and_sample_documents(
    spark, path, library, small_texts
):
    rows = [*build_edge_case_rows(), *small_texts.items()]
    counts_df = count_tokens(documents(spark, rows), path, batch_bytes=2**14)
    expected = [(doc_id, len(library.encode(text or ""))) for doc_id, text in rows]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), expected)
    assert count_tokens(documents(spark, []), path).collect() == []
