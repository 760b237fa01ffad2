"""Compare encoding, decoding and token counts with the tokenizers library run on full texts."""

import json
import random
import re
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paykiln.llm import bpe, queries
from paykiln.llm.arrays import rebatch_by_bytes, flatten_lists, list_array, row_sums
from paykiln.llm.token_counts import count_tokens
from paykiln.llm.vocabulary import WordTable, cut_into_words, load_vocabulary
from tests.comparing import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.texts import (
    edge_case_text,
    documents,
    build_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def byte_vocabulary(byte_path):
    return load_vocabulary(byte_path, byte_level=True)


@pytest.fixture(scope="module")
def word_pair(word_path):
    return load_vocabulary(word_path), Tokenizer.from_file(word_path)


@given(texts=st.lists(edge_case_text, min_size=1, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(
    byte_vocabulary, library_ids, texts
):
    words, word_offsets = cut_into_words(pa.array(texts))
    ids, id_offsets = flatten_lists(WordTable(byte_vocabulary.ids).look_up(words))
    assert list_array(ids, id_offsets[word_offsets]).to_pylist() == list(
        map(library_ids, texts)
    )


@given(texts=st.lists(edge_case_text, min_size=1, max_size=6))
def test_word_splitting_preserves_token_counts_under_normalisation(word_pair, texts):
    vocabulary, tokenizer = word_pair
    words, offsets = cut_into_words(pa.array(texts))
    counts = row_sums(vocabulary.lengths(words).to_numpy(), offsets)
    assert list(counts) == [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


def test_word_table_caches_results_until_full():
    computed_words = []

    def compute(words: pa.Array) -> pa.Array:
        computed_words.extend(words.to_pylist())
        return words

    word_table = WordTable(compute, max_bytes=200)
    for batch in ([b"a", b"b", b"a"], [b"b", b"c" * 200], [b"a"]):
        assert (
            word_table.look_up(pa.array(batch, pa.large_binary())).to_pylist() == batch
        )
    assert computed_words == [b"a", b"b", b"c" * 200, b"a"]


def test_rebatch_by_bytes_balances_batches_and_preserves_order():
    texts = ["x" * 84] * 25 + ["y" * 5000] + [""] * 70
    batches = list(rebatch_by_bytes([pa.array(texts[:3]), pa.array(texts[3:])], 1000))
    assert [len(batch) for batch in batches] == [10, 10, 6, 63, 7]
    assert [text for batch in batches for text in batch.to_pylist()] == texts


def test_edge_case_encoding_matches_reference_and_round_trips(
    spark, byte_path, library_ids
):
    rows = build_edge_case_rows()
    encoded_df = bpe.encode(documents(spark, rows), byte_path, block_bytes=100)
    expected = [(doc_id, library_ids(text), text or "") for doc_id, text in rows]
    assert_rows_equal(bpe.decode(encoded_df, byte_path), expected)


def test_spark_splits_only_on_tokenizer_whitespace(spark, byte_path, library_ids):
    code_points = [
        cp for cp in range(0x3100) if not chr(cp).isprintable() or cp == 0x20
    ]
    text = "".join(f"a{chr(cp) * 2}!{chr(cp)}  b {chr(cp)}'s" for cp in code_points)
    assert_rows_equal(
        bpe.encode(documents(spark, [(1, text)]), byte_path), [(1, library_ids(text))]
    )


def test_each_distinct_word_is_encoded_once_across_blocks(
    spark, byte_path, monkeypatch
):
    encoded_word_count = spark.sparkContext.accumulator(0)

    def make_counting_table(compute, max_bytes):
        return WordTable(
            lambda words: encoded_word_count.add(len(words)) or compute(words),
            max_bytes,
        )

    monkeypatch.setattr(bpe, "WordTable", make_counting_table)
    rng = random.Random(1)
    rows = [(doc_id, " " + generate_text(rng, 200)) for doc_id in range(30)]
    assert bpe.encode(documents(spark, rows), byte_path, block_bytes=8000).count() == 30
    assert encoded_word_count.value == len(
        {word for _, text in rows for word in text.split()}
    )


def test_only_words_and_token_ids_are_shuffled(spark, settings, byte_path, library_ids):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(3)
    rows = [(doc_id, generate_text(rng, 200)) for doc_id in range(30)]
    encoded_df = bpe.encode(documents(spark, rows), byte_path, block_bytes=2000)
    exchanges = re.findall(
        r"\(\d+\) Exchange\nInput.*", get_physical_plan(encoded_df, "formatted")
    )
    assert len(exchanges) == 2 and not any(
        "texts" in exchange for exchange in exchanges
    )
    assert_rows_equal(
        encoded_df, [(doc_id, library_ids(text)) for doc_id, text in rows]
    )


def test_decode_matches_reference_for_arbitrary_ids(spark, byte_path):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(byte_path)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_257])) for _ in range(n)] for n in range(60)
    ]
    id_lists += [[50_256, 60_000, 11]]
    rows = [(ids,) for ids in [*id_lists, None, [None, -1, 64]]]
    df = spark.createDataFrame(rows, "ids array<int>")
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "a"]
    assert [text for _, text in collect_rows(bpe.decode(df, byte_path))] == expected


def test_edge_case_token_counts_match_reference_without_shuffle(
    spark, word_path, word_pair
):
    rows = build_edge_case_rows()
    counts_df = count_tokens(documents(spark, rows), word_path, batch_bytes=64)
    lengths = [
        len(word_pair[1].encode(text or "", add_special_tokens=False))
        for _, text in rows
    ]
    expected = [(doc_id, length, "extra") for (doc_id, _), length in zip(rows, lengths)]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens", "words"), expected)
    assert "hashpartitioning" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, byte_path, word_path, rows):
    docs_df = documents(spark, rows)
    decoded_df = bpe.decode(bpe.encode(docs_df, byte_path), byte_path)
    assert_rows_equal(decoded_df, [(doc_id, [], "") for doc_id, _ in rows])
    assert_rows_equal(
        count_tokens(docs_df, word_path).select("n_tokens"), [(0,)] * len(rows)
    )


def test_rejects_unsupported_tokenizers(byte_path, word_path, tmp_path):
    with pytest.raises(ValueError, match="not a lossless byte-level"):
        load_vocabulary(word_path, byte_level=True)
    tokenizer_config = json.loads(Path(byte_path).read_text(encoding="utf-8"))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="reach across white space"):
        load_vocabulary(str(tmp_path / "prefixing.json"))


def test_bpe_round_trip_digests_on_sample_documents(
    spark, small_dir, small_texts, library_ids
):
    expected = []
    for doc_id, text in small_texts.items():
        ids = library_ids(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.bpe_round_trip(spark, small_dir), expected)


def test_token_counts_on_sample_documents(spark, small_dir, small_texts, word_pair):
    expected = []
    for doc_id, text in small_texts.items():
        n_tokens = len(word_pair[1].encode(text, add_special_tokens=False))
        expected.append((doc_id, len(text.encode()), n_tokens, n_tokens > 2048))
    assert_rows_equal(queries.token_counts(spark, small_dir), expected)
