"""Byte-pair encoding over a corpus's distinct words, and decoding via a broadcast lookup.

1. Spark splits every text into words. Each *block* of documents is dictionary-encoded: it stores
   its distinct words once and its texts as indices into that dictionary.
2. The dictionaries are hash-partitioned by word. Each word maps to one partition, so it is encoded
   once for the whole corpus, and even a frequent word is shuffled only once per block.
3. The token IDs are joined back to the blocks by dictionary index. The blocks are bucketed, so
   only words and their IDs are shuffled, never the texts.

Indices, words and IDs are serialized as compressed planes. One row per word occurrence would
shuffle many times the input size; this way all steps combined move about the input size.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    monotonically_increasing_id,
    struct,
)

from paykiln.llm.arrays import (
    BATCH_BYTES,
    binary_array,
    rebatch_by_bytes,
    flatten_strings,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    release_memory,
    run_starts,
)
from paykiln.llm.columns import map_column, sanitized_text
from paykiln.llm.planes import compress_planes, expand_planes
from paykiln.llm.vocabulary import WordTable, broadcast_vocabulary, pretokenize
from paykiln.session import get_shuffle_partitions
from paykiln.storage.scratch import materialize_bucketed

# Bytes of text per block. Larger blocks have a lower ratio of distinct words but use more memory.
BLOCK_BYTES = 20 * 2**20

# One word table partition per block, capped so that each request is still worth compressing.
MAX_PARTS = 4096

# One bucket of blocks per shuffle partition, capped at Spark's default maximum.
MAX_BUCKETS = 100_000

# Bytes of words and IDs (about five million words) that a partition caches before resetting.
PART_BYTES = 256 * 2**20

# Bytes of requests, indices or IDs to expand at a time.
_STEP_BYTES = 2**20

_PLANES = "array<binary>"
_BLOCKS = (
    f"doc_ids array<bigint>, text_lengths {_PLANES}, texts {_PLANES},"
    f" word_lengths {_PLANES}, words {_PLANES}"
)
_REQUESTS = f"part bigint, block bigint, gaps {_PLANES}, word_lengths {_PLANES}, words {_PLANES}"
_ANSWERS = f"block bigint, gaps {_PLANES}, id_counts {_PLANES}, ids {_PLANES}"


def _pack_words(words: pa.Array) -> dict[str, list[bytes]]:
    data, offsets = flatten_strings(words)
    return {
        "word_lengths": compress_planes(np.diff(offsets)),
        "words": compress_planes(data),
    }


def _unpack_words(row: dict) -> pa.Array:
    data = expand_planes(row["words"]).astype(np.uint8)
    return binary_array(data, lengths_to_offsets(expand_planes(row["word_lengths"])))


def _rows(stream: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows one at a time, since each can be several megabytes."""
    for batch in stream:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _dictionary_encode_words(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, pa.DictionaryArray]:
    """Return document IDs, word counts and encoded words, copied so the batch can be freed."""
    words, offsets = flatten_lists(batch["words"])
    return (
        pa.concat_arrays([batch["doc_id"]]),
        np.diff(offsets),
        words.dictionary_encode(),
    )


def _block(
    batches: Sequence[tuple[pa.Array, np.ndarray, pa.DictionaryArray]],
) -> pa.RecordBatch:
    doc_ids, lengths, words = zip(*batches, strict=True)
    doc_ids = pa.concat_arrays(doc_ids)
    encoded = pa.concat_arrays(words)
    counts = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(counts, encoded.indices.to_numpy(), 1)
    # Give frequent words small indices and break ties alphabetically; both improve compression.
    word_counts = pa.table({"count": counts, "word": encoded.dictionary})
    order = pc.sort_indices(
        word_counts, [("count", "descending"), ("word", "ascending")]
    )
    indices = pa.array(np.argsort(order.to_numpy()), pa.uint32()).take(encoded.indices)
    block = {
        "text_lengths": compress_planes(np.concatenate(lengths)),
        "texts": compress_planes(indices.to_numpy()),
        **_pack_words(encoded.dictionary.take(order)),
    }
    doc_ids_column = list_array(doc_ids, np.array([0, len(doc_ids)]))
    return pa.RecordBatch.from_pylist([block]).add_column(0, "doc_ids", doc_ids_column)


def _make_blocks(
    block_bytes: int, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch_bytes = min(block_bytes, BATCH_BYTES)
    yield from map(
        _block,
        batched(
            map(_dictionary_encode_words, rebatch_by_bytes(stream, batch_bytes)),
            block_bytes // batch_bytes,
        ),
    )
    release_memory()


def _build_word_requests(
    parts: int, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one request per block and partition, with its words and their delta-encoded indices."""
    for block in _rows(stream):
        words = _unpack_words(block)
        if not len(words):
            continue
        partition_ids = (
            np.fromiter(map(xxhash.xxh32_intdigest, words.to_pylist()), np.uint32)
            % parts
        )
        order = np.argsort(partition_ids, kind="stable")
        boundaries = np.flatnonzero(run_starts(partition_ids[order]))[1:]
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "part": int(partition_ids[indices[0]]),
                    "block": block["block"],
                    "gaps": compress_planes(np.diff(indices, prepend=0)),
                    **_pack_words(words.take(indices)),
                }
                for indices in np.split(order, boundaries)
            ]
        )


def _encode_distinct(
    vocabulary: Broadcast, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode the words in all requests for one partition of the word table."""
    table = WordTable(vocabulary.value.ids, PART_BYTES)
    for batch in rebatch_by_bytes(stream, _STEP_BYTES):
        requests = batch.to_pylist()
        requested_words = [_unpack_words(request) for request in requests]
        token_ids = table.look_up(pa.concat_arrays(requested_words))
        responses = []
        for request, words in zip(requests, requested_words, strict=True):
            (ids, offsets), token_ids = (
                flatten_lists(token_ids[: len(words)]),
                token_ids[len(words) :],
            )
            responses.append(
                {
                    "block": request["block"],
                    "gaps": request["gaps"],
                    "id_counts": compress_planes(np.diff(offsets)),
                    "ids": compress_planes(ids.to_numpy()),
                }
            )
        yield pa.RecordBatch.from_pylist(responses)


def _unpack_lists(values: Sequence[bytes], lengths: Sequence[bytes]) -> pa.Array:
    return list_array(
        expand_planes(values).view(np.int32), lengths_to_offsets(expand_planes(lengths))
    )


def _ids_by_position(responses: Sequence[dict] | None) -> pa.Array:
    """Return the token IDs of each word in a block, in dictionary index order."""
    if not responses:
        return pa.array([], pa.list_(pa.int32()))
    indices = np.concatenate(
        [np.cumsum(expand_planes(response["gaps"])) for response in responses]
    )
    ids = [
        _unpack_lists(response["ids"], response["id_counts"]) for response in responses
    ]
    return pa.concat_arrays(ids).take(np.argsort(indices))


def _decode_by_join(id_lists: pa.Array, table: pa.Array) -> pa.Array:
    """Decode lists of token IDs to text using a table of pieces indexed by ID."""
    ids, id_offsets = flatten_lists(id_lists)
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(table)))
    data, byte_offsets = flatten_strings(
        table.take(pc.if_else(in_range, ids, None)).fill_null(b"")
    )
    texts = binary_array(data, byte_offsets[id_offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _decode_blocks(
    decode_by: Broadcast | None, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _rows(stream):
        ids_by_word = _ids_by_position(block["answers"])
        block_columns = {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "positions": _unpack_lists(block["texts"], block["text_lengths"]),
        }
        for docs in rebatch_by_bytes([pa.record_batch(block_columns)], _STEP_BYTES):
            indices, word_offsets = flatten_lists(docs["positions"])
            ids, id_offsets = flatten_lists(ids_by_word.take(indices))
            columns = {
                "doc_id": docs["doc_id"],
                "ids": list_array(ids, id_offsets[word_offsets]),
            }
            if decode_by:
                columns["decoded"] = _decode_by_join(
                    columns["ids"], decode_by.value.pieces
                )
            yield pa.record_batch(columns)
    release_memory()


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each row with a byte-level ``tokenizers`` file, returning ``doc_id`` and ``ids``.

    No special tokens are added, but any that appear in the text map to their IDs. Blocks are
    eagerly written to the shared scratch directory, so the text is read only once. With
    ``round_trip``, the output matches :func:`decode` without a second Python process per task.

    Null or empty text yields no IDs, and long text is never split or truncated. ``doc_id`` is only
    passed through, so it may be null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    vocabulary = broadcast_vocabulary(
        docs.sparkSession, tokenizer_path, byte_level=True
    )
    words_df = docs.select(
        col("doc_id").cast("bigint"), pretokenize(sanitized_text()).alias("words")
    )
    dict_encoded_df = words_df.mapInArrow(partial(_make_blocks, block_bytes), _BLOCKS)
    keyed_df = dict_encoded_df.withColumn("block", monotonically_increasing_id())
    n_buckets = min(get_shuffle_partitions(docs.sparkSession), MAX_BUCKETS)
    blocks_df = materialize_bucketed(keyed_df, "word-blocks", "block", n_buckets)

    def encode_partition(
        requests: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _encode_distinct(vocabulary, requests)

    n_partitions = max(min(blocks_df.count(), MAX_PARTS), 1)
    responses_df = (
        blocks_df.select("block", "word_lengths", "words")
        .mapInArrow(partial(_build_word_requests, n_partitions), _REQUESTS)
        # Requests are small but expensive to process, so give each partition its own task.
        .withColumn("part", col("part").cast("int"))
        .repartitionById(n_partitions, "part")
        .groupBy("part")
        .applyInArrow(encode_partition, _ANSWERS)
        .repartition(n_buckets, "block")
        .groupBy("block")
        .agg(collect_list(struct("gaps", "id_counts", "ids")).alias("answers"))
    )
    joined_df = blocks_df.drop("word_lengths", "words").join(
        responses_df, "block", "left"
    )
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return joined_df.mapInArrow(
        partial(_decode_blocks, vocabulary if round_trip else None), schema
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's ``ids``, including special tokens.

    IDs are joined to the ID-to-piece table without a shuffle. The table is bounded by the tokenizer
    file and has dense keys, so the join is a broadcast lookup that preserves token order.

    Null and unknown IDs are skipped, null ``ids`` decode to an empty string, and invalid UTF-8
    becomes U+FFFD. Other columns are preserved; an existing ``decoded`` column is replaced.
    """
    vocabulary = broadcast_vocabulary(
        encoded.sparkSession, tokenizer_path, byte_level=True
    )

    def decode_batches(stream: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in rebatch_by_bytes(stream, _STEP_BYTES):
            yield _decode_by_join(id_lists, vocabulary.value.pieces)

    ids = coalesce(col("ids"), array()).cast("array<int>")
    return encoded.withColumn("decoded", map_column(ids, decode_batches, "string"))
