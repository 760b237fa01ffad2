"""Detects benchmark contamination in training documents, using one FM-index per shard.

A *word* is a run of digits, ASCII letters and non-ASCII characters, compared after ASCII
lowercasing. A *window* is ``window_words`` consecutive words of a benchmark item, or the whole item
if it is shorter. Each task indexes its documents shard by shard, runs a backward search for every
window, locates the matches and merges them into spans. Documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    count,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zip_with,
)

from paykiln.llm.arrays import (
    BATCH_BYTES,
    Words,
    rebatch_by_bytes,
    byte_lookup_table,
    flatten_strings,
    flatten_lists,
    list_array,
    lower_ascii,
    offsets_to_row_indices,
    ranges,
    row_sums,
    split_words,
)
from paykiln.llm.columns import (
    broadcast_with_class,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from paykiln.llm.fm_index import SENTINEL, FMIndex
from paykiln.storage.scratch import materialize

WINDOW_WORDS = 10

# Maximum bytes of benchmark text per broadcast. Larger benchmarks are searched in multiple passes.
BLOCK_BYTES = 16 * 2**20

_WORD_BYTES = byte_lookup_table(
    [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]
)

# Appended to each document so that matches cannot cross documents. Word symbols start above it.
_SEPARATOR = SENTINEL + 1

_SPANS_TYPE = (
    "array<struct<first_word bigint, n_words bigint, start bigint, stop bigint>>"
)
_MATCHES_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)


def _words(texts: pa.Array) -> Words:
    data, offsets = flatten_strings(texts)
    return split_words(lower_ascii(data), offsets, _WORD_BYTES)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort pairs of 32-bit integers."""
    return np.divmod(np.unique(first << 32 | second), 1 << 32)


@dataclass(frozen=True)
class _Windows:
    """The windows of a benchmark block, as slices of ``codes`` (indices into ``vocabulary``)."""

    item_ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window_words: int) -> "_Windows":
        words = _words(block["text"].combine_chunks())
        encoded = words.values.dictionary_encode()
        n_words = np.diff(words.offsets)
        lengths = np.minimum(n_words, window_words)
        n_windows = np.where(n_words > 0, n_words - lengths + 1, 0)
        item_indices = np.repeat(np.arange(len(block)), n_windows)
        return cls(
            block["item_id"].combine_chunks(),
            encoded.dictionary,
            encoded.indices.to_numpy(),
            item_indices,
            ranges(words.offsets[:-1], n_windows),
            lengths[item_indices],
        )


class _Shard:
    """A batch of documents indexed as one sequence. ``first`` holds their start offsets."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts, self.words = texts, _words(texts)
        encoded = self.words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy() + _SEPARATOR + 1
        separated = np.insert(symbols, self.words.offsets[1:], _SEPARATOR)
        self._index = FMIndex(np.append(separated, np.int32(SENTINEL)))
        self.first = self.words.offsets + np.arange(len(texts) + 1)

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, "right") - 1

    def find(
        self, windows: _Windows
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return match starts and lengths, and the distinct (document, item) index pairs."""
        code_to_symbol = pc.add(
            pc.index_in(windows.vocabulary, self._vocabulary), _SEPARATOR + 1
        )
        symbols = code_to_symbol.fill_null(-1).to_numpy()[windows.codes]
        rows, counts = self._index.search(symbols, windows.starts, windows.lengths)
        matched = np.flatnonzero(counts)
        # Deduplicate windows so each phrase is located once, even if many items contain it.
        phrase_keys = np.stack(
            [rows[matched], counts[matched], windows.lengths[matched]]
        )
        (rows, counts, lengths), phrase_ids = np.unique(
            phrase_keys, axis=1, return_inverse=True
        )
        starts = self._index.locate(ranges(rows, counts))
        match_phrases = np.repeat(np.arange(len(rows)), counts)

        doc_phrases, documents = _distinct_pairs(
            match_phrases, self._document_at(starts)
        )
        item_phrases, items = _distinct_pairs(
            phrase_ids.ravel(), windows.items[matched]
        )
        low = np.searchsorted(item_phrases, doc_phrases)
        high = np.searchsorted(item_phrases, doc_phrases, "right")
        doc_item_pairs = _distinct_pairs(
            np.repeat(documents, high - low), items[ranges(low, high - low)]
        )
        return starts, lengths[match_phrases], *doc_item_pairs

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Merge overlapping or adjacent ranges of the sequence into per-document spans."""
        size = self.first[-1] + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(
            starts + lengths, minlength=size
        )
        boundaries = np.flatnonzero(np.diff(np.cumsum(deltas) > 0, prepend=False))
        starts, stops = boundaries[::2], boundaries[1::2]
        documents = self._document_at(starts)

        data, byte_offsets = flatten_strings(self._texts)
        utf8_continuations = np.flatnonzero(data & 0xC0 == 0x80)

        def to_char_offsets(byte_positions: np.ndarray) -> np.ndarray:
            bounds = np.stack([byte_offsets[documents], byte_positions])
            return np.diff(
                bounds - np.searchsorted(utf8_continuations, bounds), axis=0
            )[0]

        fields = {
            "first_word": starts - self.first[documents],
            "n_words": stops - starts,
            "start": to_char_offsets(self.words.starts[starts - documents]),
            "stop": to_char_offsets(self.words.stops[stops - documents - 1]),
        }
        spans = pa.record_batch(fields).to_struct_array()
        return list_array(spans, np.searchsorted(starts, self.first))


def _search_shard(batch: pa.RecordBatch, windows: _Windows) -> pa.Array:
    """Search a shard for the windows and merge the matches with those from previous passes."""
    shard = _Shard(batch["text"])
    starts, lengths, documents, items = shard.find(windows)

    prev_spans, offsets = flatten_lists(batch["spans"])
    prev_starts = (
        shard.first[offsets_to_row_indices(offsets)]
        + prev_spans.field("first_word").to_numpy()
    )
    spans = shard.spans(
        np.append(starts, prev_starts),
        np.append(lengths, prev_spans.field("n_words").to_numpy()),
    )
    item_ids = [set(ids) for ids in batch["item_ids"].to_pylist()]
    for document, item_id in zip(
        documents, windows.item_ids.take(items).to_pylist(), strict=True
    ):
        item_ids[document].add(item_id)

    merged_spans, offsets = flatten_lists(spans)
    fields = {
        "n_words": np.diff(shard.words.offsets),
        "n_hit": row_sums(merged_spans.field("n_words").to_numpy(), offsets),
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        "spans": spans,
    }
    return pa.record_batch(fields).to_struct_array()


def _search(windows: Broadcast, prev_matches: Column, shard_bytes: int) -> Column:
    @arrow_udf(_MATCHES_SCHEMA)
    def search(
        stream: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        batches = (
            pa.record_batch(list(cols), ["item_ids", "spans", "text"])
            for cols in stream
        )
        for shard in rebatch_by_bytes(batches, shard_bytes):
            yield _search_shard(shard, windows.value)

    return search(prev_matches["item_ids"], prev_matches["spans"], sanitized_text())


def _split_into_blocks(
    items: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Recursively hash-partition items until each block fits ``block_bytes`` or has one item."""
    total_bytes, n_items = items.agg(
        F.sum(octet_length("text") + 16), count("*")
    ).first()
    if n_items <= 1 or total_bytes <= block_bytes:
        yield items.toArrow()
        return
    n_partitions = min(total_bytes // block_bytes + 1, n_items)
    partition_id = pmod(xxhash64(lit(depth), "item_id", "text"), lit(n_partitions))
    for i in range(n_partitions):
        yield from filter(
            len,
            _split_into_blocks(items.where(partition_id == i), block_bytes, depth + 1),
        )


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shard_bytes: int,
    block_bytes: int,
) -> tuple[DataFrame, str]:
    """Add a temporary struct column of match results. Return the DataFrame and the column name."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitized_text().alias("text")
    )
    match_col = temp_column_name()
    empty_matches = struct(
        array().cast("array<string>").alias("item_ids"),
        array().cast(_SPANS_TYPE).alias("spans"),
    )
    result = docs.withColumn(match_col, empty_matches)
    for block_index, block in enumerate(
        _split_into_blocks(items.where("text != ''").distinct(), block_bytes)
    ):
        if block_index:
            # Materialize the previous pass so executors hold only one block at a time.
            result = materialize(result, "searched")
        windows = broadcast_with_class(
            docs.sparkSession, _Windows.of(block, window_words)
        )
        result = result.withColumn(
            match_col, _search(windows, col(match_col), shard_bytes)
        )
    return result, match_col


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = BATCH_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id`` and ``text`` rows.

    ``n_words`` is the word count and ``n_hit`` the number of words covered by a matching window.
    ``item_ids`` lists the distinct matching items, sorted as strings. ``spans`` holds the runs of
    matched words, with ``start`` and ``stop`` as zero-based character offsets.

    Null or empty text in either input has no words. A text larger than ``shard_bytes`` produces
    an oversized shard. Items with a null id still match but are omitted from ``item_ids``. Rows
    are searched independently, including duplicates. Other columns are preserved unless they share
    a name with an output column. An empty benchmark produces no matches, and empty ``docs``
    produces an empty result.
    """
    result, match_col = _with_matches(
        docs, benchmark, window_words, shard_bytes, block_bytes
    )
    return with_struct_fields(result, col(match_col)).drop(match_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, leaving the rest unchanged."""
    result, match_col = _with_matches(
        docs, benchmark, window_words, BATCH_BYTES, BLOCK_BYTES
    )
    return result.where(col(match_col)["n_hit"] == 0).drop(match_col)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``, as an alternative to dropping the whole document."""
    starts = array_prepend(spans["stop"], lit(0).cast("bigint"))
    stops = array_append(spans["start"], length(text).cast("bigint"))
    segments = zip_with(
        starts, stops, lambda start, stop: text.substr(start + 1, stop - start)
    )
    return when(F.size(spans) > 0, array_join(segments, "")).otherwise(text)
