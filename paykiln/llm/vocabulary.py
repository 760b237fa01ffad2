"""Tokenizer loading, and pre-tokenization for encoding text word by word.

A *safe boundary* occurs before whitespace that follows non-whitespace, and before punctuation that
follows an ASCII letter. Supported tokenizers never merge or use context across one, so a text's
token ids are the concatenated ids of its *words*, the segments between these boundaries.
Words repeat often, so most can be served from a cache.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_extract_all
from tokenizers import Encoding, Tokenizer

from paykiln.llm.arrays import (
    ASCII_SPACE,
    binary_array,
    rebatch_by_bytes,
    byte_lookup_table,
    flatten_strings,
    in_byte_class,
    list_array,
    lengths_to_offsets,
)
from paykiln.llm.columns import broadcast_with_class

# Tokenizer files are broadcast, so larger ones are rejected.
MAX_FILE_BYTES = 64 * 2**20

# Input bytes per tokenizer call. The tokenizer needs over 100 times this much memory.
BYTES_PER_CALL = 2**16

# Size limit for the per-task cache of words and their results.
TABLE_BYTES = 48 * 2**20

# Words are encoded in groups of this size to amortize the per-sequence overhead.
_WORDS_PER_SEQUENCE = 256

_PUNCTUATION = ".,;:!?"
_MARK_BYTES = byte_lookup_table(_PUNCTUATION.encode())
_LETTER_BYTES = byte_lookup_table(ascii_letters.encode())
_WORD_PATTERN = (
    rf"(?U)\s*+\S(?:[^\s{_PUNCTUATION}]++|(?<![A-Za-z])[{_PUNCTUATION}])*+|\s++"
)

# Non-ASCII whitespace characters (the last is U+3000), as UTF-8 bytes packed into integers.
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(code_point).encode())
    for code_point in range(0x80, 0x3001)
    if chr(code_point).isspace()
]

# Covers the cases in which unsupported tokenizers use context across whitespace.
PROBE_TEXT = "It's  12 345, e.g.: so.\n\n\tOf the\r\n (end)!\n\xa0 \N{COMBINING ACUTE ACCENT} \xe9 "


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a file name against the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pretokenize(text: Column) -> Column:
    """Split a text column into an array of words at every safe boundary."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe boundaries before ASCII bytes, over all UTF-8 offsets including the end."""
    is_space = in_byte_class(data, ASCII_SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    previous_bytes = [
        data[np.maximum(after_multibyte - lag, 0)].astype(np.int32) for lag in (1, 2, 3)
    ]
    two_bytes = previous_bytes[0] | previous_bytes[1] << 8
    follows_space = np.isin(
        [two_bytes, two_bytes | previous_bytes[2] << 16], _MULTIBYTE_SPACES
    ).any(axis=0)
    is_boundary[after_multibyte[follows_space]] = False
    is_boundary[1:-1] |= (
        in_byte_class(data, _LETTER_BYTES)[:-1] & in_byte_class(data, _MARK_BYTES)[1:]
    )
    return is_boundary


def cut_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and return it with each text's offsets into it."""
    data, offsets = flatten_strings(texts)
    is_boundary = _safe_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _symbol_to_byte_map() -> dict[str, int]:
    """Map byte-level symbols to bytes. Visible Latin-1 maps to itself; other symbols start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


class Vocabulary:
    """A tokenizer that adds no special tokens and neither truncates nor pads.

    It is serialized as its JSON definition and parsed once in each process that uses it.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per worker process, so disable the library's multithreading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encodings(self, sequences: pa.Array) -> Iterator[Encoding]:
        for batch in rebatch_by_bytes(
            [sequences.cast(pa.large_string())], BYTES_PER_CALL
        ):
            yield from self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )

    def _ids(self, sequences: pa.Array) -> np.ndarray:
        encoded = (encoding.ids for encoding in self._encodings(sequences))
        return np.fromiter(chain.from_iterable(encoded), np.int32)

    def respects_boundaries(self) -> bool:
        """Check whether word-by-word encoding is safe, based on the added tokens and a probe text."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        find_delimiter = re.compile(rf"[\s{_PUNCTUATION}]").search
        if any(
            token.rstrip or token.single_word or find_delimiter(token.content)
            for token in added_tokens
        ):
            return False
        probe = pa.array([PROBE_TEXT])
        return np.array_equal(self._ids(probe), self._ids(cut_into_words(probe)[0]))

    def lengths(self, words: pa.Array) -> pa.Array:
        """Return the token count of each word."""
        return pa.array(np.fromiter(map(len, self._encodings(words)), np.int32))

    @cached_property
    def pieces(self) -> pa.Array:
        """The decoded bytes of each token in a byte-level vocabulary, indexed by token id."""
        symbol_to_byte = _symbol_to_byte_map()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        bytes_by_id = {
            id_: (
                token.encode()
                if id_ in added_tokens
                else bytes(map(symbol_to_byte.__getitem__, token))
            )
            for token, id_ in self._tokenizer.get_vocab().items()
        }
        return pa.array(
            [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)],
            pa.large_binary(),
        )

    def ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, for a byte-level vocabulary.

        Adjacent words that meet at a safe boundary are encoded as one sequence. The tokens decode
        to the original bytes, so their byte lengths determine where each word's ids begin.
        """
        data, offsets = flatten_strings(words)
        is_sequence_boundary = ~_safe_boundaries(data)[offsets]
        is_sequence_boundary[::_WORDS_PER_SEQUENCE] = True
        token_ids = self._ids(binary_array(data, offsets[is_sequence_boundary]))
        token_lengths = np.diff(flatten_strings(self.pieces)[1])
        return list_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(token_lengths[token_ids]), offsets),
        )


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file as bytes, rejecting files too large to broadcast."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()


def load_vocabulary(path: str, byte_level: bool = False) -> Vocabulary:
    """Load a ``tokenizers`` file and validate that it supports word-by-word encoding."""
    definition = read_tokenizer(path).decode()
    config = json.loads(definition)
    vocabulary = Vocabulary(definition)
    if byte_level and (
        config["normalizer"] or (config["decoder"] or {}).get("type") != "ByteLevel"
    ):
        raise ValueError(f"{path} is not a lossless byte-level tokenizer")
    if not vocabulary.respects_boundaries():
        raise ValueError(f"the tokens of {path} reach across white space")
    return vocabulary


def broadcast_vocabulary(
    spark: SparkSession, path: str, byte_level: bool = False
) -> Broadcast:
    """Broadcast a tokenizer so that executors do not need a local copy of its file."""
    return broadcast_with_class(spark, load_vocabulary(path, byte_level))


class WordTable:
    """A cache of one value per distinct word, computed on first lookup.

    The cache is cleared once it exceeds ``max_bytes``, which affects performance but not results.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = TABLE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._clear()

    def _clear(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._values = self._compute(self._words)

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the value of each word, computing it on a cache miss."""
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._clear()
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = encoded.dictionary
        self._values = pa.concat_arrays(
            [self._values, self._compute(self._words[n_cached:])]
        )
        return self._values.take(encoded.indices[n_cached:])
