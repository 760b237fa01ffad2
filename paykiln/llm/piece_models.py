"""SentencePiece models, and the condition under which tokens can be counted per word.

SentencePiece encodes a space as a word boundary marker at the start of the next piece, and prepends
one more marker to the text. If no piece contains a marker after any other character, a text can be
split on a single space: the marker prepended to the second segment represents the removed space.
"""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from paykiln.llm.arrays import rebatch_by_bytes, flatten_lists
from paykiln.llm.vocabulary import BYTES_PER_CALL, PROBE_TEXT, read_tokenizer

_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def cut_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return the flattened words with per-text offsets.

    Splits only on a space between two ASCII word characters, which normalisation never changes.
    """
    words, offsets = flatten_lists(pc.split_pattern_regex(texts, r"\b \b"))
    return words.cast(pa.large_binary()), offsets


class SentencePieceModel:
    """A SentencePiece model that adds no BOS or EOS token. Parsed lazily, once per process."""

    def __init__(self, model_proto: bytes) -> None:
        self._definition = model_proto

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def lengths(self, words: pa.Array) -> pa.Array:
        """Return the token count of each word."""
        batches = rebatch_by_bytes([words.cast(pa.large_string())], BYTES_PER_CALL)
        encoded = (
            self._processor.encode(batch.to_pylist(), num_threads=1)
            for batch in batches
        )
        return pa.array(
            np.fromiter(
                (len(ids) for id_lists in encoded for ids in id_lists), np.int32
            )
        )

    def respects_boundaries(self) -> bool:
        """Check that per-word counting is valid, using the vocabulary and a probe text."""
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        if any(
            map(
                re.compile(f"[^{_WORD_BOUNDARY_MARKER}]{_WORD_BOUNDARY_MARKER}").search,
                pieces,
            )
        ):
            return False
        words = (
            cut_at_spaces(pa.array([PROBE_TEXT]))[0].cast(pa.large_string()).to_pylist()
        )
        per_word_ids = [id_ for word in words for id_ in self._processor.encode(word)]
        return per_word_ids == self._processor.encode(PROBE_TEXT)


def load_sentencepiece_model(path: str) -> SentencePieceModel:
    """Load a SentencePiece model, raising ValueError if it cannot be applied per word."""
    model = SentencePieceModel(read_tokenizer(path))
    if not model.respects_boundaries():
        raise ValueError(f"the tokens of {path} reach across white space")
    return model
