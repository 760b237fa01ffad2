"""Text metrics used by quality rules, computed lazily for a batch of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from paykiln.llm.arrays import (
    ASCII_SPACE,
    Words,
    byte_lookup_table,
    flatten_strings,
    in_byte_class,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_starts,
    split_words,
)

_SYMBOLS = byte_lookup_table(b"#*$%&|<>")
_CHARACTER_STARTS = ~byte_lookup_table(range(0x80, 0xC0))
_LINE_BYTES = ~byte_lookup_table(b"\n")

# Repetition is detected on n-grams of 1 + 1 + 2 + 4 = 8 words, built by prefix doubling.
_WINDOW_STEPS = (1, 2, 4)

METRIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_letters",
    "n_capitals",
)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Map values to dense integer codes, where equal values share a code."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


class Measures:
    """Exposes each metric in ``METRIC_NAMES`` as an array with one count per text.

    Words are delimited by ASCII whitespace, and lines by line feeds.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        self._data, self._offsets = flatten_strings(texts)

    def __len__(self) -> int:
        return len(self._texts)

    def where(self, mask: np.ndarray) -> "Measures":
        """Filter the texts by a boolean mask, preserving any cached metrics."""
        filtered = Measures(self._texts.filter(mask))
        for name in vars(self).keys() & METRIC_NAMES:
            setattr(filtered, name, getattr(self, name)[mask])
        return filtered

    def _count(self, byte_class: np.ndarray) -> np.ndarray:
        return row_sums(in_byte_class(self._data, byte_class), self._offsets)

    def _count_distinct(self, values: pa.Array, row_indices: np.ndarray) -> np.ndarray:
        keys = np.sort(row_indices << 32 | _dictionary_encode(values))
        return np.bincount(keys[run_starts(keys)] >> 32, minlength=len(self))

    @cached_property
    def _words(self) -> Words:
        return split_words(self._data, self._offsets, ~ASCII_SPACE)

    @cached_property
    def _lines(self) -> tuple[pa.Array, np.ndarray]:
        lines = split_words(self._data, self._offsets, _LINE_BYTES)
        data, offsets = flatten_strings(lines.values)
        has_word = row_sums(in_byte_class(data, ~ASCII_SPACE), offsets) > 0
        return (
            lines.values.filter(has_word),
            offsets_to_row_indices(lines.offsets)[has_word],
        )

    @cached_property
    def _letters_and_capitals(self) -> list[np.ndarray]:
        code_points = np.frombuffer(
            self._data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        offsets = lengths_to_offsets(self._count(_CHARACTER_STARTS))
        is_present = np.bincount(code_points) > 0
        counts = []
        for predicate in (str.isalpha, str.isupper):
            is_match = is_present.copy()
            is_match[is_present] = [
                predicate(chr(code_point)) for code_point in np.flatnonzero(is_present)
            ]
            counts.append(row_sums(is_match[code_points], offsets))
        return counts

    @cached_property
    def n_words(self) -> np.ndarray:
        """Total number of words."""
        return np.diff(self._words.offsets)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words."""
        return self._count(_CHARACTER_STARTS & ~ASCII_SPACE)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of symbol characters (``#*$%&|<>``)."""
        return self._count(_SYMBOLS)

    @cached_property
    def n_letters(self) -> np.ndarray:
        """Number of letters in any script."""
        return self._letters_and_capitals[0]

    @cached_property
    def n_capitals(self) -> np.ndarray:
        """Number of uppercase characters in any script."""
        return self._letters_and_capitals[1]

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return np.bincount(self._lines[1], minlength=len(self))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        return self.n_lines - self._count_distinct(*self._lines)

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        """Number of distinct words."""
        return self._count_distinct(
            self._words.values, offsets_to_row_indices(self._words.offsets)
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by an 8-gram that occurs more than once in the text.

        An n-gram can only repeat if both halves do, so most start positions are pruned early. Word
        codes include the row index, so an n-gram that crosses into the next text never matches.
        """
        total_words = len(self._words.values)
        starts = np.arange(total_words)
        codes = _dictionary_encode(
            pa.array(
                offsets_to_row_indices(self._words.offsets) * total_words
                + _dictionary_encode(self._words.values)
            )
        )
        for step in _WINDOW_STEPS:
            code_at = np.full(total_words + step, -1)
            code_at[starts] = np.where(np.bincount(codes)[codes] > 1, codes, -1)
            starts = np.flatnonzero(
                (code_at[:total_words] >= 0) & (code_at[step:] >= 0)
            )
            codes = _dictionary_encode(
                pa.array(code_at[starts] * total_words + code_at[starts + step])
            )
        repeat_starts = starts[np.bincount(codes)[codes] > 1]
        is_covered = np.zeros(total_words, bool)
        for offset in range(1 + sum(_WINDOW_STEPS)):
            is_covered[repeat_starts + offset] = True
        return row_sums(is_covered, self._words.offsets)
