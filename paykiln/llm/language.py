"""Language identification with hyperdimensional profiles.

Every letter has a fixed random bipolar vector. A trigram vector *binds* its letter vectors by
rotating each by its position and multiplying them. A text vector *bundles* its trigram vectors by
summing them, and a language prototype bundles its texts. Texts are assigned to the nearest
prototype by cosine similarity (Joshi, Halseth and Kanerva, "Language geometry using random
indexing").

Letters are lowercased, and each run of non-letters collapses to one separator. A trigram's weight
is ``1 + floor(log2(count))`` within a text, so a repeated line cannot dominate. All sums are
integers, so results do not depend on partitioning.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from paykiln.llm.arrays import (
    Rows,
    rebatch_by_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_starts,
)
from paykiln.llm.columns import map_column, sanitized_text, with_struct_fields

UNDETERMINED = "und"

# At this dimensionality, unrelated vectors have a cosine similarity of 0 +/- 0.022.
DIMENSIONS = 2048

# Scores below this threshold are at chance level, as seen for text in an unknown script.
MIN_SCORE = 0.07

# Limit on distinct labels, since prototypes are collected to the driver and sent to every task.
MAX_LANGUAGES = 1024

# A trigram and its text index are packed into one 64-bit key. Every letter fits in 18 bits.
_LETTER_BITS, _TEXT_BITS = 18, 9
_GAP = 0

_GROUP_BYTES = 2**20
_TRIGRAMS_PER_STEP = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """Prototype vectors, stored as a matrix with one row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int


def _limit_batch_size(stream: Iterable[Rows]) -> Iterator[Rows]:
    """Yield batches whose row indices fit in the packed keys of :func:`_weighted_trigrams`."""
    for batch in rebatch_by_bytes(stream, _GROUP_BYTES):
        for start in range(0, len(batch), 2**_TEXT_BITS):
            yield batch[start : start + 2**_TEXT_BITS]


def _weighted_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct trigrams with text indices and weights, sorted by trigram."""
    padded = [f" {text} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    letter_lookup = np.bincount(code_points)
    for code in np.flatnonzero(letter_lookup).tolist():
        letter_lookup[code] = ord(chr(code).lower()[0]) if chr(code).isalpha() else _GAP
    letters = letter_lookup[code_points]

    keep_mask = letters != _GAP
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    letters = letters[keep_mask]
    text_indices = offsets_to_row_indices(offsets)[keep_mask]

    trigrams = (letters[:-2] << _LETTER_BITS | letters[1:-1]) << _LETTER_BITS | letters[
        2:
    ]
    keys = (trigrams << _TEXT_BITS | text_indices[:-2])[
        text_indices[:-2] == text_indices[2:]
    ]
    keys, counts = np.unique(keys, return_counts=True)
    return keys >> _TEXT_BITS, keys & (2**_TEXT_BITS - 1), np.frexp(counts)[1]


def _trigram_vectors(trigrams: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Encode trigrams as bipolar vectors. On packed bits, roll rotates and XOR multiplies."""
    codes = [
        trigrams >> (pos * _LETTER_BITS) & (2**_LETTER_BITS - 1) for pos in range(3)
    ]
    letters, codes = np.unique(codes, return_inverse=True)
    hashers = (hashlib.shake_128(f"{seed}:{letter}".encode()) for letter in letters)
    vectors = np.frombuffer(
        b"".join(h.digest(dimensions // 8) for h in hashers), np.uint8
    )
    vectors = vectors.reshape(len(letters), -1)
    rotated = [
        np.roll(vectors, pos, axis=1)[indices] for pos, indices in enumerate(codes)
    ]
    bits = np.unpackbits(rotated[0] ^ rotated[1] ^ rotated[2], axis=1).view(np.int8)
    return (1 - 2 * bits).astype(np.float32)


def _bundle_texts(
    texts: pa.Array, bundle_ids: np.ndarray, dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the summed text vectors per bundle and a mask of the bundles that contain letters."""
    trigrams, text_indices, weights = _weighted_trigrams(texts)
    n_bundles = bundle_ids.max() + 1
    rows = bundle_ids[text_indices]
    is_first = run_starts(trigrams)
    distinct = trigrams[is_first]
    columns = np.cumsum(is_first) - 1
    bundles = np.zeros((n_bundles, dimensions))
    for start in range(0, len(distinct), _TRIGRAMS_PER_STEP):
        vectors = _trigram_vectors(
            distinct[start : start + _TRIGRAMS_PER_STEP], dimensions, seed
        )
        chunk = slice(*np.searchsorted(columns, [start, start + len(vectors)]))
        flat_indices = rows[chunk] * len(vectors) + columns[chunk] - start
        weight_matrix = np.bincount(
            flat_indices, weights[chunk], n_bundles * len(vectors)
        )
        bundles += weight_matrix.reshape(n_bundles, -1).astype(np.float32) @ vectors
    return bundles, np.bincount(rows, minlength=n_bundles) > 0


def _check_language_count(n_languages: int) -> None:
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")


def _sum_by_language(
    dimensions: int, seed: int, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(dimensions, np.int64))
    for batch in _limit_batch_size(stream):
        labels = batch["lang"].dictionary_encode()
        bundles, has_letters = _bundle_texts(
            batch["text"], labels.indices.to_numpy(), dimensions, seed
        )
        for index in np.flatnonzero(has_letters):
            totals[labels.dictionary[index].as_py()] += bundles[index].astype(np.int64)
        _check_language_count(len(totals))
    for language, total in totals.items():
        yield pa.record_batch({"lang": [language], "sums": [total]})


def learn_profiles(
    labelled: DataFrame, dimensions: int = DIMENSIONS, seed: int = 0
) -> LanguageProfiles:
    """Train one prototype per ``lang`` by summing the vectors of its ``text`` values.

    Each task pre-aggregates to one vector per language. Rows with a null label or no letters are
    ignored. Duplicate rows are counted each time.
    """
    if dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8")
    totals = (
        labelled.where(col("lang").isNotNull())
        .select(col("lang").cast("string"), sanitized_text().alias("text"))
        .mapInArrow(
            partial(_sum_by_language, dimensions, seed),
            "lang string, sums array<bigint>",
        )
        .select("lang", posexplode("sums").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        # Collecting one extra row is enough to detect that MAX_LANGUAGES is exceeded.
        .orderBy("lang", "dimension")
        .limit(MAX_LANGUAGES * dimensions + 1)
        .toArrow()
    )
    languages = tuple(totals["lang"].unique().to_pylist())
    _check_language_count(len(languages))
    return LanguageProfiles(
        languages, totals["value"].to_numpy().reshape(-1, dimensions), seed
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _nearest_language(profiles: LanguageProfiles) -> Column:
    def nearest_language(stream: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([*profiles.languages, UNDETERMINED])
        prototypes = _normalize_rows(profiles.prototypes.astype(np.float64))
        for texts in _limit_batch_size(stream):
            text_indices = np.arange(len(texts))
            vectors, has_letters = _bundle_texts(
                texts, text_indices, prototypes.shape[1], profiles.seed
            )
            # Append a column for UNDETERMINED that scores below any cosine similarity.
            cosines = np.c_[
                _normalize_rows(vectors) @ prototypes.T, np.full(len(texts), -2)
            ].round(9)
            best = np.where(has_letters, cosines.argmax(axis=1), len(prototypes))
            scores = cosines[text_indices, best].clip(0, 1)
            yield pa.StructArray.from_arrays(
                [labels.take(best), scores], ["lang_pred", "score"]
            )

    return map_column(
        sanitized_text(), nearest_language, "lang_pred string, score double"
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the predicted language (``lang_pred``) and its cosine similarity (``score``).

    Each row is classified from its full ``text`` alone. Null text or text without letters gets
    ``und`` with score 0, as does every row if ``profiles`` is empty. Ties resolve to the first
    language by name. Other columns are preserved unless they share a name with an output column.
    Empty input produces an empty result.
    """
    return with_struct_fields(docs, _nearest_language(profiles))


def keep_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows whose text has letters and reaches ``min_score`` for a trained language."""
    prediction = _nearest_language(profiles)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
