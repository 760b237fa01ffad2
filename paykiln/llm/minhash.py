"""Executor-side steps of near-duplicate detection: shingling, MinHash and posting list merging."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from paykiln.llm.arrays import (
    ASCII_SPACE,
    flatten_strings,
    flatten_lists,
    lower_ascii,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    row_sums,
    run_starts,
    split_words,
)

# Prefixes are sized so that any pair meeting the match threshold has at least this many collisions.
# Unrelated documents occasionally share one coordinate, but rarely this many.
PREFIX_COLLISIONS = 4

# Number of coordinates to compare before pruning candidates that can no longer reach the threshold.
_SKIP_STEP = 32

# Multipliers from the SplitMix64 finalizer.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class SimilarityConfig:
    """Thresholds for linking two documents as near-duplicates.

    Their word shingle sets must have a Jaccard similarity of at least ``min_percent``, and their
    signatures must agree on at least ``min_matches`` of the ``coordinates``. ``min_matches`` limits
    the false negative rate at the similarity threshold to ``miss_probability``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 64
    miss_probability: float = 1e-7

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 < self.min_percent <= 100
            and self.coordinates <= 256
        ):
            raise ValueError(
                "expected a word per shingle, a percentage and up to 256 coordinates"
            )
        if self.min_matches < PREFIX_COLLISIONS:
            raise ValueError("so low a similarity needs more coordinates")

    @cached_property
    def min_matches(self) -> int:
        """Minimum number of matching coordinates, derived from the binomial CDF.

        Each coordinate matches with probability equal to the Jaccard similarity.
        """
        n, p = self.coordinates, self.min_percent / 100
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(probability <= self.miss_probability for probability in cdf)

    def holds(self, overlap, size_a, size_b):
        """Check the Jaccard threshold from intersection and set sizes (arrays or columns)."""
        return 100 * overlap >= self.min_percent * (size_a + size_b - overlap)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _HASH_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _HASH_MULTIPLIERS[1]
    return values ^ values >> 31


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as a ragged array of sorted 64-bit hashes."""
    data, offsets = flatten_strings(texts)
    words = split_words(lower_ascii(data), offsets, ~ASCII_SPACE)
    encoded = words.values.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

    # Right-pad each text so that texts shorter than a shingle still produce one.
    padding = shingle_words - 1
    n_words = np.diff(words.offsets)
    padded = np.insert(
        hashes[encoded.indices.to_numpy()], np.repeat(words.offsets[1:], padding), 0
    )
    window_hashes = np.zeros(len(padded) - padding, np.uint64)
    for pos in range(shingle_words):
        window_hashes = _mix_hash(
            window_hashes + padded[pos : pos + len(window_hashes)]
        )
    counts = np.maximum(n_words - padding, n_words > 0)
    shingles = window_hashes[
        ranges(words.offsets[:-1] + padding * np.arange(len(texts)), counts)
    ]

    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = run_starts(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def signatures(
    shingles: np.ndarray, offsets: np.ndarray, coordinates: int
) -> np.ndarray:
    """Compute one MinHash signature per shingle set. Empty sets get a row of zeros.

    Each entry is the minimum shingle hash under that coordinate's permutation of the 64-bit
    integers, with the lowest byte replaced by the coordinate index.
    """
    non_empty = np.diff(offsets) > 0
    result = np.zeros((len(non_empty), coordinates), np.uint64)
    if non_empty.any():
        starts = offsets[:-1][non_empty]
        permuted = np.empty_like(shingles)
        multipliers = _mix_hash(np.arange(1, coordinates + 1, dtype=np.uint64)) | 1
        for coordinate, multiplier in enumerate(multipliers):
            minhashes = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts
            )
            result[non_empty, coordinate] = minhashes >> 8 << 8 | coordinate
    return result.view(np.int64)


class Block:
    """A bounded batch of documents with their prefixes, signatures and shingle sets."""

    def __init__(self, members: pa.StructArray) -> None:
        self.doc_ids = members.field("doc_id").to_numpy()
        self.signatures = (
            members.field("signature").flatten().to_numpy().reshape(len(members), -1)
        )
        prefixes, self.prefix_offsets = flatten_lists(members.field("prefix"))
        self.prefixes = prefixes.to_numpy()
        self.shingles, self.offsets = flatten_lists(members.field("shingles"))
        self.sizes = np.diff(self.offsets)

    @cached_property
    def _postings(self) -> tuple[np.ndarray, np.ndarray]:
        entry_order = np.argsort(self.prefixes)
        return (
            self.prefixes[entry_order],
            offsets_to_row_indices(self.prefix_offsets)[entry_order],
        )

    def matches(
        self,
        prefix: np.ndarray,
        signature: np.ndarray,
        is_eligible: np.ndarray,
        min_matches: int,
    ) -> np.ndarray:
        """Return indices of eligible documents with at least ``min_matches`` matching coordinates.

        Only the prefix's short posting lists are merged. To avoid scanning the long lists,
        candidates are compared directly with ``signature`` and pruned once they can no longer
        reach the threshold.
        """
        entries, documents = self._postings
        low = np.searchsorted(entries, prefix)
        high = np.searchsorted(entries, prefix, "right")
        collisions = np.bincount(
            documents[ranges(low, high - low)], minlength=len(is_eligible)
        )
        candidates = np.flatnonzero(is_eligible & (collisions >= PREFIX_COLLISIONS))
        mismatch_budget = np.full(len(candidates), len(signature) - min_matches)
        for start in range(0, len(signature), _SKIP_STEP):
            chunk = slice(start, start + _SKIP_STEP)
            mismatch_budget -= (
                self.signatures[candidates, chunk] != signature[chunk]
            ).sum(axis=1)
            candidates = candidates[mismatch_budget >= 0]
            mismatch_budget = mismatch_budget[mismatch_budget >= 0]
        return candidates


def spanning_links(
    left: Block, right: Block, components: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the verified near-duplicate links between two blocks.

    ``components`` holds the known component labels for ``left`` followed by ``right``, and is
    updated in place. Pairs already in the same component are skipped.
    """
    encoded = pa.concat_arrays([left.shingles, right.shingles]).dictionary_encode()
    left_codes, right_codes = np.split(
        encoded.indices.to_numpy().astype(np.intp), left.offsets[-1:]
    )
    in_probe = np.zeros(len(encoded.dictionary), np.int32)
    right_components = components[len(left.doc_ids) :]

    for probe, doc_id in enumerate(left.doc_ids):
        prefix = left.prefixes[
            left.prefix_offsets[probe] : left.prefix_offsets[probe + 1]
        ]
        is_unconnected = right_components != components[probe]
        candidates = right.matches(
            prefix, left.signatures[probe], is_unconnected, similarity.min_matches
        )
        if not len(candidates):
            continue

        probe_codes = left_codes[left.offsets[probe] : left.offsets[probe + 1]]
        offsets = right.offsets[candidates[0] : candidates[-1] + 2]
        in_probe[probe_codes] = 1
        is_shared = in_probe[right_codes[offsets[0] : offsets[-1]]]
        in_probe[probe_codes] = 0
        overlap = np.add.reduceat(
            is_shared, offsets[:-1] - offsets[0], dtype=np.int32
        ).astype(np.int64)
        overlap = overlap[candidates - candidates[0]]
        linked = candidates[
            similarity.holds(overlap, len(probe_codes), right.sizes[candidates])
        ]

        if len(linked):
            linked_components, first_indices = np.unique(
                right_components[linked], return_index=True
            )
            yield from (
                (doc_id, right_id) for right_id in right.doc_ids[linked[first_indices]]
            )
            components[np.isin(components, linked_components)] = components[probe]
