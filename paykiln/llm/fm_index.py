"""An FM-index over a sequence of integer symbols, with vectorized phrase search.

See Ferragina and Manzini, "Opportunistic data structures with applications". The wavelet tree is
stored as a wavelet matrix: level by level, without pointers.
"""

import numpy as np

from paykiln.llm.arrays import lengths_to_offsets, run_starts

# Terminates the sequence and must not appear anywhere else in it.
SENTINEL = 0

# Suffix array sampling interval. Locating an occurrence takes fewer steps than this.
SAMPLE_RATE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling."""
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    base = max(size, int(rank.max()) + 1)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = (
            rank[suffixes] * base + rank[np.minimum(suffixes + prefix_length, size - 1)]
        )
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_first = run_starts(keys[key_order])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_first)
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        prefix_length *= 2
    return order


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, a stable partition with zeros before ones."""
        ones = self.rank(positions)
        return np.where(bits, self._zeros + ones, positions - ones)


class WaveletTree:
    """Answers symbol rank queries using one bit vector per symbol bit.

    Levels partition by the least significant bit first, so symbols are sorted after the last level.
    A traversal therefore ends at the symbol's rank plus the total count of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(max(int(symbols.max()).bit_length(), 1)):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its given position, plus all smaller symbols."""
        for level, bits in enumerate(self._levels):
            positions = bits.descend(positions, symbols & (1 << level) != 0)
        return positions

    def own_sorted_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the :meth:`sorted_rank` of the symbol stored at each position."""
        for bits in self._levels:
            positions = bits.descend(positions, bits.get(positions))
        return positions


class FMIndex:
    """Finds phrases in a ``SENTINEL``-terminated sequence without storing the original sequence."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE) -> None:
        suffixes = suffix_array(symbols)
        self._size = len(symbols)
        self._largest = symbols.max()
        self._transform = WaveletTree(symbols[suffixes - 1])
        is_sampled = suffixes % sample_rate == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and the match count for each phrase.

        A phrase is ``symbols[start : start + length]``. Its backward search stops as soon as its
        row range is empty. Negative symbols never match.
        """
        rows = np.repeat([[0], [self._size]], len(starts), axis=1)
        for step in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((rows[0] < rows[1]) & (lengths >= step))
            symbol = symbols[starts[active] + lengths[active] - step]
            in_range = (symbol >= 0) & (symbol <= self._largest)
            rows[:, active] = (
                self._transform.sorted_rank(symbol, rows[:, active]) * in_range
            )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's sequence position by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            found = self._sampled.get(rows)
            positions[pending[found]] = (
                self._samples[self._sampled.rank(rows[found])] + steps
            )
            rows = self._transform.own_sorted_rank(rows[~found])
            pending = pending[~found]
            steps += 1
        return positions
