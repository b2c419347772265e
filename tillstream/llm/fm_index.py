"""An FM-index over a sequence of word ids (Ferragina and Manzini, 2000).

All operations are vectorized, so a task searches every phrase and locates every occurrence at once.
"""

import numpy as np

from tillstream.llm.words import counts_to_offsets, concat_ranges, find_run_boundaries

# Suffix array sampling interval, in text positions; locating an occurrence takes fewer steps than this.
SAMPLE_RATE = 16


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = counts_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & np.uint64(1) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (the wavelet matrix of Claude and Navarro, 2012).

    Levels start at the least significant bit, so the symbols end in sorted order. Descending by rank
    thus gives the count of smaller symbols plus the symbol's own rank, which is one LF-mapping step.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to the leaf level along its symbol's path, using the stored symbol by default."""
        for level, bit_vector in enumerate(self._levels):
            is_set = (
                bit_vector.at(positions)
                if symbols is None
                else symbols & (1 << level) != 0
            )
            ranks = bit_vector.rank(positions)
            positions = np.where(is_set, bit_vector.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """An FM-index over positive integer symbols. It stores neither the text nor the full suffix array."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols.astype(np.int32), np.int32(0))
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._rows = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search on slices of ``symbols``; return each one's first matching row and match count.

        Symbol 0 represents an out-of-vocabulary word.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._rows)
        oov_prefix_sums = counts_to_offsets(symbols == 0)
        high[oov_prefix_sums[starts + lengths] > oov_prefix_sums[starts]] = 0
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (step < lengths))
            symbol = symbols[starts[active] + lengths[active] - 1 - step]
            low[active], high[active] = self._preceding.descend(
                np.stack([low[active], high[active]]), symbol
            )
        return low, high - low

    def locate(self, start_rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the text position of every row in the given ranges by stepping back to a sampled row."""
        rows = concat_ranges(start_rows, counts)
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.descend(rows[~is_sampled])
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling on tied suffixes. ``text`` must end in a unique 0 sentinel."""
    size = len(text)
    bits_per_symbol = max(1, int(text.max()).bit_length())
    prefix_length = 63 // bits_per_symbol
    padded = np.concatenate([text, np.zeros(prefix_length, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << bits_per_symbol | padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        boundaries = find_run_boundaries(keys[sort_order])
        run_lengths = np.diff(boundaries)
        suffix_array[rows], ranks[suffixes] = suffixes, np.repeat(
            rows[boundaries[:-1]], run_lengths
        )
        tied_indices = concat_ranges(
            boundaries[:-1][run_lengths > 1], run_lengths[run_lengths > 1]
        )
        rows = rows[tied_indices]
        suffixes = suffixes[tied_indices]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array
