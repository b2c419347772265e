"""Recompression of word sequences, used to select anchors for sliding windows.

Recompression (Jeż, 2015) repeatedly replaces runs of one symbol, and pairs of a *left* and a *right*
symbol, with new symbols. Here a new symbol's id is a hash of its parts and one bit of the id determines
its side, so all tasks in a cluster compute the same ids without a shared dictionary.

Level ``k`` merges only symbols of at most ``k`` words (restricted recompression: Kociumaka,
Radoszewski, Rytter and Waleń, 2024). Whether two words merge into one symbol then depends only on the
``1 + 2 + ... + k`` words on either side, the *margin*. Identical windows therefore have the same interior
symbols regardless of their position, and select the same anchor.
"""

from dataclasses import dataclass

import numpy as np

from tillstream.llm.words import (
    RollingHash,
    Words,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_run_boundaries,
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def recompress(symbols: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Run ``levels`` rounds of recompression and return the symbol ids and their boundaries as word offsets."""
    bounds = np.arange(len(symbols) + 1)
    for level in range(1, levels + 1):
        is_short = np.diff(bounds) <= level
        is_left = symbols & np.uint64(1 << level) != 0
        in_run = symbols[:-1] == symbols[1:]
        in_pair = is_left[:-1] & ~is_left[1:]
        # A run inherits the side of its symbol, so runs and pairs are merged in a single pass.
        is_boundary = np.ones(len(bounds), bool)
        is_boundary[1:-1] = ~(is_short[:-1] & is_short[1:] & (in_run | in_pair))
        splits = np.flatnonzero(is_boundary)
        sums = np.diff(
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols)])[splits]
        )
        symbols = np.where(np.diff(splits) > 1, mix64(sums + np.uint64(level)), sums)
        bounds = bounds[splits]
    return symbols, bounds


class Fingerprints:
    """128-bit fingerprints of word ranges, split into two signed 64-bit halves."""

    def __init__(self, word_hashes: np.ndarray):
        self.high = RollingHash(word_hashes)
        self.low = RollingHash(word_hashes, seed=1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
        """Return the ``high`` and ``low`` columns for each word range ``[start, end)``."""
        high, low = (
            hasher.hashes(starts, ends).view(np.int64)
            for hasher in (self.high, self.low)
        )
        return {"high": high, "low": low}


@dataclass(frozen=True)
class Stretches:
    """Runs of consecutive windows that share an anchor. Every window of every text belongs to exactly one run."""

    anchors: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray
    fingerprints: dict[str, np.ndarray]
    """Fingerprints of the full word range covered by each run's windows."""

    @classmethod
    def of(cls, words: Words, window_size: int) -> "Stretches":
        """Anchor each window on its longest interior symbol, hashed together with that symbol's margins.

        A window inside a long run has no complete interior symbol, so its own hash is the anchor.
        """
        levels = max(
            level for level in range(32) if 5 * level * (level + 1) <= 2 * window_size
        )
        margin = levels * (levels + 1) // 2
        hashes = words.hashes()
        symbols, bounds = recompress(hashes, levels)
        fingerprints = Fingerprints(hashes)

        starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - window_size + 1, 0)
        )
        bounds_before = counts_to_offsets(np.bincount(bounds))
        lo = bounds_before[starts + margin]
        hi = bounds_before[starts + window_size - margin + 1] - 1
        selected, has_symbol = -1 - starts, hi > lo
        selected[has_symbol] = _range_argmax(
            _compute_priorities(symbols, np.diff(bounds)),
            lo[has_symbol],
            hi[has_symbol],
        )

        run_bounds = find_run_boundaries(selected)
        run_starts = starts[run_bounds[:-1]]
        n_windows = np.diff(run_bounds)
        run_symbols = selected[run_bounds[:-1]]
        anchors = fingerprints.high.hashes(run_starts, run_starts + window_size)
        indices = run_symbols[run_symbols >= 0]
        anchors[run_symbols >= 0] = symbols[indices] + fingerprints.high.hashes(
            bounds[indices] - margin, bounds[indices + 1] + margin
        )
        return cls(
            anchors.view(np.int64),
            run_starts,
            n_windows,
            fingerprints.of(run_starts, run_starts + n_windows + window_size - 1),
        )


def _compute_priorities(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build sort keys that order symbols by length, id, then descending position (encoded in the low bits)."""
    length_bits = np.minimum(lengths, 255).astype(np.uint64) << np.uint64(56)
    return (
        length_bits
        | symbols >> np.uint64(40) << np.uint64(32)
        | _POSITION_MASK - np.arange(len(symbols), dtype=np.uint64)
    )


def _range_argmax(
    priorities: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the index of the highest priority in each range, using a sparse table of range maxima."""
    powers = np.frexp(ends - starts)[1] - 1
    maxima = np.tile(priorities, (powers.max(initial=0) + 1, 1))
    for power in range(1, len(maxima)):
        half = 1 << power - 1
        np.maximum(
            maxima[power - 1, :-half],
            maxima[power - 1, half:],
            out=maxima[power, :-half],
        )
    range_max = np.maximum(maxima[powers, starts], maxima[powers, ends - (1 << powers)])
    return (_POSITION_MASK - (range_max & _POSITION_MASK)).astype(np.int64)
