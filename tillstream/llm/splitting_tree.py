"""Allocate exact block quotas to shards using a tree of multivariate hypergeometric samples.

Each node holds a range of shards and a range of *draws* per source. It assigns a uniformly random,
proportionally sized subset of its draws to the lower half of its shards and the rest to the upper
half. Each shard's source mix is therefore distributed as in a global shuffle, while quotas are met
exactly and subtrees are computed independently. A keyed permutation then maps each draw to a block,
so disjoint draws get disjoint blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillstream.llm.words import mix64, concat_ranges

# Columns of Node.quotas, in order: source key, source size and quota (in words), and draw range.
QUOTA_FIELDS = ("stream", "source_size", "quota", "first_draw", "draws")
_FIRST_DRAW, _DRAWS = map(QUOTA_FIELDS.index, ("first_draw", "draws"))


@dataclass(frozen=True)
class Node:
    """The shard range ``[first, end)``, with one row of ``quotas`` per source it samples from."""

    first: int
    end: int
    quotas: np.ndarray

    def descendants(self, depth: int, seed: int) -> Iterator["Node"]:
        """Yield the nodes ``depth`` levels down, stopping early at single shards and skipping nodes with no draws."""
        if not len(self.quotas):
            return
        if not depth or self.end - self.first == 1:
            yield self
            return
        middle = (self.first + self.end) // 2
        draws = self.quotas[:, _DRAWS]
        num_lower_draws = (
            int(draws.sum()) * (middle - self.first) // (self.end - self.first)
        )
        lower = self.quotas.copy()
        upper = self.quotas.copy()
        lower[:, _DRAWS] = sample_hypergeometric(
            draws, num_lower_draws, self._random(seed)
        )
        upper[:, _FIRST_DRAW] += lower[:, _DRAWS]
        upper[:, _DRAWS] -= lower[:, _DRAWS]
        for first, end, quotas in (
            (self.first, middle, lower),
            (middle, self.end, upper),
        ):
            yield from Node(first, end, quotas[quotas[:, _DRAWS] > 0]).descendants(
                depth - 1, seed
            )

    def blocks(self, words_per_block: int, seed: int) -> dict[str, np.ndarray]:
        """Return the source, epoch, index, word count and shuffled position of each block in this shard.

        Each epoch reads a source's full blocks in permuted order, followed by its trailing partial
        block. The final draw is truncated to match the word quota exactly.
        """
        stream, size, quota, _, _ = np.repeat(
            self.quotas, self.quotas[:, _DRAWS], axis=0
        ).T
        epoch, step = np.divmod(
            concat_ranges(self.quotas[:, _FIRST_DRAW], self.quotas[:, _DRAWS]),
            -(-size // words_per_block),
        )
        block = step.copy()
        is_full = step < size // words_per_block
        keys = mix64(stream.astype(np.uint64)) + epoch.astype(np.uint64)
        block[is_full] = permuted(
            step[is_full], (size // words_per_block)[is_full], keys[is_full]
        )
        return {
            "stream": stream,
            "epoch": epoch,
            "block": block,
            "words": np.minimum(
                np.minimum(size, quota - epoch * size) - step * words_per_block,
                words_per_block,
            ),
            "shard": np.full(len(block), self.first),
            "position": self._random(seed).permutation(len(block)),
        }

    def _random(self, seed: int) -> np.random.Generator:
        return np.random.default_rng(
            [seed % (1 << 64), self.first, self.end, int(self.quotas[0, 0]) % (1 << 64)]
        )


def sample_hypergeometric(
    category_counts: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``size`` items without replacement from a population of any size and return counts per category.

    Bernoulli sampling gives a uniform subset of approximately the right size. Adding or removing a
    few uniformly chosen items then makes the size exact while preserving uniformity.
    """
    sampled_counts = rng.binomial(category_counts, size / category_counts.sum())
    excess = int(sampled_counts.sum()) - size
    cumulative_counts = np.cumsum(
        sampled_counts if excess > 0 else category_counts - sampled_counts
    )
    adjusted_categories = np.searchsorted(
        cumulative_counts,
        rng.choice(cumulative_counts[-1], abs(excess), replace=False),
        "right",
    )
    return sampled_counts - np.sign(excess) * np.bincount(
        adjusted_categories, minlength=len(category_counts)
    )


def permuted(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each value through a keyed permutation of ``[0, size)``, using a Feistel network with cycle walking."""
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values, keys, pending = (
        values.astype(np.uint64),
        mix64(keys),
        np.arange(len(values)),
    )
    while len(pending):
        half_width = half_widths[pending]
        mask = (np.uint64(1) << half_width) - np.uint64(1)
        left = values[pending] >> half_width
        right = values[pending] & mask
        for round_index in range(6):
            left, right = (
                right,
                left
                ^ mix64(right + keys[pending] + np.uint64(round_index << 56)) & mask,
            )
        values[pending] = left << half_width | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)
