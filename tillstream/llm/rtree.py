"""An R-tree over count vectors that generates candidate pairs for set similarity search.

A set's elements are hashed into buckets, and its *point* is the vector of bucket counts. Two sets share
at most the smaller count in each bucket, so the summed minima bound their overlap, and a bounding box's
upper corner bounds it for every point inside (Zhang et al., "An Efficient Framework for Exact Set
Similarity Search Using Tree Structure Indexes", 2017).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

FANOUT = 8
_PROBE_BATCH_SIZE = 64


@dataclass(frozen=True)
class _Boxes:
    """The bounding boxes of one tree level; box ``i`` covers points ``i * span`` to ``(i + 1) * span - 1``."""

    span: int
    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    lowest_label: np.ndarray
    highest_label: np.ndarray

    def parents(self) -> "_Boxes":
        offsets = np.arange(0, len(self.corners), FANOUT)
        reduce_min = np.minimum.reduceat
        reduce_max = np.maximum.reduceat
        return _Boxes(
            self.span * FANOUT,
            reduce_max(self.corners, offsets),
            reduce_min(self.smallest, offsets),
            reduce_max(self.largest, offsets),
            reduce_min(self.lowest_label, offsets),
            reduce_max(self.highest_label, offsets),
        )


class CountTree:
    """A bulk-loaded R-tree of ``points``. Points with equal ``labels`` are never paired with each other."""

    def __init__(self, points: np.ndarray, labels: np.ndarray):
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = _packing_order(np.column_stack([sizes, points]))
        sizes = sizes[self._order]
        labels = labels[self._order]
        self._levels = [_Boxes(1, points[self._order], sizes, sizes, labels, labels)]
        while len(self._levels[-1].corners) > FANOUT:
            self._levels.append(self._levels[-1].parents())

    def candidates(
        self, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pairs whose Jaccard similarity may reach ``threshold``: two point indices and the upper bound."""
        indices = np.arange(len(self._order))
        results = [
            self._probe(indices[i : i + _PROBE_BATCH_SIZE], threshold)
            for i in indices[::_PROBE_BATCH_SIZE]
        ]
        probes, matches, bounds = map(np.concatenate, zip(*results))
        return self._order[probes], self._order[matches], bounds

    def _probe(
        self, probes: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse the tree for a batch of probes, visiting boxes of earlier points whose bound meets ``threshold``."""
        leaves = self._levels[0]
        boxes = np.zeros_like(probes)
        for level in reversed(self._levels):
            probes = np.repeat(probes, FANOUT)
            boxes = (boxes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            is_earlier = boxes * level.span < probes
            probes = probes[is_earlier]
            boxes = boxes[is_earlier]
            label = leaves.lowest_label[probes]
            has_other_label = (level.lowest_label[boxes] != label) | (
                level.highest_label[boxes] != label
            )
            probes = probes[has_other_label]
            boxes = boxes[has_other_label]

            minima = np.minimum(leaves.corners[probes], level.corners[boxes]).sum(
                axis=1, dtype=np.int64
            )
            overlap = np.minimum(minima, level.largest[boxes])
            union = leaves.smallest[probes] + np.maximum(
                level.smallest[boxes] - overlap, 0
            )
            is_candidate = (
                overlap * threshold.denominator >= union * threshold.numerator
            )
            probes = probes[is_candidate]
            boxes = boxes[is_candidate]
            bounds = overlap[is_candidate] / union[is_candidate]
        return probes, boxes, bounds


def _packing_order(points: np.ndarray) -> np.ndarray:
    """Return the top-down packing order, sorting each box's points along its widest dimension before splitting."""
    order, span = np.arange(len(points)), FANOUT
    while span < len(points):
        span *= FANOUT
    while span > FANOUT:
        for start in range(0, len(points), span):
            members = order[start : start + span]
            split_dim = np.ptp(points[members], axis=0).argmax()
            members[:] = members[np.argsort(points[members, split_dim], kind="stable")]
        span //= FANOUT
    return order
