"""An R-tree over count vectors that generates candidate pairs for a set similarity join.

Each set is mapped to a point by hashing its tokens into buckets and counting the tokens per bucket. The sum of the
element-wise minima of two points is an upper bound on the overlap of their sets. The same bound applies to the upper
corners of two bounding boxes.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FANOUT = 8
_MIN_DIMENSIONS = 64
_MAX_COUNT = 255
_COORDINATES_PER_STEP = 1 << 23


def size_class(size: int) -> int:
    """Return the floor of the base-4 logarithm of ``size``."""
    return (size.bit_length() - 1) // 2


def count_vector(tokens: np.ndarray) -> bytes:
    """Count tokens into one-byte buckets. Larger sets get more buckets to keep the bound tight for long texts."""
    dimensions = max(4 ** size_class(len(tokens)), _MIN_DIMENSIONS)
    counts = np.bincount((tokens % dimensions).astype(np.intp), minlength=dimensions)
    return np.minimum(counts, _MAX_COUNT).astype(np.uint8).tobytes()


def as_points(vectors: Sequence[bytes], dimensions: int) -> np.ndarray:
    """Stack vectors as matrix rows. In longer vectors, buckets with the same index modulo ``dimensions`` are summed."""
    points = np.empty((len(vectors), dimensions), np.uint8)
    for point, vector in zip(points, vectors, strict=True):
        counts = np.frombuffer(vector, np.uint8).reshape(-1, dimensions)
        point[:] = (
            counts[0]
            if len(counts) == 1
            else np.minimum(counts.sum(axis=0), _MAX_COUNT)
        )
    return points


def meets_jaccard_threshold[Numbers](
    overlap: Numbers, total_size: Numbers, threshold: Fraction
) -> Numbers:
    """Check whether two sets reach the Jaccard ``threshold``, given their overlap and the sum of their sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


class _Boxes(NamedTuple):
    """One level's bounding boxes. ``low`` and ``high`` have rows for cell, partner cell, size and overflow count."""

    low: np.ndarray
    high: np.ndarray
    corners: np.ndarray

    def parents(self) -> "_Boxes":
        starts = np.arange(0, len(self.corners), _FANOUT)
        low = np.minimum.reduceat(self.low, starts, axis=1)
        high = np.maximum.reduceat(self.high, starts, axis=1)
        return _Boxes(low, high, np.maximum.reduceat(self.corners, starts))

    def prune(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the box pairs that may contain a similar pair of points."""
        (low_cell, low_partner, low_size, _), (
            high_cell,
            high_partner,
            high_size,
            overflow,
        ) = (self.low, self.high)
        is_eligible = (low_partner[left] <= high_cell[right]) & (
            low_cell[right] <= high_partner[left]
        )
        is_eligible &= meets_jaccard_threshold(
            np.minimum(high_size[left], high_size[right]),
            low_size[left] + low_size[right],
            threshold,
        )
        left = left[is_eligible]
        right = right[is_eligible]
        max_overlap = np.minimum(self.corners[left], self.corners[right]).sum(
            axis=1, dtype=np.uint32
        )
        max_overlap = max_overlap + np.minimum(overflow[left], overflow[right])
        is_candidate = meets_jaccard_threshold(
            max_overlap, low_size[left] + low_size[right], threshold
        )
        return left[is_candidate], right[is_candidate]


class CountTree:
    """A bulk-loaded R-tree. Each point is compared only with the points in its partner cell.

    The cell is an extra axis of the bounding boxes, which lets one tree serve thousands of small searches.
    """

    def __init__(
        self,
        points: np.ndarray,
        sizes: np.ndarray,
        cells: np.ndarray,
        partner_cells: np.ndarray,
    ) -> None:
        # Tokens that overflow a saturated bucket count as one extra bucket in the overlap bound.
        overflow = sizes - points.sum(axis=1, dtype=np.int64)
        self._order = np.lexsort([points[:, ::2].sum(axis=1), sizes, cells])
        axes = np.array([cells, partner_cells, sizes, overflow], np.int64)[
            :, self._order
        ]
        self._levels = [_Boxes(axes, axes, points[self._order])]
        while len(self._levels[-1].corners) > 1:
            self._levels.append(self._levels[-1].parents())

    def candidate_pairs(
        self, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Self-join the tree and yield the point pairs that survive pruning, in batches of bounded size."""
        root = np.zeros(1, np.int64)
        return self._descend(len(self._levels) - 1, root, root, threshold)

    def _descend(
        self, level: int, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left, right = self._levels[level].prune(left, right, threshold)
        if level == 0:
            yield self._order[left[left != right]], self._order[right[left != right]]
            return
        n_children, dimensions = self._levels[level - 1].corners.shape
        left_offsets, right_offsets = np.divmod(np.arange(_FANOUT**2), _FANOUT)
        batch_size = max(1, _COORDINATES_PER_STEP // (dimensions * _FANOUT**2))
        for start in range(0, len(left), batch_size):
            left_children = (
                _FANOUT * left[start : start + batch_size, None] + left_offsets
            ).ravel()
            right_children = (
                _FANOUT * right[start : start + batch_size, None] + right_offsets
            ).ravel()
            is_valid = (left_children <= right_children) & (right_children < n_children)
            yield from self._descend(
                level - 1, left_children[is_valid], right_children[is_valid], threshold
            )
