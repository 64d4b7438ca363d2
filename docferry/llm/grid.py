"""Geometry and task-local execution of the epsilon grid order join (Böhm et al., 2001)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from docferry.llm.components import union_components

# Safety margin for bounds, well above the rounding error of any cosine or squared distance here.
ROUNDING_TOLERANCE = 1e-9
LEAF_ROWS = 256

_CELLS_PER_EPSILON = 2
# Twice the maximum error that one term adds to a float32 dot product of unit vectors.
_FLOAT32_EPSILON = 2.0**-23


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to float64 and rescale them losslessly so squares don't underflow or overflow."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    return np.ldexp(vectors.astype(np.float64), -exponents)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Grid:
    """A grid over the leading principal axes of a set of unit vectors.

    Two unit vectors have a cosine of at least ``min_cosine`` if and only if they are within epsilon
    of each other. Projection onto orthonormal axes never increases a distance, so pairs that are
    far apart in the grid can be pruned safely.
    """

    axes: np.ndarray  # one axis per column, in descending order of variance
    min_cosine: float

    @property
    def squared_epsilon(self) -> float:
        return 2 - 2 * self.min_cosine + ROUNDING_TOLERANCE

    def coordinates(self, unit_vectors: np.ndarray) -> np.ndarray:
        n_dims = min(unit_vectors.shape[1], len(self.axes))
        return unit_vectors[:, :n_dims] @ self.axes[:n_dims]

    def cells(self, coordinates: np.ndarray) -> list[bytes]:
        """Return binary keys that sort in grid order: lexicographically by each axis's cell."""
        cell_width = max(self.squared_epsilon**0.5 / _CELLS_PER_EPSILON, 1 / 127)
        return list(
            map(bytes, (np.floor(coordinates / cell_width) + 128).astype(np.uint8))
        )


def compute_sketches(unit_vectors: np.ndarray) -> np.ndarray:
    """Return a float32 sketch of each vector: its leading half and the norm of the remainder.

    By the Cauchy-Schwarz inequality, the dot product of two sketches is an upper bound on the
    vectors' cosine, up to rounding. It costs a quarter as much to compute.
    """
    n_leading = max(unit_vectors.shape[1] // 2 - 1, 0)
    residual_norms = np.linalg.norm(unit_vectors[:, n_leading:], axis=1)
    return np.column_stack([unit_vectors[:, :n_leading], residual_norms]).astype(
        np.float32
    )


class Interval:
    """A contiguous range of vectors in grid order, with its bounding box and bounding sphere."""

    def __init__(
        self, unit_vectors: np.ndarray, coordinates: np.ndarray, start: int, end: int
    ):
        self.rows = np.arange(start, end)
        self.low = coordinates[start:end].min(0)
        self.high = coordinates[start:end].max(0)
        self.centre = unit_vectors[start:end].mean(0)
        self.radius = np.linalg.norm(
            unit_vectors[start:end] - self.centre, axis=1
        ).max()
        middle = (start + end) // 2
        bounds = [(start, middle), (middle, end)] if end - start > LEAF_ROWS else []
        self.halves = [Interval(unit_vectors, coordinates, *half) for half in bounds]
        self.outlines = (
            None if self.halves else compute_sketches(unit_vectors[start:end])
        )

    def rows_in_reach(
        self, other: "Interval", min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows of each leaf interval whose sketches allow a match in the other."""
        tolerance = (self.outlines.shape[1] + 3) * _FLOAT32_EPSILON
        upper_bounds = self.outlines @ other.outlines.T
        if upper_bounds.max() < min_cosine - tolerance:
            return self.rows[:0], other.rows[:0]
        is_candidate = upper_bounds >= min_cosine - tolerance
        return self.rows[is_candidate.any(axis=1)], other.rows[is_candidate.any(axis=0)]

    def least_squared_distance(self, other: "Interval") -> float:
        gaps = np.maximum(np.maximum(self.low - other.high, other.low - self.high), 0)
        return gaps @ gaps

    def greatest_squared_distance(self, other: "Interval") -> float:
        return (
            np.linalg.norm(self.centre - other.centre) + self.radius + other.radius
        ) ** 2


class BlockJoin:
    """A cosine similarity join between two blocks of vectors, or a self-join of one block.

    Edges are not materialized. ``degrees`` holds each vector's edge count and ``roots`` the lowest
    index in its connected component, so the result is no larger than the input blocks.
    """

    def __init__(self, grid: Grid, *blocks: np.ndarray):
        self._grid = grid
        self._vectors = np.concatenate(blocks)
        self.degrees = np.zeros(len(self._vectors), np.int64)
        self.roots = np.arange(len(self._vectors))
        self.compared = 0
        self._units = unit_vectors = l2_normalize(self._vectors)
        coordinates = grid.coordinates(unit_vectors)
        offsets = np.cumsum([0, *map(len, blocks)])
        self._wholes = [
            Interval(unit_vectors, coordinates, *bounds)
            for bounds in zip(offsets, offsets[1:])
        ]

    def run(self, copies: np.ndarray) -> "BlockJoin":
        """Run the join, weighting each neighbor by its duplicate count in ``copies``."""
        for left, right, all_match in self._near(self._wholes[0], self._wholes[-1]):
            if all_match:
                self._link_all(left, right, copies)
            else:
                self._compare(left, right, copies)
        return self

    def _near(
        self, left: Interval, right: Interval
    ) -> Iterator[tuple[Interval, Interval, bool]]:
        """Recursively split two intervals until they are pruned, match entirely, or are leaves."""
        if left.least_squared_distance(right) > self._grid.squared_epsilon:
            return
        if (
            left.greatest_squared_distance(right)
            < self._grid.squared_epsilon - 2 * ROUNDING_TOLERANCE
        ):
            yield left, right, True
        elif not left.halves and not right.halves:
            yield left, right, False
        else:
            for left_child in left.halves or [left]:
                for right_child in right.halves or [right]:
                    if left_child.rows[0] <= right_child.rows[0]:
                        yield from self._near(left_child, right_child)

    def _link_all(self, left: Interval, right: Interval, copies: np.ndarray) -> None:
        self.degrees[left.rows] += copies[right.rows].sum()
        self.degrees[right.rows] += (
            -copies[left.rows] if left is right else copies[left.rows].sum()
        )
        rows = np.concatenate([left.rows, right.rows])
        union_components(self.roots, rows, np.full_like(rows, rows[0]))

    def _compare(self, left: Interval, right: Interval, copies: np.ndarray) -> None:
        self.compared += len(left.rows) * len(right.rows)
        min_cosine = self._grid.min_cosine
        left_rows, right_rows = left.rows_in_reach(right, min_cosine)
        if not len(left_rows):
            return
        cosines = self._units[left_rows] @ self._units[right_rows].T
        if (np.abs(cosines - min_cosine) < ROUNDING_TOLERANCE).any():
            cosines = self._cosines_as_given(left_rows, right_rows)
        is_match = (cosines >= min_cosine) & (left_rows[:, None] < right_rows)
        self.degrees[left_rows] += is_match @ copies[right_rows]
        self.degrees[right_rows] += copies[left_rows] @ is_match
        left_idx, right_idx = np.nonzero(
            is_match & (self.roots[left_rows, None] != self.roots[right_rows])
        )
        union_components(self.roots, left_rows[left_idx], right_rows[right_idx])

    def _cosines_as_given(
        self, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> np.ndarray:
        """Compute cosines from the raw vectors to avoid normalization error near the threshold."""
        left = rescale_vectors(self._vectors[left_rows])
        right = rescale_vectors(self._vectors[right_rows])
        return (
            left
            @ right.T
            / np.sqrt(np.outer((left * left).sum(1), (right * right).sum(1)))
        )
