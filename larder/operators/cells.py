"""Spatial partitioning into cells of bounded capacity, both across tasks and within each task."""

from collections.abc import Iterator

import numpy as np

_POINTS_PER_LEAF = 96
# Prevents floating-point error from pruning a cell that lies exactly at the search radius.
_TOLERANCE_FACTOR = 1 + 1e-9


class KDTreePartitioner:
    """A k-d tree over all space, split at medians until no cell exceeds `capacity` distinct points.

    `count` is the number of cells. Each node is either a cell id (a leaf) or a tuple of
    (axis, split value, left child, right child). Points equal to the split value go left.
    """

    def __init__(self, points: np.ndarray, capacity: float):
        self.count = 0
        self._root = self._divide(points, capacity)

    def holding(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell containing any of the points, with their indices in ascending order."""
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                yield node, indices
                continue
            axis, split_value, left, right = node
            is_right = points[indices, axis] > split_value
            children = ((left, indices[~is_right]), (right, indices[is_right]))
            stack += [(child, subset) for child, subset in children if len(subset)]

    def within(
        self, points: np.ndarray, sq_radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of points within squared distance `sq_radius` of it."""
        limit = sq_radius * _TOLERANCE_FACTOR
        unbounded = np.full(points.shape[1], np.inf)
        stack = [
            (
                self._root,
                np.arange(len(points)),
                np.zeros(len(points)),
                -unbounded,
                unbounded,
            )
        ]
        while stack:
            node, indices, sq_dists, low, high = stack.pop()
            if isinstance(node, int):
                yield node, indices
                continue
            axis, split_value, left, right = node
            right_low, left_high = low.copy(), high.copy()
            right_low[axis] = left_high[axis] = split_value
            values = points[indices, axis]
            off_axis_sq_dists = sq_dists - np.square(
                values - values.clip(low[axis], high[axis])
            )
            for child, child_low, child_high in (
                (left, low, left_high),
                (right, right_low, high),
            ):
                child_sq_dists = off_axis_sq_dists + np.square(
                    values - values.clip(child_low[axis], child_high[axis])
                )
                in_range = np.flatnonzero(child_sq_dists <= limit[indices])
                if len(in_range):
                    stack.append(
                        (
                            child,
                            indices[in_range],
                            child_sq_dists[in_range],
                            child_low,
                            child_high,
                        )
                    )

    def _divide(self, points: np.ndarray, capacity: float) -> int | tuple:
        if len(points) <= capacity or (points == points[0]).all():
            self.count += 1
            return self.count - 1
        median_index = (len(points) - 1) // 2
        medians = np.partition(points, median_index, axis=0)[median_index]
        axis = np.abs(points - medians).sum(axis=0).argmax()
        values = points[:, axis]
        split_value = medians[axis]
        if split_value == values.max():
            split_value = values[values < split_value].max()
        subsets = (points[values <= split_value], points[values > split_value])
        return (
            int(axis),
            float(split_value),
            *(self._divide(subset, capacity) for subset in subsets),
        )


class CellIndex:
    """A k-d tree index for nearest-neighbour search over the points in one task's cell."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        id_order = np.argsort(ids)
        ids, points = ids[id_order], points[id_order]
        self._leaves = KDTreePartitioner(points, _POINTS_PER_LEAF)
        self._members = {
            leaf: (ids[indices], points[indices])
            for leaf, indices in self._leaves.holding(points)
        }

    def nearest(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        k: int,
        sq_radius: np.ndarray | float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances and ids of each point's `k` nearest neighbours.

        Neighbours must be within `sq_radius` and exclude the point itself. Results are ordered by
        distance, then id, and padded with infinite distances if fewer than `k` are found.
        """
        sq_radius = np.minimum(sq_radius, self._reach_in_own_leaf(points, k))
        best_sq_dists = np.full((len(points), k), np.inf)
        best_ids = np.zeros((len(points), k), np.int64)
        for leaf, indices in self._leaves.within(points, sq_radius):
            leaf_ids, leaf_points = self._members[leaf]
            # Prune again: radii shrink during traversal, and the points span only part of the leaf.
            indices = indices[
                _squared_distance_to_bbox(points[indices], leaf_points)
                <= sq_radius[indices] * _TOLERANCE_FACTOR
            ]
            sq_dists = _squared_distances(points[indices], leaf_points)
            is_candidate = (sq_dists <= sq_radius[indices, None]) & (
                leaf_ids != ids[indices, None]
            )
            matched = np.flatnonzero(is_candidate.any(axis=1))
            indices = indices[matched]
            candidate_sq_dists = np.where(
                is_candidate[matched], sq_dists[matched], np.inf
            )
            top_k = np.argsort(candidate_sq_dists, axis=1, kind="stable")[:, :k]
            merged_sq_dists = np.hstack(
                [
                    best_sq_dists[indices],
                    np.take_along_axis(candidate_sq_dists, top_k, 1),
                ]
            )
            merged_ids = np.hstack([best_ids[indices], leaf_ids[top_k]])
            order = np.lexsort((merged_ids, merged_sq_dists))[:, :k]
            best_sq_dists[indices] = np.take_along_axis(merged_sq_dists, order, 1)
            best_ids[indices] = np.take_along_axis(merged_ids, order, 1)
            sq_radius[indices] = np.minimum(
                sq_radius[indices], best_sq_dists[indices, -1]
            )
        return best_sq_dists, best_ids

    def _reach_in_own_leaf(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return a squared radius per point that is guaranteed to contain `k` other points."""
        sq_radius = np.full(len(points), np.inf)
        for leaf, indices in self._leaves.holding(points):
            candidates = self._members[leaf][1]
            if len(candidates) <= k:
                nearby_leaves = range(
                    max(leaf - k, 0), min(leaf + k + 1, self._leaves.count)
                )
                candidates = np.vstack(
                    [self._members[other][1] for other in nearby_leaves]
                )
            if len(candidates) > k:
                sq_dists = _squared_distances(points[indices], candidates)
                sq_radius[indices] = np.partition(sq_dists, k)[:, k]
        return sq_radius


def _squared_distance_to_bbox(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to the bounding box of `targets`."""
    offsets = points - points.clip(targets.min(axis=0), targets.max(axis=0))
    return np.einsum("nd,nd->n", offsets, offsets)


def _squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    sq_dists = np.zeros((len(points), len(targets)))
    for point_coords, target_coords in zip(points.T, targets.T.copy(), strict=True):
        sq_dists += np.square(point_coords[:, None] - target_coords)
    return sq_dists
