"""Aggregations over a table of points, for algorithms whose centres change on every pass.

Generated code would have to be planned and compiled again for every set of centres. Instead, each
task aggregates its Arrow batches with NumPy and Spark combines the partial sums. The collected
result has a fixed size regardless of the number of points.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.operators.assignment import coordinate_columns


class ClusterTotals(NamedTuple):
    """Per-cluster point counts, sums of squared distances and coordinate sums."""

    sizes: np.ndarray
    costs: np.ndarray
    sums: np.ndarray

    def means(self, fallback: np.ndarray) -> np.ndarray:
        """Return each cluster's mean, or its row of `fallback` if the cluster is empty."""
        sizes = self.sizes[:, None]
        return np.divide(
            self.sums, sizes, out=np.array(fallback, float), where=sizes > 0
        )

    def gains(self, centres: np.ndarray) -> np.ndarray:
        """Return the cost reduction from moving each centre to its cluster's mean."""
        return self.sizes * np.square(self.means(centres) - centres).sum(axis=1)


def sum_over_batches(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shapes: Sequence[tuple[int, ...]],
) -> list[np.ndarray]:
    """Apply `aggregate_batch` to every batch of `df` and sum each output array across batches."""
    *offsets, length = accumulate(map(math.prod, shapes))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtotals = np.zeros(length)
        for batch in batches:
            subtotals += np.concatenate(
                [np.ravel(array) for array in aggregate_batch(batch)]
            )
        yield pa.record_batch([np.arange(length), subtotals], ["slot", "subtotal"])

    subtotals_df = df.mapInArrow(sum_partition, "slot bigint, subtotal double")
    totals = np.zeros(length)
    for slot, total in subtotals_df.groupBy("slot").sum("subtotal").collect():
        totals[slot] = total
    return list(map(np.reshape, np.split(totals, offsets), shapes))


def centre_totals(
    points_df: DataFrame,
    centre_sets: Sequence[np.ndarray],
    weight_columns: Sequence[str] | None = None,
) -> list[ClusterTotals]:
    """Compute `ClusterTotals` for each set of centres, with an optional weight column per set."""
    dimensions = centre_sets[0].shape[1]

    def aggregate_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        batch_coordinates = extract_coordinates(batch, dimensions)
        for i, centres in enumerate(centre_sets):
            weights = (
                batch[weight_columns[i]].to_numpy()
                if weight_columns
                else np.ones(len(batch))
            )
            indices = np.flatnonzero(weights)
            coordinates, weights = batch_coordinates.take(indices, axis=1), weights[
                indices
            ].astype(float)
            labels, sq_distances = nearest(coordinates, centres)
            terms = (1.0, sq_distances, *coordinates)
            yield np.array(
                [np.bincount(labels, weights * term, len(centres)) for term in terms]
            )

    shapes = [(2 + dimensions, len(centres)) for centres in centre_sets]
    return [
        ClusterTotals(sums[0], sums[1], sums[2:].T)
        for sums in sum_over_batches(points_df, aggregate_batch, shapes)
    ]


def extract_coordinates(
    batch: pa.RecordBatch | pa.Table, dimensions: int
) -> np.ndarray:
    """Return the batch's coordinates as an array of shape (dimensions, n_points)."""
    return np.vstack(
        [batch[axis].to_numpy() for axis in coordinate_columns(dimensions)]
    )


def squared_distances(coordinates: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances as an array of shape (n_centres, n_points)."""
    sq_distances = np.empty((len(centres), coordinates.shape[1]))
    deltas = np.empty(coordinates.shape)
    for centre, row in zip(centres, sq_distances, strict=True):
        np.subtract(coordinates, centre[:, None], out=deltas)
        np.einsum("dn,dn->n", deltas, deltas, out=row)
    return sq_distances


def nearest(
    coordinates: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index (lowest on ties) and the squared distance to it."""
    sq_distances = squared_distances(coordinates, centres)
    return sq_distances.argmin(axis=0), sq_distances.min(axis=0)
