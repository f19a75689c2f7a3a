"""K-means that trains multiple fits together, sharing each pass over the data.

With MLlib, trying several cluster counts, splitting every cluster or retraining on resamples would
take dozens of fits, each caching and scanning the table separately. Single fits also use this
module: MLlib tries only one initialisation, whose cost on long-tailed measures can be 50% higher
than the best.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from larder.errors import ConvergenceError
from larder.frames import cached
from larder.functions.draws import random_uniform
from larder.operators.assignment import coordinate_columns
from larder.training.passes import (
    ClusterTotals,
    centre_totals,
    extract_coordinates,
    nearest,
)

_CANDIDATES_PER_CENTRE = 100
_STARTS = 6
_ITERATIONS_PER_START = 12


@dataclass(frozen=True)
class FitSpec:
    """Parameters of one fit: `k` centres and a SQL expression for each point's `weight`."""

    k: int
    weight: str = "1"


def fit_kmeans_jointly(
    points_df: DataFrame,
    dimensions: int,
    specs: Sequence[FitSpec],
    seed: int = 0,
    tolerance: float = 1e-3,
    max_passes: int = 1_000,
) -> list[np.ndarray]:
    """Return `k` centres for each fit, or one per distinct point if it has fewer than `k`.

    `points_df` needs an `id` and coordinate columns. As in k-means||, each fit is initialised from
    a bounded sample of candidates, biased towards points far from the current centres. Lloyd's
    algorithm then runs over all points until the relative cost reduction falls below `tolerance`.
    Raises `ConvergenceError` if any fit has not converged after `max_passes`.
    """
    rng = np.random.default_rng(seed)
    origin = np.zeros((1, dimensions))
    states = [_FitState(spec.k, f"weight{i}", origin) for i, spec in enumerate(specs)]
    weight_exprs = (f"{spec.weight} AS weight{i}" for i, spec in enumerate(specs))
    random_expr = f"{random_uniform('id', 'starting centres', seed)} AS luck"
    with cached(
        points_df.selectExpr(
            *coordinate_columns(dimensions), random_expr, *weight_exprs
        )
    ) as df:
        for state, totals in _compute_cluster_totals(df, states):
            state.move_to_means(totals)
        active = [state for state in states if state.size]
        for _ in range(max_passes):
            needs_init = [state for state in active if len(state.centres) < state.k]
            for state, candidates, weights in _sample_candidates(df, needs_init):
                state.start_again(candidates, weights, rng)
            results = _compute_cluster_totals(df, active)
            active = [
                state for state, totals in results if state.advance(totals, tolerance)
            ]
            if not active:
                return [state.centres for state in states]
    raise ConvergenceError(
        f"{len(active)} fits have not converged in {max_passes} passes"
    )


@dataclass
class _FitState:
    """State of one fit: its current centres, and the weighted count and cost of its points."""

    k: int
    weight_column: str
    centres: np.ndarray
    size: float = 0.0
    cost: float = 0.0
    started: bool = False

    def advance(self, totals: ClusterTotals, tolerance: float) -> bool:
        """Update the state from one pass's totals and return whether another pass is needed."""
        cost = totals.costs.sum()
        non_empty = totals.sizes > 0
        if non_empty.sum() < self.k:
            self.centres, self.cost = self.centres[non_empty], cost
            return cost > 0
        self.move_to_means(totals)
        return cost - self.cost > tolerance * cost

    def move_to_means(self, totals: ClusterTotals) -> None:
        """Apply one update step of Lloyd's algorithm, dropping empty clusters."""
        cost = totals.costs.sum()
        # Clamp the cost: floating-point cancellation could understate it and cause oversampling.
        self.cost = max(cost - totals.gains(self.centres).sum(), cost * 1e-12)
        self.centres, self.size = (
            totals.means(self.centres)[totals.sizes > 0],
            totals.sizes.sum(),
        )

    def start_again(
        self, candidates: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Pick the lowest-cost initialisation. On a restart, current centres are candidates too."""
        if self.started:
            candidates = np.hstack([candidates, self.centres.T])
            weights = np.append(weights, np.ones(len(self.centres)))
        self.started = True
        centre_sets = (
            _init_centres(candidates, weights, self.k, rng) for _ in range(_STARTS)
        )
        self.centres = min(
            centre_sets, key=lambda centres: weights @ nearest(candidates, centres)[1]
        )


def _compute_cluster_totals(
    df: DataFrame, states: Sequence[_FitState]
) -> list[tuple[_FitState, ClusterTotals]]:
    if not states:
        return []
    weight_columns = [state.weight_column for state in states]
    totals = centre_totals(df, [state.centres for state in states], weight_columns)
    return list(zip(states, totals, strict=True))


def _sample_candidates(
    df: DataFrame, states: Sequence[_FitState]
) -> Iterator[tuple[_FitState, np.ndarray, np.ndarray]]:
    """Yield each fit's state with about 100 candidates per centre and their importance weights.

    Sampling is half uniform and half proportional to the squared distance to the current centres,
    as in the lightweight coresets of Bachem, Lucic and Krause (2018).
    """
    if not states:
        return
    axes = coordinate_columns(states[0].centres.shape[1])

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = extract_coordinates(batch, len(axes))
            for i, state in enumerate(states):
                weights = batch[state.weight_column].to_numpy()
                sq_distances = nearest(coordinates, state.centres)[1]
                importance = (
                    weights
                    * (1 / state.size + sq_distances / (state.cost or np.inf))
                    / 2
                )
                probabilities = np.minimum(
                    importance * state.k * _CANDIDATES_PER_CENTRE, 1
                )
                selected = np.flatnonzero(batch["luck"].to_numpy() < probabilities)
                metadata = [
                    np.full(len(selected), i),
                    weights[selected] / probabilities[selected],
                ]
                yield pa.record_batch(
                    [*metadata, *coordinates[:, selected]], ["search", "weight", *axes]
                )

    schema = "search bigint, weight double, " + ", ".join(
        f"{axis} double" for axis in axes
    )
    samples = df.mapInArrow(sample_partition, schema).toArrow()
    # Sampling is deterministic per id, so sorting makes initialisation independent of partitioning.
    samples = samples.sort_by([(name, "ascending") for name in [*axes, "weight"]])
    for i, state in enumerate(states):
        fit_sample = samples.filter(pc.field("search") == i)
        yield state, extract_coordinates(fit_sample, len(axes)), fit_sample[
            "weight"
        ].to_numpy()


def _init_centres(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means++ on the candidates, returning the distinct ones if fewer than `k`."""
    centres = np.empty((0, len(candidates)))
    sampling_weights = weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [
                centres,
                rng.choice(candidates.T, p=sampling_weights / sampling_weights.sum()),
            ]
        )
        sampling_weights = weights * nearest(candidates, centres)[1]
    for _ in range(_ITERATIONS_PER_START if sampling_weights.any() else 0):
        membership = (
            nearest(candidates, centres)[0] == np.arange(k)[:, None]
        ) * weights
        non_empty = membership.any(axis=1)
        centres[non_empty] = (
            membership[non_empty]
            @ candidates.T
            / membership[non_empty].sum(axis=1, keepdims=True)
        )
    return centres
