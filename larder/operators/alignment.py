"""Align a model's cluster labels with those of a previous run."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from larder.models.centroid import CentroidModel
from larder.operators.assignment import assign


class LabelMapping(NamedTuple):
    """A cluster's new label, its size, and how many members were published with that label."""

    cluster: int
    new_label: int
    products: int
    agreeing: int


def align_labels_to_last_run(
    features_df: DataFrame, model: CentroidModel, history_df: DataFrame
) -> list[LabelMapping]:
    """Return the label mapping that maximizes how many products keep their last run's label."""
    last_run_df = history_df.filter(
        col("processed_at") == history_df.agg(F.max("processed_at")).scalar()
    )
    published_df = last_run_df.filter(f"cluster BETWEEN 0 AND {model.k - 1}")
    scored_df = assign(features_df, model).select("id", "cluster")
    joined_df = scored_df.join(
        published_df.selectExpr("id", "cluster AS published"), "id", "left"
    )
    sizes = [0] * model.k
    overlaps = [[0] * model.k for _ in range(model.k)]
    # Collects at most k * (k + 1) rows to the driver.
    for cluster, label, count in (
        joined_df.groupBy("cluster", "published").count().collect()
    ):
        sizes[cluster] += count
        if label is not None:
            overlaps[cluster][label] = count
    return [
        LabelMapping(cluster, label, sizes[cluster], overlaps[cluster][label])
        for cluster, label in enumerate(find_best_permutation(overlaps))
    ]


def find_best_permutation(overlaps: Sequence[Sequence[int]]) -> list[int]:
    """Return the lexicographically smallest permutation that maximizes the total overlap.

    Uses the Hungarian algorithm, which is O(k**3). To break ties in the same search, the label list
    is encoded as a base-k number and added to the costs, weighted below one unit of overlap.
    """
    k = len(overlaps)
    costs = [
        [
            label * k ** (k - 1 - cluster) - overlap * k**k
            for label, overlap in enumerate(row)
        ]
        for cluster, row in enumerate(overlaps)
    ]
    matching: dict[int, int] = {}
    potentials = [0] * k
    for cluster in range(k):
        _augment_matching(cluster, costs, matching, potentials)
    return sorted(matching, key=matching.get)


def _augment_matching(
    cluster: int,
    costs: Sequence[Sequence[int]],
    matching: dict[int, int],
    potentials: list[int],
) -> None:
    """Add `cluster` to the label-to-cluster `matching` along the shortest augmenting path.

    `potentials` keep the reduced costs non-negative, so Dijkstra's algorithm finds that path.
    """
    frontier = {
        label: cost + potentials[label] for label, cost in enumerate(costs[cluster])
    }
    predecessors: dict[int, int] = {}
    distances: dict[int, int] = {}
    while True:
        label = min(frontier, key=frontier.get)
        distances[label] = frontier.pop(label)
        if label not in matching:
            break
        row = costs[matching[label]]
        for other in frontier:
            new_distance = (
                distances[label]
                + row[other]
                + potentials[other]
                - row[label]
                - potentials[label]
            )
            if new_distance < frontier[other]:
                frontier[other], predecessors[other] = new_distance, label
    for visited, distance in distances.items():
        potentials[visited] += distances[label] - distance
    while label in predecessors:
        matching[label] = matching[predecessors[label]]
        label = predecessors[label]
    matching[label] = cluster
