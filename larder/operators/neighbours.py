"""Exact k-nearest-neighbour search over products, without an all-pairs comparison.

A k-d tree partitions the feature space into cells sized for one task each. Each product is first
queried against its own cell. The distance to its k-th neighbour there bounds the search radius, so
only the other cells within that radius need to be searched.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, expr

from larder.frames import create_local_df
from larder.models.centroid import CentroidModel
from larder.operators.assignment import coordinate_columns, with_coordinates
from larder.operators.cells import KDTreePartitioner, CellIndex
from larder.operators.keyed import broadcast_if_small, top_n_per_group
from larder.schema import MEASURE_NAMES
from larder.sources.files import materialize

_SAMPLE_PER_CELL = 32
_MIN_SAMPLE_SIZE = 2_048
_MIN_CELL_SIZE = 2_048
_NEIGHBOUR_SCHEMA = "id bigint, neighbours array<bigint>, gaps array<double>"


def find_nearest_neighbours(
    features: DataFrame,
    model: CentroidModel,
    count: int = 5,
    points_per_task: int = 250_000,
    max_cells: int = 32_768,
) -> DataFrame:
    """Find each product's `count` nearest neighbours in the model's feature space.

    Products with a null measure are excluded. The output columns are `id`, `place`, `neighbour_id`
    and `distance`; ties go to the lower id. If roughly `max_cells` cells would still be too large,
    each is sharded by id, and a cell with many queries processes them in several tasks. This limits
    each task to about `points_per_task` indexed points and as many query points.
    """
    complete = with_coordinates(
        features.dropna(subset=list(MEASURE_NAMES)), model.inputs
    )
    coord_cols = coordinate_columns(model.dimensions)

    # Among duplicate points only the lowest ids can be neighbours, so the search skips the rest.
    lowest_ids = top_n_per_group(
        complete.select("id", *coord_cols), coord_cols, ["id"], count + 1
    )
    duplicate_ids_expr = (
        f"collect_list(id) OVER (PARTITION BY {', '.join(coord_cols)} ORDER BY id)"
    )
    candidates = materialize(
        lowest_ids.selectExpr(
            "id",
            *coord_cols,
            f"if(place > {count}, {duplicate_ids_expr}, NULL) AS copies",
        ),
        "points",
    )
    total, num_duplicate_groups = candidates.selectExpr(
        "count(*)", "count(copies)"
    ).first()

    points = candidates.selectExpr("id", f"array({', '.join(coord_cols)}) AS point")
    parallelism = features.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(total / points_per_task), min(parallelism, total // _MIN_CELL_SIZE), 1
    )
    partitioner = _fit_partitioner(points, total, min(num_tasks, max_cells))
    num_shards = math.ceil(num_tasks / max_cells)
    own_cell_results = materialize(
        _search_own_cell(points, partitioner, num_shards, count), "neighbours"
    )
    cross_cell_results = _search_other_cells(
        own_cell_results, num_shards, count, points_per_task
    )
    candidate_pairs = (
        cross_cell_results.unionByName(
            own_cell_results.select(*cross_cell_results.columns)
        )
        .selectExpr("id", "gaps", "posexplode(neighbours) AS (position, neighbour_id)")
        .selectExpr("id", "neighbour_id", "sqrt(gaps[position]) AS distance")
    )

    duplicate_groups = candidates.filter("copies IS NOT NULL").select(
        *coord_cols, "copies"
    )
    duplicate_neighbours = (
        complete.join(
            broadcast_if_small(
                duplicate_groups, num_duplicate_groups * (len(coord_cols) + count)
            ),
            coord_cols,
        )
        .filter(f"id > copies[{count}]")
        .selectExpr(
            "id", f"posexplode(slice(copies, 1, {count})) AS (position, neighbour_id)"
        )
        .selectExpr("id", "position + 1 AS place", "neighbour_id", "0D AS distance")
    )
    return duplicate_neighbours.unionByName(
        top_n_per_group(candidate_pairs, ["id"], ["distance", "neighbour_id"], count)
    )


def _fit_partitioner(
    points: DataFrame, total: int, target_cells: int
) -> KDTreePartitioner:
    """Fit cell boundaries on a sample sized by the number of cells rather than the row count."""
    sample_size = max(_SAMPLE_PER_CELL * target_cells, _MIN_SAMPLE_SIZE)
    sample = (
        points.select("point")
        .sample(min(sample_size / max(total, 1), 1.0), seed=0)
        .toArrow()
    )
    # Splitting in half leaves cells at 50-100% of capacity, so this averages the target cell size.
    return KDTreePartitioner(
        _to_coordinate_matrix(sample), math.sqrt(2) * len(sample) / target_cells
    )


def _search_own_cell(
    points: DataFrame, partitioner: KDTreePartitioner, num_shards: int, count: int
) -> DataFrame:
    """Find each point's nearest neighbours within its own cell shard.

    Also return its shard (`home`), search radius (`reach`) and the cells in that radius (`visits`).
    """

    @arrow_udf("int")
    def assign_cell(point: pa.Array) -> pa.Array:
        cell_ids = np.empty(len(point), np.int32)
        for cell, indices in partitioner.holding(
            _to_coordinate_matrix(pa.table({"point": point}))
        ):
            cell_ids[indices] = cell
        return pa.array(cell_ids)

    def search(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        coords = _to_coordinate_matrix(table)
        sq_distances, neighbours = CellIndex(ids, coords).nearest(ids, coords, count)
        cells_in_radius = list(partitioner.within(coords, sq_distances[:, -1]))
        query_indices = np.concatenate([indices for _, indices in cells_in_radius])
        cell_ids = np.concatenate(
            [np.full(len(indices), cell) for cell, indices in cells_in_radius]
        )
        cells_to_search = _to_list_array(
            cell_ids[np.argsort(query_indices)], np.bincount(query_indices)
        )
        extra_cols = {
            "point": table["point"],
            "home": table["task"],
            "reach": sq_distances[:, -1],
        }
        return pa.table(
            {
                **_found(ids, sq_distances, neighbours),
                **extra_cols,
                "visits": cells_to_search,
            }
        )

    points_with_cell = points.withColumn("cell", assign_cell("point"))
    shard_expr = f"cell * {num_shards} + pmod(xxhash64(id), {num_shards})"
    grouped = _by_task(points_with_cell, shard_expr, partitioner.count * num_shards)
    schema = f"{_NEIGHBOUR_SCHEMA}, point array<double>, home int, reach double, visits array<bigint>"
    return grouped.applyInArrow(search, schema)


def _search_other_cells(
    own_cell_results: DataFrame, num_shards: int, count: int, queries_per_task: int
) -> DataFrame:
    """Find neighbours within each point's search radius in shards other than its own."""

    def search(index_points: pa.Table, queries: pa.Table) -> pa.Table:
        ids = queries["id"].to_numpy()
        if not len(index_points) or not len(queries):
            return pa.table(
                _found(ids[:0], np.empty((0, 0)), np.empty((0, 0), np.int64))
            )
        index = CellIndex(
            index_points["id"].to_numpy(), _to_coordinate_matrix(index_points)
        )
        nearest = index.nearest(
            ids, _to_coordinate_matrix(queries), count, queries["reach"].to_numpy()
        )
        return pa.table(_found(ids, *nearest))

    index_points, queries, num_tasks = _plan_cross_cell_tasks(
        own_cell_results, num_shards, queries_per_task
    )
    cogrouped = _by_task(index_points, "task", num_tasks).cogroup(
        _by_task(queries, "task", num_tasks)
    )
    return cogrouped.applyInArrow(search, _NEIGHBOUR_SCHEMA)


def _plan_cross_cell_tasks(
    own_cell_results: DataFrame, num_shards: int, queries_per_task: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the points to index and the query points, both keyed by `task`, and the task count.

    Each shard's queries are counted and salted into buckets by a hash of their id. The shard's own
    points are replicated to every bucket.
    """
    queries = (
        own_cell_results.selectExpr("*", "explode(visits) AS cell")
        .selectExpr("*", f"explode(sequence(0, {num_shards - 1})) AS shard")
        .selectExpr(
            "id", "point", "home", "reach", f"cell * {num_shards} + shard AS host"
        )
        .filter("host <> home")
    )
    task_ranges, num_tasks = [], 0
    for shard_id, num_queries in sorted(queries.groupBy("host").count().collect()):
        num_buckets = math.ceil(num_queries / queries_per_task)
        task_ranges.append((shard_id, num_tasks, num_buckets))
        num_tasks += num_buckets
    task_lookup = create_local_df(
        own_cell_results.sparkSession,
        task_ranges,
        "host bigint, first int, sittings int",
    )
    task_lookup = broadcast_if_small(task_lookup, len(task_ranges))
    # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
    index_points = (
        own_cell_results.select("id", "point", "home")
        .toDF("id", "point", "host")
        .join(task_lookup, "host")
    )
    return (
        index_points.selectExpr(
            "id", "point", "explode(sequence(first, first + sittings - 1)) AS task"
        ),
        queries.join(task_lookup, "host").selectExpr(
            "id", "point", "reach", "first + pmod(xxhash64(host, id), sittings) AS task"
        ),
        max(num_tasks, 1),
    )


def _by_task(rows: DataFrame, task: str, num_tasks: int) -> GroupedData:
    """Group by task, one group per partition. Hash partitioning so few keys would cause skew."""
    keyed = rows.withColumn("task", expr(f"int({task})"))
    return keyed.repartitionById(num_tasks, "task").groupBy("task")


def _to_coordinate_matrix(table: pa.Table) -> np.ndarray:
    values = table["point"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), -1 if len(table) else 0)


def _found(ids: np.ndarray, gaps: np.ndarray, neighbours: np.ndarray) -> dict:
    """Build the `_NEIGHBOUR_SCHEMA` columns, dropping unfilled neighbour slots.

    `gaps` holds squared distances, which are non-finite for unfilled slots.
    """
    finite_mask = np.isfinite(gaps)
    sizes = finite_mask.sum(axis=1)
    return {
        "id": ids,
        "neighbours": _to_list_array(neighbours[finite_mask], sizes),
        "gaps": _to_list_array(gaps[finite_mask], sizes),
    }


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()).astype(np.int32), values
    )
