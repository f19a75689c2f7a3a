"""Connected components by alternating small-star and large-star contractions.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of
iterations is logarithmic in the component size, and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from larder.llm.support.joins import join_lookup
from larder.llm.support.staging import StageFn


def connected_components(links: DataFrame, stage: StageFn) -> DataFrame:
    """Given (`node`, `other`) edges, return each linked `node` and its smallest reachable `root`."""
    directed_edges = links.filter("node != other").select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    edges = stage(directed_edges.distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(edges, stage))
        edges = stage(_large_star(edges, stage))
    return edges.unionByName(edges.select(col("root").alias("node"), "root").distinct())


def _get_min_roots(edges: DataFrame, stage: StageFn) -> DataFrame:
    return stage(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _small_star(edges: DataFrame, stage: StageFn) -> DataFrame:
    """Connect each node and all its roots to the minimum of those roots."""
    joined_df = join_lookup(edges, _get_min_roots(edges, stage), "node")
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _large_star(edges: DataFrame, stage: StageFn) -> DataFrame:
    """Redirect each edge to its root's minimum root, if there is one."""
    min_roots = _get_min_roots(edges, stage).withColumnRenamed("node", "root")
    joined_df = join_lookup(edges, min_roots, "root", "left")
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, points)"
    )
    vertices = endpoints.groupBy("vertex").agg(
        expr("any(points) AND count(*) > 1 AS unsettled")
    )
    return vertices.filter("unsettled").count() == 0
