"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
edge count never grows, and the number of iterations is logarithmic in the path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from releasedesk.operators.skew import balanced_rows_per_salt, salted_join
from releasedesk.storage.scratch import materialize_as_parquet, scratch_scope


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component.

    ``edges`` has the columns ``node`` and ``neighbour``. Edges may be in either direction and may be duplicated.
    """
    with scratch_scope(edges.sparkSession) as keep:
        directed_edges = materialize_as_parquet(
            edges.filter("node != neighbour")
            .selectExpr(
                "greatest(node, neighbour) AS node",
                "least(node, neighbour) AS neighbour",
            )
            .distinct()
        )
        rows_per_salt = balanced_rows_per_salt(
            edges.sparkSession, directed_edges.count()
        )
        while not _is_star_forest(directed_edges):
            directed_edges = materialize_as_parquet(
                _small_star(
                    materialize_as_parquet(_large_star(directed_edges, rows_per_salt)),
                    rows_per_salt,
                )
            )
        return keep(directed_edges.withColumnRenamed("neighbour", "root"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _is_star_forest(directed_edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = (
        _symmetrize_edges(directed_edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND min(neighbour) < node AS unsettled"))
    )
    return nodes.filter("unsettled").count() == 0


def _min_neighbours(directed_edges: DataFrame) -> DataFrame:
    return directed_edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))


def _large_star(directed_edges: DataFrame, rows_per_salt: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(directed_edges).withColumnRenamed(
        "node", "neighbour"
    )
    joined = salted_join(
        directed_edges,
        min_neighbours,
        ["neighbour"],
        spread_by="node",
        how="left",
        lane_rows=rows_per_salt,
    )
    return joined.selectExpr("node", "nvl(lowest, neighbour) AS neighbour")


def _small_star(directed_edges: DataFrame, rows_per_salt: int) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(directed_edges)
    joined = salted_join(
        directed_edges.distinct(),
        min_neighbours,
        ["node"],
        "neighbour",
        lane_rows=rows_per_salt,
        census=directed_edges,
    )
    return joined.selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    ).distinct()
