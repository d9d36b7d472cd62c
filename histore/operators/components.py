"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and a chain of n nodes takes about log n iterations. Minimums are aggregated and joined back,
so no task ever holds a node's whole neighbourhood.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.operators.joins import null_safe_join
from histore.session import create_work_dir, written


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its component's ``root``, the minimum node. Roots have no row of their own."""
    work_dir = create_work_dir(df.sparkSession, "components")
    edges_df = df.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    edges_df = edges_df.filter("node <> root").distinct()
    for iteration in count():
        edges_df = written(edges_df, f"{work_dir}/{iteration}")
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.expr("min(root) AS least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return null_safe_join(edges_df, min_neighbours_df, ["root"], "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = null_safe_join(edges_df, _find_min_neighbours(edges_df), ["node"])
    return joined_df.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a root of its own."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, points_down)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.expr("count_if(points_down) AS roots"), F.expr("count(*) AS degree")
    )
    return degrees_df.filter("roots > 0 AND degree > 1").isEmpty()
