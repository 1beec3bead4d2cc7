"""Connected components via the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a per-node min aggregation and a salted join, so no task has to collect all neighbours
of a node. The edge count never grows, and a path of `n` nodes converges in about log `n` steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.llm.tasks import store
from somasift.operators.joins import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to `root`, its component's smallest id."""
    pairs = edges.toDF("one", "other").filter("one <> other")
    directed_edges = pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    edges = store(directed_edges.distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star_step(store(_large_star_step(edges))))
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(
        edges, _min_root_per_node(edges).toDF("root", "lowest"), ["root"], scout=edges
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = join_lookup(edges, _min_root_per_node(edges), ["node"], scout=edges)
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_larger)")
    violation_flags = endpoints.groupBy("id").agg(
        F.expr("any(is_larger) AND count(*) > 1 AS stray")
    )
    return not violation_flags.filter("stray").count()
