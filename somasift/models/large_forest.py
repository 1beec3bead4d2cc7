"""Train a random forest that is too large for the driver, storing its nodes in a table.

Fully grown trees scale with the row count. MLlib keeps them all on the driver and has every task
send a histogram for every node. Here, only the few nodes with too many rows for one task are split
from such histograms, one level per pass. Rows are then shuffled to the nodes below those, and each
subtree is finished within a task. The algorithm matches MLlib's: Poisson bootstrap sampling,
sqrt(n_features) candidate features per node, Gini impurity, and pruning of splits whose leaves all
predict the same class.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from itertools import batched

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.config import ForestSettings
from somasift.models import binned_rows
from somasift.models.binned_rows import (
    BLOCK_SCHEMA,
    NODE_DTYPE,
    NODE_SCHEMA,
    Routes,
    TreeParams,
)
from somasift.sources.paths import SharedPath
from somasift.sources.scratch import freeing_shuffles, materialize, stage_scratch

# Above the typical bin count, the bootstrap draw limit is scaled down because histograms are wider.
MOST_DRAWS_PER_SUBTREE = 500_000
TYPICAL_BIN_COUNT = 64
# Each tree shuffles its own sample. Batch trees to this many tasks per core to bound disk usage.
TASKS_PER_CORE = 4

cloudpickle.register_pickle_by_value(binned_rows)


@stage_scratch()
def grow_forest(
    rows: DataFrame,
    n_rows: int,
    cuts: Sequence[Sequence[float]],
    settings: ForestSettings,
    folder: SharedPath,
) -> DataFrame:
    """Train a forest and return one row per node: `NODE_SCHEMA` plus each split's `threshold`.

    The nodes are materialized in `folder`. `rows` has one column per list in `cuts`, followed by
    the label. Its partitions must have bounded size and deterministic order, as in a `TrainingSet`.
    """
    return grow_on_bins(
        bin_rows(rows, cuts), range(len(cuts)), n_rows, cuts, settings, folder
    )


def bin_rows(
    rows: DataFrame, cuts: Sequence[Sequence[float]], folder: SharedPath | None = None
) -> DataFrame:
    """Bin `rows` (see `grow_forest`) and materialize them as blocks reusable across forests."""
    pack_fn = partial(
        binned_rows.pack_block, cuts=cuts, rules=_rules(cuts, ForestSettings())
    )
    with_partition_id = rows.select("*", F.spark_partition_id())
    return materialize(with_partition_id.mapInArrow(pack_fn, BLOCK_SCHEMA), folder)


@stage_scratch()
def grow_on_bins(
    blocks: DataFrame,
    places: Sequence[int],
    n_rows: int,
    cuts: Sequence[Sequence[float]],
    settings: ForestSettings,
    folder: SharedPath,
) -> DataFrame:
    """Train a forest on `bin_rows` output for the same `cuts`, using the feature indices in `places`."""
    rules = _rules(cuts, settings)
    if list(places) != list(range(len(cuts))):
        project_fn = partial(binned_rows.narrow_blocks, places=places, rules=rules)
        blocks = materialize(blocks.mapInArrow(project_fn, BLOCK_SCHEMA))
        rules, cuts = rules._replace(n_features=len(places)), [
            cuts[idx] for idx in places
        ]
    max_draws = (
        MOST_DRAWS_PER_SUBTREE
        * TYPICAL_BIN_COUNT
        // max(rules.n_bins, TYPICAL_BIN_COUNT)
    )
    if n_rows > max_draws:
        nodes = _grow_distributed_trees(
            blocks, settings.n_trees, n_rows, max_draws, rules, folder
        )
    else:
        nodes = _grow_whole_trees(blocks, settings.n_trees, rules, folder)
    return _with_thresholds(nodes, cuts)


def _rules(cuts: Sequence[Sequence[float]], settings: ForestSettings) -> TreeParams:
    n_bins = max(map(len, cuts)) + 1
    return TreeParams(
        len(cuts), n_bins, settings.max_depth, settings.min_gain, settings.seed % 2**64
    )


def _grow_whole_trees(
    blocks: DataFrame, n_trees: int, rules: TreeParams, folder: SharedPath
) -> DataFrame:
    """Train on data that fits in one task. Each task gets one copy and an equal share of the trees."""
    n_tasks = min(n_trees, blocks.sparkSession.sparkContext.defaultParallelism)
    trees_by_task = [range(task, n_trees, n_tasks) for task in range(n_tasks)]
    replicated_blocks = blocks.selectExpr(
        "*", f"explode(sequence(0, {n_tasks - 1})) AS share"
    )
    grow_fn = partial(binned_rows.grow_trees, shares=trees_by_task, rules=rules)
    nodes = replicated_blocks.repartitionById(n_tasks, "share").mapInArrow(
        grow_fn, NODE_SCHEMA
    )
    with freeing_shuffles(blocks.sparkSession):
        return materialize(nodes, folder)


def _grow_distributed_trees(
    blocks: DataFrame,
    n_trees: int,
    n_rows: int,
    max_draws: int,
    rules: TreeParams,
    folder: SharedPath,
) -> DataFrame:
    spark = blocks.sparkSession
    roots = [(tree, 1) for tree in range(n_trees)]
    upper_nodes, subtree_roots = _split_large_nodes(blocks, roots, max_draws, rules)

    n_cores = spark.sparkContext.defaultParallelism
    tasks_per_tree = n_rows / max_draws
    routes = _build_routes(upper_nodes, subtree_roots)
    subtree_dfs = []
    for batch in batched(
        routes.items(), math.ceil(TASKS_PER_CORE * n_cores / tasks_per_tree)
    ):
        n_tasks = max(n_cores, math.ceil(len(batch) * tasks_per_tree))
        with freeing_shuffles(spark):
            subtree_dfs.append(
                materialize(_subtrees(blocks, dict(batch), n_tasks, rules), folder)
            )
    if subtree_dfs:
        upper_nodes = np.append(
            upper_nodes,
            _collect_nodes(reduce(DataFrame.union, subtree_dfs).filter("is_top")),
        )

    upper_nodes.sort(order=["tree", "node"])
    trees = np.split(upper_nodes, np.flatnonzero(upper_nodes["node"] == 1)[1:])
    pruned_nodes = binned_rows.to_arrow_table(
        np.concatenate(list(map(binned_rows.pruned, trees)))
    )
    descendant_dfs = (
        nodes.filter("NOT is_top").drop("is_top") for nodes in subtree_dfs
    )
    return reduce(
        DataFrame.union,
        descendant_dfs,
        materialize(spark.createDataFrame(pruned_nodes), folder),
    )


def _with_thresholds(nodes: DataFrame, cuts: Sequence[Sequence[float]]) -> DataFrame:
    bin_edges = F.from_json(F.lit(json.dumps(cuts)), "array<array<double>>")
    threshold = bin_edges[F.col("feature")][F.col("cut")]
    return nodes.withColumn("threshold", F.when(F.col("feature") >= 0, threshold))


def trim_forest(
    nodes: DataFrame,
    cuts: Sequence[Sequence[float]],
    settings: ForestSettings,
    folder: SharedPath,
) -> DataFrame:
    """Trim a forest with more trees or levels to the one `grow_forest` would train for `settings`.

    Bootstrap samples and candidate features are determined by tree and node IDs, regardless of the
    limits on tree count and depth.
    """
    retained_nodes = nodes.filter(
        f"tree < {settings.n_trees} AND node < {2 << settings.max_depth}"
    )
    trim_fn = partial(binned_rows.trim_tree, max_depth=settings.max_depth)
    trees = (
        retained_nodes.drop("threshold")
        .groupBy("tree")
        .applyInArrow(lambda tree: trim_fn(tree), NODE_SCHEMA)
    )
    return _with_thresholds(materialize(trees, folder), cuts)


def compute_feature_importances(nodes: DataFrame, n_features: int) -> list[float]:
    """Return each feature's normalized impurity decrease, averaged over trees that have a split."""
    decreases = (
        nodes.filter("feature >= 0")
        .groupBy("tree", "feature")
        .agg(F.expr("sum(gain * n)"))
    )
    gains_by_tree = defaultdict(lambda: np.zeros(n_features))
    for tree, feature, decrease in sorted(decreases.collect()):
        gains_by_tree[tree][feature] = decrease
    contributions = (
        gains / gains.sum() / len(gains_by_tree) for gains in gains_by_tree.values()
    )
    return sum(contributions, np.zeros(n_features)).tolist()


def to_scoring_nodes(nodes: DataFrame) -> DataFrame:
    """Convert nodes to the `Ensemble` node schema, as model 1."""
    return nodes.selectExpr(
        "node AS node_id",
        "1 AS model_no",
        "int(tree + 1) AS tree_no",
        "length(bin(node)) - 1 AS depth",
        "int(feature + 1) AS feature_no",
        "coalesce(threshold, 0D) AS threshold",
        "if(feature < 0, node, 2 * node) AS left_id",
        "if(feature < 0, node, 2 * node + 1) AS right_id",
        "somatic / n AS p_somatic",
    )


def _split_large_nodes(
    blocks: DataFrame, roots: list[tuple[int, int]], max_draws: int, rules: TreeParams
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the nodes finalized from histograms and the (tree, node) roots of single-task subtrees."""
    finalized, large_keys, subtree_roots = np.empty(0, NODE_DTYPE), set(roots), []
    while large_keys:
        count_fn = partial(
            binned_rows.count_bins,
            routes=_build_routes(finalized, large_keys),
            rules=rules,
        )
        histograms = blocks.mapInArrow(count_fn, "tree long, node long, counts binary")
        split_fn = partial(binned_rows.split_counted, rules=rules)
        nodes = _collect_nodes(_apply_per_node(histograms, split_fn, NODE_SCHEMA))
        keys = nodes[["tree", "node"]]
        is_pending = rules.may_split(nodes) & [
            key not in large_keys for key in keys.tolist()
        ]
        finalized = np.append(finalized, nodes[~is_pending])
        subtree_roots += keys[is_pending & (nodes["n"] <= max_draws)].tolist()
        large_keys = set(keys[is_pending & (nodes["n"] > max_draws)].tolist())
    return finalized, subtree_roots


def _subtrees(
    blocks: DataFrame, routes: Routes, n_tasks: int, rules: TreeParams
) -> DataFrame:
    route_fn = partial(binned_rows.deal_rows, routes=routes, rules=rules)
    routed_rows = blocks.mapInArrow(
        route_fn, "tree long, node long, bins binary, draws binary"
    )
    grow_fn = partial(binned_rows.grow_subtree, rules=rules)
    schema = f"{NODE_SCHEMA}, is_top boolean"
    return _apply_per_node(
        routed_rows.repartition(n_tasks, "tree", "node"), grow_fn, schema
    )


def _apply_per_node(rows: DataFrame, func: partial, schema: str) -> DataFrame:
    return rows.groupBy("tree", "node").applyInArrow(lambda group: func(group), schema)


def _build_routes(
    finalized: np.ndarray, target_keys: Sequence[tuple[int, int]]
) -> Routes:
    """Return the splits on the path from the root to each target node."""
    splits = dict(
        zip(
            finalized[["tree", "node"]].tolist(), finalized[["feature", "cut"]].tolist()
        )
    )
    routes = defaultdict(dict)
    for tree, node in target_keys:
        routes[tree][node] = None
        while node := node // 2:
            routes[tree][node] = splits[tree, node]
    return routes


def _collect_nodes(nodes: DataFrame) -> np.ndarray:
    return np.array(
        list(map(tuple, nodes.select(*NODE_DTYPE.names).collect())), NODE_DTYPE
    )
