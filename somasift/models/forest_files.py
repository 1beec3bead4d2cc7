"""Save and load forests in MLlib's native format, with thresholds on the raw feature values."""

from __future__ import annotations

import json
import time
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.sources.paths import SharedPath
from somasift.sources.scratch import working_folder
from somasift.sources.tables import literal_rows

if TYPE_CHECKING:
    from somasift.models.forest import Forest

_NODES_FOLDER = "data"

# The subset of MLlib's saved forest schema needed to build the node table.
_MLLIB_NODE_SCHEMA = """
    treeID int,
    nodeData struct<id: int, impurityStats: array<double>, leftChild: int, rightChild: int,
                    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""


def save_forest(forest: Forest, folder: SharedPath, model_no: int) -> None:
    """Save a forest, replacing each bin-index threshold with the corresponding bin edge.

    The saved model scores raw features without binning, even when loaded with plain MLlib.
    """
    model_dir = folder / f"forest_{model_no}"
    threshold_field = "split.leftCategoriesOrThreshold"
    if isinstance(forest.model, DataFrame):
        _to_mllib_nodes(forest.model).write.parquet(str(model_dir / _NODES_FOLDER))
        _write_metadata(forest, model_dir)
        return
    cuts = F.from_json(F.lit(json.dumps(forest.cuts)), "array<array<double>>")
    node = F.col("nodeData")
    cut = cuts[node["split"]["featureIndex"]][
        F.expr(f"int(nodeData.{threshold_field}[0])")
    ]
    raw_node = F.when(
        node["leftChild"] >= 0, node.withField(threshold_field, F.array(cut))
    ).otherwise(node)
    with working_folder(folder.spark) as tmp_dir:
        binned_dir = tmp_dir / "forest"
        forest.model.save(str(binned_dir))
        nodes = folder.spark.read.parquet(str(binned_dir / _NODES_FOLDER))
        nodes.withColumn("nodeData", raw_node).write.parquet(
            str(model_dir / _NODES_FOLDER)
        )
        for name in set(binned_dir.names()) - {_NODES_FOLDER}:
            (binned_dir / name).copy_to(model_dir / name)


def load_nodes(folder: SharedPath) -> DataFrame:
    """Load all forests saved in a folder into a single node table.

    MLlib's node ID is used as `depth`, which only has to be 0 at the root and increase towards
    the leaves.
    """
    forest_dirs = (
        folder / name for name in folder.names() if name.startswith("forest_")
    )
    paths = [str(forest_dir / _NODES_FOLDER) for forest_dir in forest_dirs]
    mllib_nodes = folder.spark.read.schema(_MLLIB_NODE_SCHEMA).parquet(*paths)
    model_no_expr = (
        "int(regexp_extract(_metadata.file_path, 'forest_([0-9]+)/data/[^/]+$', 1))"
    )
    return mllib_nodes.selectExpr(
        f"{model_no_expr} AS model_no", "treeID", "nodeData.*"
    ).selectExpr(
        "bigint(id) AS node_id",
        "model_no",
        "treeID + 1 AS tree_no",
        "id AS depth",
        "if(leftChild < 0, 0, split.featureIndex + 1) AS feature_no",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "bigint(if(leftChild < 0, id, leftChild)) AS left_id",
        "bigint(if(leftChild < 0, id, rightChild)) AS right_id",
        "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0D) p_somatic",
    )


def _to_mllib_nodes(nodes: DataFrame) -> DataFrame:
    """Convert to MLlib nodes. With breadth-first IDs from 0, split `k` has children `2k - 1` and `2k`."""
    running_window = "OVER (PARTITION BY tree ORDER BY node ROWS UNBOUNDED PRECEDING)"
    numbered_nodes = nodes.selectExpr(
        "*",
        f"int(count(*) {running_window}) - 1 AS id",
        f"int(count(threshold) {running_window}) AS split_no",
    )
    return numbered_nodes.selectExpr(
        "int(tree) AS treeID",
        """struct(
            id,
            double(2 * somatic > n) AS prediction,
            2 * somatic / n * (1 - somatic / n) AS impurity,
            array(double(n - somatic), double(somatic)) AS impurityStats,
            n AS rawCount,
            if(feature < 0, -1D, gain) AS gain,
            if(feature < 0, -1, 2 * split_no - 1) AS leftChild,
            if(feature < 0, -1, 2 * split_no) AS rightChild,
            struct(int(feature) AS featureIndex,
                   if(feature < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
                   -1 AS numCategories) AS split) AS nodeData""",
    )


def _write_metadata(forest: Forest, model_dir: SharedPath) -> None:
    """Write the metadata MLlib needs to load a forest that it did not save itself."""
    spark, settings = model_dir.spark, forest.settings
    tree_params = {
        "maxDepth": settings.max_depth,
        "minInfoGain": float(settings.min_gain),
    }

    def build_metadata(model_type: str, **params: int) -> dict:
        return {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
            "uid": model_type,
            "paramMap": {"impurity": "gini", **tree_params, **params},
            "defaultParamMap": {},
        }

    forest_metadata = build_metadata(
        "RandomForest", numTrees=settings.n_trees, seed=settings.seed
    )
    sizes = {
        "numFeatures": len(forest.features),
        "numClasses": 2,
        "numTrees": settings.n_trees,
    }
    (model_dir / "metadata" / "part-00000").write_bytes(
        json.dumps(forest_metadata | sizes).encode()
    )
    tree_rows = (
        (tree, json.dumps(build_metadata("DecisionTree")), 1.0)
        for tree in range(settings.n_trees)
    )
    trees_metadata = literal_rows(
        spark, "treeID int, metadata string, weights double", tree_rows
    )
    trees_metadata.write.parquet(str(model_dir / "treesMetadata"))
