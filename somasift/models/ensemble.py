"""Save, load and score voting ensembles of numbered forests.

Forests saved by this library and forests from other studies are both loaded as a table with one
row per tree node, so they share one scorer.
"""

from __future__ import annotations

import dataclasses
import math
import re
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import cached_property
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somasift.errors import InputError
from somasift.models import tree_passes, trees
from somasift.models.forest_files import save_forest, load_nodes
from somasift.models.tree_passes import NODE_ORDER, PACKED_SCHEMA, StoredPass
from somasift.operators.ordering import with_row_number
from somasift.schemas import FEATURES
from somasift.session import map_jobs
from somasift.sources.paths import SharedPath
from somasift.sources.scratch import (
    freeing_shuffles,
    materialize,
    scratch_folder,
    stage_cached,
    stage_scratch,
    working_folder,
)
from somasift.sources.tables import literal_rows

if TYPE_CHECKING:
    from somasift.models.forest import Forest

# A node takes at most 44 bytes, so no pass exceeds 88 MB.
MAX_NODES_PER_PASS = 2_000_000
# Collecting and sorting nodes takes several times their size in driver memory.
MAX_BROADCAST_NODES = 250_000
# Small trees share a file up to this size. A task reads each file once per ROWS_PER_READING rows.
NODES_PER_FILE = 250_000
ROWS_PER_READING = 200_000

METADATA_FILE = "ensemble.json"

_PROGRESS_SCHEMA = "sums array<double>, node_id bigint, came_by bigint"

# Concurrent ensembles collect one at a time, so the driver holds the nodes of only one pass.
_collect_lock = threading.Lock()

cloudpickle.register_pickle_by_value(trees)
cloudpickle.register_pickle_by_value(tree_passes)


class Ensemble:
    """Scores rows with forests numbered from 1. Rows need all features, with no missing values.

    Scoring is a map-only operation. A small ensemble is broadcast. A large one bypasses the driver:
    tasks pack it into scratch files, and the scoring tasks read those one at a time, in passes of
    at most `most_nodes` nodes, parents before children. An oversized tree is split into subtrees,
    and each row resumes from the node it last reached. Trees of any size can therefore be scored,
    and the sums are exactly the same as in a single pass.

    If PyArrow cannot access the scratch folder, each pass is broadcast for a separate Spark job.
    """

    def __init__(
        self,
        nodes: DataFrame,
        features: Sequence[str] = FEATURES,
        most_nodes: int = MAX_NODES_PER_PASS,
    ) -> None:
        self.features = tuple(features)
        self.nodes = nodes
        self._most_nodes = most_nodes
        count_exprs = (
            "count_if(depth = 0)",
            "count_if(p_somatic BETWEEN 0 AND 1)",
            "count(*)",
        )
        stats = nodes.groupBy("model_no").agg(*map(F.expr, count_exprs)).collect()
        self._n_trees = {model_no: n_trees for model_no, n_trees, *_ in sorted(stats)}
        self._n_nodes = sum(n_nodes for *_, n_nodes in stats)
        self._has_bounded_leaves = all(
            n_bounded == n_nodes for *_, n_bounded, n_nodes in stats
        )
        self.n_models = max(self._n_trees, default=1)
        self.require_models(self.n_models)

    @classmethod
    def load(cls, folder: SharedPath) -> Ensemble:
        """Load all forests that `save_ensemble` wrote to `folder`."""
        return cls(load_nodes(folder), (folder / METADATA_FILE).read_json()["features"])

    def require_models(self, n_models: int) -> Ensemble:
        """Validate that the ensemble contains exactly forests 1 to `n_models`, and return it."""
        if list(self._n_trees) != list(range(1, n_models + 1)):
            raise InputError(
                f"expected models 1 to {n_models}, found {list(self._n_trees)}"
            )
        return self

    @property
    def vote_columns(self) -> list[str]:
        return [f"vote_{model_no}" for model_no in self._n_trees]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each forest's hard prediction as `vote_1`, `vote_2`, ..."""
        votes = (
            probability_to_vote(f"_sums[{model_no - 1}] / {n}")
            for model_no, n in self._n_trees.items()
        )
        n_trees = self._n_trees
        add_until_decided = trees.add_until_decided

        def traverse(
            shards: list, values: np.ndarray, _: np.ndarray, state: tuple
        ) -> None:
            add_until_decided(shards, values, n_trees, state)

        if self._has_bounded_leaves:
            sums_df = self._summed(df, traverse, 2 * self.n_models, F.lit(0))
        else:
            sums_df = self._with_leaf_sums(df, F.lit(0))
        return sums_df.withColumns(dict(zip(self.vote_columns, votes))).drop("_sums")

    def vote(self, df: DataFrame) -> DataFrame:
        """Add each forest's vote, their sum `votes` and the majority prediction `pred`."""
        return majority_vote(self.predict(df), self.vote_columns)

    def predict_by(self, df: DataFrame, model_expr: str) -> DataFrame:
        """Add `p_somatic` and `pred` from the forest that `model_expr` selects for each row."""
        n_trees = f"array({', '.join(map(str, self._n_trees.values()))})"
        index_expr = f"({model_expr}) - 1"
        sums_df = self._with_leaf_sums(df, F.expr(model_expr))
        return sums_df.selectExpr(
            *df.columns, f"_sums[{index_expr}] / {n_trees}[{index_expr}] AS p_somatic"
        ).withColumn("pred", probability_to_vote("p_somatic"))

    def explain(self, df: DataFrame) -> DataFrame:
        """Add the forests' mean probability `p_mean`, split into a `baseline` and `contributions`.

        The change in probability at each step of a decision path is attributed to the split feature.
        """
        n_features = len(self.features)
        add_contributions = trees.add_credits
        tree_weights = {
            model_no: 1 / (n_trees * self.n_models)
            for model_no, n_trees in self._n_trees.items()
        }

        def traverse(
            shards: list, values: np.ndarray, _: np.ndarray, state: tuple
        ) -> None:
            add_contributions(shards, values, tree_weights, state)

        return self._summed(df, traverse, n_features + 2, F.lit(0)).selectExpr(
            *df.columns,
            f"slice(_sums, 1, {n_features}) AS contributions",
            f"_sums[{n_features}] AS baseline",
            f"_sums[{n_features + 1}] AS p_mean",
        )

    def _with_leaf_sums(self, df: DataFrame, target_model: Column) -> DataFrame:
        """Add `_sums`, one per forest. `target_model` selects the one to compute, or 0 for all."""
        return self._summed(df, trees.add_leaves, self.n_models, target_model)

    def _summed(
        self, df: DataFrame, traverse: Callable, n_sums: int, target_model: Column
    ) -> DataFrame:
        """Add `_sums`, accumulated by `traverse` over all passes."""
        feature_cols = [F.expr(f"double({name})") for name in self.features]
        state_cols = [F.array_repeat(F.lit(0.0), n_sums), F.lit(0), F.lit(0)]
        passes = self._passes
        if isinstance(passes[0], StoredPass):
            intermediate_udfs = []
            final_udf = _make_traversal_udf(traverse, passes, ROWS_PER_READING)
        else:
            *intermediate_udfs, final_udf = (
                _make_traversal_udf(traverse, [broadcast]) for broadcast in passes
            )
        with ExitStack() as stack:
            for pass_udf in intermediate_udfs:
                # Delete each pass's intermediate table as soon as the next one is written.
                with stack.pop_all():
                    folder_context = working_folder(df.sparkSession)
                    work_dir = (
                        None
                        if pass_udf is intermediate_udfs[-1]
                        else stack.enter_context(folder_context)
                    )
                    traversed_df = df.withColumn(
                        "_progress", pass_udf(target_model, *state_cols, *feature_cols)
                    )
                    df = materialize(traversed_df, work_dir)
                state_cols = [
                    F.col(f"_progress.{name}") for name in trees.TraversalState._fields
                ]
        return df.withColumn(
            "_sums", final_udf(target_model, *state_cols, *feature_cols)["sums"]
        ).drop("_progress")

    @cached_property
    def _all_nodes(self) -> Broadcast:
        return _broadcast_nodes(self.nodes)

    @stage_cached
    def _passes(self) -> list[Broadcast] | list[StoredPass]:
        if self._n_nodes <= min(self._most_nodes, MAX_BROADCAST_NODES):
            return [self._all_nodes]
        folder = scratch_folder(self.nodes.sparkSession) / f"passes-{uuid.uuid4().hex}"
        with stage_scratch():
            assigned_df = _assign_passes(self.nodes, self._most_nodes)
            stored_passes = _store_passes(assigned_df, folder)
            if stored_passes[0].is_readable():
                return stored_passes
            return [
                _broadcast_nodes(assigned_df.filter(f"pass_no = {n}"))
                for n in range(len(stored_passes))
            ]


def probability_to_vote(probability: str) -> Column:
    """Return 1 if the probability exceeds 0.5, otherwise 0. Exactly 0.5 gives 0."""
    return F.expr(f"int({probability} > 0.5D)")


def majority_vote(df: DataFrame, vote_columns: Sequence[str]) -> DataFrame:
    """Add `votes`, and `pred`: 1 if more than half of the columns are 1. A tie gives 0."""
    votes_df = df.withColumn("votes", F.expr(" + ".join(vote_columns)))
    return votes_df.withColumn("pred", F.expr(f"int(2 * votes > {len(vote_columns)})"))


def save_ensemble(forests: Sequence[Forest], folder: SharedPath) -> None:
    """Save forests in MLlib's format, along with their shared features and settings."""
    map_jobs(
        folder.spark,
        lambda model_no: save_forest(forests[model_no - 1], folder, model_no),
        range(1, len(forests) + 1),
    )
    features = forests[0].features
    settings = dataclasses.asdict(forests[0].settings)
    (folder / METADATA_FILE).write_json({"features": features, "settings": settings})


def persist_ensemble(forests: Sequence[Forest], folder: SharedPath) -> Ensemble:
    """Save and reload the forests, so that scoring uses the persisted models."""
    save_ensemble(forests, folder)
    return Ensemble.load(folder).require_models(len(forests))


def _make_traversal_udf(
    traverse: Callable,
    passes: Sequence[Broadcast | StoredPass],
    min_batch_size: int = 1,
) -> Callable[..., Column]:
    """Build a UDF that maps a row's target model, traversal state and features to its next state."""
    state_cls = trees.TraversalState
    coalesce_batches = tree_passes.gathered

    @F.arrow_udf(_PROGRESS_SCHEMA)
    def advance(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for target_model, sums, node_id, parent_feature, *features in coalesce_batches(
            batches, min_batch_size
        ):
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in features]
            )
            if np.isnan(values).any():
                raise ValueError("cannot score a row with a missing feature")
            running_sums = np.array(sums.flatten()).reshape(len(sums), -1)
            state = state_cls(
                running_sums,
                np.array(node_id, np.int64),
                np.array(parent_feature, np.int64),
            )
            for shards in passes:
                traverse(shards.value, values, target_model.to_numpy(), state)
            offsets = np.arange(
                0, running_sums.size + 1, running_sums.shape[1], dtype=np.int32
            )
            sums_array = pa.ListArray.from_arrays(offsets, running_sums.ravel())
            yield pa.StructArray.from_arrays([sums_array, *state[1:]], state._fields)

    # Prevent predicate pushdown of filters on the votes, which would score every row twice.
    return advance.asNondeterministic()


def _broadcast_nodes(nodes: DataFrame) -> Broadcast:
    with _collect_lock:
        shards = list(tree_passes.iter_model_shards(nodes.toArrow()))
        return nodes.sparkSession.sparkContext.broadcast(shards)


def _assign_passes(nodes: DataFrame, most_nodes: int) -> DataFrame:
    """Add a zero-based `pass_no`. A pass holds whole trees of one model or part of a large tree."""
    tree_keys = ["model_no", "tree_no"]
    packing_limit = min(most_nodes, NODES_PER_FILE)
    assignments = []
    n_passes = 0
    n_oversized_nodes = 0
    prev_model = None
    pass_size = 0
    for model_no, tree_no, size in sorted(nodes.groupBy(*tree_keys).count().collect()):
        if model_no == prev_model and pass_size + size <= packing_limit:
            assignments.append((model_no, tree_no, n_passes - 1, None))
            pass_size += size
            continue
        is_oversized = size > most_nodes
        assignments.append(
            (model_no, tree_no, n_passes, n_oversized_nodes if is_oversized else None)
        )
        n_passes = n_passes + math.ceil(size / most_nodes)
        n_oversized_nodes = n_oversized_nodes + is_oversized * size
        prev_model, pass_size = model_no, size
    schema = "model_no int, tree_no int, pass_no bigint, first_place bigint"
    joined_df = nodes.join(
        F.broadcast(literal_rows(nodes.sparkSession, schema, assignments)), tree_keys
    )
    whole_trees_df = joined_df.filter("first_place IS NULL").select(
        *nodes.columns, "pass_no"
    )
    if not n_oversized_nodes:
        return whole_trees_df
    oversized_df = with_row_number(
        joined_df.filter("first_place IS NOT NULL"), NODE_ORDER, "place"
    )
    pass_expr = f"pass_no + (place - first_place) DIV {most_nodes}"
    return whole_trees_df.union(oversized_df.selectExpr(*nodes.columns, pass_expr))


def _store_passes(assigned_df: DataFrame, folder: SharedPath) -> list[StoredPass]:
    """Pack each pass on the executors and write it to a separate Parquet file."""
    packed_df = assigned_df.groupBy("pass_no").applyInArrow(
        tree_passes.pack, PACKED_SCHEMA
    )
    with freeing_shuffles(folder.spark):
        packed_df.write.partitionBy("pass_no").parquet(str(folder))
    files = folder.spark.read.schema(PACKED_SCHEMA).parquet(str(folder)).inputFiles()
    uri_by_pass = {int(re.findall(r"/pass_no=(\d+)/", uri)[-1]): uri for uri in files}
    return [StoredPass(uri_by_pass[pass_no]) for pass_no in range(len(files))]
