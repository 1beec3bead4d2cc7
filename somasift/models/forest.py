"""Fit random forests with MLlib, or with `large_forest` if they would exceed driver memory.

By default, MLlib splits a feature only at quantiles of a sample, which can hide a rare class
inside one bin. The split thresholds (cuts) are therefore chosen first, from all training rows and
their labels, and MLlib receives bin indices instead of raw values.
"""

import dataclasses
import json
import math
import threading
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.config import ForestSettings
from somasift.errors import CheckError, InputError
from somasift.models import large_forest
from somasift.models.ensemble import Ensemble, probability_to_vote
from somasift.models.thresholds import Cuts, choose_cuts
from somasift.session import map_jobs, run_concurrently
from somasift.sources.paths import SharedPath
from somasift.sources.scratch import checkpoint, scratch_folder, stage_scratch

# MLlib holds every node on the driver, and fully grown trees have a node for every few rows.
MOST_MLLIB_ROWS = 50_000
MIN_ROWS_PER_TASK = 8_000
MOST_ROWS_PER_TASK = 250_000
COPIES_PER_RUN = 1_000
PASSES_PER_CHECKPOINT = 12

# MLlib squares `maxBins` as a 32-bit integer, so larger values would overflow.
_MAX_BINS_LIMIT = math.isqrt(2**31)

# Declaring both classes allows training on single-class data and saves MLlib a pass to count them.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class _LightweightModel(RandomForestClassificationModel):
    """Avoids the thousands of JVM calls that PySpark's model makes to wrap every tree eagerly."""

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        return super().trees


class _ForestEstimator(RandomForestClassifier):
    def _create_model(self, java_model: object) -> _LightweightModel:
        return _LightweightModel(java_model)


class Forest(NamedTuple):
    """A fitted forest, with the features and settings used to train it.

    `model` takes bin indices, and `cuts` holds the bin edges of each feature.
    """

    model: RandomForestClassificationModel
    features: tuple[str, ...]
    settings: ForestSettings
    cuts: Sequence[Sequence[float]]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add `p_somatic` and `pred`, which is 1 if `p_somatic` exceeds 0.5."""
        scored_df = self.model.transform(
            _with_bin_vector(rows, self.features, self.cuts)
        )
        p_somatic = vector_to_array(F.col("probability"))[1].alias("p_somatic")
        return scored_df.select(*rows.columns, p_somatic).withColumn(
            "pred", probability_to_vote("p_somatic")
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's normalized Gini importance, highest first, with ties by name."""
        importances = zip(self.features, self._shares())
        return sorted(importances, key=lambda item: (-item[1], item[0]))

    def ranking(self) -> list[str]:
        """Return the feature names in the order given by `importances`."""
        return [name for name, _ in self.importances()]

    def _shares(self) -> list[float]:
        return self.model.featureImportances.toArray().tolist()


class LargeForest(Forest):
    """A forest whose `model` is the node DataFrame produced by `large_forest`."""

    def predict(self, rows: DataFrame) -> DataFrame:
        return Ensemble(
            large_forest.to_scoring_nodes(self.model), self.features
        ).predict_by(rows, "1")

    def _shares(self) -> list[float]:
        return large_forest.compute_feature_importances(self.model, len(self.features))


class TrainingSet:
    """Training data with no missing values, partitioned once for all fits on it or its subsets.

    MLlib draws its bootstrap samples per partition. Rows are therefore partitioned and sorted by
    value, then checkpointed, so that a seed yields the same forest regardless of input order or
    cluster, and a partition samples the same rows again after an executor is lost. Keeping similar
    rows adjacent also makes tree traversal markedly faster.

    `keep` lists extra columns that `fit` can filter on. Passing precomputed `thresholds` skips the
    search for them. To avoid leakage, they must not come from the forests' validation rows.
    The nodes of large forests are written to `folder`, by default the current `scratch_folder`.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        label_col: str,
        keep: Sequence[str] = (),
        forests_at_once: int = 1,
        thresholds: Cuts | None = None,
        folder: SharedPath | None = None,
    ) -> None:
        self.features = tuple(features)
        self._label = label_col
        self._thresholds = thresholds
        self._scratch = scratch_folder(rows.sparkSession)
        self._folder = folder or self._scratch
        self._n_rows = rows.count()
        self._lock = threading.Lock()
        self._chosen: dict[tuple, list[Cuts]] = {}
        self._binned: dict[tuple, DataFrame] = {}
        value_cols = [label_col, *reversed(features)]
        # Shuffle duplicate rows as counts, in chunks that are spread across tasks. Explode them
        # back into rows afterwards, so that the bootstrap samples each one independently.
        chunks_df = (
            rows.groupBy(*value_cols, *keep)
            .count()
            .selectExpr(
                "*",
                f"explode(sequence(0L, count - 1, {COPIES_PER_RUN}L)) AS first_copy",
            )
        )
        partitioned_df = chunks_df.repartition(
            _choose_partition_count(self._n_rows, forests_at_once),
            *value_cols,
            "first_copy",
        )
        copies = F.expr(
            f"explode(sequence(1L, least(count - first_copy, {COPIES_PER_RUN})))"
        )
        sorted_df = partitioned_df.sortWithinPartitions(*value_cols, *keep).withColumn(
            "copy", copies
        )
        self._rows = checkpoint(sorted_df.select(*value_cols, *keep))

    def fit(
        self,
        settings: ForestSettings = ForestSettings(),
        predicate: str = "true",
        features: Sequence[str] | None = None,
    ) -> Forest:
        """Fit a forest on the rows matching `predicate`, optionally with a subset of features."""
        (cuts,) = self._cuts(settings, [predicate])
        (n_rows,) = self._sizes([predicate])
        return self._fit(
            settings, tuple(features or self.features), predicate, n_rows, cuts
        )

    def fit_parts(
        self, settings: ForestSettings, predicates: Sequence[str]
    ) -> list[Forest]:
        """Fit one forest per predicate concurrently. A single search finds each subset's cuts."""
        return map_jobs(
            self._rows.sparkSession,
            lambda subset: self._fit(settings, self.features, *subset),
            zip(predicates, self._sizes(predicates), self._cuts(settings, predicates)),
        )

    def fit_grid(
        self,
        settings: ForestSettings,
        tree_counts: Sequence[int],
        depths: Sequence[int],
    ) -> list[Forest]:
        """Return the result of `fit` for each grid point, by ascending tree count and then depth.

        The largest forest contains all the others, so nodes shared by large forests are grown once.
        """
        grid = [
            dataclasses.replace(settings, n_trees=n_trees, max_depth=depth)
            for n_trees, depth in product(sorted(tree_counts), sorted(depths))
        ]
        if self._n_rows <= MOST_MLLIB_ROWS:
            return map_jobs(self._rows.sparkSession, self.fit, grid)
        largest = self.fit(grid[-1])

        def extract_subforest(sub_settings: ForestSettings) -> Forest:
            nodes = large_forest.trim_forest(
                largest.model, largest.cuts, sub_settings, self._folder
            )
            return LargeForest(nodes, largest.features, sub_settings, largest.cuts)

        return [
            *map_jobs(self._rows.sparkSession, extract_subforest, grid[:-1]),
            largest,
        ]

    def _sizes(self, predicates: Sequence[str]) -> Sequence[int]:
        """Count the rows matching each predicate in at most one scan."""
        if list(predicates) == ["true"]:
            return [self._n_rows]
        return self._rows.selectExpr(
            *(f"count_if({predicate})" for predicate in predicates)
        ).first()

    def _cuts(self, settings: ForestSettings, predicates: Sequence[str]) -> list[Cuts]:
        n_levels = settings.split_levels if self._thresholds is None else 0
        search_args = tuple(predicates), n_levels, settings.max_bins
        with self._lock:
            if search_args not in self._chosen:
                self._chosen[search_args] = choose_cuts(
                    self._rows, self.features, self._label, *search_args
                )
        return self._chosen[search_args]

    def _fit(
        self,
        settings: ForestSettings,
        features: tuple[str, ...],
        predicate: str,
        n_rows: int,
        computed_cuts: Cuts,
    ) -> Forest:
        preset_cuts = self._thresholds or {}
        # Binning needs a cut even for a constant feature.
        all_cuts = [
            sorted({*computed_cuts[name], *preset_cuts.get(name, ())}) or [0.0]
            for name in self.features
        ]
        feature_indices = list(map(self.features.index, features))
        cuts = [all_cuts[i] for i in feature_indices]
        train_df = self._rows.filter(predicate)
        if not n_rows:
            raise InputError(f"there are no rows to train on where {predicate}")
        if n_rows > MOST_MLLIB_ROWS:
            nodes = self._grow(settings, predicate, n_rows, all_cuts, feature_indices)
            return LargeForest(nodes, features, settings, cuts)
        # MLlib finds distinct values in a sample of `maxBins` squared rows and keeps only as many
        # bins as it saw. A limit that covers all rows costs nothing and preserves rare bins.
        full_sample_bins = min(math.isqrt(self._n_rows) + 1, _MAX_BINS_LIMIT)
        estimator = _ForestEstimator(
            numTrees=settings.n_trees,
            maxDepth=settings.max_depth,
            minInfoGain=settings.min_gain,
            maxBins=max(full_sample_bins, max(map(len, cuts)) + 1),
            seed=settings.seed,
            featureSubsetStrategy=str(math.isqrt(len(features))),
            cacheNodeIds=True,
            checkpointInterval=PASSES_PER_CHECKPOINT,
        )
        label = (
            F.col(self._label)
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        model = estimator.fit(
            _with_bin_vector(train_df, features, cuts).select("features", label)
        )
        return Forest(model, features, settings, cuts)

    def _grow(
        self,
        settings: ForestSettings,
        predicate: str,
        n_rows: int,
        cuts: list,
        places: list[int],
    ) -> DataFrame:
        """Grow a large forest and return its nodes. Feature subsets share one binned table."""
        double_cols = (
            F.col(name).cast("double") for name in (*self.features, self._label)
        )
        train_df = self._rows.filter(predicate).select(*double_cols)
        cache_key = (predicate, *map(tuple, cuts))
        if places == list(range(len(cuts))):
            return large_forest.grow_forest(
                train_df, n_rows, cuts, settings, self._folder
            )
        with self._lock:
            if cache_key not in self._binned:
                self._binned[cache_key] = large_forest.bin_rows(
                    train_df, cuts, self._scratch
                )
        blocks = self._binned[cache_key]
        return large_forest.grow_on_bins(
            blocks, places, n_rows, cuts, settings, self._folder
        )


def train_forest(
    rows: DataFrame,
    features: Sequence[str],
    label_col: str,
    settings: ForestSettings = ForestSettings(),
    thresholds: Cuts | None = None,
) -> Forest:
    """Fit one forest on all of `rows`. For `thresholds`, see `TrainingSet`."""
    folder = scratch_folder(rows.sparkSession)
    with stage_scratch():
        training_set = TrainingSet(
            rows, features, label_col, thresholds=thresholds, folder=folder
        )
        return training_set.fit(settings)


def train_fold_forests(
    folds_df: DataFrame,
    k: int,
    features: Sequence[str],
    label_col: str,
    settings: ForestSettings,
) -> list[Forest]:
    """For each `fold` from 1 to `k`, fit a forest on the rows of all other folds."""
    training_set, _ = run_concurrently(
        folds_df.sparkSession,
        lambda: TrainingSet(
            folds_df, features, label_col, keep=["fold"], forests_at_once=k
        ),
        lambda: check_folds(folds_df),
    )
    return training_set.fit_parts(
        settings, [f"fold <> {fold}" for fold in range(1, k + 1)]
    )


def check_folds(folds_df: DataFrame) -> None:
    """Raise if a sample spans multiple folds, which would leak training data into validation."""
    samples_df = folds_df.groupBy("sample_id").agg(
        F.expr("min(fold) < max(fold) AS divided")
    )
    leaked_sample = samples_df.filter("divided").first()
    if leaked_sample:
        raise CheckError(f"sample {leaked_sample.sample_id} is on both sides of a fold")


def _choose_partition_count(n_rows: int, forests_at_once: int) -> int:
    """Choose a partition count, kept low for small tables as each task sends a histogram per node."""
    target_parallelism = math.isqrt(n_rows // (MIN_ROWS_PER_TASK * forests_at_once))
    return 1 + max(target_parallelism, n_rows // MOST_ROWS_PER_TASK)


def _with_bin_vector(
    rows: DataFrame, features: Sequence[str], cuts: Sequence[Sequence[float]]
) -> DataFrame:
    """Add a `features` vector of bin indices, each the number of cuts below the feature's value."""
    bin_cols = [f"_bin_{i}" for i in range(len(features))]
    # Buckets include their lower edge, so each edge is the next double above the cut.
    bin_edges = [
        ["-Inf", *(math.nextafter(x, math.inf) for x in feature_cuts), "Inf"]
        for feature_cuts in cuts
    ]
    bucketizer = Bucketizer(inputCols=features, outputCols=bin_cols)
    # Pass the thousands of edges as JSON to make one JVM call instead of one per edge.
    splits_param = bucketizer._java_obj.splitsArray()
    bucketizer._java_obj.set(
        splits_param, splits_param.jsonDecode(json.dumps(bin_edges))
    )
    vector = array_to_vector(F.expr(f"array({', '.join(bin_cols)})"))
    return bucketizer.transform(rows).withColumn("features", vector)
