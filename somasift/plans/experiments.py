"""Jobs that compare random forests to select features, hyperparameters and training set size.

The forests in a comparison are fitted concurrently. Each produces one row of validation counts.
"""

import math
import statistics
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from somasift.config import ForestSettings, TrainingConfig
from somasift.models import thresholds
from somasift.models.forest import Forest, TrainingSet
from somasift.operators import cleaning, metrics, ordering, splits
from somasift.operators.joins import join_per_group
from somasift.plans.cohort import Cohort
from somasift.plans.ready_sets import TRAINING, VALIDATION
from somasift.plans.training import SPLIT_THRESHOLDS, save_forests
from somasift.schemas import (
    FEATURES,
    LABEL,
    MATRIX_LABEL,
    NONCODING_FLAG,
    PANEL_BINS,
    PANEL_SCORE,
    POPULATION_FEATURES,
    READ_FEATURES,
)
from somasift.session import map_jobs
from somasift.sources.outputs import Workspace
from somasift.sources.scratch import stage_scratch
from somasift.sources.tables import DataLocation, literal_rows

# The features that each resource contributes.
FEATURE_GROUPS = {
    "none": (),
    "reads": READ_FEATURES,
    "population": POPULATION_FEATURES,
    "annotation": (NONCODING_FLAG,),
    "rna_panel": (PANEL_SCORE["RNA"], *PANEL_BINS["RNA"]),
    "dna_panel": (PANEL_SCORE["DNA"], *PANEL_BINS["DNA"]),
}

_COUNTS_SCHEMA = "n_rows bigint, n_positive bigint, tp bigint, fp bigint"


class ValidationCounts(NamedTuple):
    """Confusion matrix counts for one forest on the validation set."""

    n_rows: int
    n_positive: int
    tp: int
    fp: int

    @property
    def f1(self) -> float:
        return 2 * self.tp / max(self.tp + self.fp + self.n_positive, 1)


def validate(forest: Forest, rows: DataFrame, label: str) -> ValidationCounts:
    counts = metrics.confusion_matrix(forest.predict(rows), [], label)
    return ValidationCounts(*counts.select(*ValidationCounts._fields).first())


def find_split_thresholds(
    spark: SparkSession,
    data: DataLocation | None = None,
    out_dir: str | None = None,
    table: str | None = None,
    features: Sequence[str] = FEATURES,
    label: str = MATRIX_LABEL,
    n_levels: int = ForestSettings.split_levels,
) -> DataFrame:
    """Find the exact univariate split thresholds that best separate somatic from other calls.

    Reads the prepared training sets, or the labelled Parquet table at `table`. Publishes
    `split_thresholds`, which `train_single_forest` can use instead of running its own search.
    """
    train_df = (
        spark.read.parquet(table) if table else Cohort(spark, data).ready.of(TRAINING)
    )
    result = thresholds.find_split_thresholds(train_df, features, label, n_levels)
    return Workspace(spark, out_dir)[SPLIT_THRESHOLDS].write(
        result.orderBy("feature", "group_no")
    )


def forest_feature_importance(
    spark: SparkSession, data: DataLocation, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Rank features by importance in the forest fitted on each prepared training set."""
    rankings = [
        forest.importances()
        for forest in Cohort(spark, data).ready.train_forests(config)
    ]
    means = {
        name: statistics.fmean(dict(r)[name] for r in rankings)
        for name in config.features
    }
    return literal_rows(
        spark,
        """model_no int, feature string, importance double, importance_rank int,
           mean_importance double""",
        (
            (model_no, name, importance, rank, means[name])
            for model_no, ranking in enumerate(rankings, 1)
            for rank, (name, importance) in enumerate(ranking, 1)
        ),
    )


@stage_scratch()
def feature_group_ablation(
    spark: SparkSession, data: DataLocation, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Measure each resource's impact by training on the prepared datasets without its features."""
    train, validation = _load_train_validation_sets(
        Cohort(spark, data), config, len(FEATURE_GROUPS)
    )

    def ablate_group(group: str) -> tuple:
        selected_features = [
            name for name in config.features if name not in FEATURE_GROUPS[group]
        ]
        forest = train.fit(config.forest, features=selected_features)
        return (
            group,
            len(selected_features),
            *validate(forest, validation, MATRIX_LABEL),
        )

    rows = map_jobs(spark, ablate_group, FEATURE_GROUPS)
    return metrics.with_scores(
        literal_rows(spark, f"left_out string, n_features int, {_COUNTS_SCHEMA}", rows)
    )


@stage_scratch()
def backward_feature_elimination(
    spark: SparkSession, data: DataLocation, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Select features by repeatedly refitting on the top half by importance until two remain."""
    train, validation = _load_train_validation_sets(Cohort(spark, data), config)
    forests = [train.fit(config.forest)]
    while len(ranked := forests[-1].ranking()) > 2:
        forests.append(
            train.fit(config.forest, features=ranked[: math.ceil(len(ranked) / 2)])
        )
    results = map_jobs(
        spark, lambda forest: validate(forest, validation, MATRIX_LABEL), forests
    )
    return literal_rows(
        spark,
        f"round_no int, n_features int, features string, {_COUNTS_SCHEMA}, f1 double",
        (
            (
                round_no,
                len(forest.features),
                ",".join(forest.ranking()),
                *counts,
                counts.f1,
            )
            for round_no, (forest, counts) in enumerate(zip(forests, results), 1)
        ),
    )


@stage_scratch()
def tune_forest_settings(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    config: TrainingConfig = TrainingConfig(),
    tree_counts: Sequence[int] = (25, 50),
    depths: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Run a grid search over tree count and depth, scoring on the prepared validation sets.

    Publishes the forest with the highest F1 as `models`. Ties are broken by fewest trees, then by
    lowest depth.
    """
    train, validation = _load_train_validation_sets(
        Cohort(spark, data), config, len(tree_counts) * len(depths)
    )

    def evaluate(forest: Forest) -> tuple[Forest, ValidationCounts]:
        return forest, validate(forest, validation, MATRIX_LABEL)

    trials = map_jobs(
        spark, evaluate, train.fit_grid(config.forest, tree_counts, depths)
    )
    best, _ = max(trials, key=lambda trial: trial[1].f1)
    save_forests([best], Workspace(spark, out_dir))
    return literal_rows(
        spark,
        f"n_trees int, max_depth int, {_COUNTS_SCHEMA}, f1 double, is_best boolean",
        (
            (
                forest.settings.n_trees,
                forest.settings.max_depth,
                *counts,
                counts.f1,
                forest is best,
            )
            for forest, counts in trials
        ),
    )


@stage_scratch()
def training_size_curve(
    spark: SparkSession,
    data: DataLocation,
    config: TrainingConfig = TrainingConfig(),
    sizes: Sequence[int] = (25, 50, 100),
) -> DataFrame:
    """Compute a learning curve to show how many curated samples training needs.

    The last fold is held out for validation. The remaining samples are randomly ordered once.
    Forests are fitted on the first n samples for each n in `sizes`, and on all of them.
    """
    model_df = cleaning.drop_training_noise(
        Cohort(spark, data).model_table(config.features)
    )
    folds = splits.assign_sample_folds(model_df, config.n_folds)
    train_samples = folds.filter(f"fold < {config.n_folds}").select("sample_id")
    ordered_samples = ordering.with_row_number(
        train_samples, splits.random_sample_order(config.draw_seed), "draw_no"
    )
    n_available = ordered_samples.count()
    n_samples = {str(size): min(size, n_available) for size in sizes} | {
        "all": n_available
    }
    cutoffs = f"array({', '.join(map(str, n_samples.values()))})"
    sample_cutoffs = ordered_samples.selectExpr(
        "sample_id",
        f"array_min(filter({cutoffs}, size -> draw_no < size)) AS smallest_set",
    )
    joined_df = join_per_group(model_df, sample_cutoffs, ["sample_id"])
    validation = joined_df.filter("smallest_set IS NULL")
    train = TrainingSet(
        joined_df.filter("smallest_set IS NOT NULL"),
        config.features,
        LABEL,
        keep=["smallest_set"],
    )
    forests = train.fit_parts(
        config.forest, [f"smallest_set <= {n}" for n in n_samples.values()]
    )
    results = map_jobs(
        spark, lambda forest: validate(forest, validation, LABEL), forests
    )
    curve_points = (
        (*size, *counts) for size, counts in zip(n_samples.items(), results)
    )
    return metrics.with_scores(
        literal_rows(
            spark,
            f"train_size string, n_samples bigint, {_COUNTS_SCHEMA}",
            curve_points,
        )
    )


def _load_train_validation_sets(
    cohort: Cohort, config: TrainingConfig, n_forests: int = 1
) -> tuple[TrainingSet, DataFrame]:
    """Return the complete prepared rows, combined into one training and one validation set."""
    train_df = cohort.ready.complete(TRAINING)
    train = TrainingSet(
        train_df, config.features, MATRIX_LABEL, forests_at_once=n_forests
    )
    return train, cohort.ready.complete(VALIDATION)
