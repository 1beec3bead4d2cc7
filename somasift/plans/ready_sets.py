"""Prepared feature datasets, pre-split into train_1, val_1, train_2, val_2, ... and test."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.config import TrainingConfig
from somasift.models.ensemble import Ensemble
from somasift.models.forest import Forest, TrainingSet
from somasift.operators import cleaning, features, metrics
from somasift.schemas import FEATURES, MATRIX_LABEL
from somasift.sources.outputs import Workspace, write_table
from somasift.sources.scratch import scratch_folder, stage_scratch
from somasift.sources.text import write_delimited

# `set_name` prefixes for each split.
TRAINING = "train_"
VALIDATION = "val_"
TEST = "test"


class PreparedDatasets:
    """Pre-split rows with `set_name`, the feature columns (using current names) and the label."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows

    @classmethod
    def from_pairs(
        cls, pairs: Sequence[tuple[DataFrame, DataFrame]], test: DataFrame
    ) -> PreparedDatasets:
        """Union (training, validation) pairs, numbered from 1, with a test set."""
        datasets = {TEST: test}
        for fold, pair in enumerate(pairs, 1):
            datasets[f"{TRAINING}{fold}"], datasets[f"{VALIDATION}{fold}"] = pair
        tagged_dfs = (
            df.withColumn("set_name", F.lit(name)) for name, df in datasets.items()
        )
        return cls(cleaning.union_sample_tables(tagged_dfs))

    def of(self, *prefixes: str) -> DataFrame:
        """Return the rows whose `set_name` starts with any of `prefixes`."""
        return self.rows.filter(
            " OR ".join(f"startswith(set_name, '{p}')" for p in prefixes)
        )

    def complete(self, *prefixes: str) -> DataFrame:
        """Return the rows with no missing features or label from the sets matching `prefixes`."""
        return self.of(*prefixes).filter(features.is_complete())

    def training_means(self) -> DataFrame:
        return features.column_means(self.of(TRAINING), FEATURES)

    def train_forests(self, config: TrainingConfig) -> list[Forest]:
        """Fit one forest per training set, using only that set's complete rows."""
        train_df = self.complete(TRAINING)
        folder = scratch_folder(self.rows.sparkSession)
        predicates = [
            f"set_name = '{TRAINING}{fold}'" for fold in range(1, config.n_folds + 1)
        ]
        with stage_scratch():
            training_set = TrainingSet(
                train_df,
                config.features,
                MATRIX_LABEL,
                ["set_name"],
                config.n_folds,
                folder=folder,
            )
            return training_set.fit_parts(config.forest, predicates)

    def validate(self, ensemble: Ensemble) -> DataFrame:
        """Predict the complete rows of each validation set with the corresponding forest."""
        model_no_expr = f"int(substring(set_name, {len(VALIDATION) + 1}))"
        return ensemble.predict_by(self.complete(VALIDATION), model_no_expr)

    def store_scores(self, ensemble: Ensemble, workspace: Workspace) -> DataFrame:
        """Publish `set_scores` for each validation set and the ensemble vote on the test set."""
        columns = ["set_name", MATRIX_LABEL, "pred"]
        test_predictions = ensemble.vote(self.complete(TEST)).select(*columns)
        predictions = self.validate(ensemble).select(*columns).union(test_predictions)
        with workspace["set_scores"].publish() as folder:
            scores = metrics.precision_recall(predictions, ["set_name"], MATRIX_LABEL)
            stored_scores = write_table(scores.orderBy("set_name"), folder / "scores")
            write_delimited(stored_scores, folder / "report")
        return stored_scores
