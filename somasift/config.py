"""Configuration for the training jobs, validated on construction before any data is read."""

from dataclasses import dataclass

from somasift.errors import ConfigError
from somasift.schemas import CALL_ID_COLUMNS, FEATURES

MAX_MLLIB_TREE_DEPTH = 30
MAX_SPLIT_LEVELS = 10


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    By default, trees grow to MLlib's maximum depth. Each level costs one pass over the training
    data. `min_gain` is an absolute threshold, so any value above 0 can prevent a rare class from
    being learned. Split candidates are the edges of `max_bins` equal bins, plus the exact
    thresholds that best separate the classes, searched to a depth of `split_levels`.
    """

    n_trees: int = 50
    max_depth: int = MAX_MLLIB_TREE_DEPTH
    min_gain: float = 0.0
    max_bins: int = 32
    seed: int = 42
    split_levels: int = 5

    def __post_init__(self) -> None:
        if self.n_trees < 1:
            raise ConfigError(f"a forest needs at least one tree, not {self.n_trees}")
        if not 0 <= self.max_depth <= MAX_MLLIB_TREE_DEPTH:
            raise ConfigError(
                f"max_depth must be 0 to {MAX_MLLIB_TREE_DEPTH}, not {self.max_depth}"
            )
        if self.max_bins < 2 or not 0 <= self.split_levels <= MAX_SPLIT_LEVELS:
            raise ConfigError(
                f"features need two bins and 0 to {MAX_SPLIT_LEVELS} split levels"
            )


@dataclass(frozen=True)
class TrainingConfig:
    """Training configuration: sample count, cross-validation folds and feature columns."""

    n_train_samples: int = 100
    n_folds: int = 5
    features: tuple[str, ...] = FEATURES
    draw_seed: int = 42
    forest: ForestSettings = ForestSettings()

    def __post_init__(self) -> None:
        if self.n_folds < 2:
            raise ConfigError(
                f"cross-validation needs at least two folds, not {self.n_folds}"
            )
        if self.n_train_samples < 1 or self.n_train_samples % self.n_folds:
            raise ConfigError(
                f"{self.n_folds} folds do not divide {self.n_train_samples} training samples"
            )
        if not self.features or len(set(self.features)) < len(self.features):
            raise ConfigError("features must be a non-empty list without repeats")
        reserved = sorted(set(self.features) & set(CALL_ID_COLUMNS))
        if reserved:
            raise ConfigError(
                f"{reserved} identify or label a call and cannot be features"
            )
