"""Ensemble training jobs, including the end-to-end pipeline from raw calls to somatic sites."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somasift.config import TrainingConfig
from somasift.errors import ConfigError, InputError
from somasift.models.ensemble import Ensemble, persist_ensemble
from somasift.models.forest import Forest, train_forest
from somasift.models.thresholds import collect_cuts
from somasift.operators import annotation, cleaning, features, metrics, protein, splits
from somasift.operators.joins import join_lookup, join_per_group
from somasift.operators.maf import GENOME_BUILD
from somasift.plans import stages
from somasift.plans.cohort import (
    CALL_INPUTS,
    EVIDENCE_INPUTS,
    MODELS,
    RESOURCE_INPUTS,
    Cohort,
)
from somasift.plans.ready_sets import TEST, TRAINING, VALIDATION, PreparedDatasets
from somasift.plans.stages import (
    ENRICHED_CALLS,
    HOLDOUT_VOTES,
    LABELLED_CALLS,
    MODEL_TABLE,
    PROTEIN_EFFECTS,
    SITE_ANNOTATIONS,
    SOMATIC_SITES,
    SPLIT,
    TRAINING_REPORTS,
)
from somasift.plans.stored_cohort import open_cohort
from somasift.schemas import (
    CALL_ID_COLUMNS,
    LABEL,
    MATRIX_LABEL,
    NONCODING_FLAG,
    SITE_KEY,
    VARIANT_KEY,
)
from somasift.session import map_jobs, run_concurrently
from somasift.sources.feature_files import scan_enriched_calls, scan_feature_matrix
from somasift.sources.outputs import Workspace, read_table, write_table
from somasift.sources.scratch import materialize, scratch_folder, stage_scratch
from somasift.sources.tables import DataLocation
from somasift.sources.text import write_delimited

log = logging.getLogger(__name__)

SPLIT_THRESHOLDS = "split_thresholds"
FOLD_SCORES = "fold_scores"
FOLD_SCORES_SCHEMA = """
    cancer_type string, fold int, n_samples bigint, n_rows bigint, n_positive bigint,
    tp bigint, fp bigint, precision double, recall double"""


def call_somatic_variants(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    config: TrainingConfig = TrainingConfig(),
    stores: str | None = None,
    annotate: str = "none",
    full_maf: bool = False,
    genome_build: str = GENOME_BUILD,
) -> DataFrame:
    """Run the full pipeline from raw calls to models, score reports and holdout somatic sites.

    Each stage publishes its output to `out_dir`. A rerun with the same `out_dir` resumes from the
    first stage that is incomplete or whose inputs or config have changed. Returns every feature row
    with its split, plus the ensemble's votes for holdout rows.

    Calls and reference data are read from `stores` where available. `annotate` selects the sites
    that the pipeline annotates itself: `none`, those `missing` from the external annotations, or
    `all`. `full_maf` adds the `protein_effects` stage.
    """
    cohort = open_cohort(spark, data, stores)
    workspace = Workspace(spark, out_dir)
    results = _run_stages(
        cohort, workspace, config, annotate, genome_build if full_maf else None
    )
    return results.select(
        *CALL_ID_COLUMNS, "gene", "variant_class", "split", "votes", "pred"
    )


def call_unannotated_cohort(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    config: TrainingConfig = TrainingConfig(),
    stores: str | None = None,
    genome_build: str = GENOME_BUILD,
) -> DataFrame:
    """Run the full pipeline on a cohort without external annotations and write the full MAF.

    Runs the same stages as `call_somatic_variants` with `annotate="all"`. Rows predicted somatic
    also include their transcript and protein effect.
    """
    cohort = open_cohort(spark, data, stores)
    workspace = Workspace(spark, out_dir)
    results = _run_stages(cohort, workspace, config, "all", genome_build).selectExpr(
        *CALL_ID_COLUMNS,
        "variant_class AS region_class",
        NONCODING_FLAG,
        "split",
        "votes",
        "pred",
    )
    effect_columns = "transcript_id", "variant_class", "protein_pos", "ref_aa", "alt_aa"
    stored_effects = read_table(workspace[PROTEIN_EFFECTS].current() / "effects")
    effects = protein.protein_changes(stored_effects).select(*SITE_KEY, *effect_columns)
    annotated = join_lookup(
        results, effects, SITE_KEY, scout=workspace[MODEL_TABLE].read()
    )
    return annotated.selectExpr(
        *results.columns,
        *(f"if(pred = 1, {name}, NULL) AS {name}" for name in effect_columns),
    )


def _run_stages(
    cohort: Cohort,
    workspace: Workspace,
    config: TrainingConfig,
    annotate: str,
    maf_build: str | None,
) -> DataFrame:
    """Run or resume each stage and return every feature row with its split, votes and annotations.

    If `maf_build` is set, also write the full MAF for that genome build.
    """
    if annotate not in stages.INPUTS_BY_ANNOTATION_MODE:
        raise ConfigError(
            f"annotate must be one of {', '.join(stages.INPUTS_BY_ANNOTATION_MODE)}"
        )
    spark = cohort.spark
    call_fingerprint, annotation_fingerprint, evidence_fingerprint = map_jobs(
        spark,
        lambda table_names: cohort.fingerprint(*table_names),
        [CALL_INPUTS, stages.INPUTS_BY_ANNOTATION_MODE[annotate], EVIDENCE_INPUTS],
    )

    def run_stage(
        name: str, deps: object, write_fn: Callable[..., object], *args: object
    ) -> str:
        return workspace[name].resume(deps, partial(write_fn, *args))

    calls_tag = run_stage(
        LABELLED_CALLS, call_fingerprint, stages.store_labelled_calls, cohort, workspace
    )
    deps = calls_tag, annotation_fingerprint, annotate
    sites_tag = run_stage(
        SITE_ANNOTATIONS, deps, stages.store_annotations, cohort, workspace, annotate
    )
    annotations, deps = workspace[SITE_ANNOTATIONS].read(), (
        sites_tag,
        evidence_fingerprint,
    )
    enriched_tag = run_stage(
        ENRICHED_CALLS,
        deps,
        stages.store_enriched_calls,
        cohort,
        annotations,
        workspace,
    )
    features_tag = run_stage(
        MODEL_TABLE,
        (enriched_tag, *config.features),
        stages.store_model_table,
        workspace,
        config,
    )
    features_df = workspace[MODEL_TABLE].read()
    split_params = (config.n_train_samples, config.draw_seed)
    split_tag = run_stage(
        SPLIT,
        (features_tag, split_params),
        stages.store_split,
        features_df,
        workspace,
        config,
    )
    train_df = stages.read_split(workspace, "train")
    hyperparams = (config.n_folds, config.forest)
    models_tag = run_stage(
        MODELS,
        (split_tag, hyperparams),
        stages.store_models,
        train_df,
        workspace,
        config,
    )

    def write_reports() -> None:
        run_stage(
            TRAINING_REPORTS,
            models_tag,
            stages.store_training_reports,
            train_df,
            workspace,
            config,
        )

    def call_holdout_variants() -> DataFrame:
        votes_tag = run_stage(
            HOLDOUT_VOTES, models_tag, stages.store_holdout_votes, workspace, config
        )
        votes = workspace[HOLDOUT_VOTES].read()
        somatic_tag = run_stage(
            SOMATIC_SITES,
            votes_tag,
            stages.store_somatic_sites,
            votes,
            annotations,
            workspace,
        )
        if maf_build:
            somatic_sites = read_table(workspace[SOMATIC_SITES].current() / "sites")
            effect_deps = (
                somatic_tag,
                maf_build,
                cohort.fingerprint("transcripts", "ref_tiles"),
            )
            write_effects = partial(
                stages.store_protein_effects,
                somatic_sites,
                cohort,
                workspace,
                maf_build,
            )
            run_stage(PROTEIN_EFFECTS, effect_deps, write_effects)
        return votes

    _, holdout_df = run_concurrently(spark, write_reports, call_holdout_variants)
    train_samples = stages.read_split(workspace, "samples").filter("split = 'train'")
    # Safe to broadcast: `train_samples` has exactly `n_train_samples` rows.
    train_calls = features_df.select(*CALL_ID_COLUMNS).join(
        F.broadcast(train_samples), "sample_id", "left_semi"
    )
    results = holdout_df.selectExpr("*", "'holdout' AS split").unionByName(
        train_calls.selectExpr("*", "'train' AS split"), allowMissingColumns=True
    )
    return annotation.join_annotations(results, annotations, scout=features_df)


@stage_scratch()
def build_and_train(
    spark: SparkSession,
    data: DataLocation | None = None,
    out_dir: str | None = None,
    config: TrainingConfig = TrainingConfig(),
    model_table: str | None = None,
    stores: str | None = None,
) -> DataFrame:
    """Select the training samples, fit one forest per fold and validate on out-of-fold samples.

    Reads the Parquet table at `model_table` if given, otherwise the raw calls. Publishes `split`,
    `models` and `training_reports`, and returns one row per sample.
    """
    workspace = Workspace(spark, out_dir)
    if model_table:
        features_df = features.project_model_features(
            spark.read.parquet(model_table), config.features
        )
    else:
        features_df = open_cohort(spark, data, stores).model_table(config.features)
    samples = stages.store_split(features_df, workspace, config)
    train_df = stages.read_split(workspace, "train")
    stages.store_models(train_df, workspace, config)
    scores = stages.store_training_reports(train_df, workspace, config).drop(
        "n_rows", "n_positive"
    )
    return (
        samples.withColumn("n_rows", F.expr("n_rows - n_noise"))
        .join(scores, "sample_id", "left")
        .select("sample_id", "split", "fold", *metrics.SCORE_COLUMNS)
    )


def train_from_enriched_csv(
    spark: SparkSession,
    path: str,
    out_dir: str | None = None,
    label: str = LABEL,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Run the `build_and_train` workflow on enriched calls from a CSV file or directory.

    `label` names the column that marks somatic calls. Returns every feature row with its split,
    plus the fold and out-of-fold prediction for rows used in training.
    """
    workspace = Workspace(spark, out_dir)
    enriched = scan_enriched_calls(spark, path, config.features, label)
    features_df = features.model_table(enriched, config.features)
    train_samples = stages.store_split(features_df, workspace, config).filter(
        "split = 'train'"
    )
    train_df = stages.read_split(workspace, "train")
    stages.store_models(train_df, workspace, config)
    predictions = materialize(stages.predict_out_of_fold(train_df, workspace, config))
    stages.store_training_reports(train_df, workspace, config, predicted=predictions)
    noise_calls = splits.filter_to_samples(
        features_df.filter(cleaning.is_noise()), train_samples
    )
    train_calls = predictions.unionByName(noise_calls, True)
    holdout_df = stages.read_split(workspace, "holdout").withColumn(
        "split", F.lit("holdout")
    )
    results = train_calls.withColumn("split", F.lit("train")).unionByName(
        holdout_df, True
    )
    return results.select(*features_df.columns, "split", "fold", "pred")


def cross_validate_by_sample(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return out-of-fold predictions for all non-noise calls, with folds grouped by sample.

    Publishes the forests from all folds as `models`.
    """
    workspace = Workspace(spark, out_dir)
    train_df = cleaning.drop_training_noise(
        Cohort(spark, data).model_table(config.features)
    )
    stages.store_models(train_df, workspace, config)
    predictions = stages.predict_out_of_fold(train_df, workspace, config)
    return predictions.select(
        *VARIANT_KEY, "sample_id", LABEL, "fold", "p_somatic", "pred"
    )


def transfer_across_cancer_types(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train an ensemble on the cancer type with the most samples and evaluate it on the others.

    A sample listed under several types is assigned to the first alphabetically. Publishes `models`.
    """
    cohort = Cohort(spark, data)
    workspace = Workspace(spark, out_dir)
    sample_types = cohort.sample_types
    features_df = cohort.model_table(config.features)
    samples = materialize(
        sample_types.join(features_df.select("sample_id").distinct(), "sample_id")
    )
    largest_type = (
        samples.groupBy("cancer_type")
        .count()
        .orderBy(F.desc("count"), "cancer_type")
        .first()
    )
    if not largest_type:
        raise InputError("no call passes the filters, so there is nothing to train on")
    joined = join_per_group(features_df, samples, ["sample_id"]).withColumn(
        "trained_on", F.lit(largest_type.cancer_type)
    )
    train_df = cleaning.drop_training_noise(joined.filter("cancer_type = trained_on"))
    stages.store_models(train_df, workspace, config)
    votes = stages.load_models(workspace, config).vote(
        joined.filter("cancer_type <> trained_on")
    )
    group_keys = ["cancer_type", "trained_on"]
    scores = metrics.pool_sample_scores(
        metrics.confusion_matrix(votes, [*group_keys, "sample_id"]), group_keys
    )
    return scores.select(*group_keys, "n_samples", *metrics.SCORE_COLUMNS)


@stage_scratch()
def train_per_cancer_type(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train and cross-validate a separate ensemble on each cancer type's feature table.

    Publishes `models` and `fold_scores` to a subdirectory per type, and a rerun resumes incomplete
    types. Types with fewer samples than folds are skipped and listed in `skipped_types`.
    """
    cohort = Cohort(spark, data)
    workspace = Workspace(spark, out_dir)
    group_keys = ["cancer_type"]
    deps = (cohort.fingerprint(*CALL_INPUTS, *RESOURCE_INPUTS), config)
    features_df = features.fill_model_rows(
        cohort.model_rows(config.features, group_keys), config.features, group_keys
    )
    train_df = write_table(
        cleaning.drop_training_noise(features_df),
        scratch_folder(spark) / "types",
        group_keys,
    )
    sample_counts = train_df.groupBy(*group_keys).agg(
        F.expr("count(DISTINCT sample_id) AS n_samples")
    )
    type_sizes = materialize(
        cohort.calls.select(*group_keys)
        .distinct()
        .join(sample_counts, group_keys, "left")
        .fillna(0)
    )
    with workspace["skipped_types"].publish() as folder:
        write_delimited(type_sizes.filter(f"n_samples < {config.n_folds}"), folder)

    def train_cancer_type(cancer_type: str) -> str:
        type_workspace = workspace.child(f"type-{quote(cancer_type, safe='')}")
        type_df = train_df.filter(F.col("cancer_type") == cancer_type)
        models_tag = type_workspace[MODELS].resume(
            deps, partial(stages.store_models, type_df, type_workspace, config)
        )
        type_workspace[FOLD_SCORES].resume(
            models_tag, partial(_write_fold_scores, type_df, type_workspace, config)
        )
        return str(type_workspace[FOLD_SCORES].current() / "scores")

    trainable_types = type_sizes.filter(f"n_samples >= {config.n_folds}").orderBy(
        F.desc("n_samples")
    )
    paths = map_jobs(
        spark,
        train_cancer_type,
        (row.cancer_type for row in trainable_types.toLocalIterator()),
    )
    return spark.read.schema(FOLD_SCORES_SCHEMA).parquet(*paths)


@stage_scratch()
def train_presplit_ensemble(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Fit and validate one forest per prepared fold, then evaluate the ensemble on the test set.

    Publishes `models`, `set_scores` and `incomplete_rows` (rows missing a feature or label).
    """
    return _train_presplit(Cohort(spark, data).ready, Workspace(spark, out_dir), config)


@stage_scratch()
def train_presplit_files(
    spark: SparkSession,
    train: Sequence[str],
    validation: Sequence[str],
    test: str,
    out_dir: str | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Run the `train_presplit_ensemble` workflow on a training and a validation file per fold."""
    if not len(train) == len(validation) == config.n_folds:
        raise ConfigError(
            f"{config.n_folds} folds need as many training and validation files"
        )
    scan = partial(scan_feature_matrix, spark)
    fold_pairs = map_jobs(
        spark, lambda paths: tuple(map(scan, paths)), zip(train, validation)
    )
    datasets = PreparedDatasets.from_pairs(fold_pairs, scan(test))
    return _train_presplit(
        PreparedDatasets(materialize(datasets.rows)), Workspace(spark, out_dir), config
    )


def train_single_forest(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    config: TrainingConfig = TrainingConfig(),
    thresholds_in: str | None = None,
) -> DataFrame:
    """Fit one forest on all prepared training rows and predict validation and test probabilities.

    Set `thresholds_in` to the `out_dir` of a `find_split_thresholds` run to reuse its thresholds.
    Publishes the forest as `models` and predicts with the saved model.
    """
    datasets = Cohort(spark, data).ready
    thresholds = None
    if thresholds_in:
        thresholds = collect_cuts(
            Workspace(spark, thresholds_in)[SPLIT_THRESHOLDS].read()
        )
    train_df = datasets.complete(TRAINING)
    forest = train_forest(
        train_df, config.features, MATRIX_LABEL, config.forest, thresholds
    )
    eval_df = datasets.complete(VALIDATION, TEST)
    predictions = save_forests([forest], Workspace(spark, out_dir)).predict_by(
        eval_df, "1"
    )
    return predictions.select("row_id", "set_name", MATRIX_LABEL, "p_somatic", "pred")


def save_forests(forests: Sequence[Forest], workspace: Workspace) -> Ensemble:
    """Publish the forests as `models` and return the stored ensemble."""
    with workspace[MODELS].publish() as folder:
        return persist_ensemble(forests, folder)


def _train_presplit(
    datasets: PreparedDatasets, workspace: Workspace, config: TrainingConfig
) -> DataFrame:
    incomplete_df = datasets.rows.filter(~features.is_complete())
    ensemble, n_incomplete = run_concurrently(
        workspace.spark,
        lambda: save_forests(datasets.train_forests(config), workspace),
        lambda: workspace["incomplete_rows"].write(incomplete_df).count(),
    )
    log.info("%d incomplete rows were set aside", n_incomplete)
    return datasets.store_scores(ensemble, workspace)


@stage_scratch()
def _write_fold_scores(
    rows: DataFrame, own: Workspace, config: TrainingConfig, tag: str
) -> None:
    group_keys = ["cancer_type", "fold"]
    predictions = stages.predict_out_of_fold(rows, own, config)
    pooled = metrics.pool_sample_scores(
        metrics.confusion_matrix(predictions, [*group_keys, "sample_id"]), group_keys
    )
    with own[FOLD_SCORES].publish(tag) as folder:
        scores = pooled.select(
            *group_keys, "n_samples", *metrics.SCORE_COLUMNS
        ).orderBy("fold")
        write_delimited(write_table(scores, folder / "scores"), folder / "report")
