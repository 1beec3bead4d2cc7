"""Inference jobs that apply a saved ensemble without training.

The ensemble is loaded from the input table `saved_forests`. Jobs that accept `trained_in` can
instead load it from a training run's `out_dir`. Jobs that accept `stores` read calls and resources
from the stored tables in that directory, where available.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from somasift.config import TrainingConfig
from somasift.operators import (
    calling,
    cleaning,
    features,
    maf,
    metrics,
    refilter,
    splits,
)
from somasift.plans import stages
from somasift.plans.cohort import Cohort
from somasift.plans.stored_cohort import open_cohort
from somasift.schemas import FEATURES, LABEL, MATRIX_LABEL
from somasift.session import run_concurrently
from somasift.sources import reports
from somasift.sources.outputs import Workspace, read_table, write_table
from somasift.sources.scratch import materialize, stage_scratch
from somasift.sources.tables import DataLocation
from somasift.sources.text import write_delimited

log = logging.getLogger(__name__)

REFILTERED_CALLS = "refiltered_calls"


@stage_scratch()
def call_with_saved_models(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    trained_in: str | None = None,
    n_folds: int = TrainingConfig.n_folds,
    stores: str | None = None,
) -> DataFrame:
    """Classify every call in a cohort with a saved ensemble and write the somatic sites.

    The ensemble must have one forest per fold. Publishes `somatic_sites`.
    """
    cohort = open_cohort(spark, data, stores, trained_in)
    cohort.ensemble.require_models(n_folds)
    return stages.store_somatic_sites(
        cohort.voted, cohort.annotations, Workspace(spark, out_dir)
    )


@stage_scratch()
def select_somatic_calls(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    trained_in: str | None = None,
    stores: str | None = None,
) -> DataFrame:
    """Return each sample's predicted somatic mutations, with gene and variant class.

    Publishes `somatic_calls`, containing the `calls` table and the `somatic_calls.maf` text output.
    """
    cohort = open_cohort(spark, data, stores, trained_in)
    return stages.store_somatic_calls(
        cohort.voted, cohort.annotations, Workspace(spark, out_dir)
    )


@stage_scratch()
def annotate_protein_effect(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    called_in: str | None = None,
    genome_build: str = maf.GENOME_BUILD,
) -> DataFrame:
    """Annotate somatic sites with transcript, codon and protein effect, and write a full MAF.

    Sites are read from the run output in `called_in` if set, or predicted by the saved ensemble.
    Publishes `protein_effects`, containing the `effects` table and the `somatics.maf` text output.
    """
    cohort = Cohort(spark, data)
    if called_in:
        published_dir = Workspace(spark, called_in)[stages.SOMATIC_SITES].current()
        sites = read_table(published_dir / "sites")
    else:
        sites = materialize(
            cleaning.distinct_sites(cohort.voted.filter("pred = 1")).drop("n_calls")
        )
    return stages.store_protein_effects(
        sites, cohort, Workspace(spark, out_dir), genome_build
    )


@stage_scratch()
def refilter_somatic_calls(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    trained_in: str | None = None,
    limits: refilter.FilterThresholds = refilter.FilterThresholds(),
    stores: str | None = None,
) -> DataFrame:
    """Apply the post-vote filters to the predicted somatic calls and evaluate each step.

    The last row has the final precision and recall. Publishes `refiltered_calls`: the `calls` table
    and `removed_calls.maf` record which filter, if any, removed each call. Passing calls are
    written to `final_calls.maf` and the scores to `report`.
    """
    cohort = open_cohort(spark, data, stores, trained_in)
    feature_names = list(dict.fromkeys([*FEATURES, *cohort.ensemble.features]))
    model_rows = refilter.with_raw_measurements(cohort.model_rows(feature_names))
    predictions = cohort.ensemble.vote(
        features.fill_model_rows(model_rows, feature_names)
    )
    measurements = materialize(refilter.aggregate_call_measurements(predictions))
    lookups = (
        cohort[name] for name in ("read_recounts", "rna_editing_sites", "pseudogenes")
    )
    evidence = refilter.join_filter_evidence(
        measurements.filter("pred = 1"),
        cohort.frequencies,
        cohort.annotations,
        *lookups,
    )
    with Workspace(spark, out_dir)[REFILTERED_CALLS].publish() as folder:
        calls = write_table(refilter.refilter_calls(evidence, limits), folder / "calls")
        final_calls = calls.filter("removed_by IS NULL").drop("removed_by")
        removed_calls = calls.filter("removed_by IS NOT NULL")
        scores = refilter.filter_report(
            calls, measurements.filter(f"{LABEL} = 1").count(), limits
        )
        run_concurrently(
            spark,
            lambda: reports.write_somatic_maf(final_calls, folder / "final_calls.maf"),
            lambda: reports.write_somatic_maf(
                removed_calls, folder / "removed_calls.maf"
            ),
            lambda: write_delimited(scores, folder / "report"),
        )
    return scores


def somatic_burden_per_sample(
    spark: SparkSession, data: DataLocation, trained_in: str | None = None
) -> DataFrame:
    """Estimate each tumor's mutational burden per exonic megabase, alongside the curated count."""
    cohort = Cohort(spark, data, trained_in)
    return calling.somatic_burden(cohort.voted, cohort["gene_features"])


def gene_mutation_recurrence(
    spark: SparkSession, data: DataLocation, trained_in: str | None = None
) -> DataFrame:
    """Rank genes by the number of samples with a predicted coding somatic mutation."""
    cohort = Cohort(spark, data, trained_in)
    calls = calling.select_somatic_calls(cohort.voted, cohort.annotations)
    return calling.rank_mutated_genes(calls, cohort.passing)


def predict_saved_ensemble(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Classify each row of the prepared feature matrix by majority vote of the saved forests.

    Rows with a missing feature are published as `unscored_rows`, and their count is logged.
    """
    cohort = Cohort(spark, data)
    matrix = cohort.ready.rows
    is_complete = features.is_complete(FEATURES)
    unscored_output = Workspace(spark, out_dir)["unscored_rows"]
    predictions, n_unscored = run_concurrently(
        spark,
        lambda: cohort.ensemble.vote(matrix.filter(is_complete)),
        lambda: unscored_output.write(matrix.filter(~is_complete)).count(),
    )
    log.info(
        "%d rows with a missing feature were set aside in %s",
        n_unscored,
        unscored_output.path,
    )
    return predictions.drop(*FEATURES, MATRIX_LABEL)


@stage_scratch()
def fold_confusion_matrix(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each saved forest on its prepared validation set, and the ensemble on the test set.

    Publishes `set_scores`.
    """
    cohort = Cohort(spark, data)
    scores = cohort.ready.store_scores(cohort.ensemble, Workspace(spark, out_dir))
    return scores.drop("n_positive")


@stage_scratch()
def per_sample_scores(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Report each sample's precision and recall using the saved forest for its fold.

    Publishes `score_reports` with CSV reports per sample and per fold.
    """
    with Workspace(spark, out_dir)["score_reports"].publish() as folder:
        scores = write_table(score_samples(Cohort(spark, data)), folder / "scores")
        reports.write_score_reports(scores, folder)
    return scores.select("sample_id", "fold", *metrics.SCORE_COLUMNS)


def score_distribution(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the mean and box plot statistics of per-sample precision and recall."""
    return metrics.score_distribution(score_samples(Cohort(spark, data)))


def vote_threshold_curve(
    spark: SparkSession, data: DataLocation, trained_in: str | None = None
) -> DataFrame:
    """Compute precision and recall at each vote threshold and for the variant caller baseline."""
    cohort = Cohort(spark, data, trained_in)
    return metrics.vote_threshold_curve(cohort.voted, cohort.ensemble.n_models)


def score_samples(cohort: Cohort) -> DataFrame:
    """Compute each sample's confusion counts and scores with its fold's forest, excluding noise."""
    model_rows = cleaning.drop_training_noise(cohort.scorable)
    ensemble = cohort.ensemble
    rows_with_fold = splits.join_folds(
        model_rows, splits.assign_sample_folds(model_rows, ensemble.n_models)
    )
    return metrics.precision_recall(
        ensemble.predict_by(rows_with_fold, "fold"), ["fold", "sample_id"]
    )
