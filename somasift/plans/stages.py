"""Pipeline stages. Each reads upstream outputs from the workspace and publishes its own.

A stage publishes its output with the given tag as its final step, so an interrupted run can detect
which stages completed. Its scratch tables are released as soon as it ends.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.config import TrainingConfig
from somasift.errors import CheckError
from somasift.models.ensemble import Ensemble, save_ensemble
from somasift.models.forest import train_fold_forests
from somasift.operators import (
    annotation,
    calling,
    cleaning,
    features,
    genome,
    maf,
    metrics,
    ordering,
    protein,
    splits,
)
from somasift.operators.joins import join_tables
from somasift.operators.loci import LocusFilter
from somasift.plans.cohort import ANNOTATION_INPUTS, MODELS, Cohort
from somasift.schemas import CALL_ID_COLUMNS, LABEL, SITE_KEY, VARIANT_KEY
from somasift.session import run_concurrently
from somasift.sources.outputs import Workspace, read_table, write_table
from somasift.sources.reports import (
    write_somatic_maf,
    write_somatic_sites,
    write_training_reports,
)
from somasift.sources.scratch import materialize, stage_scratch
from somasift.sources.text import write_delimited

LABELLED_CALLS = "labelled_calls"
UNKNOWN_CONTIGS = "unknown_contigs"
SITE_ANNOTATIONS = "site_annotations"
ENRICHED_CALLS = "enriched_calls"
MODEL_TABLE = "model_table"
SPLIT = "split"
TRAINING_REPORTS = "training_reports"
HOLDOUT_VOTES = "holdout_votes"
SOMATIC_SITES = "somatic_sites"
PROTEIN_EFFECTS = "protein_effects"

# Input tables per annotation mode. The mode selects which sites the pipeline annotates itself.
INPUTS_BY_ANNOTATION_MODE = {
    "none": ANNOTATION_INPUTS,
    "missing": (*ANNOTATION_INPUTS, "gene_features", "ref_tiles"),
    "all": ("gene_features", "ref_tiles"),
}


@stage_scratch()
def store_labelled_calls(
    cohort: Cohort, workspace: Workspace, tag: str = ""
) -> DataFrame:
    """Publish labelled calls in genomic order and quarantine calls on unknown contigs.

    The stage completes only after both writes succeed.
    """
    sorted_calls = ordering.sort_genomic(cohort.labelled)
    quarantined_calls = cleaning.unknown_contig_calls(cohort.calls)
    with workspace[LABELLED_CALLS].publish(tag) as folder:
        stored_calls, _ = run_concurrently(
            cohort.spark,
            lambda: write_table(sorted_calls, folder),
            lambda: workspace[UNKNOWN_CONTIGS].write(quarantined_calls, tag),
        )
    return stored_calls


@stage_scratch()
def store_annotations(
    cohort: Cohort, workspace: Workspace, annotate: str, tag: str = ""
) -> DataFrame:
    """Parse or compute the stored calls' site annotations and publish them for downstream reuse."""
    labelled = workspace[LABELLED_CALLS].read()
    sites = cleaning.distinct_sites(labelled)
    annotation_dfs = []
    if annotate != "all":
        candidate_annotations = cohort.annotations_at(LocusFilter(labelled))
        annotation_dfs.append(
            join_tables(candidate_annotations, sites, SITE_KEY, "left_semi")
        )
    if annotate == "missing":
        annotation_dfs = [materialize(annotation_dfs[0])]
        sites = join_tables(sites, annotation_dfs[0], SITE_KEY, "left_anti")
    if annotate != "none":
        regions = cohort["gene_features"]
        tiles = cohort["ref_tiles"]
        annotation_dfs.append(annotation.computed_annotations(sites, regions, tiles))
    return workspace[SITE_ANNOTATIONS].write(
        cleaning.union_sample_tables(annotation_dfs), tag
    )


@stage_scratch()
def store_enriched_calls(
    cohort: Cohort, annotations: DataFrame | None, workspace: Workspace, tag: str = ""
) -> DataFrame:
    """Enrich the stored labelled calls, publishing only if row counts per contig are unchanged.

    Uses the cohort's annotations if `annotations` is None.
    """
    labelled = workspace[LABELLED_CALLS].read()
    overrides = {} if annotations is None else {"annotations": lambda _: annotations}
    resources = cohort.resources_at(LocusFilter(labelled), **overrides)
    with workspace[ENRICHED_CALLS].publish(tag) as folder:
        _, enriched = run_concurrently(
            cohort.spark,
            cohort.check_panels,
            lambda: write_table(features.enrich_calls(labelled, resources), folder),
        )
        check_rows_per_contig(labelled, enriched)
    return enriched


@stage_scratch()
def store_model_table(
    workspace: Workspace, config: TrainingConfig, tag: str = ""
) -> DataFrame:
    model_df = features.model_table(workspace[ENRICHED_CALLS].read(), config.features)
    return workspace[MODEL_TABLE].write(model_df, tag)


@stage_scratch()
def store_split(
    table: DataFrame, workspace: Workspace, config: TrainingConfig, tag: str = ""
) -> DataFrame:
    """Publish the tables `train`, `holdout` and `samples` together, and return `samples`."""
    row_counts = materialize(splits.count_sample_rows(table))
    train_samples = splits.select_training_samples(
        row_counts, config.n_train_samples, config.draw_seed
    )
    train_df, holdout_df = splits.split_by_sample(table, train_samples)
    with workspace[SPLIT].publish(tag) as folder:
        stored_train, stored_holdout, stored_samples = run_concurrently(
            workspace.spark,
            lambda: write_table(
                cleaning.drop_training_noise(train_df), folder / "train"
            ),
            lambda: write_table(holdout_df, folder / "holdout"),
            lambda: write_table(
                splits.describe_split(row_counts, train_samples), folder / "samples"
            ),
        )
        splits.check_split(stored_train, stored_holdout, stored_samples)
    return stored_samples


def read_split(workspace: Workspace, name: str) -> DataFrame:
    return read_table(workspace[SPLIT].current() / name)


@stage_scratch()
def store_models(
    train: DataFrame, workspace: Workspace, config: TrainingConfig, tag: str = ""
) -> None:
    """Assign samples to folds and publish one forest per fold, along with the table `folds`."""
    with workspace[MODELS].publish(tag) as folder:
        folds = write_table(
            splits.assign_sample_folds(train, config.n_folds), folder / "folds"
        )
        train_with_folds = splits.join_folds(train, folds)
        forests = train_fold_forests(
            train_with_folds, config.n_folds, config.features, LABEL, config.forest
        )
        save_ensemble(forests, folder)


def load_models(workspace: Workspace, config: TrainingConfig) -> Ensemble:
    return Ensemble.load(workspace[MODELS].current()).require_models(config.n_folds)


def predict_out_of_fold(
    train: DataFrame, workspace: Workspace, config: TrainingConfig
) -> DataFrame:
    """Predict each row with the stored forest that was not trained on the row's sample."""
    train_with_folds = splits.join_folds(
        train, read_table(workspace[MODELS].current() / "folds")
    )
    return load_models(workspace, config).predict_by(train_with_folds, "fold")


@stage_scratch()
def store_training_reports(
    train: DataFrame,
    workspace: Workspace,
    config: TrainingConfig,
    tag: str = "",
    predicted: DataFrame | None = None,
) -> DataFrame:
    """Publish the out-of-fold scores as reports and as the table `scores`, one row per sample.

    Pass an existing `predict_out_of_fold` result as `predicted` to reuse it.
    """
    if predicted is None:
        predicted = predict_out_of_fold(train, workspace, config)
    with workspace[TRAINING_REPORTS].publish(tag) as folder:
        scores = metrics.precision_recall(predicted, ["fold", "sample_id"])
        stored_scores = write_table(scores, folder / "scores")
        write_training_reports(stored_scores, folder)
    return stored_scores


@stage_scratch()
def store_holdout_votes(
    workspace: Workspace, config: TrainingConfig, tag: str = ""
) -> DataFrame:
    voted = load_models(workspace, config).vote(read_split(workspace, "holdout"))
    return workspace[HOLDOUT_VOTES].write(
        voted.select(*CALL_ID_COLUMNS, "votes", "pred"), tag
    )


@stage_scratch()
def store_somatic_sites(
    voted: DataFrame, annotations: DataFrame, workspace: Workspace, tag: str = ""
) -> DataFrame:
    """Publish the annotated somatic sites as the table `sites`, as VCF and as MAF."""
    with workspace[SOMATIC_SITES].publish(tag) as folder:
        sites = write_table(calling.somatic_sites(voted, annotations), folder / "sites")
        write_somatic_sites(sites, folder)
    return sites


@stage_scratch()
def store_somatic_calls(
    voted: DataFrame, annotations: DataFrame, workspace: Workspace
) -> DataFrame:
    """Publish each sample's annotated somatic calls as the table `calls` and as MAF."""
    with workspace["somatic_calls"].publish() as folder:
        calls = write_table(
            calling.select_somatic_calls(voted, annotations), folder / "calls"
        )
        write_somatic_maf(calls, folder / "somatic_calls.maf")
    return calls


@stage_scratch()
def store_protein_effects(
    sites: DataFrame,
    cohort: Cohort,
    workspace: Workspace,
    genome_build: str,
    tag: str = "",
) -> DataFrame:
    """Publish the table `effects` and a full MAF for stored sites, and return protein changes."""
    sites = sites.select(*VARIANT_KEY)
    tiles = cohort["ref_tiles"]
    with workspace[PROTEIN_EFFECTS].publish(tag) as folder:
        annotated = materialize(
            protein.annotate_protein_effect(sites, cohort["transcripts"], tiles)
        )
        effects = write_table(
            genome.annotate_sequence_context(annotated, tiles), folder / "effects"
        )
        maf_df = maf.build_maf_table(
            effects, cohort.population_at(LocusFilter(sites)), genome_build
        )
        sorted_maf_df = ordering.sort_genomic(materialize(maf_df), "alt").drop(
            *VARIANT_KEY
        )
        write_delimited(sorted_maf_df, folder / "somatics.maf", "\t")
    return protein.protein_changes(effects)


def check_rows_per_contig(before: DataFrame, after: DataFrame) -> None:
    """Raise `CheckError` if a step that should only add columns changed any contig's row count."""
    signed_rows = before.selectExpr("chrom", "-1 AS step").union(
        after.selectExpr("chrom", "1")
    )
    count_diffs = signed_rows.groupBy("chrom").agg(F.expr("sum(step) AS gain"))
    mismatch = count_diffs.filter("gain <> 0").first()
    if mismatch:
        raise CheckError(
            f"the rows on contig {mismatch.chrom} changed by {mismatch.gain:+d}"
        )
