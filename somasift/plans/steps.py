"""Standalone jobs for individual pipeline steps, used to inspect a step's effect on a cohort.

Each job builds the step's input from the source tables, applies the corresponding operator or
writer and returns the full result. Writer jobs return the data read back from their output files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somasift.config import TrainingConfig
from somasift.models import forest
from somasift.operators import (
    annotation,
    calling,
    cleaning,
    features,
    genome,
    metrics,
    panel,
    splits,
)
from somasift.plans import training
from somasift.plans.calling import score_samples
from somasift.plans.cohort import Cohort
from somasift.plans.ready_sets import TEST, TRAINING, VALIDATION
from somasift.schemas import (
    ANNOTATION_FIELDS,
    CALL_COLUMNS,
    CALL_ID_COLUMNS,
    FEATURES,
    LOCUS_KEY,
    MATRIX_LABEL,
    NONCODING_FLAG,
    PANEL_FEATURES,
    SITE_KEY,
    VARIANT_KEY,
)
from somasift.sources import outputs, reports, vcf
from somasift.sources.deliveries import CALL_FILES, Delivery
from somasift.sources.outputs import Workspace
from somasift.sources.scratch import materialize
from somasift.sources.tables import DataLocation
from somasift.sources.text import read_delimited

DEFAULTS = TrainingConfig()


def normalize_contigs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each raw contig name with its normalized name and call count."""
    raw_contigs = Cohort(spark, data)["call_stats"].selectExpr(
        "contig", "contig AS chrom"
    )
    normalized = cleaning.normalize_contigs(raw_contigs)
    return normalized.groupBy("contig", "chrom").agg(F.expr("count(*) AS n_calls"))


def filter_primary_contigs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Filter out calls on unplaced scaffolds or the mitochondrial genome."""
    return cleaning.filter_primary_contigs(Cohort(spark, data).calls)


def filter_artifact_calls(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Filter out calls that the variant caller rejected as technical artifacts."""
    return cleaning.filter_artifact_reasons(Cohort(spark, data).calls)


def deduplicate_calls(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Deduplicate the unfiltered calls."""
    return cleaning.distinct_rows(Cohort(spark, data).calls, CALL_COLUMNS)


def union_sample_tables(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Union the cohort's calls with those from all delivered call files, keeping duplicates."""
    cohort = Cohort(spark, data)
    delivered = cleaning.standardize_calls(
        Delivery(cohort["delivery_lines"], CALL_FILES).rows()
    )
    return cleaning.union_sample_tables(
        calls.select("file_name", *CALL_COLUMNS) for calls in (cohort.calls, delivered)
    )


def label_curated_calls(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Label all calls, including those that the filters would remove."""
    cohort = Cohort(spark, data)
    return cleaning.label_curated_calls(
        cohort.calls, cohort.curated, scout=cohort.calls
    )


def drop_training_noise(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Drop noise from the labelled calls, leaving those eligible for training."""
    return cleaning.drop_training_noise(Cohort(spark, data).labelled)


def get_distinct_sites(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the cohort's distinct sites with the number of cleaned calls at each."""
    return cleaning.distinct_sites(Cohort(spark, data).clean)


def split_annotation_fields(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Extract the five retained annotation fields from each record, before deduplicating by site."""
    cohort = Cohort(spark, data)
    records = annotation.annotated_records(cohort["annotated_vcf"])
    fields = annotation.split_annotation_fields(records, cohort["vcf_headers"])
    return fields.select("file_name", *VARIANT_KEY, *ANNOTATION_FIELDS)


def flag_noncoding(
    spark: SparkSession, data: DataLocation, ignore_case: bool = False
) -> DataFrame:
    """Return each annotated record's variant class and non-coding flag."""
    classes = split_annotation_fields(spark, data).select(
        "file_name", *SITE_KEY, "variant_class"
    )
    return annotation.flag_noncoding(classes, ignore_case=ignore_case)


def join_annotations(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Join site annotations onto the cleaned calls."""
    cohort = Cohort(spark, data)
    annotated = annotation.join_annotations(
        cohort.clean, cohort.annotations, scout=cohort.passing
    )
    return annotated.select(*CALL_COLUMNS, *ANNOTATION_FIELDS, NONCODING_FLAG)


def annotate_gene_overlap(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Annotate each site with the gene and class of its highest-priority overlapping region."""
    cohort = Cohort(spark, data)
    return annotation.annotate_gene_overlap(cohort.sites, cohort["gene_features"])


def annotate_sequence_context(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Annotate each site with its reference sequence context and GC content."""
    cohort = Cohort(spark, data)
    return genome.annotate_sequence_context(cohort.sites, cohort["ref_tiles"])


def lookup_panel_histogram(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Look up the RNA and DNA panel histogram bins for each called locus."""
    cohort = Cohort(spark, data)
    return panel.lookup_panel_histogram(
        cohort.passing.select(*LOCUS_KEY).distinct(), cohort.panel_bins
    )


def join_panel_features(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Add the RNA and DNA panel scores and histogram bins to each cleaned call."""
    cohort = Cohort(spark, data)
    scored = panel.join_panel_features(
        cohort.clean, cohort.panel_bins, scout=cohort.passing
    )
    return scored.select(*CALL_COLUMNS, *PANEL_FEATURES)


def project_model_features(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Project enriched calls to feature rows, before deduplication and final imputation."""
    cohort = Cohort(spark, data)
    enriched = features.enrich_calls(materialize(cohort.labelled), cohort.resources)
    return features.project_model_features(enriched)


def impute_column_means(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Impute missing features in the prepared datasets with column means across all datasets."""
    return features.impute_column_means(Cohort(spark, data).ready.rows, FEATURES)


def draw_training_samples(
    spark: SparkSession, data: DataLocation, config: TrainingConfig = DEFAULTS
) -> DataFrame:
    """Return the training samples for the given config."""
    calls = Cohort(spark, data).passing
    return splits.select_training_samples(
        calls, config.n_train_samples, config.draw_seed
    )


def select_holdout_samples(
    spark: SparkSession, data: DataLocation, config: TrainingConfig = DEFAULTS
) -> DataFrame:
    """Return the holdout samples for the given config."""
    train_samples = draw_training_samples(spark, data, config)
    return splits.holdout_samples(Cohort(spark, data).passing, train_samples)


def split_by_sample(
    spark: SparkSession, data: DataLocation, config: TrainingConfig = DEFAULTS
) -> DataFrame:
    """Assign each labelled call to the train or holdout split based on its sample."""
    train_samples = draw_training_samples(spark, data, config)
    train, holdout = splits.split_by_sample(
        materialize(Cohort(spark, data).labelled), train_samples
    )
    return train.selectExpr("*", "'train' AS split").union(
        holdout.selectExpr("*", "'holdout'")
    )


def train_forest(
    spark: SparkSession, data: DataLocation, config: TrainingConfig = DEFAULTS
) -> DataFrame:
    """Fit one forest on the prepared training and validation sets and predict on the test set."""
    cohort = Cohort(spark, data)
    train_df = cohort.ready.complete(TRAINING, VALIDATION)
    model = forest.train_forest(train_df, config.features, MATRIX_LABEL, config.forest)
    return model.predict(cohort.ready.complete(TEST)).drop(*FEATURES)


def train_presplit_folds(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    config: TrainingConfig = DEFAULTS,
) -> DataFrame:
    """Fit one forest per prepared training set and predict on the matching validation set."""
    cohort = Cohort(spark, data)
    ensemble = training.save_forests(
        cohort.ready.train_forests(config), Workspace(spark, out_dir)
    )
    return cohort.ready.validate(ensemble).drop(*FEATURES)


def persist_ensemble(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    config: TrainingConfig = DEFAULTS,
) -> DataFrame:
    """Save forests fitted on the prepared training sets and return their votes on the cohort."""
    cohort = Cohort(spark, data)
    ensemble = training.save_forests(
        cohort.ready.train_forests(config), Workspace(spark, out_dir)
    )
    return ensemble.vote(cohort.model_table(config.features)).drop(*config.features)


def predict_ensemble(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each saved forest's prediction for every feature row."""
    cohort = Cohort(spark, data)
    return cohort.ensemble.predict(cohort.scorable).drop(*FEATURES)


def majority_vote(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the vote count and majority-vote prediction for each feature row."""
    return Cohort(spark, data).voted.select(*CALL_ID_COLUMNS, "votes", "pred")


def compute_confusion_matrix(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the saved ensemble's confusion matrix, grouped by the variant caller's judgement."""
    return metrics.confusion_matrix(Cohort(spark, data).voted, ["judgement"])


def compute_precision_recall(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the saved ensemble's precision and recall per sample, including noise calls."""
    return metrics.precision_recall(Cohort(spark, data).voted, ["sample_id"])


def persist_stage(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the labelled calls to `calls_by_contig` as Parquet or CSV, partitioned by contig."""
    rebalanced = Cohort(spark, data).labelled.hint("rebalance", "chrom")
    with Workspace(spark, out_dir)["calls_by_contig"].publish() as folder:
        return outputs.write_table(rebalanced, folder, ["chrom"], file_format)


def write_sites_vcf(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Publish a VCF of the cohort's sites as `sites_vcf` and return its records."""
    with Workspace(spark, out_dir)["sites_vcf"].publish() as folder:
        vcf.write_sites_vcf(Cohort(spark, data).sites, folder / "sites.vcf")
    return vcf.scan_vcf(spark, str(folder))


def write_somatic_maf(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Publish the saved ensemble's somatic sites as `somatic_maf` and return the MAF table."""
    cohort = Cohort(spark, data)
    sites = calling.somatic_sites(cohort.voted, cohort.annotations)
    with Workspace(spark, out_dir)["somatic_maf"].publish() as folder:
        reports.write_somatic_maf(sites, folder)
    return read_delimited(
        folder, sites.withColumnsRenamed(reports.MAF_NAMES).schema, "\t"
    )


def write_score_reports(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Publish the saved forests' per-fold and per-sample metrics as `score_reports`.

    Returns the per-fold report.
    """
    scores = materialize(score_samples(Cohort(spark, data)))
    with Workspace(spark, out_dir)["score_reports"].publish() as folder:
        reports.write_score_reports(scores, folder)
    return read_delimited(
        folder / "per_fold", metrics.pool_sample_scores(scores, ["fold"]).schema
    )
