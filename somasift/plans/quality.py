"""Data quality and profiling reports for a cohort and its resources, run before model training."""

from pyspark.sql import DataFrame, SparkSession

from somasift.config import TrainingConfig
from somasift.operators import genome, metrics, quality, recurrence, sketches
from somasift.plans.cohort import Cohort
from somasift.schemas import FEATURES, LOCUS_KEY, MATRIX_LABEL
from somasift.sources.scratch import materialize
from somasift.sources.tables import DataLocation


def audit_cohort(
    spark: SparkSession, data: DataLocation, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Check for duplicate keys, panel gaps and insufficient samples, and report each result."""
    cohort = Cohort(spark, data)
    return quality.audit_cohort(
        cohort.labelled,
        cohort.population,
        cohort["annotated_vcf"],
        cohort["panel_histogram"],
        config.n_train_samples,
    )


def filter_funnel_by_sample(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count each sample's raw calls by the filter that removed them or by their assigned class."""
    cohort = Cohort(spark, data)
    return quality.filter_funnel(cohort.calls, cohort.labelled)


def failure_reason_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the caller's rejection reasons per cancer type and flag those treated as artifacts."""
    return quality.count_failure_reasons(Cohort(spark, data).calls)


def lost_curated_mutations(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List curated mutations that match no call and so cannot be recalled, with the reason."""
    cohort = Cohort(spark, data)
    return quality.unmatched_curated_mutations(cohort.calls, cohort.curated)


def reference_allele_check(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Check each sample's ref alleles against the reference genome to detect build mismatches."""
    cohort = Cohort(spark, data)
    calls = materialize(cohort.clean.select(*LOCUS_KEY, "ref", "sample_id"))
    return genome.check_ref_alleles(calls, cohort["ref_tiles"])


def substitution_spectrum(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compare substitutions and their flanking bases across somatic, germline and noise calls."""
    cohort = Cohort(spark, data)
    return genome.substitution_spectrum(cohort.labelled, cohort["ref_tiles"])


def site_recurrence(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find sites that recur across samples, to separate hotspots from common variants and noise."""
    cohort = Cohort(spark, data)
    return recurrence.recurrent_sites(cohort.labelled_with_copies, cohort.population)


def gene_overlap_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count sites, samples and curated mutations per gene, including every overlapping gene."""
    cohort = Cohort(spark, data)
    return recurrence.count_calls_in_genes(
        cohort.labelled_with_copies, cohort["gene_features"]
    )


def population_source_overlap(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report the overlap of the four databases per call class, to show what each contributes."""
    cohort = Cohort(spark, data)
    return recurrence.source_overlap(cohort.labelled, cohort.frequencies)


def multiallelic_missed_sites(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count sites that a database lookup misses because they are in multi-allelic records."""
    cohort = Cohort(spark, data)
    return recurrence.count_missed_multiallelic_sites(cohort.passing, cohort.population)


def feature_separation(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Measure how well each individual feature separates somatic from other prepared rows."""
    return metrics.feature_separation(
        Cohort(spark, data).ready.rows, FEATURES, MATRIX_LABEL
    )


def approx_feature_quantiles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute approximate quantiles per feature and class over the prepared datasets."""
    return sketches.feature_quantiles(
        Cohort(spark, data).ready.rows, FEATURES, MATRIX_LABEL
    )


def approx_distinct_sites(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate distinct sites, loci and samples per cancer type and contig, for sizing lookups."""
    return sketches.distinct_counts(Cohort(spark, data).passing)


def approx_recurrent_loci(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find the most frequently called loci as blocklist candidates."""
    return sketches.frequent_loci(Cohort(spark, data).calls)
