"""Jobs that process the population databases and the panels of normals."""

from pyspark.sql import DataFrame, SparkSession

from somasift.operators import cleaning, features, ordering, panel, population
from somasift.plans.cohort import Cohort
from somasift.schemas import BIN_COLUMNS, PANEL_LOCUS_KEY
from somasift.sources.outputs import Workspace
from somasift.sources.tables import DataLocation


def pivot_info_fields(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Pivot the frequency, count and depth INFO keys of each population record into columns."""
    return population.pivot_info_fields(Cohort(spark, data).population)


def extract_population_af(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Extract one allele frequency per source and variant, following each database's convention."""
    return population.extract_population_af(Cohort(spark, data).population)


def join_population_af(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Join each database's allele frequency and flag to every site.

    Missing frequencies are imputed with the mean over calls.
    """
    cohort = Cohort(spark, data)
    sites = cleaning.distinct_sites(cohort.clean)
    return features.fill_frequencies(
        population.join_population_af(sites, cohort.frequencies)
    )


def classify_variant_type(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Classify the databases' alleles by variant type, splitting multi-allelic records."""
    return population.catalog_alleles(Cohort(spark, data).population)


def build_panel_histogram(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Build panels of normals by counting the normals per locus in each of eight evidence bins.

    Publishes `panel_histogram` with the schema that downstream jobs expect, sorted by locus to
    enable data skipping on lookups.
    """
    counts = panel.build_panel_histogram(Cohort(spark, data)["panel_tokens"])
    histogram = counts.selectExpr(
        *PANEL_LOCUS_KEY, f"array({', '.join(BIN_COLUMNS)}) AS bins"
    )
    sorted_histogram = ordering.sort_for_files(histogram, ["chrom_no", "pos", "panel"])
    stored_histogram = Workspace(spark, out_dir)["panel_histogram"].write(
        sorted_histogram
    )
    flat_histogram = panel.with_contig_names(panel.flatten_bins(stored_histogram))
    return flat_histogram.selectExpr("*", f"{' + '.join(BIN_COLUMNS)} AS n_normals")


def score_panel_likelihood(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Score the likelihood of each call's alt allele evidence level in the RNA and DNA panels."""
    cohort = Cohort(spark, data)
    return panel.score_panel_likelihood(cohort.passing, cohort.panel_bins)
