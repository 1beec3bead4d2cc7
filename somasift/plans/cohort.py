"""Shared definitions of the derived tables used by most jobs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somasift.functions.contigs import contig_name, normalize_contig
from somasift.models.ensemble import Ensemble
from somasift.operators import annotation, cleaning, features, panel, population
from somasift.operators.loci import LocusFilter, Selection, all_loci
from somasift.plans.ready_sets import PreparedDatasets
from somasift.schemas import CALL_COLUMNS, FEATURES
from somasift.session import map_jobs, run_concurrently
from somasift.sources.outputs import Workspace
from somasift.sources.position_files import write_by_position
from somasift.sources.scratch import stage_cached
from somasift.sources.tables import DataLocation, Tables

CALL_INPUTS = ("call_stats", "curated_maf")
ANNOTATION_INPUTS = ("annotated_vcf", "vcf_headers")
EVIDENCE_INPUTS = ("population_vcf", "panel_histogram")
RESOURCE_INPUTS = (*ANNOTATION_INPUTS, *EVIDENCE_INPUTS)
LOOKUP_INPUTS = {
    "frequencies": ("population_vcf",),
    "annotations": ANNOTATION_INPUTS,
    "panel_bins": ("panel_histogram",),
}

Lookup = Callable[[Selection], DataFrame]
ResourceLookup = Callable[[Selection], features.Resources]

# Name of the output to which training jobs publish their forests.
MODELS = "models"


class Cohort(Tables):
    """A cohort's input and derived tables. Inputs are loaded lazily.

    The saved ensemble is loaded from `trained_in`, the `out_dir` of a training run, if set, and
    otherwise from the input table `saved_forests`.
    """

    def __init__(
        self, spark: SparkSession, data: DataLocation, trained_in: str | None = None
    ) -> None:
        super().__init__(spark, data)
        self._trained_in = trained_in

    @stage_cached
    def calls(self) -> DataFrame:
        """All calls, standardized but neither filtered nor deduplicated."""
        return cleaning.standardize_calls(self["call_stats"])

    @stage_cached
    def passing(self) -> DataFrame:
        """Calls that pass the filters. Used directly by jobs that are unaffected by duplicates."""
        return cleaning.passing_calls(self.calls)

    @stage_cached
    def clean(self) -> DataFrame:
        return cleaning.clean_calls(self.calls)

    @stage_cached
    def curated(self) -> DataFrame:
        return cleaning.curated_keys(self["curated_maf"])

    @stage_cached
    def labelled(self) -> DataFrame:
        return cleaning.label_curated_calls(
            self.clean, self.curated, scout=self.passing
        )

    @stage_cached
    def labelled_with_copies(self) -> DataFrame:
        """Labelled calls without deduplication, for jobs that only count distinct values."""
        return cleaning.label_curated_calls(
            self.passing, self.curated, scout=self.passing
        )

    @stage_cached
    def sites(self) -> DataFrame:
        return cleaning.distinct_sites(self.passing).drop("n_calls")

    @stage_cached
    def sample_types(self) -> DataFrame:
        """Each sample's `cancer_type`, taking the first alphabetically if it has several."""
        distinct_pairs = self.calls.select("sample_id", "cancer_type").distinct()
        return distinct_pairs.groupBy("sample_id").agg(
            F.expr("min(cancer_type) AS cancer_type")
        )

    @stage_cached
    def loci(self) -> LocusFilter:
        return LocusFilter(self.passing)

    @stage_cached
    def population(self) -> DataFrame:
        return self.population_at(all_loci)

    @stage_cached
    def histogram(self) -> DataFrame:
        return self["panel_histogram"]

    def check_panels(self) -> None:
        panel.check_bin_count(self.histogram)

    def population_at(self, loci: Selection) -> DataFrame:
        return loci(population.population_records(self["population_vcf"]))

    def frequencies_at(self, loci: Selection) -> DataFrame:
        return population.frequencies_by_variant(self.population_at(loci))

    def annotations_at(self, loci: Selection) -> DataFrame:
        records = loci(self["annotated_vcf"], normalize_contig("chrom"))
        return annotation.site_annotations(records, self["vcf_headers"])

    def panel_bins_at(self, loci: Selection) -> DataFrame:
        return panel.bins_by_locus(loci(self.histogram, contig_name()))

    @stage_cached
    def stored_lookups(self) -> dict[str, Lookup]:
        """The subset of `lookups` stored by position. Their rows include the position block."""
        return {}

    def lookups(self) -> dict[str, Lookup]:
        """Map each `Resources` field to the function that loads it."""
        default_lookups = self.frequencies_at, self.annotations_at, self.panel_bins_at
        return (
            dict(zip(features.Resources._fields, default_lookups)) | self.stored_lookups
        )

    def resources_at(
        self, loci: Selection = all_loci, **overrides: Lookup
    ) -> features.Resources:
        """Load the lookup tables, filtering each to `loci` before it is parsed or shuffled."""
        lookups = (self.lookups() | overrides).values()
        return features.Resources(
            *map_jobs(self.spark, lambda lookup: lookup(loci), lookups)
        )

    def resources_by_position(self, workspace: Workspace) -> ResourceLookup:
        """Return a version of `resources_at` that serves many small selections without full scans.

        Resources not yet stored by position are written to `lookups` in the workspace, and are
        rewritten only if their inputs have changed.
        """
        lookups = self.lookups()
        lookup_workspace = workspace.child("lookups")

        def write_lookup(name: str) -> Lookup:
            fingerprint = self.fingerprint(*LOOKUP_INPUTS[name])
            return write_by_position(
                lookup_workspace[name], fingerprint, lambda: lookups[name](all_loci)
            ).read

        names = [name for name in lookups if name not in self.stored_lookups]
        return partial(
            self.resources_at,
            **dict(zip(names, map_jobs(self.spark, write_lookup, names)))
        )

    @stage_cached
    def resources(self) -> features.Resources:
        """The lookup tables for this cohort's calls. Each is also exposed individually below."""
        return self.resources_at(self.loci)

    @stage_cached
    def frequencies(self) -> DataFrame:
        return self.frequencies_at(self.loci)

    @stage_cached
    def annotations(self) -> DataFrame:
        return self.annotations_at(self.loci)

    @stage_cached
    def panel_bins(self) -> DataFrame:
        return self.panel_bins_at(self.loci)

    def model_rows(
        self,
        feature_names: Sequence[str] = FEATURES,
        group_keys: Sequence[str] = (),
        calls: DataFrame | None = None,
    ) -> DataFrame:
        """Return distinct, unimputed model rows per group of `calls` (all calls by default).

        Sites come directly from the filtered calls and imputation means are not needed yet, so the
        lookups run in parallel with deduplication and labelling in a single Spark query.
        """
        if group_keys or calls is not None:
            passing = cleaning.passing_calls(self.calls if calls is None else calls)
            deduplicated = cleaning.distinct_rows(passing, [*group_keys, *CALL_COLUMNS])
            labelled = cleaning.label_curated_calls(
                deduplicated, self.curated, scout=passing
            )
        else:
            passing = self.passing
            labelled, _ = run_concurrently(
                self.spark, lambda: self.labelled, lambda: self.resources
            )
        evidence = features.join_resources(
            cleaning.distinct_sites(passing, group_keys), self.resources
        )
        enriched = features.attach_evidence(
            labelled, evidence, group_keys, scout=passing
        )
        return features.distinct_model_rows(enriched, feature_names, group_keys)

    def model_table(self, feature_names: Sequence[str] = FEATURES) -> DataFrame:
        """Build the model table for the whole cohort. It is rebuilt on every invocation."""
        return features.fill_model_rows(self.model_rows(feature_names), feature_names)

    @stage_cached
    def ready(self) -> PreparedDatasets:
        return PreparedDatasets(features.current_feature_names(self["feature_matrix"]))

    def training_means(self) -> DataFrame:
        return self.ready.training_means()

    @stage_cached
    def ensemble(self) -> Ensemble:
        if self._trained_in:
            return Ensemble.load(
                Workspace(self.spark, self._trained_in)[MODELS].current()
            )
        return Ensemble(self["saved_forests"])

    @stage_cached
    def scorable(self) -> DataFrame:
        """The model table with the features required by the saved ensemble."""
        ensemble, _ = run_concurrently(
            self.spark, lambda: self.ensemble, lambda: self.resources
        )
        return self.model_table(ensemble.features)

    @stage_cached
    def voted(self) -> DataFrame:
        """The model table with the saved ensemble's votes."""
        model_table = self.scorable
        return self.ensemble.vote(model_table)
