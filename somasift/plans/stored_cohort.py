"""A cohort that reads its calls and reference data from the outputs of earlier jobs."""

from pyspark.sql import DataFrame, SparkSession

from somasift.errors import MissingOutputError
from somasift.functions.contigs import contig_name
from somasift.operators import panel
from somasift.operators.joins import BLOCK
from somasift.operators.loci import Selection
from somasift.plans.cohort import ANNOTATION_INPUTS, CALL_INPUTS, Cohort, Lookup
from somasift.schemas import LABELLED_COLUMNS, PANEL_LOCUS_KEY, SITE_KEY
from somasift.sources.keyed_table import KeyedTable
from somasift.sources.locus_table import LocusTable
from somasift.sources.outputs import VersionedOutput, Workspace, make_tag
from somasift.sources.population_store import PopulationStore
from somasift.sources.position_files import PositionFiles
from somasift.sources.scratch import stage_cached
from somasift.sources.tables import DataLocation

POPULATION_MATCHES = "population_matches"
PARSED_ANNOTATIONS = "annotations"
TRAINING_MEANS = "training_means"


def call_store(workspace: Workspace) -> KeyedTable:
    return KeyedTable(workspace["call_store"], ["sample_id"])


def panel_store(workspace: Workspace) -> LocusTable:
    return LocusTable(workspace["panel_store"], PANEL_LOCUS_KEY, contig_name())


def annotation_store(workspace: Workspace) -> LocusTable:
    return LocusTable(workspace["annotation_store"], SITE_KEY)


def open_cohort(
    spark: SparkSession,
    data: DataLocation,
    stores: str | None,
    trained_in: str | None = None,
) -> Cohort:
    """Return a `StoredCohort` if `stores` (the `out_dir` of earlier jobs) is set, else a `Cohort`."""
    if not stores:
        return Cohort(spark, data, trained_in)
    workspace = Workspace(spark, stores)
    if not workspace.root.names():
        raise MissingOutputError(f"{stores} holds no stored table")
    return StoredCohort(data, workspace, trained_in)


class StoredCohort(Cohort):
    """Reads each table from the first available output below, falling back to the input tables.

    calls               `call_store`
    population          `population/*`, then `population_matches` if built from the same calls
    annotations         `annotation_store`, then `annotations`
    panels              `panel_store`
    imputation values   `training_means`
    """

    def __init__(
        self, data: DataLocation, workspace: Workspace, trained_in: str | None = None
    ) -> None:
        super().__init__(workspace.spark, data, trained_in)
        self._workspace = workspace
        self.call_store = call_store(workspace)
        self.population_store = PopulationStore(workspace)
        self.panel_store = panel_store(workspace)
        self.annotation_store = annotation_store(workspace)

    @stage_cached
    def labelled(self) -> DataFrame:
        if self.call_store.exists():
            return self.call_store.read().select(*LABELLED_COLUMNS)
        return super().labelled

    @stage_cached
    def passing(self) -> DataFrame:
        return self.labelled if self.call_store.exists() else super().passing

    @stage_cached
    def histogram(self) -> DataFrame:
        if self.panel_store.exists():
            return panel.gather_bins(self.panel_store.read())
        return super().histogram

    def check_panels(self) -> None:
        """Validate the input panels. Stored panels are skipped, as they were validated on write."""
        if not self.panel_store.exists():
            super().check_panels()

    def population_at(self, loci: Selection) -> DataFrame:
        if self.population_store.sources():
            return self.population_store.read(loci)
        if self._population_outputs:
            return loci(self._workspace[POPULATION_MATCHES].read())
        return super().population_at(loci)

    def frequencies_at(self, loci: Selection) -> DataFrame:
        return self.stored_lookups.get("frequencies", super().frequencies_at)(
            loci
        ).drop(BLOCK)

    def annotations_at(self, loci: Selection) -> DataFrame:
        return self.stored_lookups.get("annotations", super().annotations_at)(
            loci
        ).drop(BLOCK)

    def panel_bins_at(self, loci: Selection) -> DataFrame:
        return self.stored_lookups.get("panel_bins", super().panel_bins_at)(loci).drop(
            BLOCK
        )

    @stage_cached
    def stored_lookups(self) -> dict[str, Lookup]:
        def read_annotations(loci: Selection) -> DataFrame:
            return self.annotation_store.read_in_blocks(loci).drop("origin")

        def read_panel_bins(loci: Selection) -> DataFrame:
            histogram = panel.gather_bins(self.panel_store.read_in_blocks(loci))
            return panel.bins_by_locus(histogram, keep=[BLOCK])

        lookups = {}
        parsed_annotations = self._workspace[PARSED_ANNOTATIONS]
        if frequencies := self.population_store.frequencies():
            lookups["frequencies"] = frequencies.read
        if self.annotation_store.exists():
            lookups["annotations"] = read_annotations
        elif parsed_annotations.versions():
            lookups["annotations"] = PositionFiles(parsed_annotations.current()).read
        if self.panel_store.exists():
            lookups["panel_bins"] = read_panel_bins
        return lookups

    def training_means(self) -> DataFrame:
        means = self._workspace[TRAINING_MEANS]
        return means.read() if means.versions() else super().training_means()

    def fingerprint(self, *table_names: str) -> str:
        """Fingerprint the tables, using stored versions instead of source files where available."""
        annotation_outputs = [
            self.annotation_store.output,
            self._workspace[PARSED_ANNOTATIONS],
        ]
        outputs_by_table = {
            **dict.fromkeys(CALL_INPUTS, [self.call_store.output]),
            **dict.fromkeys(ANNOTATION_INPUTS, annotation_outputs),
            "population_vcf": self._population_outputs,
            "panel_histogram": [self.panel_store.output],
        }
        versions = {
            name: [
                str(v.folder)
                for out in outputs_by_table.get(name, [])
                for v in out.versions()[-1:]
            ]
            for name in table_names
        }
        raw_inputs = [name for name in table_names if not versions[name]]
        return make_tag(versions, raw_inputs and super().fingerprint(*raw_inputs))

    @stage_cached
    def _population_outputs(self) -> list[VersionedOutput]:
        if sources := self.population_store.sources():
            return sources
        matches = self._workspace[POPULATION_MATCHES]
        if self.call_store.exists() or not matches.versions():
            return []
        return (
            [matches]
            if matches.versions()[-1].tag == super().fingerprint("call_stats")
            else []
        )
