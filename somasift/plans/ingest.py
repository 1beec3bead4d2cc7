"""Jobs that ingest raw text files into typed tables."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somasift.errors import ConfigError, InputError
from somasift.operators import annotation, cleaning, ordering, population
from somasift.operators.joins import join_per_group
from somasift.operators.loci import all_loci
from somasift.plans.cohort import Cohort
from somasift.plans.stored_cohort import PARSED_ANNOTATIONS
from somasift.schemas import (
    CALLER_RENAMES,
    INPUT_TYPES,
    MATRIX_LABEL,
    LEGACY_FEATURE_NAMES,
)
from somasift.session import map_jobs, run_concurrently
from somasift.sources import deliveries, vcf
from somasift.sources.deliveries import CALL_FILES, MAF_FILES, Delivery, Layout
from somasift.sources.fasta import scan_fasta
from somasift.sources.feature_files import scan_feature_matrix
from somasift.sources.keyed_table import KeyedTable
from somasift.sources.outputs import Workspace
from somasift.sources.paths import SharedPath
from somasift.sources.population_store import PopulationStore
from somasift.sources.position_files import PositionFiles
from somasift.sources.scratch import stage_scratch
from somasift.sources.tables import (
    DataLocation,
    Tables,
    fingerprint_files,
    literal_rows,
)
from somasift.sources.text import LATIN_1


@stage_scratch()
def import_cohort(
    spark: SparkSession,
    out_dir: str,
    cancer_type: str = "cohort",
    calls: str | None = None,
    curated: str | None = None,
    databases: str | None = None,
    annotated: str | None = None,
    feature_files: str | None = None,
) -> DataFrame:
    """Convert folders of text files to input tables, so that `out_dir` can be passed as `data`.

    The folders contain call files, MAF files, population VCFs, Latin-1 annotated VCFs and prepared
    feature files. Only the tables for the given folders are overwritten. Returns the row count of
    each table written, including the quarantine tables.
    """
    tables = {}
    if calls:
        delivery = Delivery(
            deliveries.scan_delivery(spark, calls, CALL_FILES), CALL_FILES
        )
        df = delivery.rows().withColumnsRenamed(
            {new: old for old, new in CALLER_RENAMES.items()}
        )
        metadata_columns = {
            "cancer_type": F.lit(cancer_type),
            "called_at": F.col("arrived_at"),
        }
        tables["call_stats"] = df.withColumns(metadata_columns).select(
            *INPUT_TYPES["call_stats"]
        )
        tables["call_lines_set_aside"] = delivery.quarantine()
    if curated:
        delivery = Delivery(
            deliveries.scan_delivery(spark, curated, MAF_FILES), MAF_FILES
        )
        renames = {new: old.lower() for old, new in MAF_FILES.keys.items()}
        tables["curated_maf"] = (
            delivery.rows().withColumnsRenamed(renames).drop("line_no")
        )
        tables["maf_lines_set_aside"] = delivery.quarantine()
    if databases:
        files = vcf.list_vcfs(SharedPath(spark, databases))
        tables["population_vcf"] = vcf.scan_vcf(spark, files).hint(
            "rebalance", "chrom", "pos"
        )
    if annotated:
        files = vcf.list_vcfs(SharedPath(spark, annotated))
        tables["annotated_vcf"] = vcf.scan_vcf(spark, files, LATIN_1)
        tables["vcf_headers"] = vcf.scan_vcf_headers(spark, files, LATIN_1)
    if feature_files:
        df = scan_feature_matrix(spark, feature_files).withColumnsRenamed(
            LEGACY_FEATURE_NAMES
        )
        tables["feature_matrix"] = df.selectExpr(
            "monotonically_increasing_id() AS row_id", "*"
        )
    if not tables:
        raise ConfigError("no folder to import was given")
    workspace = Workspace(spark, out_dir)
    row_counts = map_jobs(
        spark, lambda name: workspace[name].write(tables[name]).count(), tables
    )
    return literal_rows(spark, "name string, n_rows bigint", zip(tables, row_counts))


def ingest_call_files(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Load the call files in `delivery_lines` into a typed table, quarantining invalid lines.

    Upserts into `call_stats_rows` and `call_stats_quarantine` by file name, so reloading a file is
    idempotent. Returns all calls loaded so far.
    """
    return _ingest_lines(
        Tables(spark, data)["delivery_lines"], CALL_FILES, Workspace(spark, out_dir)
    )


def ingest_call_folder(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a folder of call files. See `ingest_call_files` for the outputs."""
    lines = deliveries.scan_delivery(spark, folder, CALL_FILES)
    return _ingest_lines(lines, CALL_FILES, Workspace(spark, out_dir))


def ingest_curated_files(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Extract each sample's distinct curated loci from the MAF files in `delivery_lines`.

    Upserts into `maf_rows` and `maf_quarantine` by file name. The loci from all files loaded so far
    are published as `curated_loci`.
    """
    return _ingest_curated_lines(
        Tables(spark, data)["delivery_lines"], Workspace(spark, out_dir)
    )


def ingest_curated_folder(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a folder of MAF files. See `ingest_curated_files` for the outputs."""
    lines = deliveries.scan_delivery(spark, folder, MAF_FILES)
    return _ingest_curated_lines(lines, Workspace(spark, out_dir))


def validate_delivered_files(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report whether each delivered file can be loaded, with invalid line counts by reason."""
    lines = Tables(spark, data)["delivery_lines"]
    return cleaning.union_sample_tables(
        deliveries.validate_files(lines, layout) for layout in (CALL_FILES, MAF_FILES)
    )


def ingest_population_vcf(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load a folder of population VCFs into one typed table per source.

    Publishes `population/source-<name>` and `population_frequencies`, both stored by contig and
    position. Sources whose files are unchanged since the last load are skipped. Returns the
    records from all sources.
    """
    store = PopulationStore(Workspace(spark, out_dir))
    files_by_source = defaultdict(list)
    for path in vcf.list_vcfs(SharedPath(spark, folder)):
        file_name = path.rpartition("/")[2]
        if population.LEFTOVER_FILE_MARKER not in file_name:
            files_by_source[file_name.partition("_")[0]].append(path)
    if not files_by_source:
        raise InputError(f"{folder} holds no population VCF")

    def ingest_source(source: str) -> None:
        def read_records() -> DataFrame:
            raw_df = vcf.scan_vcf(spark, files_by_source[source])
            return vcf.nullify_empty_fields(population.population_records(raw_df))

        store.store_source(
            source, fingerprint_files(spark, files_by_source[source]), read_records
        )

    map_jobs(spark, ingest_source, files_by_source)
    store.update_frequencies()
    return cleaning.union_sample_tables(
        store.source(source).read() for source in files_by_source
    )


@stage_scratch()
def ingest_annotated_vcf(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Parse annotated VCF records into one row per site, using the field names in their headers.

    Publishes `annotations`, stored by position.
    """
    annotations = Cohort(spark, data).annotations_at(all_loci)
    return _store_annotations(annotations, Workspace(spark, out_dir))


@stage_scratch()
def ingest_annotated_folder(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    encoding: str = LATIN_1,
) -> DataFrame:
    """Ingest a folder of annotated VCF files. See `ingest_annotated_vcf` for the outputs."""
    files = vcf.list_vcfs(SharedPath(spark, folder))
    annotations = annotation.site_annotations(
        vcf.scan_vcf(spark, files, encoding),
        vcf.scan_vcf_headers(spark, files, encoding),
    )
    return _store_annotations(annotations, Workspace(spark, out_dir))


@stage_scratch()
def ingest_feature_matrix(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    label: str = MATRIX_LABEL,
) -> DataFrame:
    """Load a folder of legacy or current feature files into one table with current column names.

    `label` is the label column in CSV files. Publishes `feature_rows`, partitioned by `set_name`.
    """
    features_df = scan_feature_matrix(spark, folder, label)
    return Workspace(spark, out_dir)["feature_rows"].write(
        features_df, partition_by=["set_name"]
    )


def ingest_reference_fasta(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """Import a reference genome from a plain FASTA file, or from a folder of its part files.

    Publishes `ref_tiles` in the input format for annotation, and the contig lengths as
    `ref_contigs`. Returns the tiles joined with their contig lengths.
    """
    workspace = Workspace(spark, out_dir)
    tiles, contigs = scan_fasta(spark, path)
    stored_tiles = workspace["ref_tiles"].write(
        ordering.sort_for_files(tiles, ["chrom", "tile"])
    )
    return join_per_group(
        stored_tiles, workspace["ref_contigs"].write(contigs), ["chrom"]
    )


def _store_annotations(annotations: DataFrame, workspace: Workspace) -> DataFrame:
    with workspace[PARSED_ANNOTATIONS].publish() as folder:
        PositionFiles.write(annotations, folder)
    return workspace[PARSED_ANNOTATIONS].read()


def _ingest_lines(lines: DataFrame, layout: Layout, workspace: Workspace) -> DataFrame:
    delivery = Delivery(lines, layout)
    target_table = KeyedTable(workspace[f"{layout.kind}_rows"], ["file_name"])
    quarantine_table = KeyedTable(workspace[f"{layout.kind}_quarantine"], ["file_name"])
    run_concurrently(
        workspace.spark,
        lambda: target_table.upsert(
            delivery.rows().drop("arrived_at"), keys=delivery.files
        ),
        lambda: quarantine_table.upsert(delivery.quarantine(), keys=delivery.files),
    )
    return target_table.read()


@stage_scratch()
def _ingest_curated_lines(lines: DataFrame, workspace: Workspace) -> DataFrame:
    loci = deliveries.curated_loci(_ingest_lines(lines, MAF_FILES, workspace))
    return workspace["curated_loci"].write(loci)
