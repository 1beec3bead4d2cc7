"""Jobs that query the stored resources by genomic region without a full scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somasift.errors import ConfigError
from somasift.operators import panel
from somasift.operators.joins import join_lookup
from somasift.operators.regions import RegionList, parse_regions
from somasift.plans.stored_cohort import annotation_store, panel_store
from somasift.plans.stores import store_resources
from somasift.schemas import BIN_COLUMNS, LOCUS_KEY
from somasift.session import run_concurrently
from somasift.sources.outputs import Workspace
from somasift.sources.population_store import PopulationStore
from somasift.sources.tables import DataLocation, Tables, literal_rows


def fetch_resource_regions(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    genes: Sequence[str] | None = None,
) -> DataFrame:
    """Fetch the population records, annotations and panel rows in the given genes' regions.

    `genes` defaults to the genes in `pseudogenes`. Their regions come from `gene_features`.
    The resources are first written to `out_dir`, unless an earlier job already stored them.
    """
    tables = Tables(spark, data)
    workspace = Workspace(spark, out_dir)
    store_resources(spark, data, str(workspace.root))
    if genes is None:
        genes_df = tables["pseudogenes"]
    else:
        genes_df = literal_rows(spark, "gene string", zip(genes))
    regions = join_lookup(
        tables["gene_features"], genes_df.distinct(), ["gene"], "left_semi"
    )
    return fetch_stored_records(regions, workspace)


def fetch_regions(
    spark: SparkSession,
    stores: str,
    regions: Sequence[str] = (),
    region_table: str | None = None,
) -> DataFrame:
    """Fetch records by region from the resources that `store_resources` wrote to `stores`.

    `regions` use the format `NAME=chr7:100-200`. For a long list, pass `region_table` instead: the
    path of a Parquet table with columns `gene`, `chrom`, `start_pos` and `end_pos`.
    """
    if bool(regions) == bool(region_table):
        raise ConfigError("give either regions or a table of them")
    regions_df = (
        spark.read.parquet(region_table)
        if region_table
        else parse_regions(spark, regions)
    )
    return fetch_stored_records(regions_df, Workspace(spark, stores))


def fetch_stored_records(regions: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one row per `gene` and stored record in its regions.

    `resource` identifies the record's store, and columns missing from that store are null. For
    panel rows, `source` is the panel name.
    """
    region_list = RegionList(regions)
    population_df, annotations, panels = run_concurrently(
        workspace.spark,
        lambda: PopulationStore(workspace).read(region_list),
        lambda: annotation_store(workspace).read(region_list),
        lambda: panel.with_contig_names(panel_store(workspace).read(region_list)),
    )

    def project_resource(resource: str, df: DataFrame, *columns: str) -> DataFrame:
        return df.select(
            F.lit(resource).alias("resource"), *LOCUS_KEY, *map(F.expr, columns)
        )

    return region_list.fetch(
        project_resource("population", population_df, "source", "ref", "alt", "info")
        .unionByName(
            project_resource("annotation", annotations, "alt", "variant_class"), True
        )
        .unionByName(
            project_resource("panel", panels, "panel AS source", *BIN_COLUMNS), True
        )
    )
