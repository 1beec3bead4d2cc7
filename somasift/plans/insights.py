"""Analysis jobs: prediction explanations, feature drift, mutational signatures and driver genes."""

from pyspark.sql import DataFrame, SparkSession

from somasift.models.signatures import CHANNEL, fit_signatures
from somasift.operators import calling, drift, driver_genes, features, genome
from somasift.operators.joins import join_per_group
from somasift.plans.calling import REFILTERED_CALLS, refilter_somatic_calls
from somasift.plans.cohort import Cohort
from somasift.plans.ready_sets import TRAINING
from somasift.plans.stored_cohort import open_cohort
from somasift.schemas import FEATURES
from somasift.sources.outputs import Workspace, read_table, write_table
from somasift.sources.scratch import materialize, stage_scratch
from somasift.sources.tables import DataLocation
from somasift.sources.text import write_delimited


def explain_somatic_calls(
    spark: SparkSession,
    data: DataLocation,
    trained_in: str | None = None,
    stores: str | None = None,
) -> DataFrame:
    """Compute feature contributions to the saved ensemble's probability for each somatic call.

    A call's `baseline` and feature contributions sum to its `p_mean`.
    """
    cohort = open_cohort(spark, data, stores, trained_in)
    explanations = cohort.ensemble.explain(cohort.voted.filter("pred = 1"))
    return calling.contributions_per_call(explanations, cohort.ensemble.features)


def measure_feature_drift(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Measure feature drift per cancer type relative to the prepared training sets.

    Run this before relying on models fitted on those sets. A sample with multiple cancer types is
    assigned to the first in alphabetical order.
    """
    cohort = Cohort(spark, data)
    enriched = features.enrich_calls(materialize(cohort.labelled), cohort.resources)
    calls = materialize(enriched.select("sample_id", *FEATURES))
    calls_with_type = join_per_group(calls, cohort.sample_types, ["sample_id"])
    return drift.feature_drift(
        calls_with_type, cohort.ready.of(TRAINING), FEATURES, "cancer_type"
    )


def extract_mutation_signatures(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    somatic_calls: str | None = None,
    n_signatures: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Extract mutational signatures and per-tumor exposures from the somatic calls.

    Reads calls from the Parquet table at `somatic_calls`, defaulting to the saved ensemble's calls.
    Publishes `mutation_signatures` with the tables `signatures` and `exposures`. Returns observed
    and fitted (`expected`) counts per sample and channel.
    """
    cohort = Cohort(spark, data)
    if somatic_calls:
        calls = spark.read.parquet(somatic_calls)
    else:
        calls = materialize(calling.somatic_calls(cohort.voted))
    counts = materialize(genome.count_channels(calls, cohort["ref_tiles"], "sample_id"))
    signatures, exposures = fit_signatures(counts, n_signatures, seed)
    with Workspace(spark, out_dir)["mutation_signatures"].publish() as folder:
        signatures = write_table(signatures, folder / "signatures")
        exposures = write_table(exposures, folder / "exposures")
    joined_df = join_per_group(counts, signatures, CHANNEL).join(exposures, "sample_id")
    expected_expr = " + ".join(
        f"exposure_{k} * weight_{k}" for k in range(1, n_signatures + 1)
    )
    return joined_df.selectExpr("*", f"{expected_expr} AS expected")


@stage_scratch()
def detect_driver_genes(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    somatic_calls: str | None = None,
    trained_in: str | None = None,
    stores: str | None = None,
) -> DataFrame:
    """Find genes enriched for nonsynonymous mutations relative to the cohort's synonymous rate.

    Reads calls from the Parquet table at `somatic_calls` if given; otherwise runs
    `refilter_somatic_calls` first. Calls removed by a filter are excluded. Publishes `driver_genes`
    with the table `genes` and the CSV `report`, which is sorted by ascending p-value.
    """
    cohort = Cohort(spark, data)
    workspace = Workspace(spark, out_dir)
    if somatic_calls:
        calls = spark.read.parquet(somatic_calls)
    else:
        refilter_somatic_calls(
            spark, data, str(workspace.root), trained_in, stores=stores
        )
        calls = read_table(workspace[REFILTERED_CALLS].current() / "calls")
    if "removed_by" in calls.columns:
        calls = calls.filter("removed_by IS NULL")
    genes = driver_genes.detect_driver_genes(
        calls, cohort["transcripts"], cohort["ref_tiles"]
    )
    with workspace["driver_genes"].publish() as folder:
        stored_genes = write_table(genes, folder / "genes")
        write_delimited(stored_genes.orderBy("p_value", "gene"), folder / "report")
    return stored_genes
