"""Streaming jobs that watch directories for new Parquet files.

Each job returns its output table once the stream stops. When restarted with the same `out_dir`, it
resumes with the files it has not yet processed.
"""

from pyspark.sql import DataFrame, SparkSession

from somasift.operators.features import column_means
from somasift.plans import stages
from somasift.plans.cohort import Cohort
from somasift.plans.stored_cohort import open_cohort
from somasift.sources.outputs import Workspace
from somasift.sources.tables import DataLocation
from somasift.streaming import calls, panels
from somasift.streaming.runtime import StreamSettings, read_stream

DEFAULTS = StreamSettings()


def watch_calls(
    spark: SparkSession,
    folder: str,
    data: DataLocation,
    out_dir: str,
    settings: StreamSettings = DEFAULTS,
) -> DataFrame:
    """Filter, deduplicate and label incoming calls."""
    stream = read_stream(spark, folder, "call_stats", settings)
    curated = Cohort(spark, data)["curated_maf"]
    workspace = Workspace(spark, out_dir)
    return calls.stream_preprocess_calls(stream, curated, workspace, settings).result()


def watch_sites(
    spark: SparkSession, folder: str, out_dir: str, settings: StreamSettings = DEFAULTS
) -> DataFrame:
    """Incrementally update the site catalog and emit each new site once for annotation."""
    stream = read_stream(spark, folder, "call_stats", settings)
    return calls.stream_site_catalog(
        stream, Workspace(spark, out_dir), settings
    ).result()


def watch_curation(
    spark: SparkSession,
    folder: str,
    curated_folder: str,
    out_dir: str,
    settings: StreamSettings = DEFAULTS,
) -> DataFrame:
    """Label calls from a stream of curated records and track the timing of each label.

    A call and its curated record may arrive in either order.
    """
    call_stream = read_stream(spark, folder, "call_stats", settings)
    curated_stream = read_stream(spark, curated_folder, "curated_maf", settings)
    return calls.stream_late_curation(
        call_stream, curated_stream, Workspace(spark, out_dir), settings
    ).result()


def watch_intake(
    spark: SparkSession, folder: str, out_dir: str, settings: StreamSettings = DEFAULTS
) -> DataFrame:
    """Count total, passing and late-arriving calls per day and cancer type."""
    stream = read_stream(spark, folder, "call_stats", settings)
    return calls.stream_daily_intake(
        stream, Workspace(spark, out_dir), settings
    ).result()


def watch_somatic_calls(
    spark: SparkSession,
    folder: str,
    data: DataLocation,
    out_dir: str,
    trained_in: str | None = None,
    settings: StreamSettings = DEFAULTS,
    stores: str | None = None,
) -> DataFrame:
    """Call somatic mutations with the saved ensemble as each sample's calls arrive.

    Missing features are imputed with the means of the ensemble's training data: the prepared
    training sets, or the training split of the run in `trained_in`. Reference data and means are
    read from `stores` where available. Any other reference data is stored by genomic position in
    `out_dir` on the first run and reused on restarts.
    """
    cohort = open_cohort(spark, data, stores, trained_in)
    workspace = Workspace(spark, out_dir)
    if trained_in:
        train_df = stages.read_split(Workspace(spark, trained_in), "train")
        means = column_means(train_df, cohort.ensemble.features)
    else:
        means = cohort.training_means()
    return calls.stream_somatic_calls(
        read_stream(spark, folder, "call_stats", settings),
        cohort.resources_by_position(workspace),
        cohort.ensemble,
        means.first().asDict(),
        workspace,
        settings,
    ).result()


def watch_panels(
    spark: SparkSession, folder: str, out_dir: str, settings: StreamSettings = DEFAULTS
) -> DataFrame:
    """Update the panel-of-normals histograms as new or corrected measurements arrive."""
    stream = read_stream(spark, folder, "panel_tokens", settings)
    return panels.stream_panel_histogram(
        stream, Workspace(spark, out_dir), settings
    ).result()
