"""Streaming jobs for variant calls. Input streams use the same schemas as the input tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.functions.contigs import is_primary
from somasift.models.ensemble import Ensemble
from somasift.operators import cleaning, features, panel
from somasift.operators.joins import join_lookup
from somasift.operators.loci import LocusFilter
from somasift.schemas import (
    CALL_COLUMNS,
    CALLER_TYPES,
    LABEL,
    SAMPLE_LOCUS_KEY,
    SAMPLE_SITE_KEY,
    SITE_KEY,
    VARIANT_KEY,
)
from somasift.sources.keyed_table import KeyedTable
from somasift.sources.outputs import AppendLog, Workspace
from somasift.sources.scratch import stage_scratch
from somasift.streaming.runtime import (
    StreamJob,
    StreamSettings,
    start_upsert_stream,
    start_stream,
    deduplicate_within_batches,
    write_to_sinks,
)

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def stream_preprocess_calls(
    call_stats: DataFrame,
    curated_maf: DataFrame,
    workspace: Workspace,
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Filter, deduplicate and label calls as they arrive; `curated_maf` is a static table.

    Appends to `arrived_calls` and quarantines calls on unknown contigs in
    `arrived_unknown_contigs`. The state holds a 32-byte digest per call instead of the full row.
    """
    calls = cleaning.standardize_calls(call_stats)
    filtered_calls = cleaning.filter_artifact_reasons(
        cleaning.filter_primary_contigs(calls)
    )
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    digest_exprs = (
        f"{name} + 0 AS {name}" if CALLER_TYPES.get(name) == "double" else name
        for name in CALL_COLUMNS
    )
    digest = F.expr(f"unhex(sha2(to_json(struct({', '.join(digest_exprs)})), 256))")
    new_calls = (
        deduplicate_within_batches(filtered_calls.select(*CALL_COLUMNS))
        .withColumn("digest", digest)
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    curated_keys = cleaning.curated_keys(curated_maf)
    calls_log = AppendLog(workspace["arrived_calls"])
    quarantine_log = AppendLog(workspace["arrived_unknown_contigs"])

    def label_calls(batch_df: DataFrame) -> DataFrame:
        return cleaning.label_curated_calls(
            batch_df.filter(is_primary()), curated_keys, scout=batch_df
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_to_sinks(
            batch_df,
            lambda df: calls_log.append(label_calls(df), batch_id),
            lambda df: quarantine_log.append(df.filter(~is_primary()), batch_id),
        )

    return StreamJob(
        start_stream(new_calls, append_batch, workspace, "calls", settings),
        calls_log.read,
    )


def stream_site_catalog(
    call_stats: DataFrame,
    workspace: Workspace,
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Upsert sites into `site_catalog`, and append each new site once to `sites_to_annotate`.

    Distinct samples are counted by their first occurrence at a site, so the aggregation state stays
    one small row per site regardless of the number of samples.
    """
    calls = cleaning.passing_calls(cleaning.standardize_calls(call_stats))
    call_events = calls.selectExpr(
        *VARIANT_KEY, "date(called_at) AS day", "false AS new_sample"
    )
    new_samples = deduplicate_within_batches(
        calls.select(*SAMPLE_SITE_KEY)
    ).dropDuplicates()
    events = call_events.unionByName(
        new_samples.selectExpr(*SITE_KEY, "true AS new_sample"),
        allowMissingColumns=True,
    )
    sites = events.groupBy(*SITE_KEY).agg(
        F.expr("min(ref) AS ref"),
        F.expr("count_if(NOT new_sample) AS n_rows"),
        F.expr("count_if(new_sample) AS n_samples"),
        F.expr("min(day) AS first_day"),
        F.expr("max(day) AS last_day"),
    )
    catalog = KeyedTable(workspace["site_catalog"], SITE_KEY)
    annotation_queue = AppendLog(workspace["sites_to_annotate"])

    @stage_scratch()
    def enqueue_new_sites(changed_sites: DataFrame, batch_id: int) -> None:
        if annotation_queue.output.versions():
            queued_sites = LocusFilter(changed_sites)(
                annotation_queue.read(without_batch=batch_id)
            )
            changed_sites = changed_sites.join(
                queued_sites, list(SITE_KEY), "left_anti"
            )
        annotation_queue.append(changed_sites.select(*VARIANT_KEY), batch_id)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_to_sinks(
            batch_df.select(
                *VARIANT_KEY, "n_rows", "n_samples", "first_day", "last_day"
            ),
            catalog.upsert,
            lambda df: enqueue_new_sites(df, batch_id),
        )

    return StreamJob(
        start_stream(sites, upsert_batch, workspace, "sites", settings), catalog.read
    )


def stream_late_curation(
    call_stats: DataFrame,
    curated_maf: DataFrame,
    workspace: Workspace,
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Maintain `call_labels` from call and curation streams, which may arrive in either order.

    Aggregating the union of both streams stores only two timestamps per key. A stream-stream join
    would buffer every row, and could not emit a call as unlabelled without dropping later curation.
    """
    calls = cleaning.passing_calls(cleaning.standardize_calls(call_stats))
    curated_keys = cleaning.curated_keys(curated_maf, "arrived_at")
    events = calls.selectExpr(*SAMPLE_LOCUS_KEY, "arrived_at AS call_at").unionByName(
        curated_keys.selectExpr(*SAMPLE_LOCUS_KEY, "arrived_at AS label_at"),
        allowMissingColumns=True,
    )
    labels = (
        events.groupBy(*SAMPLE_LOCUS_KEY)
        .agg(F.expr("min(call_at) AS call_at"), F.expr("min(label_at) AS label_at"))
        .filter("call_at IS NOT NULL")
        .selectExpr(
            *SAMPLE_LOCUS_KEY,
            f"int(label_at IS NOT NULL) AS {LABEL}",
            "nvl2(label_at, greatest(bigint(label_at - call_at), 0), NULL) AS wait_seconds",
        )
    )
    return start_upsert_stream(
        labels, SAMPLE_LOCUS_KEY, workspace, "call_labels", settings
    )


def stream_daily_intake(
    call_stats: DataFrame,
    workspace: Workspace,
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Maintain `daily_intake`: total, passing and late call counts per day and cancer type."""
    passes_filters = cleaning.passes_filters()
    daily_counts = (
        cleaning.standardize_calls(call_stats)
        .withColumn("passes", passes_filters)
        .groupBy(F.expr("date(called_at) AS called_day"), "cancer_type")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(passes) AS n_passing"),
            F.expr("count_if(passes AND judgement = 'KEEP') AS n_keep"),
            F.expr("count_if(passes) / count(*) AS passing_share"),
            F.expr(
                f"count_if(arrived_at - called_at > {LATENESS_THRESHOLD}) AS n_late"
            ),
        )
    )
    return start_upsert_stream(
        daily_counts, ["called_day", "cancer_type"], workspace, "daily_intake", settings
    )


def stream_somatic_calls(
    call_stats: DataFrame,
    load_resources: Callable[[LocusFilter], features.Resources],
    ensemble: Ensemble,
    training_means: Mapping[str, float],
    workspace: Workspace,
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Score incoming calls with the ensemble and upsert somatic ones into `arrived_somatic_calls`.

    Calls are scored independently: population records must match the call's own ref, and missing
    values are imputed from `training_means`. The stream is stateless. Each micro-batch calls
    `load_resources` for its own loci only and does not read the output table: a call is stored once
    per distinct vote count, and the maximum is taken on read.
    """
    table = KeyedTable(workspace["arrived_somatic_calls"], [*SAMPLE_SITE_KEY, "votes"])

    def score_batch(batch_df: DataFrame) -> DataFrame:
        resources = load_resources(LocusFilter(batch_df))
        variant_features = features.join_resources(
            batch_df.select(*VARIANT_KEY).distinct(), resources
        )
        enriched = panel.with_panel_scores(
            join_lookup(batch_df, variant_features, VARIANT_KEY, scout=batch_df)
        )
        return ensemble.vote(features.fill_constants(enriched, training_means))

    @stage_scratch()
    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(
            score_batch(batch_df).filter("pred = 1").select(*table.key).distinct()
        )

    def read_max_votes() -> DataFrame:
        return table.read().groupBy(*SAMPLE_SITE_KEY).agg(F.expr("max(votes) AS votes"))

    calls = cleaning.passing_calls(cleaning.standardize_calls(call_stats)).select(
        *CALL_COLUMNS
    )
    return StreamJob(
        start_stream(calls, upsert_batch, workspace, "somatic", settings),
        read_max_votes,
    )
