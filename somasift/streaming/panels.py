"""Incrementally update the panels of normals as measurements arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.operators import panel
from somasift.schemas import BIN_NUMBERS, BIN_COLUMNS, LOCUS_KEY, PANEL_LOCUS_KEY
from somasift.sources.outputs import Workspace
from somasift.streaming.runtime import (
    StreamJob,
    StreamSettings,
    start_upsert_stream,
    deduplicate_within_batches,
)


def stream_panel_histogram(
    panel_tokens: DataFrame,
    workspace: Workspace,
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Maintain `panel_counts`, counting each normal once per locus under its highest token so far.

    Each token is exploded into levels 1 through `token`, deduplicated per normal and locus. A bin
    is the difference between the cumulative counts of its level and the next. Corrections therefore
    need no retractions, and no state entry grows with the number of normals.
    """
    levels = panel.valid_tokens(panel_tokens).selectExpr(
        *PANEL_LOCUS_KEY, "normal_id", "explode(sequence(1, token)) AS level"
    )
    counts = (
        deduplicate_within_batches(levels)
        .dropDuplicates()
        .groupBy(*PANEL_LOCUS_KEY)
        .agg(
            *(
                F.expr(f"count_if(level = {n}) - count_if(level = {n + 1}) AS {name}")
                for n, name in zip(BIN_NUMBERS, BIN_COLUMNS)
            ),
            F.expr("count_if(level = 1) AS n_normals"),
        )
    )
    panel_counts = panel.with_contig_names(counts)
    return start_upsert_stream(
        panel_counts, ["panel", *LOCUS_KEY], workspace, "panel_counts", settings
    )
