"""Rule-based filters applied after the ensemble vote, and their effect on precision and recall.

The filters follow published RNA mutation calling methods. They use measured values only: a call is
never removed because of an imputed value or a missing read recount.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.operators.annotation import join_annotations
from somasift.operators.cleaning import normalize_contigs
from somasift.operators.joins import join_lookup, join_per_group
from somasift.operators.metrics import with_scores
from somasift.schemas import (
    LABEL,
    LOCUS_KEY,
    NONCODING_FLAG,
    PANEL_SCORE,
    SAMPLE_SITE_KEY,
    VARIANT_KEY,
)

VOTE = "vote"

# Immunoglobulin genes mutate in normal B cells, which every tumor contains.
IMMUNOGLOBULIN_GENES = "^IG[HKL][VDJCGAEM]"


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds for the post-vote filters. `strict` appends three additional filters."""

    min_alt_reads: int = 3
    common_frequency: float = 0.05
    panel_score: float = -2.5
    strict: bool = False
    leaking_run: int = 3

    def rules(self) -> dict[str, str]:
        """Map each filter name to the SQL predicate that removes a call, in evaluation order."""
        default_rules = {
            "realignment": f"realigned_alt_count < {self.min_alt_reads}",
            "duplicates": f"dedup_alt_count < {self.min_alt_reads}",
            "panel": f"panel_score >= {self.panel_score}D",
            "population": f"gnomad_af > {self.common_frequency}D",
            "noncoding": f"{NONCODING_FLAG} = 1",
            "rna_editing": "is_edited",
            "pseudogene": "is_pseudogene",
        }
        homopolymer = f"repeat(alt, {self.leaking_run})"
        flank_length = "length(ref_context) DIV 2"
        strict_rules = {
            "few_alt_reads": f"alt_reads < {self.min_alt_reads}",
            "immunoglobulin": f"gene RLIKE '{IMMUNOGLOBULIN_GENES}'",
            # Sequencer signal leaks from a homopolymer run into the adjacent position.
            "signal_leakage": f"""length(ref) = 1 AND length(alt) = 1 AND (
                endswith(left(ref_context, {flank_length}), {homopolymer})
                OR startswith(right(ref_context, {flank_length}), {homopolymer}))""",
        }
        return default_rules | strict_rules if self.strict else default_rules


def with_raw_measurements(model_rows: DataFrame) -> DataFrame:
    """Add the raw measurements used by the filters. Call this before imputing missing values."""
    max_score = F.greatest(*PANEL_SCORE.values())
    return model_rows.withColumns(
        {"panel_score": max_score, "alt_reads": F.col("t_alt_count")}
    )


def aggregate_call_measurements(predictions: DataFrame) -> DataFrame:
    """Aggregate to one row per sample and site, somatic or not, taking the maximum values."""
    max_exprs = (
        F.max(name).alias(name) for name in ("pred", LABEL, "panel_score", "alt_reads")
    )
    return predictions.groupBy(*SAMPLE_SITE_KEY).agg(
        F.expr("min(ref) FILTER (WHERE pred = 1) ref"), *max_exprs
    )


def join_filter_evidence(
    calls: DataFrame,
    frequencies: DataFrame,
    annotations: DataFrame,
    recounts: DataFrame,
    editing_sites: DataFrame,
    pseudogenes: DataFrame,
) -> DataFrame:
    """Join the filter inputs to materialized calls, taking the maximum of duplicate recounts."""
    grouped_recounts = normalize_contigs(recounts).groupBy(*SAMPLE_SITE_KEY)
    read_counts = grouped_recounts.agg(
        *(F.max(n).alias(n) for n in ("realigned_alt_count", "dedup_alt_count"))
    )
    editing_flags = (
        normalize_contigs(editing_sites)
        .selectExpr(*LOCUS_KEY, "true AS is_edited")
        .distinct()
    )
    pseudogene_flags = pseudogenes.selectExpr(
        "gene", "true AS is_pseudogene"
    ).distinct()
    lookups = {
        SAMPLE_SITE_KEY: read_counts,
        LOCUS_KEY: editing_flags,
        VARIANT_KEY: frequencies[[*VARIANT_KEY, "gnomad_af"]],
    }
    joined = calls
    for join_keys, lookup in lookups.items():
        joined = join_lookup(joined, lookup, join_keys, scout=calls)
    return join_annotations(
        joined, join_per_group(annotations, pseudogene_flags, ["gene"]), calls
    )


def refilter_calls(evidence: DataFrame, thresholds: FilterThresholds) -> DataFrame:
    """Set `removed_by` to the first filter each call fails, or null if it passes them all."""
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{name}'"
        for name, predicate in thresholds.rules().items()
    )
    output_columns = (*VARIANT_KEY, "sample_id", LABEL, "gene", "variant_class")
    return evidence.selectExpr(
        *output_columns, f"CASE {when_clauses} END AS removed_by"
    )


def filter_report(
    flagged_calls: DataFrame, n_curated: int, thresholds: FilterThresholds
) -> DataFrame:
    """Report call counts and scores after the vote and each filter. The last row is the final result.

    `n_curated` counts all calls labelled somatic, including those the ensemble missed.
    """
    stages = [VOTE, *thresholds.rules()]
    failed_at = (
        f"coalesce(array_position(array{tuple(stages)}, removed_by) - 1, {len(stages)})"
    )
    stage_structs = (
        f"""struct({n} AS stage_no, '{name}' AS stage,
                   count_if(failed_at = {n}) AS n_removed, count_if(failed_at > {n}) AS n_kept,
                   {n_curated}L AS n_positive,
                   count_if(failed_at > {n} AND {LABEL} = 1) AS tp,
                   count_if(failed_at > {n} AND {LABEL} = 0) AS fp)"""
        for n, name in enumerate(stages)
    )
    indexed_calls = flagged_calls.withColumn("failed_at", F.expr(failed_at))
    counts = indexed_calls.selectExpr(f"array({', '.join(stage_structs)}) AS steps")
    stage_counts = counts.select(F.inline("steps")).withColumn(
        "fn", F.expr("n_positive - tp")
    )
    return with_scores(stage_counts).drop("n_positive")
