"""Pre-training data quality checks for a cohort: filter counts and lookup coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somasift.functions.contigs import contig_number, is_excluded, is_primary
from somasift.operators.cleaning import (
    CALL_CLASSES,
    call_class,
    distinct_sites,
    is_noise,
    contains_artifact_reason,
    normalize_contigs,
    passes_filters,
    union_sample_tables,
)
from somasift.operators.joins import join_lookup, join_per_group
from somasift.operators.population import intersect_population_sites
from somasift.schemas import (
    PANELS,
    SAMPLE_LOCUS_KEY,
    SAMPLE_SITE_KEY,
    SITE_KEY,
    VARIANT_KEY,
)
from somasift.sources.scratch import materialize


def filter_funnel(calls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Count each sample's standardized calls by the filter that drops them, or by class if kept."""
    filter_status = (
        F.when(is_excluded(), "dropped_contig")
        .when(contains_artifact_reason("failure_reasons"), "artifact")
        .when(~is_primary(), "unknown_contig")
        .otherwise("passing")
    )
    statuses = ("dropped_contig", "artifact", "unknown_contig", "passing")
    raw_counts = (
        calls.withColumn("fate", filter_status)
        .groupBy("sample_id")
        .agg(F.expr("count(*) AS n_raw"), *_count_by_value("fate", statuses))
    )
    clean_counts = (
        labelled.withColumn("call_class", call_class())
        .groupBy("sample_id")
        .agg(
            F.expr("count(*) AS n_clean"), *_count_by_value("call_class", CALL_CLASSES)
        )
    )
    return (
        raw_counts.join(clean_counts, "sample_id", "left")
        .fillna(0)
        .withColumn("n_passing", F.expr("n_passing - n_clean"))
        .withColumnRenamed("n_passing", "n_repeats")
    )


def count_failure_reasons(calls: DataFrame) -> DataFrame:
    """Count calls and samples per cancer type and failure reason, and flag artifact reasons."""
    raw_counts = calls.groupBy("cancer_type", "sample_id", "failure_reasons").count()
    reasons_sql = "transform(split(failure_reasons, ','), reason -> trim(reason))"
    parsed = raw_counts.withColumn(
        "reasons", F.expr(f"array_except({reasons_sql}, array(''))")
    )
    counts = (
        parsed.withColumn("reason", F.explode("reasons"))
        .groupBy("cancer_type", "reason")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(size(reasons) = 1, count, 0)) AS n_only"),
            F.expr("count(DISTINCT sample_id) AS n_samples"),
        )
    )
    totals = calls.groupBy("cancer_type").agg(F.expr("count(*) AS n_of_type"))
    return join_lookup(counts, totals, ["cancer_type"]).select(
        "cancer_type",
        "reason",
        contains_artifact_reason("reason").alias("is_artifact"),
        "n_rows",
        "n_only",
        "n_samples",
        F.expr("n_rows / n_of_type AS row_share"),
    )


def unmatched_curated_mutations(calls: DataFrame, curated: DataFrame) -> DataFrame:
    """Return the curated keys that match no passing call, each with the first applicable cause."""
    curated_keys = curated.groupBy(*SAMPLE_LOCUS_KEY).agg(
        F.expr("count(*) AS n_curated_rows")
    )
    call_keys = calls.groupBy(*SAMPLE_LOCUS_KEY).agg(
        F.bool_or(passes_filters()).alias("passes")
    )
    unmatched = curated_keys.join(call_keys, list(SAMPLE_LOCUS_KEY), "left").filter(
        "NOT passes <=> true"
    )
    samples = calls.select("sample_id").distinct().withColumn("known", F.lit(True))
    cause = (
        F.when(~is_primary(), "other_contig")
        .when(F.isnull("known"), "unknown_sample")
        .when(F.isnotnull("passes"), "artifact_filter")
        .otherwise("never_called")
    )
    return join_per_group(materialize(unmatched), samples, ["sample_id"]).select(
        *SAMPLE_LOCUS_KEY, cause.alias("cause"), "n_curated_rows"
    )


def audit_cohort(
    labelled: DataFrame,
    population: DataFrame,
    annotated_vcf: DataFrame,
    histogram: DataFrame,
    n_required: int,
) -> DataFrame:
    """Return one row per check with its `expected` and `actual` counts. Failures do not raise.

    `n_required` is the number of samples required for training.
    """
    calls = materialize(
        labelled.select(*VARIANT_KEY, "sample_id", is_noise().alias("noise"))
    )
    matches = intersect_population_sites(population, distinct_sites(calls))
    samples = calls.groupBy("sample_id").agg(F.expr("bool_and(noise) AS only_noise"))
    uniqueness_check = ("sum(count)", "count(*)")
    checks = union_sample_tables(
        [
            _build_check_rows(
                calls.groupBy(*SAMPLE_SITE_KEY).count(),
                one_call_per_key=uniqueness_check,
            ),
            _build_check_rows(
                matches.groupBy("source", *SITE_KEY).count(),
                one_population_record=uniqueness_check,
            ),
            _check_annotation_join(calls, annotated_vcf),
            _check_panel_coverage(calls, histogram),
            _check_panel_sizes(histogram),
            _build_check_rows(
                samples,
                enough_training_samples=(
                    f"{n_required}",
                    f"least({n_required}, count(*))",
                ),
                every_sample_has_fold=("count(*)", "count_if(NOT only_noise)"),
            ),
        ]
    )
    return checks.selectExpr("*", "expected = actual AS ok")


def _check_annotation_join(calls: DataFrame, annotated_vcf: DataFrame) -> DataFrame:
    """Check for annotation join fan-out using per-key counts, without running the row-level join."""
    sites = calls.groupBy(*SITE_KEY).agg(F.expr("count(*) AS n_calls"))
    records = (
        normalize_contigs(annotated_vcf)
        .groupBy(*SITE_KEY)
        .agg(F.expr("count(*) AS n_records"))
    )
    return _build_check_rows(
        sites.join(records, list(SITE_KEY), "left"),
        annotation_keeps_rows=("sum(n_calls)", "sum(n_calls * coalesce(n_records, 1))"),
    )


def _check_panel_coverage(calls: DataFrame, histogram: DataFrame) -> DataFrame:
    join_keys = ["chrom_no", "pos"]
    loci = calls.select(contig_number().alias("chrom_no"), "pos").distinct()
    coverage = histogram.groupBy(*join_keys).agg(
        *(F.expr(f"bool_or(panel = '{panel}') AS {panel}") for panel in PANELS)
    )
    return _build_check_rows(
        loci.join(coverage, join_keys, "left"),
        **{
            f"{p.lower()}_panel_covers_loci": ("count(*)", f"count_if({p})")
            for p in PANELS
        },
    )


def _check_panel_sizes(histogram: DataFrame) -> DataFrame:
    bin_total = F.expr("aggregate(bins, 0L, (total, bin) -> total + bin) AS total")
    panels = (
        histogram.groupBy("panel", bin_total)
        .count()
        .groupBy("panel")
        .agg(F.expr("sum(count) AS n_loci"), F.expr("max_by(count, total) AS n_full"))
    )
    return _build_check_rows(
        panels, bins_sum_to_panel_size=("sum(n_loci)", "sum(n_full)")
    )


def _build_check_rows(rows: DataFrame, **checks: tuple[str, str]) -> DataFrame:
    """Return one row per check by evaluating its (expected, actual) aggregates over `rows`."""
    check_structs = (
        f"""struct('{name}' AS check_name,
                   coalesce({expected}, 0L) AS expected, coalesce({actual}, 0L) AS actual)"""
        for name, (expected, actual) in checks.items()
    )
    return rows.agg(F.expr(f"array({', '.join(check_structs)}) AS checks")).select(
        F.inline("checks")
    )


def _count_by_value(column: str, values: Sequence[str]) -> list[Column]:
    return [F.expr(f"count_if({column} = '{value}') AS n_{value}") for value in values]
