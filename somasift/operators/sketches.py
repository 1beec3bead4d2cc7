"""Single-pass estimates using mergeable sketches. Shuffle size does not grow with row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A quantile's rank error is at most n_values / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# Distinct counts are exact up to 2^14 and have a standard error of 0.8% above that.
SKETCH_BITS = 14
DISTINCT_KEYS = {
    "sites": "chrom, pos, alt",
    "loci": "chrom, pos",
    "samples": "sample_id",
}

# Each task emits one sketch per group, so this caps the sketches a reducer merges per group.
MAX_SKETCH_TASKS = 10_000
MERGE_GROUPS = 1_000


def feature_quantiles(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate quantiles and exact value counts per feature and class."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles = (
        df.filter(f"{label} IS NOT NULL")
        .coalesce(MAX_SKETCH_TASKS)
        .unpivot(label, list(features), "feature", "value")
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("feature", label)
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr(
                f"percentile_approx(value, array({probabilities}), {QUANTILE_ACCURACY}) AS estimate"
            ),
        )
    )
    return (
        quantiles.withColumn("percent", F.lit(list(percentiles)))
        .select(
            "feature", label, "n_values", F.inline(F.arrays_zip("percent", "estimate"))
        )
        .select("feature", label, "percent", "n_values", "estimate")
    )


def distinct_counts(calls: DataFrame) -> DataFrame:
    """Estimate distinct sites, loci and samples per cancer type and contig, per type, and overall.

    The calls are sketched once, and totals are unions of those sketches. A theta sketch keeps the
    smallest hashes, so estimates are unaffected by duplicates and row order.
    """
    group_keys = ["cancer_type", "chrom"]
    grouped = calls.coalesce(MAX_SKETCH_TASKS).groupBy(*group_keys)
    sketches = grouped.agg(
        F.expr("count(*) AS n_rows"),
        *(
            F.expr(f"theta_sketch_agg(xxhash64({key}), {SKETCH_BITS}) AS {name}")
            for name, key in DISTINCT_KEYS.items()
        ),
    )
    estimates = [
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        *(
            F.expr(
                f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_BITS})) AS est_{name}"
            )
            for name in DISTINCT_KEYS
        ),
    ]
    per_type = sketches.groupingSets([group_keys, ["cancer_type"]], *group_keys).agg(
        *estimates
    )
    return per_type.unionByName(sketches.agg(*estimates), allowMissingColumns=True)


def frequent_loci(calls: DataFrame, inverse_support: int = 2_000) -> DataFrame:
    """Return loci with at least `1 / inverse_support` of all calls, with estimated call counts.

    The frequent-items sketch never underestimates, and is sized to keep the error below half the
    threshold. No qualifying locus is missed, and none below half the threshold is reported.
    Sketches are merged in two stages so that no task receives one from every input partition.
    """
    max_items_tracked = 12 * inverse_support
    top_k = 2 * inverse_support
    partial_sketches = (
        calls.withColumn(
            "merge_group", F.expr(f"spark_partition_id() % {MERGE_GROUPS}")
        )
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(concat(pos, ':', chrom), {max_items_tracked}) AS sketch"
            ),
            F.expr("count(*) AS n_rows"),
        )
    )
    # Without a grouping key, an empty partition would yield a sketch that Spark cannot serialize.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.expr("sum(n_rows) AS n_total"),
    )
    return (
        merged.selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "n_total")
        .filter(f"count * {inverse_support} >= n_total")
        .selectExpr(
            "substring(item, instr(item, ':') + 1) AS chrom",
            "bigint(substring_index(item, ':', 1)) AS pos",
            "count AS est_rows",
            "n_total",
        )
    )
