"""Measure feature drift between each group in a cohort and a model's training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.operators.joins import join_lookup, join_per_group
from somasift.operators.ordering import with_running_totals
from somasift.schemas import PANEL_SCORE
from somasift.session import run_concurrently
from somasift.sources.scratch import materialize

# Panel scores are computed values, so round off the numerical noise that varies between tools.
SCORE_DECIMALS = 3


def feature_drift(
    cohort: DataFrame, study: DataFrame, features: Sequence[str], by: str
) -> DataFrame:
    """Compute drift metrics per group and feature.

    Returns counts, means, the number of values outside the study's range, and `distance`, the exact
    Kolmogorov-Smirnov statistic. Between a group's consecutive values only the study's empirical
    CDF increases, so the maximum difference occurs at or just below one of those values. The study
    therefore only needs to be ranked once rather than once per group.
    """
    cohort_counts, study_counts = run_concurrently(
        cohort.sparkSession,
        lambda: _count_values(cohort, features, [by], "n"),
        lambda: _count_values(study, features, [], "m").filter("value IS NOT NULL"),
    )
    group_key = [by, "feature"]
    value_key = ["feature", "value"]
    non_null = cohort_counts.filter("value IS NOT NULL")
    all_values = study_counts.union(non_null.selectExpr(*value_key, "0L AS m"))
    study_histogram = all_values.groupBy(*value_key).agg(F.sum("m").alias("m"))
    study_ranks = materialize(
        with_running_totals(study_histogram, value_key, {"m_before": "m"})
    )
    study_stats = study_ranks.groupBy("feature").agg(
        F.expr("min(m_before) AS m_offset"),
        F.expr("sum(m) AS n_study"),
        F.expr("try_divide(sum(m * value), sum(m)) AS mean_study"),
    )
    joined = join_lookup(non_null, study_ranks, value_key)
    ranks = materialize(
        with_running_totals(joined, [*group_key, "value"], {"n_before": "n"})
    )
    group_sizes = ranks.groupBy(*group_key).agg(
        F.expr("min(n_before) n_offset"), F.expr("sum(n) n_cohort")
    )

    cohort_below = "(n_before - n_offset)"
    study_below = "(m_before - m_offset)"
    cdf_diff = f"""greatest(abs({cohort_below} / n_cohort - {study_below} / n_study),
                       abs(({cohort_below} + n) / n_cohort - ({study_below} + m) / n_study))"""
    out_of_range = f"{study_below} + m = 0 OR {study_below} = n_study"
    distances = (
        join_per_group(
            join_per_group(ranks, group_sizes, group_key), study_stats, ["feature"]
        )
        .filter("n_study > 0")
        .groupBy(*group_key)
        .agg(
            F.expr(f"sum(if({out_of_range}, n, 0)) AS n_outside"),
            F.expr(f"max({cdf_diff}) AS distance"),
        )
    )
    cohort_stats = cohort_counts.groupBy(*group_key).agg(
        F.expr("sum(nvl2(value, n, 0)) AS n_cohort"),
        F.expr("sum(nvl2(value, 0, n)) AS n_missing"),
        F.expr("try_divide(sum(n * value), sum(nvl2(value, n, 0))) AS mean_cohort"),
    )
    metrics = cohort_stats.join(study_stats, "feature", "left").join(
        distances, group_key, "left"
    )
    return metrics.fillna(0, ["n_study"]).select(
        *group_key,
        "n_cohort",
        "n_missing",
        "n_study",
        "mean_cohort",
        "mean_study",
        "n_outside",
        "distance",
    )


def _count_values(
    df: DataFrame, features: Sequence[str], by: list[str], count_column: str
) -> DataFrame:
    def build_value_expr(feature: str) -> str:
        expr = f"nanvl(double({feature}), NULL)"
        return (
            f"round({expr}, {SCORE_DECIMALS})"
            if feature in PANEL_SCORE.values()
            else expr
        )

    wide_df = df.selectExpr(
        *by, *(f"{build_value_expr(feature)} AS {feature}" for feature in features)
    )
    long_df = wide_df.unpivot(by, list(features), "feature", "value")
    return materialize(
        long_df.groupBy(*long_df.columns).agg(F.count("*").alias(count_column))
    )
