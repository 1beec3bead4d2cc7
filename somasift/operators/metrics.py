"""Classification metrics for somatic call predictions and for individual features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.functions.numbers import ratio_or_zero
from somasift.operators.joins import join_lookup
from somasift.operators.ordering import with_row_number, with_running_totals
from somasift.schemas import LABEL
from somasift.sources.tables import literal_rows

CONFUSION_COUNTS = ("n_rows", "n_positive", "tp", "fp", "fn", "tn")
SCORES = ("precision", "recall")

# The `precision_recall` columns included in score reports.
SCORE_COLUMNS = ("n_rows", "n_positive", "tp", "fp", *SCORES)

# Standard box plot parameters: quartiles, and outlier fences at 1.5 times the IQR.
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def confusion_matrix(
    df: DataFrame, group_cols: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Compute confusion matrix counts per group from `pred` and the label column."""
    return df.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if({label_col} = 1) AS n_positive"),
        F.expr(f"count_if(pred = 1 AND {label_col} = 1) AS tp"),
        F.expr(f"count_if(pred = 1 AND {label_col} = 0) AS fp"),
        F.expr(f"count_if(pred = 0 AND {label_col} = 1) AS fn"),
        F.expr(f"count_if(pred = 0 AND {label_col} = 0) AS tn"),
    )


def with_scores(counts: DataFrame) -> DataFrame:
    """Add precision and recall to confusion counts. A zero denominator gives 0."""
    return counts.withColumns(
        {
            "precision": ratio_or_zero("tp", "tp + fp"),
            "recall": ratio_or_zero("tp", "n_positive"),
        }
    )


def precision_recall(
    df: DataFrame, group_cols: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Compute confusion counts, precision and recall over all rows of each group."""
    return with_scores(confusion_matrix(df, group_cols, label_col))


def pool_sample_scores(
    sample_scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum per-sample `precision_recall` counts by group and compute micro-averaged scores."""
    sums = (F.expr(f"sum({name}) AS {name}") for name in CONFUSION_COUNTS)
    return with_scores(
        sample_scores.groupBy(*group_cols).agg(F.expr("count(*) AS n_samples"), *sums)
    )


def score_distribution(sample_scores: DataFrame) -> DataFrame:
    """Compute the mean and box plot statistics of precision and recall.

    Exact quartiles are taken from a distributed sort, because `percentile` would collect all
    values of a metric in a single task.
    """
    unpivoted = sample_scores.unpivot("sample_id", list(SCORES), "metric", "score")
    ranked = with_row_number(unpivoted, ["metric", "score", "sample_id"], "place")
    n_samples = max(ranked.count() // len(SCORES), 1)

    def quantile_sql(q: float) -> str:
        lower_rank, fraction = divmod(q * (n_samples - 1), 1)
        low, high = (
            f"max(CASE WHEN place % {n_samples} = {int(rank)} THEN score END)"
            for rank in (lower_rank, lower_rank + (fraction > 0))
        )
        return f"{low} + {fraction}D * ({high} - {low})"

    quartiles = ranked.groupBy("metric").agg(
        *(F.expr(f"{quantile_sql(q)} AS {name}") for name, q in QUARTILES.items())
    )
    margin = f"{FENCE_IQR_MULTIPLIER}D * (q3 - q1) + {FENCE_TOLERANCE}D"
    with_inliers = join_lookup(ranked, quartiles, ["metric"]).selectExpr(
        "*",
        f"CASE WHEN score BETWEEN q1 - ({margin}) AND q3 + ({margin}) THEN score END AS inlier",
    )
    return with_inliers.groupBy("metric").agg(
        F.expr("count(*) AS n_samples"),
        F.expr("avg(score) AS mean_score"),
        *(F.max(name).alias(name) for name in QUARTILES),
        F.expr("min(inlier) AS whisker_low"),
        F.expr("max(inlier) AS whisker_high"),
        F.expr("count_if(inlier IS NULL) AS n_outliers"),
    )


def vote_threshold_curve(votes: DataFrame, n_models: int) -> DataFrame:
    """Evaluate each vote threshold from 1 to `n_models`, and the variant caller's KEEP judgement."""
    rules = {f"votes_{n}": f"votes >= {n}" for n in range(1, n_models + 1)} | {
        "caller": "kept"
    }
    structs = (
        f"""struct(
            '{name}' AS rule,
            count_if({predicate}) AS n_selected,
            count_if({predicate} AND somatic) AS tp,
            count_if({predicate} AND NOT somatic AND kept) AS fp_noise,
            count_if({predicate} AND NOT somatic AND NOT kept) AS fp_other,
            count_if(NOT ({predicate}) AND somatic) AS fn)"""
        for name, predicate in rules.items()
    )
    flagged = votes.selectExpr(
        "votes", f"{LABEL} = 1 AS somatic", "judgement <=> 'KEEP' AS kept"
    )
    counts = flagged.selectExpr(f"array({', '.join(structs)}) AS rules").select(
        F.inline("rules")
    )
    return counts.withColumns(
        {
            "precision": ratio_or_zero("tp", "n_selected"),
            "recall": ratio_or_zero("tp", "tp + fn"),
        }
    )


def feature_separation(
    df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Compute each feature's per-class mean and exact ROC AUC.

    To avoid pairwise comparisons, a single running total over all features counts the negative
    rows below each distinct value.
    """
    value_counts = (
        df.filter(f"{label_col} IS NOT NULL")
        .unpivot(label_col, list(features), "feature", "value")
        .filter("NOT isnan(value) AND value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(
            F.expr(f"count_if({label_col} = 1) AS somatic"),
            F.expr(f"count_if({label_col} = 0) AS other"),
        )
    )
    ranked = with_running_totals(
        value_counts, ["feature", "value"], {"others_before": "other"}
    )
    # Count pairs as decimals, since the pair count overflows bigint before the row count does.
    totals = ranked.groupBy("feature").agg(
        F.expr("sum(somatic) AS n_somatic"),
        F.expr("sum(other) AS n_other"),
        F.expr("try_divide(sum(value * somatic), sum(somatic)) AS mean_somatic"),
        F.expr("try_divide(sum(value * other), sum(other)) AS mean_other"),
        F.expr(
            "sum(CAST(somatic AS decimal(18)) * (2 * others_before + other)) AS half_points"
        ),
        F.expr("CAST(min(others_before) AS decimal(18)) AS of_earlier_features"),
    )
    feature_names = literal_rows(df.sparkSession, "feature string", zip(features))
    return feature_names.join(totals, "feature", "left").selectExpr(
        "feature",
        "coalesce(n_somatic, 0) AS n_somatic",
        "coalesce(n_other, 0) AS n_other",
        "mean_somatic",
        "mean_other",
        """try_divide(double(half_points - 2 * n_somatic * of_earlier_features),
                      2D * n_somatic * n_other) AS auc""",
    )
