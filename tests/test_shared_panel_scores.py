"""Tests for reusing precomputed tail sums in panel scoring, using synthetic read counts."""

from somasift.operators import panel
from somasift.schemas import BIN_COLUMNS
from tests.support import get_executed_plan, collect_sorted_rows


def test_precomputed_tail_sums_preserve_scores_for_common_rare_and_null_counts(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(panel, "MOST_SHARED_COUNTS", 4)
    df = spark.range(3000, numPartitions=2).selectExpr(
        "id",
        "if(id % 10 = 0, id, nullif(id % 3, 2) + 30) AS n_ref_count",
        "nullif(id % 4, 3) AS n_alt_count",
        *(f"id % {5 + i} AS {name}" for i, name in enumerate(BIN_COLUMNS)),
    )
    scored_df = panel.with_likelihoods(df, {"score": BIN_COLUMNS}, scout=df)
    assert "BroadcastHashJoin" in get_executed_plan(scored_df)
    assert panel._most_frequent_counts(df, panel.NORMAL_COUNTS).count() == 4
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(
        panel.with_likelihoods(df, {"score": BIN_COLUMNS})
    )
