"""Tables collected to the driver for a broadcast must be small in memory, not just on disk."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.operators import cleaning, joins
from somasift.schemas import LABEL, SAMPLE_LOCUS_KEY
from somasift.sources.scratch import materialize
from tests.support import get_executed_plan, collect_sorted_rows

N_KEYS = 600_000


def generate_keys(spark, n: int) -> DataFrame:
    return spark.range(n).selectExpr(
        "string(id % 2 + 1) AS chrom", "id AS pos", "'s' AS sample_id"
    )


@pytest.fixture(scope="module")
def packed(spark) -> DataFrame:
    """Return a table with many keys whose size on disk is within the broadcast threshold."""
    keys_df = materialize(generate_keys(spark, N_KEYS))
    assert not joins.exceeds_broadcast_threshold(keys_df)
    return keys_df


def test_many_curated_mutations_in_small_files_are_not_broadcast(spark, packed):
    labelled_df = cleaning.label_curated_calls(generate_keys(spark, N_KEYS + 5), packed)
    counts_df = labelled_df.groupBy(LABEL).count()
    assert "Broadcast" not in get_executed_plan(counts_df)
    assert collect_sorted_rows(counts_df) == [(0, 5), (1, N_KEYS)]


def test_small_or_hinted_lookup_is_broadcast(spark, packed):
    for lookup_df in (materialize(packed.limit(10)), F.broadcast(packed)):
        matched_df = joins.join_lookup(packed, lookup_df, SAMPLE_LOCUS_KEY, "left_semi")
        assert "BroadcastHashJoin" in get_executed_plan(matched_df.groupBy().count())
