import random
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from somasift.errors import CheckError, InputError
from somasift.functions.contigs import PRIMARY_CONTIGS
from somasift.operators import ordering, splits
from tests.support import make_df, collect_sorted_rows

CALLS_SCHEMA = "sample_id string, chrom string, pos bigint"


def test_row_numbers_and_running_totals_span_partitions(spark, many_partitions):
    rng = random.Random(2)
    rows = [(key, rng.randint(-5, 9)) for key in rng.sample(range(5000), 700)]
    df = make_df(spark, "key int, weight int", rows)
    sorted_rows = sorted(rows)
    numbered_df = ordering.with_row_number(df, ["key"], "place")
    assert collect_sorted_rows(numbered_df) == [
        (*row, index) for index, row in enumerate(sorted_rows)
    ]
    prefix_sums = accumulate((weight for _, weight in sorted_rows), initial=0)
    totals_df = ordering.with_running_totals(df, ["key"], {"before": "weight"})
    assert collect_sorted_rows(totals_df) == [
        (*row, total) for row, total in zip(sorted_rows, prefix_sums)
    ]


@pytest.mark.parametrize(
    "folds",
    [[1, 1, 2, 2, 3, 4, 5], [1, 2, 3], [1, 1, 2, 2, 3, 3, 4, 4, 5, 5], []],
    ids=len,
)
def test_assigns_remainder_samples_to_first_folds(spark, folds):
    calls = [
        (f"S{9 - n}", PRIMARY_CONTIGS[2 * n + 1], 100 - n) for n in range(len(folds))
    ]
    folds_df = splits.assign_sample_folds(make_df(spark, CALLS_SCHEMA, calls))
    assert [
        fold for _, fold in collect_sorted_rows(folds_df, "sample_id", "fold")
    ] == folds[::-1]


def test_sample_selection_depends_on_seed_not_row_order_or_duplicates(spark):
    calls = [(f"S{n}", "1", 1) for n in range(30)]

    def select_samples(rows, seed):
        return collect_sorted_rows(
            splits.select_training_samples(make_df(spark, CALLS_SCHEMA, rows), 10, seed)
        )

    assert (
        select_samples(calls, 1)
        == select_samples(calls[::-1] + calls[:1] * 500, 1)
        != select_samples(calls, 2)
    )


def test_sample_selection_rejects_too_few_samples(spark):
    with pytest.raises(InputError, match="only 1"):
        splits.select_training_samples(
            make_df(spark, CALLS_SCHEMA, [("a", "1", 1), ("a", "1", 2)]), 2, seed=1
        )


def test_check_split_rejects_sample_in_both_train_and_holdout(spark):
    train_df = make_df(spark, CALLS_SCHEMA, [("a", "1", 1)])
    holdout_df = make_df(spark, CALLS_SCHEMA, [("a", "1", 2)])
    samples_df = make_df(
        spark, "sample_id string, split string, n_kept bigint", [("a", "train", 1)]
    )
    with pytest.raises(CheckError, match="a has .1 rows in holdout"):
        splits.check_split(train_df, holdout_df, samples_df)
