import random
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from somasift.errors import ConfigError
from somasift.llm.filter_audit import audit_filters, count_survivors_by_subset
from somasift.llm.queries import filter_audit
from somasift.llm.survival_words import positional_popcounts, survival_bitmask
from somasift.llm.text_filters import FILTERS, evaluate_text_filters, with_labels
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    expected_rows,
    generate_words,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    sample_data_dir,
    shuffle_row_counts,
)


def make_distinct_words(count: int) -> str:
    return " ".join(f"w{n}" for n in range(count))


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 2**32 - 1), st.integers(1, 40))
    )
)
def test_positional_popcounts_match_naive_counts(runs):
    groups, bitmasks, repeats = np.array(runs, np.int64).reshape(-1, 3).T
    groups, bitmasks = groups.repeat(repeats), bitmasks.repeat(repeats)
    expected = [
        [(bitmasks[groups == group] >> bit & 1).sum() for bit in range(32)]
        for group in range(4)
    ]
    assert positional_popcounts(groups, bitmasks, 4).tolist() == expected


def test_survival_bitmask_marks_subsets_with_no_failed_filter(spark):
    failures = [F.expr(f"nullif(getbit(id, {n}) = 1, false)") for n in range(5)]
    bitmasks = collect_sorted_rows(
        spark.range(32).select("id", survival_bitmask(failures).alias("word"))
    )
    assert bitmasks == [
        (n, sum(1 << s for s in range(32) if not s & n)) for n in range(32)
    ]


@pytest.mark.parametrize("filters", ["x", "xyz", "vwxyz"])
def test_audit_matches_applying_filters_in_every_order(spark, many_partitions, filters):
    rng = random.Random(1)
    rows = [
        {"count": rng.choice(["hot"] * 6 + ["b", "", None])}
        | {name: rng.choice([True, False, False, None]) for name in [*filters, "word"]}
        for _ in range(400)
    ]
    schema = ", ".join(
        ["count string", *(f"{name} boolean" for name in [*filters, "word"])]
    )
    flags_df = make_df(spark, schema, (row.values() for row in rows)).repartition(5)

    expected = []
    for group in ("", "b", "hot"):
        group_rows, steps = [row for row in rows if (row["count"] or "") == group], []
        for order in permutations(filters):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                dropped = [row for row in remaining if row[name]]
                remaining = [row for row in remaining if not row[name]]
                failing = [row for row in group_rows if row[name]]
                n_exclusive = sum(
                    sum(bool(row[other]) for other in filters) == 1 for row in failing
                )
                counts = (
                    len(remaining),
                    len(dropped),
                    len(failing) - len(dropped),
                    n_exclusive,
                )
                n_labeled_dropped = sum(bool(row["word"]) for row in dropped)
                steps.append(
                    (group, ",".join(order), step, *counts, n_labeled_dropped, name)
                )
        dropped_by_filter = {
            name: sum(step[4] for step in steps if step[-1] == name) for name in filters
        }
        expected += [
            (*step[:-1], dropped_by_filter[step[-1]], step[-1]) for step in steps
        ]
    assert (
        collect_sorted_rows(audit_filters(flags_df, list(filters), "count", ["word"]))
        == expected
    )


def test_hot_key_is_aggregated_before_the_shuffle(spark):
    flags_df = spark.range(200_000, numPartitions=4).selectExpr(
        "'hot' AS part", "id % 4 = 0 AS a"
    )
    counts_df = count_survivors_by_subset(flags_df, ["a"], "part")
    assert collect_sorted_rows(counts_df) == [
        ("hot", 0, 200_000, []),
        ("hot", 1, 150_000, []),
    ]
    assert shuffle_row_counts(counts_df) == [8]


def test_filter_threshold_boundaries(spark):
    cases = {
        make_distinct_words(50): [],
        make_distinct_words(49): ["short"],
        make_distinct_words(65) + " w0" * 35: [],
        make_distinct_words(64) + "\vw0" * 36: ["repetitive"],
        make_distinct_words(64) + " W0" + " w0" * 35: [],
        "A" + "😀" * 19: ["short"],
        "A" + "É" * 18: ["short", "shouting"],
        make_distinct_words(300_000) + "|": ["symbols"],
    }
    flags_df = evaluate_text_filters(
        make_documents_df(spark, list(enumerate(cases))), "key"
    ).orderBy("doc_id")
    failed_filters = [
        [name for name in FILTERS if row[name]] for row in flags_df.collect()
    ]
    assert failed_filters == list(cases.values())


def test_duplicate_flag_requires_a_smaller_id_and_label_join_does_not_fan_out(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, "a"),
        (None, "a"),
        (None, "b"),
        (5, "b"),
    ]
    labels_df = make_df(
        spark, "doc_id int, mark int", [(3, 0), (3, 1), (4, None), (None, 1)]
    )
    labeled_df = with_labels(
        evaluate_text_filters(make_documents_df(spark, rows), "key"),
        labels_df,
        marked="mark = 1",
    )
    assert labeled_df.count() == len(rows)
    assert collect_sorted_rows(labeled_df.filter("copy"), "doc_id") == [(2,), (4,)]
    assert collect_sorted_rows(labeled_df.filter("marked"), "doc_id") == [(3,), (3,)]


def test_query_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    assert_same_rows(
        filter_audit(spark, data_dir), expected_rows("filter_audit", data_dir)
    )


def test_query_matches_reference_sql_on_edge_cases(spark, tmp_path, many_partitions):
    rng = random.Random(2)
    texts = [
        " ".join(generate_words(rng, 60, 90)) + rng.choice("#AA ") for _ in range(30)
    ]
    docs_df = make_documents_df(
        spark, list(enumerate(rng.choices(texts + EDGE_CASE_TEXTS, k=120), -9))
    )
    with_source_df = docs_df.withColumn(
        "source", F.expr("array('a', '', NULL)[pmod(doc_id, 3)]")
    )
    with_source_df.write.parquet(str(tmp_path / "documents.parquet"))
    label_rows = [(n, *rng.choices([0, 1, None], k=2)) for n in range(0, 200, 2)]
    labels_df = make_df(spark, "doc_id long, quality int, toxic int", label_rows)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    audit_df = filter_audit(spark, str(tmp_path))
    assert_same_rows(audit_df, expected_rows("filter_audit", str(tmp_path)))


def test_empty_table(spark):
    assert (
        audit_filters(
            evaluate_text_filters(make_documents_df(spark, []), "key"), FILTERS, "part"
        ).count()
        == 0
    )


def test_rejects_more_filters_than_the_bitmask_supports(spark):
    with pytest.raises(ConfigError):
        audit_filters(spark.range(1), list("abcdef"), "id")
