import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

from somasift.llm.exact_dedup import (
    content_hash,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from somasift.llm.queries import exact_copies
from somasift.llm.sql import expected_sql
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, "two", "y" * 500_000] * 2),
    (3, "one"),
    (None, "one"),
    (None, "z"),
]


def colliding_hash(content):
    return F.length(content)


def test_query_matches_reference_sql(spark, small):
    connection = duckdb.connect()
    connection.read_parquet(f"{small}/documents.parquet").create_view("documents")
    expected = connection.sql(expected_sql("exact_copies")).to_arrow_table()
    assert_same_rows(exact_copies(spark, small), expected)


@pytest.mark.parametrize("digest", [content_hash, colliding_hash])
def test_only_byte_identical_texts_are_duplicates_despite_hash_collisions(
    spark, many_partitions, digest
):
    expected = []
    for doc_id, text in ROWS:
        group_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = min(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        sha256 = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, sha256))
    marked_df = mark_exact_duplicates(make_documents_df(spark, ROWS), digest=digest)
    assert sorted(collect_sorted_rows(marked_df), key=str) == sorted(expected, key=str)


def test_dedup_keeps_one_full_row_per_text_with_one_shuffle_and_no_udfs(
    spark, tmp_path
):
    make_documents_df(spark, ROWS).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    deduped_df = drop_exact_duplicates(docs_df, colliding_hash)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "z"),
        ROWS[0],
        *ROWS[2:10],
    ]
    plan = get_executed_plan(deduped_df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).count() == 0
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0
