import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from somasift.errors import InputError
from somasift.llm import queries, vector_codes
from somasift.llm.cover_tree import CoverTree
from somasift.llm.vector_codes import QuantizationSettings, compress_vectors
from tests.support import make_df, collect_sorted_rows, sample_data_dir

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_lloyd(vectors, n_parts=8, n_centroids=16, n_iterations=6):
    """Return codebooks, codes and errors from brute-force Lloyd's k-means on each subspace."""
    fixed_point = np.array(
        [[math.floor(4096 * x) for x in vector] for vector in vectors]
    )
    codebooks, codes, errors = [], [], 0
    for points in np.split(fixed_point, n_parts, axis=1):
        centroids = points[:n_centroids].copy()
        for _ in range(n_iterations):
            nearest = squared_distances(points, centroids).argmin(axis=1)
            for cluster in set(nearest):
                centroids[cluster] = (
                    points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
                )
        codebooks.append(centroids)
        codes.append(squared_distances(points, centroids).argmin(axis=1))
        errors += squared_distances(points, centroids).min(axis=1)
    return (
        np.array(codebooks),
        list(map(bytes, np.array(codes).T.tolist())),
        errors.tolist(),
    )


def reference_query(rows):
    valid_rows = (
        row
        for row in rows
        if row[1] and all(x is not None and x - x == 0 for x in row[1])
    )
    ids, vectors, labels = zip(*sorted(valid_rows))
    codebooks, codes, errors = reference_lloyd(vectors)
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    label_errors = map(error_by_label.get, labels)
    return [
        (*row, digest) for row in zip(ids, map(bytes.hex, codes), errors, label_errors)
    ]


@settings(deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 400),
    st.sampled_from([1, 2, 8, 200]),
    st.sampled_from([1, 3, 10**7]),
)
def test_cover_tree_assignments_match_brute_force(
    seed, n_points, n_dims, max_abs_value
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-max_abs_value, max_abs_value + 1, (n_points, n_dims))
    centroids = points[rng.integers(n_points, size=9)]
    tree = CoverTree.unpack(CoverTree.build(points).pack())
    distances = squared_distances(points, centroids)
    codes, errors = tree.encode(centroids)
    assert (codes == distances.argmin(axis=1)).all() and (
        errors == distances.min(axis=1)
    ).all()
    expected_totals = [
        [*points[codes == n].sum(axis=0), (codes == n).sum()] for n in range(9)
    ]
    assert tree.totals(centroids).tolist() == expected_totals


def test_child_nodes_cover_parent_with_smaller_radii():
    tree = CoverTree.build(np.random.default_rng(1).integers(-999, 999, (3000, 3)))
    for start, count, first_child, n_children, radius in tree.nodes.tolist():
        points = tree.points[start : start + count]
        children = tree.nodes[first_child : first_child + n_children]
        assert np.linalg.norm(points - points[0], axis=1).max() == pytest.approx(radius)
        if n_children:
            assert children["start"][0] == start and children["count"].sum() == count
            assert (children["radius"] <= radius / 1.3).all()


def test_clustered_points_are_assigned_in_whole_subtrees():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-4000, 4000, (16, 8))
    points = centroids[rng.integers(16, size=20_000)] + rng.integers(
        -50, 50, (20_000, 8)
    )
    assignment = CoverTree.build(points).assign(centroids)
    assert len(assignment.nodes) + len(assignment.places) < 200


def test_query_matches_reference_lloyd(spark):
    data_dir = sample_data_dir("sf0.1")
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    ]
    assert collect_sorted_rows(
        queries.vector_codes(spark, data_dir)
    ) == reference_query(rows)


def test_query_handles_edge_case_rows_across_blocks(
    spark, tmp_path, many_partitions, monkeypatch
):
    monkeypatch.setattr(vector_codes, "BLOCK_COMPONENTS", 16 * 70)
    rng = np.random.default_rng(3)
    vectors = (rng.integers(-3, 3, (600, 16)) / 8192).tolist()
    vectors[::3] = [vectors[0]] * 200
    for pos, invalid_value in enumerate([None, math.nan, math.inf, -math.inf]):
        vectors[3 * pos + 1][pos] = invalid_value
    rows = [
        (n - 5, vector, [1, 2, None][n % 7 % 3])
        for n, vector in enumerate([None, *vectors])
    ]
    colliding_columns = {
        name: F.lit("extra")
        for name in ("vector", "carried", "code", "error", "member")
    }
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows).withColumns(colliding_columns)
    vectors_df.repartition(4).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert collect_sorted_rows(
        queries.vector_codes(spark, str(tmp_path))
    ) == reference_query(rows)


def test_restores_ragged_vectors_zero_padded_with_null_and_duplicate_ids(spark):
    rows = [
        (None, [0.5], 0),
        (2, [], 0),
        (1, [1.0, -0.25, 2.0], 0),
        (1, [0.75], 0),
        (2, [], 0),
    ]
    compressed = compress_vectors(
        make_df(spark, VECTORS_SCHEMA, rows), QuantizationSettings(n_parts=2)
    )
    assert (compressed.codebooks[0, :, 0] / 4096).tolist() == [0.75, 1, 0, 0, 0.5]
    padded_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(n, (vector + [0.0] * 4)[:4], 0) for n, vector, _ in rows],
    )
    assert collect_sorted_rows(compressed.restore()) == collect_sorted_rows(
        padded_df.drop("label")
    )


def test_error_equals_squared_distance_to_restored_vector(spark, tmp_path):
    vectors = np.random.default_rng(4).integers(-4096, 4096, (300, 3000))
    arrow_table = pa.table({"vec_id": range(300), "embedding": list(vectors / 4096)})
    pq.write_table(arrow_table, tmp_path / "long.parquet")
    vectors_df = spark.read.parquet(str(tmp_path))
    compressed = compress_vectors(
        vectors_df, QuantizationSettings(n_parts=3, n_entries=40, n_rounds=2)
    )
    restored = 4096 * np.array(
        [vector for _, vector in collect_sorted_rows(compressed.restore())]
    )
    errors = [
        error for _, error in collect_sorted_rows(compressed.codes, "vec_id", "error")
    ]
    assert errors == ((restored - vectors) ** 2).sum(axis=1).tolist()
    assert errors == reference_lloyd(vectors / 4096, 3, 40, 2)[2]


@pytest.mark.parametrize("rows", [[], [(1, None, 0)]])
def test_table_without_valid_vectors(spark, rows):
    compressed = compress_vectors(make_df(spark, VECTORS_SCHEMA, rows))
    assert compressed.codebooks.size == compressed.restore().count() == 0


def test_rejects_vectors_that_would_overflow(spark):
    with pytest.raises(InputError, match="too large"):
        compress_vectors(make_df(spark, VECTORS_SCHEMA, [(1, [1e30], 0)]))
