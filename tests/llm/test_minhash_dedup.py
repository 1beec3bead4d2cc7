import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from somasift.llm import minhash_dedup
from somasift.llm.minhash_dedup import drop_minhash_duplicates, minhash_groups
from somasift.llm.queries import minhash_copy_groups
from somasift.llm.rare_shingles import find_candidate_pairs
from somasift.llm.shingle_sets import iter_hashed_sets
from somasift.llm.tensor_bands import Banding
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    expected_rows,
    generate_words,
    with_edge_case_ids,
    tokenize,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    sample_data_dir,
)


def brute_force_components(
    texts, percent, width, is_candidate=lambda left_id, right_id: True
):
    """Return each document's shingle count and component ID by comparing all pairs of texts."""
    sets = {}
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in texts.items()):
        starts = range(max(len(words) - width + 1, bool(words)))
        sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    roots = {doc_id: doc_id for doc_id in texts}
    for (left_id, left_set), (right_id, right_set) in combinations(sets.items(), 2):
        is_similar = left_set and 100 * len(left_set & right_set) >= percent * len(
            left_set | right_set
        )
        if is_similar and is_candidate(left_id, right_id):
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return {doc_id: (len(sets[doc_id]), roots[doc_id]) for doc_id in texts}


@pytest.fixture(scope="module")
def texts():
    """Build star and chain clusters near the threshold, plus templated and edge-case texts."""
    rng, word_lists = random.Random(5), []
    for _ in range(4):
        original = revision = generate_words(rng, rng.randrange(40, 120))
        word_lists += [
            apply_random_edits(rng, original, rng.randrange(6)) for _ in range(30)
        ]
        word_lists += [
            revision := apply_random_edits(rng, revision, rng.randrange(1, 4))
            for _ in range(25)
        ]
    template = generate_words(rng, 80)
    word_lists += [
        template + generate_words(rng, rng.randrange(5, 30)) for _ in range(60)
    ]
    word_lists += [generate_words(rng, rng.randrange(1, 30), 2) for _ in range(60)]
    doc_texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return dict(zip(rng.sample(range(-999, 999), len(doc_texts)), doc_texts))


def test_tensoring_gives_many_tables_from_few_hashes():
    banding = Banding.for_threshold(0.8)
    assert (
        banding == Banding(n_halves=14, hashes_per_half=3)
        and banding.miss_chance(0.8) < 1e-4
    )
    assert Banding.for_threshold(1).n_halves == 1


def test_collision_rate_matches_theoretical_probability():
    banding, n_pairs = Banding(4, 3), 4000
    hashes = np.random.default_rng(6).integers(1 << 56, size=(n_pairs, 50))
    offsets = np.arange(n_pairs + 1) * 40
    left_keys, right_keys = (
        banding.half_keys(hashes[:, n : n + 40].ravel(), offsets) for n in (0, 10)
    )
    collisions = (left_keys == right_keys).any(axis=2).all(axis=0)
    assert 1 - collisions.mean() == pytest.approx(
        banding.miss_chance(30 / 50), abs=0.03
    )


@pytest.mark.parametrize(("percent", "width"), [(80, 4), (75, 5)])
def test_groups_match_brute_force(spark, texts, many_partitions, percent, width):
    groups_df = minhash_groups(
        make_documents_df(spark, with_edge_case_ids(texts)), percent / 100, width
    )
    assert collect_by_id(
        groups_df, "n_shingles", "component_id"
    ) == brute_force_components(texts, percent, width)


def test_links_only_similar_pairs_that_share_an_lsh_bucket(spark, texts):
    banding = Banding(3, 4)
    batch = pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    half_keys = {
        doc_id: keys
        for ids, hashes, offsets in iter_hashed_sets([batch], 4)
        for doc_id, keys in zip(
            ids[np.diff(offsets) > 0],
            banding.half_keys(hashes, offsets).transpose(1, 0, 2),
        )
    }
    expected = brute_force_components(
        texts, 80, 4, lambda a, b: (half_keys[a] == half_keys[b]).any(1).all()
    )
    assert expected != brute_force_components(texts, 80, 4)
    groups_df = minhash_groups(
        make_documents_df(spark, list(texts.items())), 0.8, 4, banding
    )
    assert collect_by_id(groups_df, "n_shingles", "component_id") == expected


def test_candidates_include_all_similar_pairs_across_components(spark):
    rng = random.Random(7)
    sets = [set(rng.sample(range(12), rng.randrange(1, 12))) for _ in range(150)]
    rows = [
        (n, n % 40 * (n % 3 > 0), sorted(shingles)) for n, shingles in enumerate(sets)
    ]
    sets_df = make_df(spark, "set_id long, root long, shingles array<long>", rows)
    candidates = set(
        map(
            frozenset,
            collect_sorted_rows(
                find_candidate_pairs(sets_df, Fraction(3, 4)), "set_id", "other"
            ),
        )
    )
    for (left_id, left_root, _), (right_id, right_root, _) in combinations(rows, 2):
        if len(sets[left_id] & sets[right_id]) >= 0.75 * len(
            sets[left_id] | sets[right_id]
        ):
            assert left_root == right_root or {left_id, right_id} in candidates


def test_candidate_pair_count_is_linear_for_templates_and_large_groups(
    spark, monkeypatch
):
    rng = random.Random(8)
    original_confirmed = minhash_dedup._confirmed
    pair_counts = []
    template = generate_words(rng, 84)
    original = generate_words(rng, 200)
    word_lists = [template + generate_words(rng, 20) for _ in range(2000)]
    word_lists += [apply_random_edits(rng, original, 2) for _ in range(2000)]
    monkeypatch.setattr(
        minhash_dedup,
        "_confirmed",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_confirmed(pairs_df, *args),
    )
    groups_df = minhash_groups(
        make_documents_df(spark, list(enumerate(map(" ".join, word_lists)))), 0.8, 4
    )
    assert collect_by_id(groups_df, "component_id") == {
        n: min(n, 2000) for n in range(4000)
    }
    assert sum(pair_counts) < 5 * len(word_lists)


def test_dedup_compares_long_texts_in_full_and_preserves_schema(spark):
    rng = random.Random(9)
    long_doc = generate_words(rng, 200_000)
    word_lists = [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        long_doc[:150_000] + generate_words(rng, 50_000),
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(map(" ".join, word_lists)), (None, "x"), (7, None), (8, "")]
    )
    deduped_df = drop_minhash_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (0,),
        (2,),
        (7,),
        (8,),
    ]


def test_query_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    assert_same_rows(
        minhash_copy_groups(spark, data_dir),
        expected_rows("minhash_copy_groups", data_dir),
    )


def test_empty_table(spark):
    assert minhash_groups(make_documents_df(spark, [])).count() == 0
