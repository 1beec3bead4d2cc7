import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from somasift.llm import jaccard_join, skip_index
from somasift.llm.arrays import lengths_to_offsets
from somasift.llm.jaccard_join import jaccard_groups
from somasift.llm.skip_index import Sets, SkipIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    generate_words,
    with_edge_case_ids,
    tokenize,
)


def make_sets(sets):
    sizes = np.array([len(keys) for keys in sets])
    return Sets(
        np.array([key for keys in sets for key in sorted(keys)]),
        lengths_to_offsets(sizes),
        sizes,
    )


def brute_force_jaccard_join(texts, threshold=0.75, width=5):
    sets = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    neighbors = {
        a: [
            b
            for b, y in sets.items()
            if a != b and x and len(x & y) >= threshold * len(x | y)
        ]
        for a, x in sets.items()
    }
    roots = {}
    for root in sorted(sets):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return {
        doc_id: (len(sets[doc_id]), roots[doc_id], len(neighbors[doc_id]))
        for doc_id in sets
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    boilerplate, revision = generate_words(rng, 30), generate_words(rng, 80)
    word_lists = []
    for length, n_copies in [(6, 8), (25, 25), (60, 60), (30_000, 2)]:
        original = generate_words(rng, length)
        word_lists += [
            apply_random_edits(rng, original, rng.randrange(4)) for _ in range(n_copies)
        ]
    word_lists += [
        boilerplate + generate_words(rng, rng.randrange(12)) for _ in range(30)
    ]
    word_lists += [revision := apply_random_edits(rng, revision, 2) for _ in range(20)]
    # Sharing 12 of 16 shingles is exactly at the threshold; 11 of 15 is just below it.
    for length, prefix_len in [(20, 16), (19, 15)]:
        word_lists += [words := generate_words(rng, length), words[:prefix_len]]
    doc_texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return dict(zip(rng.sample(range(-500, 500), len(doc_texts)), doc_texts))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=14),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
def test_skip_index_matches_brute_force(sets, threshold):
    matches = dict(SkipIndex(make_sets(sets)).matches(make_sets(sets), threshold))
    for set_id, x in enumerate(sets):
        expected = [
            n for n, y in enumerate(sets) if len(x & y) >= threshold * len(x | y)
        ]
        assert matches[set_id].tolist() == expected


def test_near_duplicates_reuse_a_single_index_probe(monkeypatch):
    sets = make_sets([set(range(100)) - {n} | {100 + n} for n in range(50)])
    index, probe_calls = SkipIndex(sets), []
    original_probe = index._candidates
    monkeypatch.setattr(
        index,
        "_candidates",
        lambda *args: probe_calls.append(1) or original_probe(*args),
    )
    assert all(len(matches) == 50 for _, matches in index.matches(sets, Fraction(3, 4)))
    assert len(probe_calls) == 1


def test_near_duplicates_too_distant_to_share_a_probe_avoid_per_key_comparison(
    monkeypatch,
):
    rng = random.Random(7)
    original_ranges = skip_index.ranges
    read_counts = []
    base_sets = [
        set(rng.sample(range(200), rng.randrange(155, 190))) for _ in range(300)
    ]
    sets = [
        keys | set(rng.sample(range(200, 9000), 200 - len(keys))) for keys in base_sets
    ]
    index = SkipIndex(make_sets(sets))
    monkeypatch.setattr(
        skip_index,
        "ranges",
        lambda starts, lengths: read_counts.append(lengths.sum())
        or original_ranges(starts, lengths),
    )
    matches = dict(index.matches(make_sets(sets), Fraction(3, 4)))
    for set_id, x in enumerate(sets):
        expected = [n for n, y in enumerate(sets) if 4 * len(x & y) >= 3 * len(x | y)]
        assert matches[set_id].tolist() == expected
    assert sum(read_counts) < 5 * sum(map(len, sets))


def test_groups_match_brute_force(spark, texts):
    groups_df = jaccard_groups(make_documents_df(spark, with_edge_case_ids(texts)))
    expected = {
        doc_id: row[:2] for doc_id, row in brute_force_jaccard_join(texts).items()
    }
    assert collect_by_id(groups_df, "n_shingles", "component_id") == expected


def test_link_counts_with_split_cells_and_hot_shingles(spark, texts):
    docs_df = make_documents_df(spark, list(texts.items()))
    groups_df = jaccard_groups(docs_df, count_links=True, sets_per_cell=5, hot_count=20)
    assert collect_by_id(
        groups_df, "n_shingles", "component_id", "n_links"
    ) == brute_force_jaccard_join(texts)


def test_finds_edges_missed_by_hub_comparisons(spark):
    rng = random.Random(5)
    texts = {n: " ".join(generate_words(rng, 9, vocabulary=18)) for n in range(150)}
    groups_df = jaccard_groups(
        make_documents_df(spark, list(texts.items())), 0.7, 1, sets_per_cell=2
    )
    expected = {
        doc_id: row[1]
        for doc_id, row in brute_force_jaccard_join(texts, 0.7, 1).items()
    }
    assert collect_by_id(groups_df, "component_id") == expected


def test_tile_count_is_linear_in_group_size(spark, monkeypatch):
    text = " ".join(generate_words(random.Random(6), 100))
    original_join_tiles = jaccard_join._join_tiles
    tile_counts = []

    def spy_join_tiles(sets_df, tiles_df, threshold):
        tile_counts.append(tiles_df.count())
        return original_join_tiles(sets_df, tiles_df, threshold)

    monkeypatch.setattr(jaccard_join, "_join_tiles", spy_join_tiles)
    docs_df = make_documents_df(spark, [(n, f"{text} copy{n}") for n in range(1000)])
    assert set(
        collect_by_id(
            jaccard_groups(docs_df, sets_per_cell=10), "component_id"
        ).values()
    ) == {0}
    assert sum(tile_counts) <= 2 * 100


def test_templated_texts_produce_no_cross_cell_tiles(spark, monkeypatch):
    rng = random.Random(16)
    original_join_tiles = jaccard_join._join_tiles
    tiles = []
    template = generate_words(rng, 84)
    rows = [(n, " ".join(template + generate_words(rng, 20))) for n in range(400)]

    def spy_join_tiles(sets_df, tiles_df, threshold):
        tiles.extend(tiles_df.collect())
        return original_join_tiles(sets_df, tiles_df, threshold)

    monkeypatch.setattr(jaccard_join, "_join_tiles", spy_join_tiles)
    groups_df = jaccard_groups(make_documents_df(spark, rows), sets_per_cell=10)
    assert collect_by_id(groups_df, "component_id") == {n: n for n in range(400)}
    assert 0 < len(tiles) <= 40 and all(tile.low == tile.high for tile in tiles)


def test_empty_table(spark):
    assert jaccard_groups(make_documents_df(spark, [])).count() == 0
